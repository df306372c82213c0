from collections import Counter
from operator import itemgetter

from tests import plain_sheets
from tests.helpers import (
    assert_same_rows,
    group_rows,
    read_stored_rows,
    collect_sorted_tuples,
)
from venueloom.plans.menus import loading
from venueloom.plans.menus.release import publish_menu_tables
from venueloom.policy import VEG_ONLY_CITIES
from venueloom.schemas import CATALOG, CONSTRUCTS, DISHES, HOTELS, ITEMS, MENU_TABLES
from venueloom.sources.tables import Source

get_menu_line_key = itemgetter("city", "outlet", "meal_period", "category")


def get_record_error(record, table):
    if record["error"]:
        return record["error"]
    if any(record[name] is None for name in table.required):
        return "missing_value"
    if record.get("veg_or_nonveg") not in (None, "Veg", "Non-Veg"):
        return "bad_diet"
    return None


def reference_load_menus(input_dir):
    """Return the expected load log and four menu tables, simulating row-by-row database inserts."""
    log = []
    loaded = {table: {} for table in MENU_TABLES}
    for table in MENU_TABLES:
        files = plain_sheets.read_uploads(input_dir, table.name)
        for record in plain_sheets.parse_records(files, table, by_position=True):
            key = tuple(record[name] for name in table.key)
            error = get_record_error(record, table)
            if (
                not error
                and table is ITEMS
                and (record["dish_id"],) not in loaded[DISHES]
            ):
                error = "unknown_dish"
            if not error and key in loaded[table]:
                error = "repeated_key"
            if not error:
                loaded[table][key] = {name: record[name] for name in table.columns}
            log.append(
                {
                    "file_id": record["file_id"],
                    "record_no": record["record_no"],
                    "kind": table.name,
                    "outcome": error or "loaded",
                    "record_key": None if error else "|".join(key),
                }
            )
    return log, loaded


def test_menu_load_matches_reference_after_interruption(
    spark, tables, output, stopped_before
):
    log, loaded = reference_load_menus(tables)
    with stopped_before(ITEMS.name):
        loading.load_menu_csvs(spark, tables, output.root)
    assert_same_rows(loading.load_menu_csvs(spark, tables, output.root), log)
    for table, rows in loaded.items():
        assert rows
        assert_same_rows(output.read(table.name), list(rows.values()))
    rejected_count = sum(entry["outcome"] != "loaded" for entry in log)
    assert output.read("refused_menu_records").count() == rejected_count


def get_release_error(row, table, published_keys, veg_only_hotels):
    """Return the validation error, if any, for a complete row that is not superseded.

    Duplicate keys are not checked here.
    """
    has_eggs = (row.get("meal_period"), row["category"]) == ("BreakfastMeeting", "Eggs")
    if any(
        row[name] not in (None, *allowed) for name, allowed in table.domains.items()
    ):
        return "bad_domain"
    if table is ITEMS and row["dish_id"] not in published_keys[DISHES]:
        return "unknown_dish"
    if table is ITEMS and row["hotel_code"] in veg_only_hotels:
        return "diet_rule" if has_eggs or row["veg_or_nonveg"] == "Non-Veg" else None
    if table is CONSTRUCTS:
        has_meat = row["city"] in VEG_ONLY_CITIES and row["nonveg_count"] > 0
        if has_meat or (has_eggs and row["city"] != "Bengaluru"):
            return "diet_rule"
        return (
            None
            if get_menu_line_key(row) in published_keys[CATALOG]
            else "not_in_catalog"
        )
    return None


def reference_release_menus(input_dir):
    """Return each table's release candidates as (row, origin, outcome) tuples."""
    veg_only_hotels = {
        h["code"]
        for h in read_stored_rows(input_dir, HOTELS)
        if h["city"] in VEG_ONLY_CITIES
    }
    classified, published_keys = {}, {}
    for table, uploaded in reference_load_menus(input_dir)[1].items():
        classified[table], valid_by_key = [], {}
        rows_by_origin = {
            "stored": read_stored_rows(input_dir, table),
            "uploaded": uploaded.values(),
        }
        for origin, rows in rows_by_origin.items():
            for row in rows:
                key = tuple(row[name] for name in table.key)
                if any(row[name] is None for name in table.required):
                    classified[table].append((row, origin, "missing_value"))
                elif origin == "stored" and key in uploaded:
                    classified[table].append((row, origin, "superseded"))
                elif error := get_release_error(
                    row, table, published_keys, veg_only_hotels
                ):
                    classified[table].append((row, origin, error))
                else:
                    valid_by_key.setdefault(key, []).append((row, origin))
        for first, *duplicates in valid_by_key.values():
            all_equal = all(row == first[0] for row, _ in duplicates)
            classified[table].append((*first, "published" if all_equal else "conflict"))
            classified[table] += [
                (*duplicate, "copy" if all_equal else "conflict")
                for duplicate in duplicates
            ]
        get_join_key = (
            get_menu_line_key
            if table in (CATALOG, CONSTRUCTS)
            else itemgetter("dish_id")
        )
        published_keys[table] = {
            get_join_key(row)
            for row, _, outcome in classified[table]
            if outcome == "published"
        }
    return classified


def test_menu_release_matches_reference(spark, tables, output):
    classified = reference_release_menus(tables)
    counts = Counter(
        (table.name, *labels)
        for table in classified
        for _, *labels in classified[table]
    )
    outcomes_df = publish_menu_tables(spark, tables, output.root, category="Breads")
    assert collect_sorted_tuples(outcomes_df) == sorted(
        (*key, count) for key, count in counts.items()
    )
    for table, candidates in classified.items():
        rows = [row for row, _, outcome in candidates if outcome == "published"]
        assert_same_rows(Source(spark, output.root).read(table), rows)
        withheld_counts = collect_sorted_tuples(
            output.read(f"withheld_{table.name}"), "row_count"
        )
        assert sum(count for (count,) in withheld_counts) == len(candidates) - len(rows)
    assert set(collect_sorted_tuples(output.read("dish_pool"), "category")) == {
        ("Breads",)
    }
    assert output.read("orphan_menu_items").isEmpty()


def min_display_orders(rows):
    orders = {}
    for row in sorted(rows, key=lambda row: -row["display_order"]):
        orders[tuple(row[name] for name in CATALOG.key)] = row["display_order"]
    return orders


def test_catalog_changes_match_reference_diff(spark, tables):
    latest_files = {
        file["file_path"]: file
        for file in plain_sheets.read_uploads(tables, CATALOG.name)
    }
    records = plain_sheets.parse_records(
        list(latest_files.values()), CATALOG, by_position=True
    )
    new = min_display_orders(
        record for record in records if not get_record_error(record, CATALOG)
    )
    old = min_display_orders(
        row
        for row in read_stored_rows(tables, CATALOG)
        if not get_record_error(row | {"error": None}, CATALOG)
        and row["hotel_code"] in {key[0] for key in new}
    )
    existing_periods = {(hotel, period) for hotel, _, period, _ in old}
    expected = [
        dict(zip(CATALOG.key, key))
        | {
            "change_type": (
                "removed" if key not in new else "reordered" if key in old else "added"
            ),
            "old_order": old.get(key),
            "new_order": new.get(key),
            "breaking": key not in new or (key[0], key[2]) not in existing_periods,
        }
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert expected
    assert_same_rows(loading.menu_change_review(spark, tables), expected)


def test_package_changes_match_reference_diff(spark, tables):
    def get_max_counts(rows):
        count_columns = ("veg_count", "nonveg_count", "total_required")
        groups = group_rows(rows, *CONSTRUCTS.key)
        return {
            key: [max(row[name] for row in groups[key]) for name in count_columns]
            for key in groups
        }

    latest_files = {
        file["file_path"]: file
        for file in plain_sheets.read_uploads(tables, CONSTRUCTS.name)
    }
    records = plain_sheets.parse_records(
        list(latest_files.values()), CONSTRUCTS, by_position=True
    )
    new = get_max_counts(
        record for record in records if not get_record_error(record, CONSTRUCTS)
    )
    uploaded_outlets = {key[:2] for key in new}
    stored = get_max_counts(read_stored_rows(tables, CONSTRUCTS))
    old = {key: counts for key, counts in stored.items() if key[:2] in uploaded_outlets}
    expected = []
    for key in old | new:
        before, after = old.get(key), new.get(key)
        if before and after:
            change_type = (
                "lowered" if any(a < b for a, b in zip(after, before)) else "raised"
            )
        else:
            change_type = "added" if after else "removed"
        is_new_package = key[:4] not in {old_key[:4] for old_key in old}
        if before != after:
            expected.append(
                dict(zip(CONSTRUCTS.key, key))
                | {"old_total": before and before[2], "new_total": after and after[2]}
                | {"change_type": change_type}
                | {"breaking": change_type in ("lowered", "removed") or is_new_package}
            )
    assert expected
    assert_same_rows(loading.package_change_review(spark, tables), expected)


def test_invalid_policies_are_quarantined(spark, messy, output):
    loading.load_package_rules(spark, messy, output.root)
    assert output.read("invalid_policy_documents").count() == 3
