import csv
import io

import pytest
from hypothesis import given, settings, strategies

from tests import plain_sheets
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    timestamp_at_hour,
    collect_rows,
    read_stored_rows,
    write_tables,
)
from venueloom.plans.demand.staging import UNREADABLE_RECORDS, import_event_csvs
from venueloom.plans.menus.loading import import_dish_sheets
from venueloom.schemas import DISHES, EVENT_SHEET, STAGING, UPLOADS, Table
from venueloom.sources import menu_policy, sheets
from venueloom.sources.uploads import read_files

PAIR_TABLE = Table("pair", {"left": "string", "right": "string"})


def uploads(spark, kind, bodies):
    metadata = {"kind": kind, "file_path": "file", "uploaded_at": timestamp_at_hour(0)}
    return make_dataframe(
        spark,
        UPLOADS,
        [metadata | {"file_id": n, "body": b} for n, b in enumerate(bodies)],
    )


def test_event_sheet_import_matches_reference_csv_parser(spark, tables, output):
    expected = plain_sheets.read_event_records(tables)
    assert_same_rows(import_event_csvs(spark, tables, output.root), expected)

    valid_records = [record for record in expected if not record["error"]]
    valid_records.sort(key=lambda record: (record["file_id"], record["record_no"]))
    staged = collect_rows(
        output.read(STAGING.name).orderBy("row_id").select(*EVENT_SHEET.columns)
    )
    assert staged == [
        {name: record[name] for name in EVENT_SHEET.columns} for record in valid_records
    ]
    assert (
        0
        < output.read(UNREADABLE_RECORDS).count()
        == len(expected) - len(valid_records)
    )


def test_dish_sheets_use_defaults_for_missing_columns_only(spark, tables, output):
    records = list(
        plain_sheets.parse_records(
            plain_sheets.read_uploads(tables, DISHES.name), DISHES
        )
    )
    valid_records = [record for record in records if not record.pop("error")]
    assert_same_rows(import_dish_sheets(spark, tables, output.root), valid_records)
    assert output.read("unreadable_dish_records").count() == len(records) - len(
        valid_records
    )


def test_append_imports_only_new_files_and_replace_overwrites(
    spark, messy, output, tmp_path
):
    files = read_stored_rows(messy, UPLOADS)
    subset_folder = write_tables(tmp_path / "some", {UPLOADS: files[::2]})
    subset_count, total_count = (
        sum(not record["error"] for record in plain_sheets.read_event_records(folder))
        for folder in (subset_folder, messy)
    )
    assert 0 < subset_count < total_count

    import_event_csvs(spark, subset_folder, output.root, append=True)
    import_event_csvs(spark, messy, output.root, append=True)
    row_ids = [row["row_id"] for row in collect_rows(output.read(STAGING.name))]
    assert len(row_ids) == len(set(row_ids)) == total_count

    import_event_csvs(spark, subset_folder, output.root)
    assert output.read(STAGING.name).count() == subset_count


SPECIAL_CHAR_TEXT = strategies.text(',"\r\n a\u2028\U0001f389', min_size=1, max_size=6)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT),
        min_size=20,
        max_size=40,
    )
)
def test_special_characters_round_trip_through_csv(spark, pairs):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("right", "left"), *pairs])
    records_df = sheets.read_by_header(
        uploads(spark, "pair", [buffer.getvalue()]), PAIR_TABLE
    )
    assert [
        (row["right"], row["left"])
        for row in collect_rows(records_df.orderBy("record_no"))
    ] == pairs


def test_million_character_field_is_not_truncated(spark):
    long_text = 'a "quoted",\r\nline ' * 60_000
    body = 'left,right\n"{}",end'.format(long_text.replace('"', '""'))
    (row,) = collect_rows(
        sheets.read_by_position(uploads(spark, "pair", [body]), PAIR_TABLE)
    )
    assert (row["left"], row["right"]) == (long_text, "end")


# Synthetic policy documents mapped to their expected error; most are deliberately invalid.
DOCUMENTS = {
    '{"version": "1", "rules": [{"required": -2147483648, "package": null, "x": [1]}]}': None,
    ' {"version": "", "rules": []}\n': None,
    '{"version": "1", "rules": [{}]': "not_json",
    '{"version": "1", "rules": []} trailing': "not_json",
    '{"version": "1", "rules": []}, 1]': "not_json",
    "{'version': '1', 'rules': []}": "not_json",
    "": "not_json",
    '[{"version": "1", "rules": []}]': "bad_version",
    '{"version": 1, "rules": []}': "bad_version",
    '{"Version": "1", "rules": []}': "bad_version",
    '{"version": "1"}': "bad_rules",
    '{"version": "1", "rules": {}}': "bad_rules",
    '{"version": "1", "rules": "[]"}': "bad_rules",
    '{"version": "1", "rules": [null]}': "bad_rules",
    '{"version": "1", "rules": [[]]}': "bad_rules",
    '{"version": "1", "rules": [{"package": 5}]}': "bad_rules",
    '{"version": "1", "rules": [{"required": "2"}]}': "bad_rules",
    '{"version": "1", "rules": [{"required": 2.5}]}': "bad_rules",
    '{"version": "1", "rules": [{"required": true}]}': "bad_rules",
    '{"version": "1", "rules": [{}, {"priority": 2147483648}]}': "bad_rules",
}


@pytest.fixture
def documents(spark):
    return menu_policy.read_documents(uploads(spark, "package_rules", DOCUMENTS))


def test_policy_documents_are_validated_against_schema(documents):
    assert {row["body"]: row["error"] for row in collect_rows(documents)} == DOCUMENTS


def test_newer_policy_without_rules_supersedes_older_policy(documents):
    (rule,) = collect_rows(menu_policy.extract_rules(documents))
    assert (rule["rule_no"], rule["required"], rule["is_current"]) == (
        1,
        -(2**31),
        False,
    )


def test_read_files_infers_upload_kind_from_file_name(spark, tmp_path):
    bodies = {
        "AA1_demand_events_2026.csv": "a,b\r\n1,2\r\n",
        "AA1/menu_items.csv": "c\n3",
        "package_rules.json": "{}",
        "minutes.csv": "x",
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())
    files_df = read_files(spark.read, str(tmp_path))
    assert files_df.dtypes == list(UPLOADS.columns.items())
    assert {row["kind"]: row["body"] for row in collect_rows(files_df)} == {
        "demand_events": "a,b\r\n1,2\r\n",
        "menu_items": "c\n3",
        "package_rules": "{}",
    }
