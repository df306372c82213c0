"""Tests for the staging-to-calendar pipeline: an example load, options, reruns and recovery."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import plain_sheets
from tests.helpers import (
    assert_same_rows,
    timestamp_at_hour,
    collect_rows,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)
from venueloom.functions.dates import Horizon
from venueloom.jobs import get_reference_sql
from venueloom.operators import audits, calendar_upkeep
from venueloom.plans.audits import health
from venueloom.plans.audits.conflicts import resolve_event_overlaps
from venueloom.plans.demand import calendar, events, repair, staging
from venueloom.plans.demand.runbook import run_demand_runbook
from venueloom.schemas import CALENDAR, EVENTS, HOTELS, STAGING, UPLOADS
from venueloom.sources.tables import Source


def make_sheet_row(hotel_code, name, start, end, priority, **others):
    dates = {"start_date": date(2025, *start), "end_date": date(2025, *end)}
    return (
        {"hotel_code": hotel_code, "event_name": name, "priority": priority}
        | dates
        | others
    )


PERCENT_10 = {"fnb_adjust_type": "percent", "fnb_adjust_value": Decimal(10)}
FLAT_500 = {
    "fnb_adjust_type": "flat",
    "fnb_adjust_value": Decimal(500),
    "allow_bot_discount": True,
}

FIRST_LOAD = [
    make_sheet_row("CITY", "Festival Week", (10, 20), (10, 22), "9", **PERCENT_10),
    make_sheet_row("CITY", "Tech Expo", (10, 22), (10, 23), "6", **FLAT_500),
    make_sheet_row("CITY", "Maintenance", (10, 23), (10, 23), "1", is_blackout=True),
    make_sheet_row(
        None, "Wedding Fair (W2)", (10, 31), (11, 1), "3", hotel_name="Hill Hotel"
    ),
    make_sheet_row("ZZZ", "Lost", (10, 5), (10, 5), "5", hotel_name="Hill Hotel"),
    make_sheet_row("LAKE", "Backwards", (11, 10), (11, 8), "7.5"),
    make_sheet_row("LAKE", "Lull", (12, 1), (12, 1), "off-peak"),
    make_sheet_row("LAKE", "Lull", (12, 1), (12, 1), "-9", event_code="lull-2"),
]
SECOND_LOAD = [
    make_sheet_row("CITY", "Festival Week", (10, 20), (10, 20), "9"),
    make_sheet_row("CITY", "Tech Expo", (10, 25), (10, 25), "6"),
]


@pytest.fixture
def with_load(spark, tmp_path):
    """Return a factory that writes three hotels, one staged load, and empty events and calendar."""

    def write_load(rows, load_id=1):
        load_metadata = {"load_id": load_id, "loaded_at": timestamp_at_hour(load_id)}
        hotels = [
            {"id": hotel_id, "code": code, "name": f"{code.title()} Hotel"}
            for hotel_id, code in enumerate(["CITY", "HILL", "LAKE"], 1)
        ]
        staged = [
            row | load_metadata | {"row_id": row_id} for row_id, row in enumerate(rows)
        ]
        tables = {HOTELS: hotels, STAGING: staged, EVENTS: [], CALENDAR: []}
        return write_tables(tmp_path / f"load{load_id}", tables)

    return write_load


def index_by_event_code(df):
    return {row["event_code"]: row for row in collect_rows(df)}


def index_by_date(df):
    return {f"{row['event_date']:%m-%d}": row for row in collect_rows(df)}


def test_builds_events_and_calendar_from_example_load(spark, with_load, output):
    days = index_by_date(
        calendar.build_demand_calendar(spark, with_load(FIRST_LOAD), output.root)
    )
    stored = index_by_event_code(output.read(EVENTS.name))
    assert {
        code: (row["priority"], row["demand_tier"]) for code, row in stored.items()
    } == {
        "festival-week": (9, "HIGH"),
        "maintenance": (1, "HIGH"),
        "tech-expo": (6, "NORMAL"),
        "wedding-fair-w2-": (3, "LOW"),
        "backwards": (75, "HIGH"),
        "lull": (None, "HIGH"),
        "lull-2": (9, "HIGH"),
    }
    columns = (
        "demand_tier",
        "is_blackout",
        "fnb_adjust_type",
        "fnb_adjust_value",
        "allow_bot_discount",
    )
    assert {day: tuple(row[name] for name in columns) for day, row in days.items()} == {
        "10-20": ("HIGH", False, "PCT", 10, False),
        "10-21": ("HIGH", False, "PCT", 10, False),
        "10-22": ("HIGH", False, "PCT", 500, True),
        "10-23": ("HIGH", True, "ABS", 500, True),
        "10-31": ("LOW", False, None, None, False),
        "11-01": ("LOW", False, None, None, False),
        "12-01": ("HIGH", False, None, None, False),
    }
    assert days["10-23"]["source_codes"] == ["maintenance", "tech-expo"]


def test_second_load_preserves_ids_and_keeps_stale_days_until_rebuild(
    spark, with_load, output
):
    calendar.build_demand_calendar(spark, with_load(FIRST_LOAD), output.root)
    before = index_by_event_code(output.read(EVENTS.name))
    second_dir = with_load(SECOND_LOAD, load_id=2)
    days = index_by_date(calendar.build_demand_calendar(spark, second_dir, output.root))
    after = index_by_event_code(output.read(EVENTS.name))

    assert {code: row["id"] for code, row in after.items()} == {
        c: r["id"] for c, r in before.items()
    }
    expo = after["tech-expo"]
    assert (expo["created_at"], expo["updated_at"]) == (
        timestamp_at_hour(1),
        timestamp_at_hour(2),
    )
    assert expo["fnb_adjust_value"] is None
    assert {day for day, row in days.items() if not row["from_events"]} == {
        "10-21",
        "10-22",
    }
    assert len(days) == 8
    assert calendar.rebuild_demand_calendar(spark, second_dir, output.root).count() == 6


def test_options_override_default_priority_tier_and_adjustment_rules(
    spark, with_load, output
):
    calendar_df = calendar.build_demand_calendar(
        spark,
        with_load(FIRST_LOAD),
        output.root,
        clamp=True,
        keyword_columns=("priority", "timing", "event_name"),
        paired_adjustments=True,
        max_days=3,
    )
    stored = index_by_event_code(output.read(EVENTS.name))
    overlap_day = index_by_date(calendar_df)["10-22"]
    assert (stored["lull-2"]["priority"], stored["lull-2"]["demand_tier"]) == (0, "LOW")
    assert stored["wedding-fair-w2-"]["demand_tier"] == "HIGH"
    assert (overlap_day["fnb_adjust_type"], overlap_day["fnb_adjust_value"]) == (
        "PCT",
        10,
    )


def test_job_fails_when_date_range_exceeds_max_days(spark, with_load, output):
    with pytest.raises(Exception, match="longer than 2 days: festival-week"):
        calendar.build_demand_calendar(
            spark, with_load(FIRST_LOAD), output.root, max_days=2
        )
    assert not output.has(CALENDAR.name)


def test_strict_upsert_fails_on_invalid_rows_but_not_on_unknown_hotels(
    spark, with_load, output
):
    with pytest.raises(events.RejectedRowsError):
        events.upsert_demand_events(
            spark, with_load(SECOND_LOAD * 2, 2), output.root, strict=True
        )
    assert not output.has(EVENTS.name)
    assert (
        events.upsert_demand_events(spark, with_load(FIRST_LOAD), strict=True).count()
        == 7
    )


def test_upsert_assigns_new_ids_above_stored_max_and_is_idempotent(
    spark, tables, output
):
    merged_df = events.upsert_demand_events(spark, tables, output.root)
    expected = run_sql(
        tables, get_reference_sql("merged_events_without_ids")
    ).to_pylist()
    assert_same_rows(merged_df.drop("id"), expected)

    rows = collect_rows(merged_df)
    max_id = max(row["id"] for row in read_stored_rows(tables, EVENTS))
    assert len({row["id"] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row["id"] > max_id
            if row["stored_id"] is None
            else row["id"] == row["stored_id"]
        )

    rerun_df = events.upsert_demand_events(spark, tables, output.root)
    assert_same_rows(EVENTS.conform(rerun_df), EVENTS.conform(merged_df))


def test_quarantine_preserves_raw_values_of_rejected_rows(spark, messy, output):
    events.screen_staged_events(spark, messy, output.root)
    query = f"""
        SELECT staged.*, hotel_id, verdict
        FROM demand_events_source staged JOIN ({get_reference_sql("screen_staged_events")}) USING (row_id)
        WHERE verdict <> 'accepted'"""
    assert_same_rows(
        output.read(events.QUARANTINED_ROWS), run_sql(messy, query).to_pylist()
    )


def test_all_or_nothing_upsert_keeps_latest_rows_from_applied_loads(
    spark, messy, output
):
    report = collect_rows(
        events.upsert_events_all_or_nothing(spark, messy, output.root)
    )
    applied_ids = {load["load_id"] for load in report if load["status"] == "applied"}
    screened = run_sql(messy, get_reference_sql("screened_rows")).to_pylist()
    start_times = {}
    for row in sorted(screened, key=lambda row: row["loaded_at"]):
        start_times.setdefault(row["load_id"], row["loaded_at"])
    accepted = [
        row
        for row in screened
        if row["load_id"] in applied_ids and row["verdict"] == "accepted"
    ]
    accepted.sort(key=lambda row: (start_times[row["load_id"]], row["load_id"]))

    columns = (
        "hotel_id",
        "event_code",
        "event_name",
        "end_date",
        "priority_raw",
        "fnb_adjust_value",
    )
    expected = {
        (row["hotel_id"], row["event_code"]): {name: row[name] for name in columns}
        for row in read_stored_rows(messy, EVENTS) + accepted
    }
    assert_same_rows(output.read(EVENTS.name).select(*columns), list(expected.values()))
    rejected_ids = {
        row["load_id"] for row in collect_rows(output.read("offending_staged_rows"))
    }
    assert rejected_ids == start_times.keys() - applied_ids


def test_calendar_build_is_unaffected_by_interruption_and_row_order(
    spark, messy, output, tmp_path, stopped_before
):
    baseline = Source(spark, str(tmp_path / "unbroken"))
    calendar.build_demand_calendar(spark, messy, str(tmp_path / "unbroken"))
    tables = {
        table: read_stored_rows(messy, table)[::-1]
        for table in (STAGING, HOTELS, EVENTS, CALENDAR)
    }
    reversed_dir = write_tables(tmp_path / "backwards", tables)
    with stopped_before(CALENDAR.name):
        calendar.build_demand_calendar(spark, reversed_dir, output.root)
    calendar.build_demand_calendar(spark, reversed_dir, output.root)
    for table in (EVENTS, CALENDAR):
        assert_same_rows(Source(spark, output.root).read(table), baseline.read(table))


def test_staging_load_and_calendar_refresh_are_idempotent(spark, messy, output):
    staged_df = staging.load_staging(spark, messy, output.root)
    assert_same_rows(staging.load_staging(spark, output.root), staged_df)
    assert_same_rows(
        output.read("staging_profile"), staging.staging_profile(spark, messy)
    )
    first_df = calendar.refresh_demand_calendar(spark, messy, output.root)
    second_df = calendar.refresh_demand_calendar(spark, messy, output.root)
    assert_same_rows(CALENDAR.conform(second_df), CALENDAR.conform(first_df))


def test_incremental_refresh_matches_full_rebuild(spark, tables, output):
    changes_df = calendar.refresh_calendar_incrementally(spark, tables, output.root)
    build_sql = get_reference_sql("build_demand_calendar")
    expected = run_sql(
        tables, f"SELECT * EXCLUDE from_events FROM ({build_sql}) WHERE from_events"
    )
    refreshed_df = output.read(CALENDAR.name)
    assert_same_rows(refreshed_df, expected.to_pylist())
    assert_same_rows(
        calendar_upkeep.apply_changes(refreshed_df, changes_df), refreshed_df
    )


def test_incremental_refresh_diffs_against_previous_run(
    spark, with_load, output, stopped_before
):
    first_dir = with_load(FIRST_LOAD)
    second_dir = with_load(SECOND_LOAD, load_id=2)
    with stopped_before(EVENTS.name):
        calendar.refresh_calendar_incrementally(spark, first_dir, output.root)
    calendar.refresh_calendar_incrementally(spark, first_dir, output.root)
    changes = index_by_date(
        calendar.refresh_calendar_incrementally(spark, second_dir, output.root)
    )
    assert {day: row["change_type"] for day, row in changes.items()} == {
        "10-20": "update",
        "10-21": "delete",
        "10-22": "delete",
        "10-23": "update",
        "10-25": "insert",
    }
    assert calendar.calendar_drift(spark, output.root).isEmpty()


def test_blackout_discount_repair_is_complete_and_idempotent(spark, messy, output):
    repaired_ids = {
        row["id"]
        for row in collect_rows(
            calendar.repair_blackout_discounts(spark, messy, output.root)
        )
    }
    expected = [
        event | {"allow_bot_discount": False} if event["id"] in repaired_ids else event
        for event in read_stored_rows(messy, EVENTS)
    ]
    assert_same_rows(output.read(EVENTS.name), expected)
    upcoming_df = audits.filter_to_horizon(output.read(CALENDAR.name), Horizon())
    assert upcoming_df.filter(
        F.col("is_blackout") & F.col("allow_bot_discount")
    ).isEmpty()
    assert calendar.repair_blackout_discounts(spark, output.root).isEmpty()


def test_retiering_writes_only_reported_changes(spark, messy, output):
    changes = collect_rows(events.retier_events_by_keywords(spark, messy, output.root))
    new_tiers = {change["id"]: change["new_tier"] for change in changes}
    expected = [
        event | {"demand_tier": new_tiers.get(event["id"], event["demand_tier"])}
        for event in read_stored_rows(messy, EVENTS)
    ]
    assert_same_rows(output.read(EVENTS.name), expected)


def test_audit_report_writes_each_section_for_given_horizon_and_timings(
    spark, messy, output
):
    options = {
        "today": date(2025, 10, 3),
        "horizon_days": 1,
        "timings": ["day", "high tea"],
    }
    for summary in collect_rows(
        health.audit_report(spark, messy, output.root, **options)
    ):
        labels = [
            row["section"] for row in collect_rows(output.read(summary["section"]))
        ]
        assert labels == [summary["section"]] * summary["result_rows"]
    assert {
        row["expected_days"]
        for row in collect_rows(output.read("B5_calendar_completeness"))
    } == {2}
    assert set(index_by_date(output.read("B4_calendar_blackout_allows_discount"))) == {
        "10-03",
        "10-04",
    }
    invalid_timings = {
        row["timing"] for row in collect_rows(output.read("A4_events_timing_invalid"))
    }
    assert invalid_timings == {"", " day ", "Evening"}


def expected_runbook_totals(input_dir, temp_dir):
    """Compute expected runbook totals using plain CSV parsing and each stage's reference SQL."""
    staged = plain_sheets.staged_rows(input_dir)
    tables = {
        table: read_stored_rows(input_dir, table)
        for table in (HOTELS, EVENTS, CALENDAR)
    }
    before_dir = write_tables(temp_dir / "before", tables | {STAGING: staged})
    screened, merged, days = (
        run_sql(before_dir, get_reference_sql(name)).to_pylist()
        for name in (
            "screen_staged_events",
            "merged_events_without_ids",
            "build_demand_calendar",
        )
    )
    events_with_ids = [event | {"id": n} for n, event in enumerate(merged)]
    after_dir = write_tables(
        temp_dir / "after", tables | {EVENTS: events_with_ids, CALENDAR: days}
    )
    audit = run_sql(after_dir, get_reference_sql("audit_report")).to_pylist()
    return {row["section"]: row["findings"] for row in audit} | {
        "staged": len(staged),
        "accepted": sum(row["verdict"] == "accepted" for row in screened),
        "events_inserted": sum(event["merge_action"] == "inserted" for event in merged),
        "events": len(merged),
        "calendar_days": len(days),
    }


def collect_totals(df):
    return {row["item"]: row["total"] for row in collect_rows(df)}


def test_runbook_totals_match_reference(spark, tables, tmp_path):
    assert collect_totals(run_demand_runbook(spark, tables)) == expected_runbook_totals(
        tables, tmp_path
    )


def test_runbook_resumes_after_interruption_at_each_stage(
    spark, messy, output, tmp_path, stopped_before
):
    for table in (
        STAGING.name,
        events.QUARANTINED_ROWS,
        EVENTS.name,
        CALENDAR.name,
        "audit_summary",
    ):
        with stopped_before(table):
            run_demand_runbook(spark, messy, output.root)
    expected = expected_runbook_totals(messy, tmp_path)
    assert expected["events_inserted"] > 0
    assert collect_totals(run_demand_runbook(spark, messy, output.root)) == expected
    assert collect_totals(run_demand_runbook(spark, messy, output.root)) == expected
    next_run = run_demand_runbook(spark, messy, output.root, run_id="next")
    assert collect_totals(next_run) == expected | {"events_inserted": 0}


def test_runbook_starts_new_run_after_findings_are_repaired(spark, messy, tmp_path):
    tables = {
        table: read_stored_rows(messy, table)
        for table in (HOTELS, EVENTS, CALENDAR, UPLOADS)
    }
    data_dir = write_tables(tmp_path, tables)
    first_totals = collect_totals(run_demand_runbook(spark, data_dir, data_dir))
    calendar.repair_blackout_discounts(spark, data_dir, data_dir)
    second_totals = collect_totals(run_demand_runbook(spark, data_dir, data_dir))
    audit = dict(
        collect_sorted_tuples(
            health.audit_report(spark, data_dir), "section", "findings"
        )
    )
    day_count = Source(spark, data_dir).calendar.count()
    assert second_totals == first_totals | audit | {
        "events_inserted": 0,
        "calendar_days": day_count,
    }
    discount_section = "B4_calendar_blackout_allows_discount"
    assert second_totals[discount_section] < first_totals[discount_section]


def test_appended_batches_quarantine_each_bad_record_once(
    spark, messy, output, tmp_path
):
    files = plain_sheets.read_uploads(messy, EVENTS.name)
    first_dir, second_dir = (
        write_tables(tmp_path / f"{n}", {UPLOADS: files[n::2]}) for n in (0, 1)
    )
    for batch_dir in (first_dir, second_dir, second_dir, first_dir):
        staging.import_event_csvs(spark, batch_dir, output.root, append=True)
    records = plain_sheets.read_event_records(messy)
    bad_records = sorted(
        (r["file_id"], r["record_no"], r["error"]) for r in records if r["error"]
    )
    quarantine_df = output.read(staging.UNREADABLE_RECORDS)
    assert (
        collect_sorted_tuples(quarantine_df, "file_id", "record_no", "error")
        == bad_records
    )
    assert output.read(STAGING.name).count() == len(records) - len(bad_records)


def expected_repair_totals(input_dir):
    """Compute expected repair totals from the audit's reference SQL and the stored rows."""
    days = read_stored_rows(input_dir, CALENDAR)
    audit = run_sql(input_dir, get_reference_sql("audit_report")).to_pylist()
    return {row["section"]: row["findings"] for row in audit} | {
        "events": len(read_stored_rows(input_dir, EVENTS)),
        "calendar_days": len(days),
        "blackout_days": sum(bool(day["is_blackout"]) for day in days),
        "high_days": sum(day["demand_tier"] == "HIGH" for day in days),
    }


def test_repair_clears_critical_findings_after_interruptions_and_is_idempotent(
    spark, messy, output, tmp_path, stopped_before
):
    retained_ids = {
        row["id"]
        for row in collect_rows(resolve_event_overlaps(spark, messy))
        if row["kept"]
    }
    retained_events = [
        event | ({"allow_bot_discount": False} if event["is_blackout"] else {})
        for event in read_stored_rows(messy, EVENTS)
        if event["id"] in retained_ids
    ]
    expected_dir = write_tables(
        tmp_path / "wanted",
        {HOTELS: read_stored_rows(messy, HOTELS), EVENTS: retained_events},
    )
    days = run_sql(
        expected_dir, get_reference_sql("rebuild_demand_calendar")
    ).to_pylist()
    write_tables(tmp_path / "wanted", {CALENDAR: days})
    days += run_sql(
        expected_dir, f"FROM ({get_reference_sql('dense_calendar')}) WHERE is_filler"
    ).to_pylist()
    write_tables(tmp_path / "wanted", {CALENDAR: days})
    before = expected_repair_totals(messy)
    after = expected_repair_totals(expected_dir)
    assert all(before[name] > 0 == after[name] for name in health.CRITICAL_SECTIONS)

    for table in (EVENTS.name, repair.AUDIT_AFTER):
        with stopped_before(table):
            repair.repair_critical_findings(spark, messy, output.root)
    for initial_totals in (before, after):
        totals = collect_sorted_tuples(
            repair.repair_critical_findings(spark, messy, output.root)
        )
        assert totals == sorted(
            (item, initial_totals[item], after[item]) for item in after
        )
        for table in (EVENTS, CALENDAR):
            assert_same_rows(
                output.read(table.name), read_stored_rows(expected_dir, table)
            )
    removed_df = output.read(repair.REMOVED_EVENTS)
    expected_removed = [
        event
        for event in read_stored_rows(messy, EVENTS)
        if event["id"] not in retained_ids
    ]
    assert_same_rows(EVENTS.conform(removed_df), expected_removed)
    reasons = {row["reason"] for row in collect_rows(removed_df)}
    assert reasons == {"missing_hotel", "unknown_hotel", "reversed_range", "overlap"}


def test_runbook_reads_raw_csv_files_and_creates_missing_tables(spark, messy, tmp_path):
    data_dir = write_tables(tmp_path, {HOTELS: read_stored_rows(messy, HOTELS)})
    (tmp_path / "uploads").mkdir()
    for index, file in enumerate(plain_sheets.read_uploads(messy, EVENTS.name)):
        (tmp_path / "uploads" / f"{index}_demand_events.csv").write_bytes(
            file["body"].encode()
        )
    totals = collect_totals(run_demand_runbook(spark, data_dir, data_dir))
    assert totals["staged"] == sum(
        not row["error"] for row in plain_sheets.read_event_records(messy)
    )
    assert (
        totals["events"]
        == totals["events_inserted"]
        == Source(spark, data_dir).events.count()
        > 0
    )
