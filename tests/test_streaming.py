"""Streaming jobs must match their reference SQL despite out-of-order input and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_sheets
from tests.helpers import (
    INPUT_TABLES,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    group_rows,
    timestamp_at_hour,
    collect_rows,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)
from venueloom.jobs import all_jobs, get_reference_sql
from venueloom.plans.demand.staging import UNREADABLE_RECORDS
from venueloom.schemas import CALENDAR, ENQUIRIES, EVENTS, HOTELS, STAGING, UPLOADS
from venueloom.sources.tables import Source
from venueloom.sources.uploads import read_files
from venueloom.sources.warehouse import Warehouse
from venueloom.streaming import keyed_table
from venueloom.streaming.demand import stream_upsert_events
from venueloom.streaming.enquiries import stream_enquiry_pace, stream_quote_enquiries
from venueloom.streaming.event_files import (
    MANIFEST,
    stream_event_files,
    stream_sheets_to_calendar,
)
from venueloom.streaming.keyed_table import KeyedTable
from venueloom.streaming.runner import (
    UnsupportedSourceChangeError,
    read_table_stream,
    run_available_now,
    compute_files_per_batch,
    build_rate_limited_reader,
    build_checkpointed_writer,
)
from venueloom.streaming.timers import FIRED_TIMERS, TIMERS, stream_sla_timers

STREAMED_TABLES = (STAGING, ENQUIRIES, UPLOADS)
QUARANTINE_TABLES = {
    "stream_upsert_events": "current_events_quarantine",
    "stream_demand_calendar": "calendar_events_quarantine",
}


class StreamingSource:
    """A copy of the messy dataset whose streamed tables are delivered in three shuffled parts."""

    def __init__(self, messy, path):
        static_tables = {
            table: read_stored_rows(messy, table)
            for table in INPUT_TABLES
            if table not in STREAMED_TABLES
        }
        self.folder = write_tables(path, static_tables)
        self._parts = {}
        for table in STREAMED_TABLES:
            rows = read_stored_rows(messy, table)
            Random(5).shuffle(rows)
            (path / f"{table.name}.parquet").mkdir()
            self._parts[table] = [
                make_arrow_table(table, rows[part::3]) for part in range(3)
            ]

    def deliver(self, *parts, tables=STREAMED_TABLES):
        for table in tables:
            for part in parts:
                path = f"{self.folder}/{table.name}.parquet/{part}.parquet"
                pq.write_table(self._parts[table][part], path)


@pytest.fixture
def inbox(messy, tmp_path):
    return StreamingSource(messy, tmp_path / "inbox")


def expected_rows(folder, job_name):
    return run_sql(folder, get_reference_sql(job_name)).to_pylist()


def count_invalid_rows(folder):
    verdicts = [row["verdict"] for row in expected_rows(folder, "screen_staged_events")]
    return sum(verdict not in ("accepted", "repeated_key") for verdict in verdicts)


@pytest.mark.parametrize(
    ("name", "doomed_table"),
    [
        ("stream_upsert_events", "current_events_updates"),
        ("stream_demand_calendar", "demand_calendar_by_hotel_updates"),
        ("stream_quote_enquiries", "enquiry_answers"),
        ("stream_enquiry_pace", "enquiry_pace_updates"),
        ("stream_sla_timers", TIMERS),
        ("stream_blackout_alerts", "blackout_alerts_updates"),
    ],
)
def test_stream_handles_late_data_and_recovers_from_failure(
    spark, messy, inbox, output, stopped_before, monkeypatch, name, doomed_table
):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 2)
    job = all_jobs()[name]
    inbox.deliver(0)
    job(spark, inbox.folder, output.root)
    inbox.deliver(1, 2)
    with stopped_before(doomed_table, nth=2):
        job(spark, inbox.folder, output.root)
    assert_same_rows(job(spark, inbox.folder, output.root), expected_rows(messy, name))
    assert_same_rows(job(spark, inbox.folder, output.root), expected_rows(messy, name))

    if name in QUARANTINE_TABLES:
        assert output.read(QUARANTINE_TABLES[name]).count() == count_invalid_rows(messy)


def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, messy, inbox, output, monkeypatch
):
    original_apply = KeyedTable.apply

    def apply_then_fail(*args):
        original_apply(*args)
        raise RuntimeError("stopped by the test")

    inbox.deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "apply", apply_then_fail)
        stream_enquiry_pace(spark, inbox.folder, output.root)
    counts_df = stream_enquiry_pace(spark, inbox.folder, output.root)
    assert_same_rows(counts_df, expected_rows(messy, "stream_enquiry_pace"))


def test_enquiries_are_deduplicated_across_restarts(spark, messy, inbox, output):
    assert stream_quote_enquiries(spark, inbox.folder, output.root).isEmpty()
    for part in range(3):
        inbox.deliver(part)
        answers_df = stream_quote_enquiries(spark, inbox.folder, output.root)
    assert_same_rows(answers_df, expected_rows(messy, "stream_quote_enquiries"))


@pytest.mark.parametrize("sides", [(ENQUIRIES, STAGING), (STAGING, ENQUIRIES)])
def test_alerts_are_independent_of_stream_arrival_order(
    spark, messy, inbox, output, sides
):
    for side in sides:
        inbox.deliver(0, 1, 2, tables=[side])
        alerts_df = all_jobs()["stream_blackout_alerts"](
            spark, inbox.folder, output.root
        )
    assert_same_rows(alerts_df, expected_rows(messy, "stream_blackout_alerts"))


def test_timers_stay_pending_until_due(spark, messy, output, stopped_before):
    expected = expected_rows(messy, "stream_sla_timers")
    due_early = [
        timer for timer in expected if timer["due_at"] <= timestamp_at_hour(-48)
    ]
    assert 0 < len(due_early) < len(expected)
    assert_same_rows(
        stream_sla_timers(spark, messy, output.root, now=timestamp_at_hour(-48)),
        due_early,
    )
    with stopped_before(FIRED_TIMERS, nth=2):
        stream_sla_timers(spark, messy, output.root)
    assert_same_rows(stream_sla_timers(spark, messy, output.root), expected)


def expected_manifest(folder):
    records_by_file = group_rows(plain_sheets.read_event_records(folder), "file_id")
    for file in plain_sheets.read_uploads(folder, "demand_events"):
        records = records_by_file.get((file["file_id"],), [])
        yield {
            "file_id": file["file_id"],
            "file_path": file["file_path"],
            "staged_rows": sum(not record["error"] for record in records),
            "rejected_rows": sum(bool(record["error"]) for record in records),
            "min_start_date": min(
                {record["start_date"] for record in records} - {None}, default=None
            ),
            "max_end_date": max(
                {record["end_date"] for record in records} - {None}, default=None
            ),
        }


def test_single_file_table_is_streamed_in_multiple_batches(spark, sample, output):
    assert_same_rows(
        stream_event_files(spark, sample, output.root), list(expected_manifest(sample))
    )
    assert len(output.current_folders(MANIFEST.name)) > 1


def assert_imported_once(folder, warehouse):
    manifest = list(expected_manifest(folder))
    row_ids = [row["row_id"] for row in collect_rows(warehouse.read(STAGING.name))]
    assert (
        len(row_ids)
        == len(set(row_ids))
        == sum(file["staged_rows"] for file in manifest)
    )
    assert warehouse.read(UNREADABLE_RECORDS).count() == sum(
        file["rejected_rows"] for file in manifest
    )


def test_files_are_imported_exactly_once_after_failure(
    spark, messy, inbox, output, stopped_before
):
    inbox.deliver(0, 1, 2)
    with stopped_before(MANIFEST.name, nth=2):
        stream_event_files(spark, inbox.folder, output.root, batches=3)
    assert_same_rows(
        stream_event_files(spark, inbox.folder, output.root),
        list(expected_manifest(messy)),
    )
    assert_imported_once(messy, output)


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_event_files", UPLOADS), ("stream_enquiry_pace", ENQUIRIES)],
)
def test_stream_picks_up_rows_added_to_single_file(
    spark, messy, output, tmp_path, name, table
):
    tables = {table: read_stored_rows(messy, table) for table in INPUT_TABLES}
    for rows in (tables[table][::2], tables[table], tables[table][::-1]):
        folder = write_tables(tmp_path / "growing", tables | {table: rows})
        result_df = all_jobs()[name](spark, folder, output.root)
    if table is UPLOADS:
        assert_same_rows(result_df, list(expected_manifest(messy)))
        assert_imported_once(messy, output)
    else:
        assert_same_rows(result_df, expected_rows(messy, name))


@pytest.mark.parametrize("beside_a_folder", [True, False])
def test_stream_picks_up_appends_to_warehouse_table(
    spark, messy, inbox, output, tmp_path, beside_a_folder
):
    static_tables = {
        table: read_stored_rows(messy, table) for table in (HOTELS, EVENTS)
    }
    folder = (
        inbox.folder
        if beside_a_folder
        else write_tables(tmp_path / "alone", static_tables)
    )
    inbox.deliver(0)
    for half in (0, 1):
        staging_df = make_dataframe(
            spark, STAGING, read_stored_rows(messy, STAGING)[half::2]
        )
        Warehouse(spark, folder).append(STAGING.name, staging_df)
        result_df = stream_upsert_events(
            spark, folder, output.root, batches=1, fold=beside_a_folder
        )
    assert_same_rows(result_df, expected_rows(messy, "stream_upsert_events"))
    assert output.read(
        QUARANTINE_TABLES["stream_upsert_events"]
    ).count() == count_invalid_rows(messy)


def test_unsupported_source_changes_raise(spark, messy, inbox, output):
    source = Source(spark, inbox.folder)
    staging_df = make_dataframe(spark, STAGING, read_stored_rows(messy, STAGING))
    read_table_stream(source, STAGING, output, 1)
    Warehouse(spark, inbox.folder).replace(STAGING.name, staging_df)
    with pytest.raises(UnsupportedSourceChangeError, match="superseded"):
        read_table_stream(source, STAGING, output, 1)

    fresh_output = Warehouse(spark)
    read_table_stream(source, STAGING, fresh_output, 1)
    Warehouse(spark, inbox.folder).replace(
        STAGING.name, staging_df.withColumn("notes", F.lit("edited"))
    )
    with pytest.raises(UnsupportedSourceChangeError, match="changed or removed"):
        read_table_stream(source, STAGING, fresh_output, 1)


def test_sheets_to_calendar_handles_out_of_order_files_and_recovers_from_failure(
    spark, messy, output, tmp_path, stopped_before
):
    tables = {table: read_stored_rows(messy, table) for table in (HOTELS, EVENTS)}
    extra_tables = {STAGING: plain_sheets.staged_rows(messy), CALENDAR: []}
    folder = write_tables(tmp_path / "source", tables | extra_tables)
    landing_dir = tmp_path / "source" / "uploads"
    landing_dir.mkdir()

    def write_sheets(files):
        for file in files:
            name = f"{file['file_id']}_{file['uploaded_at']:%Y%m%dT%H%M%SZ}_demand_events.csv"
            (landing_dir / name).write_bytes(file["body"].encode())

    files = plain_sheets.read_uploads(messy, EVENTS.name)
    write_sheets(files[len(files) // 2 :])
    with stopped_before(f"{CALENDAR.name}_updates", nth=2):
        stream_sheets_to_calendar(spark, folder, output.root)
    write_sheets(files[: len(files) // 2])
    calendar_df = stream_sheets_to_calendar(spark, folder, output.root, batches=1)

    query = f"SELECT * EXCLUDE from_events FROM ({get_reference_sql('build_demand_calendar')})"
    assert_same_rows(calendar_df, run_sql(folder, query).to_pylist())
    assert_imported_once(messy, output)
    verdicts = [row["verdict"] for row in expected_rows(folder, "screen_staged_events")]
    rejected = sorted((verdict,) for verdict in verdicts if verdict != "accepted")
    assert (
        collect_sorted_tuples(output.read("sheet_events_quarantine"), "verdict")
        == rejected
    )
    with pytest.raises(ValueError, match="Another stream"):
        all_jobs()["stream_demand_calendar"](spark, folder, output.root)


def test_small_file_backlog_is_read_in_requested_number_of_batches(
    spark, output, tmp_path
):
    landing_dir = tmp_path / "watched"
    landing_dir.mkdir()
    for prefix in ["_hidden", *range(600)]:
        (landing_dir / f"{prefix}_demand_events.csv").write_text("hotel_code\nLAKE")
    uploads_df = read_files(
        build_rate_limited_reader(spark, str(landing_dir), 2), str(landing_dir)
    )
    batch_sizes = []
    run_available_now(
        build_checkpointed_writer(
            uploads_df,
            output,
            "sizes",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert batch_sizes == [300, 300]


@pytest.mark.parametrize(
    ("files", "total_bytes", "batches", "expected"),
    [
        (0, 0, 2, 1),
        (4, 40, 3, 1),
        (90_000, 10**9, 2, 45_000),
        (90_000, 90_000 * 2**27, 2, 256),
    ],
)
def test_files_per_batch_is_capped_by_byte_limit(files, total_bytes, batches, expected):
    assert compute_files_per_batch(files, total_bytes, batches) == expected


def test_overwriting_imported_sheet_raises(spark, empty, output, tmp_path):
    sheet = tmp_path / "watched" / "LAKE_demand_events.csv"
    sheet.parent.mkdir()
    sheet.write_text("hotel_code\nLAKE")
    stream_sheets_to_calendar(spark, empty, output.root, sheets_dir=str(sheet.parent))
    sheet.write_text("hotel_code\nHILL")
    with pytest.raises(UnsupportedSourceChangeError, match=sheet.name):
        stream_sheets_to_calendar(
            spark, empty, output.root, sheets_dir=str(sheet.parent)
        )


def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 2)
    rng, expected = Random(2), {0: 1}
    initial_df = spark.createDataFrame(list(expected.items()), "key int, value int")
    table = KeyedTable(output, "values", ["key"], initial_df)
    for batch_id in range(6):
        changes = {key: rng.choice([None, batch_id]) for key in rng.sample(range(5), 3)}
        changes_df = spark.createDataFrame(list(changes.items()), initial_df.schema)
        for _ in ("first attempt", "replay"):
            table.apply(batch_id, changes_df, deleted=F.col("value").isNull())
        assert dict(table.read(before_batch=batch_id).collect()) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert sorted(table.fold().collect()) == sorted(expected.items())
