"""Streaming ingestion of uploaded event sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from venueloom.operators import screening, staging
from venueloom.plans.demand.staging import UNREADABLE_RECORDS, next_row_id
from venueloom.schemas import EVENTS, STAGING, UPLOADS, Table
from venueloom.session import checkpoint_to_scratch, run_concurrently
from venueloom.sources import sheets
from venueloom.sources.files import Location
from venueloom.sources.tables import Source
from venueloom.sources.uploads import read_files
from venueloom.sources.warehouse import Warehouse
from venueloom.streaming.demand import (
    SHEET_EVENTS,
    merge_batch,
    open_events_and_calendar,
)
from venueloom.streaming.keyed_table import KeyedTable
from venueloom.streaming.runner import (
    MIN_BATCHES,
    UnsupportedSourceChangeError,
    read_table_stream,
    make_batch_tag,
    run_available_now,
    build_rate_limited_reader,
    build_checkpointed_writer,
)

MANIFEST = Table(
    "event_file_manifest",
    {
        "file_id": "bigint",
        "file_path": "string",
        "staged_rows": "bigint",
        "rejected_rows": "bigint",
        "min_start_date": "date",
        "max_end_date": "date",
    },
)


def _import_files(files: DataFrame, output: Warehouse, tag: str) -> DataFrame:
    """Stage valid records, quarantine rejected ones and add the files to the manifest.

    Returns the staged rows.
    """
    records = checkpoint_to_scratch(sheets.read_event_sheets(files))
    staged = staging.to_staging_rows(
        sheets.get_valid_records(records), next_row_id(output)
    )
    return run_concurrently(
        output.spark,
        lambda: output.append(STAGING.name, staged, tag),
        lambda: output.append(
            UNREADABLE_RECORDS, sheets.get_rejected_records(records), tag
        ),
        lambda: output.append(
            MANIFEST.name, staging.build_file_manifest(files, records), tag
        ),
    )[0]


def build_staging_writer(uploads: DataFrame, output: Warehouse) -> DataStreamWriter:
    """Build a writer that imports each event file from a stream of uploads into staging."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        _import_files(files, output, make_batch_tag(MANIFEST.name, batch_id))

    event_files = sheets.filter_by_kind(uploads, EVENTS.name)
    return build_checkpointed_writer(event_files, output, MANIFEST.name, process_batch)


def build_calendar_writer(
    uploads: DataFrame,
    hotels: DataFrame,
    output: Warehouse,
    events: KeyedTable,
    calendar: KeyedTable,
) -> DataStreamWriter:
    """Build a writer that stages and merges each file, as one load, into `events` and `calendar`."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        staged = _import_files(files, output, make_batch_tag(events.name, batch_id))
        validated_df = screening.validate_staged_loads(staged, hotels)
        merge_batch(
            validated_df, batch_id, output, events, calendar, tie_breaker="load_id"
        )

    event_files = sheets.filter_by_kind(uploads, EVENTS.name)
    return build_checkpointed_writer(event_files, output, events.name, process_batch)


def _check_no_overwritten_sheets(output: Warehouse, folder: str) -> None:
    """Raise if an imported sheet was overwritten; Spark reads each path once and would miss it."""
    manifest = output.read(MANIFEST.name)
    current_files = read_files(output.spark.read, folder)
    known_files = current_files.join(manifest, "file_path", "left_semi")
    modified_files = known_files.join(manifest, "file_id", "left_anti")
    if first_modified := modified_files.select("file_path").first():
        raise UnsupportedSourceChangeError(
            f"{first_modified[0]} has changed since its import; give it a new name."
        )


def stream_sheets_to_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Ingest event CSVs from a folder into the staging, events and calendar tables.

    `sheets_dir` defaults to `uploads` in the source folder. Each event takes its attributes from
    the latest upload, regardless of arrival order, with ties broken by the highest file ID.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    events, calendar = open_events_and_calendar(output, SHEET_EVENTS, source.events)
    folder = sheets_dir or source.uploads_folder
    if sheets_dir or Location(spark, folder).exists():
        uploads = read_files(build_rate_limited_reader(spark, folder, batches), folder)
        run_available_now(
            build_calendar_writer(uploads, source.hotels, output, events, calendar)
        )
    calendar_df, _ = run_concurrently(spark, calendar.fold, events.fold)
    if output.has(MANIFEST.name, make_batch_tag(events.name, 0)):
        _check_no_overwritten_sheets(output, folder)
    return calendar_df


def stream_event_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Import each new event sheet exactly once and return the manifest of all imported sheets."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    run_available_now(
        build_staging_writer(
            read_table_stream(source, UPLOADS, output, batches), output
        )
    )
    return (
        output.read(MANIFEST.name)
        if output.has(MANIFEST.name)
        else MANIFEST.empty(spark)
    )
