"""Ingest hotel event sheets into staging and run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.operators import similarity, staging
from venueloom.schemas import EVENT_SHEET, STAGING
from venueloom.session import checkpoint_to_scratch, run_concurrently
from venueloom.sources import sheets
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

UNREADABLE_RECORDS = "unreadable_event_records"


def next_row_id(output: Warehouse) -> int:
    """Return the next unused staging row id in `output`; ids increase with each write."""
    for folder in reversed(output.current_folders(STAGING.name)):
        batch = output.spark.read.schema(STAGING.ddl).parquet(folder)
        if (max_row_id := batch.agg(F.max("row_id")).first()[0]) is not None:
            return max_row_id + 1
    return 1


def import_event_csvs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    append: bool = False,
) -> DataFrame:
    """Load all uploaded event sheets into staging and quarantine unparseable records.

    Both tables are overwritten by default. With `append`, only files they do not already contain
    are added. Returns every record with its typed values or its `error`.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    records = checkpoint_to_scratch(sheets.read_event_sheets(source.uploads))

    def write_staging() -> DataFrame:
        valid_records = sheets.get_valid_records(records)
        if not (append and output.has(STAGING.name)):
            return output.replace(STAGING.name, staging.to_staging_rows(valid_records))
        staged = output.read(STAGING.name, STAGING.ddl)
        new_records = valid_records.join(
            staged, F.col("file_id") == F.col("load_id"), "left_anti"
        )
        return output.append(
            STAGING.name, staging.to_staging_rows(new_records, next_row_id(output))
        )

    def write_quarantine() -> DataFrame:
        rejected_records = sheets.get_rejected_records(records)
        if append:
            return output.append_new(UNREADABLE_RECORDS, rejected_records, ["file_id"])
        return output.replace(UNREADABLE_RECORDS, rejected_records)

    run_concurrently(spark, write_staging, write_quarantine)
    return records.select("file_id", "record_no", "error", *EVENT_SHEET.columns)


def load_staging(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite staging with normalized rows and write its profile and reversed date ranges."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    staged = output.replace(STAGING.name, staging.normalize(source.staged))
    output.replace_all(
        {
            "staging_profile": staging.profile(staged),
            "staging_bad_ranges": staging.bad_ranges(staged),
        }
    )
    return staged


def clamp_staging_priority(
    spark: SparkSession,
    source_dir: str,
    *,
    bounds: tuple[int, int] = policy.PRIORITY_BOUNDS,
) -> DataFrame:
    """Return every staged priority, with out-of-range integers clamped to `bounds`."""
    clamped = staging.clamp_priorities(Source(spark, source_dir).staged, bounds)
    return clamped.select("row_id", "priority", "clamped")


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count, date span and reversed range count per raw hotel code.

    Use this to verify that every sheet was loaded.
    """
    return staging.profile(Source(spark, source_dir).staged)


def staging_bad_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staged rows whose start date is after their end date, for the hotels to correct."""
    return staging.bad_ranges(Source(spark, source_dir).staged)


def staging_misread_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find priorities and adjustments that a merge would silently misparse, e.g. `7.5` as 75."""
    return staging.find_misparsed_values(Source(spark, source_dir).staged)


def suggest_hotel_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the closest hotel match and the affected row count for each unknown staged code."""
    source = Source(spark, source_dir)
    return similarity.suggest_hotel_codes(source.staged, source.hotels)
