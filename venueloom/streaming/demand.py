"""Incrementally update the events and calendar tables from a stream of staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from venueloom.operators import screening
from venueloom.operators.calendar import derive_calendar
from venueloom.operators.calendar_upkeep import find_affected_days, calendar_changes
from venueloom.operators.events import EVENT_KEY, get_latest_versions
from venueloom.schemas import CALENDAR, EVENT_ATTRIBUTE_COLUMNS, STAGING
from venueloom.session import run_concurrently
from venueloom.sources import months
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse
from venueloom.streaming.keyed_table import KeyedTable
from venueloom.streaming.runner import (
    MIN_BATCHES,
    read_table_stream,
    make_batch_tag,
    run_available_now,
    build_checkpointed_writer,
)

# Each job has its own events table so that jobs can share an output folder.
CURRENT_EVENTS = "current_events"
CALENDAR_EVENTS = "calendar_events"
SHEET_EVENTS = "sheet_events"


def open_events_table(
    output: Warehouse, name: str, initial_events: DataFrame
) -> KeyedTable:
    """Open a stream's events table. `source_row_id` is null until a staged row is upserted."""
    null_row_id = F.lit(None).cast("bigint").alias("source_row_id")
    return KeyedTable(
        output,
        name,
        EVENT_KEY,
        initial_events.select(
            *EVENT_KEY, *EVENT_ATTRIBUTE_COLUMNS, "updated_at", null_row_id
        ),
    )


def _filter_stale_versions(versions: DataFrame, current_events: DataFrame) -> DataFrame:
    """Drop incoming versions that are no newer than a version the stream has already upserted."""
    version_order = F.struct("updated_at", "source_row_id")
    upserted_events = current_events.filter(F.col("source_row_id").isNotNull())
    return (
        versions.withColumnsRenamed(
            {"loaded_at": "updated_at", "row_id": "source_row_id"}
        )
        .join(
            upserted_events.select(*EVENT_KEY, version_order.alias("held")),
            EVENT_KEY,
            "left",
        )
        .filter(F.col("held").isNull() | (version_order > F.col("held")))
        .select(current_events.columns)
    )


def merge_batch(
    validated_df: DataFrame,
    batch_id: int,
    output: Warehouse,
    events: KeyedTable,
    calendar: KeyedTable | None,
    tie_breaker: str = "row_id",
) -> None:
    """Upsert valid rows into `events` and, if given, update the affected days in `calendar`.

    Among versions with the same load time, the highest `tie_breaker` wins. A replayed batch derives
    its calendar changes from the already committed event changes, so the two tables always end up
    consistent.
    """
    tag = make_batch_tag(events.name, batch_id)
    latest_versions = get_latest_versions(
        screening.accepted(validated_df).withColumn("row_id", F.col(tie_breaker))
    )
    incoming_versions, _ = run_concurrently(
        output.spark,
        lambda: output.replace(f"{events.name}_batch", latest_versions, tag),
        lambda: output.append(
            f"{events.name}_quarantine",
            screening.select_quarantined_rows(validated_df),
            tag,
        ),
    )
    old_versions = events.read(incoming_versions, batch_id)
    new_versions = events.apply(
        batch_id, _filter_stale_versions(incoming_versions, old_versions)
    )
    if calendar is not None and not calendar.has_batch(batch_id):
        affected_days = find_affected_days(old_versions, new_versions)
        old_days = calendar.read(
            affected_days, in_months=months.partition_filter_for_days(affected_days)
        )
        changes = calendar_changes(
            affected_days, old_days, events.read(before_batch=batch_id), new_versions
        )
        calendar.apply(batch_id, changes, deleted=F.col("change_type") == "delete")


def build_events_writer(
    staged: DataFrame,
    hotels: DataFrame,
    output: Warehouse,
    events: KeyedTable,
    calendar: KeyedTable | None = None,
) -> DataStreamWriter:
    """Build a writer that merges each batch, validating per row because a load may span batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            screening.validate_staged_rows(batch_df, hotels),
            batch_id,
            output,
            events,
            calendar,
        )

    return build_checkpointed_writer(staged, output, events.name, process_batch)


def open_events_and_calendar(
    output: Warehouse, name: str, initial_events: DataFrame
) -> list[KeyedTable]:
    """Open a stream's events table and its derived calendar, which only one stream may write."""
    if any(
        output.has(other) for other in (CALENDAR_EVENTS, SHEET_EVENTS) if other != name
    ):
        raise ValueError(f"Another stream already keeps the calendar in {output.root}.")
    return run_concurrently(
        output.spark,
        lambda: open_events_table(output, name, initial_events),
        lambda: KeyedTable(
            output, CALENDAR.name, CALENDAR.key, derive_calendar(initial_events)
        ),
    )


def stream_upsert_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
    fold: bool = True,
) -> DataFrame:
    """Upsert the most recently loaded version of each event, regardless of arrival order.

    `fold=False` skips the final compaction and writes only change sets; the result is the same.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    staged, events = run_concurrently(
        spark,
        lambda: read_table_stream(source, STAGING, output, batches),
        lambda: open_events_table(output, CURRENT_EVENTS, source.events),
    )
    run_available_now(build_events_writer(staged, source.hotels, output, events))
    return events.fold() if fold else events.read()


def stream_demand_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
    fold: bool = True,
) -> DataFrame:
    """Update events and their calendar, retracting days when an event is moved or shortened.

    `fold=False` skips the final compaction and writes only change sets; the result is the same.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    staged, (events, calendar) = run_concurrently(
        spark,
        lambda: read_table_stream(source, STAGING, output, batches),
        lambda: open_events_and_calendar(output, CALENDAR_EVENTS, source.events),
    )
    run_available_now(
        build_events_writer(staged, source.hotels, output, events, calendar)
    )
    return (
        run_concurrently(spark, calendar.fold, events.fold)[0]
        if fold
        else calendar.read()
    )
