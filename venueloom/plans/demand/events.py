"""Validate staged rows and merge them into the events table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venueloom.operators import events, history, screening, staging
from venueloom.schemas import EVENT_ATTRIBUTE_COLUMNS, EVENTS
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

STAGED_VERSIONS = "staged_event_versions"
QUARANTINED_ROWS = "quarantined_staged_rows"


class RejectedRowsError(ValueError):
    """Raised when a strict merge finds staged rows with fatal validation errors."""


def stage_versions(
    staged: DataFrame,
    hotels: DataFrame,
    output: Warehouse,
    tag: str | None = None,
    *,
    clamp: bool = False,
    keyword_columns: Sequence[str] = screening.PRIORITY_ONLY,
    strict: bool = False,
) -> DataFrame:
    """Validate staged rows, then write and return the latest valid version of each event.

    Rejected rows are written to the quarantine table.
    """
    rows = staging.clamp_priorities(staged) if clamp else staged
    validated = screening.validate_staged_loads(rows, hotels)
    versions = events.get_latest_versions(
        screening.accepted(validated), keyword_columns=keyword_columns
    )
    rejected = screening.select_quarantined_rows(validated)
    written = output.replace_all(
        {STAGED_VERSIONS: versions, QUARANTINED_ROWS: rejected}, tag
    )
    if strict and not written[QUARANTINED_ROWS].filter(events.is_fatal_row()).isEmpty():
        raise RejectedRowsError(
            f"No event was changed; see {output.root}/{QUARANTINED_ROWS}."
        )
    return written[STAGED_VERSIONS]


def clean_staged_events(
    spark: SparkSession,
    source_dir: str,
    *,
    keyword_columns: Sequence[str] = screening.PRIORITY_ONLY,
) -> DataFrame:
    """Preview a merge by converting every staged row to the events table's format."""
    cleaned = screening.clean_events(Source(spark, source_dir).staged, keyword_columns)
    return cleaned.select(
        "row_id", "event_code", *EVENT_ATTRIBUTE_COLUMNS, "priority_overflow"
    )


def resolve_staged_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged row's matching hotels, or why it is unmatched and would be dropped."""
    source = Source(spark, source_dir)
    resolved = screening.resolve_hotels(source.staged, source.hotels)
    return resolved.select("row_id", "hotel_id", "resolution")


def screen_staged_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result for every staged row and quarantine the rejected rows."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    validated = screening.validate_staged_loads(source.staged, source.hotels)
    output.replace(QUARANTINED_ROWS, screening.select_quarantined_rows(validated))
    return validated.select("row_id", "hotel_id", "load_id", "event_code", "verdict")


def recurring_event_collisions(
    spark: SparkSession, source_dir: str, *, min_days_apart: int = 180
) -> DataFrame:
    """Find recurring events whose occurrences collide on the merge key.

    Each year needs its own event code, or a merge will keep at most one occurrence.
    """
    source = Source(spark, source_dir)
    valid_rows = screening.accepted(
        screening.validate_staged_rows(source.staged, source.hotels)
    )
    return events.find_key_collisions(source.events, valid_rows, min_days_apart)


def upsert_demand_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    clamp: bool = False,
    keyword_columns: Sequence[str] = screening.PRIORITY_ONLY,
    strict: bool = False,
) -> DataFrame:
    """Upsert valid staged rows into the events table and quarantine the rest.

    `clamp` first clamps priorities to their bounds. With `strict`, any invalid row other than one
    with no matching hotel fails the job before the events are modified. Later runs with the same
    `output_dir` merge into the events already written there, so ids remain stable.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    versions = stage_versions(
        source.staged,
        source.hotels,
        output,
        clamp=clamp,
        keyword_columns=keyword_columns,
        strict=strict,
    )
    return output.replace(
        EVENTS.name, events.merge_events(source.latest(EVENTS, output), versions)
    )


def upsert_events_all_or_nothing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert only the loads with no fatal errors, in load order, and return per-load results."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    existing = source.latest(EVENTS, output)
    validated = screening.validate_staged_loads(source.staged, source.hotels)
    rejected = output.replace(
        QUARANTINED_ROWS, screening.select_quarantined_rows(validated)
    )
    resolved = screening.resolve_hotels(source.staged, source.hotels)
    written = output.replace_all(
        {
            "load_verdicts": events.validate_loads(source.staged, resolved, rejected),
            "offending_staged_rows": rejected.filter(events.is_fatal_row()),
        }
    )
    loads = written["load_verdicts"]
    applied = events.filter_applied_loads(screening.accepted(validated), loads)
    versions = output.replace(
        STAGED_VERSIONS, events.get_latest_versions(applied, events.LOAD_ORDER)
    )
    output.replace(EVENTS.name, events.merge_events(existing, versions))
    return events.with_upsert_counts(loads, versions, existing)


def retier_events_by_keywords(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set events with a keyword in their timing or name to the top tier and return the changes."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    existing = source.latest(EVENTS, output)
    output.replace(EVENTS.name, events.retier_events(existing))
    return events.find_tier_changes(existing)


def event_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a versioned history of changes to each staged event's dates, tier or blackout flag."""
    source = Source(spark, source_dir)
    validated = screening.validate_staged_loads(source.staged, source.hotels)
    return history.build_event_history(screening.accepted(validated))
