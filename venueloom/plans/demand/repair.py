"""Audit the demand tables, repair critical findings and audit the result."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon
from venueloom.operators import repairs
from venueloom.plans.audits.health import build_audit_sections, summarize_sections
from venueloom.policy import HORIZON_DAYS, TIERS, TODAY
from venueloom.schemas import CALENDAR, EVENTS
from venueloom.session import checkpoint_to_scratch, run_concurrently
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse, make_deterministic_tag

AUDIT_BEFORE = "audit_before_repair"
AUDIT_AFTER = "audit_after_repair"
REMOVED_EVENTS = "removed_events"


def _build_audit_summary(
    events: DataFrame, days: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Build the audit summary with four additional rows for event and calendar row counts."""
    count_sections = {
        "events": events,
        "calendar_days": days,
        "blackout_days": days.filter("is_blackout"),
        "high_days": days.filter(F.col("demand_tier") == TIERS[-1]),
    }
    return summarize_sections(
        build_audit_sections(events, days, hotels, horizon, for_summary_only=True)
        | count_sections
    )


def _find_interrupted_run(output: Warehouse, horizon: Horizon) -> str | None:
    """Return the tag of the unfinished repair run that wrote the current events table, if any."""
    run_tag = output.last_tag(EVENTS.name) or ""
    is_matching_run = run_tag.startswith(make_deterministic_tag(AUDIT_BEFORE, horizon))
    is_finished_or_stale = output.has(AUDIT_AFTER, run_tag) or output.is_overwritten(
        run_tag, [CALENDAR.name]
    )
    return run_tag if is_matching_run and not is_finished_or_stale else None


def _repair_events(source: Source, output: Warehouse, horizon: Horizon) -> str:
    """Start a repair run and return its tag.

    Writes the initial audit, archives the removed events and writes the repaired events table.
    """
    run_tag = f"{make_deterministic_tag(AUDIT_BEFORE, horizon)}-{uuid.uuid4().hex[:12]}"
    events, days = (source.latest(table, output) for table in (EVENTS, CALENDAR))
    flagged_events, _ = run_concurrently(
        source.spark,
        lambda: checkpoint_to_scratch(
            repairs.with_removal_reason(events, source.hotels)
        ),
        lambda: output.replace(
            AUDIT_BEFORE,
            _build_audit_summary(events, days, source.hotels, horizon),
            run_tag,
        ),
    )
    removed = repairs.removed_events(flagged_events)
    if output.has(REMOVED_EVENTS):
        removed = removed.exceptAll(output.read(REMOVED_EVENTS))
    output.append(REMOVED_EVENTS, removed)
    output.replace(EVENTS.name, repairs.select_repaired_events(flagged_events), run_tag)
    return run_tag


def repair_critical_findings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Repair all critical audit findings and return the audit totals before and after.

    Events with an unknown hotel or reversed dates, or superseded by an overlapping event, are moved
    to `removed_events`. Discounts are cleared from blackouts and the calendar is rebuilt without
    gaps. An interrupted run is resumed; after a completed run, a new one starts with a fresh audit.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    horizon = Horizon(today, horizon_days)
    hotels = source.hotels
    run_tag = _find_interrupted_run(output, horizon) or _repair_events(
        source, output, horizon
    )
    events = output.read_tagged(EVENTS.name, run_tag)
    days = output.replace(
        CALENDAR.name, repairs.build_complete_calendar(events, hotels, horizon), run_tag
    )
    after = output.replace(
        AUDIT_AFTER, _build_audit_summary(events, days, hotels, horizon), run_tag
    )
    before = output.read_tagged(AUDIT_BEFORE, run_tag)
    before, after = (audit.select("section", "findings") for audit in (before, after))
    return before.join(after, "section").toDF("item", "total_before", "total_after")
