"""End-to-end demand pipeline, from uploaded event sheets to the audit summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon
from venueloom.operators import calendar, staging
from venueloom.operators.events import merge_events
from venueloom.operators.reports import union_all
from venueloom.operators.screening import PRIORITY_ONLY
from venueloom.plans.audits.health import (
    AUDIT_SUMMARY,
    build_audit_sections,
    summarize_sections,
)
from venueloom.plans.demand.events import STAGED_VERSIONS, stage_versions
from venueloom.plans.demand.staging import UNREADABLE_RECORDS
from venueloom.policy import HORIZON_DAYS, TODAY
from venueloom.schemas import CALENDAR, EVENTS, STAGING
from venueloom.session import checkpoint_to_scratch
from venueloom.sources import sheets
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse, make_deterministic_tag


def _compute_run_id(source: Source, output: Warehouse, *options: object) -> str:
    """Return a run id that is stable until the sheets, hotels, options or output tables change."""
    file_hashes = sheets.filter_by_kind(source.uploads, EVENTS.name).select(
        F.xxhash64(*sheets.FILE_COLUMNS)
    )
    hashes = file_hashes.union(source.hotels.select(F.xxhash64("*"))).toDF("hash")
    input_fingerprint = make_deterministic_tag(
        hashes.agg(F.bit_xor("hash")).first()[0], *options
    )
    return output.run_tag(
        input_fingerprint, (STAGING.name, EVENTS.name, CALENDAR.name, AUDIT_SUMMARY)
    )


def _create_missing_tables(source: Source, output: Warehouse) -> None:
    for table in (EVENTS, CALENDAR):
        if not (output.has(table.name) or source.has(table)):
            output.replace(table.name, table.empty(source.spark))


def _stage_sheets(source: Source, output: Warehouse, run_id: str) -> DataFrame:
    """Overwrite staging with all parseable event sheet records, unless this run already did."""
    if not all(
        output.has(table, run_id) for table in (STAGING.name, UNREADABLE_RECORDS)
    ):
        records = checkpoint_to_scratch(sheets.read_event_sheets(source.uploads))
        staged = staging.normalize(
            staging.to_staging_rows(sheets.get_valid_records(records))
        )
        tables = {
            STAGING.name: staged,
            UNREADABLE_RECORDS: sheets.get_rejected_records(records),
        }
        output.replace_all(tables, run_id)
    return output.read_tagged(STAGING.name, run_id)


def _compute_totals(output: Warehouse, run_id: str) -> DataFrame:
    staged, versions, events, days, summary = (
        output.read_tagged(table, run_id)
        for table in (
            STAGING.name,
            STAGED_VERSIONS,
            EVENTS.name,
            CALENDAR.name,
            AUDIT_SUMMARY,
        )
    )
    totals = {
        "staged": staged.agg(F.count("*")),
        "accepted": versions.agg(F.coalesce(F.sum("accepted_rows"), F.lit(0))),
        "events_inserted": events.agg(F.count_if(F.col("merge_action") == "inserted")),
        "events": events.agg(F.count("*")),
        "calendar_days": days.agg(F.count("*")),
    }
    metric_dfs = [total.select(F.lit(item), "*") for item, total in totals.items()]
    metric_dfs.append(summary.select("section", "findings"))
    return union_all(df.toDF("item", "total") for df in metric_dfs)


def run_demand_runbook(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
    clamp: bool = False,
    keyword_columns: Sequence[str] = PRIORITY_ONLY,
    paired_adjustments: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Stage uploaded sheets, upsert and audit the events and calendar, and return stage totals.

    Writes are tagged with the run id, so the job is idempotent: a rerun resumes an interrupted run
    and returns the same totals. By default a new run starts when the sheets, hotels or options
    change, or when another job has since overwritten one of the run's tables. Pass `run_id` to
    control this explicitly.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    horizon = Horizon(today, horizon_days)
    options = (horizon, clamp, *keyword_columns, paired_adjustments)
    run_id = run_id or _compute_run_id(source, output, *options)

    _create_missing_tables(source, output)
    staged = _stage_sheets(source, output, run_id)
    versions = stage_versions(
        staged,
        source.hotels,
        output,
        run_id,
        clamp=clamp,
        keyword_columns=keyword_columns,
    )
    merged_events = merge_events(source.latest(EVENTS, output), versions)
    events = output.replace(EVENTS.name, merged_events, run_id)

    derived_days = calendar.derive_calendar(events, paired_adjustments)
    merged_days = calendar.upsert_days(source.latest(CALENDAR, output), derived_days)
    days = output.replace(CALENDAR.name, merged_days, run_id)

    sections = build_audit_sections(
        events, days, source.hotels, horizon, for_summary_only=True
    )
    output.replace(AUDIT_SUMMARY, summarize_sections(sections), run_id)
    return _compute_totals(output, run_id)
