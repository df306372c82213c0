"""Fire SLA timers for holds as event time advances.

Spark's event-time timeouts require a watermark, which would drop late enquiries, so pending timers
are stored in a table instead. Only timers not yet due are carried forward, a few days' worth.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from venueloom.operators import holds
from venueloom.operators.enquiries import enrich_enquiries, with_timers
from venueloom.policy import NOW
from venueloom.schemas import ENQUIRIES
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse
from venueloom.streaming.enquiries import build_deduplicated_writer
from venueloom.streaming.runner import (
    MIN_BATCHES,
    read_table_stream,
    make_batch_tag,
    run_available_now,
)

TIMERS = "sla_timers"
FIRED_TIMERS = "fired_timers"


def _union_pending_timers(df: DataFrame, output: Warehouse) -> DataFrame:
    """Union `df` with the stored pending timers, projected to the same columns."""
    if not output.has(TIMERS):
        return df
    return df.unionByName(output.read(TIMERS).filter("pending").select(df.columns))


def _get_active_timers(
    new_enquiries: DataFrame, source: Source, output: Warehouse
) -> DataFrame:
    enriched_df = with_timers(
        enrich_enquiries(new_enquiries, source.hotels, source.calendar),
        source.sla_policies,
    )
    return _union_pending_timers(
        holds.explode_timers(holds.select_holds(enriched_df)), output
    )


def _emit_due_timers(output: Warehouse) -> None:
    """Idempotently append the timers that fired in the latest state update."""
    if last_tag := output.last_tag(TIMERS):
        fired_timers = output.read(TIMERS).filter(F.col("fires") & ~F.col("pending"))
        output.append(
            FIRED_TIMERS,
            fired_timers.select("enquiry_id", "timer", "hotel_code", "due_at"),
            last_tag,
        )


def _advance_timers(
    timers: DataFrame,
    cutoff_time: Column,
    now: datetime,
    output: Warehouse,
    tag: str | None = None,
) -> None:
    """Mark timers as due or pending in one atomic write, then emit the due ones."""
    timer_state = holds.with_due_time(timers, now).withColumn(
        "pending", F.col("due_at") > cutoff_time
    )
    output.replace(TIMERS, timer_state, tag)
    _emit_due_timers(output)


def build_timers_writer(
    enquiries: DataFrame, source: Source, output: Warehouse, now: datetime
) -> DataStreamWriter:
    """Build a writer that starts each hold's timers and fires them by event time, up to `now`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_event_time = _union_pending_timers(
            batch_df.select("enquired_at"), output
        ).agg(F.max("enquired_at"))
        cutoff_time = F.least(max_event_time.scalar(), F.lit(now))
        timers = _get_active_timers(batch_df, source, output)
        _advance_timers(
            timers, cutoff_time, now, output, make_batch_tag(TIMERS, batch_id)
        )

    _emit_due_timers(output)
    enquiry_stream = enquiries.select(
        "enquiry_id", "hotel_code", "enquired_at", "event_date", "follow_ups"
    )
    return build_deduplicated_writer(enquiry_stream, output, TIMERS, process_batch)


def stream_sla_timers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = NOW,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Emit each hold expiry and overdue approval up to `now` once; later timers stay pending."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    run_available_now(
        build_timers_writer(
            read_table_stream(source, ENQUIRIES, output, batches), source, output, now
        )
    )
    _advance_timers(
        _get_active_timers(ENQUIRIES.empty(spark), source, output),
        F.lit(now),
        now,
        output,
    )
    return output.read(FIRED_TIMERS)
