"""Streaming jobs that answer and aggregate incoming enquiries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from venueloom.functions.dates import utc_week_start
from venueloom.operators import quotes
from venueloom.operators.enquiries import (
    has_hotel_and_date,
    deduplicate_enquiries,
    enrich_enquiries,
)
from venueloom.schemas import ENQUIRIES, Table
from venueloom.session import materialize_with_stats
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

ANSWERS = "enquiry_answers"

_COUNT_COLUMNS = {
    "enquiry_count": "bigint",
    "blackout_count": "bigint",
    "total_pax": "bigint",
}
PACE = Table(
    "enquiry_pace",
    {
        "hotel_id": "bigint",
        "week_start": "date",
        "demand_tier": "string",
        **_COUNT_COLUMNS,
    },
    key=("hotel_id", "week_start", "demand_tier"),
)


def build_deduplicated_writer(
    enquiries: DataFrame,
    output: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that deduplicates enquiries and passes each micro-batch to `batch_handler`.

    Duplicates can arrive at any time, so seen IDs stay in Spark's state store indefinitely.
    Stateful queries run without adaptive query execution (AQE) and cannot split joins skewed by a
    busy hotel. Each batch is therefore materialized and processed as a static table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Untagged so the write is never skipped: even on replay, Spark only commits state if the
        # batch is consumed.
        batch_handler(output.replace(f"{name}_batch", batch_df), batch_id)

    return build_checkpointed_writer(
        deduplicate_enquiries(enquiries), output, name, process_batch
    )


def _answer_enquiries(enquiries: DataFrame, source: Source) -> DataFrame:
    lookup_tables = (source.hotels, source.halls, source.calendar, source.sla_policies)
    response_columns = quotes.response_columns(
        "hall_id", "demand_tier", "hold_expires_at", "total_price"
    )
    return quotes.answer(enquiries, *lookup_tables).select(
        *response_columns, "price_overflow"
    )


def build_answers_writer(
    enquiries: DataFrame, source: Source, output: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends one answer per enquiry, rereading source tables each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(
            ANSWERS,
            _answer_enquiries(batch_df, source),
            make_batch_tag(ANSWERS, batch_id),
        )

    return build_deduplicated_writer(
        enquiries.drop("follow_ups"), output, ANSWERS, process_batch
    )


def stream_quote_enquiries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Answer each new enquiry exactly once, so a duplicate delivery never places a second hold.

    The stored table also has a `price_overflow` column, flagging prices too large to represent.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    run_available_now(
        build_answers_writer(
            read_table_stream(source, ENQUIRIES, output, batches), source, output
        )
    )
    if not output.has(ANSWERS):
        output.append(ANSWERS, _answer_enquiries(ENQUIRIES.empty(spark), source))
    return output.read(ANSWERS).drop("price_overflow")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PACE.key).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def build_pace_writer(
    enquiries: DataFrame, source: Source, output: Warehouse, pace: KeyedTable
) -> DataStreamWriter:
    """Build a writer that adds each batch's enquiry, blackout and guest counts to weekly totals."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_enquiries(batch_df, source.hotels, source.calendar).filter(
            has_hotel_and_date()
        )
        derived_columns = {
            "week_start": utc_week_start("enquired_at"),
            "enquiry_count": F.lit(1),
            "blackout_count": F.col("is_blackout").cast("int"),
            "total_pax": F.greatest("pax", F.lit(0)),
        }
        batch_counts = materialize_with_stats(
            _sum_counts(enriched_df.withColumns(derived_columns))
        )
        previous_counts = pace.read(batch_counts, batch_id)
        pace.apply(batch_id, _sum_counts(batch_counts.unionByName(previous_counts)))

    enquiry_stream = enquiries.select(
        "enquiry_id", "hotel_code", "enquired_at", "event_date", "pax"
    )
    return build_deduplicated_writer(enquiry_stream, output, PACE.name, process_batch)


def stream_enquiry_pace(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Maintain weekly enquiry counts per hotel and demand tier to show where demand is growing."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    pace = KeyedTable(output, PACE.name, PACE.key, PACE.empty(spark))
    run_available_now(
        build_pace_writer(
            read_table_stream(source, ENQUIRIES, output, batches), source, output, pace
        )
    )
    return pace.fold()
