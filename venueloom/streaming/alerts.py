"""Alert staff when a date that a caller has enquired about is blacked out.

A stream-stream join would keep unbounded state for both sides and emit every matching pair on a
busy day. Instead, both sides are appended to tables, and only the days affected by a micro-batch
are rejoined, reading just their month partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from venueloom.operators.alerts import asked_days, blackout_days, find_next_blackouts
from venueloom.operators.calendar import DAY_KEY
from venueloom.operators.enquiries import deduplicate_enquiries
from venueloom.schemas import REQUESTED_DAYS, BLACKOUT_DAYS, ENQUIRIES, STAGING, Table
from venueloom.session import materialize_with_stats, run_concurrently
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

ALERTS = Table(
    "blackout_alerts",
    {
        "enquiry_id": "bigint",
        "hotel_id": "bigint",
        "event_date": "date",
        "row_id": "bigint",
        "loaded_at": "timestamp",
    },
    key=("enquiry_id",),
)


def build_alerts_writer(
    enquiries: DataFrame,
    staged: DataFrame,
    hotels: DataFrame,
    output: Warehouse,
    alerts: KeyedTable,
) -> DataStreamWriter:
    """Build a writer that upserts one alert per affected enquiry.

    An alert is corrected if an earlier blackout arrives late.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if alerts.has_batch(batch_id):
            return
        tag = make_batch_tag(ALERTS.name, batch_id)
        batch_requests = deduplicate_enquiries(
            batch_df.filter(F.col("enquiry").isNotNull()).select("enquiry.*")
        )
        batch_blackouts = batch_df.filter(F.col("staged").isNotNull()).select(
            "staged.*"
        )
        new_requests, new_blackouts = run_concurrently(
            output.spark,
            lambda: output.append(REQUESTED_DAYS.name, batch_requests, tag),
            lambda: output.append(BLACKOUT_DAYS.name, batch_blackouts, tag),
        )
        new_days = new_requests.select(DAY_KEY).union(new_blackouts.select(DAY_KEY))
        affected_days = materialize_with_stats(new_days.distinct())
        partition_filter = months.partition_filter_for_days(affected_days)
        all_requests, all_blackouts = (
            output.read(table.name, table.ddl, partition_filter)
            for table in (REQUESTED_DAYS, BLACKOUT_DAYS)
        )
        affected_blackouts = materialize_with_stats(
            all_blackouts.join(affected_days, DAY_KEY, "left_semi")
        )
        matches = materialize_with_stats(
            find_next_blackouts(all_requests, affected_blackouts)
        )
        alerts.apply(
            batch_id,
            matches.join(alerts.read(matches), ["enquiry_id", "row_id"], "left_anti"),
        )

    requests = asked_days(enquiries, hotels).select(F.struct("*").alias("enquiry"))
    blackouts = blackout_days(staged, hotels).select(F.struct("*").alias("staged"))
    combined_stream = requests.unionByName(blackouts, allowMissingColumns=True)
    return build_checkpointed_writer(
        combined_stream, output, ALERTS.name, process_batch
    )


def stream_blackout_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Return enquiries whose date was later blacked out, with the staged row responsible."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    enquiries, staged, alerts = run_concurrently(
        spark,
        lambda: read_table_stream(source, ENQUIRIES, output, batches),
        lambda: read_table_stream(source, STAGING, output, batches),
        lambda: KeyedTable(output, ALERTS.name, ALERTS.key, ALERTS.empty(spark)),
    )
    run_available_now(
        build_alerts_writer(enquiries, staged, source.hotels, output, alerts)
    )
    return alerts.fold()
