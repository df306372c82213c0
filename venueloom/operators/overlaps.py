"""Overlapping events within a hotel: pair detection, clustering and resolution by precedence.

Each operator first reduces a hotel's events to dates or date ranges, so the size of a window or
array aggregation is bounded by the calendar rather than by the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom.functions.dates import overlapping_date_buckets
from venueloom.functions.demand import tier_to_rank
from venueloom.functions.labels import is_true
from venueloom.operators.calendar import (
    DAY_KEY,
    filter_dated_events,
    explode_event_days,
)
from venueloom.operators.hot_keys import salted_join, join_aggregated

_RANGE_KEY = ["hotel_id", "start_date", "end_date"]
_BUCKET_DAYS = 16


def find_overlapping_pairs(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each pair of overlapping events at the same hotel once, with the lower id first.

    Two ranges overlap if and only if one starts on a day that the other covers, so joining start
    dates to covered days finds these pairs without comparing any others. `carry` lists hotel-level
    columns to pass through.
    """
    event = F.struct("id", "event_name", "start_date", "end_date")
    event_days = explode_event_days(events).select(*DAY_KEY, event.alias("running"))
    event_starts = filter_dated_events(events).select(
        "hotel_id",
        *carry,
        F.col("start_date").alias("event_date"),
        event.alias("starting"),
    )
    started_earlier = F.col("running.start_date") < F.col("event_date")
    return (
        salted_join(event_days, event_starts, DAY_KEY)
        .filter(started_earlier | (F.col("running.id") < F.col("starting.id")))
        .withColumns(
            {
                "a": F.least("running", "starting"),
                "b": F.greatest("running", "starting"),
            }
        )
        .select(
            "hotel_id",
            *carry,
            F.col("a.id").alias("event_id_a"),
            F.col("b.id").alias("event_id_b"),
            F.col("a.event_name").alias("event_a"),
            F.col("b.event_name").alias("event_b"),
            F.col("a.start_date").alias("a_start"),
            F.col("a.end_date").alias("a_end"),
            F.col("b.start_date").alias("b_start"),
            F.col("b.end_date").alias("b_end"),
        )
    )


def count_overlapping_pairs(events: DataFrame) -> DataFrame:
    """Count the `find_overlapping_pairs` pairs per hotel and first shared day, without building them."""
    start_count = F.count_if(F.col("event_date") == F.col("start_date"))
    same_start_pairs = F.shiftright(start_count * (start_count - 1), 1)
    earlier_start_pairs = start_count * (F.count("*") - start_count)
    return (
        explode_event_days(events)
        .groupBy(DAY_KEY)
        .agg((same_start_pairs + earlier_start_pairs).alias("pairs"))
    )


def _with_cluster_start(ranges: DataFrame) -> DataFrame:
    """Add `cluster_start` to each range. A new cluster begins at a range that overlaps no earlier one."""
    start_window = Window.partitionBy("hotel_id").orderBy("start_date", "end_date")
    previous_max_end = F.max("end_date").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_cluster_start = F.when(
        ~is_true(F.col("start_date") <= previous_max_end), F.col("start_date")
    )
    return ranges.withColumn("cluster_start", new_cluster_start).withColumn(
        "cluster_start", F.max("cluster_start").over(start_window)
    )


def assign_clusters(events: DataFrame) -> DataFrame:
    """Assign each event to a cluster of events that overlap directly or transitively."""
    dated_events = filter_dated_events(events)
    ranges_by_start = dated_events.groupBy("hotel_id", "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.min("id").alias("least_id"),
        F.count("*").alias("events"),
    )
    cluster_window = Window.partitionBy("hotel_id", "cluster_start")
    clustered = _with_cluster_start(ranges_by_start).select(
        "hotel_id",
        "start_date",
        F.min("least_id").over(cluster_window).alias("cluster_id"),
        F.sum("events").over(cluster_window).alias("cluster_size"),
        "cluster_start",
        F.max("end_date").over(cluster_window).alias("cluster_end"),
    )
    return dated_events.join(clustered, ["hotel_id", "start_date"]).select(
        "id", "hotel_id", "cluster_id", "cluster_size", "cluster_start", "cluster_end"
    )


def _precedence_key() -> Column:
    """Return a sort key that puts the highest precedence first: blackout, tier, priority, lower id."""
    return F.struct(
        (~is_true("is_blackout")).alias("is_open"),
        (-tier_to_rank("demand_tier")).alias("tier"),
        F.col("priority").isNull().alias("lacks_priority"),
        (-F.col("priority").cast("long")).alias("priority"),
        "id",
    )


def _ranges_overlap(left: Column, right: Column) -> Column:
    return (left["start_date"] <= right["end_date"]) & (
        right["start_date"] <= left["end_date"]
    )


def _select_non_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Greedily select non-overlapping ranges within each cluster, in precedence order."""
    # Prune ranges that contain a higher-precedence range: they lose to it or to whatever displaces it.
    same_start_window = Window.partitionBy("hotel_id", "start_date").orderBy("end_date")
    with_best_precedence = ranges.withColumn(
        "foremost", F.min("precedence").over(same_start_window)
    )
    candidates = with_best_precedence.filter(F.col("precedence") == F.col("foremost"))

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        has_overlap = F.exists(
            acc, lambda selected: _ranges_overlap(selected, candidate)
        )
        return F.when(has_overlap, acc).otherwise(F.array_append(acc, candidate))

    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("precedence", "start_date", "end_date"))
    )
    initial_selection = F.array(F.get("claims", 0))
    return (
        _with_cluster_start(candidates)
        .groupBy("hotel_id", "cluster_start")
        .agg(sorted_ranges.alias("claims"))
        .select(
            "hotel_id",
            F.explode(
                F.aggregate("claims", initial_selection, append_if_disjoint)
            ).alias("claim"),
        )
    )


def resolve_overlaps(events: DataFrame) -> DataFrame:
    """Mark each event as `kept` unless it overlaps a kept event of higher precedence.

    `displaced_by` is the id of the highest-precedence such event. Dropped events never displace others.
    """
    dated_events = filter_dated_events(events)
    ranges = dated_events.groupBy(_RANGE_KEY).agg(
        F.min(_precedence_key()).alias("precedence")
    )

    def explode_date_buckets(df: DataFrame, range_column: str) -> DataFrame:
        buckets = overlapping_date_buckets(
            f"{range_column}.start_date", f"{range_column}.end_date", _BUCKET_DAYS
        )
        return df.withColumn("span", F.explode(buckets))

    requested_ranges = ranges.select(
        *_RANGE_KEY, F.struct("start_date", "end_date").alias("wanted")
    )
    # Selected ranges do not overlap, so a bucket contains at most `_BUCKET_DAYS` of them.
    winners = (
        explode_date_buckets(requested_ranges, "wanted")
        .join(
            explode_date_buckets(_select_non_overlapping_ranges(ranges), "claim"),
            ["hotel_id", "span"],
        )
        .filter(_ranges_overlap(F.col("wanted"), F.col("claim")))
        .groupBy(_RANGE_KEY)
        .agg(F.min("claim.precedence")["id"].alias("holder"))
    )
    return join_aggregated(dated_events, winners, _RANGE_KEY).select(
        "id",
        "hotel_id",
        (F.col("holder") == F.col("id")).alias("kept"),
        F.nullif("holder", "id").alias("displaced_by"),
    )
