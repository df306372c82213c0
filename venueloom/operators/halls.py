"""Match enquiries to halls by capacity and allocate halls in FIFO order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom.operators.hot_keys import (
    top_n_per_group,
    join_aggregated,
    with_row_number,
)

_LAYOUT_KEY = ["hotel_id", "seating_style"]
_MEAL_SLOT_KEY = ["hotel_id", "event_date", "meal_period"]
_BEST_FIT_ORDER = ["capacity", "hall_id"]
_FIFO_ORDER = ["enquired_at", "enquiry_id"]


def explode_layouts(halls: DataFrame) -> DataFrame:
    """Return one row per usable hall and supported `seating_style`."""
    layouts = halls.withColumn(
        "seating_style", F.explode(F.array_distinct("seating_styles"))
    )
    return (
        layouts.drop("seating_styles")
        .dropna(subset=_LAYOUT_KEY)
        .filter(F.col("capacity") >= 1)
    )


def rank_fitting_halls(enquiries: DataFrame, halls: DataFrame) -> DataFrame:
    """Return one row per enquiry and hall at its hotel that can seat it, ranked smallest first."""
    best_fit_window = Window.partitionBy("enquiry_id").orderBy(_BEST_FIT_ORDER)
    return (
        enquiries.join(explode_layouts(halls), _LAYOUT_KEY)
        .filter(F.col("pax").between(1, F.col("capacity")))
        .select(
            "enquiry_id",
            "hall_id",
            "outlet",
            "capacity",
            (F.col("capacity") - F.col("pax")).alias("spare_seats"),
            F.row_number().over(best_fit_window).alias("fit_rank"),
        )
    )


def with_tightest_hall(enquiries: DataFrame, halls: DataFrame) -> DataFrame:
    """Add the best-fit `hall_id` and `outlet` and the count of `fitting` halls; null if none fit.

    Each capacity covers the head counts above the next smaller capacity. These ranges do not
    overlap, so the range join matches at most one row per enquiry and needs no ranking.
    """
    capacity_window = Window.partitionBy(_LAYOUT_KEY).orderBy(F.desc("capacity"))
    capacity_ranges = (
        explode_layouts(halls)
        .groupBy(*_LAYOUT_KEY, "capacity")
        .agg(
            F.min(F.struct("hall_id", "outlet")).alias("first"),
            F.count("*").alias("halls"),
        )
        .select(
            F.col("hotel_id").alias("step_hotel"),
            F.col("seating_style").alias("step_style"),
            (F.lead("capacity", default=0).over(capacity_window) + 1).alias(
                "step_from"
            ),
            F.col("capacity").alias("step_to"),
            "first.*",
            F.sum("halls").over(capacity_window).cast("int").alias("fitting"),
        )
    )
    join_condition = (
        (F.col("hotel_id") == F.col("step_hotel"))
        & (F.col("seating_style") == F.col("step_style"))
        & F.col("pax").between(F.col("step_from"), F.col("step_to"))
    )
    joined = join_aggregated(enquiries, capacity_ranges, join_condition)
    return joined.select(*enquiries.columns, "hall_id", "outlet", "fitting")


def _assign_greedily(requests: Column) -> Column:
    """Assign each request, in order, the first available hall in its `choices`, or null."""

    def assign_next(assigned: Column, request: Column) -> Column:
        return F.array_append(
            assigned, F.get(F.array_except(request["choices"], assigned), 0)
        )

    return F.aggregate(requests, F.array().cast("array<bigint>"), assign_next)


def _filter_allocation_candidates(queue: DataFrame, halls: DataFrame) -> DataFrame:
    """Return the queued enquiries that could get a hall, with their `choices` in best-fit order.

    Enquiries that fit the same n halls rank them identically, so only the first n can get one.
    The enquiry at position p needs at most p choices, since each earlier one takes at most one hall.
    """
    sorted_halls = F.sort_array(F.collect_list(F.struct(*_BEST_FIT_ORDER)))
    halls_by_layout = (
        explode_layouts(halls)
        .groupBy(_LAYOUT_KEY)
        .agg(sorted_halls["hall_id"].alias("hall_ids"))
    )
    max_halls = halls_by_layout.agg(F.max(F.array_size("hall_ids"))).first()[0] or 1
    group_keys = [*_MEAL_SLOT_KEY, "seating_style", "fitting"]
    ranked = top_n_per_group(queue, group_keys, ["queue_position"], max_halls, "place")
    choices = F.slice(
        "hall_ids", -F.col("fitting"), F.least("fitting", "queue_position")
    )
    candidates = join_aggregated(
        ranked.filter(F.col("place") <= F.col("fitting")),
        halls_by_layout,
        _LAYOUT_KEY,
        "inner",
    )
    return candidates.select(
        *_MEAL_SLOT_KEY, "queue_position", "enquiry_id", choices.alias("choices")
    )


def allocate(enquiries: DataFrame, halls: DataFrame) -> DataFrame:
    """Queue enquiries by hotel, date and meal period, and assign each the best-fit free hall.

    Only allocation candidates are processed sequentially, and their count is bounded by the hotel's
    halls regardless of queue length. The remaining enquiries only get a queue position.
    """
    eligible = (
        with_tightest_hall(enquiries, halls)
        .select(*_MEAL_SLOT_KEY, *_FIFO_ORDER, "seating_style", "fitting")
        .dropna()
    )
    queue = with_row_number(eligible, _MEAL_SLOT_KEY, _FIFO_ORDER, "queue_position")
    queue = queue.withColumn("queue_position", F.col("queue_position").cast("int"))
    request = F.struct("queue_position", "enquiry_id", "choices")
    assignments = (
        _filter_allocation_candidates(queue, halls)
        .groupBy(_MEAL_SLOT_KEY)
        .agg(F.sort_array(F.collect_list(request)).alias("requests"))
        .select(
            F.col("requests.enquiry_id"),
            _assign_greedily(F.col("requests")).alias("hall_id"),
        )
        .select(F.inline(F.arrays_zip("enquiry_id", "hall_id")))
    )
    return queue.join(assignments, "enquiry_id", "left").select(
        "enquiry_id", *_MEAL_SLOT_KEY, "queue_position", "hall_id"
    )
