"""Derive the daily demand calendar from events and build reporting views of it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import (
    Horizon,
    ascending_sequence,
    is_date_range_reversed,
)
from venueloom.functions.demand import rank_to_tier, tier_to_rank
from venueloom.functions.labels import first_matching_label
from venueloom.schemas import CALENDAR, DAY_ATTRIBUTE_COLUMNS

DAY_KEY = list(CALENDAR.key)

# Event columns used to derive a calendar day's attributes.
DAY_INPUT_COLUMNS = [name for name in DAY_ATTRIBUTE_COLUMNS if name != "source_codes"]


def explode_date_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row by `event_date` from `start` to `end` inclusive, dropping empty ranges."""
    epoch_days = ascending_sequence(F.unix_date(start), F.unix_date(end))
    exploded = df.withColumn("event_date", F.explode(epoch_days))
    return exploded.withColumn("event_date", F.date_from_unix_date("event_date"))


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Keep events that have a hotel id and do not start after they end."""
    return events.filter(F.col("hotel_id").isNotNull() & ~is_date_range_reversed())


def explode_event_days(
    events: DataFrame, horizon: Horizon | None = None, max_days: int | None = None
) -> DataFrame:
    """Return one row per event and day in its inclusive date range, clipped to `horizon` if given.

    If `max_days` is set, the job fails on any longer range, such as one with a mistyped year.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    if max_days is not None:
        error_message = F.concat(
            F.lit(f"Event longer than {max_days} days: "), "event_code"
        )
        end = F.when(
            F.datediff(end, start) >= max_days, F.raise_error(error_message)
        ).otherwise(end)
    if horizon:
        start = F.greatest(start, F.lit(horizon.today))
        end = F.least(end, F.lit(horizon.last_day))
    return explode_date_range(filter_dated_events(events), start, end)


def _max_adjustment(adjust_type: Column, value: Column) -> Column:
    return F.struct(
        F.max(adjust_type).alias("type"),
        F.max(F.when(adjust_type.isNotNull(), value)).alias("value"),
    )


def _top_ranked_adjustment(adjust_type: Column, value: Column) -> Column:
    sort_key = F.struct(
        tier_to_rank("demand_tier"),
        value.alias("value"),
        "event_code",
        adjust_type.alias("type"),
    )
    return F.max(F.when(adjust_type.isNotNull(), sort_key))


def merge_days(event_days: DataFrame, paired_adjustments: bool = False) -> DataFrame:
    """Aggregate events per hotel and day: highest tier, logical OR of each flag, sorted codes.

    By default the maximum adjustment type and value are taken independently, so ABS 500 and PCT 10
    give PCT 500. With `paired_adjustments`, both come from the day's top-ranked event instead.
    """
    aggregate_adjustment = (
        _top_ranked_adjustment if paired_adjustments else _max_adjustment
    )
    aggregations = {
        "demand_tier": rank_to_tier(F.max(tier_to_rank("demand_tier"))),
        "is_blackout": F.bool_or("is_blackout"),
        "allow_bot_discount": F.bool_or("allow_bot_discount"),
        "source_codes": F.sort_array(F.collect_list("event_code")),
    }
    for component in policy.PRICE_COMPONENTS:
        type_column = f"{component}_adjust_type"
        value_column = f"{component}_adjust_value"
        adjustment = aggregate_adjustment(F.col(type_column), F.col(value_column))
        aggregations |= {
            type_column: adjustment["type"],
            value_column: adjustment["value"],
        }
    return event_days.groupBy(DAY_KEY).agg(
        *[aggregations[name].alias(name) for name in DAY_ATTRIBUTE_COLUMNS]
    )


def derive_calendar(
    events: DataFrame, paired_adjustments: bool = False, max_days: int | None = None
) -> DataFrame:
    """Build the calendar, with one row per hotel and day covered by an event."""
    return merge_days(explode_event_days(events, max_days=max_days), paired_adjustments)


def outer_join_calendars(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Full outer join two calendars into `stored` and `derived` structs, null where absent."""
    attributes = F.struct(*DAY_ATTRIBUTE_COLUMNS)
    return stored.select(*DAY_KEY, attributes.alias("stored")).join(
        derived.select(*DAY_KEY, attributes.alias("derived")), DAY_KEY, "full"
    )


def upsert_days(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Upsert derived days into the stored calendar, replacing whole rows and never deleting any."""
    action = first_matching_label(
        {"kept": F.col("derived").isNull(), "inserted": F.col("stored").isNull()},
        "replaced",
    )
    return (
        outer_join_calendars(stored, derived)
        .withColumns({"day": F.coalesce("derived", "stored"), "merge_action": action})
        .select(*DAY_KEY, "day.*", "merge_action")
    )


def find_mixed_adjustments(events: DataFrame) -> DataFrame:
    """Find days and price components whose events have conflicting adjustment types.

    Each row includes both the merged adjustment and the top-ranked event's own adjustment.
    """
    component_structs = [
        F.struct(
            F.lit(component).alias("price_part"),
            F.col(f"{component}_adjust_type").alias("type"),
            F.col(f"{component}_adjust_value").alias("value"),
        )
        for component in policy.PRICE_COMPONENTS
    ]
    adjust_type, value = F.col("type"), F.col("value")
    adjustments = events.select("*", F.inline(F.array(*component_structs))).filter(
        adjust_type.isNotNull()
    )
    return (
        explode_event_days(adjustments)
        .groupBy(*DAY_KEY, "price_part")
        .agg(
            F.min(adjust_type).alias("least_type"),
            _max_adjustment(adjust_type, value).alias("merged"),
            _top_ranked_adjustment(adjust_type, value).alias("lead"),
        )
        .filter(F.col("least_type") != F.col("merged.type"))
        .select(
            *DAY_KEY,
            "price_part",
            F.col("merged.type").alias("merged_type"),
            F.col("merged.value").alias("merged_value"),
            F.col("lead.event_code").alias("lead_code"),
            F.col("lead.type").alias("lead_type"),
            F.col("lead.value").alias("lead_value"),
        )
    )


def _hotel_ids(hotels: DataFrame) -> DataFrame:
    return hotels.select(F.col("id").alias("hotel_id"))


def fill_gaps(calendar: DataFrame, hotels: DataFrame, horizon: Horizon) -> DataFrame:
    """Return one row per hotel and date in the horizon, filling missing days with defaults."""
    date_spine = explode_date_range(
        _hotel_ids(hotels).hint("rebalance", "hotel_id"),
        F.lit(horizon.today),
        F.lit(horizon.last_day),
    )
    stored = calendar.filter(horizon.contains("event_date")).withColumn(
        "stored", F.lit(True)
    )
    is_filler = F.col("stored").isNull()
    defaults = {
        "demand_tier": policy.TIERS[0],
        **CALENDAR.defaults,
        "source_codes": F.array(),
    }
    return (
        date_spine.join(stored, DAY_KEY, "left")
        .withColumns(
            {
                name: F.when(is_filler, defaults[name]).otherwise(F.col(name))
                for name in defaults
            }
        )
        .select(*CALENDAR.columns, is_filler.alias("is_filler"))
    )


def build_periods(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Split each hotel's horizon into contiguous periods of one state: blackout, tier or missing.

    A period can only start on a stored day, the day after one, or today, so gaps are never expanded
    into individual days. Each hotel's window partition has at most one row per date in the horizon.
    """
    stored = calendar.filter(horizon.contains("event_date")).join(
        _hotel_ids(hotels), "hotel_id", "left_semi"
    )
    state = first_matching_label(
        {"BLACKOUT": F.col("is_blackout")}, F.col("demand_tier")
    )
    candidate_starts = stored.withColumn("offset", F.explode(F.lit([0, 1]))).select(
        "hotel_id",
        F.date_add("event_date", "offset").alias("first_date"),
        F.when(F.col("offset") == 0, state).alias("state"),
    )
    horizon_starts = _hotel_ids(hotels).withColumn("first_date", F.lit(horizon.today))
    hotel_window = Window.partitionBy("hotel_id").orderBy("first_date")
    last_date = F.coalesce(
        F.date_sub(F.lead("first_date").over(hotel_window), 1), F.lit(horizon.last_day)
    )
    return (
        candidate_starts.unionByName(horizon_starts, allowMissingColumns=True)
        .filter(horizon.contains("first_date"))
        .repartition("hotel_id")
        .groupBy("hotel_id", "first_date")
        .agg(F.coalesce(F.max("state"), F.lit("MISSING")).alias("day_state"))
        .withColumn("state_before", F.lag("day_state").over(hotel_window))
        .filter(~F.col("day_state").eqNullSafe(F.col("state_before")))
        .select("hotel_id", "first_date", last_date.alias("last_date"), "day_state")
        .withColumn("day_count", F.datediff("last_date", "first_date") + 1)
    )
