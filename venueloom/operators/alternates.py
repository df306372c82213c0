"""Suggest alternate dates and hotels for enquiries that cannot be fulfilled as requested."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import utc_date
from venueloom.functions.labels import is_true
from venueloom.operators.calendar import DAY_KEY, explode_date_range
from venueloom.operators.enquiries import has_hotel_and_date
from venueloom.operators.halls import explode_layouts
from venueloom.operators.hot_keys import (
    top_n_per_group,
    salted_join,
    join_aggregated,
    with_row_number,
)
from venueloom.session import checkpoint_to_scratch

_MARKET_KEY = ["area", "seating_style"]
_MARKET_CAPACITY_KEY = [*_MARKET_KEY, "seats"]
_MARKET_DAY_KEY = [*_MARKET_KEY, "event_date"]

# Extra hotels on each market's default shortlist, used to replace those closed by a blackout.
_NUM_BACKUP_HOTELS = 3


def _search_area() -> Column:
    """Return the search area key: the hotel's city, or the hotel id if the city is null."""
    return F.coalesce(
        F.concat(F.lit("city "), "city"), F.col("hotel_id").cast("string")
    )


def _get_hotel_capacities(hotels: DataFrame, halls: DataFrame) -> DataFrame:
    """Return the maximum capacity per hotel and seating style."""
    max_seats = F.max("capacity").alias("seats")
    capacities = (
        explode_layouts(halls).groupBy("hotel_id", "seating_style").agg(max_seats)
    )
    return capacities.join(hotels, F.col("hotel_id") == F.col("id")).select(
        _search_area().alias("area"),
        "seating_style",
        "seats",
        "hotel_id",
        F.col("code").alias("alt_hotel_code"),
    )


def _first_open(
    wanted: DataFrame, listed: DataFrame, blackouts: DataFrame, count: int
) -> DataFrame:
    """Return the first `count` open hotels by code per capacity for each `wanted` market and date.

    If n hotels of a given capacity are closed, only the first n + `count` need checking. This
    limits candidates to `count` per capacity and date plus one per blackout, whatever the number
    of hotels in the market.
    """
    closed_counts = (
        blackouts.join(listed, "hotel_id")
        .groupBy(*_MARKET_CAPACITY_KEY, "event_date")
        .count()
    )
    hotel_counts = listed.groupBy(_MARKET_CAPACITY_KEY).agg(
        F.max("place").alias("hotels")
    )
    capacity_days = join_aggregated(
        salted_join(hotel_counts, wanted, _MARKET_KEY),
        closed_counts,
        [*_MARKET_CAPACITY_KEY, "event_date"],
    )
    max_rank = F.least("hotels", F.coalesce("count", F.lit(0)) + count)
    candidate_ranks = capacity_days.withColumn(
        "place", F.explode(F.sequence(F.lit(1), max_rank))
    )
    open_hotels = candidate_ranks.join(listed, [*_MARKET_CAPACITY_KEY, "place"]).join(
        blackouts, DAY_KEY, "left_anti"
    )
    return top_n_per_group(
        open_hotels, [*_MARKET_CAPACITY_KEY, "event_date"], ["place"], count, "turn"
    )


def _filter_by_capacity(hotels: Column, min_seats: Column) -> Column:
    return F.filter(hotels, lambda hotel: hotel["seats"] >= min_seats)


def _build_shortlists(hotels: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Collect, per group, the hotels that rank in the first `count` by code for some party size."""

    def append_unless_dominated(acc: Column, hotel: Column) -> Column:
        is_dominated = F.size(_filter_by_capacity(acc, hotel["seats"])) >= count
        return F.when(is_dominated, acc).otherwise(F.array_append(acc, hotel))

    sorted_hotels = F.sort_array(
        F.collect_list(F.struct("alt_hotel_code", "seats", "hotel_id"))
    )
    empty_shortlist = F.array().cast(
        "array<struct<alt_hotel_code:string,seats:int,hotel_id:bigint>>"
    )
    shortlist = F.aggregate(sorted_hotels, empty_shortlist, append_unless_dominated)
    return hotels.groupBy(keys).agg(shortlist.alias("shortlist"))


def _closures_exceed_backups() -> Column:
    return F.array_size("closed") > _NUM_BACKUP_HOTELS


def _find_closed_hotels(shortlists: DataFrame, blackouts: DataFrame) -> DataFrame:
    """Collect shortlisted hotels with a blackout into a `closed` array per market and date."""
    shortlisted = shortlists.select(
        *_MARKET_KEY, F.explode("shortlist.hotel_id").alias("hotel_id")
    )
    closed_ids = F.collect_list("hotel_id").alias("closed")
    return (
        blackouts.join(shortlisted, "hotel_id").groupBy(_MARKET_DAY_KEY).agg(closed_ids)
    )


def _explode_candidate_dates(unfulfilled: DataFrame, days: int) -> DataFrame:
    return explode_date_range(
        unfulfilled, F.col("earliest"), F.date_add("wanted_date", days)
    )


def candidates(
    enquiries: DataFrame,
    hotels: DataFrame,
    halls: DataFrame,
    calendar: DataFrame,
    days: int,
    count: int,
) -> DataFrame:
    """Return the first `count` open hotels per unfulfilled enquiry and candidate date.

    Each market's default shortlist is reused on every date where its backup hotels cover its
    closures. The remaining dates fall back to a search of the whole market.
    """
    is_unfulfilled = has_hotel_and_date() & (
        F.col("hall_id").isNull() | F.col("is_blackout")
    )
    unfulfilled = checkpoint_to_scratch(
        enquiries.filter(is_unfulfilled & (F.col("pax") >= 1)).select(
            "enquiry_id",
            _search_area().alias("area"),
            "seating_style",
            "pax",
            F.col("event_date").alias("wanted_date"),
            F.greatest(utc_date("enquired_at"), F.date_sub("event_date", days)).alias(
                "earliest"
            ),
        )
    )
    ranked_hotels = checkpoint_to_scratch(
        with_row_number(
            _get_hotel_capacities(hotels, halls),
            _MARKET_CAPACITY_KEY,
            ["alt_hotel_code"],
            "place",
        )
    )
    blackouts = calendar.filter("is_blackout").select(DAY_KEY)
    shortlist_depth = count + _NUM_BACKUP_HOTELS
    default_shortlists = checkpoint_to_scratch(
        _build_shortlists(
            ranked_hotels.filter(F.col("place") <= shortlist_depth),
            _MARKET_KEY,
            shortlist_depth,
        )
    )
    closures = checkpoint_to_scratch(_find_closed_hotels(default_shortlists, blackouts))
    market_days = (
        _explode_candidate_dates(unfulfilled, days).select(_MARKET_DAY_KEY).distinct()
    )
    fallback_days = checkpoint_to_scratch(
        market_days.join(
            closures.filter(_closures_exceed_backups()), _MARKET_DAY_KEY, "semi"
        )
    )
    fallback_shortlists = _build_shortlists(
        _first_open(fallback_days, ranked_hotels, blackouts, count),
        _MARKET_DAY_KEY,
        count,
    )

    eligible_hotels = _filter_by_capacity(F.col("shortlist"), F.col("pax"))
    with_defaults = join_aggregated(
        unfulfilled, default_shortlists, _MARKET_KEY, "inner"
    )
    with_defaults = with_defaults.withColumn(
        "usual", F.slice(eligible_hotels, 1, shortlist_depth)
    ).drop("shortlist")
    overrides = closures.join(fallback_shortlists, _MARKET_DAY_KEY, "left")
    open_defaults = F.filter(
        "usual", lambda hotel: ~is_true(F.array_contains("closed", hotel["hotel_id"]))
    )
    selected_hotels = F.slice(
        F.when(_closures_exceed_backups(), eligible_hotels).otherwise(open_defaults),
        1,
        count,
    )
    return join_aggregated(
        _explode_candidate_dates(with_defaults, days), overrides, _MARKET_DAY_KEY
    ).select(
        "enquiry_id",
        F.explode(selected_hotels["alt_hotel_code"]).alias("alt_hotel_code"),
        F.col("event_date").alias("alt_date"),
        F.abs(F.datediff("event_date", "wanted_date")).alias("days_away"),
    )


def suggest_alternates(
    enquiries: DataFrame,
    hotels: DataFrame,
    halls: DataFrame,
    calendar: DataFrame,
    days: int = 3,
    count: int = 3,
) -> DataFrame:
    """Return the top `count` open hotel and date pairs per enquiry with no hall or on a blackout.

    `enquiries` must already be joined to their hotel, calendar day and best-fit hall. Candidates
    are in the same city, within `days` of the requested date, and are ranked by distance in days,
    date and hotel code.

    Hotels are shortlisted per city and seating style, which limits the fan-out to `count` open
    hotels per enquiry and date, even during a city-wide blackout.
    """
    alternates = candidates(enquiries, hotels, halls, calendar, days, count)
    order_by = ["days_away", "alt_date", "alt_hotel_code"]
    return top_n_per_group(
        alternates, ["enquiry_id"], order_by, count, "alt_rank"
    ).select("enquiry_id", "alt_rank", "alt_hotel_code", "alt_date", "days_away")
