"""Match blackouts to earlier enquiries for the same hotel and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import utc_date
from venueloom.operators.calendar import (
    DAY_KEY,
    filter_dated_events,
    explode_date_range,
)
from venueloom.operators.enquiries import (
    has_hotel_and_date,
    deduplicate_enquiries,
    with_hotel,
)
from venueloom.operators.hot_keys import with_running_min
from venueloom.operators.screening import resolve_hotels

# Salting is needed because a busy day's enquiries are concentrated in a few files, and Spark can
# only split a skewed join partition along map task boundaries.
_NUM_SALTS = 8


def asked_days(enquiries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return the requested hotel and date of each enquiry, along with its timestamp."""
    dated_enquiries = with_hotel(enquiries, hotels).filter(has_hotel_and_date())
    return dated_enquiries.select(*DAY_KEY, "enquired_at", "enquiry_id")


def blackout_days(staged: DataFrame, hotels: DataFrame) -> DataFrame:
    """Explode staged blackouts into one row per day, excluding days before their load date."""
    blackouts = filter_dated_events(
        resolve_hotels(staged.filter("is_blackout"), hotels)
    )
    days = explode_date_range(
        blackouts, F.greatest("start_date", utc_date("loaded_at")), F.col("end_date")
    )
    return days.select(*DAY_KEY, "loaded_at", "row_id")


def find_next_blackouts(enquiry_days: DataFrame, blackouts: DataFrame) -> DataFrame:
    """Match each enquiry to the first blackout loaded after it for the same hotel and day, if any.

    This is an as-of join: both sides are unioned and ordered by descending time within each day,
    and a running minimum gives each enquiry its next blackout. This avoids a many-to-many join
    between a day's enquiries and blackouts.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    blackout_keys = blackouts.select(DAY_KEY).distinct().withColumn("salt", all_salts)
    salted = enquiry_days.withColumn("salt", F.pmod(F.hash("enquiry_id"), _NUM_SALTS))
    matched_enquiries = deduplicate_enquiries(
        salted.join(blackout_keys, [*DAY_KEY, "salt"], "left_semi").drop("salt")
    )
    blackout_loads = blackouts.select(
        *DAY_KEY,
        F.col("loaded_at").alias("at"),
        F.struct("loaded_at", "row_id").alias("notice")
    )
    timeline = matched_enquiries.withColumnRenamed("enquired_at", "at").unionByName(
        blackout_loads, allowMissingColumns=True
    )
    # On timestamp ties, sort the enquiry first so that only strictly later blackouts match.
    latest_first = [F.desc("at"), F.asc_nulls_last("enquiry_id"), "notice"]
    return (
        with_running_min(timeline, DAY_KEY, latest_first, "notice")
        .dropna(subset=["enquiry_id", "notice"])
        .select("enquiry_id", *DAY_KEY, "notice.row_id", "notice.loaded_at")
    )
