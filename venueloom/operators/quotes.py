"""Quote generation for enquiries, and aggregations over the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import first_matching_label, alias_columns
from venueloom.operators.enquiries import enrich_enquiries, with_prices, with_timers
from venueloom.operators.halls import with_tightest_hall
from venueloom.operators.hot_keys import composite_group_key, join_aggregated
from venueloom.schemas import SLA_POLICIES

QUOTED = "quoted"
INVALID_STATUSES = ("unknown_hotel", "bad_date")

# Join key between a quote and its menus.
MENU_CHOICE_KEY = ["hotel_code", "outlet", "meal_period", "package"]

_TOTAL_TYPE = "decimal(28,4)"


def answer(
    enquiries: DataFrame,
    hotels: DataFrame,
    halls: DataFrame,
    calendar: DataFrame,
    policies: DataFrame,
    sla_windows: Mapping[str, int] = policy.SLA_WINDOWS,
) -> DataFrame:
    """Run the quoting pipeline on deduplicated enquiries.

    `status` is the first matching rejection reason, or `quoted` if none applies.
    """
    rejection_rules = {
        "unknown_hotel": F.col("hotel_id").isNull(),
        "bad_date": F.col("event_date").isNull() | (F.col("days_to_event") < 0),
        "no_hall": F.col("hall_id").isNull(),
        "blackout": F.col("is_blackout"),
        "no_policy": F.col("hold_hours").isNull(),
    }
    return (
        enrich_enquiries(enquiries, hotels, calendar)
        .transform(with_tightest_hall, halls)
        .transform(with_timers, policies, sla_windows)
        .transform(with_prices)
        .withColumn("status", first_matching_label(rejection_rules, QUOTED))
    )


def is_quoted() -> Column:
    return F.col("status") == QUOTED


def response_columns(*quote_columns: str) -> list[Column]:
    """Return the enquiry ID, the status and `quote_columns`, which are null unless quoted."""
    masked_columns = [
        F.when(is_quoted(), F.col(name)).alias(name) for name in quote_columns
    ]
    return [F.col("enquiry_id"), F.col("status"), *masked_columns]


def with_menu_size(responses: DataFrame, menus: DataFrame) -> DataFrame:
    """Add `menu_dishes`: the dish count of the hall's first menu option, or 0 if it has none."""
    first_options = menus.filter(F.col("menu_option") == policy.MENU_OPTIONS[0])
    dish_counts = first_options.groupBy(MENU_CHOICE_KEY).agg(
        F.count("*").alias("menu_dishes")
    )
    return join_aggregated(responses, dish_counts, MENU_CHOICE_KEY).fillna(
        0, ["menu_dishes"]
    )


def find_policy_gaps(
    hotels: DataFrame, policies: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each hotel, tier and window without a hold timer, with its count of lost quotes."""
    key = list(SLA_POLICIES.key)
    unquoted = responses.filter(F.col("status") == "no_policy")
    lost_counts = unquoted.groupBy(composite_group_key(*key).alias("policy")).count()
    return (
        hotels.select(F.col("code").alias("hotel_code"))
        .withColumn("demand_tier", F.explode(F.lit(list(policy.TIERS))))
        .withColumn("window_code", F.explode(F.lit(list(policy.SLA_WINDOWS))))
        .join(policies.withColumn("listed", F.lit(True)), key, "left")
        .filter(F.col("hold_hours").isNull())
        .join(lost_counts.select("policy.*", "count"), key, "left")
        .select(
            *key,
            first_matching_label(
                {"no_hold_hours": F.col("listed")}, "not_listed"
            ).alias("gap"),
            F.coalesce("count", F.lit(0)).alias("lost_quotes"),
        )
    )


def compute_monthly_totals(priced: DataFrame) -> DataFrame:
    """Aggregate monthly quoted value, pricing effect and blackout losses by hotel, city and chain.

    The pricing effect is the quoted value minus the list value of all quotes. A quote whose price
    overflows has a null price, so its entire list value is reported as a loss.
    """
    list_value = F.col("fnb_base") + F.col("hall_base")
    blocked = F.col("is_blackout")

    def sum_or_zero(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(_TOTAL_TYPE)

    grouping_sets = [("month", "city", "hotel_code"), ("month", "city"), ("month",)]
    scope = first_matching_label(
        {"chain": F.grouping("city") == 1, "city": F.grouping("hotel_code") == 1},
        "hotel",
    )
    quoted_value = sum_or_zero(F.col("total_price"))
    metrics = {
        "quoted": F.count_if(~blocked),
        "quoted_value": quoted_value,
        "pricing_effect": (
            quoted_value - sum_or_zero(F.when(~blocked, list_value))
        ).cast(_TOTAL_TYPE),
        "blocked": F.count_if(blocked),
        "blocked_value": sum_or_zero(F.when(blocked, list_value)),
    }
    return (
        priced.filter(list_value.isNotNull())
        .withColumn("month", F.trunc("event_date", "month"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(scope.alias("scope"), *alias_columns(metrics))
        .select("scope", "city", "hotel_code", "month", *metrics)
    )
