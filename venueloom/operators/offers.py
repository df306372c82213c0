"""The quote and menu options sent to the caller for each hold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import first_matching_label
from venueloom.operators.hot_keys import join_aggregated
from venueloom.operators.menu_pools import MENU_KEY

READY = "ready"

# Dish columns that an offer needs in addition to the id and category.
DISH_DETAIL_COLUMNS = ["dish_name", "calories_kcal"]

QUOTE = [
    "enquiry_id",
    "caller_id",
    "hotel_code",
    "outlet",
    "event_date",
    "meal_period",
    "package",
    "hold_expires_at",
    "total_price",
    "price_overflow",
]


def _offer_struct(option: str) -> Column:
    """Build the offer struct for one option from its column aggregated in `build_menu_offers`."""
    menu = F.col(f"option_{option}")
    dishes = F.coalesce(menu["dishes"], F.array())
    not_ready_conditions = {
        "no_menu": F.size(dishes) == 0,
        "too_few_stations": menu["too_few_stations"],
    }
    return F.struct(
        F.lit(option).alias("menu_option"),
        first_matching_label(not_ready_conditions, READY).alias("menu_status"),
        dishes.alias("dishes"),
        F.coalesce(menu["kcal"], F.lit(0)).alias("total_kcal"),
    )


def _aggregate_option(option: str) -> Column:
    """Aggregate a menu's slots for one option into its dishes, calories and `too_few_stations` flag."""

    def when_option_matches(value: Column) -> Column:
        return F.when(F.col("menu_option") == option, value)

    dish = F.struct("dish_id", "dish_name", "category")
    return F.struct(
        F.sort_array(F.collect_list(when_option_matches(dish))).alias("dishes"),
        F.sum(when_option_matches(F.col("calories_kcal"))).alias("kcal"),
        F.bool_or(when_option_matches(F.col("too_few_stations"))).alias(
            "too_few_stations"
        ),
    ).alias(f"option_{option}")


def build_menu_offers(holds: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per hold with an `offers` array of each menu option and its remaining dishes.

    `slots` must have guardrails applied and include `DISH_DETAIL_COLUMNS`. Options are aggregated
    before the join to holds, so dish lists are shuffled once per menu, however many holds share it.
    """
    options = [*policy.MENU_OPTIONS, policy.CHEF_OPTION]
    menus = (
        slots.dropna(subset="dish_id")
        .groupBy(MENU_KEY)
        .agg(*map(_aggregate_option, options))
    )
    offers = F.array(*map(_offer_struct, options)).alias("offers")
    return join_aggregated(holds, menus, MENU_KEY).select(*QUOTE, "city", offers)


def has_ready_menu() -> Column:
    return F.array_contains("offers.menu_status", READY)


def messages(offered: DataFrame) -> DataFrame:
    """Return one row per hold with its quote and a `menus` array of the options that are ready."""
    ready_offers = F.filter("offers", lambda offer: offer["menu_status"] == READY)
    menus = F.transform(ready_offers, lambda offer: offer.dropFields("menu_status"))
    return offered.select(*QUOTE, F.sort_array(menus).alias("menus"))
