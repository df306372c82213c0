"""Data quality checks to run after the menu tables are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import menu_checks, menu_limits
from venueloom.operators.reports import count_rows_per_table, union_all
from venueloom.policy import BREAKFAST_EGG_CITIES, VEG_ONLY_CITIES
from venueloom.sources.menu_policy import get_current_rules
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

# Default hall name, meal period and category for the dish pool spot check.
SPOT_OUTLET = "Lotus"
SPOT_MEAL_PERIOD = "Evening"
SPOT_CATEGORY = "Appetizers"


def validate_menus(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    outlet: str = SPOT_OUTLET,
    meal_period: str = SPOT_MEAL_PERIOD,
    category: str = SPOT_CATEGORY,
) -> DataFrame:
    """Run the six standard menu checks, write their results, and write and return the summary.

    The first four pass only if they return no rows. The last two are informational, so `passed` is
    null. `outlet`, `meal_period` and `category` select the dish pool for the last check.
    """
    output = Warehouse(spark, output_dir)
    must_be_empty = {
        "veg_only_violations": veg_only_violations(spark, source_dir),
        "breakfast_egg_violations": breakfast_egg_violations(spark, source_dir),
        "constructs_missing_from_catalog": constructs_missing_from_catalog(
            spark, source_dir, match_rules=[menu_checks.CODE_CONTAINS_CITY]
        ),
        "orphan_menu_items": orphan_menu_items(spark, source_dir),
    }
    checks = must_be_empty | {
        "package_category_coverage": package_category_coverage(spark, source_dir),
        "dish_pool": dish_pool(
            spark, source_dir, outlet=outlet, meal_period=meal_period, category=category
        ),
    }
    check_name = F.col("check_name")
    result_rows = F.col("result_rows")
    summary = count_rows_per_table(output.replace_all(checks), "check_name").select(
        F.array_position(F.lit(list(checks)), check_name).cast("int").alias("check_no"),
        check_name,
        result_rows,
        F.when(check_name.isin(*must_be_empty), result_rows == 0).alias("passed"),
    )
    return output.replace("menu_validation_summary", summary)


def veg_only_violations(
    spark: SparkSession, source_dir: str, *, cities: Sequence[str] = VEG_ONLY_CITIES
) -> DataFrame:
    """Find packages that require non-vegetarian dishes in a vegetarian-only city."""
    return menu_checks.veg_only_violations(Source(spark, source_dir).constructs, cities)


def breakfast_egg_violations(
    spark: SparkSession,
    source_dir: str,
    *,
    allowed_cities: Sequence[str] = BREAKFAST_EGG_CITIES,
) -> DataFrame:
    """Find breakfast packages that include eggs in a city that does not allow them."""
    return menu_checks.breakfast_egg_violations(
        Source(spark, source_dir).constructs, allowed_cities
    )


def constructs_missing_from_catalog(
    spark: SparkSession,
    source_dir: str,
    *,
    match_rules: Sequence[str] = menu_checks.MATCH_RULES,
) -> DataFrame:
    """Find package categories with no catalog entry for their hall and city, per match rule."""
    source = Source(spark, source_dir)
    return union_all(
        menu_checks.constructs_missing_from_catalog(
            source.constructs, source.catalog, rule
        )
        for rule in match_rules
    )


def orphan_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find menu items that reference a dish missing from the dishes table."""
    source = Source(spark, source_dir)
    return menu_checks.find_orphan_items(source.items, source.dishes)


def package_category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count category rows per meal period and package, to expose sparse or misspelled packages."""
    return menu_checks.summarize_category_coverage(Source(spark, source_dir).constructs)


def dish_pool(
    spark: SparkSession,
    source_dir: str,
    *,
    outlet: str = SPOT_OUTLET,
    meal_period: str = SPOT_MEAL_PERIOD,
    category: str = SPOT_CATEGORY,
) -> DataFrame:
    """Return the menu items for one hall name, meal period and category across all hotels."""
    return menu_checks.dish_pool(
        Source(spark, source_dir).items, outlet, meal_period, category
    )


def veg_only_item_violations(
    spark: SparkSession, source_dir: str, *, cities: Sequence[str] = VEG_ONLY_CITIES
) -> DataFrame:
    """Find meat and breakfast egg items listed by hotels in vegetarian-only cities."""
    source = Source(spark, source_dir)
    return menu_checks.find_veg_only_violations(source.items, source.hotels, cities)


def construct_count_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find package categories whose veg and non-veg dish counts do not sum to their total."""
    return menu_checks.find_count_mismatches(Source(spark, source_dir).constructs)


def menu_diet_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dishes listed under the wrong diet or category, or still listed after withdrawal."""
    source = Source(spark, source_dir)
    return menu_checks.find_diet_conflicts(source.items, source.dishes)


def package_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find packages that violate the current menu policy."""
    source = Source(spark, source_dir)
    return menu_checks.find_rule_violations(
        source.constructs, get_current_rules(source.uploads)
    )


def guardrail_banned_dishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find offered dishes that violate an allergen ban or calorie limit in the menu policy."""
    source = Source(spark, source_dir)
    return menu_limits.find_banned_dishes(
        source.items, source.dishes, source.guardrails
    )
