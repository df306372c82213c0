"""Compose the menus offered to callers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import menu_composition, menu_guardrails, menu_pools
from venueloom.operators.menu_pools import build_requirements, build_pools
from venueloom.session import (
    checkpoint_to_scratch,
    run_concurrently,
    get_shuffle_partitions,
)
from venueloom.sources.menu_policy import get_current_rules
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

MENUS = "menus"


def _hotel_bucket(hotel_code: Column, shelves: Column) -> Column:
    return F.pmod(F.hash(hotel_code), shelves)


def _load_candidate_dishes(
    source: Source, requirements: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    return menu_composition.with_candidate_dishes(
        requirements, build_pools(source.items, source.dishes, detail_columns)
    )


def build_menu_options(
    source: Source, requirements: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Build menu options for the given requirements, including each dish's `detail_columns`."""
    return menu_composition.compose_options(
        _load_candidate_dishes(source, requirements, detail_columns)
    )


def enforce_menu_policy(
    source: Source,
    menus: DataFrame,
    detail_columns: Sequence[str] = (),
    pools: DataFrame | None = None,
) -> DataFrame:
    """Apply the current policy to `menus` and return their slots with the dish `detail_columns`."""
    rules = get_current_rules(source.uploads)
    tables = (source.items, source.dishes, rules, source.guardrails)
    return menu_guardrails.apply_guardrails(
        menus, *tables, details=detail_columns, pools=pools
    )


def read_hotel_menus(output: Warehouse, hotel_code: str) -> DataFrame:
    """Read one hotel's composed menus, using partition pruning and row group skipping."""
    in_hotel_bucket = F.col("shelf") == _hotel_bucket(
        F.lit(hotel_code), F.col("shelves")
    )
    hotel_menus = output.read(MENUS).filter(
        in_hotel_bucket & (F.col("hotel_code") == hotel_code)
    )
    return hotel_menus.drop("shelves", "shelf")


def menu_pool_shortfalls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each package's requirements with the dishes available in each hall."""
    source = Source(spark, source_dir)
    requirements = build_requirements(source.catalog, source.constructs)
    return menu_pools.compute_shortfalls(
        requirements, build_pools(source.items, source.dishes)
    )


def compose_menus(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    shelves: int | None = None,
) -> DataFrame:
    """Write three menu options per hall, meal period and package, and report undersized pools.

    Hotels are hash-partitioned into `shelves` buckets, by default one per shuffle partition, so
    that each bucket stays task-sized as the chain grows. `read_hotel_menus` scans only the bucket
    that contains the requested hotel.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    num_buckets = F.lit(shelves or get_shuffle_partitions(spark))
    partition_columns = {
        "shelves": num_buckets,
        "shelf": _hotel_bucket(F.col("hotel_code"), num_buckets),
    }
    requirements = build_requirements(source.catalog, source.constructs).withColumns(
        partition_columns
    )
    candidates = checkpoint_to_scratch(
        _load_candidate_dishes(source, requirements).hint("rebalance", "shelf")
    )
    options = menu_composition.compose_options(candidates)
    sorted_options = options.withColumns(partition_columns).sortWithinPartitions(
        *partition_columns, "hotel_code"
    )
    menus, _ = run_concurrently(
        spark,
        lambda: output.replace(
            MENUS, sorted_options, partition_by=list(partition_columns)
        ),
        lambda: output.replace(
            "short_pools", menu_composition.find_understocked_requirements(candidates)
        ),
    )
    return menus.drop(*partition_columns)


def compose_chef_presets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chef's preset menu per hall, meal period and package, and report unfilled slots."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    requirements = build_requirements(source.catalog, source.constructs)
    selected_dishes = menu_composition.chef_presets(
        requirements, source.items, source.dishes
    )
    presets = output.replace("chef_presets", selected_dishes)
    output.replace(
        "unfilled_presets",
        menu_composition.find_unfilled_requirements(requirements, presets),
    )
    return presets


def apply_menu_guardrails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compose menus, replacing or dropping dishes that violate the policy or a diet rule."""
    source = Source(spark, source_dir)
    requirements = build_requirements(source.catalog, source.constructs)
    return enforce_menu_policy(
        source,
        build_menu_options(source, requirements, menu_guardrails.GUARDRAIL_COLUMNS),
    )


def package_nutrition_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each package's calorie range and possible allergens across all dish selections."""
    source = Source(spark, source_dir)
    requirements = build_requirements(source.catalog, source.constructs)
    return menu_pools.compute_nutrition_ranges(
        requirements, source.items, source.dishes
    )
