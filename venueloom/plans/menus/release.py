"""Menu release pipeline, from uploaded hotel sheets to validated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import menu_loading, menu_release
from venueloom.operators.menu_release import published
from venueloom.operators.reports import union_all
from venueloom.plans.menus import checks
from venueloom.plans.menus.loading import validate_sheets
from venueloom.schemas import CATALOG, CONSTRUCTS, DISHES, ITEMS
from venueloom.session import run_concurrently
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse


def publish_menu_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    outlet: str = checks.SPOT_OUTLET,
    meal_period: str = checks.SPOT_MEAL_PERIOD,
    category: str = checks.SPOT_CATEGORY,
) -> DataFrame:
    """Upsert uploaded sheets into the four menu tables, publish them together and validate them.

    An uploaded row replaces existing rows with the same key. Invalid, conflicting and duplicate
    rows are written to `withheld_<table>`. Returns row counts by table, origin and outcome.
    Keyword arguments are passed to `validate_menus`.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    sheet_records = validate_sheets(source.uploads, output)
    merge_inputs = {
        table: (source.read(table), menu_loading.select_loaded_rows(records, table))
        for table, records in sheet_records.items()
    }
    dishes, catalog = run_concurrently(
        spark,
        lambda: menu_release.validate_dishes(*merge_inputs[DISHES]),
        lambda: menu_release.validate_catalog(*merge_inputs[CATALOG]),
    )
    constructs, items = run_concurrently(
        spark,
        lambda: menu_release.validate_constructs(
            *merge_inputs[CONSTRUCTS], published(catalog)
        ),
        lambda: menu_release.validate_items(
            *merge_inputs[ITEMS], published(dishes), source.hotels
        ),
    )
    validated = {
        DISHES.name: dishes,
        CATALOG.name: catalog,
        CONSTRUCTS.name: constructs,
        ITEMS.name: items,
    }
    output.release(
        {name: published(df) for name, df in validated.items()}
        | {
            f"withheld_{name}": menu_release.filter_unpublished(df)
            for name, df in validated.items()
        }
    )
    checks.validate_menus(
        spark,
        output.root,
        output.root,
        outlet=outlet,
        meal_period=meal_period,
        category=category,
    )
    outcomes = union_all(
        df.select(F.lit(name).alias("table_name"), "origin", "outcome", "row_count")
        for name, df in validated.items()
    )
    total = F.sum("row_count").alias("row_count")
    return outcomes.groupBy("table_name", "origin", "outcome").agg(total)
