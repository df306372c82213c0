"""Load hotel menu sheets and the chain's menu policy."""

from pyspark.sql import DataFrame, SparkSession

from venueloom.operators import menu_loading
from venueloom.operators.reports import union_all
from venueloom.schemas import CATALOG, CONSTRUCTS, DISHES, ITEMS, MENU_TABLES, Table
from venueloom.session import (
    checkpoint_to_scratch,
    materialize_with_stats,
    run_concurrently,
)
from venueloom.sources import menu_policy, sheets
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse


def validate_sheets(uploads: DataFrame, output: Warehouse) -> dict[Table, DataFrame]:
    """Return each menu table's records with their validation outcome, and write the rejects."""
    validated: dict[Table, DataFrame] = {}

    def validate_table(table: Table, dishes: DataFrame | None = None) -> DataFrame:
        records = sheets.read_by_position(
            sheets.filter_by_kind(uploads, table.name), table
        )
        validated[table] = checkpoint_to_scratch(
            menu_loading.validate_records(records, table, dishes)
        )
        return menu_loading.select_loaded_rows(validated[table], table)

    run_concurrently(
        output.spark,
        lambda: validate_table(ITEMS, dishes=validate_table(DISHES)),
        lambda: validate_table(CATALOG),
        lambda: validate_table(CONSTRUCTS),
    )
    rejected = union_all(
        menu_loading.select_rejected_records(validated[table]) for table in MENU_TABLES
    )
    output.replace("refused_menu_records", rejected)
    return validated


def load_menu_csvs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four menu tables from the valid records in the uploaded sheets.

    Rejected records are written with their raw text. Returns the outcome of every record.
    """
    output = Warehouse(spark, output_dir)
    validated = validate_sheets(Source(spark, source_dir).uploads, output)
    output.release(
        {
            table.name: menu_loading.select_loaded_rows(validated[table], table)
            for table in validated
        }
    )
    return union_all(
        menu_loading.build_load_log(validated[table], table) for table in MENU_TABLES
    )


def import_dish_sheets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import dish sheets with varying schemas, filling missing columns with their defaults."""
    uploads = Source(spark, source_dir).uploads
    output = Warehouse(spark, output_dir)
    records = checkpoint_to_scratch(sheets.read_dish_sheets(uploads))
    dishes = sheets.get_valid_records(records).select(
        "file_id", "record_no", *DISHES.columns
    )
    tables = {
        "imported_dishes": dishes,
        "unreadable_dish_records": sheets.get_rejected_records(records),
    }
    return output.replace_all(tables)["imported_dishes"]


def load_package_rules(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid policy's rules, flag the current policy and quarantine invalid documents."""
    uploads = Source(spark, source_dir).uploads
    output = Warehouse(spark, output_dir)
    documents = checkpoint_to_scratch(menu_policy.read_documents(uploads))
    written = output.replace_all(
        {
            menu_policy.PACKAGE_RULES.name: menu_policy.extract_rules(documents),
            "invalid_policy_documents": menu_policy.get_invalid_documents(documents),
        }
    )
    return written[menu_policy.PACKAGE_RULES.name]


def _read_proposed_rows(source: Source, table: Table) -> DataFrame:
    """Read the valid rows from the hotels' latest uploads for `table`."""
    files = menu_loading.get_latest_uploads(
        sheets.filter_by_kind(source.uploads, table.name)
    )
    return materialize_with_stats(
        menu_loading.filter_valid_records(sheets.read_by_position(files, table), table)
    )


def menu_change_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the latest catalog sheets against the catalog and flag changes needing a migration."""
    source = Source(spark, source_dir)
    return menu_loading.diff_catalog(
        source.catalog, _read_proposed_rows(source, CATALOG)
    )


def package_change_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the latest package sheets against the packages and flag changes needing a migration."""
    source = Source(spark, source_dir)
    return menu_loading.diff_packages(
        source.constructs, _read_proposed_rows(source, CONSTRUCTS)
    )
