"""Jobs that validate the stored tables against their declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venueloom.operators import constraints
from venueloom.operators.reports import union_all
from venueloom.schemas import CALENDAR, EVENTS, HALLS, MENU_TABLES
from venueloom.session import run_concurrently
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

# Tables written by this library's load jobs.
MAINTAINED_TABLES = (EVENTS, CALENDAR, *MENU_TABLES)


def check_not_null(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the nulls in every required column, and write the violating rows."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    tables = [(source.read(table), table) for table in MAINTAINED_TABLES]
    violations = union_all(
        constraints.missing_values(df, table) for df, table in tables
    )
    required_columns = union_all(
        constraints.list_required_columns(df, table) for df, table in tables
    )
    return constraints.count_missing(
        required_columns, output.replace("missing_values", violations)
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate values of every declared unique key."""
    source = Source(spark, source_dir)
    checks = [
        partial(constraints.repeated_keys, source.read(table), table, key)
        for table in MAINTAINED_TABLES
        for key in (table.key, *table.other_keys)
    ]
    return union_all(run_concurrently(spark, *checks))


def check_foreign_keys(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and write the orphan rows that reference a nonexistent hotel or dish."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    violations = union_all(
        constraints.find_foreign_key_violations(
            source.read(table), table, source.read(foreign_key.parent), foreign_key
        )
        for table in (*MAINTAINED_TABLES, HALLS)
        for foreign_key in table.foreign_keys
    )
    counts = constraints.count_by_value(
        output.replace("rows_without_parent", violations)
    )
    return counts.withColumnsRenamed({"value": "missing_key", "count": "child_rows"})


def check_domains(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values outside each column's allowed set, and write the violating rows."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    violations = union_all(
        constraints.values_outside_domains(source.read(table), table)
        for table in MAINTAINED_TABLES
        if table.domains
    )
    counts = constraints.count_by_value(
        output.replace("values_outside_domains", violations)
    )
    return counts.withColumnsRenamed({"value": "bad_value", "count": "row_count"})
