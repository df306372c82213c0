"""Validate the constraints declared in `schemas` on full tables, since Parquet enforces none.

Violations share one schema across tables: table name, column name, value and the full row as JSON.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.labels import any_of
from venueloom.schemas import ForeignKey, Table
from venueloom.session import materialize_with_stats


def _finding_columns(table: Table, column_name: Column, value: Column) -> list[Column]:
    row_json = F.to_json(
        F.struct(*table.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return [
        F.lit(table.name).alias("table_name"),
        column_name.alias("column_name"),
        value.cast("string").alias("value"),
        row_json.alias("row"),
    ]


def _find_violations(
    rows: DataFrame, table: Table, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one violation per row and column whose condition is true, in a single scan."""
    violation_structs = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("name"), F.col(name).cast("string").alias("value")
            ),
        )
        for name, condition in conditions.items()
    ]
    return (
        rows.filter(any_of(conditions.values()))
        .withColumn("broken", F.explode(F.array_compact(F.array(*violation_structs))))
        .select(_finding_columns(table, F.col("broken.name"), F.col("broken.value")))
    )


def missing_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return violations for nulls in required columns."""
    return _find_violations(
        rows, table, {name: F.col(name).isNull() for name in table.required}
    )


def values_outside_domains(rows: DataFrame, table: Table) -> DataFrame:
    """Return violations for values outside a column's allowed set. Nulls are ignored."""
    conditions = {
        name: ~F.col(name).isin(*allowed) for name, allowed in table.domains.items()
    }
    return _find_violations(rows, table, conditions)


def find_orphans(
    rows: DataFrame, parents: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return rows with no matching parent, including those with a null foreign key."""
    parent_keys = parents.select(
        F.col(foreign_key.parent_column).alias(foreign_key.column)
    )
    return rows.join(parent_keys, foreign_key.column, "left_anti").select(rows.columns)


def find_foreign_key_violations(
    rows: DataFrame, table: Table, parents: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return violations for foreign key values missing from the parent table. Nulls are ignored."""
    orphans = find_orphans(
        rows.filter(F.col(foreign_key.column).isNotNull()), parents, foreign_key
    )
    return orphans.select(
        _finding_columns(table, F.lit(foreign_key.column), F.col(foreign_key.column))
    )


def count_by_value(violations: DataFrame) -> DataFrame:
    """Count violations by table, column and value."""
    return violations.groupBy("table_name", "column_name", "value").count()


def list_required_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per required column, with the table's total row count."""
    return rows.agg(F.count("*").alias("total_rows")).select(
        F.lit(table.name).alias("table_name"),
        F.explode(F.lit(list(table.required))).alias("column_name"),
        "total_rows",
    )


def count_missing(required_columns: DataFrame, violations: DataFrame) -> DataFrame:
    """Count the nulls in each column returned by `list_required_columns`."""
    null_counts = violations.groupBy("table_name", "column_name").count()
    return required_columns.join(
        null_counts, ["table_name", "column_name"], "left"
    ).select(
        "table_name",
        "column_name",
        F.coalesce("count", F.lit(0)).alias("null_rows"),
        "total_rows",
    )


def repeated_keys(rows: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values; `distinct_rows` is 1 when the rows are exact duplicates.

    The first pass shuffles only key hashes, so only rows with a duplicate hash are compared
    exactly. Grouping by the full row before the key spreads a hot key across partitions.
    """
    hashed = rows.dropna(subset=list(key)).withColumn("key_hash", F.xxhash64(*key))
    duplicate_hashes = materialize_with_stats(
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    return (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*table.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit("|".join(key)).alias("key_columns"),
            F.concat_ws("|", *[F.col(name).cast("string") for name in key]).alias(
                "key_value"
            ),
            "row_count",
            "distinct_rows",
        )
    )
