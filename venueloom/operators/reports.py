"""Helpers for combining and summarizing multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight column of a pre-aggregated table: the number of source rows that each row represents.
ROW_WEIGHT_COL = "stands_for"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def count_rows_per_table(
    tables: Mapping[str, DataFrame],
    label_col: str,
    finding_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the rows of each table, including empty tables, in a single aggregation.

    `result_rows` is the table's row count. `findings` counts the rows that match its entry in
    `finding_conditions`, or all rows if it has no entry.
    """
    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(F.explode(F.lit(list(tables))))
    weighted_dfs = [table_names.select("*", F.lit(0), F.lit(True))]
    for name, df in tables.items():
        weight = F.col(ROW_WEIGHT_COL) if ROW_WEIGHT_COL in df.columns else F.lit(1)
        weighted_dfs.append(
            df.select(
                F.lit(name), weight, (finding_conditions or {}).get(name, F.lit(True))
            )
        )
    return (
        union_all(
            weighted.toDF(label_col, "weight", "is_finding")
            for weighted in weighted_dfs
        )
        .groupBy(label_col)
        .agg(
            F.sum("weight").alias("result_rows"),
            F.sum(F.when(F.col("is_finding"), F.col("weight"))).alias("findings"),
        )
    )
