"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.operators.hot_keys import join_aggregated
from venueloom.session import materialize_with_stats


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Edges are (`node`, `lower`) pairs that point to the smaller node. Roots get no output row. In
    each iteration a node takes its smallest neighbour as its parent, jumps to its grandparent, and
    rewires its other edges to the parents of their endpoints. Path lengths halve each time, and the
    neighbours of a high-degree node are only aggregated or joined, never collected.
    """
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
        lower_parents_df = parents_df.select(
            F.col("node").alias("lower"), F.col("parent").alias("beyond")
        )
        joined_df = join_aggregated(
            join_aggregated(edges_df, parents_df, ["node"]), lower_parents_df, ["lower"]
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("beyond", "lower")
        rewired_df = materialize_with_stats(
            joined_df.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
            )
            .agg(F.bool_and(is_parent_edge & F.col("beyond").isNull()).alias("settled"))
        )
        edges_df = rewired_df.drop("settled")
        if rewired_df.filter(~F.col("settled")).isEmpty():
            return edges_df.withColumnRenamed("lower", "root")
