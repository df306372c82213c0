"""Skew-resistant joins and window operations for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from venueloom.functions.labels import any_of, alias_columns
from venueloom.operators.reports import union_all
from venueloom.session import (
    checkpoint_to_scratch,
    materialize_with_stats,
    get_shuffle_partitions,
)

GROUP_COL = "sliced_group"
SLICE_COL = "slice_no"

# Target average number of rows per key and side in each salt bucket (tile) of a salted join.
TILE_ROWS = 500


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str] | Column, how: str = "left"
) -> DataFrame:
    """Join `df` to a DataFrame that was just aggregated on the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. Rebalancing the smaller, aggregated side restores that plan shape.
    """
    return df.join(
        aggregated.hint("rebalance"), on if isinstance(on, Column) else list(on), how
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a table that grows with the hotel chain.

    Spark estimates table size from file size. Repetitive keys compress to a small fraction of the
    memory that a broadcast would need on the driver and on every executor.
    """
    return df.hint("merge")


def composite_group_key(*columns: Column | str) -> Column:
    """Combine grouping columns into a struct, for an aggregate after a join on some of them.

    Otherwise the aggregate reuses the join's partitioning and Spark won't split skewed partitions.
    """
    return F.struct(*columns)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], deal_left: bool = False
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    A hot key can have a small input but a huge output, which AQE does not detect. Its right rows
    are hashed into salt buckets and its left rows replicated to each; other keys are not replicated.
    With `deal_left`, both sides are counted and salted, for keys that may be hot only on the left.
    """
    sides = {"left": left, "right": right}
    salted_sides = list(sides) if deal_left else ["right"]
    key_hash = F.xxhash64(*on).alias("key")
    keys_by_side = union_all(
        sides[name].select(key_hash, F.lit(name).alias("side")) for name in salted_sides
    )
    salt_counts = {
        f"{name}_tiles": F.ceil(F.count_if(F.col("side") == name) / TILE_ROWS)
        for name in salted_sides
    }
    is_hot = any_of(F.col(name) > 1 for name in salt_counts)
    hot_keys = materialize_with_stats(
        keys_by_side.groupBy("key").agg(*alias_columns(salt_counts)).filter(is_hot)
    )
    salt_columns = [f"{name}_tile" for name in salted_sides]

    def add_salt(side: str) -> DataFrame:
        df = sides[side].select("*", key_hash).join(hot_keys, "key", "left")
        for name in salted_sides:
            num_salts = F.greatest(f"{name}_tiles", F.lit(1))
            row_salt = F.pmod(F.xxhash64(*sides[side].columns), num_salts)
            all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
            df = df.withColumn(f"{name}_tile", row_salt if name == side else all_salts)
        return df.select(*sides[side].columns, *salt_columns)

    # An explicit partition count stops AQE from coalescing small salt buckets back into one task.
    salted_left = add_salt("left").repartition(
        get_shuffle_partitions(left.sparkSession), *on, *salt_columns
    )
    return salted_left.join(add_salt("right").hint("merge"), [*on, *salt_columns]).drop(
        *salt_columns
    )


def slice_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ordered groups into consecutive slices that each fit in one task.

    Adds `GROUP_COL` (a struct of the keys) and `SLICE_COL`. A window partitioned by both never
    holds an entire hot group; `join_slice_summaries` supplies context from the group's other
    slices. Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COL, F.spark_partition_id()
    )
    return checkpoint_to_scratch(partitioned).withColumn(GROUP_COL, F.struct(*keys))


def repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Give each slice its own partition; a window's hash partitioning could colocate several."""
    return slices.repartitionById(max(slices.rdd.getNumPartitions(), 1), SLICE_COL)


def slice_window(*order: Column | str) -> WindowSpec:
    """Return an ordered window partitioned by group and slice."""
    return Window.partitionBy(GROUP_COL, SLICE_COL).orderBy(*order)


def preceding_slices_window() -> WindowSpec:
    """Return a window over a group's earlier slices, given one row per group and slice."""
    return (
        Window.partitionBy(GROUP_COL)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def following_slices_window() -> WindowSpec:
    """Return a window over a group's later slices, nearest last, given one row per group and slice."""
    descending_window = Window.partitionBy(GROUP_COL).orderBy(F.desc(SLICE_COL))
    return descending_window.rowsBetween(Window.unboundedPreceding, -1)


def join_slice_summaries(slices: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join one summary row per group and slice; single-slice groups get nulls."""
    slice_count = F.count("*").over(Window.partitionBy(GROUP_COL))
    multi_slice_summaries = summaries.withColumn("slices", slice_count).filter(
        F.col("slices") > 1
    )
    # Only a slice's first and last groups can span slices: at most two rows per shuffle partition.
    return slices.join(
        F.broadcast(multi_slice_summaries.drop("slices")),
        [GROUP_COL, SLICE_COL],
        "left",
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    slices = slice_groups(df, keys, order)
    slice_sizes = slices.groupBy(GROUP_COL, SLICE_COL).count()
    offsets = slice_sizes.select(
        GROUP_COL,
        SLICE_COL,
        F.sum("count").over(preceding_slices_window()).alias("rows_before"),
    )
    row_number = F.coalesce("rows_before", F.lit(0)) + F.row_number().over(
        slice_window(*order)
    )
    joined = join_slice_summaries(repartition_by_slice(slices), offsets)
    return joined.select(*df.columns, row_number.alias(name))


def with_running_min(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace `column` with its running minimum within each group, scaling to groups of any size."""
    slices = slice_groups(df, keys, order)
    slice_mins = slices.groupBy(GROUP_COL, SLICE_COL).agg(F.min(column).alias("least"))
    preceding_mins = slice_mins.select(
        GROUP_COL,
        SLICE_COL,
        F.min("least").over(preceding_slices_window()).alias("least_before"),
    )
    running_min = F.least("least_before", F.min(column).over(slice_window(*order)))
    joined = join_slice_summaries(repartition_by_slice(slices), preceding_mins)
    return joined.withColumn(column, running_min).select(df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number.

    Below the window group limit threshold, Spark applies the limit in each task before the shuffle.
    Otherwise a window would send each whole group to one task, so rows are numbered in slices.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit < threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(name, F.row_number().over(window))
    else:
        ranked = with_row_number(df, keys, order, name)
    return ranked.filter(F.col(name) <= limit).withColumn(name, F.col(name).cast("int"))
