"""Multi-pass best-fit bin packing of token pieces into sequences.

Each task packs its partition with best-fit decreasing and seals the bins that are nearly full. The
underfilled bins of `FAN_IN` tasks become the input of one task in the next pass, until one task
remains. Packing uses only keys and lengths, so token data is not shuffled between passes.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches, words
from venueloom.session import materialize_with_stats

ITEMS_PER_TASK = 100_000
FAN_IN = 8
SEAL_FILL_RATIO = 0.995

_BIN_SCHEMA = "task int, sealed boolean, length long, members array<struct<key: long, offset: long>>"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces_df: DataFrame, capacity: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset` within that sequence.

    Pieces in a sequence are contiguous from offset 0. Every row is placed exactly once, including
    duplicates, and ties on length are broken by input order. Existing `sequence_id` and `offset`
    columns are overwritten. The job fails if a length is null or outside 1 to `capacity`.
    Sequence ids are not consecutive and depend on the input partitioning.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"A piece must have from 1 to {capacity} tokens.")
    )
    keyed_df = materialize_with_stats(
        pieces_df.select(
            F.monotonically_increasing_id().alias("key"),
            length.cast("long").alias("length"),
            F.struct(*batches.columns_except(pieces_df, *_PLACEMENT_COLUMNS)).alias(
                "row"
            ),
        )
    )
    full_df = keyed_df.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")}
    )
    short_df = keyed_df.filter(F.col("length") < capacity)
    packed_df = short_df.join(
        _compute_placements(short_df, capacity, items_per_task), "key"
    )
    return full_df.unionByName(packed_df).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths`.

    Group size is bounded because a sequence has at most as many pieces as tokens.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.flatten("pieces.ids").alias("ids"),
        )
    )


def _compute_placements(
    short_df: DataFrame, capacity: int, items_per_task: int
) -> DataFrame:
    num_tasks = batches.get_num_partitions(short_df.count(), items_per_task)
    items_df = short_df.select(
        F.pmod(F.xxhash64("key"), F.lit(num_tasks)).cast("int").alias("task"),
        "length",
        F.array(F.struct("key", F.lit(0).cast("long").alias("offset"))).alias(
            "members"
        ),
    )
    sealed_dfs = []
    while num_tasks:
        # Carry over only the least-filled bins, so later tasks are no larger than first-pass tasks.
        max_unsealed = items_per_task // FAN_IN if num_tasks > 1 else 0
        bins_df = _pack_tasks(
            items_df.repartitionById(num_tasks, "task"), capacity, max_unsealed
        )
        sealed_dfs.append(bins_df.filter("sealed"))
        items_df = bins_df.filter("not sealed").withColumn(
            "task", (F.col("task") / FAN_IN).cast("int")
        )
        num_tasks = (
            batches.get_num_partitions(num_tasks, FAN_IN) if num_tasks > 1 else 0
        )
    return reduce(DataFrame.union, sealed_dfs).select(
        F.col("members")[0]["key"].alias("sequence_id"), F.inline("members")
    )


def _pack_tasks(items_df: DataFrame, capacity: int, max_unsealed: int) -> DataFrame:
    by_task = items_df.groupBy("task")
    return materialize_with_stats(
        by_task.applyInArrow(
            lambda group: _pack_task(group, capacity, max_unsealed), _BIN_SCHEMA
        )
    )


def _pack_task(items: pa.Table, capacity: int, max_unsealed: int) -> pa.Table:
    """Pack one task's items, each a list of pieces, into bins that can be items in the next pass."""
    lengths = items["length"].to_numpy()
    members = items["members"].combine_chunks()
    keys, offsets = (field.to_numpy() for field in members.flatten().flatten())
    member_counts = members.value_lengths().to_numpy()
    member_starts = words.offsets(member_counts)[:-1]
    longest_first = np.lexsort([keys[member_starts], -lengths])
    bins = best_fit(lengths[longest_first].tolist(), capacity)

    item_order = longest_first[list(chain.from_iterable(bins))]
    bin_edges = words.offsets(list(map(len, bins)))
    item_starts = words.offsets(lengths[item_order])
    bin_lengths = np.diff(item_starts[bin_edges])
    item_offsets = item_starts[:-1] - np.repeat(
        item_starts[bin_edges[:-1]], np.diff(bin_edges)
    )
    member_order = words.concat_ranges(
        member_starts[item_order], member_counts[item_order]
    )
    placements = pa.StructArray.from_arrays(
        [
            keys[member_order],
            offsets[member_order] + np.repeat(item_offsets, member_counts[item_order]),
        ],
        ["key", "offset"],
    )
    least_filled = np.argsort(bin_lengths, kind="stable")[:max_unsealed]
    is_sealed = np.ones(len(bins), bool)
    is_sealed[least_filled] = bin_lengths[least_filled] >= SEAL_FILL_RATIO * capacity
    return pa.table(
        {
            "task": pa.repeat(items["task"][0], len(bins)),
            "sealed": is_sealed,
            "length": bin_lengths,
            "members": pa.ListArray.from_arrays(
                words.offsets(member_counts[item_order])[bin_edges], placements
            ),
        }
    )


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, in order, to the fullest bin it fits in and return item indices per bin."""
    bins: list[list[int]] = []
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    for item_index, length in enumerate(lengths):
        position = bisect_left(free_spaces, length)
        if position == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[position]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        target_bin.append(item_index)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(target_bin)
    return bins
