"""All-pairs similarity search within groups of sets, without materializing a row per pair.

Two sets are linked if they meet the similarity threshold. For each of its sets, a task emits the
link count and the minimum set id in its connected component.

A group too large for one task is first split into core and non-core sets. Core sets are so close
to the group's consensus that, by the triangle inequality, any two are linked, so their links are
counted without comparing them. Non-core sets are partitioned into tiles, which are compared with
each other and with the core tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import ascending_sequence
from venueloom.llm import batches, words
from venueloom.operators.hot_keys import top_n_per_group, join_aggregated
from venueloom.session import materialize_with_stats, get_shuffle_partitions

# Number of sets sampled to compute a large group's consensus. Affects performance, not results.
CONSENSUS_SAMPLE_SIZE = 15

# Number of cells of the set-by-shingle matrix that a task builds at a time.
_MATRIX_CELLS = 1 << 22
_TILE_PAIR_KEY = ["group", "low_tile", "high_tile"]


@dataclass(frozen=True)
class TokenMatchMeasure:
    """Links sets whose `brief` signatures match in at least `least_equal` positions."""

    least_equal: int

    def linked(self, batch: pa.RecordBatch, left: slice, right: slice) -> np.ndarray:
        signatures = self._briefs(batch)
        matches = signatures[left, None, :] == signatures[None, right, :]
        return matches.view(np.uint8).sum(axis=2, dtype=np.uint8) >= self.least_equal

    def in_core(self, batch: pa.RecordBatch, is_sample: np.ndarray) -> np.ndarray:
        signatures = self._briefs(batch)
        hamming_distances = np.count_nonzero(
            signatures != np.median(signatures[is_sample], axis=0), axis=1
        )
        return 2 * hamming_distances <= signatures.shape[1] - self.least_equal

    @staticmethod
    def _briefs(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch["brief"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )


@dataclass(frozen=True)
class ExactJaccardMeasure:
    """Links sets by the exact Jaccard similarity of their `text` shingles."""

    width: int
    threshold: Fraction

    def linked(self, batch: pa.RecordBatch, left: slice, right: slice) -> np.ndarray:
        """Return the adjacency matrix, computing intersections as shared-shingle matrix products."""
        shingles, row_indices = self._members(batch)
        sizes = np.bincount(row_indices)
        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        col_indices = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
        row_indices = row_indices[shared_mask]
        chunk_width = max(1, _MATRIX_CELLS // len(batch))
        intersections = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
        for chunk in batches.runs(col_indices // chunk_width):
            matrix = np.zeros(
                (len(batch), col_indices[chunk.stop - 1] % chunk_width + 1), np.float32
            )
            matrix[row_indices[chunk], col_indices[chunk] % chunk_width] = 1
            intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
        return _meets_jaccard_threshold(
            self.threshold, intersections, sizes[left, None] + sizes[None, right]
        )

    def in_core(self, batch: pa.RecordBatch, is_sample: np.ndarray) -> np.ndarray:
        shingles, row_indices = self._members(batch)
        consensus = 2 * np.bincount(shingles, is_sample[row_indices]) > is_sample.sum()
        intersections = np.bincount(
            row_indices[consensus[shingles]], minlength=len(batch)
        )
        return _meets_jaccard_threshold(
            (1 + self.threshold) / 2,
            intersections,
            np.bincount(row_indices) + consensus.sum(),
        )

    def _members(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (shingle id, row index) pairs as two arrays, sorted by shingle id."""
        shingles = words.split(batch["text"]).windows(self.width, keep_short=True)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(shingles.bounds))
        return words.distinct_pairs(np.unique_inverse(shingles.hashes)[1], row_indices)


SimilarityMeasure = TokenMatchMeasure | ExactJaccardMeasure


def _meets_jaccard_threshold(
    threshold: Fraction, intersections: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    return (
        intersections * threshold.denominator
        >= (size_sums - intersections) * threshold.numerator
    )


def link_groups(
    members_df: DataFrame, num_tiles: Column, measure: SimilarityMeasure
) -> DataFrame:
    """Find links within each group and return partial aggregates (`set_id`, `least`, `links`).

    `members_df` has the columns (`group`, `size`, `set_id`, `copies`). `num_tiles` is the number of
    task-sized tiles in a group. Each link is weighted by the linked set's `copies`.
    """
    members_df = materialize_with_stats(members_df.withColumn("tiles", num_tiles))
    tiled_df = members_df.filter(F.col("tiles") == 1)
    tiled_df = tiled_df.withColumns(dict.fromkeys(["tile", "other"], F.lit(0)))
    large_groups_df = members_df.filter(F.col("tiles") > 1)
    if large_groups_df.isEmpty():
        return materialize_with_stats(_compare_tile_pairs(tiled_df, measure))

    marked_df = materialize_with_stats(_mark_core_sets(large_groups_df, measure))
    core_stats = marked_df.filter("in_core").groupBy("group")
    core_stats = core_stats.agg(F.count("*"), F.sum("copies"), F.min("set_id"))
    marked_df = join_aggregated(
        marked_df,
        core_stats.toDF("group", "core_size", "core_copies", "least"),
        ["group"],
    )
    core_df = marked_df.filter(F.col("in_core") & (F.col("core_size") > 1))
    core_links_df = core_df.select(
        "set_id", "least", F.col("core_copies") - F.col("copies")
    )
    tiled_df = tiled_df.union(
        _replicate_to_tile_pairs(marked_df).select(tiled_df.columns)
    )
    return materialize_with_stats(
        _compare_tile_pairs(tiled_df, measure).union(core_links_df)
    )


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return F.explode(ascending_sequence(F.lit(0), num_tiles - 1))


def _mark_core_sets(
    large_groups_df: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Add `in_core`. The sample is replicated to every tile so all compute the same consensus."""

    def mark_tile(tile: pa.Table) -> pa.Table:
        is_sample = tile["votes"].to_numpy()
        in_core = measure.in_core(pa.concat_batches(tile.to_batches()), is_sample)
        return (
            tile.select(columns)
            .append_column("in_core", pa.array(in_core))
            .filter(~is_sample)
        )

    columns = large_groups_df.columns
    num_tiles = F.col("tiles")
    sample_df = top_n_per_group(
        large_groups_df,
        ["group"],
        [F.xxhash64("set_id"), "set_id"],
        CONSENSUS_SAMPLE_SIZE,
        "turn",
    )
    tiled_df = large_groups_df.withColumns(
        {"tile": _assign_tile(num_tiles), "votes": F.lit(False)}
    ).union(sample_df.select(*columns, _explode_tiles(num_tiles), F.lit(True)))
    schema = large_groups_df.withColumn("in_core", F.lit(True)).schema
    return tiled_df.groupBy("group", "tile").applyInArrow(mark_tile, schema)


def _replicate_to_tile_pairs(marked_df: DataFrame) -> DataFrame:
    """Assign each set a `tile` and emit one row per `other` tile to compare it with.

    Core tiles are numbered after non-core tiles.
    """
    core_size = F.coalesce("core_size", F.lit(0))
    in_core = F.col("in_core")
    num_core_tiles, num_non_core_tiles = (
        F.ceil(F.col("tiles") * num_sets / F.col("size"))
        for num_sets in (core_size, F.col("size") - core_size)
    )
    tile = F.when(in_core, num_non_core_tiles + _assign_tile(num_core_tiles)).otherwise(
        _assign_tile(num_non_core_tiles)
    )
    num_replicas = F.when(in_core, num_non_core_tiles).otherwise(
        num_non_core_tiles + num_core_tiles
    )
    return marked_df.select(
        "*", tile.alias("tile"), _explode_tiles(num_replicas).alias("other")
    )


def _compare_tile_pairs(tiled_df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    pair_cols = {
        "low_tile": F.least("tile", "other"),
        "high_tile": F.greatest("tile", "other"),
    }
    # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
    partitioned_df = tiled_df.withColumns(pair_cols).repartition(
        get_shuffle_partitions(tiled_df.sparkSession), *_TILE_PAIR_KEY
    )
    return partitioned_df.sortWithinPartitions(*_TILE_PAIR_KEY, "tile").mapInArrow(
        partial(_compare_partition, measure=measure),
        "set_id long, least long, links long",
    )


def _compare_partition(
    stream: Iterator[pa.RecordBatch], *, measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    for batch, tile_pairs in batches.rebatch_by_group(stream, _TILE_PAIR_KEY):
        ids, copies, tile, low_tile, high_tile = (
            batch[name].to_numpy()
            for name in ("set_id", "copies", "tile", *_TILE_PAIR_KEY[1:])
        )
        min_ids = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for rows in tile_pairs:
            num_rows = rows.stop - rows.start
            is_self_pair = low_tile[rows.start] == high_tile[rows.start]
            left_size = int(np.count_nonzero(tile[rows] == low_tile[rows]))
            left = slice(0, left_size)
            right = slice(0 if is_self_pair else left_size, num_rows)
            adjacency = measure.linked(batch[rows], left, right)
            if is_self_pair:
                np.fill_diagonal(adjacency, False)
            if adjacency.any():
                link_counts[rows][left] = adjacency @ copies[rows][right]
                link_counts[rows][right] = copies[rows][left] @ adjacency
                min_ids[rows] = _min_reachable_ids(ids[rows], adjacency, left, right)
        yield pa.record_batch(
            {"set_id": ids, "least": min_ids, "links": link_counts}
        ).filter(link_counts > 0)


def _min_reachable_ids(
    ids: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the minimum id reachable from each set in a tile pair, using label propagation."""
    order = np.argsort(ids)
    ranks = np.argsort(order).astype(np.int32)
    sentinel = np.int32(len(ids))
    while True:
        previous_ranks = ranks.copy()
        ranks[left] = np.minimum(
            ranks[left], np.where(adjacency, ranks[right], sentinel).min(axis=1)
        )
        ranks[right] = np.minimum(
            ranks[right], np.where(adjacency.T, ranks[left], sentinel).min(axis=1)
        )
        ranks = ranks[order[ranks]]
        if np.array_equal(ranks, previous_ranks):
            return ids[order[ranks]]
