"""Approximate maximum inner product search using forests of random-projection trees.

A routing tree (`Crown`), built on a sample, partitions the space into regions. Each region is
hash-partitioned into shards of bounded size, so that many identical vectors cannot cause skew, and
each shard gets its own forest. Blocks of queries are routed to the shards of their nearest regions,
where the forest generates candidates that are reranked exactly. The top results from each shard are
then merged per query.

The number of regions searched per query is calibrated on the data: a few when the vectors are
clustered, and nearly all when they are isotropic.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches
from venueloom.llm.projection_forest import Crown, Forest
from venueloom.operators.hot_keys import top_n_per_group
from venueloom.session import materialize_with_stats, passing_steps

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 2048
MAX_SAMPLE_SIZE = 32_768
# Number of sampled vectors whose exact neighbours, over all rows, calibrate the regions to search.
ROUTER_PROBES = 256
# Fraction of all missed neighbours allowed to lie in regions that their query does not search.
ROUTER_MISS_SHARE = 0.2

_REGION_KEY = ["dimensions", "region"]
_SHARD_KEY = [*_REGION_KEY, "shard"]
_SEARCH_TASK_KEY = [*_SHARD_KEY, "block"]
_INDEX_SCHEMA = "dimensions int, region int, shard int, trees binary"


@passing_steps()
def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    shard_vectors: int = VECTORS_PER_SHARD,
    max_sample: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Build an index of serialized `trees` from (`vec_id`, `embedding`) that can be saved and reused.

    The index has one forest per `region` and `shard`. Rows where both are null hold the routers,
    which are built on at most `max_sample` rows. Routers and forests calibrate their search budgets
    by brute-forcing a few stored vectors, so that together they reach `recall` for the `k` nearest
    neighbours. Duplicate rows are indexed once. Rows with a null id, or with a vector that is null,
    zero, or has a null or non-finite component, are skipped. Empty input produces an empty index,
    and other columns are ignored.
    """

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_to_numpy_arrays(shard), k, recall / router_recall)
        return shard.select(_SHARD_KEY)[:1].append_column(
            "trees", pa.array([forest.to_bytes()])
        )

    def assign_regions(embeddings: pa.Array) -> batches.Columns:
        regions = np.zeros(len(embeddings), np.int32)
        for router, indices, group_vectors in _group_by_router(embeddings, routers):
            regions[indices] = router.homes(group_vectors)
        return {"region": regions}

    valid_df = materialize_with_stats(_filter_valid_vectors(vectors))
    router_recall = 1 - ROUTER_MISS_SHARE * (1 - recall)
    routers = _build_routers(valid_df, k, router_recall, shard_vectors, max_sample)
    assigned_df = batches.with_computed_columns(
        valid_df, F.col("embedding"), assign_regions, "region int"
    )
    with_shard_counts_df = assigned_df.join(
        _count_partitions_by_region(assigned_df, shard_vectors, "shards"), _REGION_KEY
    )
    by_shard = with_shard_counts_df.withColumn(
        "shard", _assign_partition("shards")
    ).groupBy(_SHARD_KEY)
    router_rows = [
        {"dimensions": dimensions, "trees": router.to_bytes()}
        for dimensions, router in routers.items()
    ]
    router_table = pa.Table.from_pylist(
        router_rows, batches.as_arrow_schema(_INDEX_SCHEMA)
    )
    index_df = by_shard.applyInArrow(build_forest, _INDEX_SCHEMA).union(
        valid_df.sparkSession.createDataFrame(router_table)
    )
    return materialize_with_stats(index_df, lasting=True)


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    exhaustive: bool = False,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the inner product in double precision, with ties broken by the smaller `vec_id`. A
    query only matches vectors with the same dimensionality and a different id; for duplicate ids,
    the highest-scoring pair is kept. Queries are validated like indexed rows, and other columns are
    ignored. `exhaustive` bypasses the trees and reranks every row, which gives the exact result.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(query_block):
            forest = Forest.from_bytes(shard["trees"][0].as_py())
            for query_id, query in zip(*_to_numpy_arrays(query_block)):
                candidates = (
                    np.arange(len(forest.ids))
                    if exhaustive
                    else forest.candidates(query)
                )
                top_indices, scores = forest.rerank(query, query_id, candidates, k)
                results["query_id"] += [query_id] * len(top_indices)
                results["vec_id"] += forest.ids[top_indices].tolist()
                results["score"] += scores.tolist()
        return pa.table(results, schema)

    ddl = "query_id long, vec_id long, score double"
    schema = batches.as_arrow_schema(ddl)
    forests_df = index_df.filter(F.col("region").isNotNull())
    routed_df = route_queries(index_df, queries_df, exhaustive)
    block_counts_df = _count_partitions_by_region(routed_df, block_queries, "blocks")
    task_forests_df = forests_df.join(block_counts_df, _REGION_KEY).withColumn(
        "block", _explode_partitions("blocks")
    )
    shard_counts_df = forests_df.groupBy(_REGION_KEY).agg(
        (F.max("shard") + 1).alias("shards")
    )
    task_queries_df = routed_df.join(
        block_counts_df.join(shard_counts_df, _REGION_KEY), _REGION_KEY
    ).select(
        *routed_df.columns,
        _assign_partition("blocks").alias("block"),
        _explode_partitions("shards").alias("shard"),
    )
    results_df = (
        task_forests_df.groupBy(_SEARCH_TASK_KEY)
        .cogroup(task_queries_df.groupBy(_SEARCH_TASK_KEY))
        .applyInArrow(search_shard, ddl)
    )
    pairs_df = results_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_n_per_group(
        pairs_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def route_queries(
    index_df: DataFrame, queries_df: DataFrame, exhaustive: bool = False
) -> DataFrame:
    """Return one row per valid query and `region` to search."""

    def route_batch(embeddings: pa.Array) -> batches.Columns:
        regions = [[0]] * len(embeddings)
        for router, indices, group_vectors in _group_by_router(embeddings, routers):
            for idx, query in zip(indices, group_vectors):
                regions[idx] = router.route(query, exhaustive)
        return {"regions": regions}

    # Safe to collect: in total, the routers have fewer hyperplanes than their sample had vectors.
    router_rows = index_df.filter(F.col("region").isNull()).collect()
    routers = {row.dimensions: Crown.from_bytes(row.trees) for row in router_rows}
    valid_df = _filter_valid_vectors(queries_df)
    routed_df = batches.with_computed_columns(
        valid_df, F.col("embedding"), route_batch, "regions array<int>"
    )
    return materialize_with_stats(routed_df).select(
        *valid_df.columns, F.explode("regions").alias("region")
    )


def measure_recall(index_df: DataFrame, queries_df: DataFrame, k: int = 20) -> float:
    """Return recall@k against an exhaustive search, or 1 if there are no true neighbours."""
    exact_df = search(index_df, queries_df, k, exhaustive=True).select(
        "query_id", "vec_id"
    )
    joined_df = exact_df.join(
        search(index_df, queries_df, k), ["query_id", "vec_id"], "left"
    )
    num_expected, num_found = joined_df.agg(F.count("*"), F.count("rank")).first()
    return num_found / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct rows with a non-null id and a finite, non-zero vector, adding `dimensions`."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _count_partitions_by_region(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    num_partitions = F.ceil(F.count("*") / rows_per_partition).cast("int")
    return materialize_with_stats(
        df.groupBy(_REGION_KEY).agg(num_partitions.alias(output_col))
    )


def _assign_partition(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_partitions_col).cast("int")


def _explode_partitions(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


def _to_numpy_arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table(table).sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _group_by_router(
    embeddings: pa.Array, routers: Mapping[int, Crown]
) -> Iterator[tuple[Crown, np.ndarray, np.ndarray]]:
    """Yield each router with the indices and values of the vectors that match its dimensionality."""
    lengths = embeddings.value_lengths().to_numpy()
    for dimensions, router in routers.items():
        indices = np.flatnonzero(lengths == dimensions)
        yield router, indices, embeddings.take(indices).flatten().to_numpy().reshape(
            -1, dimensions
        )


def _build_routers(
    vectors_df: DataFrame, k: int, recall: float, shard_vectors: int, max_sample: int
) -> dict[int, Crown]:
    """Build a router for each dimensionality that needs multiple shards; the rest use a single region."""
    total_rows = max(vectors_df.count(), 1)
    routers = {}
    sample_key = F.pmod(F.xxhash64("embedding", "vec_id"), F.lit(total_rows))
    sample = (
        vectors_df.filter(sample_key < max_sample)
        .orderBy(sample_key, "vec_id")
        .limit(max_sample)
        .toArrow()
    )
    lengths = sample["dimensions"].to_numpy()
    for dimensions in np.unique(lengths).tolist():
        group_sample = sample.filter(lengths == dimensions)
        num_regions = batches.get_num_partitions(
            total_rows * len(group_sample) // len(sample), shard_vectors
        )
        if num_regions > 1:
            router = Crown.grow(_to_numpy_arrays(group_sample)[1], num_regions)
            group_df = vectors_df.filter(F.col("dimensions") == dimensions)
            regions_needed = _count_regions_needed(
                router, group_df, group_sample[:ROUTER_PROBES], k
            )
            regions_to_visit = np.quantile(
                regions_needed or [1], recall, method="higher"
            )
            routers[dimensions] = replace(
                router, regions_to_visit=int(regions_to_visit)
            )
    return routers


def _count_regions_needed(
    router: Crown, vectors_df: DataFrame, probes: pa.Table, k: int
) -> list[int]:
    """Return the number of regions that must be searched to reach each true neighbour of each probe."""

    def find_batch_top_k(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            ids, vectors = _to_numpy_arrays(batch)
            scores = np.where(
                probe_ids[:, None] == ids, -np.inf, probe_vectors @ vectors.T
            )
            top_indices = np.argpartition(-scores, min(k, len(ids)) - 1)[:, :k]
            probe_idx = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            row_idx = top_indices.ravel()
            regions = router.homes(vectors)
            results = {
                "probe": probe_idx,
                "region": regions[row_idx],
                "score": scores[probe_idx, row_idx],
            }
            yield pa.record_batch(results).filter(ids[row_idx] != probe_ids[probe_idx])

    probe_ids, probe_vectors = _to_numpy_arrays(probes)
    candidates_df = batches.limit_arrow_batch_size(vectors_df).mapInArrow(
        find_batch_top_k, "probe long, region int, score double"
    )
    neighbours_df = top_n_per_group(
        candidates_df, ["probe"], [F.desc("score"), "region"], k, "rank"
    )
    routes = [router.route(probe, exhaustive=True) for probe in probe_vectors]
    return [routes[row.probe].index(row.region) + 1 for row in neighbours_df.collect()]
