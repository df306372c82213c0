import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from venueloom.llm import queries
from venueloom.llm.nearest_neighbours import (
    build_index,
    measure_recall,
    route_queries,
    search,
)
from venueloom.llm.projection_forest import Forest


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "block"], F.lit("extra"))
    )


def assert_valid_neighbours(neighbours_df, vectors, k):
    """Assert that scores are exact and in descending order, and that recall@k is at least 0.9."""
    rows = np.array(collect_sorted_tuples(neighbours_df)).reshape(-1, k, 4)
    query_ids = rows[:, 0, 0].astype(int)
    neighbour_ids = rows[:, :, 2].astype(int)
    inner_products = vectors[query_ids] @ vectors.T
    inner_products[np.arange(len(query_ids)), query_ids] = -np.inf
    assert list(query_ids) == list(range(0, len(vectors), 20))
    assert np.all(rows[:, :, 1] == np.arange(1, k + 1)) and np.all(
        np.diff(rows[:, :, 3]) <= 0
    )
    assert rows[:, :, 3] == pytest.approx(
        np.take_along_axis(inner_products, neighbour_ids, 1), abs=1e-12
    )
    true_neighbour_ids = np.argsort(-inner_products.round(12), kind="stable")[:, :k]
    assert (
        np.mean([np.isin(*pair) for pair in zip(true_neighbour_ids, neighbour_ids)])
        >= 0.9
    )


def test_search_handles_varying_norms_and_duplicate_vectors_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 12)) * rng.uniform(0.2, 3, (6000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = make_vector_df(spark, list(enumerate(vectors)))
    index = build_index(vectors_df, k=10, shard_vectors=2500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert_valid_neighbours(
        search(index, queries_df, k=10, block_queries=160), vectors, 10
    )
    assert measure_recall(index, queries_df, k=10) >= 0.9


def test_forest_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((100, 32)).repeat(80, 0) + rng.normal(
        0, 0.1, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.from_bytes(
        Forest.grow(np.arange(8000), vectors, 20, 0.95).to_bytes()
    )
    assert np.all(np.sort(forest.rows) == np.arange(8000))
    assert np.mean([len(forest.candidates(query)) for query in vectors[::100]]) < 800


def test_saved_index_routes_queries_to_few_regions_on_clustered_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((100, 16)).repeat(40, 0) + rng.normal(
        0, 0.05, (4000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_vector_df(spark, list(enumerate(vectors)))
    build_index(vectors_df, k=10, shard_vectors=125, max_sample=1000).write.parquet(
        f"{tmp_path}/index"
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    shards = index.filter("region IS NOT NULL").collect()
    ids_per_shard = [Forest.from_bytes(row.trees).ids for row in shards]
    assert sorted(np.concatenate(ids_per_shard)) == list(range(4000))
    assert (
        max(map(len, ids_per_shard)) < 2 * 125
        and len({row.region for row in shards}) == 32
    )
    assert route_queries(index, queries_df).count() <= 200 * 32 / 4
    assert_valid_neighbours(
        search(index, queries_df, k=10, block_queries=15), vectors, 10
    )


def test_duplicate_vectors_are_split_across_shards_of_one_region(spark):
    rows = [(n, [1, 2]) for n in range(300)] + [(n, [n, 1, 1]) for n in (300, 301)]
    vectors_df = make_vector_df(spark, rows)
    index = build_index(vectors_df, k=2, shard_vectors=50)
    assert index.filter("dimensions = 2 AND region = 0").count() == 6
    neighbours_df = search(index, vectors_df.filter("vec_id IN (1, 300)"), k=2)
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 0, 5),
        (1, 2, 2, 5),
        (300, 1, 301, 300 * 301 + 2),
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (1, [-3, 0]),
    ]
    rows += [(None, [9, 9]), (4, [9, 9, 9]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_vector_df(spark, rows)
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = make_vector_df(spark, [])
    assert collect_sorted_tuples(search(build_index(vectors_df), vectors_df)) == []


def test_returns_top_20_neighbours_for_every_20th_sample_vector(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert_valid_neighbours(queries.similar_embeddings(spark, sample), vectors, 20)
