from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import sorted_tuples, read_rows, table
from tickloom.llm import mtree, queries, vector_search


def search(spark, rows: list[tuple], k: int) -> list[tuple]:
    embeddings_df = table(
        spark, "vec_id long, embedding array<double>", rows
    ).withColumn("vector", F.lit("clash"))
    vectors_df = vector_search.quantise(embeddings_df, 64)
    index = vector_search.build_index(vectors_df, shard_vectors=700)
    return sorted_tuples(
        vector_search.search_top_k(
            index, vectors_df.filter("vec_id % 20 = 0"), k, block_queries=40
        )
    )


def test_neighbours_match_brute_force_on_snapshot(spark, snapshot):
    expected = brute_force.top_k(
        read_rows(snapshot, "embeddings", "vec_id", "embedding"), 20
    )
    assert sorted_tuples(queries.nearest_vectors(spark, snapshot)) == sorted_tuples(
        expected
    )


def test_sharded_search_is_exact_for_ties_duplicates_and_edge_case_vectors(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.gauss(0, rng.choice([0.02, 1, 30])) for _ in range(3)])
        for vec_id in range(-200, 1000)
    ]
    rows += [(vec_id, [40.0, 50.0, -60.0]) for vec_id in range(1000, 1700)]
    edge_cases = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0, 0],
        [],
        [0.0] * 3,
    ]
    edge_cases += [[9.0], [1.0] * 5, [1e7 + 0.1, 3, 1e7]]
    rows += [(2000 + 20 * i, vector) for i, vector in enumerate(edge_cases)]
    rows += [(None, [99.0] * 3), rows[0], rows[1], (0, [5.0, 5.0, 5.0])]
    assert search(spark, rows, 7) == sorted_tuples(brute_force.top_k(rows, 7))


def test_returns_all_candidates_when_fewer_than_k_regardless_of_norm(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0]), (2, [4e7]), (3, [2.0, 1e30])]
    assert search(spark, rows, 20) == [
        (0, 1, 2, 4096 * 40_000_000),
        (0, 2, 3, 8192),
        (0, 3, 1, -4096),
    ]


def test_long_overflow_raises_only_for_scores_in_top_k(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [-1e30])]
    assert search(spark, rows, 1) == [(0, 1, 1, -4096)]
    with pytest.raises(Exception, match="does not fit a long"):
        search(spark, rows, 2)


def test_routing_prunes_most_shards_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    shard_visits = []
    original_search = vector_search._search
    centres = rng.normal(size=(20, 16))
    points = (centres / np.linalg.norm(centres, axis=1)[:, None])[
        rng.integers(0, 20, 2000)
    ]
    rows = list(enumerate((10 * points + rng.normal(0, 0.1, points.shape)).tolist()))

    def search_spy(index, routed_df, *limits):
        shard_visits.append(routed_df.agg(F.sum(F.size("shards"))).first()[0])
        return original_search(index, routed_df, *limits)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    vectors_df = vector_search.quantise(
        table(spark, "vec_id long, embedding array<double>", rows), 64
    )
    index = vector_search.build_index(vectors_df, shard_vectors=100)
    result_df = vector_search.search_top_k(
        index, vectors_df.filter("vec_id % 20 = 0"), 5
    )
    assert sorted_tuples(result_df) == sorted_tuples(brute_force.top_k(rows, 5))
    assert 100 <= sum(shard_visits) < 0.15 * 100 * index.cells.shards.sum()


def test_mtree_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (
        centres[rng.integers(0, 40, 8000)] + rng.normal(0, 10, (8000, 16))
    ).astype(np.int64)
    searcher = mtree.BestFirstSearch(
        mtree.build(np.arange(8000), vectors, leaf_entries=64),
        np.arange(-100, 0),
        vectors[:100],
        5,
    )
    assert (
        searcher.run()[2].reshape(100, 5) == -np.sort(-vectors[:100] @ vectors.T)[:, :5]
    ).all()
    assert searcher.computed < 0.2 * 100 * 8000
