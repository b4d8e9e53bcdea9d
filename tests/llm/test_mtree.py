"""Tests for M-tree search against brute-force inner product search."""

import math

import numpy as np
import pytest

from barmart.llm.mtree import (
    MTree,
    choose_block_count,
    quantise,
    find_top_inner_products,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import table, with_colliding_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = (vectors @ vectors[query_id]).tolist()
    ranked_ids = sorted(
        set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
    )
    return [(n, scores[n]) for n in ranked_ids[:k]]


@pytest.mark.parametrize("page_size", [2, 7, 256])
@pytest.mark.parametrize(
    ("spread", "dimensions"), [(1, 2), (3, 6), (250, 64), (10**8, 3)]
)
def test_search_is_exact_with_ties_and_varying_norms(page_size, spread, dimensions):
    vectors = np.random.default_rng(spread).integers(
        -spread, spread + 1, (600, dimensions)
    )
    vectors[::3] //= 2
    tree = MTree(np.arange(600), vectors, page_size)
    for query_id in range(0, 600, 23):
        assert tree.search(vectors[query_id], 5, skip=query_id) == brute_force_knn(
            vectors, query_id, 5
        )


def test_pruning_skips_most_distance_computations_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.choice([-200, 200], (64, 16))
    vectors = centres[rng.integers(64, size=20_000)] + rng.integers(-3, 4, (20_000, 16))
    tree = MTree(np.arange(20_000), vectors, page_size=32)
    for query_id in range(20):
        assert tree.search(vectors[query_id], 5, skip=query_id) == brute_force_knn(
            vectors, query_id, 5
        )
    assert tree.distance_count < 0.25 * 20 * len(vectors)


def test_sharded_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (900, 8))
    vectors[::3] = vectors[0]
    vectors_df = with_colliding_columns(
        table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4, 200, block_queries=40
    )
    expected = [
        (query_id, rank, *neighbour)
        for query_id in range(0, 900, 10)
        for rank, neighbour in enumerate(brute_force_knn(vectors, query_id, 4), start=1)
    ]
    assert_rows_equal(result_df, expected)


def test_vectors_are_replicated_only_to_limit_task_size_or_increase_parallelism():
    assert choose_block_count(1_000_000, 20_000, tasks_per_shard=0.1) == 50
    assert choose_block_count(1_000_000, 20_000, tasks_per_shard=80) == 80
    assert (
        choose_block_count(500, 20_000, tasks_per_shard=80)
        == choose_block_count(0, 20_000, 80)
        == 1
    )


def test_tiles_are_partitioned_by_id_without_extra_hash_shuffle(spark):
    vectors_df = table(spark, [(n, [n, 1]) for n in range(40)], SCHEMA)
    plan = get_physical_plan(
        find_top_inner_products(
            vectors_df, vectors_df, 2, shard_rows=20, block_queries=20
        )
    ).lower()
    assert (
        "shufflepartitionidpassthrough" in plan and "hashpartitioning(task" not in plan
    )


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.25]),
        (0, [1.0, -0.25]),
        (1, [0.75]),
        (1, [0.75]),
        (2, []),
        (3, [-0.1, 0.5, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(
            [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1e30, 0.0]], start=4
        ),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 2).alias("vector")
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k=9
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 2), (0, 2, 1, 2), (0, 3, 2, 0), (0, 4, 3, -3)]
    )
