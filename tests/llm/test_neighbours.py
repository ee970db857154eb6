import math

import numpy as np
import pytest

from feverline.llm import vantage_tree
from feverline.llm.neighbours import build_index, compute_recall, search_index
from feverline.llm.vantage_tree import build_tree, search_tree
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    """Return each query's exact k nearest neighbours as (query ID, rank, neighbour ID, distance) rows."""
    rows = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        nearest = sorted(
            (
                math.sqrt(
                    np.square(np.subtract(vectors[query_id], vectors[vec_id])).sum()
                ),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "size, dimension, leaf_size",
    [(1, 2, 2), (3, 1, 2), (9, 2, 2), (400, 3, 4), (300, 40, 16)],
)
def test_search_with_factor_one_is_exact_including_ties(size, dimension, leaf_size):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    vectors = rng.integers(-3, 4, (size, dimension)) / 10 + 1000
    actual = search_tree(
        build_tree(ids, vectors, leaf_size), ids[:40], vectors[:40], 5, factor=1
    )
    assert list(zip(*actual)) == [
        (query_id, vec_id, distance)
        for query_id, _, vec_id, distance in brute_force_knn(
            dict(zip(ids, vectors)), ids[:40], 5
        )
    ]


def test_larger_factor_scans_fewer_vectors_within_approximation_bound(monkeypatch):
    ids = np.arange(4000)
    vectors = np.random.default_rng(0).normal(size=(4000, 6))
    tree = build_tree(ids, vectors, 16)
    original_offer = vantage_tree._TopKNeighbours.offer
    scan_counts = []

    def offer_spy(self, query_indices, start, end):
        scan_counts[-1] += len(query_indices) * (end - start)
        original_offer(self, query_indices, start, end)

    def search(factor):
        scan_counts.append(0)
        return search_tree(tree, ids[:200], vectors[:200], 10, factor)

    monkeypatch.setattr(vantage_tree._TopKNeighbours, "offer", offer_spy)
    exact = search(1)
    default = search(1.25)
    relaxed = search(4)
    assert scan_counts[2] < scan_counts[1] < scan_counts[0] < 0.6 * 200 * 4000
    assert (relaxed[2] <= 4 * exact[2]).all()
    assert len(set(zip(*exact[:2])) & set(zip(*default[:2]))) >= 0.95 * 2000


def test_search_handles_edge_cases_across_shards_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist())
    )
    valid_vectors |= {n: valid_vectors[0] for n in range(300, 450)} | {
        500: [1.0, 2.0],
        501: [1.0, 3.0],
        520: [4.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] + [1.0] * 7,
        [-math.inf] + [1.0] * 7,
    ]
    rows = [
        *valid_vectors.items(),
        (20, valid_vectors[20]),
        (40, [99.0] * 8),
        (None, valid_vectors[60]),
    ]
    rows += zip(range(600, 800, 20), invalid_vectors)
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))

    index_df = build_index(vectors_df, shard_bytes=6000, leaf_size=8)
    neighbours_df = search_index(
        index_df, vectors_df.filter("vec_id % 20 = 0"), k=10, factor=1, block_bytes=600
    )
    assert index_df.count() > 5
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        valid_vectors, [n for n in valid_vectors if n % 20 == 0], 10
    )
    assert (
        compute_recall(
            neighbours_df.filter("rank <= 5 and query_id = 0"),
            neighbours_df.filter("query_id = 0"),
        )
        == 0.5
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []
