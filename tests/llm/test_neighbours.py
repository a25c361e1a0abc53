from itertools import product

import numpy as np
import pytest

from gaugeworks.llm import neighbours, queries
from gaugeworks.llm.neighbours import (
    exact_neighbours,
    fit_hash_family,
    measure_recall,
    nearest_neighbours,
)
from gaugeworks.llm.stable_hashing import HashFamily
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import read_table_rows, with_conflicting_columns


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def pairwise_cosine_similarity(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def test_recall_on_corpus_embeddings(spark, medium_data):
    rows = sorted(
        read_table_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert [row["vec_id"] for row in rows] == list(range(len(rows)))
    scores = pairwise_cosine_similarity(np.array([row["embedding"] for row in rows]))
    ground_truth = {
        (q, v) for q in range(0, len(rows), 50) for v in np.argsort(-scores[q])[:5]
    }
    actual = sorted(queries.similar_embeddings(spark, medium_data).collect())
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)
    assert all(
        abs(row.score - scores[row.query_id, row.vec_id]) < 1e-14 for row in actual
    )


def test_clustered_data_yields_small_buckets_and_recall_generalizes(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(np.repeat(rng.normal(size=(200, 24)), 15, axis=0), 0.2)
    vectors = make_embeddings(spark, enumerate(matrix.tolist()))
    query_vectors = vectors.filter("vec_id % 3 = 0")
    family = fit_hash_family(vectors, query_vectors, sample_queries=100)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_candidate = np.isin(
        family.buckets(unit_vectors), family.probed_buckets(unit_vectors[:1])
    ).any(axis=1)
    assert is_candidate.mean() < 0.05
    approx_df = nearest_neighbours(vectors, query_vectors, 5, family)
    exact_df = exact_neighbours(vectors, query_vectors)
    assert measure_recall(approx_df, exact_df).first().recall >= 0.9


def test_probes_are_ordered_by_cost():
    family = HashFamily(tables=1, probes=20, functions=4, width=1.0)
    unit_vector = np.array([[0.6, 0.8]])
    positions, weights, _ = (part.ravel() for part in family._project(unit_vector))
    perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
    costs = (
        np.select(
            [perturbations < 0, perturbations > 0], [positions % 1, 1 - positions % 1]
        )
        ** 2
    ).sum(axis=1)
    expected = (
        family.buckets(unit_vector)[0] + perturbations[np.argsort(costs)[:20]] @ weights
    )
    assert family.probed_buckets(unit_vector).ravel().tolist() == expected.tolist()


def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_lowest_id(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    vectors = make_embeddings(
        spark, [(n, [0.1, 0.7, -0.3]) for n in [*range(100), *[1] * 40]]
    )
    result_df = nearest_neighbours(vectors, vectors, k=2).select(
        "query_id", "rank", "vec_id"
    )
    lowest_ids = {q: [n for n in range(3) if n != q] for q in range(100)}
    assert_same_rows(
        result_df,
        [(q, r + 1, ids[r]) for q, ids in lowest_ids.items() for r in range(2)],
    )


@pytest.mark.parametrize("family", [None, HashFamily(functions=30, width=0.01)])
def test_edge_case_vectors_and_fewer_than_k_candidates(spark, family):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(1, [1e300, 0.0]), (2, [-1e-300, 0.0]), (3, [3.0, 4.0]), (3, [3.0, 4.0])]
    rows += [
        (3, [0.0, 1.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_embeddings(spark, rows)
    assert_same_rows(
        nearest_neighbours(vectors, vectors.filter("NOT vec_id <=> 2"), family=family),
        [(1, 1, 3, 0.6), (1, 2, 2, -1.0), (3, 1, 1, 0.6), (3, 2, 2, 0.0)],
    )


def test_empty_input(spark):
    assert (
        nearest_neighbours(
            make_embeddings(spark, []), make_embeddings(spark, [])
        ).collect()
        == []
    )


def test_ranking_with_ties_and_duplicate_ids_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 150, 300)
    matrix = rng.choice([-1.0, 1.0, 2.0], (300, 3))
    norms = np.linalg.norm(matrix, axis=1)
    scores = matrix @ matrix.T / np.outer(norms, norms)
    expected = []
    for query_id in set(ids.tolist()):
        candidate_ids = set(ids.tolist()) - {query_id}
        ranked = sorted(
            (-scores[ids == query_id][:, ids == vec_id].max(), vec_id)
            for vec_id in candidate_ids
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    vectors = make_embeddings(spark, zip(ids.tolist(), matrix.tolist()))
    assert_same_rows(exact_neighbours(vectors, vectors), expected)
