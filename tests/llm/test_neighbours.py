"""Tests for nearest-neighbour search on binary-quantised vectors, compared with exact inner-product search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_df
from tripmart.llm.neighbours import build_index, search


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ([], [])
    df = create_df(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(pa.float64())),
    )
    return df.selectExpr("*", "'mine' AS score", "'mine' AS code", "'mine' AS rank")


def search_neighbours(
    vectors_df, wanted: str, **options
) -> dict[int, list[tuple[int, float]]]:
    results = {}
    for row in (
        search(build_index(vectors_df), vectors_df.filter(wanted), **options)
        .orderBy("query_id", "rank")
        .collect()
    ):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def test_recall_on_uncentred_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    embeddings = (rng.normal(size=(3000, 48)) + rng.normal(size=48)) * rng.lognormal(
        0, 0.3, (3000, 1)
    )
    results = search_neighbours(
        make_vector_df(spark, list(enumerate(embeddings))),
        "vec_id % 20 = 0",
        block_numbers=40_000,
    )
    inner_products = embeddings @ embeddings.T
    np.fill_diagonal(inner_products, -np.inf)
    assert list(results) == list(range(0, 3000, 20))
    hits = 0
    for query_id, top_k in results.items():
        ids, scores = map(list, zip(*top_k))
        assert len(ids) == 20 and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            inner_products[query_id, ids].tolist(), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-inner_products[query_id])[:20]))
    assert hits >= 0.99 * 20 * len(results)


def test_error_bound_controls_reranking_candidates(spark):
    embeddings = np.random.default_rng(2).normal(size=(4000, 64))
    vectors_df = make_vector_df(spark, list(enumerate(embeddings)))
    index = build_index(vectors_df, least_bits=64)
    inner_products = embeddings[:40] @ embeddings.T
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(40)
        for vec_id in np.argsort(-inner_products[query_id])[1:21]
    }

    def compute_recall(confidence: float) -> float:
        results = search(
            index, vectors_df.filter("vec_id < 40"), confidence=confidence
        ).collect()
        return len(
            ground_truth & {(row.query_id, row.vec_id) for row in results}
        ) / len(ground_truth)

    assert compute_recall(0.0) < 0.95 and compute_recall(3.0) > 0.99


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    rows = [(n, [0.1, 0.7, -0.3]) for n in range(500)]
    results = search_neighbours(
        make_vector_df(spark, rows), "vec_id IN (1, 400)", k=3, block_numbers=50_000
    )
    assert {
        query_id: [vec_id for vec_id, _ in top_k] for query_id, top_k in results.items()
    } == {1: [0, 2, 3], 400: [0, 1, 2]}


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [-1.0, 5.0]),
        (None, [3.0, 3.0]),
    ]
    rows += [
        (4, [1.0, 1.0, 1.0]),
        (5, [2.0, 0.0, 0.5]),
        (6, [7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert search_neighbours(make_vector_df(spark, rows), "true") == {
        1: [(2, 2.0), (3, -1.0)],
        2: [(3, 3.0), (1, 2.0)],
        3: [(2, 3.0), (1, -1.0)],
        4: [(5, 2.5)],
        5: [(4, 2.5)],
    }


def test_handles_empty_input(spark):
    assert search_neighbours(make_vector_df(spark, []), "true") == {}
