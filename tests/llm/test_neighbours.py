"""Tests for nearest-neighbour search over one-bit quantized vectors, checked against exact inner products."""

import numpy as np
import pytest

from orderwake.llm.neighbours import IndexBlock, build_index, search
from orderwake.llm.queries import nearest_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    """Validate the ranks and scores of the search results, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [vectors[query_id] @ vectors[row.vec_id] for row in neighbours], 1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in ids[np.argsort(-matrix @ vectors[query_id])]
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in neighbours}.intersection(exact_top_k))
    return hits / len(results)


@pytest.fixture(scope="module")
def lopsided() -> dict[int, np.ndarray]:
    """Generate vectors with widely varying norms and a mean far from the origin."""
    rng = np.random.default_rng(4)
    return dict(
        enumerate(
            rng.standard_normal((3000, 48)) * rng.uniform(0.2, 3, (3000, 1)) + 0.5
        )
    )


@pytest.fixture(scope="module")
def embeddings(spark, lopsided):
    return documents(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in lopsided.items()],
        VECTOR_SCHEMA,
    )


@pytest.fixture(scope="module")
def index(embeddings):
    return build_index(embeddings)


def test_nearest_vectors_query_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in read_table_rows(
            data_dir, "embeddings", "vec_id", "embedding"
        )
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            nearest_vectors(spark, data_dir).collect(), vectors, query_ids, 20
        )
        >= 0.98
    )


def test_recall_across_blocks(index, embeddings, lopsided):
    results = search(
        index, embeddings.filter("vec_id < 450"), k=5, block_rows=400
    ).collect()
    assert compute_recall(results, lopsided, list(range(450)), 5) >= 0.98


def test_estimates_are_unbiased_and_error_bounds_prune_most_vectors(index, lopsided):
    matrix = np.array(list(lopsided.values()))
    estimates, deviations = IndexBlock(
        index.codes.toArrow().sort_by("vec_id"), index.quantizer
    ).estimate(matrix[:50])
    exact_scores = matrix[:50] @ matrix.T
    z_scores = (estimates - exact_scores) / deviations
    assert abs(z_scores.mean()) < 0.05 and (abs(z_scores) <= 2.5).mean() > 0.98
    assert (
        estimates + 2.5 * deviations >= np.sort(exact_scores)[:, [-10]]
    ).mean() < 0.03


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [-3e38, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = documents(
        spark, [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
    )
    results = search(
        build_index(embeddings), embeddings.filter("vec_id = 1 OR vec_id >= 10"), k=5
    )
    assert_same_rows(results, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -3e38)])


def test_ties_are_broken_by_smallest_id(spark):
    embeddings = documents(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], VECTOR_SCHEMA
    )
    results = search(
        build_index(embeddings), embeddings.filter("vec_id = 1"), k=3, block_rows=100
    )
    assert_same_rows(results.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_handles_empty_input(spark):
    assert (
        search(
            build_index(documents(spark, [], VECTOR_SCHEMA)),
            documents(spark, [], VECTOR_SCHEMA),
            k=3,
        ).collect()
        == []
    )
