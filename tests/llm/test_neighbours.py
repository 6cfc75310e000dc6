"""Tests for nearest-neighbour search against brute-force pairwise scoring."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.stable_hashing import LshTables, tune_lsh_tables
from tests.compare import assert_rows
from tests.llm.corpus import read_table_rows, add_conflicting_columns


def make_vectors(spark, rows: Sequence[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def compute_recall(result_df, matrix: np.ndarray, k: int) -> float:
    """Return recall@k after asserting that each query has k sorted results with exact scores."""
    rows = sorted(result_df.collect())
    matrix = matrix.astype(np.float64)
    n_hits = 0
    query_ids = range(0, len(matrix), 20)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        scores, top_k = (matrix * matrix[query_id]).sum(1), rows[i * k : i * k + k]
        scores[query_id] = -math.inf
        ids = [row.vec_id for row in top_k]
        assert [row.score for row in top_k] == pytest.approx(scores[ids], rel=1e-12)
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        n_hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return n_hits / len(rows)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(1)
    query_vectors = l2_normalize(rng.normal(size=(3000, 32)))
    neighbour_vectors = l2_normalize(
        0.8 * query_vectors + 0.6 * l2_normalize(rng.normal(size=query_vectors.shape))
    )
    tables = LshTables(32, cosine=0.8, n_tables=2, n_hashes=6, n_probes=64)
    probes = tables.probes(query_vectors)
    assert all(len(set(row)) == 64 for row in probes)
    hit_rates = (
        (probes[:, :, None] == tables.buckets(neighbour_vectors)[:, None])
        .any(2)
        .mean(0)
    )
    binned_hit_rates = [
        hit_rates[start : 2 * start + 1].mean() for start in (0, 1, 3, 7, 15, 31)
    ]
    assert binned_hit_rates == sorted(binned_hit_rates, reverse=True)


def test_tuned_lsh_scans_a_small_fraction_of_clustered_vectors():
    rng = np.random.default_rng(2)
    clusters = l2_normalize(
        rng.normal(size=(300, 1, 32)) + 0.3 * rng.normal(size=(300, 11, 32))
    )
    vectors = clusters.reshape(-1, 32)
    tables = tune_lsh_tables(
        clusters[:30, 0], list(clusters[:30, 1:]), vectors, 10**6, 8, 0.96
    )
    probes = tables.probes(clusters[30:80, 0])
    is_candidate = np.array(
        [np.isin(tables.buckets(vectors), row).any(1) for row in probes]
    )
    assert is_candidate.mean() < 0.03
    assert (
        np.mean([row.reshape(300, 11)[30 + i] for i, row in enumerate(is_candidate)])
        > 0.9
    )


def test_recall_with_varying_norms_and_many_identical_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 64 * 16)
    monkeypatch.setattr(neighbours, "BLOCKS_MERGED_AT_ONCE", 5)
    monkeypatch.setattr(neighbours, "TUNING_QUERIES", 40)
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(1500, 16)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 2.5
    vectors_df = make_vectors(spark, list(enumerate(matrix)))
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=10
    )
    assert compute_recall(result_df, matrix, 10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-3, 0]),
        (2, [0, 2]),
        (3, [2]),
        *[(4, [2, 5])] * 2,
        (4, [1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors_df = make_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(
        result_df, [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 2, 0.0), (0, 4, 1, -3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert neighbours.nearest_neighbours(
        make_vectors(spark, rows), make_vectors(spark, rows)
    ).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, large_data, monkeypatch):
    monkeypatch.setattr(neighbours, "TUNING_QUERIES", 30)
    rows = sorted(
        read_table_rows(large_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(queries.similar_embeddings(spark, large_data), matrix, 20) >= 0.9
    )
