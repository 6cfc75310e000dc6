"""Approximate nearest neighbours by inner product, using multiprobe p-stable LSH.

Each vector is assigned to one bucket per hash table, and each query probes the buckets most likely
to contain its neighbours. Both are shuffled by bucket into tiles of bounded size, where candidates
are scored exactly. The per-tile top-k lists are then merged for each query.

The hashes are distance-based, so vectors are augmented with one coordinate that equalizes their
norms. The nearest vector is then the one with the largest inner product (Bachrach et al., 2014).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
)

from tallyhouse.llm.stable_hashing import LshTables, tune_lsh_tables
from tallyhouse.llm.support.arrays import from_matrix, to_list_array, to_matrix
from tallyhouse.llm.support.batches import make_arrow_udf, to_struct_array
from tallyhouse.llm.support.samples import sample_by_hash
from tallyhouse.llm.support.tiles import map_tiles, build_tiles
from tallyhouse.scratch import Scratch, materialize

N_TABLES = 8
TARGET_RECALL = 0.96
TUNING_QUERIES = 100
TUNING_ROWS = 2000
# Approximate total number of vector components on one side of a tile.
BLOCK_COMPONENTS = 1 << 18
BLOCKS_MERGED_AT_ONCE = 64
QUERY_BATCH_SIZE = 16
HASH_BATCH_SIZE = 256
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = TARGET_RECALL,
    n_tables: int = N_TABLES,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the double-precision inner product,
    ties go to the smaller id, and a query never matches its own id. Hash and probe counts are tuned
    to reach `recall` at the lowest cost, using exact search on up to `TUNING_QUERIES` queries as
    ground truth. Queries with fewer than `k` candidates fall back to exact search.

    Vectors are dropped if they are null, empty or zero, or have a null or non-finite component or
    a null id. Duplicate ids keep the lexicographically greatest vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    with Scratch(vectors.sparkSession) as scratch:
        vectors, queries = (
            scratch.materialize(_select_valid_vectors(df)) for df in (vectors, queries)
        )
        if vectors.isEmpty() or queries.isEmpty():
            return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
        search = _NeighbourSearch(vectors, queries, k, scratch)
        results = scratch.materialize(
            search.run(queries, search.tune(n_tables, recall))
        )
        complete_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
        if not incomplete_queries.isEmpty():
            exact_results = search.run(incomplete_queries, search.one_bucket)
            results = results.join(complete_ids, "query_id", "left_semi").union(
                exact_results
            )
        return materialize(results.sortWithinPartitions("query_id", "rank"))


class _NeighbourSearch:
    """Top-k search over a fixed set of vectors, reusable with different LSH tables."""

    def __init__(
        self, vectors: DataFrame, queries: DataFrame, k: int, scratch: Scratch
    ):
        self._vectors = vectors
        self._queries = queries
        self._k = k
        self._scratch = scratch
        max_dim = F.max(size("vector"))
        self._n_rows, self._norm, dim = vectors.agg(
            count("*"), F.max("norm"), max_dim
        ).first()
        self._size = max(dim, queries.agg(max_dim).first()[0])
        self.one_bucket = LshTables(self._size + 1)

    def tune(self, n_tables: int, recall: float) -> LshTables:
        """Tune the LSH tables against the exact neighbours of a sample of the queries."""
        sampled = self._scratch.materialize(
            sample_by_hash(self._queries, TUNING_QUERIES, by="id")
        )
        exact = self.run(sampled, self.one_bucket).select(
            "query_id", col("vec_id").alias("id")
        )
        ground_truth = (
            self._filled(self._vectors)
            .join(broadcast(exact), "id")
            .groupBy(col("query_id").alias("id"))
            .agg(sort_array(collect_list("vector")).alias("near"))
            .join(broadcast(self._filled(sampled)), "id")
            .toArrow()
            .sort_by("id")
        )
        if not len(ground_truth):
            return self.one_bucket
        vector_sample = self._filled(
            sample_by_hash(self._vectors, TUNING_ROWS, by="id")
        ).toArrow()
        return tune_lsh_tables(
            _normalize_queries(to_matrix(ground_truth["vector"].combine_chunks())),
            [
                _points(to_matrix(top_k.values), self._norm)
                for top_k in ground_truth["near"]
            ],
            _points(to_matrix(vector_sample["vector"].combine_chunks()), self._norm),
            self._n_rows,
            n_tables,
            recall,
        )

    def run(self, queries: DataFrame, tables: LshTables) -> DataFrame:
        """Return the top-k candidates for each query using the given LSH tables."""
        norm = self._norm
        block_rows = math.ceil(BLOCK_COMPONENTS / self._size)
        probes = self._in_buckets(
            queries, lambda batch: tables.probes(_normalize_queries(batch))
        )
        index = self._in_buckets(
            self._vectors, lambda batch: tables.buckets(_points(batch, norm))
        )
        partial_top_k = map_tiles(
            build_tiles(probes, index, lit(1 / block_rows), self._scratch),
            partial(_top_k_per_tile, self._k),
            "query_id bigint, best array<struct<minus_score:double,vec_id:bigint>>",
            keep=["right_block"],
        )
        return _merge_top_k(
            partial_top_k, self._k, math.ceil(self._n_rows / block_rows)
        )

    def _in_buckets(self, df: DataFrame, bucket_fn) -> DataFrame:
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            batches = np.array_split(matrix, -(-len(matrix) // HASH_BATCH_SIZE))
            return from_matrix(np.concatenate([bucket_fn(batch) for batch in batches]))

        buckets = make_arrow_udf(df.sparkSession, hash_vectors, "array<bigint>")(
            "vector"
        )
        hashed = self._scratch.materialize(
            self._filled(df).withColumn("buckets", buckets)
        )
        return hashed.select(explode("buckets").alias("bucket"), "id", "vector")

    def _filled(self, df: DataFrame) -> DataFrame:
        zero = lit(0).cast(df.schema["vector"].dataType.elementType)
        padding = array_repeat(zero, self._size - size("vector"))
        return df.select("id", concat("vector", padding).alias("vector"))


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `norm` for the valid vectors, deduplicated by id."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(col("vec_id").cast("bigint").alias("id"), "embedding")
        .withColumn("norm", sqrt(squared_norm))
        .filter(isnotnull("id") & (col("norm") > 0) & (col("norm") < float("inf")))
        .groupBy("id")
        .agg(F.max(struct(col("embedding").alias("vector"), "norm")).alias("greatest"))
        .select("id", "greatest.*")
    )


def _points(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors.astype(np.float64) / max_norm
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))])


def _normalize_queries(vectors: np.ndarray) -> np.ndarray:
    vectors = np.pad(vectors.astype(np.float64), [(0, 0), (0, 1)])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_per_tile(
    k: int, queries: pa.StructArray, candidates: pa.StructArray
) -> pa.RecordBatch:
    """Return the top `k` candidates for each query in a tile."""
    sides = queries, candidates.sort(by="id")
    query_ids, ids = (side.field("id").to_numpy() for side in sides)
    query_vectors, vectors = (
        to_matrix(side.field("vector")).astype(np.float64) for side in sides
    )
    tolerance = (
        1e-9
        * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        * np.abs(vectors).max()
    )
    results = []
    for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        # Matrix multiplication is fast, but its rounding depends on a pair's position in the
        # matrix. Use it only to prune candidates, keeping k + 1 to allow for a self-match.
        approx_scores = query_vectors[batch] @ vectors.T
        mask = (
            approx_scores >= _kth_largest(approx_scores, k + 1) - tolerance[batch]
        ).any(0)
        scores = np.einsum("qd,cd->qc", query_vectors[batch], vectors[mask])
        results.append(_select_top_k(k, scores, query_ids[batch], ids[mask]))
    return pa.record_batch({"query_id": query_ids, "best": pa.concat_arrays(results)})


def _select_top_k(
    k: int, scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray
) -> pa.ListArray:
    """Select each query's top `k`, excluding itself. `ids` must be ascending; lower ids win ties."""
    not_self = query_ids[:, None] != ids
    scores = np.where(not_self, scores, -np.inf)
    cutoff = _kth_largest(scores, k)
    above, tied = scores > cutoff, scores == cutoff
    n_remaining = k - above.sum(1, keepdims=True)
    selected = (above | (tied & (tied.cumsum(1, np.int32) <= n_remaining))) & not_self
    top_k = to_struct_array(
        minus_score=-scores[selected], vec_id=ids[selected.nonzero()[1]]
    )
    return to_list_array(top_k, selected.sum(1))


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    index = max(0, scores.shape[1] - k)
    return np.partition(scores, index, axis=1)[:, index, None]


def _merge_top_k(partial_top_k: DataFrame, k: int, n_blocks: int) -> DataFrame:
    """Tree-aggregate each query's top-k lists, bounding group size regardless of bucket size."""

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return ~entry.eqNullSafe(get("best", index - 1))

    n_groups = math.ceil(n_blocks / BLOCKS_MERGED_AT_ONCE)
    merged = (
        partial_top_k.groupBy(
            "query_id", (col("right_block") % n_groups).alias("right_block")
        )
        .agg(sort_array(flatten(collect_list("best"))).alias("best"))
        .withColumn("best", F.slice(F.filter("best", is_first_occurrence), 1, k))
    )
    if n_groups > 1:
        return _merge_top_k(merged, k, n_groups)
    return merged.select(
        "query_id", posexplode("best").alias("place", "found")
    ).selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "-found.minus_score AS score"
    )
