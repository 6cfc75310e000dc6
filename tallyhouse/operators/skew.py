"""Detect hot keys that are too large for one task, and compute boundaries to slice their rows.

Like Spark's own range partitioner, this uses a sample to distribute the work. Sampling only
affects which task a row goes to: every row is processed, and any split gives the same result.

A key is hot if it would fill about half a shuffle partition and has more rows than the setting
`spark.tallyhouse.hotKeyRows`. That setting also determines the sampling rate, so detection depends
on row counts, regardless of file size or compression. The sample stays distributed. The data
collected to the driver is bounded by the number of shuffle partitions.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

HOT_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 1 << 15
# Expected number of sampled rows for a key at the hot key threshold.
SAMPLE_PER_HOT_KEY = 200
SAMPLE_PER_TASK = 100_000
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class HotKeys(NamedTuple):
    """A hot key predicate, a sort key (`place`) and 2^n - 1 ascending slice boundaries (`cuts`)."""

    is_hot: Column
    place: Column
    cuts: Sequence[dict]

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add the slice index: the number of boundaries up to the row's sort key, or 0 if not hot."""
        df = df.withColumns({"_place": when(self.is_hot, self.place), name: lit(0)})
        boundaries_type = ArrayType(df.schema["_place"].dataType)
        sort_key = col("_place")
        slice_index = col(name)
        # Binary search: each step compares against the middle boundary of the current range.
        stride = len(self.cuts) + 1
        while stride > 1:
            pivots_json = json.dumps(self.cuts[stride // 2 - 1 :: stride])
            pivot = from_json(
                lit(pivots_json), boundaries_type, MICROSECOND_TIMESTAMP_OPTIONS
            )[slice_index]
            df = df.withColumn(name, 2 * slice_index + (sort_key >= pivot).cast("int"))
            stride //= 2
        return df.fillna({name: 0}).drop("_place")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> HotKeys | None:
    """Return the hot keys and their slice boundaries on `order_by`, or None if no key is hot.

    The boundaries are quantiles, so a slice holds a fraction of a partition even for bursty data.
    The input is scanned once.
    """
    key_hash = xxhash64(*keys)
    sort_key = struct(*order_by)
    sample = (
        _sample(df, [*keys, *order_by])
        .select(key_hash.alias("_key"), *order_by)
        .persist()
    )
    try:
        sizes, _ = _hot_key_sizes(sample)
        if not sizes:
            return None
        n_slices = _slice_count(df.sparkSession)
        n_hot_rows = sum(sizes.values())
        quantiles = (
            sample.filter(col("_key").isin(*sizes))
            .repartitionByRange(math.ceil(n_hot_rows / SAMPLE_PER_TASK), *order_by)
            .sortWithinPartitions(*order_by)
            .filter(monotonically_increasing_id() % max(1, n_hot_rows // n_slices) == 0)
            .select(to_json(sort_key, MICROSECOND_TIMESTAMP_OPTIONS))
            .collect()
        )
    finally:
        sample.unpersist()
    boundaries = [
        json.loads(quantiles[i * len(quantiles) // n_slices][0])
        for i in range(1, n_slices)
    ]
    return HotKeys(key_hash.isin(*sizes), sort_key, boundaries)


def hot_key_salt_counts(
    df: DataFrame, keys: Sequence[str], spread_by: str | Column
) -> dict[int, int]:
    """Map each hot key's `xxhash64` to its number of salt buckets, a power of two."""
    sample = _sample(df, [*keys, spread_by]).select(xxhash64(*keys).alias("_key"))
    sizes, n_sampled = _hot_key_sizes(sample)
    n_slices = _slice_count(df.sparkSession)
    return {
        key: 1 << (n_slices * size // n_sampled).bit_length()
        for key, size in sizes.items()
    }


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _slice_count(spark: SparkSession) -> int:
    target_slices = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION
    )
    return min(1 << (target_slices - 1).bit_length(), MAX_SLICES)


def _sample(df: DataFrame, hash_columns: Sequence[str | Column]) -> DataFrame:
    fraction = SAMPLE_PER_HOT_KEY / max(1, _hot_key_threshold(df.sparkSession))
    # Unlike `DataFrame.sample`, a hash predicate is pushed down through unions and joins to the scans.
    return df.filter(xxhash64(*hash_columns) / 2.0**64 + 0.5 <= fraction)


def _hot_key_sizes(sample: DataFrame) -> tuple[dict[int, int], int]:
    """Return the sampled row count of each hot key and the total sample size."""
    n_slices = _slice_count(sample.sparkSession)
    top_k = call_function("approx_top_k", col("_key"), lit(n_slices), lit(8 * n_slices))
    n_sampled, top_keys = sample.agg(count("*"), top_k).first()
    threshold = max(
        min(SAMPLE_PER_HOT_KEY, _hot_key_threshold(sample.sparkSession)),
        2 * n_sampled / n_slices,
    )
    return {key: size for key, size in top_keys if size > threshold}, n_sampled
