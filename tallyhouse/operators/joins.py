"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import hot_key_salt_counts

BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
STREAM_SALTS_SETTING = "spark.tallyhouse.streamSalts"
DEFAULT_BROADCAST_BYTES = 128 * 1024
DEFAULT_STREAM_SALTS = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is small enough to broadcast.

    Uses Spark's auto-broadcast threshold. Clusters often disable it because estimates for large
    inputs are unreliable, so `spark.tallyhouse.broadcastBytes` sets a minimum for tiny tables.
    """
    spark = df.sparkSession
    min_threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return estimated_bytes(df) <= max(
        min_threshold, spark._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table, broadcasting or salting to avoid skew from hot keys.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted by the hash
    of `spread_by`, a column that varies within a key, and only the lookup rows for those keys are
    replicated. Detecting hot keys takes an extra scan of `df`. If that is expensive, pass a cheaper
    DataFrame with the same hot keys as `skewed_like`. A stream's hot keys cannot be known in
    advance, so all of its keys are salted.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if df.isStreaming:
        stream_salts = df.sparkSession.conf.get(
            STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS)
        )
        n_salts = lit(int(stream_salts))
    else:
        skew_source_df = df if skewed_like is None else skewed_like
        salt_counts = hot_key_salt_counts(skew_source_df, on, spread_by)
        if not salt_counts:
            return df.join(lookup_df, list(on), how)
        # Cast the join keys first, since equal values of different types hash differently.
        dtypes = dict(skew_source_df.dtypes)
        key_hash = xxhash64(*[col(name).try_cast(dtypes[name]) for name in on])
        n_salts = _salt_count(key_hash, salt_counts)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    cases = [
        when(
            key_hash.isin(
                [hot_key for hot_key in salt_counts if salt_counts[hot_key] == n_salts]
            ),
            n_salts,
        )
        for n_salts in sorted(set(salt_counts.values()))
    ]
    return coalesce(*cases, lit(1))
