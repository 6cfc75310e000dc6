"""Exact moving median over each row's neighbours in time.

Each key's time series is partitioned into blocks, padded on both sides by the window radius.
Oversized blocks are split by value into slices, each given per-second counts of the neighbours in
lower and higher slices. This bounds the rows per task regardless of key density. Neighbour pairs
are never materialized, so n rows take O(n log n) time.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    sequence,
    zeroifnull,
)

from tallyhouse.functions.times import SECOND, epoch_periods
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import with_running_measures, count_measure
from tallyhouse.scratch import materialize
from tallyhouse.shipping import ship_package

RADII_PER_BLOCK = 4
SLICE_ROWS = 1 << 18


def neighbour_median(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    radius: timedelta,
    rows_per_slice: int = SLICE_ROWS,
) -> DataFrame:
    """Add `n_neighbours` and the neighbours' `median`, which is null if there are none.

    A row's neighbours have the same key and a different timestamp at most `radius` away. Keys must
    be non-null, timestamps must be whole seconds and values must be finite doubles.
    """
    radius_seconds = radius // SECOND
    block_keys = [*keys, "_block"]
    is_output_row = col("_own")

    def block_id_at(offset: int) -> Column:
        return floor((col("_second") + offset) / (RADII_PER_BLOCK * radius_seconds))

    blocks_df = materialize(
        df.withColumn("_second", epoch_periods(col(time), SECOND))
        .withColumn(
            "_block",
            explode(
                sequence(block_id_at(-radius_seconds), block_id_at(radius_seconds))
            ),
        )
        .withColumn("_own", col("_block") == block_id_at(0))
    )
    slice_counts_df = blocks_df.groupBy(block_keys).agg(
        ceil(count("*") / rows_per_slice).alias("_n_slices")
    )
    oversized_blocks_df = materialize(slice_counts_df.filter("_n_slices > 1"))
    unsliced_df = lookup_join(
        blocks_df, oversized_blocks_df, block_keys, "left_anti", spread_by=value_col
    )
    zero_counts = dict.fromkeys(["_n_below", "_n_above"], lit(0))
    output_cols = [*df.columns, "n_neighbours", "median"]
    unsliced_medians_df = _compute_partial_medians(
        unsliced_df.withColumns(zero_counts), block_keys, value_col, radius_seconds
    ).select(output_cols)
    if oversized_blocks_df.isEmpty():
        return unsliced_medians_df

    dense_df = lookup_join(
        blocks_df, oversized_blocks_df, block_keys, spread_by=value_col
    )
    ranked_df = with_running_measures(
        dense_df, block_keys, value_col, {"_rank": count_measure()}, ties=["_second"]
    )
    sliced_df = materialize(
        ranked_df.withColumn("_slice", ceil(col("_rank") / rows_per_slice))
    )
    queries_df = _build_slice_queries(sliced_df, block_keys, radius_seconds).filter(
        is_output_row
    )
    slice_input_df = sliced_df.withColumn("_own", lit(False)).unionByName(
        queries_df, True
    )
    medians_by_second_df = (
        _compute_partial_medians(
            slice_input_df, [*block_keys, "_slice"], value_col, radius_seconds
        )
        .groupBy(*keys, "_second")
        .agg(
            F.max("n_neighbours").alias("n_neighbours"), F.sum("median").alias("median")
        )
    )
    sliced_medians_df = lookup_join(
        sliced_df.filter(is_output_row),
        medians_by_second_df,
        [*keys, "_second"],
        spread_by="_rank",
    )
    return unsliced_medians_df.union(sliced_medians_df.select(output_cols))


def _build_slice_queries(
    sliced_df: DataFrame, block_keys: list[str], radius_seconds: int
) -> DataFrame:
    """Build one query row per second and slice, with neighbour counts in lower and higher slices."""
    second_keys = [*block_keys, "_second"]
    slice_ids = explode(sequence(lit(1), "_n_slices")).alias("_slice")
    grid_df = (
        sliced_df.select(*second_keys, "_own", "_n_slices")
        .distinct()
        .select("*", slice_ids)
    )
    counts_df = grid_df.join(
        sliced_df.groupBy(*second_keys, "_slice").count(),
        [*second_keys, "_slice"],
        "left",
    )
    time_window = Window.partitionBy(*block_keys, "_slice").orderBy("_second")
    slice_window = Window.partitionBy(*second_keys).orderBy("_slice")

    def cumulative_count(offset: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("count").over(frame))

    neighbour_counts_df = counts_df.withColumn(
        "_near",
        cumulative_count(radius_seconds)
        - cumulative_count(-radius_seconds - 1)
        - zeroifnull("count"),
    )
    cumulative_neighbours = F.sum("_near").over(slice_window)
    return neighbour_counts_df.select(
        *second_keys,
        "_slice",
        "_own",
        (cumulative_neighbours - col("_near")).alias("_n_below"),
        (
            F.sum("_near").over(Window.partitionBy(*second_keys))
            - cumulative_neighbours
        ).alias("_n_above"),
    )


def _compute_partial_medians(
    df: DataFrame, partition_cols: list[str], value_col: str, radius_seconds: int
) -> DataFrame:
    """Return the `_own` rows with `n_neighbours` and their partition's contribution to `median`."""

    def add_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_part(batches):
            # Separate window partitions by more than the radius to process them as one series.
            seconds = np.cumsum(
                table["_pause"].fill_null(radius_seconds + 1).to_numpy()
            )
            other_slice_counts = [
                table[name].fill_null(0).to_numpy() for name in ("_n_below", "_n_above")
            ]
            counts, medians = neighbour_medians(
                seconds,
                table[value_col].to_numpy(),
                radius_seconds,
                *other_slice_counts,
            )
            result = table.append_column(
                "n_neighbours", pa.array(counts)
            ).append_column("median", pa.array(medians, mask=counts == 0))
            yield from result.filter(table["_own"]).to_batches()

    # The window leaves each partition's rows contiguous and sorted, which `add_medians` relies on.
    time_window = Window.partitionBy(*partition_cols).orderBy("_second")
    df = df.withColumn("_pause", col("_second") - lag("_second").over(time_window))
    result_cols = {
        "n_neighbours": lit(None).cast("bigint"),
        "median": lit(None).cast("double"),
    }
    ship_package(df.sparkSession)
    return df.mapInArrow(add_medians, df.withColumns(result_cols).schema)


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no window partition is split. Each starts at a null `_pause`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(
            batch["_pause"].is_null().to_numpy(zero_copy_only=False)
        )
        if buffer and len(starts):
            yield pa.Table.from_batches([*buffer, batch.slice(0, starts[0])])
            buffer, batch = [], batch.slice(starts[0])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def neighbour_medians(
    times: np.ndarray,
    values: np.ndarray,
    radius_seconds: int,
    n_below: np.ndarray | int = 0,
    n_above: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and median of each value's neighbours in a time-sorted series.

    NaNs get a result but do not count as neighbours. `n_below` and `n_above` count additional
    neighbours below or above all of `values`. A middle value among those contributes zero here.
    """
    is_valid = ~np.isnan(values)
    valid_times = times[is_valid]
    # Neighbours occupy two index ranges: [bounds[0], bounds[1]) and [bounds[2], bounds[3]).
    bounds = np.stack(
        [
            np.searchsorted(valid_times, times - radius_seconds, "left"),
            np.searchsorted(valid_times, times, "left"),
            np.searchsorted(valid_times, times, "right"),
            np.searchsorted(valid_times, times + radius_seconds, "right"),
        ]
    )
    n_local = bounds[1] - bounds[0] + bounds[3] - bounds[2]
    counts = n_below + n_local + n_above
    unique_values, ranks = np.unique(values[is_valid], return_inverse=True)

    def half_kth_value(k: np.ndarray) -> np.ndarray:
        kth_values = unique_values.take(_kth_smallest(ranks, bounds, k), mode="clip")
        return np.where((k >= 0) & (k < n_local), kth_values / 2, 0)

    return counts, half_kth_value((counts - 1) // 2 - n_below) + half_kth_value(
        counts // 2 - n_below
    )


def _kth_smallest(ranks: np.ndarray, bounds: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Find the k-th smallest rank in each pair of index ranges, bit by bit, with a wavelet matrix."""
    kth_ranks = np.zeros_like(k)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        bit_is_zero = (ranks >> bit) & 1 == 0
        zero_prefix_counts = np.concatenate([[0], np.cumsum(bit_is_zero)])
        zero_bounds = zero_prefix_counts[bounds]
        n_zeros = zero_bounds[1] - zero_bounds[0] + zero_bounds[3] - zero_bounds[2]
        result_bit = k >= n_zeros
        kth_ranks |= result_bit << bit
        k = k - n_zeros * result_bit
        bounds = np.where(
            result_bit, zero_prefix_counts[-1] + bounds - zero_bounds, zero_bounds
        )
        ranks = np.concatenate([ranks[bit_is_zero], ranks[~bit_is_zero]])
    return kth_ranks
