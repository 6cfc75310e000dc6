"""Skew-resistant running aggregates over each key's timeline.

A window partitioned by user would sort all rows of the busiest user in a single task. Here the
timelines of hot keys are split into slices. Each slice is first pre-aggregated to one row, a window
over those few rows computes each slice's prefix aggregate over the preceding slices, and that
prefix is prepended to the slice's own rows. One shuffle then processes all slices and all non-hot
keys in parallel, with the same result as the single window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, lit, when

from tallyhouse.operators.skew import HotKeys, find_hot_keys


class Measure(NamedTuple):
    """A per-row expression and an aggregate function that can also merge its own partial results."""

    combine: Callable[[Column | str], Column]
    value: Column


def total(value: Column) -> Measure:
    """Return a measure that sums the non-null values."""
    return Measure(F.sum, value)


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition`."""
    return total(lit(1) if condition is None else condition.cast("int"))


def earliest(value: Column) -> Measure:
    """Return a measure for the first non-null value.

    `value` must be the row's timestamp, or a struct with it as the first field.
    """
    return Measure(F.min, value)


def latest(value: Column) -> Measure:
    """Return a measure for the last non-null value.

    `value` must be the row's timestamp, or a struct with it as the first field.
    """
    return Measure(F.max, value)


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, Measure],
    *,
    ties: Sequence[str] = (),
    spread_by: Sequence[str] = (),
    ahead: bool = False,
    include_own_row: bool = True,
) -> DataFrame:
    """Add a column per measure with its running aggregate within each key.

    Rows are ordered by `time`, which must not be null, and then by the `ties` columns. With `ahead`
    the order is reversed, so each row aggregates the rows that follow it. A measure over no rows
    is null. If many rows may tie on all sort columns, `spread_by` names columns that distinguish
    them, so that they can also be split across slices.

    The input is scanned twice, or three times if a key is hot, so materialize expensive inputs first.
    """
    hot_keys = find_hot_keys(rows, keys, [time, *ties, *spread_by])
    return running_sliced(
        rows,
        keys,
        time,
        measures,
        hot_keys,
        ties=ties,
        ahead=ahead,
        include_own_row=include_own_row,
    )


def running_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, Measure],
    hot_keys: HotKeys | None,
    *,
    ties: Sequence[str] = (),
    ahead: bool = False,
    include_own_row: bool = True,
) -> DataFrame:
    """Like `with_running_measures`, but with precomputed hot keys that can be reused across calls."""
    sort_order = desc_nulls_first if ahead else asc_nulls_first
    frame_end = Window.currentRow if include_own_row else -1

    def accumulate(df: DataFrame, window: WindowSpec, upper_bound: int) -> DataFrame:
        running_window = window.rowsBetween(Window.unboundedPreceding, upper_bound)
        return df.withColumns(
            {
                name: measure.combine(name).over(running_window)
                for name, measure in measures.items()
            }
        )

    def accumulate_by_key(df: DataFrame, *extra_keys: str) -> DataFrame:
        # Spark sorts fastest when the leading column has high cardinality, so the last key goes first.
        window = Window.partitionBy(*reversed(keys), *extra_keys)
        return accumulate(
            df, window.orderBy(*map(sort_order, [time, *ties])), frame_end
        )

    with_values = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    if hot_keys is None:
        return accumulate_by_key(with_values)
    sliced = hot_keys.with_slice(with_values, "_slice")
    slice_totals = (
        sliced.filter(hot_keys.is_hot)
        .groupBy(*keys, "_slice")
        .agg(*[measure.combine(name).alias(name) for name, measure in measures.items()])
    )
    prefix_totals = accumulate(
        slice_totals, Window.partitionBy(*keys).orderBy(sort_order("_slice")), -1
    )
    accumulated = accumulate_by_key(
        sliced.unionByName(prefix_totals, allowMissingColumns=True), "_slice"
    )
    # Prefix rows have a null timestamp, so they sort first in their slice and can be dropped here.
    return accumulated.filter(col(time).isNotNull()).drop("_slice")


def with_measures_as_of(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    probe_time: str = "created_at",
    point_time: str = "created_at",
    inclusive: bool | Column = True,
    ahead: bool = False,
) -> DataFrame:
    """Add measures to each probe row, aggregating the points with the same key as of its timestamp.

    With `ahead` they cover the points from its timestamp onward. `inclusive`, which may be a column
    of the probes, controls whether points at exactly that timestamp count. Probes are never joined
    to points, so the cost is that of sorting both tables. Both need an `id` column that varies
    within a key.
    """
    # On equal timestamps, points have tiebreaker (`_turn`) 0 and probes sort just before or after.
    after_points = -1 if ahead else 1
    probe_tiebreaker = when(lit(inclusive), after_points).otherwise(-after_points)
    probe_sort_columns = {
        "_time": col(probe_time),
        "_turn": probe_tiebreaker,
        "_id": col("id"),
    }
    timeline = probes.withColumns(probe_sort_columns).unionByName(
        points.select(
            *keys,
            col(point_time).alias("_time"),
            lit(0).alias("_turn"),
            col("id").alias("_id"),
            *[measure.value.alias(name) for name, measure in measures.items()],
        ),
        allowMissingColumns=True,
    )
    column_measures = {
        name: Measure(measure.combine, col(name)) for name, measure in measures.items()
    }
    accumulated = with_running_measures(
        timeline,
        keys,
        "_time",
        column_measures,
        ties=["_turn"],
        spread_by=["_id"],
        ahead=ahead,
    )
    return accumulated.filter("_turn <> 0").drop(*probe_sort_columns)
