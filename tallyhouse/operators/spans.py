"""Range joins and aggregates between time spans, such as sessions, and points, such as events.

A join on the user with a range condition compares every span of a user with every point of that
user in one task. These operators use a sweep line over a shared timeline instead, so their cost is
linear in the input and output, regardless of span length, overlap or key skew.

Spans are closed intervals, and one that ends before it starts is empty. Spans and points each have
an `id` that is unique within their key, and a point's timestamp is its `created_at`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import MICROSECOND, interval_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import (
    Measure,
    with_measures_as_of,
    with_running_measures,
    count_measure,
    total,
)

POINTS_PER_BLOCK = 32
BLOCKS_PER_RUN = 4096


class Span(NamedTuple):
    """The names of a span's inclusive start and end timestamp columns."""

    start: str
    end: str

    def is_empty(self) -> Column:
        """Return whether the span ends before it starts."""
        return col(self.end) < col(self.start)


def measure_at_boundaries(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    span: Span,
    measures: Mapping[str, Measure],
    *,
    ahead: bool = False,
) -> DataFrame:
    """Return two rows per span, with the running measures at its entry and exit boundaries.

    The `leaving` column is true for the exit row. Both rows of an empty span have the same measures.
    """
    entry_col, exit_col = (span.end, span.start) if ahead else (span.start, span.end)
    is_past_span = col("leaving") & ~span.is_empty()
    probes = spans.withColumn(
        "leaving", explode(array(lit(False), lit(True)))
    ).withColumn("_edge", when(is_past_span, col(exit_col)).otherwise(col(entry_col)))
    return with_measures_as_of(
        probes,
        points,
        keys,
        measures,
        probe_time="_edge",
        inclusive=is_past_span,
        ahead=ahead,
    ).drop("_edge")


def measure_within(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    span: Span,
    measures: Mapping[str, Measure],
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per span, aggregating the points with the same key that fall within it.

    The span's keys, `id` and `keep` columns come first. For a span with no points, a total is 0 and
    an earliest or latest value is null. A sweep runs in one direction, so a single call can compute
    earliest or latest values but not both.
    """
    agg_functions = {measure.combine for measure in measures.values()}
    if {F.min, F.max} <= agg_functions:
        raise ValueError("ask for earliest and latest values in separate calls")
    boundaries = measure_at_boundaries(
        spans, points, keys, span, measures, ahead=F.min in agg_functions
    )
    return boundaries.groupBy(*keys, "id", *keep).agg(
        *[
            _change_across_span(name, measure).alias(name)
            for name, measure in measures.items()
        ]
    )


def _change_across_span(name: str, measure: Measure) -> Column:
    value, is_exit = col(name), col("leaving")
    if measure.combine is F.sum:
        # Summing signed values preserves a decimal's scale, which subtraction would reduce.
        return coalesce(F.sum(when(is_exit, value).otherwise(-value)), lit(0))
    entry_value = F.max(when(~is_exit, value))
    exit_value = F.max(when(is_exit, value))
    return when(~exit_value.eqNullSafe(entry_value), exit_value)


def count_covering(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    span_types: Mapping[str, Span],
) -> DataFrame:
    """Add a column per span type, counting the spans with the same key that contain each point."""
    deltas = [
        struct(
            when(~span.is_empty(), time).alias("step_time"),
            lit(type_index).alias("kind"),
            lit(delta).alias("step"),
        )
        for type_index, span in enumerate(span_types.values())
        for time, delta in [
            (col(span.start), 1),
            (col(span.end) + interval_literal(MICROSECOND), -1),
        ]
    ]
    boundaries = spans.select(*keys, "id", inline(array(*deltas))).filter(
        isnotnull("step_time")
    )
    open_span_counts = {
        name: total(when(col("kind") == type_index, col("step")))
        for type_index, name in enumerate(span_types)
    }
    with_counts = with_measures_as_of(
        points, boundaries, keys, open_span_counts, point_time="step_time"
    )
    return with_counts.fillna(0, list(span_types))


def join_within(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    span: Span,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Range join each span to the points with the same key that fall within it.

    Returns the point's columns, the span's id as `span_id`, its `keep` columns, and `position`:
    the point's 1-based row number within the span, ordered by time and id.

    One sweep numbers each key's points in time order, which maps every span to a row number range.
    Spans and points are then matched in small blocks of row numbers, evenly sized for every key.
    """
    running_count = coalesce("_passed", lit(0))
    is_span = col("_turn") != 0
    boundaries = [
        struct(col(time_col).alias("_time"), lit(tiebreaker).alias("_turn"))
        for time_col, tiebreaker in zip(span, (-1, 1))
    ]
    value_columns = [name for name in points.columns if name not in keys]
    timeline = (
        spans.filter(~span.is_empty())
        .select(*keys, "id", *keep, inline(array(*boundaries)))
        .unionByName(
            points.select(
                *keys, "id", struct(*value_columns).alias("_point")
            ).withColumns({"_time": col("_point.created_at"), "_turn": lit(0)}),
            allowMissingColumns=True,
        )
    )
    # Aggregate to one row per span and per block, with its row number range and a block's points.
    ranges = (
        with_running_measures(
            timeline,
            keys,
            "_time",
            {"_passed": count_measure(~is_span)},
            ties=["_turn", "id"],
        )
        .groupBy(
            *keys,
            when(is_span, col("id")).alias("span_id"),
            when(~is_span, _div(running_count, POINTS_PER_BLOCK)).alias("_own_block"),
            *keep,
        )
        .agg(
            F.min(running_count + is_span.cast("int")).alias("_first"),
            F.max(running_count).alias("_last"),
            collect_list(when(~is_span, struct("_passed", "_point"))).alias("_points"),
        )
        .filter(col("_first") <= col("_last"))
    )
    points_first_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first("span_id")
    )
    running_window = points_first_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _explode_blocks(ranges)
        .withColumn("_points", first("_points").over(running_window))
        .filter(isnotnull("span_id"))
        .select(*keys, "span_id", *keep, "_first", "_last", inline("_points"))
        .filter("_passed BETWEEN _first AND _last")
        .select(
            *keys,
            "span_id",
            *keep,
            "_point.*",
            expr("_passed - _first + 1 AS position"),
        )
    )


def spans_overlapping_days(
    spans: DataFrame, days: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Return the spans that overlap any `day` listed for their key."""
    days_by_key = days.groupBy(*keys).agg(collect_set("day").alias("_days"))
    start_date, end_date = (col(time_col).cast("date") for time_col in span)
    overlaps = exists("_days", lambda day: day.between(start_date, end_date))
    return (
        lookup_join(spans, days_by_key, keys, spread_by="id")
        .filter(overlaps)
        .select(spans.columns)
    )


def _explode_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per block it overlaps, in two steps to limit array size."""
    first_block = _div(col("_first"), POINTS_PER_BLOCK)
    last_block = _div(col("_last"), POINTS_PER_BLOCK)
    run_start = col("_run_start")
    run_end = least(run_start + (BLOCKS_PER_RUN - 1), last_block)
    return (
        ranges.withColumn(
            "_run_start",
            explode(sequence(first_block, last_block, lit(BLOCKS_PER_RUN))),
        )
        .withColumn("_block", explode(sequence(run_start, run_end)))
        .drop("_run_start")
    )


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
