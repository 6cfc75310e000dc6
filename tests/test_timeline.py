"""Test timeline and span operators against brute-force results, with and without skew handling."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from tallyhouse.operators.skew import HOT_ROWS_SETTING
from tallyhouse.operators.spans import Span, count_covering, join_within, measure_within
from tallyhouse.operators.timeline import (
    with_measures_as_of,
    earliest,
    latest,
    with_running_measures,
    count_measure,
    total,
)
from tests.builders import at, make_df, settings
from tests.compare import assert_rows

POINT_COLUMNS = {
    "key": "bigint",
    "id": "bigint",
    "created_at": "timestamp_ntz",
    "value": "bigint",
}
SPAN = Span("since", "until")
SPAN_COLUMNS = {"key": "bigint", "id": "bigint", **dict.fromkeys(SPAN, "timestamp_ntz")}

random = Random(5)


def random_key() -> int:
    return random.choice([0, 0, 0, 0, 1, 1, 2, random.randrange(3, 40)])


def random_time():
    return at("10:00") + timedelta(
        minutes=random.randrange(40), microseconds=random.randrange(2)
    )


POINTS = [
    (random_key(), n, random_time(), random.choice([None, -2, 1, 5]))
    for n in range(400)
]
SPANS = [(random_key(), n, random_time(), random_time()) for n in range(120)]


def get_points_in_span(span: tuple) -> list[tuple]:
    key, _, since, until = span
    points = [
        point for point in POINTS if point[0] == key and since <= point[2] <= until
    ]
    return sorted(points, key=lambda point: (point[2], point[1]))


@pytest.fixture(params=["whole keys", "sliced keys"], autouse=True)
def either_plan(request, spark):
    with settings(
        spark, {HOT_ROWS_SETTING: "0" if request.param == "sliced keys" else "1000000"}
    ):
        yield


@pytest.fixture
def points(spark):
    return make_df(spark, POINT_COLUMNS, POINTS)


@pytest.fixture
def spans(spark):
    return make_df(spark, SPAN_COLUMNS, SPANS)


@pytest.mark.parametrize("include_own_row", [True, False])
def test_running_total_orders_by_time_then_tiebreaker(points, include_own_row):
    def get_expected_row(key, point_id, timestamp):
        upper_bound = (timestamp, point_id + include_own_row)
        values = [
            p[3]
            for p in POINTS
            if p[0] == key and (p[2], p[1]) < upper_bound and p[3] is not None
        ]
        return point_id, sum(values) if values else None

    measures = {"so_far": total(col("value"))}
    result_df = with_running_measures(
        points,
        ["key"],
        "created_at",
        measures,
        ties=["id"],
        include_own_row=include_own_row,
    )
    assert_rows(
        result_df.select("id", "so_far"),
        [get_expected_row(*point[:3]) for point in POINTS],
    )


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_finds_nearest_point_in_requested_direction(
    spans, points, ahead, inclusive
):
    def get_expected_row(key, span_id, since, _):
        timestamps = [timestamp for k, _, timestamp, _ in POINTS if k == key]
        candidates = [
            t for t in timestamps if (inclusive if t == since else (t > since) == ahead)
        ]
        return (
            span_id,
            len(candidates) or None,
            (min if ahead else max)(candidates, default=None),
        )

    measures = {
        "n": count_measure(),
        "nearest": (earliest if ahead else latest)(col("created_at")),
    }
    result_df = with_measures_as_of(
        spans,
        points,
        ["key"],
        measures,
        probe_time="since",
        inclusive=inclusive,
        ahead=ahead,
    )
    assert_rows(
        result_df.select("id", "n", "nearest"),
        [get_expected_row(*span) for span in SPANS],
    )


@pytest.mark.parametrize(("pick", "place"), [(earliest, 0), (latest, -1)])
def test_measure_within_aggregates_points_in_each_span(spans, points, pick, place):
    def get_expected_row(span):
        span_points = get_points_in_span(span)
        selected_id = span_points[place][1] if span_points else None
        return (
            span[1],
            len(span_points),
            sum(point[3] or 0 for point in span_points),
            selected_id,
        )

    point_struct = struct("created_at", "id")
    measures = {
        "n": count_measure(),
        "sum": total(col("value")),
        "one": pick(point_struct),
    }
    result_df = measure_within(spans, points, ["key"], SPAN, measures)
    assert_rows(
        result_df.select("id", "n", "sum", "one.id"), map(get_expected_row, SPANS)
    )


def test_measure_within_rejects_earliest_and_latest_in_same_call(spans, points):
    measures = {"first": earliest(col("created_at")), "last": latest(col("created_at"))}
    with pytest.raises(ValueError, match="separate calls"):
        measure_within(spans, points, ["key"], SPAN, measures)


def test_count_covering_counts_spans_containing_each_point(spans, points):
    covered_points = [point for span in SPANS for point in get_points_in_span(span)]
    result_df = count_covering(points, spans, ["key"], {"n": SPAN})
    assert_rows(
        result_df.select("id", "n"),
        [(point[1], covered_points.count(point)) for point in POINTS],
    )


def test_join_within_assigns_row_numbers_per_span(spans, points, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.spans.BLOCKS_PER_RUN", 2)
    result_df = join_within(spans, points, ["key"], SPAN)
    expected = [
        (s[1], point[1], n)
        for s in SPANS
        for n, point in enumerate(get_points_in_span(s), start=1)
    ]
    assert_rows(result_df.select("span_id", "id", "position"), expected)
