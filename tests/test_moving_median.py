"""Tests comparing the moving median with a brute-force reference."""

from datetime import timedelta
from random import Random
from statistics import median

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.operators.moving_median import neighbour_median, neighbour_medians
from tests.builders import at, make_df, settings
from tests.compare import assert_rows


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(-9, 9)), min_size=1),
    st.integers(0, 8),
)
def test_kernel_computes_median_within_radius_excluding_same_timestamp(series, radius):
    times, values = np.array(sorted(series)).T
    counts, medians = neighbour_medians(times, values.astype(float), radius)
    for time, count, actual_median in zip(times, counts, medians):
        neighbours = [
            value
            for other_time, value in series
            if 0 < abs(other_time - time) <= radius
        ]
        assert count == len(neighbours)
        assert not neighbours or actual_median == median(neighbours)


@pytest.mark.parametrize("slice_rows", [1000, 16], ids=["whole blocks", "dense blocks"])
def test_result_is_independent_of_block_slice_and_batch_boundaries(spark, slice_rows):
    rng, radius = Random(3), timedelta(minutes=5)
    times = [at("10:00") + timedelta(minutes=rng.randrange(99)) for _ in range(200)]
    rows = [(rng.choice("aab"), time, rng.random()) for time in times]
    rows.append(("alone", at("10:00"), 1.0))
    rows += [("one instant", at("10:00"), float(n)) for n in range(40)]
    rows += [
        ("ties", rng.choice(times[:9]), float(rng.randrange(3))) for _ in range(200)
    ]

    def compute_expected_row(key, time, value):
        neighbours = [
            v for k, t, v in rows if k == key and t != time and abs(t - time) <= radius
        ]
        return (
            key,
            time,
            value,
            len(neighbours),
            median(neighbours) if neighbours else None,
        )

    readings = make_df(
        spark, {"key": "string", "time": "timestamp_ntz", "value": "double"}, rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = neighbour_median(
            readings, ["key"], "time", "value", radius, slice_rows
        )
        assert_rows(result, [compute_expected_row(*row) for row in rows])
