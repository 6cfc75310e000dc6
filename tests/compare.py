"""Compare Spark results with expected rows, ignoring row order."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.dataset import TABLES

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def records_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count input (`read`) and shuffle write (`shuffled`) records for jobs in a `with` block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages may already have been evicted from Spark's status store.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
    assert metrics["read"] > 0


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has exactly the expected rows, comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of running the SQL in DuckDB."""
    with open_database(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_rows(df, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        floats = [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return exact, floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
