"""Test helpers for building rows and tables, overriding settings and injecting failures."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.operators.skew import HOT_ROWS_SETTING
from tallyhouse.schemas import STAGED_CHANGES, Columns, to_ddl
from tallyhouse.sources.dataset import TABLES

# Force the large-data code paths: hot keys are split and lookup joins are salted. The time zone has
# a DST transition within the data's date range, which must not affect results.
LARGE_DATA_SETTINGS = {
    HOT_ROWS_SETTING: "0",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Warsaw",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(37,12)": pa.decimal128(37, 12),
}


def at(time_str: str) -> datetime:
    """Return the given time on 2025-05-14, or on the next day if prefixed with `+`."""
    return datetime.fromisoformat(f"2025-05-14 {time_str.lstrip('+')}") + timedelta(
        time_str.count("+")
    )


def session(
    user_id, id_, start, last_activity, updated=None, project="shop", page="home"
) -> tuple:
    """Build a session row. For a source session, pass the source ID as `project`."""
    timestamps = at(last_activity), at(start), at(updated or last_activity)
    return project, user_id, id_, False, page, *timestamps


def event(user_id, id_, time, project="shop", name="click", page=1) -> tuple:
    """Build an event row."""
    return user_id, id_, project, name, page, at(time)


def source_event(user_id, id_, time, project="shop", name="click", page=1) -> tuple:
    """Build a source event row."""
    return project, user_id, id_, name, page, at(time)


def transaction(
    user_id, id_, time, amount, currency="USD", success=True, project="shop"
) -> tuple:
    """Build a transaction row."""
    return project, id_, user_id, at(time), Decimal(amount), currency, success


def staged_line(
    change_id: int, batch_end: str, entity: str, row: tuple, **text
) -> tuple:
    """Build a staged change from a session or event row. Keyword arguments override raw values."""
    columns = TABLES["user_sessions" if entity == "sessions" else "user_events"]
    record = dict(zip(columns, map(str, row))) | text
    record |= {"change_id": change_id, "batch_end": at(batch_end), "entity": entity}
    return tuple(record.get(name) for name in STAGED_CHANGES)


def make_arrow_table(columns: Columns, rows: Sequence[Sequence]) -> pa.Table:
    """Create an Arrow table with the given columns and rows."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame with the given columns and rows."""
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def add_file(data_dir: str | Path, name: str, rows: Sequence[Sequence]) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, which streams ignore, so a running query never reads a partial file.
    pq.write_table(make_arrow_table(TABLES[name], rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name in TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def create_embedded_database(**tables: DataFrame) -> str:
    """Create an in-memory database in this JVM with Spark's bundled Derby; return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    for name, df in tables.items():
        system = df.sparkSession._jvm.System
        system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
        df.coalesce(1).toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{url};create=true", name
        )
    return url


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner, name: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a function and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in f"{exc_info.typename} {exc_info.value}"
