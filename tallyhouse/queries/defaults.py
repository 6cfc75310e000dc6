"""Default run dates and output locations for queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallyhouse.jobs.warehouse import BASE_TABLES, adopt_tables, import_tables
from tallyhouse.scratch import Scratch
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.store import Store, Table

LAST_LOAD = datetime(2025, 3, 31)
LOAD_END = datetime(2025, 4, 1, 20)
SOURCE_RETENTION_START = datetime(2025, 3, 29)
TRAINING_CUTOFF = datetime(2025, 3, 24)
FORECAST_CUTOFF = datetime(2025, 3, 27)
SCANNED_DAYS = (date(2025, 3, 1), date(2025, 3, 20), date(2025, 3, 29))


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if it is set, or otherwise a new scratch directory."""
    return output or Scratch(spark).folder


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store in the directory returned by `resolve_output_dir`."""
    return Store(spark, resolve_output_dir(spark, output))


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    tables: Sequence[Table] = BASE_TABLES,
) -> Store:
    """Open the warehouse in the output directory, initializing missing tables from `data_dir`.

    If `output` is set, the tables are copied there. A scratch warehouse reads them in place.
    """
    warehouse = open_store(spark, output)
    initialize_tables = import_tables if output else adopt_tables
    initialize_tables(warehouse, Dataset(spark, data_dir), tables)
    return warehouse
