"""Command-line interface with one subcommand per schedulable job, plus the predefined queries.

Commands exit with 0 on success. They exit with 3 if they completed but rejected a project's batch
or failed to fetch a location's weather, so that the scheduler can raise an alert.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.functions.times import (
    HOUR,
    timestamp_literal,
    floor_current_time,
    to_naive_utc,
)
from tallyhouse.jobs import arrivals, load, maintenance, marts, weather
from tallyhouse.jobs.warehouse import BASE_TABLES
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import start_session
from tallyhouse.sources.dataset import TABLES, Dataset
from tallyhouse.sources.extraction import LOAD_PERIOD, Entities
from tallyhouse.sources.jdbc import (
    jdbc_source_scan,
    project_databases,
    read_source_list,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.weather_service import (
    DEFAULT_CONNECTIONS,
    HttpTransport,
    fetch_weather,
)
from tallyhouse.tables import STORED_TABLES, register_views

EXIT_PARTIALLY_REJECTED = 3


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime. Input without an offset is assumed UTC."""
    return to_naive_utc(datetime.fromisoformat(text))


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


# argparse settings for each parameter type annotation.
OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": utc_time, "metavar": "TIME"},
    datetime | None: {"type": utc_time, "metavar": "TIME"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    timedelta | None: {"type": minutes, "metavar": "MINUTES"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
}


def initial_load(spark: SparkSession, sources: str, store: str) -> int:
    """Create a warehouse and run a full load from the project databases."""
    load.warehouse_initial_load(
        _open_sources(spark, sources, whole=True), Store(spark, store)
    )
    return 0


def load_window(
    spark: SparkSession,
    sources: str,
    store: str,
    end: datetime | None = None,
    lookback: timedelta = LOAD_PERIOD,
) -> int:
    """Load one window (default: the last complete ten-minute window) and refresh the marts."""
    target = Store(spark, store)
    end = end or floor_current_time(LOAD_PERIOD)
    rejected_df = load.warehouse_load(
        _open_sources(spark, sources), target, end, lookback
    )
    return _report_failures(rejected_df, "project", "entity", "reason")


def catch_up(
    spark: SparkSession, sources: str, store: str, first: datetime, last: datetime
) -> int:
    """Backfill all windows in a time range, resuming any earlier run, and refresh the marts."""
    target = Store(spark, store)
    load.warehouse_catch_up(_open_sources(spark, sources), target, first, last)
    marts.refresh_stale_marts(target)
    in_range = (col("batch_end") > timestamp_literal(first)) & (
        col("batch_end") <= timestamp_literal(last)
    )
    rejected_df = load.read_rejected_rows(target.snapshot()).filter(in_range)
    return _report_failures(rejected_df, "project", "entity", "reason")


def load_table(
    spark: SparkSession,
    table: str,
    source: str,
    store: str,
    relation: str | None = None,
) -> int:
    """Upsert one base table from a data folder or from a database configured in a JSON file."""
    tables_by_name = {base_table.name: base_table for base_table in BASE_TABLES}
    if table not in tables_by_name:
        raise SystemExit(f"--table must be one of {', '.join(tables_by_name)}")
    if source.endswith(".json"):
        (database,) = read_source_list(source)
        df = jdbc_source_scan(
            spark, database, relation or table, TABLES[table], key_ranges=True
        )
    else:
        df = Dataset(spark, source).read(table)
    maintenance.load_table(Store(spark, store), tables_by_name[table], df)
    return 0


def load_arrivals(spark: SparkSession, entity: str, source: str, store: str) -> int:
    """Merge incoming transactions, rates or pages from a data folder and refresh stale marts."""
    if entity not in arrivals.ARRIVAL_TABLES:
        raise SystemExit(
            f"--entity must be one of {', '.join(arrivals.ARRIVAL_TABLES)}"
        )
    target = Store(spark, store)
    incoming_df = Dataset(spark, source).arriving(entity)
    arrivals.load_arrivals(target, {entity: incoming_df})
    marts.refresh_stale_marts(target)
    rejected_df = target.read(arrivals.REJECTED_ARRIVALS[entity]).join(
        incoming_df, "change_id", "left_semi"
    )
    return _report_failures(rejected_df, "reason")


def load_csv(spark: SparkSession, folder: str, store: str) -> int:
    """Load a folder of plain daily session and event CSV files and refresh stale marts."""
    rejected_df = load.load_daily_csv(folder, Store(spark, store))
    marts.refresh_stale_marts(Store(spark, store))
    return _report_failures(rejected_df, "source_id", "batch_end", "entity", "reason")


def refresh_marts(spark: SparkSession, store: str) -> int:
    """Recompute all six warehouse marts and print their control totals."""
    marts.refresh_marts(_open_existing_store(spark, store))
    totals_df = marts.compute_control_totals(Store(spark, store).snapshot())
    _print_rows(totals_df.orderBy("mart", "project"))
    return 0


def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run Spark SQL against a consistent snapshot of a store's tables."""
    register_views(_open_existing_store(spark, store).snapshot())
    return spark.sql(statement)


def compact(spark: SparkSession, store: str) -> int:
    """Compact the tables in a store that are fragmented by upserts or appends."""
    maintenance.compact_tables(
        _open_existing_store(spark, store), list(STORED_TABLES.values())
    )
    return 0


def unused_folders(spark: SparkSession, store: str) -> int:
    """List the folders in a store that no table references any more. Nothing is deleted."""
    for folder in _open_existing_store(spark, store).snapshot().unused_folders():
        print(folder)
    return 0


def poll_weather(
    spark: SparkSession,
    data_dir: str,
    url: str,
    store: str,
    connections: int = DEFAULT_CONNECTIONS,
) -> int:
    """Fetch this hour's weather for a data folder's locations and add it to the time series."""
    target = Store(spark, store)
    locations_df = Dataset(spark, data_dir).locations
    hour = floor_current_time(HOUR)
    transport = HttpTransport(url)
    polls_df = fetch_weather(locations_df, hour, transport, connections=connections)
    responses_df = weather.store_polls(target, polls_df)
    weather.weather_ingest(target, responses_df.filter(col("attempts") > 0))
    return _report_failures(
        responses_df.filter(col("outcome") != "ok"), "outcome", "status", "error"
    )


JOBS = [
    initial_load,
    load_window,
    catch_up,
    load_table,
    load_arrivals,
    load_csv,
    refresh_marts,
    sql,
    compact,
    unused_folders,
    poll_weather,
]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or query and one option per parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_command(query_subparsers, name, query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    handler = options.pop("function")
    output_dir = options.pop("result", None)
    result = handler(
        spark or start_session(f"tallyhouse {handler.__name__}"), **options
    )
    if not isinstance(result, DataFrame):
        return result
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()
    return 0


def _add_command(subparsers, name: str, handler: Callable) -> None:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=handler)
    signature = inspect.signature(handler)
    for parameter in list(signature.parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else _default_help(parameter.default),
            **OPTION_TYPES.get(parameter.annotation, {}),
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument("--result", help="write the result to this new folder")


def _default_help(default: object) -> str | None:
    values = default if isinstance(default, tuple) else [default]
    return None if default is None else f"default: {' '.join(map(str, values))}"


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if store.snapshot().version == 0:
        raise SystemExit(f"nothing has been stored in {root}")
    return store


def _open_sources(spark: SparkSession, sources: str, whole: bool = False) -> Entities:
    """Read the databases listed in a JSON file, or their copies in a data folder."""
    if sources.endswith(".json"):
        return project_databases(spark, read_source_list(sources), key_ranges=whole)
    return Dataset(spark, sources).project_sources


def _report_failures(failures_df: DataFrame, *group_cols: str) -> int:
    if failures_df.isEmpty():
        return 0
    _print_rows(failures_df.groupBy(*group_cols).count().orderBy(desc("count")))
    return EXIT_PARTIALLY_REJECTED


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")
