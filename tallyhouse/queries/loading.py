"""Extraction, staging and load queries. Each runs a job and returns its output."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.jobs import arrivals, feeds, load, marts, upserts
from tallyhouse.jobs.warehouse import EVENTS, PAGES, SESSIONS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import changes
from tallyhouse.queries.defaults import (
    LAST_LOAD,
    LOAD_END,
    open_store,
    open_warehouse,
    resolve_output_dir,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources import extraction
from tallyhouse.sources.daily_csv import write_daily_csv
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.extraction import LOAD_PERIOD, Entities
from tallyhouse.sources.stage import read_staged_csv_typed, write_staged_csv
from tallyhouse.sources.store import Store


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    end: datetime = LOAD_END,
) -> DataFrame:
    """Run one ten-minute incremental load and return all sessions with their refreshed marts."""
    warehouse = open_warehouse(spark, data_dir, output)
    load.warehouse_load(Dataset(spark, data_dir).project_sources, warehouse, end)
    return marts.read_sessions_with_marts(warehouse.snapshot())


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: datetime = LAST_LOAD,
    last: datetime = LOAD_END,
) -> DataFrame:
    """Backfill load windows missed in an outage and return the resulting sessions and events."""
    warehouse = open_warehouse(spark, data_dir, output)
    load.warehouse_catch_up(
        Dataset(spark, data_dir).project_sources, warehouse, first, last
    )
    return _read_sessions_and_events(warehouse)


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the initial load from the project databases and return the loaded sessions and events."""
    warehouse = open_warehouse(spark, data_dir, output, [PAGES])
    load.warehouse_initial_load(Dataset(spark, data_dir).project_sources, warehouse)
    return _read_sessions_and_events(warehouse)


def load_staged_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged backlog batch by batch and return the resulting sessions and events."""
    warehouse = open_warehouse(spark, data_dir, output)
    load.load_staged_batches(warehouse, Dataset(spark, data_dir).staged_changes)
    return _read_sessions_and_events(warehouse)


def multi_project_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sessions and events from all project databases, tagged by project."""
    return _union_extracted_entities(Dataset(spark, data_dir).project_sources)


def recent_sessions(
    spark: SparkSession,
    data_dir: str,
    end: datetime = LOAD_END,
    lookback: timedelta = LOAD_PERIOD,
) -> DataFrame:
    """Return source sessions that changed in the last load window, tagged by project."""
    sources = Dataset(spark, data_dir).project_sources
    return extraction.recent_sessions(sources.sessions, end, lookback)


def recent_events(
    spark: SparkSession,
    data_dir: str,
    end: datetime = LOAD_END,
    lookback: timedelta = LOAD_PERIOD,
) -> DataFrame:
    """Return source events created in the last load window, tagged by project."""
    sources = Dataset(spark, data_dir).project_sources
    return extraction.filter_recent_events(sources.events, end, lookback)


def extract_to_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    end: datetime = LOAD_END,
    lookback: timedelta = LOAD_PERIOD,
) -> DataFrame:
    """Stage the last load window's changes as CSV and return the staged records."""
    staging_dir = resolve_output_dir(spark, output)
    batch_id = load.extract_to_stage(
        Dataset(spark, data_dir).project_sources, staging_dir, end, lookback
    )
    staged_dfs = [
        read_staged_csv_typed(spark, staging_dir, entity, batch_id)
        for entity in schemas.ENTITIES
    ]
    return _union_extracted_entities(Entities(*staged_dfs))


def csv_stage_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage all source events as CSV and read them back unchanged."""
    staging_dir = resolve_output_dir(spark, output)
    events = Dataset(spark, data_dir).project_sources.events
    write_staged_csv(spark, {"events": events}, staging_dir, "full")
    return read_staged_csv_typed(spark, staging_dir, "events", "full")


def raw_table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load older staged batches, then each project's latest batch, and return the raw tables."""
    staged_changes = changes.filter_entities(
        Dataset(spark, data_dir).staged_changes, *schemas.ENTITIES
    )
    latest_batches = materialize(
        staged_changes.groupBy("project").agg(F.max("batch_end").alias("batch_end"))
    )
    warehouse = open_store(spark, output)
    for join_type in ["left_anti", "left_semi"]:
        with warehouse.transaction() as transaction:
            raw_records = lookup_join(
                staged_changes,
                latest_batches,
                changes.BATCH_COLUMNS,
                join_type,
                spread_by="change_id",
            )
            load.replace_raw_tables(transaction, raw_records)
    return load.read_raw_lines(warehouse.snapshot())


def upsert_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged sessions (last write wins) and return each session with its merge action."""
    warehouse = open_warehouse(spark, data_dir, output)
    previous_snapshot = warehouse.snapshot()
    upserts.upsert_sessions(warehouse, Dataset(spark, data_dir).staged_changes)
    return upserts.with_actions(SESSIONS, previous_snapshot, warehouse.snapshot())


def upsert_sessions_newest_wins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged sessions, keeping the latest version of each by `updated_at`."""
    warehouse = open_warehouse(spark, data_dir, output)
    upserts.upsert_sessions(
        warehouse, Dataset(spark, data_dir).staged_changes, "updated_at"
    )
    return warehouse.read(SESSIONS).select(*schemas.SESSIONS, "change_id")


def upsert_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged events and corrections, and return each event with its merge action."""
    warehouse = open_warehouse(spark, data_dir, output)
    previous_snapshot = warehouse.snapshot()
    upserts.upsert_events(warehouse, Dataset(spark, data_dir).staged_changes)
    return upserts.with_actions(EVENTS, previous_snapshot, warehouse.snapshot())


def session_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each session's staged version history with validity intervals (SCD Type 2)."""
    staged_changes = Dataset(spark, data_dir).staged_changes
    return upserts.store_version_history(open_store(spark, output), staged_changes)


def load_arriving_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming transactions, rates and pages, and return the three updated tables."""
    dataset = Dataset(spark, data_dir)
    tables = arrivals.ARRIVAL_TABLES
    warehouse = open_warehouse(spark, data_dir, output, list(tables.values()))
    arrivals.load_arrivals(
        warehouse, {entity: dataset.arriving(entity) for entity in tables}
    )
    snapshot = warehouse.snapshot()
    dfs_by_entity = {entity: snapshot.read(table) for entity, table in tables.items()}
    columns = [
        *schemas.ENTITY_KEY,
        *schemas.TRANSACTIONS,
        *schemas.RATE_KEY,
        "exchange_rate",
        "name",
    ]
    return extraction.side_by_side(dfs_by_entity).select(
        "entity", *dict.fromkeys(columns)
    )


def external_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Export the sources as daily CSV files, load them, and return the sessions and events."""
    csv_dir = resolve_output_dir(spark, csv_folder)
    warehouse = open_warehouse(spark, data_dir, output)
    write_daily_csv(Dataset(spark, data_dir).project_sources, csv_dir)
    load.load_daily_csv(csv_dir, warehouse)
    return _read_sessions_and_events(warehouse)


def concurrent_warehouse_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five concurrent writers on one warehouse and return its sessions with their marts."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, output)
    messages = dataset.stream("event_messages")
    feeds.run_feeds(
        warehouse, dataset.staged_changes, messages, dataset.arriving("transactions")
    )
    return marts.read_sessions_with_marts(warehouse.snapshot())


def _read_sessions_and_events(warehouse: Store) -> DataFrame:
    snapshot = warehouse.snapshot()
    entities = Entities(snapshot.read(SESSIONS), snapshot.read(EVENTS))
    return entities.side_by_side().select("entity", "project", *schemas.CHANGE_FIELDS)


def _union_extracted_entities(entities: Entities) -> DataFrame:
    return entities.side_by_side().select(
        "entity", "source_id", "project", *schemas.CHANGE_FIELDS
    )
