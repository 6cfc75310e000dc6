"""Registry of all tables written by batch and streaming jobs, keyed by name."""

from tallyhouse.jobs import arrivals, mart_tables, upserts, warehouse, weather
from tallyhouse.sources.store import Snapshot, Table
from tallyhouse.streaming import metrics
from tallyhouse.streaming.warehouse import REJECTED_MESSAGES
from tallyhouse.streaming.weather import LATEST_WEATHER

STORED_TABLES: dict[str, Table] = {
    table.name: table
    for table in [
        *warehouse.BASE_TABLES,
        *warehouse.RAW_TABLES.values(),
        warehouse.QUARANTINE,
        warehouse.BATCH_LOG,
        upserts.SESSION_HISTORY,
        REJECTED_MESSAGES,
        *arrivals.REJECTED_ARRIVALS.values(),
        *mart_tables.MARTS,
        *mart_tables.DAILY_EVENT_SUMMARIES.values(),
        mart_tables.SESSION_ACTIVITY,
        mart_tables.ANALYTICS_CHANGES,
        mart_tables.USER_SKETCHES,
        metrics.DAILY_REVENUE,
        metrics.USER_FIRST_PAYMENTS,
        metrics.WINDOWED_EVENTS,
        metrics.WINDOW_COUNTS,
        *weather.SERIES_TABLES.values(),
        weather.POLLS,
        weather.INGESTED_RESPONSES,
        weather.REJECTED_RESPONSES,
        LATEST_WEATHER,
    ]
}


def register_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a Spark SQL temporary view of the same name."""
    for name, table in STORED_TABLES.items():
        if snapshot.has(table):
            snapshot.read(table).createOrReplaceTempView(name)
