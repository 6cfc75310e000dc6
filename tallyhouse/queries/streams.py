"""Streaming job entry points for the tables in a data directory.

If `every` is not set, a query processes all available input and returns the stored result.
Otherwise it picks up new files at that trigger interval until it is stopped. Rerunning with the
same `output` resumes from the last checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs.mart_tables import SESSION_ACTIVITY
from tallyhouse.jobs.marts import (
    read_payment_marts,
    refresh_stale_marts,
    read_sessions_with_marts,
)
from tallyhouse.jobs.warehouse import EVENTS
from tallyhouse.jobs.weather import read_all_series
from tallyhouse.queries.defaults import open_store, open_warehouse
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.extraction import Entities
from tallyhouse.streaming import metrics, payments, warehouse, weather


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream staged changes into the warehouse and return its sessions with their marts."""
    store = open_warehouse(spark, data_dir, output)
    staged_changes = Dataset(spark, data_dir).stream("staged_changes")
    warehouse.stream_warehouse_load(staged_changes, store, every).awaitTermination()
    refresh_stale_marts(store)
    return read_sessions_with_marts(store.snapshot())


def stream_event_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert events from the message log, handling duplicates and corrections."""
    store = open_warehouse(spark, data_dir, output)
    messages = Dataset(spark, data_dir).stream("event_messages")
    warehouse.stream_events(messages, store, every).awaitTermination()
    return store.read(EVENTS).select(*schemas.EVENTS)


def stream_payment_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update the five payment marts from the transaction and rate streams and return their rows."""
    dataset = Dataset(spark, data_dir)
    store = open_warehouse(spark, data_dir, output)
    streams = dataset.stream("arriving_transactions"), dataset.stream("arriving_rates")
    payments.stream_payment_marts(*streams, store, every).awaitTermination()
    return read_payment_marts(store.snapshot())


def stream_session_event_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Count events per session from the session and event streams."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    streams = Entities(dataset.stream("user_sessions"), dataset.stream("user_events"))
    warehouse.stream_session_event_counts(streams, store, every).awaitTermination()
    return store.read(SESSION_ACTIVITY)


def stream_event_window_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Count events and users in the message log by ten-minute window, project and event name."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    messages = dataset.stream("event_messages")
    metrics.stream_event_window_counts(
        messages, dataset.pages, store, every
    ).awaitTermination()
    return store.read(metrics.WINDOW_COUNTS)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update daily USD revenue per project from the transaction stream."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    transactions = dataset.stream("user_transactions")
    metrics.stream_daily_revenue(
        transactions, dataset.rates, store, every
    ).awaitTermination()
    return store.read(metrics.DAILY_REVENUE)


def stream_first_payment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Track each user's first payment and first USD payment, handling out-of-order transactions."""
    store = open_store(spark, output)
    transactions = Dataset(spark, data_dir).stream("user_transactions")
    metrics.stream_first_payment(transactions, store, every).awaitTermination()
    return store.read(metrics.USER_FIRST_PAYMENTS)


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each incoming weather response exactly once to the temperature and wind series."""
    store = open_store(spark, output)
    responses = Dataset(spark, data_dir).stream("weather_responses")
    weather.stream_weather(responses, store, every).awaitTermination()
    return read_all_series(store.snapshot())


def stream_latest_weather(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest conditions per location from the weather response stream."""
    store = open_store(spark, output)
    responses = Dataset(spark, data_dir).stream("weather_responses")
    weather.stream_latest_weather(responses, store, every).awaitTermination()
    return store.read(weather.LATEST_WEATHER)
