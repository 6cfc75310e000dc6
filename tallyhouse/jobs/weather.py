"""Fetch weather responses and store them as temperature and wind series, partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.casts import cast_timestamp_seconds
from tallyhouse.operators.merge import distinct_days, upsert
from tallyhouse.plans import climate, observations
from tallyhouse.schemas import Columns
from tallyhouse.scratch import materialize
from tallyhouse.sources.store import Snapshot, Store, Table, Transaction, retried
from tallyhouse.sources.weather_service import POLL_COLUMNS, RESULT_COLUMNS

# `fingerprint` is a hash of all seven measures, used to join a reading's temperature and wind rows
# when a location and time has several readings. `response_id` is null for imported history.
READING_COLUMNS = {
    "response_id": "bigint",
    "location": "string",
    "day": "date",
    "datetime": "string",
    "fingerprint": "bigint",
}
SERIES_TABLES = {
    metric: Table(metric, {**READING_COLUMNS, **measures}, partition_by=["day"])
    for metric, measures in [
        ("temperature", schemas.TEMPERATURE_MEASURES),
        ("wind", schemas.WIND_MEASURES),
    ]
}
RESPONSE_KEY = ["location", "response_id"]
# Tracks ingested responses. Entries are retained even after compaction deduplicates their rows.
INGESTED_RESPONSES = Table(
    "ingested_responses",
    {name: READING_COLUMNS[name] for name in [*RESPONSE_KEY, "day"]},
    partition_by=["day"],
)
REJECTED_RESPONSES = Table(
    "rejected_responses",
    {**schemas.WEATHER_RESPONSES, "reason": "string"},
    RESPONSE_KEY,
)
POLLS = Table("polls", POLL_COLUMNS | RESULT_COLUMNS, ["location", "polled_at"])


def store_polls(store: Store, polls: DataFrame) -> DataFrame:
    """Store the final raw response of each poll and return the responses for `weather_ingest`.

    If a poll fails on a rerun, its previous successful response is preserved.
    """
    return _upsert_polls(store, materialize(polls))


@retried
def weather_ingest(store: Store, responses: DataFrame) -> None:
    """Append valid responses to both series and quarantine the rest in a single commit."""
    with store.transaction() as transaction:
        append_responses(transaction, responses)


def append_responses(transaction: Transaction, responses: DataFrame) -> None:
    """Parse responses once and route them to the two series or the rejected responses table.

    Previously ingested responses are skipped. That check reads only the affected day partitions.
    """
    decoded = observations.decode_responses(responses)
    body_if_rejected = when(col("reason").isNotNull(), col("body"))
    decoded = transaction.materialize(decoded.withColumn("body", body_if_rejected))
    transaction.upsert(REJECTED_RESPONSES, observations.rejected(decoded))
    readings = observations.weather_readings(
        observations.valid_observations(decoded), keep=RESPONSE_KEY
    )
    already_ingested = transaction.read(INGESTED_RESPONSES).filter(
        col("day").isin(distinct_days(readings))
    )
    readings = readings.join(already_ingested, RESPONSE_KEY, "left_anti")
    transaction.append(INGESTED_RESPONSES, readings.hint("rebalance", "day"))
    append_daily_partitions(transaction, readings)


@retried
def start_series(
    store: Store, history: DataFrame, metrics: Sequence[str] = tuple(SERIES_TABLES)
) -> None:
    """Backfill each series once from historical readings with both temperature and wind columns."""
    with store.transaction() as transaction:
        pending_metrics = [
            metric
            for metric in metrics
            if f"history:{metric}" not in transaction.progress
        ]
        append_daily_partitions(
            transaction, _history_to_readings(history), pending_metrics
        )
        transaction.progress |= {
            f"history:{metric}": "imported" for metric in pending_metrics
        }


def append_daily_partitions(
    transaction: Transaction,
    readings: DataFrame,
    metrics: Sequence[str] = tuple(SERIES_TABLES),
) -> None:
    """Append readings to the day partitions of each series without rewriting existing files."""
    for metric in metrics:
        transaction.append(SERIES_TABLES[metric], _prepare_for_write(readings))


def read_daily_partitions(
    snapshot: Snapshot, metric: str, days: Sequence[date]
) -> DataFrame:
    """Read only the given day partitions of a series. Missing partitions yield no rows."""
    return (
        snapshot.read(SERIES_TABLES[metric])
        .filter(col("day").isin(list(days)))
        .drop("fingerprint")
    )


def read_all_series(snapshot: Snapshot) -> DataFrame:
    """Union both series, tagging each row with its `metric`. The other series' measures are null."""
    temperature, wind = (
        snapshot.read(table)
        .select(lit(metric).alias("metric"), "*")
        .drop("fingerprint")
        for metric, table in SERIES_TABLES.items()
    )
    return temperature.unionByName(wind, allowMissingColumns=True)


def read_stored_readings(snapshot: Snapshot) -> DataFrame:
    """Deduplicate both series and join them back into one row per distinct reading.

    `n_temperature` and `n_wind` count its occurrences, and are null if it is not in that series.
    """
    join_keys = ["fingerprint", "location", "datetime"]

    def deduplicate_series(metric: str, measures: Columns) -> DataFrame:
        first_values = [first(name).alias(name) for name in measures]
        grouped = snapshot.read(SERIES_TABLES[metric]).groupBy(join_keys)
        return grouped.agg(*first_values, count("*").alias(f"n_{metric}"))

    temperature = deduplicate_series("temperature", schemas.TEMPERATURE_MEASURES)
    return temperature.join(
        deduplicate_series("wind", schemas.WIND_MEASURES), join_keys, "full"
    )


@retried
def compact_series(store: Store) -> DataFrame:
    """Atomically rewrite both series, deduplicated to one reading per location and time.

    Each series keeps its own most complete reading, so observations found in only one series are
    preserved. Returns the most complete readings, each with the number of readings it replaces.
    """
    counts = {metric: col(f"n_{metric}") for metric in SERIES_TABLES}
    best_per_series = [
        climate.most_complete_reading(n.isNotNull()).alias(metric)
        for metric, n in counts.items()
    ]
    n_copies = F.sum(greatest(*counts.values())).alias("n_copies")
    with store.transaction() as transaction:
        grouped = read_stored_readings(transaction).groupBy("location", "datetime")
        deduplicated = materialize(grouped.agg(*best_per_series, n_copies))
        for metric, table in SERIES_TABLES.items():
            series_df = deduplicated.filter(isnotnull(metric)).select(
                "location", "datetime", f"{metric}.*"
            )
            transaction.replace(
                table, _prepare_for_write(_history_to_readings(series_df))
            )
    best_reading = greatest(*SERIES_TABLES)
    measures = [best_reading[name].alias(name) for name in schemas.WEATHER_MEASURES]
    return deduplicated.select("location", "datetime", *measures, "n_copies")


@retried
def _upsert_polls(store: Store, polls: DataFrame) -> DataFrame:
    is_success = col("outcome") == "ok"
    min_polled_at = polls.agg(F.min("polled_at")).scalar()
    with store.transaction() as transaction:
        previous_successes = transaction.read(POLLS).filter(
            is_success & (col("polled_at") >= min_polled_at)
        )
        preserved_polls = previous_successes.join(
            polls.filter(~is_success), list(POLLS.key), "left_semi"
        )
        transaction.upsert(POLLS, upsert(polls, preserved_polls, POLLS.key))
    return transaction.last_upsert(POLLS)


def _history_to_readings(history: DataFrame) -> DataFrame:
    day = cast_timestamp_seconds(col("datetime")).cast("date")
    return history.withColumns({"day": day, "response_id": lit(None).cast("bigint")})


def _prepare_for_write(readings: DataFrame) -> DataFrame:
    """Add the `fingerprint` column and rebalance by day to avoid small files."""
    # xxhash64 skips nulls, so also hash a null indicator for each measure.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in schemas.WEATHER_MEASURES
    )
    fingerprint = expr(f"xxhash64({hash_args})")
    return readings.withColumn("fingerprint", fingerprint).hint("rebalance", "day")
