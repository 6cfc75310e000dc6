"""Queries that fetch, store and summarise weather observations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import HOUR, floor_current_time
from tallyhouse.jobs import weather
from tallyhouse.plans import climate, observations
from tallyhouse.queries.defaults import SCANNED_DAYS, open_store
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.weather_service import (
    DEFAULT_CONNECTIONS,
    HttpTransport,
    RetryPolicy,
    replay_polls,
    fetch_weather,
)

SERVICE_URL_SETTING = "spark.tallyhouse.weatherUrl"
RESPONSE_KEY = ["response_id", "location"]


def weather_fetch_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch the current hour's weather for every location and store the raw responses.

    The service URL comes from the Spark config `spark.tallyhouse.weatherUrl` and the API key from
    the `WEATHER_API_KEY` environment variable on the executors. Without them no request is sent,
    and each row has zero attempts and the outcome `not_sent`.
    """
    transport = HttpTransport(spark.conf.get(SERVICE_URL_SETTING, None))
    locations = Dataset(spark, data_dir).locations
    polls = fetch_weather(
        locations, floor_current_time(HOUR), transport, connections=connections
    )
    return weather.store_polls(open_store(spark, output), polls)


def weather_fetch_retry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wait_seconds: float = 0.0,
) -> DataFrame:
    """Replay the recorded polls with bounded retries and store each poll's final response."""
    dataset = Dataset(spark, data_dir)
    polls = replay_polls(
        dataset.locations, dataset.responses, RetryPolicy(wait_seconds=wait_seconds)
    )
    return weather.store_polls(open_store(spark, output), polls).drop(
        "error", "waited_seconds"
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest responses into the daily series, seeded from history, and return both series."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    weather.start_series(store, dataset.history)
    weather.weather_ingest(store, dataset.responses)
    return weather.read_all_series(store.snapshot()).drop("response_id")


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON responses and flatten them into the seventeen observation fields."""
    return observations.weather_parse(Dataset(spark, data_dir).responses)


def weather_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid responses with their rejection reasons."""
    rejects = observations.weather_rejects(Dataset(spark, data_dir).responses)
    return (
        open_store(spark, output)
        .upsert(weather.REJECTED_RESPONSES, rejects)
        .drop("polled_at")
    )


def weather_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls with a valid observation and polls with a fresh one, per location and day."""
    return observations.weather_poll_coverage(Dataset(spark, data_dir).responses)


def weather_temperature(
    spark: SparkSession, data_dir: str, tz: str = "UTC"
) -> DataFrame:
    """Return one temperature row per valid response."""
    return observations.weather_temperature(
        weather_parse(spark, data_dir), tz, RESPONSE_KEY
    )


def weather_wind(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Return one wind row per valid response."""
    return observations.weather_wind(weather_parse(spark, data_dir), tz, RESPONSE_KEY)


def weather_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and new readings, with the columns of both series, without storing them."""
    new_readings = observations.weather_readings(
        weather_parse(spark, data_dir), keep=["location"]
    )
    return observations.weather_history_union(
        Dataset(spark, data_dir).history, new_readings.drop("day")
    )


def weather_local_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind readings in each location's local time."""
    locations = Dataset(spark, data_dir).locations
    return observations.weather_local_series(weather_parse(spark, data_dir), locations)


def weather_day_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = SCANNED_DAYS,
) -> DataFrame:
    """Read the given daily partitions of the stored wind series, seeded from history."""
    store = open_store(spark, output)
    weather.start_series(store, Dataset(spark, data_dir).history, ["wind"])
    return weather.read_daily_partitions(store.snapshot(), "wind", days).drop(
        "response_id"
    )


def weather_compact_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the stored series, seeded from history, to one row per observation."""
    store = open_store(spark, output)
    weather.start_series(store, Dataset(spark, data_dir).history)
    return weather.compact_series(store)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, pressure, wind and coverage per location and day."""
    return climate.weather_daily_summary(Dataset(spark, data_dir).history)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per location and compass sector."""
    return climate.wind_rose(Dataset(spark, data_dir).history)


def weather_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to an hourly series, filling short gaps left by missed polls."""
    return climate.weather_hourly_fill(Dataset(spark, data_dir).history)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature readings that deviate sharply from neighbouring readings."""
    return climate.temperature_spikes(Dataset(spark, data_dir).history)
