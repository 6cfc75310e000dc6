"""Streaming queries over weather API responses. See `start_stream` for `trigger_interval`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import HOUR
from tallyhouse.jobs.weather import append_responses
from tallyhouse.plans.observations import current_conditions, weather_parse
from tallyhouse.sources.store import Store, Table
from tallyhouse.streaming.sink import maintain_aggregate, start_stream

LATEST_WEATHER = Table(
    "latest_weather",
    {
        "location": "string",
        "response_id": "bigint",
        "dt": "bigint",
        "weather_classification": "string",
        "temperature": "double",
        "pressure": "bigint",
        "wind_speed": "double",
        "wind_direction_degree": "bigint",
    },
    ["location"],
)


def stream_weather(
    responses_df: DataFrame, store: Store, trigger_interval: timedelta | None = HOUR
) -> StreamingQuery:
    """Append each response exactly once to both time series, or to the rejected responses table."""
    return start_stream(
        responses_df, store, "weather_series", append_responses, trigger_interval
    )


def stream_latest_weather(
    responses_df: DataFrame, store: Store, trigger_interval: timedelta | None = HOUR
) -> StreamingQuery:
    """Maintain the latest observation per location, ignoring older ones that arrive late."""
    conditions_df = current_conditions(weather_parse(responses_df))
    return maintain_aggregate(conditions_df, store, LATEST_WEATHER, trigger_interval)
