"""Poll a weather service from the executors with bounded retries, recording failures as rows."""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    pmod,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.times import HOUR, epoch_periods, timestamp_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import to_ddl
from tallyhouse.shipping import ship_package

POLL_COLUMNS = {
    "location": "string",
    "polled_at": "timestamp_ntz",
    "lat": "double",
    "lon": "double",
}
RESULT_COLUMNS = {
    "attempts": "int",
    "response_id": "bigint",
    "status": "int",
    "body": "string",
    "outcome": "string",
    "error": "string",
    "waited_seconds": "double",
}
ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "string": "string",
}
# HTTP status codes for rate limiting and server errors.
RETRYABLE_STATUSES = frozenset([429, *range(500, 600)])
DEFAULT_CONNECTIONS = 8
LOCATION_ID_BITS = 40


class Answer(NamedTuple):
    """The result of one request attempt. `status` is None if the connection failed.

    If `sent` is false, the request does not count as an attempt and is not retried.
    """

    status: int | None = None
    body: str | None = None
    response_id: int | None = None
    error: str | None = None
    sent: bool = True

    @property
    def worth_retrying(self) -> bool:
        """Whether the request hit a connection failure, rate limit or server error."""
        return self.sent and (self.status is None or self.status in RETRYABLE_STATUSES)

    @property
    def outcome(self) -> str:
        """The poll's outcome if this response is final: `ok`, `gave_up`, `refused` or `not_sent`."""
        if not self.sent:
            return "not_sent"
        if self.worth_retrying:
            return "gave_up"
        return "ok" if 200 <= self.status <= 299 else "refused"


# Sends one request, given a poll and a 1-based attempt number.
Transport = Callable[[dict[str, Any], int], Answer]


class RetryPolicy(NamedTuple):
    """The maximum number of attempts per poll and the delay between them."""

    attempts: int = 10
    wait_seconds: float = 10


@dataclass(frozen=True)
class HttpTransport:
    """Requests the current weather at a poll's coordinates, in metric units.

    The API key is read from the executor's environment and never appears in plans, rows or errors.
    """

    url: str | None
    key_variable: str = "WEATHER_API_KEY"
    timeout_seconds: float = 30
    open_url: Callable = urlopen

    def __call__(self, poll: dict[str, Any], attempt: int) -> Answer:
        api_key = os.environ.get(self.key_variable)
        if not (self.url and api_key):
            missing_setting = self.key_variable if self.url else "the service URL"
            return Answer(error=f"{missing_setting} is not set", sent=False)
        query_params = {
            "lat": f"{poll['lat']:.6f}",
            "lon": f"{poll['lon']:.6f}",
            "appid": api_key,
            "units": "metric",
        }
        try:
            with self._open(f"{self.url}?{urlencode(query_params)}") as response:
                return Answer(response.status, response.read().decode(errors="replace"))
        except (OSError, HTTPException) as exc:
            return Answer(error=type(exc).__name__)

    def _open(self, url: str):
        try:
            return self.open_url(url, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def poll_with_retries(
    polls: list[dict[str, Any]], transport: Transport, retry_policy: RetryPolicy
) -> list[dict[str, Any]]:
    """Return each poll's final result. Retries run in rounds so failed polls share one delay."""
    latest_results = [(0, Answer())] * len(polls)
    pending_indices = range(len(polls))
    for attempt in range(1, retry_policy.attempts + 1):
        if attempt > 1:
            time.sleep(retry_policy.wait_seconds)
        retry_indices = []
        for index in pending_indices:
            response = transport(polls[index], attempt)
            latest_results[index] = (
                attempt if response.sent else attempt - 1,
                response,
            )
            if response.worth_retrying:
                retry_indices.append(index)
        pending_indices = retry_indices
        if not pending_indices:
            break
    return [
        {
            "attempts": attempts,
            "outcome": response.outcome,
            "waited_seconds": max(0, attempts - 1) * retry_policy.wait_seconds,
            **response._asdict(),
        }
        for attempts, response in latest_results
    ]


def run_polls(
    polls_df: DataFrame, transport: Transport, retry_policy: RetryPolicy
) -> DataFrame:
    """Return one row per poll with its attempt count, final response and outcome.

    `polls_df` must contain `POLL_COLUMNS`. Any extra columns are also passed to the transport.
    """

    def poll_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = poll_with_retries(batch.to_pylist(), transport, retry_policy)
            output_batch = batch.select(list(POLL_COLUMNS))
            for name, data_type in RESULT_COLUMNS.items():
                values = pa.array(
                    [result[name] for result in results], ARROW_TYPES[data_type]
                )
                output_batch = output_batch.append_column(name, values)
            yield output_batch

    ship_package(polls_df.sparkSession)
    return polls_df.mapInArrow(poll_batches, to_ddl(POLL_COLUMNS | RESULT_COLUMNS))


def fetch_weather(
    locations_df: DataFrame,
    polled_at: datetime,
    transport: Transport,
    retry_policy: RetryPolicy = RetryPolicy(),
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Poll every location once, with at most `connections` concurrent requests.

    Every action on the result calls the service again, so write it to storage before using it.
    """
    polls_df = locations_df.select(
        "location", timestamp_literal(polled_at).alias("polled_at"), "lat", "lon"
    )
    # The high bits hold the poll hour, so IDs increase over time and are stable across task retries.
    hour_bits = shiftleft(epoch_periods(col("polled_at"), HOUR), LOCATION_ID_BITS)
    response_id = hour_bits + pmod(xxhash64("location"), lit(1 << LOCATION_ID_BITS))
    responses_df = run_polls(
        polls_df.repartition(connections, "location"), transport, retry_policy
    )
    return responses_df.withColumn(
        "response_id", when(col("attempts") > 0, response_id)
    )


def replay_polls(
    locations_df: DataFrame, responses_df: DataFrame, retry_policy: RetryPolicy
) -> DataFrame:
    """Replay the polls for the given locations from recorded responses.

    Computes the final response and total wait time under `retry_policy`, without calling the
    service or sleeping.
    """
    attempt_window = Window.partitionBy("location", "polled_at").orderBy("response_id")
    attempts = col("attempts")
    status = col("status")
    is_retryable = status.isNull() | status.isin(*RETRYABLE_STATUSES)
    # Select the first non-retryable response, falling back to the last attempt.
    precedence = when(is_retryable, 2 * retry_policy.attempts + 1 - attempts).otherwise(
        attempts
    )
    final_response = min_by(
        struct("attempts", "response_id", "status", "body"), precedence
    )
    final_responses_df = (
        responses_df.withColumn("attempts", row_number().over(attempt_window))
        .filter(attempts <= retry_policy.attempts)
        .groupBy("location", "polled_at")
        .agg(final_response.alias("final"))
        .select("location", "polled_at", "final.*")
    )
    outcome = when(is_retryable, "gave_up").when(status.between(200, 299), "ok")
    result_columns = {
        "outcome": outcome.otherwise("refused"),
        "error": lit(None).cast("string"),
        "waited_seconds": (attempts - 1) * float(retry_policy.wait_seconds),
    }
    coordinates_df = locations_df.select("location", "lat", "lon")
    polls_df = lookup_join(
        final_responses_df,
        coordinates_df,
        ["location"],
        spread_by="polled_at",
        skewed_like=responses_df,
    )
    return polls_df.withColumns(result_columns).select(*POLL_COLUMNS, *RESULT_COLUMNS)
