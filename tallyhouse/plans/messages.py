"""Process the real-time event log, whose JSON messages may be duplicates, updates or malformed."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.casts import cast_strict
from tallyhouse.functions.evaluation import with_columns_once
from tallyhouse.functions.strict_json import (
    is_coerced_string,
    is_json_object,
    with_json_object,
)
from tallyhouse.functions.times import HOUR, floor_time, seconds_between
from tallyhouse.plans.changes import UNKNOWN_PAGE
from tallyhouse.plans.pages import with_page_known
from tallyhouse.schemas import EVENTS, ENTITY_KEY, MAX_LENGTHS, to_ddl
from tallyhouse.sources.extraction import LOAD_PERIOD

PAYLOAD_FIELDS = {**EVENTS, "created_at": "string"}
EVENT_WINDOW = ["project", "window_start", "event_name"]


def decode_messages(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Add an `event` struct to valid messages and a rejection `reason` to the rest.

    `malformed`: the payload is not a single JSON object. `invalid`: a field is missing, has the
    wrong type or is too long. `unknown_page`: the page does not exist.
    """
    fields = {name: _cast_field(name, data_type) for name, data_type in EVENTS.items()}
    parsed = with_json_object(messages, "payload", to_ddl(PAYLOAD_FIELDS), "_fields")
    # An id of the wrong type also fails parsing, so confirm malformed JSON with an untyped parse.
    is_malformed = when(isnull("_fields"), ~is_json_object("payload"))
    typed = with_columns_once(parsed, {"_malformed": is_malformed, **fields})
    reason = (
        when(col("_malformed"), "malformed")
        .when(reduce(or_, [col(name).isNull() for name in EVENTS]), "invalid")
        .when(~col("page_known"), UNKNOWN_PAGE)
    )
    return with_page_known(typed, pages, spread_by="message_offset").select(
        *messages.columns,
        when(reason.isNull(), struct(*EVENTS)).alias("event"),
        reason.alias("reason"),
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Return the events from valid decoded messages, with `message_offset` and `received_at`."""
    return decoded.filter(isnull("reason")).select(
        "message_offset", "received_at", "event.*"
    )


def parse_event_messages(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per log offset: the typed event, or nulls and a rejection reason."""
    return (
        decode_messages(messages, pages)
        .select("message_offset", "event.*", "reason")
        .distinct()
    )


def late_event_report(
    messages: DataFrame, pages: DataFrame, lookback: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Count events whose first arrival lag exceeds `lookback`, by project and arrival hour."""
    first_arrival = min_by(struct("created_at", "received_at"), "message_offset")
    received_at = col("arrival.received_at")
    lag_seconds = seconds_between(col("arrival.created_at"), received_at)
    return (
        valid_events(decode_messages(messages, pages))
        .groupBy(ENTITY_KEY)
        .agg(first_arrival.alias("arrival"))
        .groupBy("project", floor_time(received_at, HOUR).alias("received_hour"))
        .agg(
            count("*").alias("n_events"),
            count_if(lag_seconds > lookback.total_seconds()).alias("n_late"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )


def windowed_events(
    events: DataFrame, window_duration: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Deduplicate events within each project, tumbling window and event name."""
    window_start = floor_time(col("created_at"), window_duration).alias("window_start")
    return events.select(
        "project", window_start, "event_name", "user_id", "id"
    ).distinct()


def event_window_counts(windowed: DataFrame) -> DataFrame:
    """Count the distinct events and users in each group of `windowed_events`."""
    return (
        windowed.distinct()
        .groupBy(EVENT_WINDOW)
        .agg(count("*").alias("n_events"), count_distinct("user_id").alias("n_users"))
    )


def _cast_field(name: str, data_type: str) -> Column:
    value = col(f"_fields.{name}")
    if data_type == "string":
        within_max_length = length(value) <= MAX_LENGTHS[name]
        return when(
            within_max_length & ~is_coerced_string(value, "payload", name), value
        )
    return value if data_type == PAYLOAD_FIELDS[name] else cast_strict(value, data_type)
