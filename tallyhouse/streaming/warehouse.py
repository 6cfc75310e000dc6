"""Streaming queries that load sessions and events into the warehouse.

These queries use no watermarks. State is kept in stored tables rather than the streaming state
store, so rows are never dropped for being late. See `start_stream` for `trigger_interval`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs import marts
from tallyhouse.jobs.event_counts import update_event_counts
from tallyhouse.jobs.mart_tables import SESSION_ACTIVITY
from tallyhouse.jobs.warehouse import (
    ENTITY_TABLES,
    EVENTS,
    PAGES,
    get_latest_changes,
    drop_superseded,
    overwrite_rows,
    quarantine,
)
from tallyhouse.plans.changes import (
    ARRIVAL_ORDER,
    check_lines,
    flag_unknown_pages,
    filter_entities,
    valid_changes,
)
from tallyhouse.plans.messages import decode_messages, valid_events
from tallyhouse.schemas import ENTITIES, EVENT_MESSAGES
from tallyhouse.sources.extraction import CHANGE_TIME_COLUMNS, LOAD_PERIOD, Entities
from tallyhouse.sources.store import Store, Table, Transaction
from tallyhouse.streaming.sink import ZERO_INTERVAL, start_stream

REJECTED_MESSAGES = Table(
    "rejected_messages", {**EVENT_MESSAGES, "reason": "string"}, ["message_offset"]
)


def stream_warehouse_load(
    lines_df: DataFrame,
    warehouse: Store,
    trigger_interval: timedelta | None = LOAD_PERIOD,
) -> StreamingQuery:
    """Update sessions, events and marts from a stream of staged lines.

    For each key, keep the line with the highest batch end and change ID, regardless of arrival
    order. Invalid lines are quarantined individually.
    """

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        checked_df = flag_unknown_pages(check_lines(batch_df), transaction.read(PAGES))
        changes = transaction.materialize(checked_df)
        quarantine(transaction, changes)
        for entity, table in ENTITY_TABLES.items():
            _apply_in_order(
                transaction,
                table,
                filter_entities(valid_changes(changes), entity),
                ARRIVAL_ORDER,
            )
        marts.update_marts(transaction)

    return start_stream(
        lines_df, warehouse, "staged_changes", load_batch, trigger_interval
    )


def stream_events(
    messages: DataFrame,
    warehouse: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Upsert events from a stream of JSON messages, keeping the highest offset per event.

    `messages` has `message_offset`, `received_at` and `payload`, as returned by
    `convert_kafka_records`. Invalid messages are quarantined with a rejection reason.
    """

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        decoded_df = decode_messages(batch_df, transaction.read(PAGES))
        payload_if_rejected = when(isnotnull("reason"), col("payload"))
        decoded_df = transaction.materialize(
            decoded_df.withColumn("payload", payload_if_rejected)
        )
        transaction.upsert(
            REJECTED_MESSAGES, decoded_df.dropna(subset="reason").distinct()
        )
        _apply_in_order(
            transaction, EVENTS, valid_events(decoded_df), ["message_offset"]
        )

    return start_stream(
        messages, warehouse, "event_messages", load_batch, trigger_interval
    )


def stream_session_event_counts(
    input_streams: Entities,
    store: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain per-session event counts from session and event streams.

    A stream-stream join would hold unbounded state in memory, skewed by high-volume users. Both
    streams are stored instead, and each micro-batch recounts only the affected sessions. Within a
    batch, the most recently changed version of a row is kept; later batches overwrite it.
    """

    def update_session_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        for entity, table in ENTITY_TABLES.items():
            order_by = list(
                dict.fromkeys([CHANGE_TIME_COLUMNS[entity], *ENTITIES[entity]])
            )
            overwrite_rows(
                transaction,
                table,
                get_latest_changes(filter_entities(batch_df, entity), table, order_by),
            )
        update_event_counts(transaction, SESSION_ACTIVITY)

    return start_stream(
        input_streams.side_by_side(),
        store,
        "session_activity",
        update_session_counts,
        trigger_interval,
    )


def _apply_in_order(
    transaction: Transaction, table: Table, changes: DataFrame, order_by: list[str]
) -> None:
    latest_df = drop_superseded(
        get_latest_changes(changes, table, order_by), transaction.read(table), order_by
    )
    overwrite_rows(transaction, table, latest_df)
