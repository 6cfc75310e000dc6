"""Streaming queries that maintain live metrics. See `start_stream` for `trigger_interval`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import USD_TOTAL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import messages, revenue
from tallyhouse.plans.messages import EVENT_WINDOW
from tallyhouse.schemas import ID_COLUMNS, USER_KEY
from tallyhouse.sources.store import Store, Table, Transaction
from tallyhouse.streaming.sink import ZERO_INTERVAL, maintain_aggregate, start_stream

DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "project": "string",
        "day": "date",
        "n_payments": "bigint",
        "n_unconverted": "bigint",
        "revenue_usd": USD_TOTAL,
    },
    ["project", "day"],
)
USER_FIRST_PAYMENTS = Table(
    "first_payments",
    {
        "project": "string",
        "user_id": "bigint",
        "first_payment_at": "timestamp_ntz",
        "transaction_id": "bigint",
        "first_usd_payment_at": "timestamp_ntz",
    },
    USER_KEY,
)
WINDOW_COLUMNS = {
    "project": "string",
    "window_start": "timestamp_ntz",
    "event_name": "string",
}
WINDOWED_EVENTS = Table(
    "windowed_events", {**WINDOW_COLUMNS, **ID_COLUMNS}, [*EVENT_WINDOW, *ID_COLUMNS]
)
WINDOW_COUNTS = Table(
    "event_window_counts",
    {**WINDOW_COLUMNS, "n_events": "bigint", "n_users": "bigint"},
    EVENT_WINDOW,
)


def stream_daily_revenue(
    transactions_df: DataFrame,
    rates_df: DataFrame,
    store: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain daily USD revenue per project. Late payments count toward their payment date."""
    revenue_df = revenue.project_day_revenue(transactions_df, rates_df)
    return maintain_aggregate(revenue_df, store, DAILY_REVENUE, trigger_interval)


def stream_first_payment(
    transactions_df: DataFrame,
    store: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain each user's first payments, updating them if an earlier payment arrives late."""
    first_payments_df = revenue.first_payments(transactions_df)
    return maintain_aggregate(
        first_payments_df, store, USER_FIRST_PAYMENTS, trigger_interval
    )


def stream_event_window_counts(
    messages_df: DataFrame,
    pages_df: DataFrame,
    store: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain exact distinct event and user counts per ten-minute window from the message log.

    Messages can be redelivered at any time, so deduplication uses a table, which can grow beyond
    the limits of streaming state. Each micro-batch recomputes only the affected windows.
    """

    def update_window_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        events_df = messages.valid_events(messages.decode_messages(batch_df, pages_df))
        incoming_df = transaction.materialize(messages.windowed_events(events_df))
        min_window_start = incoming_df.agg(F.min("window_start")).scalar()
        existing_df = lookup_join(
            transaction.read(WINDOWED_EVENTS).filter(
                col("window_start") >= min_window_start
            ),
            incoming_df.select(EVENT_WINDOW).distinct(),
            EVENT_WINDOW,
            "left_semi",
            spread_by="id",
        )
        transaction.upsert(WINDOWED_EVENTS, incoming_df)
        counts_df = messages.event_window_counts(incoming_df.unionByName(existing_df))
        transaction.upsert(WINDOW_COUNTS, counts_df)

    return start_stream(
        messages_df, store, WINDOW_COUNTS.name, update_window_counts, trigger_interval
    )
