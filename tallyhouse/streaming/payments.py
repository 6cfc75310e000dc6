"""Streaming updates to the payment marts. See `start_stream` for `trigger_interval`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.arrivals import apply_arrivals
from tallyhouse.jobs.marts import refresh_stale_payment_marts
from tallyhouse.jobs.payment_marts import update_payment_marts
from tallyhouse.plans.changes import filter_entities
from tallyhouse.sources.extraction import side_by_side
from tallyhouse.sources.store import Store, Transaction
from tallyhouse.streaming.sink import ZERO_INTERVAL, start_stream


def stream_payment_marts(
    transactions_df: DataFrame,
    rates_df: DataFrame,
    warehouse: Store,
    trigger_interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Upsert transactions and rates, incrementally updating the five payment marts in each commit.

    Stale marts are refreshed before the stream starts. There is no watermark: a rate that arrives
    weeks late still revalues the stored transactions for its date.
    """
    input_streams = {"transactions": transactions_df, "rates": rates_df}

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        apply_arrivals(
            transaction,
            {entity: filter_entities(batch_df, entity) for entity in input_streams},
        )
        update_payment_marts(transaction)

    refresh_stale_payment_marts(warehouse)
    return start_stream(
        side_by_side(input_streams),
        warehouse,
        "payment_marts",
        process_batch,
        trigger_interval,
    )
