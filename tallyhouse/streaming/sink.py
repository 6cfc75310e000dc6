"""Write streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.store import Store, Table, Transaction, retried

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
ZERO_INTERVAL = timedelta(0)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch` in its own transaction.

    The query runs every `trigger_interval`, or processes all available input and stops if that is
    None. It checkpoints to the store under `checkpoint_name` and resumes from there on restart.
    Spark replays interrupted batches; committing the batch ID with the writes makes this idempotent.
    """

    @retried
    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Key progress by query ID: a new checkpoint resets batch IDs and gets a new query ID.
        progress_key = f"stream:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if store.snapshot().progress.get(progress_key, -1) >= batch_id:
            # Stateful aggregations save their state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            process_batch(transaction, batch_df)
            transaction.progress[progress_key] = batch_id

    writer = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{checkpoint_name}")
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds()} seconds"
    ).start()


def maintain_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    table: Table,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the updated groups."""

    def upsert_groups(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(table, updates_df)

    return start_stream(
        aggregate_df, store, table.name, upsert_groups, trigger_interval, "update"
    )
