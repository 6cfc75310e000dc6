"""Run the session loads, the event stream and the transaction load concurrently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.jobs.arrivals import load_arrivals
from tallyhouse.jobs.marts import refresh_stale_marts
from tallyhouse.jobs.upserts import upsert_sessions
from tallyhouse.sources.store import Store
from tallyhouse.streaming.warehouse import stream_events
from tallyhouse.threads import run_concurrently

SESSION_WRITERS = 3


def run_feeds(
    warehouse: Store,
    staged_df: DataFrame,
    messages_df: DataFrame,
    transactions_df: DataFrame,
    num_session_writers: int = SESSION_WRITERS,
) -> None:
    """Load staged sessions, a stream of event messages and incoming transactions concurrently.

    Sessions are sharded across writers by project. Each writer commits independently, so a failed
    writer does not roll back the others, and a rerun completes its work. The marts are refreshed
    after all writers finish.
    """
    shard_id = pmod(xxhash64("project"), lit(num_session_writers))
    shards = [staged_df.filter(shard_id == i) for i in range(num_session_writers)]
    run_concurrently(
        warehouse.spark,
        *[partial(upsert_sessions, warehouse, shard_df) for shard_df in shards],
        lambda: stream_events(messages_df, warehouse, None).awaitTermination(),
        partial(load_arrivals, warehouse, {"transactions": transactions_df}),
    )
    refresh_stale_marts(warehouse)
