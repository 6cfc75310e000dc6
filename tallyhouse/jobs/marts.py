"""Refresh the six session marts and build reports from them.

Each mart records the input snapshot it was built from. An incremental update applies all upserts
since that snapshot, regardless of the writer. A full refresh is needed only if the mart is missing,
or if an input was replaced or compacted while the mart was stale.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.numbers import USD_TOTAL
from tallyhouse.jobs import event_counts, payment_marts
from tallyhouse.jobs.mart_tables import (
    EVENT_COUNTS,
    MARTS,
    PAYMENT_MARTS,
    SESSION_ANALYTICS,
)
from tallyhouse.jobs.warehouse import SESSIONS
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.sources.extraction import side_by_side
from tallyhouse.sources.store import Snapshot, Store, Table, Transaction, retried
from tallyhouse.threads import run_concurrently


@retried
def refresh_marts(warehouse: Store) -> None:
    """Recompute all six marts in one atomic commit. An interrupted run leaves them unchanged."""
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: event_counts.write_event_counts(transaction),
            lambda: payment_marts.write_payment_marts(transaction),
        )


@retried
def refresh_stale_marts(warehouse: Store) -> None:
    """Refresh any stale marts. No data is read or written if all six are up to date."""
    with warehouse.transaction() as transaction:
        update_marts(transaction)


@retried
def refresh_stale_payment_marts(warehouse: Store) -> None:
    """Bring the five payment marts up to date."""
    with warehouse.transaction() as transaction:
        payment_marts.update_payment_marts(transaction)


def update_marts(transaction: Transaction) -> None:
    """Bring all six marts up to date as part of a larger transaction."""
    run_concurrently(
        transaction.spark,
        lambda: event_counts.update_event_counts(transaction),
        lambda: payment_marts.update_payment_marts(transaction),
    )


def is_current(snapshot: Snapshot, mart: Table) -> bool:
    """Check if the event count mart, or `session_analytics` and its upstream marts, is current."""
    inputs = payment_marts.INPUTS if mart is SESSION_ANALYTICS else event_counts.INPUTS
    sources = snapshot.sources_of(mart)
    return sources is not None and not snapshot.differs(sources, *inputs)


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct user count, total and latest time per mart and project."""
    control_dfs = [_select_control_columns(mart, snapshot.read(mart)) for mart in MARTS]
    return (
        reduce(DataFrame.unionByName, control_dfs)
        .groupBy("mart", "project")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            F.sum("amount").alias("total"),
            F.max("time").alias("latest"),
        )
    )


def read_sessions_with_marts(snapshot: Snapshot) -> DataFrame:
    """Left join all stored sessions to their event counts and `session_analytics` rows."""
    return (
        snapshot.read(SESSIONS)
        .select(*ENTITY_KEY, "updated_at")
        .join(snapshot.read(EVENT_COUNTS), ENTITY_KEY, "left")
        .join(snapshot.read(SESSION_ANALYTICS), ENTITY_KEY, "left")
    )


def read_payment_marts(snapshot: Snapshot) -> DataFrame:
    """Union the five payment marts, tagging each row with its `mart`. Missing columns are null."""
    union_df = side_by_side(
        {mart.name: snapshot.read(mart) for mart in PAYMENT_MARTS}, "mart"
    )
    return union_df.select(*dict.fromkeys(["mart", *ENTITY_KEY, *union_df.columns]))


def _select_control_columns(mart: Table, df: DataFrame) -> DataFrame:
    def first_existing_column(*names: str):
        return next((col(name) for name in names if name in mart.columns), lit(None))

    amount = first_existing_column(
        "amount_of_events_in_session", "amount_in_usd", "sum_in_usd"
    )
    timestamp = first_existing_column("created_at", "first_successful_transaction")
    return df.select(
        lit(mart.name).alias("mart"),
        *USER_KEY,
        amount.cast(USD_TOTAL).alias("amount"),
        timestamp.cast("timestamp_ntz").alias("time"),
    )
