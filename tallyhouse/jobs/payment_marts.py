"""Write the five payment marts, either as a full refresh or as an incremental update."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.numbers import USD
from tallyhouse.functions.times import day_of
from tallyhouse.jobs.mart_tables import (
    ANALYTICS_CHANGES,
    ANALYTICS_VALUES,
    FIRST_PAYMENTS,
    FIRST_USD_PAYMENTS,
    SESSION_ANALYTICS,
    SESSION_SUMS,
    USD_TRANSACTIONS,
    merge_mart_rows,
)
from tallyhouse.jobs.warehouse import RATES, SESSIONS, TRANSACTIONS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import classify_change, distinct_days, upsert
from tallyhouse.operators.spans import spans_overlapping_days
from tallyhouse.plans import marts
from tallyhouse.plans.currency import CURRENCY_DAY, usd_rates, with_usd_value
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.sources.store import Snapshot, Transaction

INPUTS = (SESSIONS, TRANSACTIONS, RATES)
SESSION_ID = ["project", "id"]


def write_payment_marts(transaction: Transaction) -> None:
    """Recompute `session_analytics` and its four upstream marts in dependency order."""
    current = transaction.pin(*INPUTS)
    read = transaction.read
    replace = transaction.replace
    sessions, transactions, rates = map(current.read, INPUTS)
    replace(USD_TRANSACTIONS, marts.transactions_in_usd(transactions, rates))
    replace(FIRST_PAYMENTS, marts.first_successful_transaction(sessions, transactions))
    replace(
        FIRST_USD_PAYMENTS,
        marts.first_successful_transaction_in_usd(sessions, transactions),
    )
    replace(
        SESSION_SUMS,
        marts.sum_of_transactions_in_session(sessions, read(USD_TRANSACTIONS)),
    )
    upstream_marts = map(read, [SESSION_SUMS, FIRST_PAYMENTS, FIRST_USD_PAYMENTS])
    replace(SESSION_ANALYTICS, marts.combine_session_marts(*upstream_marts))
    transaction.note_sources(SESSION_ANALYTICS, current)


def update_payment_marts(transaction: Transaction) -> None:
    """Incrementally apply session, transaction and rate changes, and record the resulting diff.

    When users share a session id, its first payment is attributed only to the earliest payer. For
    each affected session, the rows that currently own its id's first payments are recomputed too.
    """
    current = transaction.pin(*INPUTS)
    previous = transaction.sources_of(SESSION_ANALYTICS)
    if not current.knows_changes(previous, *INPUTS):
        write_payment_marts(transaction)
        return
    if not current.differs(previous, *INPUTS):
        return
    materialize = transaction.materialize
    read = transaction.read
    first_payers = read(FIRST_PAYMENTS).union(read(FIRST_USD_PAYMENTS))
    affected_keys = current.changes_since(previous, SESSIONS).select(ENTITY_KEY)
    if current.differs(previous, TRANSACTIONS, RATES):
        affected_keys = materialize(
            affected_keys.union(
                _apply_payments(transaction, previous, current, first_payers)
            )
        )
    affected_keys = affected_keys.union(
        first_payers.join(affected_keys, SESSION_ID, "left_semi").select(ENTITY_KEY)
    )
    sessions = materialize(
        current.read(SESSIONS).join(affected_keys, ENTITY_KEY, "left_semi")
    )
    payments = materialize(
        _filter_by_users(
            marts.successful_transactions(current.read(TRANSACTIONS)), sessions
        )
    )
    recomputed = marts.payment_mart_values(sessions, payments, current.read(RATES))
    existing = read(SESSION_ANALYTICS).join(sessions, ENTITY_KEY, "left_semi")
    existing = existing.select(*ENTITY_KEY, struct(*ANALYTICS_VALUES).alias("old"))
    updates = materialize(recomputed.join(existing, ENTITY_KEY, "left"))
    for mart in [FIRST_PAYMENTS, FIRST_USD_PAYMENTS]:
        first_payments = updates.withColumnRenamed(mart.name, "created_at")
        merge_mart_rows(transaction, mart, first_payments, "created_at")
    for mart in [SESSION_SUMS, SESSION_ANALYTICS]:
        merge_mart_rows(transaction, mart, updates, "sum_in_usd")
    transaction.replace(ANALYTICS_CHANGES, _diff_analytics(updates))
    transaction.note_sources(SESSION_ANALYTICS, current)


def _apply_payments(
    transaction: Transaction,
    previous: Snapshot,
    current: Snapshot,
    first_payers: DataFrame,
) -> DataFrame:
    """Merge changed and repriced transactions in USD. Return potentially affected session keys."""
    materialize = transaction.materialize
    sessions = current.read(SESSIONS)
    changed = current.changes_since(previous, TRANSACTIONS)
    new_rates = usd_rates(current.changes_since(previous, RATES))
    rate_day_transactions = current.read(TRANSACTIONS, distinct_days(new_rates))
    candidates = rate_day_transactions.withColumn("day", day_of("created_at"))
    repriced = lookup_join(
        candidates, new_rates, CURRENCY_DAY, "left_semi", spread_by="id"
    )
    converted = materialize(
        with_usd_value(upsert(repriced, changed, ENTITY_KEY), current.read(RATES))
    )
    usd_transactions = converted.withColumn("currency", lit(USD))
    merge_mart_rows(transaction, USD_TRANSACTIONS, usd_transactions, "amount_in_usd")

    history = materialize(
        _filter_by_users(
            marts.successful_transactions(previous.read(TRANSACTIONS)), changed
        )
    )
    old_payment_days = history.join(changed, ENTITY_KEY, "left_semi").select(
        *USER_KEY, day_of("created_at")
    )
    payment_days = old_payment_days.union(
        marts.successful_transactions(converted).select(*USER_KEY, "day")
    )
    first_payment_changes = materialize(
        _find_changed_first_payments(history, upsert(history, changed, ENTITY_KEY))
    )
    # If the earliest payer's first payment moved later, any session with that id may now be first.
    reassignable_ids = (
        _filter_by_users(first_payers, first_payment_changes.filter("later"))
        .select(SESSION_ID)
        .distinct()
    )
    return (
        spans_overlapping_days(sessions, payment_days, USER_KEY, marts.LIFETIME_SPAN)
        .select(ENTITY_KEY)
        .union(_filter_by_users(sessions, first_payment_changes).select(ENTITY_KEY))
        .union(
            lookup_join(
                sessions, reassignable_ids, SESSION_ID, spread_by="user_id"
            ).select(ENTITY_KEY)
        )
    )


def _find_changed_first_payments(
    old_payments: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Find users whose first overall or USD payment changed. `later` flags a later or removed one."""
    joined = (
        marts.user_first_payments(old_payments)
        .alias("old")
        .join(marts.user_first_payments(new_payments).alias("new"), USER_KEY, "full")
    )
    timestamp_pairs = [
        (col(f"old.{name}"), col(f"new.{name}")) for name in ("in_any", "in_usd")
    ]
    is_same = [old.eqNullSafe(new) for old, new in timestamp_pairs]
    is_later = [
        old.isNotNull() & (new.isNull() | (new > old)) for old, new in timestamp_pairs
    ]
    return joined.filter(~(is_same[0] & is_same[1])).select(
        *USER_KEY, (is_later[0] | is_later[1]).alias("later")
    )


def _filter_by_users(df: DataFrame, users_df: DataFrame) -> DataFrame:
    user_keys = users_df.select(USER_KEY).distinct()
    return lookup_join(df, user_keys, USER_KEY, "left_semi", spread_by="id")


def _diff_analytics(updates: DataFrame) -> DataFrame:
    """Return sessions whose recomputed values differ from `old`, their existing row if any."""
    new_values = when(col("sum_in_usd").isNotNull(), struct(*ANALYTICS_VALUES))
    return (
        updates.select(*ENTITY_KEY, "old", new_values.alias("new"))
        .withColumn("action", classify_change(col("old"), col("new")))
        .filter(col("action") != "unchanged")
        .select(
            *ENTITY_KEY,
            "action",
            "new.*",
            col("old.sum_in_usd").alias("old_sum_in_usd"),
        )
    )
