"""Session marts: event counts, revenue in USD and first successful payments.

Events and transactions have no session id. They are attributed to every session of the same user
whose time range contains them, so overlapping sessions each count the same row.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import USD
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spans import Span, measure_within
from tallyhouse.operators.timeline import earliest, latest, count_measure, total
from tallyhouse.plans.currency import with_usd_value
from tallyhouse.schemas import ENTITY_KEY, USER_KEY

# A session includes events up to its last activity, but payments up to its last update.
ACTIVITY_SPAN = Span("created_at", "last_activity_at")
LIFETIME_SPAN = Span("created_at", "updated_at")


def successful_transactions(
    transactions: DataFrame, currency: str | None = None
) -> DataFrame:
    """Return the successful transactions (payments), optionally filtered by currency."""
    payments = transactions.filter(col("success"))
    return (
        payments if currency is None else payments.filter(col("currency") == currency)
    )


def time_if_in_usd() -> Column:
    """Return `created_at` for USD transactions and null otherwise."""
    return when(col("currency") == USD, col("created_at"))


def transactions_in_usd(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert transactions to USD without rounding, dropping those with no same-day rate."""
    return with_usd_value(transactions, rates, "inner").select(
        "amount_in_usd",
        "success",
        lit(USD).alias("currency"),
        "created_at",
        "user_id",
        "id",
        "project",
    )


def session_activity(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the event count and last event time for each session with at least one event."""
    measures = {
        "amount_of_events_in_session": count_measure(),
        "last_event_at": latest(col("created_at")),
    }
    activity = measure_within(sessions, events, USER_KEY, ACTIVITY_SPAN, measures)
    return activity.filter(col("amount_of_events_in_session") > 0)


def user_sessions_with_events_count(
    sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the event count for each session with at least one event."""
    return session_activity(sessions, events).drop("last_event_at")


def sum_of_transactions_in_session(
    sessions: DataFrame, usd_transactions: DataFrame
) -> DataFrame:
    """Return the USD revenue of each session with a payment in the USD transactions mart."""
    revenue = _session_sums(sessions, usd_transactions).dropna(subset="sum_in_usd")
    return revenue.select("user_id", "id", "project", "sum_in_usd")


def session_user_transaction_join(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join each session to a summary of all its user's transactions, regardless of time.

    Transactions are pre-aggregated because a row-level join would be quadratic for a heavy user.
    Adds `n_transactions` and `first_transaction_at`, dropping sessions whose user has none.
    """
    user_summary = transactions.groupBy(USER_KEY).agg(
        count("*").alias("n_transactions"),
        F.min("created_at").alias("first_transaction_at"),
    )
    return lookup_join(sessions, user_summary, USER_KEY, spread_by="id")


def first_successful_transaction(
    sessions: DataFrame, transactions: DataFrame, currency: str | None = None
) -> DataFrame:
    """Return the user's first payment time per project and session id, even if outside the session.

    Session ids are unique only within a user. If several users share one, only the earliest
    payer is returned, with ties broken by the smallest user id.
    """
    payments = successful_transactions(transactions, currency)
    return (
        session_user_transaction_join(sessions, payments)
        .groupBy("id", "project")
        .agg(_first_payer("first_transaction_at").alias("payer"))
        .select("payer.user_id", "project", "id", "payer.created_at")
    )


def first_successful_transaction_in_usd(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Apply `first_successful_transaction` to USD payments only, without currency conversion."""
    return first_successful_transaction(sessions, transactions, USD)


def user_first_payments(transactions: DataFrame) -> DataFrame:
    """Return each paying user's first payment time in any currency (`in_any`) and USD (`in_usd`)."""
    return (
        successful_transactions(transactions)
        .groupBy(USER_KEY)
        .agg(
            F.min("created_at").alias("in_any"), F.min(time_if_in_usd()).alias("in_usd")
        )
    )


def first_transaction_in_session(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the first payment within each session and the time of its first USD payment."""
    measures = {
        "payment": earliest(struct("created_at", "id", "amount", "currency")),
        "first_usd_at": earliest(time_if_in_usd()),
    }
    payments = successful_transactions(transactions)
    return (
        measure_within(sessions, payments, USER_KEY, LIFETIME_SPAN, measures)
        .filter(col("payment").isNotNull())
        .select(
            *ENTITY_KEY,
            col("payment.id").alias("transaction_id"),
            col("payment.created_at").alias("paid_at"),
            "payment.amount",
            "payment.currency",
            "first_usd_at",
        )
    )


def combine_session_marts(
    revenue: DataFrame, first_payments: DataFrame, first_usd_payments: DataFrame
) -> DataFrame:
    """Assemble `session_analytics` from the revenue mart and the two first-payment marts."""
    first_payments = first_payments.withColumnRenamed(
        "created_at", "first_successful_transaction"
    )
    first_usd = first_usd_payments.withColumnRenamed(
        "created_at", "first_successful_transaction_in_usd"
    )
    return _select_analytics_columns(
        revenue.join(first_payments, ENTITY_KEY, "left").join(
            first_usd, ENTITY_KEY, "left"
        )
    )


def session_analytics(
    sessions: DataFrame,
    transactions: DataFrame,
    rates: DataFrame,
    scope: Literal["user", "session"] = "user",
) -> DataFrame:
    """Return each paying session's USD revenue, first payment time and first USD payment time.

    With scope `user`, first payments are defined as in `first_successful_transaction`. With scope
    `session`, only payments within the session are considered.
    """
    if scope not in ("user", "session"):
        raise ValueError(f"unknown scope {scope!r}")
    compute_metrics = payment_mart_values if scope == "user" else session_payments
    return _select_analytics_columns(
        compute_metrics(sessions, transactions, rates).dropna(subset="sum_in_usd")
    )


def payment_mart_values(
    sessions: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute every session's values for the revenue and both first-payment marts, null if absent."""
    revenue = _session_sums(sessions, transactions_in_usd(transactions, rates))
    return revenue.join(
        _both_first_payments(sessions, transactions), ENTITY_KEY, "left"
    )


def session_payments(
    sessions: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the USD revenue and first payment times within every session, null if absent."""
    payments = with_usd_value(successful_transactions(transactions), rates)
    measures = {
        "n_valued": count_measure(col("amount_in_usd").isNotNull()),
        "sum_in_usd": total(col("amount_in_usd")),
        "first_successful_transaction": earliest(col("created_at")),
        "first_successful_transaction_in_usd": earliest(time_if_in_usd()),
    }
    return (
        measure_within(sessions, payments, USER_KEY, LIFETIME_SPAN, measures)
        .withColumn("sum_in_usd", when(col("n_valued") > 0, col("sum_in_usd")))
        .drop("n_valued")
    )


def session_overview(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the start, event count, revenue and first payments of every session, paying or not."""
    measures = {"amount_of_events_in_session": count_measure()}
    event_counts = measure_within(
        sessions, events, USER_KEY, ACTIVITY_SPAN, measures, keep=["created_at"]
    )
    return event_counts.join(
        session_payments(sessions, transactions, rates), ENTITY_KEY
    )


def _session_sums(sessions: DataFrame, usd_transactions: DataFrame) -> DataFrame:
    measures = {
        "n_payments": count_measure(),
        "sum_in_usd": total(col("amount_in_usd")),
    }
    payments = successful_transactions(usd_transactions)
    return measure_within(sessions, payments, USER_KEY, LIFETIME_SPAN, measures).select(
        *ENTITY_KEY, when(col("n_payments") > 0, col("sum_in_usd")).alias("sum_in_usd")
    )


def _both_first_payments(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute both first-payment marts as one DataFrame, scanning each table once."""
    any_payer = col("in_any")
    usd_payer = col("in_usd")
    first_payer_ids = array_distinct(
        array(any_payer.user_id, coalesce(usd_payer.user_id, any_payer.user_id))
    )
    return (
        lookup_join(
            sessions, user_first_payments(transactions), USER_KEY, spread_by="id"
        )
        .groupBy("id", "project")
        .agg(
            _first_payer("in_any").alias("in_any"),
            _first_payer("in_usd").alias("in_usd"),
        )
        .withColumn("user_id", explode(first_payer_ids))
        .select(
            *ENTITY_KEY,
            _time_if_first_payer(any_payer).alias("first_successful_transaction"),
            _time_if_first_payer(usd_payer).alias(
                "first_successful_transaction_in_usd"
            ),
        )
    )


def _first_payer(time: str) -> Column:
    """Return a group's earliest non-null time and its user, breaking ties by smallest user id."""
    payer = struct(col(time).alias("created_at"), "user_id")
    return F.min(when(isnotnull(time), payer))


def _time_if_first_payer(first_payer: Column) -> Column:
    return when(first_payer.user_id == col("user_id"), first_payer.created_at)


def _select_analytics_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "project",
        "id",
        "user_id",
        "sum_in_usd",
        "first_successful_transaction",
        "first_successful_transaction_in_usd",
    )
