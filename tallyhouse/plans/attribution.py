"""Attribute events and transactions to sessions, and report unattributed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spans import (
    count_covering,
    join_within,
    measure_at_boundaries,
)
from tallyhouse.operators.timeline import latest, with_running_measures, count_measure
from tallyhouse.plans.marts import (
    ACTIVITY_SPAN,
    LIFETIME_SPAN,
    session_user_transaction_join,
    successful_transactions,
)
from tallyhouse.plans.pages import with_page_name
from tallyhouse.schemas import ENTITY_KEY, USER_KEY


def session_event_join(
    sessions: DataFrame, events: DataFrame, pages: DataFrame
) -> DataFrame:
    """Join each event to every session that contains it, adding its sequence number and page name."""
    session_events = join_within(sessions, events, USER_KEY, ACTIVITY_SPAN)
    return with_page_name(session_events, pages, spread_by="id").select(
        *USER_KEY,
        col("span_id").alias("session_id"),
        col("id").alias("event_id"),
        col("position").alias("event_number"),
        "event_name",
        "page_id",
        "page_name",
        "created_at",
    )


def session_transaction_join(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each transaction, successful or not, to every session that contains it."""
    return join_within(
        sessions, transactions, USER_KEY, LIFETIME_SPAN, keep=["last_activity_at"]
    ).select(
        *USER_KEY,
        col("span_id").alias("session_id"),
        col("id").alias("transaction_id"),
        "created_at",
        "amount",
        "currency",
        "success",
        (col("created_at") > col("last_activity_at")).alias("after_last_activity"),
    )


def session_payment_history(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count each paying user's payments before, during and after each of their sessions."""
    payments = successful_transactions(transactions)
    boundaries = measure_at_boundaries(
        sessions,
        payments,
        USER_KEY,
        LIFETIME_SPAN,
        {"n_paid": count_measure(), "last_paid_at": latest(col("created_at"))},
    ).fillna(0, ["n_paid"])
    session_stats = boundaries.groupBy(ENTITY_KEY).agg(
        F.min("n_paid").alias("n_before"),
        F.max("n_paid").alias("n_by_end"),
        F.max(when(~col("leaving"), col("last_paid_at"))).alias("previous_payment_at"),
    )
    return session_user_transaction_join(session_stats, payments).select(
        *ENTITY_KEY,
        "n_before",
        (col("n_by_end") - col("n_before")).alias("n_during"),
        (col("n_transactions") - col("n_by_end")).alias("n_after"),
        "previous_payment_at",
    )


def unattributed_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events not attributed to any session, each with a reason.

    `no_session`: the user has no sessions. `after_last_activity`: a session was past its last
    activity but still open. `outside`: the event falls outside all of the user's sessions.
    """
    with_counts = count_covering(
        events, sessions, USER_KEY, {"n_active": ACTIVITY_SPAN, "n_open": LIFETIME_SPAN}
    )
    session_users = sessions.select(
        *USER_KEY, lit(True).alias("has_sessions")
    ).distinct()
    unmatched = with_counts.filter(col("n_active") == 0)
    reason = (
        when(col("has_sessions").isNull(), "no_session")
        .when(col("n_open") > 0, "after_last_activity")
        .otherwise("outside")
    )
    return lookup_join(
        unmatched, session_users, USER_KEY, "left", spread_by="id", skewed_like=events
    ).select(*ENTITY_KEY, "created_at", reason.alias("reason"))


def session_time_audit(sessions: DataFrame) -> DataFrame:
    """Return the sessions that have out-of-order timestamps or overlap others of the same user.

    The overlap count is the number of other sessions that start by a session's end, minus those
    that end before its start, which avoids enumerating the overlapping pairs.
    """
    flagged = sessions.withColumns(
        {
            "ends_before_start": ACTIVITY_SPAN.is_empty() | LIFETIME_SPAN.is_empty(),
            "updated_before_activity": col("updated_at") < col("last_activity_at"),
            "has_span": ~LIFETIME_SPAN.is_empty(),
        }
    )
    is_end = col("is_end")
    has_span = col("has_span")
    boundaries = flagged.withColumn(
        "is_end", explode(array(lit(False), lit(True)))
    ).withColumn("time", when(is_end, col("updated_at")).otherwise(col("created_at")))
    measures = {
        "n_started": count_measure(has_span & ~is_end),
        "n_ended": count_measure(has_span & is_end),
    }
    overlap_delta = (
        when(~has_span, 0).when(is_end, col("n_started") - 1).otherwise(-col("n_ended"))
    )
    return (
        with_running_measures(
            boundaries, USER_KEY, "time", measures, ties=["is_end"], spread_by=["id"]
        )
        .groupBy(*ENTITY_KEY, "ends_before_start", "updated_before_activity")
        .agg(F.sum(overlap_delta).alias("n_overlaps"))
        .filter("ends_before_start OR updated_before_activity OR n_overlaps > 0")
    )
