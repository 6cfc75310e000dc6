"""Predict the probability that a session contains a successful payment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log1p, signum

from tallyhouse.functions.times import timestamp_literal, seconds_between
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.spans import measure_at_boundaries, measure_within
from tallyhouse.operators.timeline import count_measure
from tallyhouse.plans.marts import ACTIVITY_SPAN, LIFETIME_SPAN, successful_transactions
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.scratch import materialize

PURCHASE_CLASSIFIER = Classifier(
    [
        "project",
        "log_events",
        "log_seconds",
        "carted",
        "checked_out",
        "log_earlier_payments",
        "log_payments_per_session",
    ],
    "paid",
)


def purchase_features(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the `paid` label and features for each session, without leaking its own payments.

    Features cover in-session activity and the user's payment history before the session started.
    """
    event_name = col("event_name")
    activity_df = measure_within(
        sessions,
        events,
        USER_KEY,
        ACTIVITY_SPAN,
        {
            "n_events": count_measure(),
            "n_carts": count_measure(event_name == "add_to_cart"),
            "n_checkouts": count_measure(event_name == "checkout"),
        },
        keep=ACTIVITY_SPAN,
    )
    duration_seconds = seconds_between(col(ACTIVITY_SPAN.start), col(ACTIVITY_SPAN.end))
    # Smooth with pseudocounts of one payment in four sessions to avoid extreme rates for new users.
    payments_per_session = (col("n_earlier_payments") + 1) / (
        col("n_earlier_sessions") + 4
    )
    return activity_df.join(
        _payment_history_features(sessions, transactions), ENTITY_KEY
    ).select(
        *ENTITY_KEY,
        "created_at",
        "paid",
        log1p("n_events").alias("log_events"),
        log1p(greatest(duration_seconds, lit(0.0))).alias("log_seconds"),
        signum("n_carts").alias("carted"),
        signum("n_checkouts").alias("checked_out"),
        log1p("n_earlier_payments").alias("log_earlier_payments"),
        log(payments_per_session).alias("log_payments_per_session"),
    )


def session_purchase_model(
    sessions: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    model_dir: str,
) -> DataFrame:
    """Train on sessions started before `cutoff`, save the model and score those from `cutoff` on."""
    features_df = materialize(purchase_features(sessions, events, transactions))
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    model = PURCHASE_CLASSIFIER.fit(features_df.filter(is_before_cutoff), model_dir)
    scored_df = PURCHASE_CLASSIFIER.score(
        model, features_df.filter(~is_before_cutoff), "probability"
    )
    return scored_df.select(*ENTITY_KEY, "paid", "probability")


def _payment_history_features(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Label each session with `paid` and count its user's strictly earlier sessions and payments."""
    payments_df = successful_transactions(transactions)
    history_df = payments_df.select(
        *ENTITY_KEY, "created_at", lit(True).alias("is_payment")
    ).union(sessions.select(*ENTITY_KEY, "created_at", lit(False)))
    measures = {
        "n_payments": count_measure(col("is_payment")),
        "n_sessions": count_measure(~col("is_payment")),
    }
    return (
        measure_at_boundaries(sessions, history_df, USER_KEY, LIFETIME_SPAN, measures)
        .fillna(0, list(measures))
        .groupBy(ENTITY_KEY)
        .agg(
            (F.max("n_payments") > F.min("n_payments")).alias("paid"),
            F.min("n_payments").alias("n_earlier_payments"),
            F.min("n_sessions").alias("n_earlier_sessions"),
        )
    )
