"""Predict the probability that a transaction fails."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.timeline import with_measures_as_of, latest, count_measure
from tallyhouse.plans.currency import with_latest_usd_value
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.scratch import materialize

FAILURE_CLASSIFIER = Classifier(
    ["project", "currency", "log_usd", "has_rate", "follows", "earlier_failure_odds"],
    "failed",
)


def failure_features(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the `failed` label and point-in-time features for each transaction.

    Features use only data available before the outcome: the amount and currency, the outcomes of
    the user's prior transactions, and whether the amount matches the previous transaction's.
    """
    history_measures = {
        "n_failed": count_measure(~col("success")),
        "n_succeeded": count_measure(col("success")),
        "previous": latest(struct("created_at", "id", "amount", "success")),
    }
    converted_df = with_latest_usd_value(transactions, rates)
    enriched_df = with_measures_as_of(
        converted_df, transactions, USER_KEY, history_measures, inclusive=False
    ).fillna(0, ["n_failed", "n_succeeded"])
    previous = col("previous")
    previous_outcome = (
        when(previous.isNull(), "nothing")
        .when(previous.success, "success")
        .when(~previous.success, "failure")
        .otherwise("unknown")
    )
    same_amount_suffix = when(previous.amount == col("amount"), "of the same amount")
    abs_usd = F.abs("amount_in_usd").cast("double")
    # Smooth with pseudocounts of one failure and four successes to avoid extreme odds for new users.
    failure_odds = (col("n_failed") + 1) / (col("n_succeeded") + 4)
    return enriched_df.select(
        *ENTITY_KEY,
        "created_at",
        "success",
        (~col("success")).alias("failed"),
        "currency",
        coalesce(log1p(abs_usd), lit(0.0)).alias("log_usd"),
        abs_usd.isNotNull().alias("has_rate"),
        concat_ws(" ", previous_outcome, same_amount_suffix).alias("follows"),
        log(failure_odds).alias("earlier_failure_odds"),
    )


def payment_failure_model(
    transactions: DataFrame, rates: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on labelled rows before `cutoff`, save the model and score rows from `cutoff` on."""
    features_df = materialize(failure_features(transactions, rates))
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    model = FAILURE_CLASSIFIER.fit(
        features_df.filter(is_before_cutoff).dropna(subset="failed"), model_dir
    )
    scored_df = FAILURE_CLASSIFIER.score(
        model, features_df.filter(~is_before_cutoff), "failure_probability"
    )
    return scored_df.select(*ENTITY_KEY, "success", "failure_probability")
