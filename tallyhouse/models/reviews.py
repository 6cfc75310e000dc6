"""Detect automated or abusive accounts with classifiers trained on account reviews.

These accounts behave normally most of the time, so the features capture hourly peaks and
repeated patterns rather than averages.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from tallyhouse.functions.times import HOUR, floor_time, seconds_between
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.merge import latest_per_key
from tallyhouse.operators.timeline import latest, with_running_measures
from tallyhouse.plans.currency import with_usd_value
from tallyhouse.schemas import USER_KEY
from tallyhouse.scratch import materialize
from tallyhouse.threads import run_concurrently

LABELS = ["automated", "abusive"]
COUNT_FEATURES = [
    "n_events",
    "peak_quick_events",
    "peak_pages",
    "n_equal_gaps",
    "n_transactions",
    "peak_failures",
    "n_small_failures",
    "n_refunds",
]
SHARE_FEATURES = ["new_page_share", "equal_gap_share", "refund_share"]
QUICK_SECONDS = 2
# Approximate relative tolerance within which gaps between events are treated as equal.
GAP_TOLERANCE = 0.1
SMALL_USD = 3
# Pseudocount added to each share's denominator so that small samples cannot yield a large share.
PRIOR_ROWS = 10
HELD_OUT_FOLDS = 4


def account_features(
    events: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute `COUNT_FEATURES` and `SHARE_FEATURES` per active user, null where there is no data."""
    lag_measures = {"previous_at": latest(col("created_at"))}
    lagged_df = with_running_measures(
        events, USER_KEY, "created_at", lag_measures, ties=["id"], include_own_row=False
    )
    gap = col("gap")
    hour = floor_time(col("created_at"), HOUR).alias("hour")
    seconds_since_previous = seconds_between(
        col("previous_at"), col("created_at")
    ).alias("gap")
    event_gaps_df = materialize(
        lagged_df.select(*USER_KEY, "page_id", hour, seconds_since_previous)
    )
    browsing_features_df = (
        event_gaps_df.groupBy(*USER_KEY, "hour")
        .agg(
            count("*").alias("n"),
            count_if(gap < QUICK_SECONDS).alias("n_quick"),
            count_distinct("page_id").alias("n_pages"),
        )
        .groupBy(USER_KEY)
        .agg(
            F.sum("n").alias("n_events"),
            F.max("n_quick").alias("peak_quick_events"),
            F.max("n_pages").alias("peak_pages"),
            F.max(_smoothed_share(col("n_pages"), col("n"))).alias("new_page_share"),
        )
    )
    timing_features_df = (
        event_gaps_df.filter(gap > 0)
        .groupBy(*USER_KEY, F.round(log(gap) / GAP_TOLERANCE))
        .count()
        .groupBy(USER_KEY)
        .agg(
            F.max("count").alias("n_equal_gaps"),
            _smoothed_share(F.max("count"), F.sum("count")).alias("equal_gap_share"),
        )
    )
    is_failed = ~col("success")
    payment_features_df = (
        with_usd_value(transactions, rates)
        .groupBy(*USER_KEY, hour)
        .agg(
            count("*").alias("n"),
            count_if(is_failed).alias("n_failed"),
            count_if(is_failed & col("amount_in_usd").between(0, SMALL_USD)).alias(
                "n_small"
            ),
            count_if(col("amount") < 0).alias("n_refunds"),
        )
        .groupBy(USER_KEY)
        .agg(
            F.sum("n").alias("n_transactions"),
            F.max("n_failed").alias("peak_failures"),
            F.sum("n_small").alias("n_small_failures"),
            F.sum("n_refunds").alias("n_refunds"),
            _smoothed_share(F.sum("n_refunds"), F.sum("n")).alias("refund_share"),
        )
    )
    return reduce(
        lambda left, right: left.join(right, USER_KEY, "full"),
        [browsing_features_df, timing_features_df, payment_features_df],
    )


def account_review_model(
    events: DataFrame,
    transactions: DataFrame,
    rates: DataFrame,
    reviews: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Predict `automated_probability` and `abusive_probability` for each active or reviewed user.

    Users are labelled with their latest non-null `verdict`. Both models are trained on three
    quarters of the labelled users and saved in `model_dir`. The rest are `held_out` for evaluation.
    """
    decided_df = reviews.dropna(subset="verdict").select(
        *USER_KEY, "created_at", "id", "verdict"
    )
    verdicts_df = latest_per_key(decided_df, USER_KEY, ["created_at", "id"]).select(
        *USER_KEY, "verdict"
    )
    in_test_fold = pmod(xxhash64(*USER_KEY), lit(HELD_OUT_FOLDS)) == 0
    accounts_df = materialize(
        account_features(events, transactions, rates)
        .join(verdicts_df, USER_KEY, "full")
        .fillna(0, [*COUNT_FEATURES, *SHARE_FEATURES])
        .withColumns({name: sqrt(name) for name in COUNT_FEATURES})
        .withColumns({label: col("verdict") == label for label in LABELS})
        .withColumn("held_out", isnotnull("verdict") & in_test_fold)
    )
    train_df = accounts_df.filter(isnotnull("verdict") & ~col("held_out"))
    classifiers = [
        Classifier([*COUNT_FEATURES, *SHARE_FEATURES], label) for label in LABELS
    ]
    fit_tasks = [
        partial(clf.fit, train_df, f"{model_dir}/{clf.label}") for clf in classifiers
    ]
    output_cols = [f"{label}_probability" for label in LABELS]
    for clf, model, output_col in zip(
        classifiers, run_concurrently(events.sparkSession, *fit_tasks), output_cols
    ):
        accounts_df = clf.score(model, accounts_df, output_col)
    return accounts_df.select(*USER_KEY, "verdict", "held_out", *output_cols)


def _smoothed_share(numerator: Column, denominator: Column) -> Column:
    return numerator / (denominator + PRIOR_ROWS)
