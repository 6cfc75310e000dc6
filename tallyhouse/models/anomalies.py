"""Anomaly scores for detecting unusual accounts, such as bots and card testers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tallyhouse.functions.times import day_of, seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.audience import user_history
from tallyhouse.schemas import USER_KEY
from tallyhouse.scratch import Scratch

# Signals within a group rise together for any highly active user, so only the maximum counts.
SIGNAL_GROUPS = {
    "presence": ["sessions_per_day", "active_hours_per_day"],
    "pace": ["events_per_session", "peak_events_per_hour"],
    "regularity": ["session_regularity"],
    "payments": ["transactions_per_day", "failures_per_day"],
}
SIGNALS = [signal for signals in SIGNAL_GROUPS.values() for signal in signals]
# Z-score of the 90th percentile of a normal distribution.
P90_Z_SCORE = 1.2816
# Lower bound on the spread of a log-scaled signal, so that a near-constant signal flags no one.
MIN_SPREAD = 0.25
# With fewer sessions than this, durations can be similar by chance.
MIN_SESSIONS_FOR_REGULARITY = 5


def account_signals(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each user's totals and `SIGNALS`. Rates are per active day.

    `session_regularity` is the mean session duration divided by its standard deviation: about 1
    for humans and much higher for bots. A signal is null if there are too few sessions for it.
    """
    duration = seconds_between(col("created_at"), col("last_activity_at"))
    hourly_activity = (
        user_history(sessions, events, transactions)
        .groupBy(*USER_KEY, day_of("created_at"), hour("created_at"))
        .agg(
            count("is_session").alias("n_sessions"),
            count("is_event").alias("n_events"),
            count("amount").alias("n_transactions"),
            count_if(~col("success")).alias("n_failures"),
            F.sum(duration).alias("lengths"),
            F.sum(duration**2).alias("squared_lengths"),
        )
    )
    n_days = count_distinct("day")
    n_sessions = nullif(F.sum("n_sessions"), lit(0))
    mean_duration = F.sum("lengths") / n_sessions
    variance = greatest(
        F.sum("squared_lengths") / n_sessions - mean_duration**2, lit(1.0)
    )
    is_reliable = (n_sessions >= MIN_SESSIONS_FOR_REGULARITY) & (mean_duration >= 0)
    return hourly_activity.groupBy(USER_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ["n_sessions", "n_events", "n_transactions"]
        ],
        (F.sum("n_sessions") / n_days).alias("sessions_per_day"),
        (count("*") / n_days).alias("active_hours_per_day"),
        (F.sum("n_events") / n_sessions).alias("events_per_session"),
        F.max("n_events").alias("peak_events_per_hour"),
        when(is_reliable, mean_duration / sqrt(variance)).alias("session_regularity"),
        (F.sum("n_transactions") / n_days).alias("transactions_per_day"),
        (F.sum("n_failures") / n_days).alias("failures_per_day"),
    )


def unusual_account_scores(
    sessions: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    threshold: float = 6.0,
) -> DataFrame:
    """Return each user's signals with an anomaly `score`, its `main_signal` and an `unusual` flag.

    Each signal is log-scaled and converted to a robust z-score against the project median, clipped
    at zero. The score is the L2 norm of the maximum z-scores of the signal groups. Percentiles are
    used because the outliers being detected would inflate the mean and standard deviation.
    """
    scratch = Scratch(sessions.sparkSession)
    accounts = scratch.materialize(account_signals(sessions, events, transactions))
    percentiles = [
        percentile_approx(log1p(name), [0.5, 0.9]).alias(name) for name in SIGNALS
    ]
    baselines = accounts.groupBy("project").agg(struct(percentiles).alias("norm"))
    with_z_scores = lookup_join(
        accounts, scratch.materialize(baselines), ["project"], spread_by="user_id"
    ).withColumn(
        "excess",
        struct([_positive_robust_z_score(name).alias(name) for name in SIGNALS]),
    )
    z_scores = col("excess")
    group_scores = [
        array_max(array([z_scores[name] for name in names]))
        for names in SIGNAL_GROUPS.values()
    ]
    score = sqrt(sum(group_score**2 for group_score in group_scores))
    top_signal = greatest(
        *[
            struct(z_scores[name].alias("excess"), lit(name).alias("signal"))
            for name in SIGNALS
        ]
    )
    return with_z_scores.select(
        *accounts.columns,
        score.alias("score"),
        when(score > 0, top_signal.signal).alias("main_signal"),
        (score >= threshold).alias("unusual"),
    )


def _positive_robust_z_score(signal: str) -> Column:
    median = col("norm")[signal][0]
    p90 = col("norm")[signal][1]
    spread = greatest((p90 - median) / P90_Z_SCORE, lit(MIN_SPREAD))
    return greatest((log1p(signal) - median) / spread, lit(0.0))
