"""Segment users by their session, event and payment counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.plans.audience import user_history
from tallyhouse.schemas import USER_KEY
from tallyhouse.scratch import Scratch
from tallyhouse.threads import run_concurrently

COUNT_FEATURES = ["n_sessions", "n_events", "n_payments"]
SEEDS = (1, 2, 3)


def user_segments(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Return each user's counts and `segment`, assigned by k-means on standardised log counts.

    Users with identical counts are grouped into one weighted point to shrink the training set.
    K-means can converge to a poor local optimum, so the lowest-cost fit over several seeds is used.
    """
    scratch = Scratch(sessions.sparkSession)
    users_df = scratch.materialize(
        user_history(sessions, events, transactions)
        .groupBy(USER_KEY)
        .agg(
            count("is_session").alias("n_sessions"),
            count("is_event").alias("n_events"),
            count_if("success").alias("n_payments"),
        )
    )
    log_counts = [log1p(name) for name in COUNT_FEATURES]
    moments = users_df.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_counts]
    ).first()
    if not any(std for _, std in moments):
        return users_df.withColumn("segment", lit(0))
    standardised = [
        (col - mean) / (std or 1.0) for col, (mean, std) in zip(log_counts, moments)
    ]
    feature_vector = array_to_vector(array(standardised))
    train_df = scratch.materialize(users_df.groupBy(COUNT_FEATURES).count()).withColumn(
        "features", feature_vector
    )
    kmeans = KMeans(
        k=n_segments, weightCol="count", solver="row", maxIter=100, tol=2e-3
    )
    fit_tasks = [partial(kmeans.fit, train_df, {kmeans.seed: seed}) for seed in SEEDS]
    models = run_concurrently(users_df.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions_df = best_model.transform(
        users_df.withColumn("features", feature_vector)
    )
    return predictions_df.select(
        *users_df.columns, F.col("prediction").alias("segment")
    )
