"""Queries that train models on historical data and score later records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models import (
    anomalies,
    failures,
    forecast,
    purchases,
    recommendations,
    reviews,
    segments,
)
from tallyhouse.plans.changes import filter_entities
from tallyhouse.queries.defaults import (
    FORECAST_CUTOFF,
    TRAINING_CUTOFF,
    resolve_output_dir,
)
from tallyhouse.sources.dataset import Dataset


def session_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a purchase propensity model, then score sessions after the cutoff."""
    dataset = Dataset(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, output)}/session_purchase_model"
    return purchases.session_purchase_model(
        dataset.sessions, dataset.events, dataset.transactions, cutoff, model_dir
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a payment failure model, then score transactions after the cutoff."""
    dataset = Dataset(spark, data_dir)
    model_dir = f"{resolve_output_dir(spark, output)}/payment_failure_model"
    return failures.payment_failure_model(
        dataset.transactions, dataset.rates, cutoff, model_dir
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by session, event and payment activity."""
    dataset = Dataset(spark, data_dir)
    return segments.user_segments(
        dataset.sessions, dataset.events, dataset.transactions
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the top ten pages per user, excluding pages they visited before the cutoff."""
    dataset = Dataset(spark, data_dir)
    training_events = dataset.events.filter(
        col("created_at") < timestamp_literal(cutoff)
    )
    return recommendations.page_recommendations(training_events, dataset.pages)


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return six-hour-ahead temperature forecasts and actual values for each location."""
    return forecast.temperature_forecast(Dataset(spark, data_dir).history, cutoff)


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user anomaly scores from sessions, event rate and payments to detect bots."""
    dataset = Dataset(spark, data_dir)
    return anomalies.unusual_account_scores(
        dataset.sessions, dataset.events, dataset.transactions
    )


def account_review_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a bot and abuse classifier on reviewed accounts, then score every account."""
    dataset = Dataset(spark, data_dir)
    audit_records = dataset.read("audit_records")
    events, transactions = (
        base_df.union(filter_entities(audit_records, entity).select(base_df.columns))
        for entity, base_df in [
            ("events", dataset.events),
            ("transactions", dataset.transactions),
        ]
    )
    model_dir = f"{resolve_output_dir(spark, output)}/account_review_model"
    return reviews.account_review_model(
        events,
        transactions,
        dataset.rates,
        filter_entities(audit_records, "reviews"),
        model_dir,
    )
