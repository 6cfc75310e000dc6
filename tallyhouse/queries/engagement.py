"""Engagement reports on sessions, users and pages."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.mart_tables import USER_SKETCHES
from tallyhouse.plans import audience, marts, pages, sessions
from tallyhouse.queries.defaults import open_store
from tallyhouse.sources.dataset import Dataset


def daily_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sessions, bounces, conversion rate and session revenue per project."""
    dataset = Dataset(spark, data_dir)
    return sessions.compute_daily_session_kpis(
        dataset.sessions, dataset.events, dataset.transactions, dataset.rates
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step: page view, add to cart, checkout and payment."""
    dataset = Dataset(spark, data_dir)
    return sessions.session_funnel(
        dataset.sessions, dataset.events, dataset.transactions
    )


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits, for use when session records are missing or incorrect."""
    return sessions.sessionize_events(Dataset(spark, data_dir).events)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak session concurrency by project and hour."""
    return sessions.peak_concurrent_sessions(Dataset(spark, data_dir).sessions)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of session duration and session revenue per project."""
    dataset = Dataset(spark, data_dir)
    converted_transactions = marts.transactions_in_usd(
        dataset.transactions, dataset.rates
    )
    session_revenue = marts.sum_of_transactions_in_session(
        dataset.sessions, converted_transactions
    )
    return sessions.estimate_session_quantiles(dataset.sessions, session_revenue)


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user with activity, first payment and lifetime revenue."""
    dataset = Dataset(spark, data_dir)
    return audience.user_lifetime_value(
        dataset.sessions, dataset.events, dataset.transactions, dataset.rates
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, new and rolling seven-day active user counts per project."""
    return audience.rolling_active_users(Dataset(spark, data_dir).events)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return audience.weekly_retention(Dataset(spark, data_dir).sessions)


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    sketches = audience.daily_user_sketches(Dataset(spark, data_dir).events)
    return audience.approx_active_users(
        open_store(spark, output).replace(USER_SKETCHES, sketches)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and pages with a disproportionate share of each project's events."""
    return audience.approx_heavy_hitters(Dataset(spark, data_dir).events)


def daily_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's traffic and rank by project and day."""
    dataset = Dataset(spark, data_dir)
    return pages.daily_page_traffic(dataset.events, dataset.pages)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions within sessions."""
    dataset = Dataset(spark, data_dir)
    return pages.page_transitions(dataset.sessions, dataset.events)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each project's pages from visitor navigation."""
    return pages.page_rank(Dataset(spark, data_dir).events)
