"""Queries for the session marts and for attributing events and transactions to sessions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import marts as stored_marts
from tallyhouse.jobs import upserts
from tallyhouse.jobs.mart_tables import SESSION_ANALYTICS
from tallyhouse.plans import attribution, marts
from tallyhouse.queries.defaults import open_store, open_warehouse
from tallyhouse.sources.dataset import Dataset


def session_analytics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each paying session's USD revenue with the user's first payment timestamps."""
    dataset = Dataset(spark, data_dir)
    mart = marts.session_analytics(
        dataset.sessions, dataset.transactions, dataset.rates
    )
    return open_store(spark, output).replace(SESSION_ANALYTICS, mart)


def session_analytics_within_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying session's USD revenue with its first in-session payment timestamps."""
    dataset = Dataset(spark, data_dir)
    return marts.session_analytics(
        dataset.sessions, dataset.transactions, dataset.rates, scope="session"
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all six marts and return their control totals."""
    warehouse = open_warehouse(spark, data_dir, output)
    stored_marts.refresh_marts(warehouse)
    return stored_marts.compute_control_totals(warehouse.snapshot())


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load staged sessions and return the changed rows of the session analytics mart."""
    staged_changes = Dataset(spark, data_dir).staged_changes
    return upserts.incremental_mart_refresh(
        open_warehouse(spark, data_dir, output), staged_changes
    )


def user_sessions_with_events_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session, excluding sessions with no events."""
    dataset = Dataset(spark, data_dir)
    return marts.user_sessions_with_events_count(dataset.sessions, dataset.events)


def successful_transactions(
    spark: SparkSession, data_dir: str, currency: str | None = None
) -> DataFrame:
    """Return successful transactions, optionally filtered by currency."""
    return marts.successful_transactions(
        Dataset(spark, data_dir).transactions, currency
    )


def transactions_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transactions to USD at the exchange rate for the transaction date."""
    dataset = Dataset(spark, data_dir)
    return marts.transactions_in_usd(dataset.transactions, dataset.rates)


def first_successful_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's first payment timestamp for each session id."""
    dataset = Dataset(spark, data_dir)
    return marts.first_successful_transaction(dataset.sessions, dataset.transactions)


def first_successful_transaction_in_usd(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the user's first USD payment timestamp for each session id."""
    dataset = Dataset(spark, data_dir)
    return marts.first_successful_transaction_in_usd(
        dataset.sessions, dataset.transactions
    )


def sum_of_transactions_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each session's successful payments in USD."""
    converted_transactions = transactions_in_usd(spark, data_dir)
    return marts.sum_of_transactions_in_session(
        Dataset(spark, data_dir).sessions, converted_transactions
    )


def first_transaction_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful payment within each session."""
    dataset = Dataset(spark, data_dir)
    return marts.first_transaction_in_session(dataset.sessions, dataset.transactions)


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, revenue and first payments for all sessions, including non-paying ones."""
    dataset = Dataset(spark, data_dir)
    overview = marts.session_overview(
        dataset.sessions, dataset.events, dataset.transactions, dataset.rates
    )
    return overview.drop("created_at")


def session_event_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join events to sessions, adding each event's position and page name."""
    dataset = Dataset(spark, data_dir)
    return attribution.session_event_join(
        dataset.sessions, dataset.events, dataset.pages
    )


def session_transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join transactions to the sessions in which they occurred."""
    dataset = Dataset(spark, data_dir)
    return attribution.session_transaction_join(dataset.sessions, dataset.transactions)


def session_user_transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each session with the user's transaction count and first transaction timestamp."""
    dataset = Dataset(spark, data_dir)
    return marts.session_user_transaction_join(dataset.sessions, dataset.transactions)


def session_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user's payments before, during and after each session."""
    dataset = Dataset(spark, data_dir)
    return attribution.session_payment_history(dataset.sessions, dataset.transactions)


def session_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that overlap or have out-of-order timestamps, which the marts miscount."""
    return attribution.session_time_audit(Dataset(spark, data_dir).sessions)


def unattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that match no session, along with the reason."""
    dataset = Dataset(spark, data_dir)
    return attribution.unattributed_events(dataset.sessions, dataset.events)
