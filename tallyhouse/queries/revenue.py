"""Currency conversion and revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import arrivals, currency, revenue
from tallyhouse.sources.dataset import Dataset


def missing_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies and dates where a missing rate drops transactions from the USD marts."""
    dataset = Dataset(spark, data_dir)
    return currency.missing_exchange_rates(dataset.transactions, dataset.rates)


def transactions_in_usd_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transactions to USD at the latest known rate, so rate gaps do not drop revenue."""
    dataset = Dataset(spark, data_dir)
    return currency.transactions_in_usd_latest_rate(dataset.transactions, dataset.rates)


def chained_rate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transactions to USD using the shortest chain of same-day exchange rates."""
    dataset = Dataset(spark, data_dir)
    return currency.chained_rate_conversion(dataset.transactions, dataset.rates)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the session mart against revenue, showing unattributed and overcounted amounts."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_reconciliation(
        dataset.sessions, dataset.transactions, dataset.rates
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to daily revenue from late transactions, corrections and revised rates."""
    dataset = Dataset(spark, data_dir)
    incoming_dfs = dataset.arriving("transactions"), dataset.arriving("rates")
    return arrivals.revenue_restatement(
        dataset.transactions, dataset.rates, *incoming_dfs
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, distinct payers and USD revenue by project, day and currency."""
    dataset = Dataset(spark, data_dir)
    return revenue.daily_revenue(dataset.transactions, dataset.rates)


def top_spenders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the highest-spending users per project and week."""
    dataset = Dataset(spark, data_dir)
    return revenue.top_spenders(dataset.transactions, dataset.rates, places)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed transaction with its successful retry within 24 hours, if any."""
    return revenue.failed_payment_recovery(Dataset(spark, data_dir).transactions)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that repeat the same user, currency and amount within one minute."""
    return revenue.duplicate_charges(Dataset(spark, data_dir).transactions)


def last_touch_page_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by page using last-touch attribution."""
    dataset = Dataset(spark, data_dir)
    return revenue.last_touch_page_revenue(
        dataset.transactions, dataset.rates, dataset.events, dataset.pages
    )
