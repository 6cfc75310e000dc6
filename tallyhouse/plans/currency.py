"""Convert transactions to USD and handle missing exchange rates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import USD
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import ENTITY_KEY
from tallyhouse.scratch import Scratch, materialize

CURRENCY_DAY = ["currency", "day"]


def usd_rates(rates: DataFrame) -> DataFrame:
    """Return the available direct exchange rates to USD by `currency` and `day`."""
    return rates.filter(col("currency_to") == USD).select(
        col("currency_from").alias("currency"),
        col("currency_date").alias("day"),
        "exchange_rate",
    )


def with_usd_value(
    transactions: DataFrame, rates: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `day` and `amount_in_usd` to each transaction, using the same-day exchange rate.

    USD transactions also need a rate. If none exists, the value is null (`how="inner"` drops the row).
    """
    joined = _join_on_currency_day(transactions, usd_rates(rates), how)
    usd_amount = col("amount") * col("exchange_rate")
    return joined.withColumn("amount_in_usd", usd_amount).drop("exchange_rate")


def with_latest_usd_value(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_date`, `exchange_rate` and `amount_in_usd` using the latest rate as of each day."""
    currency_days = transactions.select("currency", day_of("created_at")).distinct()
    latest_rates = materialize(_with_latest_rate(currency_days, rates))
    joined = _join_on_currency_day(transactions, latest_rates, "left")
    return joined.withColumn("amount_in_usd", col("amount") * col("exchange_rate"))


def transactions_in_usd_latest_rate(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each transaction at the latest rate on or before its day, with no staleness limit."""
    return with_latest_usd_value(transactions, rates).select(
        *ENTITY_KEY, "currency", "rate_date", "exchange_rate", "amount_in_usd"
    )


def missing_exchange_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Report the currencies and days excluded from the USD marts because of a missing rate."""
    successful_amount = F.sum(when(col("success"), col("amount")).otherwise(0))
    daily_totals = transactions.groupBy("currency", day_of("created_at")).agg(
        count("*").alias("n_transactions"),
        count_if("success").alias("n_successful"),
        successful_amount.alias("successful_amount"),
    )
    return (
        _with_latest_rate(daily_totals, rates)
        .filter(~col("rate_date").eqNullSafe(col("day")))
        .select(*daily_totals.columns, col("rate_date").alias("last_rate_date"))
    )


def routes_to_usd(rates: DataFrame) -> DataFrame:
    """Find the shortest conversion path to USD for each non-USD currency, using same-day rates.

    Returns `currency`, `day`, `route` (an array of currency codes) and `factor` (the product of
    the rates). Ties are broken by the lexicographic order of the routes. Runs a breadth-first
    search from USD for all days at once, one hop per iteration, until no new currency is reached.
    """
    scratch = Scratch(rates.sparkSession)
    edges = rates.filter(col("currency_from") != USD).select(
        col("currency_from").alias("currency"),
        col("currency_date").alias("day"),
        col("currency_to").alias("via"),
        col("exchange_rate").cast("double").alias("rate"),
    )
    direct_routes = edges.filter(col("via") == USD).select(
        *CURRENCY_DAY,
        array("currency", "via").alias("route"),
        col("rate").alias("factor"),
    )
    levels = [direct_routes]
    while not levels[-1].isEmpty():
        visited = reduce(DataFrame.unionByName, levels)
        extended_route = struct(
            concat(array("currency"), "route").alias("route"),
            (col("rate") * col("factor")).alias("factor"),
        )
        next_level = (
            edges.join(levels[-1].withColumnRenamed("currency", "via"), ["via", "day"])
            .join(visited, CURRENCY_DAY, "left_anti")
            .groupBy(CURRENCY_DAY)
            .agg(min_by(extended_route, "via").alias("best"))
            .select(*CURRENCY_DAY, "best.*")
        )
        levels.append(scratch.materialize(next_level))
    return reduce(DataFrame.unionByName, levels)


def chained_rate_conversion(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each transaction to USD via the shortest path of same-day rates, if one exists."""
    is_usd = col("currency") == USD
    route = when(is_usd, array(lit(USD))).otherwise(col("route"))
    factor = when(is_usd, 1.0).otherwise(col("factor"))
    return _join_on_currency_day(transactions, routes_to_usd(rates), "left").select(
        *ENTITY_KEY,
        (array_size(route) - 1).alias("n_hops"),
        array_join(route, ">").alias("route"),
        (col("amount").cast("double") * factor).alias("amount_in_usd"),
    )


def _join_on_currency_day(
    transactions: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    with_day = transactions.withColumn("day", day_of("created_at"))
    return lookup_join(with_day, lookup, CURRENCY_DAY, how, spread_by="id")


def _with_latest_rate(currency_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Forward-fill `rate_date` and `exchange_rate` onto a table with one row per currency and day."""
    quotes = usd_rates(rates).select(
        *CURRENCY_DAY,
        struct(col("day").alias("rate_date"), "exchange_rate").alias("quote"),
    )
    as_of_window = Window.partitionBy("currency").orderBy("day")
    return (
        currency_days.unionByName(quotes, allowMissingColumns=True)
        .withColumn("latest", F.max("quote").over(as_of_window))
        .filter(col("quote").isNull())
        .select(*currency_days.columns, "latest.*")
    )
