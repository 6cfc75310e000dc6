"""Validate incoming typed transactions, rates and pages, and compute their impact on revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    length,
    lit,
    nullif,
    when,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.numbers import sum_usd
from tallyhouse.operators.merge import latest_per_key, upsert
from tallyhouse.plans.currency import with_usd_value
from tallyhouse.plans.marts import successful_transactions
from tallyhouse.schemas import (
    ENTITY_KEY,
    MAX_LENGTHS,
    NULLABLE_COLUMNS,
    RATE_KEY,
    Columns,
)


def check_arrivals(df: DataFrame, columns: Columns) -> DataFrame:
    """Return `change_id`, the table's columns and a `reason` listing all violations, or null if valid."""
    null_checks = [
        when(isnull(name), f"null:{name}")
        for name in columns
        if name not in NULLABLE_COLUMNS
    ]
    length_checks = [
        when(length(name) > MAX_LENGTHS[name], f"too_long:{name}")
        for name in columns
        if name in MAX_LENGTHS
    ]
    reason = nullif(concat_ws(",", *null_checks, *length_checks), lit(""))
    return df.select("change_id", *columns, reason.alias("reason"))


def latest_valid_arrivals(
    df: DataFrame, columns: Columns, key: Sequence[str]
) -> DataFrame:
    """Return the latest valid row per key by `change_id`. Invalid rows never supersede valid ones."""
    valid_rows = check_arrivals(df, columns).filter(isnull("reason")).drop("reason")
    return latest_per_key(valid_rows, key, ["change_id"])


def revenue_restatement(
    transactions: DataFrame,
    rates: DataFrame,
    incoming_transactions: DataFrame,
    incoming_rates: DataFrame,
) -> DataFrame:
    """Reconcile each project's daily USD revenue before and after applying the incoming rows.

    `added_usd` comes from new transactions, `revalued_usd` from new rates for existing ones, and
    `corrected_usd` from updates to existing ones. A payment moved to another day affects both days.
    """
    updates = latest_valid_arrivals(
        incoming_transactions, schemas.TRANSACTIONS, ENTITY_KEY
    ).drop("change_id")
    rate_updates = latest_valid_arrivals(
        incoming_rates, schemas.EXCHANGE_RATES, RATE_KEY
    ).drop("change_id")
    replaced = transactions.join(updates, ENTITY_KEY, "left_semi")
    corrections = replaced.select(*ENTITY_KEY, lit("corrected").alias("part"))
    versions = (
        transactions.withColumn("part", lit("old"))
        .unionByName(replaced.withColumn("part", lit("replaced")))
        .unionByName(
            updates.join(corrections, ENTITY_KEY, "left").fillna({"part": "added"})
        )
    )
    at_old_rates = with_usd_value(successful_transactions(versions), rates)
    at_both_rates = with_usd_value(
        at_old_rates.withColumnRenamed("amount_in_usd", "was"),
        upsert(rates, rate_updates, RATE_KEY),
    )
    category = col("part")
    old_amount = zeroifnull("was")
    new_amount = zeroifnull("amount_in_usd")
    signed_amount = when(category == "replaced", -new_amount).otherwise(new_amount)
    return at_both_rates.groupBy("project", "day").agg(
        sum_usd(when(category == "old", old_amount)).alias("old_usd"),
        sum_usd(when(category == "added", new_amount)).alias("added_usd"),
        sum_usd(when(category == "old", new_amount - old_amount)).alias("revalued_usd"),
        sum_usd(when(category.isin("replaced", "corrected"), signed_amount)).alias(
            "corrected_usd"
        ),
        sum_usd(signed_amount).alias("new_usd"),
    )
