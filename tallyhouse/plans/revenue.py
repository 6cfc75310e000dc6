"""Revenue reports. A payment is a successful transaction, converted at that day's exchange rate."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.numbers import multiply_by_count, sum_usd
from tallyhouse.functions.times import interval_literal, week_start
from tallyhouse.operators.spans import count_covering
from tallyhouse.operators.timeline import (
    with_measures_as_of,
    earliest,
    latest,
    with_running_measures,
)
from tallyhouse.plans.currency import with_usd_value
from tallyhouse.plans.marts import (
    LIFETIME_SPAN,
    successful_transactions,
    time_if_in_usd,
)
from tallyhouse.plans.pages import with_page_name
from tallyhouse.schemas import ENTITY_KEY, USER_KEY

RECOVERY_WINDOW = timedelta(hours=24)
DUPLICATE_WINDOW = timedelta(minutes=1)
ATTRIBUTION_WINDOW = timedelta(minutes=30)
# Aggregation level for each grouping id of a rollup over project, day and currency.
REVENUE_LEVELS = {0b000: "currency", 0b001: "day", 0b011: "project", 0b111: "all"}


def payments_in_usd(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return payments that have an exchange rate, adding `day` and `amount_in_usd`."""
    return with_usd_value(successful_transactions(transactions), rates, "inner")


def daily_revenue(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Roll up transaction counts, distinct payers and USD revenue by project, day and currency."""
    is_successful = col("success")
    count_exprs = {
        "n_transactions": count("*"),
        "n_payments": count_if(is_successful),
        "n_failed": count_if(~is_successful),
        "n_unconverted": count_if(is_successful & col("amount_in_usd").isNull()),
    }
    # Pre-aggregate by payer, because the rollup expands each input row into four.
    payer_totals = (
        with_usd_value(transactions, rates)
        .groupBy(
            "project",
            "day",
            "currency",
            when(is_successful, struct(*USER_KEY)).alias("payer"),
        )
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.sum(when(is_successful, col("amount_in_usd"))).alias("revenue_usd"),
        )
    )
    # A placeholder row ensures a grand total on empty input; its subtotals are filtered out.
    placeholder_row = transactions.sparkSession.sql(
        "SELECT CAST(NULL AS string) AS project"
    )
    level_map = map_from_arrays(
        lit(list(REVENUE_LEVELS)), lit(list(REVENUE_LEVELS.values()))
    )
    return (
        payer_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("project", "day", "currency")
        .agg(
            level_map[grouping_id().cast("int")].alias("level"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs],
            count_distinct("payer").alias("n_payers"),
            sum_usd("revenue_usd").alias("revenue_usd"),
        )
        .filter((col("level") == "all") | (col("n_transactions") > 0))
        .select(
            "level",
            "project",
            "day",
            "currency",
            *count_exprs,
            "n_payers",
            "revenue_usd",
        )
    )


def project_day_revenue(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate payment counts and USD revenue by project and day. Supports streaming input."""
    return (
        with_usd_value(successful_transactions(transactions), rates)
        .groupBy("project", "day")
        .agg(
            count("*").alias("n_payments"),
            count_if(col("amount_in_usd").isNull()).alias("n_unconverted"),
            sum_usd("amount_in_usd").alias("revenue_usd"),
        )
    )


def first_payments(transactions: DataFrame) -> DataFrame:
    """Return each user's first payment and first USD payment time. Supports streaming input."""
    payment_struct = struct(
        col("created_at").alias("first_payment_at"), col("id").alias("transaction_id")
    )
    return (
        successful_transactions(transactions)
        .groupBy(USER_KEY)
        .agg(
            F.min(payment_struct).alias("first"),
            F.min(time_if_in_usd()).alias("first_usd_payment_at"),
        )
        .select(*USER_KEY, "first.*", "first_usd_payment_at")
    )


def revenue_reconciliation(
    sessions: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Reconcile the session mart's total against revenue by project and day.

    The mart omits payments outside any session and overcounts those in overlapping sessions:
    attributed = revenue - unattributed + overcounted.
    """
    amount_usd = col("amount_in_usd")
    n_sessions = col("n_sessions")
    n_extra_sessions = greatest(n_sessions - 1, lit(0))
    payments = payments_in_usd(transactions, rates)
    return (
        count_covering(payments, sessions, USER_KEY, {"n_sessions": LIFETIME_SPAN})
        .groupBy("project", "day")
        .agg(
            sum_usd(amount_usd).alias("revenue_usd"),
            sum_usd(when(n_sessions == 0, amount_usd)).alias("unattributed_usd"),
            sum_usd(multiply_by_count(amount_usd, n_extra_sessions)).alias(
                "overcounted_usd"
            ),
            sum_usd(multiply_by_count(amount_usd, n_sessions)).alias("attributed_usd"),
        )
    )


def top_spenders(
    transactions: DataFrame, rates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` users by spend per project and week, breaking ties by lowest user id."""
    # Spark pushes the row_number limit below the shuffle, so no task receives a whole week's rows.
    rank_window = Window.partitionBy("project", "week_start").orderBy(
        desc("revenue_usd"), "user_id"
    )
    return (
        payments_in_usd(transactions, rates)
        .groupBy("project", week_start(col("day")).alias("week_start"), "user_id")
        .agg(
            F.sum("amount_in_usd").alias("revenue_usd"), count("*").alias("n_payments")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "project", "week_start", "place", "user_id", "revenue_usd", "n_payments"
        )
    )


def failed_payment_recovery(
    transactions: DataFrame, max_delay: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Match each failed transaction to the user's next payment of the same amount and currency.

    The recovery columns are null if no such payment occurs within `max_delay`.
    """
    failures_with_retry = with_measures_as_of(
        transactions.filter(~col("success")),
        successful_transactions(transactions),
        [*USER_KEY, "currency", "amount"],
        {"retry": earliest(struct("created_at", "id"))},
        inclusive=False,
        ahead=True,
    )
    is_recovered = col("retry.created_at") <= col("created_at") + interval_literal(
        max_delay
    )
    return failures_with_retry.select(
        *ENTITY_KEY,
        col("created_at").alias("failed_at"),
        when(is_recovered, col("retry.id")).alias("recovery_id"),
        when(is_recovered, col("retry.created_at")).alias("recovered_at"),
    )


def duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Find payments that repeat the same user, currency and positive amount within `max_gap`.

    These duplicates inflate revenue. `previous_id` and `previous_at` identify the preceding
    matching payment, ordered by timestamp and then id.
    """
    payments = with_running_measures(
        successful_transactions(transactions).filter(col("amount") > 0),
        [*USER_KEY, "currency", "amount"],
        "created_at",
        {"previous": latest(struct("created_at", "id"))},
        ties=["id"],
        include_own_row=False,
    )
    is_duplicate = col("created_at") <= col("previous.created_at") + interval_literal(
        max_gap
    )
    return payments.filter(is_duplicate).select(
        *ENTITY_KEY,
        "created_at",
        "amount",
        "currency",
        col("previous.id").alias("previous_id"),
        col("previous.created_at").alias("previous_at"),
    )


def last_touch_page_revenue(
    transactions: DataFrame,
    rates: DataFrame,
    events: DataFrame,
    pages: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Aggregate revenue by page using last-touch attribution.

    Payments with no user event within `lookback` are grouped under a null page.
    """
    payments_with_last_touch = with_measures_as_of(
        payments_in_usd(transactions, rates),
        events,
        USER_KEY,
        {"touch": latest(struct("created_at", "id", "page_id"))},
    )
    is_within_lookback = col("touch.created_at") >= col(
        "created_at"
    ) - interval_literal(lookback)
    page_totals = payments_with_last_touch.groupBy(
        "project", when(is_within_lookback, col("touch.page_id")).alias("page_id")
    ).agg(count("*").alias("n_payments"), F.sum("amount_in_usd").alias("revenue_usd"))
    return with_page_name(page_totals, pages, spread_by="project").select(
        "project", "page_id", "page_name", "n_payments", "revenue_usd"
    )
