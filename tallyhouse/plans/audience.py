"""User reports: profiles, active users, retention and heavy hitters."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.numbers import sum_usd
from tallyhouse.functions.times import day_of, week_start
from tallyhouse.plans.currency import with_usd_value
from tallyhouse.schemas import USER_KEY

DAYS_PER_WEEK = 7
# 2^15 registers: an HLL sketch of about 16 KB with a standard error near 0.6 percent.
SKETCH_PRECISION = 15
# Sketches are first merged in this many groups, so that no task merges one per input split.
MERGE_GROUPS = 256


def user_history(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Union the three tables, identifying rows by `is_session`, `is_event` or the transaction columns.

    Aggregating the union by user takes a single shuffle, whereas joining three aggregates takes three.
    """
    return (
        sessions.select(
            *USER_KEY, "created_at", "last_activity_at", lit(True).alias("is_session")
        )
        .unionByName(
            events.select(*USER_KEY, "created_at", lit(True).alias("is_event")), True
        )
        .unionByName(transactions, allowMissingColumns=True)
    )


def user_lifetime_value(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one profile per user with first and last seen times, activity counts and USD revenue."""
    is_successful = col("success")
    return (
        user_history(sessions, events, with_usd_value(transactions, rates))
        .groupBy(USER_KEY)
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            count("is_session").alias("n_sessions"),
            count("is_event").alias("n_events"),
            count_if(is_successful).alias("n_payments"),
            F.min(when(is_successful, col("created_at"))).alias("first_payment_at"),
            sum_usd(when(is_successful, col("amount_in_usd"))).alias("revenue_usd"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, new and trailing seven-day active user counts per project and active day.

    Each active day is carried forward until the user's next active day, for at most a week. This
    counts a user once per day without a distinct count over every seven-day window.
    """
    user_window = Window.partitionBy(USER_KEY).orderBy("day")
    days_to_next = datediff(lead("day").over(user_window), "day")
    offset = col("offset")
    return (
        events.select(*USER_KEY, day_of("created_at"))
        .distinct()
        .withColumns(
            {
                "is_new": lag("day").over(user_window).isNull(),
                "n_days": least(days_to_next, lit(DAYS_PER_WEEK)),
            }
        )
        .groupBy("project", "day", "is_new", "n_days")
        .agg(count("*").alias("n_users"))
        .withColumn("offset", explode(sequence(lit(0), col("n_days") - 1)))
        .groupBy("project", date_add("day", offset).alias("day"))
        .agg(
            F.sum(when(offset == 0, col("n_users"))).alias("daily_users"),
            F.sum(
                when((offset == 0) & col("is_new"), col("n_users")).otherwise(0)
            ).alias("new_users"),
            F.sum("n_users").alias("weekly_users"),
        )
        .filter(col("daily_users").isNotNull())
    )


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Count the users in each weekly cohort who start a session in each subsequent week."""
    week_offset = datediff("week", "cohort_week") / DAYS_PER_WEEK
    # Every user in a cohort is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("project", "cohort_week"))
    return (
        sessions.select(*USER_KEY, week_start(day_of("created_at")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER_KEY)))
        .groupBy("project", "cohort_week", week_offset.cast("int").alias("week_number"))
        .agg(count("*").alias("n_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_users") / col("cohort_size"))
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL sketch of the users for each project and day."""
    user_sketch = hll_sketch_agg("user_id", SKETCH_PRECISION)
    return (
        _with_merge_group(events)
        .groupBy("project", day_of("created_at"), "merge_group")
        .agg(count("*").alias("n_events"), user_sketch.alias("users"))
        .groupBy("project", "day")
        .agg(F.sum("n_events").alias("n_events"), hll_union_agg("users").alias("users"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month, using only `daily_user_sketches` output."""
    day = col("day")
    period_starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("project", "period", "period_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_heavy_hitters(
    events: DataFrame, share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Return the users and pages that account for at least `share` of their project's events.

    Counts are accurate to within `tolerance` of the project's total, and an item that falls short
    of `share` by less than that may also be returned. Only fixed-size sketches are shuffled.
    """
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the total.
    max_tracked = math.ceil(3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (share - tolerance))
    dimensions = {"user": "user_id", "page": "page_id"}

    def build_dimension_exprs(sql_template: str) -> list[Column]:
        return [expr(sql_template.format(name)).alias(name) for name in dimensions]

    top_k_template = (
        f"approx_top_k_estimate(approx_top_k_combine(`{{}}`, {max_tracked}), {top_k})"
    )
    return (
        _with_merge_group(events)
        .withColumns({name: col(id_col) for name, id_col in dimensions.items()})
        .groupBy("project", "merge_group")
        .agg(
            count("*").alias("n"),
            *build_dimension_exprs(f"approx_top_k_accumulate(`{{}}`, {max_tracked})"),
        )
        .groupBy("project")
        .agg(F.sum("n").alias("n_total"), *build_dimension_exprs(top_k_template))
        .unpivot(["project", "n_total"], list(dimensions), "dimension", "items")
        .select("*", inline("items").alias("item_id", "approx_events"))
        .filter(col("approx_events") >= col("n_total") * (share - tolerance / 2))
        .select("project", "dimension", "item_id", "n_total", "approx_events")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
