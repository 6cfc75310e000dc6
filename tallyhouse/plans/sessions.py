"""Session reports: daily KPIs, purchase funnel, concurrency and duration."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    window,
)

from tallyhouse.functions.numbers import sum_usd
from tallyhouse.functions.times import (
    HOUR,
    MICROSECOND,
    day_of,
    interval_literal,
    floor_time,
    seconds_between,
)
from tallyhouse.operators.timeline import (
    with_measures_as_of,
    earliest,
    with_running_measures,
    total,
)
from tallyhouse.plans import marts
from tallyhouse.plans.marts import ACTIVITY_SPAN
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.scratch import Scratch, materialize

VISIT_GAP = timedelta(minutes=30)
FUNNEL_EVENTS = {
    "n_viewed": "page_view",
    "n_carted": "add_to_cart",
    "n_checked_out": "checkout",
}
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_RANK_ERROR = 0.0001


def compute_daily_session_kpis(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate sessions, users, bounces, conversion and revenue by project and start date."""
    n_events = col("amount_of_events_in_session")
    n_paying = count("first_successful_transaction")
    return (
        marts.session_overview(sessions, events, transactions, rates)
        .groupBy("project", day_of("created_at"))
        .agg(
            count("*").alias("n_sessions"),
            count_distinct("user_id").alias("n_users"),
            F.sum(n_events).alias("n_events"),
            count_if(n_events <= 1).alias("n_bounces"),
            n_paying.alias("n_paying"),
            (n_paying / count("*")).alias("conversion_rate"),
            sum_usd("sum_in_usd").alias("revenue_usd"),
        )
    )


def session_funnel(
    sessions: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count the sessions that reach each funnel step, by project and day.

    Steps must occur in order: page view, add to cart, checkout, payment. Each step uses a forward
    as-of join from the previous step's timestamp to find the user's next matching action. Only
    sessions that complete the step before they end advance to the next one.
    """
    scratch = Scratch(sessions.sparkSession)
    steps = {
        step: (events.filter(col("event_name") == event_name), "last_activity_at")
        for step, event_name in FUNNEL_EVENTS.items()
    } | {"n_paid": (marts.successful_transactions(transactions), "updated_at")}

    funnel_sessions = sessions.select(
        *ENTITY_KEY,
        day_of("created_at"),
        col("created_at").alias("reached_at"),
        "last_activity_at",
        "updated_at",
    )
    completed_steps = funnel_sessions.select(
        "project", "day", lit("n_sessions").alias("step")
    )
    for step, (actions, end_time_col) in steps.items():
        next_action = {"next_at": earliest(col("created_at"))}
        funnel_sessions = scratch.materialize(
            with_measures_as_of(
                funnel_sessions,
                actions,
                USER_KEY,
                next_action,
                probe_time="reached_at",
                ahead=True,
            )
            .filter(col("next_at") <= col(end_time_col))
            .drop("reached_at")
            .withColumnRenamed("next_at", "reached_at")
        )
        completed_steps = completed_steps.union(
            funnel_sessions.select("project", "day", lit(step))
        )
    return completed_steps.groupBy("project", "day").agg(
        *[count_if(col("step") == step).alias(step) for step in ["n_sessions", *steps]]
    )


def sessionize_events(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity longer than `gap`.

    Events in the same tumbling window of length `gap` always belong to the same visit. They are
    pre-aggregated so the window functions process at most one row per user and time bucket, even
    for the most active users.
    """
    event_struct = struct("created_at", "id", "page_id")
    time_bucket = window(
        "created_at", f"{gap // MICROSECOND} microseconds"
    ).start.alias("period")
    bucketed_events = events.groupBy(*reversed(USER_KEY), time_bucket).agg(
        F.min(event_struct).alias("entry"),
        F.max(event_struct).alias("exit"),
        count("*").alias("n_events"),
    )
    user_window = Window.partitionBy(*reversed(USER_KEY)).orderBy("period")
    idle_time = col("entry.created_at") - lag("exit.created_at").over(user_window)
    return (
        bucketed_events.withColumn(
            "begins_visit", when(idle_time <= interval_literal(gap), 0).otherwise(1)
        )
        .withColumn("visit_number", F.sum("begins_visit").over(user_window))
        .groupBy(*reversed(USER_KEY), "visit_number")
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.sum("n_events").alias("n_events"),
        )
        .select(
            *USER_KEY,
            "visit_number",
            col("entry.created_at").alias("started_at"),
            col("exit.created_at").alias("ended_at"),
            col("entry.page_id").alias("entry_page_id"),
            col("exit.page_id").alias("exit_page_id"),
            "n_events",
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute peak session concurrency for each project and hour in which a session started."""
    start_time = col("created_at")
    # The zero delta samples the start of the hour, which is the peak if concurrency then only falls.
    deltas = [
        struct(timestamp.alias("time"), lit(delta).alias("step"))
        for timestamp, delta in [
            (floor_time(start_time, HOUR), 0),
            (start_time, 1),
            (col("last_activity_at") + interval_literal(MICROSECOND), -1),
        ]
    ]
    net_deltas = materialize(
        sessions.filter(~ACTIVITY_SPAN.is_empty())
        .select("project", inline(array(*deltas)))
        .groupBy("project", "time")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("n_started"))
    )
    concurrency = with_running_measures(
        net_deltas, ["project"], "time", {"n_open": total(col("step"))}
    )
    return (
        concurrency.groupBy(
            "project", floor_time(col("time"), HOUR).alias("hour_start")
        )
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("n_open").alias("peak_sessions"),
            F.min(struct(-col("n_open"), "time")).time.alias("peak_at"),
        )
        .filter(col("n_started") > 0)
    )


def estimate_session_quantiles(
    sessions: DataFrame,
    session_revenue: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Compute approximate quantiles of session duration and session revenue for each project."""
    durations = sessions.filter(~ACTIVITY_SPAN.is_empty()).select(
        "project",
        lit("duration_seconds").alias("metric"),
        seconds_between(col("created_at"), col("last_activity_at")).alias("value"),
    )
    revenues = session_revenue.select(
        "project", lit("sum_in_usd"), col("sum_in_usd").cast("double")
    )
    probabilities = lit(list(quantiles))
    estimates = percentile_approx("value", probabilities, int(1 / QUANTILE_RANK_ERROR))
    return (
        durations.union(revenues)
        .groupBy("project", "metric")
        .agg(
            count("*").alias("n"),
            map_from_arrays(probabilities, estimates).alias("estimates"),
        )
        .select(
            "project", "metric", "n", explode("estimates").alias("quantile", "estimate")
        )
        .select("project", "metric", "quantile", "n", "estimate")
    )
