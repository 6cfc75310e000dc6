"""Page reports: traffic and transitions between pages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.times import day_of, interval_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.random_walk import stationary_distribution
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.timeline import (
    earliest,
    latest,
    with_running_measures,
    running_sliced,
    total,
)
from tallyhouse.schemas import ENTITY_KEY, USER_KEY

MOVE_GAP = timedelta(minutes=30)


def with_page_name(df: DataFrame, pages: DataFrame, *, spread_by: str) -> DataFrame:
    """Add the `page_name` of each row's `page_id`, null for an unknown page."""
    page_names = pages.select(
        col("id").alias("page_id"), col("name").alias("page_name")
    )
    return lookup_join(df, page_names, ["page_id"], "left", spread_by=spread_by)


def with_page_known(
    df: DataFrame, pages: DataFrame, *, spread_by: str | Column
) -> DataFrame:
    """Add a `page_known` flag indicating whether each row's `page_id` exists in `pages`."""
    known_pages = pages.select(
        col("id").alias("page_id"), lit(True).alias("page_known")
    )
    joined = lookup_join(df, known_pages, ["page_id"], "left", spread_by=spread_by)
    return joined.fillna({"page_known": False})


def daily_page_traffic(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Count events, views and users per project, day and page, and rank pages by user count."""
    traffic = events.groupBy("project", day_of("created_at"), "page_id").agg(
        count("*").alias("n_events"),
        count_if(col("event_name") == "page_view").alias("n_views"),
        count_distinct("user_id").alias("n_users"),
    )
    rank_window = Window.partitionBy("project", "day").orderBy(
        desc("n_users"), "page_id"
    )
    return with_page_name(traffic, pages, spread_by="day").select(
        "project",
        "day",
        "page_id",
        "page_name",
        "n_events",
        "n_views",
        "n_users",
        row_number().over(rank_window).alias("place"),
    )


def page_transitions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Count page transitions within sessions, with their share of the source page's outgoing total.

    Two consecutive events of a user count as a transition in every session that contains both.
    A sweep line opens each session just after its first event and closes it just after its end,
    so the number of sessions open at an event is the weight of the transition into that event.
    """
    is_event = isnotnull("page_id")
    timeline = events.select(
        *ENTITY_KEY, "created_at", lit(0).alias("turn"), "page_id"
    ).unionByName(
        sessions.select(
            *ENTITY_KEY, "created_at", lit(-1).alias("turn"), "last_activity_at"
        ),
        True,
    )
    hot_keys = find_hot_keys(timeline, USER_KEY, ["created_at", "turn", "id"])
    add_running_measures = partial(
        running_sliced, keys=USER_KEY, time="created_at", hot_keys=hot_keys
    )
    first_event = {"first": earliest(when(is_event, struct("created_at", "id")))}

    def build_marker(time_column: str, tie_breaker: int, delta: int) -> Column:
        sort_key = (
            col(time_column).alias("created_at"),
            lit(tie_breaker).alias("turn"),
            col("first.id"),
        )
        return struct(*sort_key, lit(delta).alias("step"))

    markers = when(is_event, array(build_marker("created_at", 0, 0))).when(
        col("first.created_at") <= col("last_activity_at"),
        array(
            build_marker("first.created_at", 0, 1),
            build_marker("last_activity_at", 1, -1),
        ),
    )
    marker_rows = add_running_measures(
        timeline, measures=first_event, ties=["turn", "id"], ahead=True
    ).select(*USER_KEY, "page_id", inline(markers))
    measures = {
        "n_open": total(col("step")),
        "previous": latest(when(is_event, struct("created_at", "id", "page_id"))),
    }
    with_measures = add_running_measures(
        marker_rows,
        measures=measures,
        ties=["turn", "id", "step"],
        include_own_row=False,
    )
    outgoing_total = F.sum("n_moves").over(
        Window.partitionBy("project", "from_page_id")
    )
    return (
        with_measures.filter(
            (col("n_open") > 0) & (col("previous.page_id") != col("page_id"))
        )
        .groupBy(
            "project",
            col("previous.page_id").alias("from_page_id"),
            col("page_id").alias("to_page_id"),
        )
        .agg(F.sum("n_open").alias("n_moves"))
        .withColumn("share", col("n_moves") / outgoing_total)
    )


def page_arrivals(events: DataFrame, max_gap: timedelta = MOVE_GAP) -> DataFrame:
    """Count the arrivals at each page by project and source page.

    `from_page_id` is the page of the user's previous event. It is null if that event is more
    than `max_gap` earlier or on the same page, so every visited page has a row.
    """
    previous_event = {"previous": latest(struct("created_at", "id", "page_id"))}
    with_previous = with_running_measures(
        events,
        USER_KEY,
        "created_at",
        previous_event,
        ties=["id"],
        include_own_row=False,
    )
    is_transition = (col("previous.page_id") != col("page_id")) & (
        col("previous.created_at") >= col("created_at") - interval_literal(max_gap)
    )
    return with_previous.groupBy(
        "project",
        when(is_transition, col("previous.page_id")).alias("from_page_id"),
        col("page_id").alias("to_page_id"),
    ).agg(count("*").alias("n_arrivals"))


def page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank scores over each project's page transition graph."""
    edges = page_arrivals(events).toDF("graph", "source", "target", "weight")
    return stationary_distribution(edges, damping).toDF("project", "page_id", "score")
