"""Maintain per-session event counts with a full refresh or an incremental update.

A daily summary of each user's events is stored alongside the counts. It lets an incremental update
scan only the required days of the events table: days that receive a changed event, days whose id
range could contain its previous version, and days split by the start or end of a recounted session.
All other days of a session, regardless of its length, are counted from their summaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from tallyhouse.functions.times import day_of
from tallyhouse.jobs.mart_tables import (
    EVENT_COUNTS,
    DAILY_EVENT_SUMMARIES,
    merge_mart_rows,
)
from tallyhouse.jobs.warehouse import EVENTS, SESSIONS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import distinct_days
from tallyhouse.operators.spans import measure_within, spans_overlapping_days
from tallyhouse.operators.timeline import latest, total
from tallyhouse.plans.marts import ACTIVITY_SPAN, session_activity
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.sources.store import Table, Transaction

INPUTS = (SESSIONS, EVENTS)
USER_DAY_KEY = [*USER_KEY, "day"]
EVENT_COUNT_COLUMN = "amount_of_events_in_session"


def write_event_counts(transaction: Transaction, mart: Table = EVENT_COUNTS) -> None:
    """Recompute `EVENT_COUNTS` or `SESSION_ACTIVITY` for all sessions."""
    snapshot = transaction.pin(*INPUTS)
    events_df = snapshot.read(EVENTS)
    transaction.replace(
        DAILY_EVENT_SUMMARIES[mart.name], _summarize_by_user_day(events_df)
    )
    transaction.replace(mart, session_activity(snapshot.read(SESSIONS), events_df))
    transaction.note_sources(mart, snapshot)


def update_event_counts(transaction: Transaction, mart: Table = EVENT_COUNTS) -> None:
    """Recount sessions that changed or that overlap a day on which their user's events changed."""
    snapshot = transaction.pin(*INPUTS)
    prev_snapshot = transaction.sources_of(mart)
    if not snapshot.knows_changes(prev_snapshot, *INPUTS):
        write_event_counts(transaction, mart)
        return
    if not snapshot.differs(prev_snapshot, *INPUTS):
        return
    materialize = transaction.materialize
    summary_table = DAILY_EVENT_SUMMARIES[mart.name]
    changed_sessions_df, changed_events_df = (
        snapshot.changes_since(prev_snapshot, table) for table in INPUTS
    )
    users_df = (
        changed_sessions_df.select(USER_KEY)
        .union(changed_events_df.select(USER_KEY))
        .distinct()
    )
    summaries_df = materialize(
        lookup_join(
            transaction.read(summary_table), users_df, USER_KEY, spread_by="day"
        )
    )

    changed_days_df = materialize(
        _get_affected_user_days(changed_events_df, summaries_df)
    )
    overlapping_df = spans_overlapping_days(
        snapshot.read(SESSIONS), changed_days_df, USER_KEY, ACTIVITY_SPAN
    )
    affected_sessions_df = materialize(
        overlapping_df.unionByName(changed_sessions_df)
        .select(*ENTITY_KEY, *ACTIVITY_SPAN)
        .distinct()
    )
    scan_days_df = materialize(
        changed_days_df.union(
            _get_session_boundary_days(affected_sessions_df, summaries_df)
        ).distinct()
    )
    scanned_df = snapshot.read(EVENTS, distinct_days(scan_days_df)).withColumn(
        "day", day_of("created_at")
    )
    events_df = lookup_join(scanned_df, scan_days_df, USER_DAY_KEY, spread_by="id")
    events_df = materialize(events_df.select(*ENTITY_KEY, "created_at"))

    updated_summaries_df = changed_days_df.join(
        _summarize_by_user_day(events_df), USER_DAY_KEY, "left"
    )
    merge_mart_rows(transaction, summary_table, updated_summaries_df, "n_events")
    reused_summaries_df = summaries_df.join(scan_days_df, USER_DAY_KEY, "left_anti")
    merge_mart_rows(
        transaction,
        mart,
        _count_session_events(affected_sessions_df, events_df, reused_summaries_df),
        "last_event_at",
    )
    transaction.note_sources(mart, snapshot)


def _summarize_by_user_day(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*USER_KEY, day_of("created_at")).agg(
        count("*").alias("n_events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _get_affected_user_days(
    changed_events_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    candidate_days_df = lookup_join(
        changed_events_df, summaries_df, USER_KEY, spread_by="id"
    )
    candidate_days_df = candidate_days_df.filter("id BETWEEN min_id AND max_id").select(
        USER_DAY_KEY
    )
    return candidate_days_df.union(
        changed_events_df.select(*USER_KEY, day_of("created_at"))
    ).distinct()


def _get_session_boundary_days(
    sessions_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Return the days on which a user has events on both sides of a session's start or end."""
    start, end = map(col, ACTIVITY_SPAN)
    first_at = col("first_at")
    last_at = col("last_at")
    boundaries_df = sessions_df.withColumn(
        "day", explode(array(start.cast("date"), end.cast("date")))
    )
    splits_day = ((first_at < start) & (start <= last_at)) | (
        (first_at <= end) & (end < last_at)
    )
    return (
        lookup_join(boundaries_df, summaries_df, USER_DAY_KEY, spread_by="id")
        .filter(splits_day)
        .select(USER_DAY_KEY)
    )


def _count_session_events(
    sessions_df: DataFrame, events_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Count events per session from event rows and summaries of days no session boundary splits."""
    weighted_events_df = events_df.withColumn("n_events", lit(1)).union(
        summaries_df.select(*USER_KEY, "max_id", "last_at", "n_events")
    )
    measures = {
        EVENT_COUNT_COLUMN: total(col("n_events")),
        "last_event_at": latest(col("created_at")),
    }
    return measure_within(
        sessions_df, weighted_events_df, USER_KEY, ACTIVITY_SPAN, measures
    )
