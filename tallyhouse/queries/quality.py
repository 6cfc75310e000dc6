"""Data quality queries: casting and validation of staged data, and post-load audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.maintenance import check_warehouse
from tallyhouse.jobs.upserts import quarantine_invalid_lines
from tallyhouse.plans import changes, load_audits, messages
from tallyhouse.queries.defaults import (
    SOURCE_RETENTION_START,
    open_store,
    open_warehouse,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.extraction import Entities


def cast_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast staged sessions to the target schema and quarantine invalid records."""
    staged_changes = Dataset(spark, data_dir).staged_changes
    quarantine_invalid_lines(
        open_store(spark, output), changes.filter_entities(staged_changes, "sessions")
    )
    return changes.cast_sessions(staged_changes)


def cast_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast staged events to the target schema and quarantine invalid records."""
    staged_changes = Dataset(spark, data_dir).staged_changes
    quarantine_invalid_lines(
        open_store(spark, output), changes.filter_entities(staged_changes, "events")
    )
    return changes.cast_events(staged_changes)


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON event log into typed events, with a rejection reason for invalid messages."""
    dataset = Dataset(spark, data_dir)
    return messages.parse_event_messages(dataset.messages, dataset.pages)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each staged batch."""
    return changes.staged_duplicate_keys(Dataset(spark, data_dir).staged_changes)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged events that reference a page missing from the warehouse."""
    dataset = Dataset(spark, data_dir)
    return changes.staged_unknown_pages(dataset.staged_changes, dataset.pages)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in staged records."""
    return changes.staged_nulls(Dataset(spark, data_dir).staged_changes)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that are too long, cannot be cast or overflow a 32-bit id."""
    return changes.staged_domain_violations(Dataset(spark, data_dir).staged_changes)


def staged_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged batch, reporting its violations and whether it can be loaded."""
    dataset = Dataset(spark, data_dir)
    checked_records = changes.flag_unknown_pages(
        changes.check_lines(dataset.staged_changes), dataset.pages
    )
    return changes.validate_batches(checked_records)


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rejected batches for alerting, with blocked rows and incident end times."""
    return load_audits.load_incidents(staged_batch_verdicts(spark, data_dir))


def warehouse_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count violations of each constraint on the five warehouse tables."""
    return check_warehouse(open_warehouse(spark, data_dir, output).snapshot())


def source_warehouse_reconcile(
    spark: SparkSession, data_dir: str, kept_since: datetime = SOURCE_RETENTION_START
) -> DataFrame:
    """Find rows that are missing or stale in the warehouse, or deleted from the source."""
    dataset = Dataset(spark, data_dir)
    warehouse = Entities(dataset.sessions, dataset.events)
    return load_audits.source_warehouse_reconcile(
        dataset.project_sources, warehouse, kept_since
    )


def missed_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps between each project's extraction windows and the source events in those gaps."""
    dataset = Dataset(spark, data_dir)
    return load_audits.missed_load_windows(
        dataset.staged_changes, dataset.project_sources.events
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delays to show what a ten-minute lookback would miss."""
    dataset = Dataset(spark, data_dir)
    return messages.late_event_report(dataset.messages, dataset.pages)
