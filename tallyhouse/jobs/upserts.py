"""Upsert staged lines with row-level validation, so invalid lines do not block valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tallyhouse.jobs.mart_tables import ANALYTICS_CHANGES
from tallyhouse.jobs.marts import refresh_stale_payment_marts
from tallyhouse.jobs.payment_marts import update_payment_marts
from tallyhouse.jobs.warehouse import (
    EVENTS,
    LINEAGE_COLUMNS,
    PAGES,
    SESSIONS,
    get_latest_changes,
    drop_superseded,
    overwrite_rows,
    quarantine,
)
from tallyhouse.operators.merge import classify_change
from tallyhouse.plans.changes import (
    ARRIVAL_ORDER,
    cast_sessions,
    check_lines,
    flag_unknown_pages,
    filter_entities,
    session_version_history,
    valid_changes,
)
from tallyhouse.schemas import ID_COLUMNS, ENTITY_KEY, SESSION_VALUES
from tallyhouse.sources.store import Snapshot, Store, Table, Transaction, retried

SESSION_HISTORY = Table(
    "session_version_history",
    {
        "project": "string",
        **ID_COLUMNS,
        "version": "bigint",
        **SESSION_VALUES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


@retried
def upsert_sessions(
    warehouse: Store, lines: DataFrame, version_col: str | None = None
) -> None:
    """Upsert staged session lines and quarantine the invalid ones. No rows are deleted.

    By default, the last line per key overwrites the existing row, even a newer one. With a
    `version_col` such as `updated_at`, the highest version is kept regardless of load order.
    """
    with warehouse.transaction() as transaction:
        _upsert_sessions(transaction, lines, version_col)


def upsert_events(warehouse: Store, lines: DataFrame) -> None:
    """Upsert staged event lines, quarantining any that are invalid or reference unknown pages."""
    with warehouse.transaction() as transaction:
        validated = check_lines(filter_entities(lines, "events"))
        changes = flag_unknown_pages(validated, transaction.read(PAGES))
        quarantine(transaction, changes)
        overwrite_rows(
            transaction, EVENTS, get_latest_changes(valid_changes(changes), EVENTS)
        )


@retried
def incremental_mart_refresh(warehouse: Store, lines: DataFrame) -> DataFrame:
    """Upsert staged session lines and incrementally update the payment marts in the same commit.

    Returns the rows of `session_analytics` that were inserted, updated or deleted. Missing or
    stale marts are refreshed before the lines are applied.
    """
    refresh_stale_payment_marts(warehouse)
    with warehouse.transaction() as transaction:
        _upsert_sessions(transaction, lines, None)
        update_payment_marts(transaction)
    return transaction.read(ANALYTICS_CHANGES)


def quarantine_invalid_lines(warehouse: Store, lines: DataFrame) -> None:
    """Quarantine staged lines that fail type validation, without loading the valid ones."""
    with warehouse.transaction() as transaction:
        quarantine(transaction, check_lines(lines))


def store_version_history(warehouse: Store, lines: DataFrame) -> DataFrame:
    """Store the versions of each session in the staged lines, which an upsert would overwrite."""
    return warehouse.replace(
        SESSION_HISTORY, session_version_history(cast_sessions(lines))
    )


def with_actions(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the table after one upsert, with an `action` column: inserted, updated or unchanged."""
    columns = [name for name in table.columns if name not in LINEAGE_COLUMNS]
    values = struct(*[name for name in columns if name not in ENTITY_KEY])
    existing = before.read(table).select(*ENTITY_KEY, values.alias("old"))
    upserted = after.last_upsert(table).select(*ENTITY_KEY, values.alias("written"))
    new_values = coalesce("written", "old")
    return existing.join(upserted.hint("shuffle_hash"), ENTITY_KEY, "full").select(
        *[
            name if name in ENTITY_KEY else new_values[name].alias(name)
            for name in columns
        ],
        classify_change(col("old"), new_values).alias("action"),
    )


def _upsert_sessions(
    transaction: Transaction, lines: DataFrame, version_col: str | None
) -> None:
    changes = check_lines(filter_entities(lines, "sessions"))
    quarantine(transaction, changes)
    if version_col is None:
        updates = get_latest_changes(valid_changes(changes), SESSIONS)
    else:
        order_cols = [version_col, *ARRIVAL_ORDER]
        latest_changes = transaction.materialize(
            get_latest_changes(valid_changes(changes), SESSIONS, order_cols)
        )
        updates = drop_superseded(
            latest_changes, transaction.read(SESSIONS), order_cols
        )
    overwrite_rows(transaction, SESSIONS, updates)
