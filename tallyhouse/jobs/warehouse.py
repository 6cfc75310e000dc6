"""Warehouse table definitions and the write helpers shared by all loaders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse import schemas
from tallyhouse.operators.merge import latest_per_key
from tallyhouse.plans.changes import ARRIVAL_ORDER, BATCH_COLUMNS, rejected_changes
from tallyhouse.schemas import ENTITY_KEY, Columns
from tallyhouse.sources.dataset import TABLES, Dataset
from tallyhouse.sources.store import Store, Table, Transaction, retried

# Identify the feed record, staged line or message that last wrote a row. Null if not applicable.
FEED_LINEAGE_COLUMNS = {"change_id": "bigint"}
STAGED_LINEAGE_COLUMNS = {"batch_end": "timestamp_ntz", **FEED_LINEAGE_COLUMNS}
LINEAGE_COLUMNS = {**STAGED_LINEAGE_COLUMNS, "message_offset": "bigint"}

SESSIONS = Table(
    "user_sessions",
    {**schemas.SESSIONS, **STAGED_LINEAGE_COLUMNS},
    ENTITY_KEY,
    time="created_at",
)
EVENTS = Table(
    "user_events", {**schemas.EVENTS, **LINEAGE_COLUMNS}, ENTITY_KEY, time="created_at"
)
TRANSACTIONS = Table(
    "user_transactions",
    schemas.TRANSACTIONS | FEED_LINEAGE_COLUMNS,
    ENTITY_KEY,
    time="created_at",
)
RATES = Table(
    "exchange_rates", schemas.EXCHANGE_RATES | FEED_LINEAGE_COLUMNS, schemas.RATE_KEY
)
PAGES = Table("site_pages", schemas.PAGES | FEED_LINEAGE_COLUMNS, ["id"])
BASE_TABLES = (SESSIONS, EVENTS, TRANSACTIONS, RATES, PAGES)
ENTITY_TABLES = {"sessions": SESSIONS, "events": EVENTS}

RAW_TABLES = {
    entity: Table(f"raw_{entity}", schemas.STAGED_CHANGES) for entity in ENTITY_TABLES
}
QUARANTINE = Table(
    "quarantine",
    {**schemas.STAGED_CHANGES, "source_id": "string", "reason": "string"},
    ["entity", *BATCH_COLUMNS, "change_id", "source_id", *schemas.ID_COLUMNS],
)
BATCH_LOG = Table(
    "batch_log",
    {
        "project": "string",
        "batch_end": "timestamp_ntz",
        "n_sessions": "bigint",
        "n_events": "bigint",
        "n_invalid": "bigint",
        "n_unknown_page": "bigint",
        "n_repeated_keys": "bigint",
        "accepted": "boolean",
    },
    BATCH_COLUMNS,
)


@retried
def adopt_tables(warehouse: Store, dataset: Dataset, tables: Sequence[Table]) -> None:
    """Initialize warehouse tables from the dataset's tables of the same name, without copying data.

    Tables that already exist in the warehouse are skipped.
    """
    with warehouse.transaction() as transaction:
        for table in tables:
            if not transaction.has(table):
                transaction.adopt(
                    table, dataset.path(table.name), list(TABLES[table.name])
                )


@retried
def import_tables(warehouse: Store, dataset: Dataset, tables: Sequence[Table]) -> None:
    """Like `adopt_tables`, but copy the rows into a layout optimized for subsequent loads."""
    with warehouse.transaction() as transaction:
        for table in tables:
            if not transaction.has(table):
                transaction.replace(
                    table,
                    _add_missing_columns(dataset.read(table.name), LINEAGE_COLUMNS),
                )


def overwrite_rows(transaction: Transaction, table: Table, df: DataFrame) -> None:
    """Upsert rows with unique keys into a base table, always overwriting matching rows."""
    transaction.upsert(table, _add_missing_columns(df, LINEAGE_COLUMNS))


def get_latest_changes(
    changes: DataFrame, table: Table, order_cols: Sequence[str] = tuple(ARRIVAL_ORDER)
) -> DataFrame:
    """Return the latest change per key by `order_cols`, projected to the table's columns."""
    candidates = _add_missing_columns(changes, LINEAGE_COLUMNS).select(
        *dict.fromkeys([*table.columns, *order_cols])
    )
    return latest_per_key(candidates, ENTITY_KEY, order_cols).select(*table.columns)


def drop_superseded(
    incoming: DataFrame,
    existing: DataFrame,
    order_cols: Sequence[str],
    key_cols: Sequence[str] = tuple(ENTITY_KEY),
) -> DataFrame:
    """Drop incoming rows that are older, by `order_cols`, than the existing row with the same key.

    Only existing rows at least as recent as the oldest incoming row can supersede one. That filter
    is pushed down to the Parquet statistics, so old files are skipped and never shuffled.
    """
    min_version = incoming.agg(F.min(order_cols[0])).scalar()
    recent = existing.filter(col(order_cols[0]) >= min_version).select(
        *key_cols, struct(*order_cols).alias("_rival")
    )
    return (
        incoming.join(recent, list(key_cols), "left")
        .filter(col("_rival").isNull() | (col("_rival") <= struct(*order_cols)))
        .select(incoming.columns)
    )


def quarantine(transaction: Transaction, changes: DataFrame) -> None:
    """Idempotently quarantine changes that failed validation, with their raw text and reason."""
    rejected = _add_missing_columns(
        rejected_changes(changes), {**STAGED_LINEAGE_COLUMNS, "source_id": "string"}
    )
    transaction.upsert(QUARANTINE, rejected)


def _add_missing_columns(df: DataFrame, columns: Columns) -> DataFrame:
    missing = {name: dtype for name, dtype in columns.items() if name not in df.columns}
    return df.select(
        "*", *[lit(None).cast(dtype).alias(name) for name, dtype in missing.items()]
    )
