"""Store maintenance: single-table loads, constraint checks and file compaction."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.jobs.warehouse import BASE_TABLES, EVENTS, PAGES, overwrite_rows
from tallyhouse.plans.load_audits import constraint_violations
from tallyhouse.sources.dataset import TABLES
from tallyhouse.sources.store import Snapshot, Store, Table, retried

TIME_COLUMNS = ["day", "created_at", "window_start", "polled_at"]


class ConstraintError(ValueError):
    """Raised when rows are rejected for violating table constraints."""


def load_table(warehouse: Store, table: Table, df: DataFrame) -> None:
    """Upsert typed rows into a base table, aborting if any row violates a constraint.

    Use this to migrate tables from another warehouse. The next load incrementally updates the
    marts that depend on the table.
    """
    with warehouse.transaction() as transaction:
        overwrite_rows(transaction, table, df)
        checks_df = _find_constraint_violations(
            transaction, table, transaction.last_upsert(table)
        )
        violations = checks_df.filter(col("n_breaches") > 0).collect()
        if violations:
            details = "; ".join(
                f"{count} of {rule} on {column}" for rule, column, count in violations
            )
            raise ConstraintError(f"rows for {table.name} have breaches: {details}")


def check_warehouse(snapshot: Snapshot) -> DataFrame:
    """Return the violation count for each constraint on the five base tables."""
    reports = [
        _find_constraint_violations(snapshot, table, snapshot.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in BASE_TABLES
    ]
    return reduce(DataFrame.unionByName, reports)


@retried
def compact_tables(store: Store, tables: Sequence[Table]) -> None:
    """Compact tables that are fragmented by upserts or appends, without changing their data.

    Fragmentation slows down reads, so run this roughly daily. Concurrent writes are safe.
    Rows are clustered by time, which enables data skipping for jobs that read only some days.
    """
    with store.transaction() as transaction:
        for table in filter(transaction.is_fragmented, tables):
            df = transaction.read(table)
            if not table.time:
                time_cols = [name for name in TIME_COLUMNS if name in table.columns]
                sort_cols = list(
                    dict.fromkeys([*time_cols, *(table.key or table.columns)])
                )
                df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            transaction.rewrite(table, df)


def _find_constraint_violations(
    snapshot: Snapshot, table: Table, df: DataFrame
) -> DataFrame:
    pages_df = snapshot.read(PAGES) if table is EVENTS else None
    return constraint_violations(df.select(*TABLES[table.name]), table.key, pages_df)
