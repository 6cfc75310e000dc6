"""Merge incoming transactions, rates and pages into the warehouse with row-level validation."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.jobs.warehouse import PAGES, RATES, TRANSACTIONS, drop_superseded
from tallyhouse.plans.arrivals import check_arrivals, latest_valid_arrivals
from tallyhouse.sources.dataset import TABLES
from tallyhouse.sources.store import Store, Table, Transaction, retried
from tallyhouse.threads import run_concurrently

ARRIVAL_TABLES = {"transactions": TRANSACTIONS, "rates": RATES, "pages": PAGES}
REJECTED_ARRIVALS = {
    entity: Table(
        f"rejected_{entity}", {**table.columns, "reason": "string"}, ["change_id"]
    )
    for entity, table in ARRIVAL_TABLES.items()
}


@retried
def load_arrivals(warehouse: Store, arrivals: Mapping[str, DataFrame]) -> None:
    """Upsert rows with a `change_id` into the named `ARRIVAL_TABLES` in a single commit."""
    with warehouse.transaction() as transaction:
        apply_arrivals(transaction, arrivals)


def apply_arrivals(transaction: Transaction, arrivals: Mapping[str, DataFrame]) -> None:
    """Quarantine invalid rows and upsert the valid row with the highest `change_id` for each key.

    Stored rows retain their `change_id`, so loads are idempotent and order-independent.
    """
    tasks = [
        partial(_upsert_entity, transaction, entity, rows)
        for entity, rows in arrivals.items()
    ]
    run_concurrently(transaction.spark, *tasks)


def _upsert_entity(transaction: Transaction, entity: str, rows: DataFrame) -> None:
    table = ARRIVAL_TABLES[entity]
    columns = TABLES[table.name]
    invalid_df = check_arrivals(rows, columns).dropna(subset="reason").distinct()
    transaction.upsert(REJECTED_ARRIVALS[entity], invalid_df)
    latest_df = transaction.materialize(latest_valid_arrivals(rows, columns, table.key))
    existing_df = transaction.read(table)
    transaction.upsert(
        table, drop_superseded(latest_df, existing_df, ["change_id"], table.key)
    )
