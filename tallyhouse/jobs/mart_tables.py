"""Table definitions for the data marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import USD_TOTAL, USD_VALUE
from tallyhouse.schemas import ENTITY_KEY, USER_KEY
from tallyhouse.sources.store import DELETED_COLUMN, Table, Transaction

COLUMN_TYPES = {
    "project": "string",
    "user_id": "bigint",
    "id": "bigint",
    "created_at": "timestamp_ntz",
    "success": "boolean",
    "currency": "string",
    "amount_in_usd": USD_VALUE,
    "amount_of_events_in_session": "bigint",
    "last_event_at": "timestamp_ntz",
    "sum_in_usd": USD_TOTAL,
    "old_sum_in_usd": USD_TOTAL,
    "first_successful_transaction": "timestamp_ntz",
    "first_successful_transaction_in_usd": "timestamp_ntz",
    "action": "string",
}
ANALYTICS_VALUES = [
    "sum_in_usd",
    "first_successful_transaction",
    "first_successful_transaction_in_usd",
]


def _define_mart(name: str, *columns: str) -> Table:
    return Table(name, {column: COLUMN_TYPES[column] for column in columns}, ENTITY_KEY)


EVENT_COUNTS = _define_mart(
    "user_sessions_with_events_count", *ENTITY_KEY, "amount_of_events_in_session"
)
USD_TRANSACTIONS = _define_mart(
    "transactions_in_usd",
    "amount_in_usd",
    "success",
    "currency",
    "created_at",
    "user_id",
    "id",
    "project",
)
FIRST_PAYMENTS = _define_mart(
    "first_successful_transaction", "user_id", "project", "id", "created_at"
)
FIRST_USD_PAYMENTS = _define_mart(
    "first_successful_transaction_in_usd", *FIRST_PAYMENTS.columns
)
SESSION_SUMS = _define_mart(
    "sum_of_transactions_in_session", "user_id", "id", "project", "sum_in_usd"
)
SESSION_ANALYTICS = _define_mart(
    "session_analytics", "project", "id", "user_id", *ANALYTICS_VALUES
)
PAYMENT_MARTS = [
    USD_TRANSACTIONS,
    FIRST_PAYMENTS,
    FIRST_USD_PAYMENTS,
    SESSION_SUMS,
    SESSION_ANALYTICS,
]
MARTS = [EVENT_COUNTS, *PAYMENT_MARTS]

SESSION_ACTIVITY = _define_mart(
    "session_activity", *EVENT_COUNTS.columns, "last_event_at"
)
USER_DAY_COLUMNS = {
    "project": "string",
    "user_id": "bigint",
    "day": "date",
    **dict.fromkeys(["n_events", "min_id", "max_id"], "bigint"),
    **dict.fromkeys(["first_at", "last_at"], "timestamp_ntz"),
}
# For each event count mart, a per-user daily summary of the events included in its counts.
DAILY_EVENT_SUMMARIES = {
    mart.name: Table(f"{mart.name}_by_day", USER_DAY_COLUMNS, [*USER_KEY, "day"])
    for mart in (EVENT_COUNTS, SESSION_ACTIVITY)
}
# Change feed from the latest incremental update of `SESSION_ANALYTICS`, for downstream consumers.
ANALYTICS_CHANGES = _define_mart(
    "session_analytics_changes",
    *ENTITY_KEY,
    "action",
    *ANALYTICS_VALUES,
    "old_sum_in_usd",
)
USER_SKETCHES = Table(
    "daily_user_sketches",
    {"project": "string", "day": "date", "n_events": "bigint", "users": "binary"},
)


def merge_mart_rows(
    transaction: Transaction, mart: Table, df: DataFrame, value_col: str
) -> None:
    """Upsert recomputed rows into a mart, deleting those where `value_col` is null."""
    transaction.upsert(mart, df.withColumn(DELETED_COLUMN, col(value_col).isNull()))
