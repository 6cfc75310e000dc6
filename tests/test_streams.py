"""Streaming results match batch results for any arrival order, batching, failure or restart."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from tallyhouse.jobs import marts
from tallyhouse.jobs.mart_tables import EVENT_COUNTS, MARTS, SESSION_ANALYTICS
from tallyhouse.jobs.warehouse import BASE_TABLES, adopt_tables
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.definitions import get_query_sql
from tallyhouse.sources.dataset import STEP_BYTES_SETTING, Dataset
from tallyhouse.sources.store import Store
from tallyhouse.streaming import metrics, warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    add_file,
    at,
    event,
    session,
    settings,
    staged_line,
    stopping_at,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows

STREAMED_TABLES = {
    "stream_warehouse_load": ["staged_changes"],
    "stream_event_upsert": ["event_messages"],
    "stream_payment_marts": ["arriving_transactions", "arriving_rates"],
    "stream_session_event_counts": ["user_sessions", "user_events"],
    "stream_event_window_counts": ["event_messages"],
    "stream_daily_revenue": ["user_transactions"],
    "stream_first_payment": ["user_transactions"],
    "stream_weather_ingest": ["weather_responses"],
    "stream_latest_weather": ["weather_responses"],
}


class ArrivalSimulator:
    """Simulate out-of-order arrival by writing shuffled source rows one part at a time."""

    def __init__(self, spark, base_dir: Path, name: str, n_parts: int):
        self.spark = spark
        self.name = name
        self.output = str(base_dir / "output")
        tables = generate_edge_case_tables(seed=2)
        self.parts = [{} for _ in range(n_parts)]
        for table in STREAMED_TABLES[name]:
            rows = tables.pop(table)
            Random(3).shuffle(rows)
            for index, part in enumerate(self.parts):
                part[table] = rows[index::n_parts]
        self.data_dir = write_tables(base_dir / "data", tables)

    def deliver(self) -> None:
        for table, rows in self.parts.pop().items():
            add_file(self.data_dir, table, rows)

    def drain(self):
        return QUERIES[self.name](self.spark, self.data_dir, self.output)

    def assert_ends_with_the_batch_result(self) -> None:
        assert_matches_sql(self.drain(), get_query_sql(self.name), self.data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_marts_match_full_refresh(spark, tmp_path):
    simulator = ArrivalSimulator(spark, tmp_path, "stream_warehouse_load", n_parts=2)
    for _ in range(2):
        simulator.deliver()
        simulator.drain()
    store = Store(spark, simulator.output)
    incremental_snapshot = store.snapshot()
    assert incremental_snapshot.is_fragmented(EVENT_COUNTS)
    assert incremental_snapshot.is_fragmented(SESSION_ANALYTICS)
    marts.refresh_marts(store)
    for mart in MARTS:
        assert_rows(
            incremental_snapshot.read(mart), collect_sorted_rows(store.read(mart))
        )


def test_event_date_correction_moves_event_to_new_session(spark, tmp_path, store):
    tables = {
        "user_sessions": [
            session(1, 1, "10:00", "11:00"),
            session(1, 2, "+10:00", "+11:00"),
        ],
        "user_events": [event(1, 1, "10:30")],
        "site_pages": [(1, "home", at("00:00"))],
        "staged_changes": [staged_line(1, "+12:00", "events", event(1, 1, "+10:30"))],
    }
    dataset = Dataset(spark, write_tables(tmp_path / "data", tables))
    adopt_tables(store, dataset, BASE_TABLES)
    marts.refresh_marts(store)
    warehouse.stream_warehouse_load(
        dataset.stream("staged_changes"), store, None
    ).awaitTermination()
    assert_rows(store.read(EVENT_COUNTS), [("shop", 1, 2, 1)])


def test_invalid_messages_are_quarantined_once_with_reason(spark, awkward_data, store):
    QUERIES["stream_event_upsert"](spark, awkward_data, store.root)
    decoded_sql = get_query_sql("decoded_messages")
    assert_matches_sql(
        store.read(warehouse.REJECTED_MESSAGES).select("message_offset", "reason"),
        f"SELECT message_offset, reason FROM ({decoded_sql}) WHERE reason NOTNULL",
        awkward_data,
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, store):
    simulator = ArrivalSimulator(spark, tmp_path, "stream_first_payment", n_parts=2)
    transactions_df = Dataset(spark, simulator.data_dir).stream("user_transactions")
    query = metrics.stream_first_payment(
        transactions_df, store, timedelta(milliseconds=200)
    )
    try:
        while simulator.parts:
            simulator.deliver()
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = store.read(metrics.USER_FIRST_PAYMENTS)
    assert_matches_sql(
        stored_df, get_query_sql("stream_first_payment"), simulator.data_dir
    )


def test_backlog_runs_in_micro_batches_and_resumes_after_failure(spark, tmp_path):
    simulator = ArrivalSimulator(spark, tmp_path, "stream_event_upsert", n_parts=3)
    while simulator.parts:
        simulator.deliver()

    def get_last_batch_id() -> int:
        (batch_id,) = Store(spark, simulator.output).snapshot().progress.values()
        return batch_id

    with settings(spark, {STEP_BYTES_SETTING: "1"}):
        with stopping_at(warehouse, "decode_messages", call=3):
            simulator.drain()
        assert get_last_batch_id() == 1
        simulator.assert_ends_with_the_batch_result()
    assert get_last_batch_id() == 3


def test_duplicate_session_in_micro_batch_is_counted_once(spark, tmp_path):
    tables = {
        "user_sessions": [
            session(1, 1, "10:00", "10:30"),
            session(1, 1, "10:00", "10:10"),
        ],
        "user_events": [event(1, 1, "10:05"), event(1, 2, "10:20")],
    }
    counts_df = QUERIES["stream_session_event_counts"](
        spark, write_tables(tmp_path, tables)
    )
    assert_rows(counts_df, [("shop", 1, 1, 2, at("10:20"))])
