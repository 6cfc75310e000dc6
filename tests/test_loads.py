"""Tests for the load jobs: validation, recovery after interruption and idempotency."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import arrivals, load, maintenance, marts, payment_marts, upserts
from tallyhouse.jobs.mart_tables import (
    EVENT_COUNTS,
    FIRST_PAYMENTS,
    MARTS,
    SESSION_ANALYTICS,
)
from tallyhouse.jobs.warehouse import (
    BASE_TABLES,
    BATCH_LOG,
    EVENTS,
    PAGES,
    QUARANTINE,
    SESSIONS,
    TRANSACTIONS,
    adopt_tables,
    import_tables,
)
from tallyhouse.sources.daily_csv import write_daily_csv
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.store import Store, Transaction
from tallyhouse.tables import STORED_TABLES
from tests.builders import (
    at,
    event,
    make_df,
    session,
    source_event,
    staged_line,
    stopping_at,
    transaction,
    write_tables,
)
from tests.compare import assert_rows, records_moved, collect_sorted_rows

TABLES = {
    "user_sessions": [
        session(1, 1, "09:00", "09:30"),
        session(2, 2, "09:00", "09:30", "23:00"),
    ],
    "user_events": [event(1, 1, "09:10")],
    "user_transactions": [transaction(1, 1, "10:01", 5)],
    "exchange_rates": [("USD", "USD", Decimal(1), date(2025, 5, 14))],
    "site_pages": [(1, "home", at("00:00"))],
    "source_sessions": [
        session(1, 1, "09:00", "10:05"),
        session(2, 2, "09:00", "09:30", "10:06"),
        session(3, 3, "10:00", "10:05", project="game"),
        session(4, 4, "10:10", "10:15", project="game"),
        session(5, 5, "10:20", "10:25", project="academy_a_one"),
        session(5, 5, "10:20", "10:26", project="academy_a_two"),
    ],
    "source_events": [
        source_event(1, 2, "10:04"),
        source_event(3, 3, "10:04", "game", page=404),
        source_event(1, 4, "10:25", name="x" * 51),
    ],
}


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(spark, write_tables(tmp_path / "data", TABLES))


@pytest.fixture
def warehouse(store, data):
    adopt_tables(store, data, BASE_TABLES)
    return store


def content(store: Store, *tables) -> list[list[tuple]]:
    return [
        collect_sorted_rows(store.read(table))
        for table in tables or [SESSIONS, EVENTS, QUARANTINE]
    ]


def make_staged_changes(store: Store, *rows: tuple):
    return make_df(store.spark, schemas.STAGED_CHANGES, rows)


def test_load_rejects_invalid_project_and_is_atomic_and_idempotent(warehouse, data):
    def run_load():
        return load.warehouse_load(data.project_sources, warehouse, at("10:10"))

    initial_rows = content(warehouse)
    with stopping_at(payment_marts, "write_payment_marts"):
        run_load()
    assert content(warehouse) == initial_rows
    assert not warehouse.snapshot().has(EVENT_COUNTS)

    assert_rows(
        run_load().select("project", "page_id", "reason"),
        [("game", "404", "unknown_page")],
    )
    assert_rows(
        marts.read_sessions_with_marts(warehouse.snapshot()),
        [
            ("shop", 1, 1, at("10:05"), 2, 5, at("10:01"), at("10:01")),
            ("shop", 2, 2, at("10:06"), None, None, None, None),
        ],
    )
    assert load.read_raw_lines(warehouse.snapshot()).count() == 5
    tables = [SESSIONS, EVENTS, QUARANTINE, BATCH_LOG, *MARTS]
    loaded_rows = content(warehouse, *tables)
    run_load()
    assert content(warehouse, *tables) == loaded_rows


def test_catch_up_resumes_after_last_committed_window(warehouse, data):
    def run_catch_up():
        load.warehouse_catch_up(
            data.project_sources, warehouse, at("10:00"), at("10:30"), 1
        )

    with stopping_at(Transaction, "_publish", call=2):
        run_catch_up()
    assert_rows(
        warehouse.read(BATCH_LOG).select("batch_end").distinct(), [(at("10:10"),)]
    )
    version_at_failure = warehouse.snapshot().version
    run_catch_up()
    run_catch_up()
    assert warehouse.snapshot().version == version_at_failure + 2
    assert_rows(
        warehouse.read(BATCH_LOG).select("project", "batch_end", "accepted"),
        [
            ("shop", at("10:10"), True),
            ("game", at("10:10"), False),
            ("game", at("10:20"), True),
            ("shop", at("10:30"), False),
            ("academy_a_", at("10:30"), False),
        ],
    )
    assert_rows(warehouse.read(SESSIONS).select("id"), [(1,), (2,), (4,)])
    assert_rows(warehouse.read(EVENTS).select("id"), [(1,), (2,)])


def test_catch_up_rejects_partial_window(warehouse, data):
    with pytest.raises(ValueError, match="whole windows"):
        load.warehouse_catch_up(
            data.project_sources, warehouse, at("10:00"), at("10:25")
        )


def test_initial_load_stores_or_quarantines_each_row_exactly_once(store, data):
    adopt_tables(store, data, [PAGES])
    for _ in range(2):
        load.warehouse_initial_load(data.project_sources, store)
        assert_rows(store.read(SESSIONS).select("id"), [(1,), (2,), (3,), (4,)])
        assert_rows(store.read(EVENTS).select("id"), [(2,)])
        assert_rows(
            store.read(QUARANTINE).select("source_id", "id", "reason"),
            [
                ("academy_a_one", "5", "repeated_key"),
                ("academy_a_two", "5", "repeated_key"),
                ("game", "3", "unknown_page"),
                ("shop", "4", "too_long:event_name"),
            ],
        )
    assert all(store.snapshot().has(table) for table in BASE_TABLES)


def test_rejected_batch_replays_in_full_after_missing_page_is_added(warehouse):
    staged_df = make_staged_changes(
        warehouse,
        staged_line(1, "10:10", "sessions", session(8, 8, "10:00", "10:05")),
        staged_line(2, "10:10", "events", event(8, 8, "10:01", page=2)),
        staged_line(3, "10:20", "events", event(9, 9, "10:11")),
    )
    load.load_staged_batches(warehouse, staged_df)
    assert (warehouse.read(SESSIONS).count(), warehouse.read(EVENTS).count()) == (2, 2)
    assert_rows(
        load.read_rejected_rows(warehouse.snapshot()).select("change_id"), [(2,)]
    )
    quarantined_df = warehouse.read(QUARANTINE).select("change_id", "reason")
    assert_rows(quarantined_df, [(1, "batch_rejected"), (2, "unknown_page")])

    new_page_df = make_df(warehouse.spark, schemas.PAGES, [(2, "new", at("10:00"))])
    maintenance.load_table(warehouse, PAGES, new_page_df)
    load.load_staged_batches(
        warehouse, warehouse.read(QUARANTINE).select(staged_df.columns)
    )
    assert (warehouse.read(SESSIONS).count(), warehouse.read(EVENTS).count()) == (3, 3)
    assert load.read_rejected_rows(warehouse.snapshot()).isEmpty()


def test_replace_raw_tables_overwrites_both_tables_for_batch_projects_only(store):
    batches = [
        [
            staged_line(1, "10:10", "sessions", session(1, 1, "10:00", "10:05")),
            staged_line(2, "10:10", "events", event(1, 1, "10:01")),
            staged_line(3, "10:10", "events", event(1, 1, "10:01", "game")),
        ],
        [staged_line(4, "10:20", "sessions", session(1, 1, "10:00", "10:15"), id=None)],
    ]
    for batch in batches:
        with store.transaction() as txn:
            load.replace_raw_tables(txn, make_staged_changes(store, *batch))
    assert_rows(load.read_raw_lines(store.snapshot()), [batches[0][2], batches[1][0]])


def test_quarantine_preserves_raw_values_and_lists_all_errors(store):
    # Synthetic row with deliberately corrupted values.
    overrides = {"user_id": " 007", "id": "1.0", "active": None}
    staged_row = staged_line(
        1, "10:10", "sessions", session(1, 1, "10:00", "10:05"), **overrides
    )
    upserts.quarantine_invalid_lines(store, make_staged_changes(store, staged_row))
    assert_rows(
        store.read(QUARANTINE).drop("source_id"),
        [(*staged_row, "uncastable:id,null:active")],
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_upsert_keeps_latest_version_regardless_of_arrival_order(warehouse, order):
    versions = [
        staged_line(
            1, "10:10", "sessions", session(1, 1, "09:00", "10:05", page="tied")
        ),
        staged_line(
            2, "10:20", "sessions", session(1, 1, "09:00", "10:05", page="winner")
        ),
        staged_line(
            3, "10:30", "sessions", session(1, 1, "09:00", "09:45", page="older")
        ),
    ]
    for index in order:
        upserts.upsert_sessions(
            warehouse, make_staged_changes(warehouse, versions[index]), "updated_at"
        )
    stored_df = warehouse.read(SESSIONS).select("id", "page_name", "change_id")
    assert_rows(stored_df, [(1, "winner", 2), (2, "home", None)])


def test_incremental_refresh_reports_row_changed_by_another_users_new_session(
    warehouse,
):
    earlier_payment_df = make_df(
        warehouse.spark, schemas.TRANSACTIONS, [transaction(6, 1, "08:00", 1)]
    )
    maintenance.load_table(warehouse, TRANSACTIONS, earlier_payment_df)
    paid_at = at("10:01")
    steps = [
        (session(1, 1, "09:00", "10:05"), [(1, "inserted", 5, paid_at, paid_at, None)]),
        (session(6, 1, "12:00", "12:05"), [(1, "updated", 5, None, None, 5)]),
        (session(1, 1, "09:00", "09:05"), [(1, "deleted", None, None, None, 5)]),
    ]
    for change_id, (row, expected) in enumerate(steps):
        staged_df = make_staged_changes(
            warehouse, staged_line(change_id, "13:00", "sessions", row)
        )
        changes_df = upserts.incremental_mart_refresh(warehouse, staged_df)
        assert_rows(changes_df.drop("project", "id"), expected)
    assert warehouse.read(SESSION_ANALYTICS).isEmpty()
    assert_rows(warehouse.read(FIRST_PAYMENTS), [(6, "shop", 1, at("08:00"))])


def test_load_table_rejects_all_rows_on_constraint_violation(warehouse):
    rows = [transaction(7, 7, "10:00", 1), transaction(7, 7, "10:00", 2, "ELEVEN_LONG")]
    rows += [
        ("shop", 8, 8, None, Decimal(1), "USD", None),
        transaction(9, 9, "10:00", 1),
    ]
    invalid_df = make_df(warehouse.spark, schemas.TRANSACTIONS, rows)
    with pytest.raises(maintenance.ConstraintError) as exc_info:
        maintenance.load_table(warehouse, TRANSACTIONS, invalid_df)
    for violation in [
        "primary_key",
        "not_null on created_at",
        "max_length on currency",
    ]:
        assert f"1 of {violation}" in str(exc_info.value)
    assert_rows(
        warehouse.read(TRANSACTIONS).drop("change_id"), TABLES["user_transactions"]
    )


def test_compaction_preserves_rows_and_keeps_marts_current(warehouse, data):
    load.warehouse_load(data.project_sources, warehouse, at("10:10"))
    initial_rows = content(warehouse)
    maintenance.compact_tables(warehouse, STORED_TABLES.values())
    compacted_snapshot = warehouse.snapshot()
    assert content(warehouse) == initial_rows
    assert not compacted_snapshot.is_fragmented(EVENTS)
    marts.refresh_stale_marts(warehouse)
    assert warehouse.snapshot().version == compacted_snapshot.version


def assert_matches_full_refresh(warehouse: Store) -> None:
    incremental_snapshot = warehouse.snapshot()
    marts.refresh_marts(warehouse)
    for mart in MARTS:
        assert_rows(
            incremental_snapshot.read(mart), collect_sorted_rows(warehouse.read(mart))
        )


def test_load_read_volume_does_not_grow_with_event_history(spark, tmp_path):
    def make_long_running_session(last_activity: str) -> tuple:
        timestamps = at(last_activity), at("00:00") - timedelta(20), at(last_activity)
        return "shop", 1, 1, True, "home", *timestamps

    def measure_records_read(n_old_events: int) -> int:
        timestamps = [at("12:00") - timedelta(1 + n % 20) for n in range(n_old_events)]
        tables = TABLES | {
            "user_sessions": [make_long_running_session("09:30")],
            "user_events": [
                (1, n, "shop", "click", 1, ts) for n, ts in enumerate(timestamps)
            ],
            "source_sessions": [make_long_running_session("10:05")],
            "source_events": [source_event(1, n_old_events, "10:04")],
        }
        data = Dataset(spark, write_tables(tmp_path / f"data{n_old_events}", tables))
        warehouse = Store(spark, str(tmp_path / f"warehouse{n_old_events}"))
        import_tables(warehouse, data, BASE_TABLES)
        marts.refresh_marts(warehouse)
        with records_moved(spark) as io_metrics:
            load.warehouse_load(data.project_sources, warehouse, at("10:10"))
        assert_rows(warehouse.read(EVENT_COUNTS), [("shop", 1, 1, n_old_events + 1)])
        assert_matches_full_refresh(warehouse)
        return io_metrics["read"]

    small_history_reads = measure_records_read(2_000)
    large_history_reads = measure_records_read(20_000)
    assert large_history_reads < min(1.1 * small_history_reads, 1_000)


def test_new_events_do_not_invalidate_payment_marts(warehouse):
    marts.refresh_marts(warehouse)
    staged_row = staged_line(1, "10:10", "events", event(1, 2, "09:20"))
    upserts.upsert_events(warehouse, make_staged_changes(warehouse, staged_row))
    assert marts.is_current(warehouse.snapshot(), SESSION_ANALYTICS)
    assert not marts.is_current(warehouse.snapshot(), EVENT_COUNTS)


def test_out_of_order_arrivals_update_marts_incrementally_with_latest_valid_version(
    warehouse,
):
    def load_and_refresh(*changes: tuple) -> None:
        arrival_rows = [(change_id, at("12:00"), *row) for change_id, row in changes]
        arrivals_df = make_df(
            warehouse.spark,
            schemas.ARRIVAL_COLUMNS | schemas.TRANSACTIONS,
            arrival_rows,
        )
        arrivals.load_arrivals(warehouse, {"transactions": arrivals_df})
        marts.refresh_stale_marts(warehouse)

    marts.refresh_marts(warehouse)
    load_and_refresh(
        (2, transaction(2, 1, "12:00", 7)),
        (3, transaction(2, 1, "12:00", 9, "ELEVEN_LONG")),
    )
    load_and_refresh((1, transaction(2, 1, "12:00", 1)))
    assert_rows(
        warehouse.read(SESSION_ANALYTICS), [("shop", 2, 2, 7, at("12:00"), at("12:00"))]
    )
    assert warehouse.snapshot().is_fragmented(SESSION_ANALYTICS)
    rejected_df = warehouse.read(arrivals.REJECTED_ARRIVALS["transactions"])
    assert_rows(rejected_df.select("change_id", "reason"), [(3, "too_long:currency")])


def test_daily_csv_load_batches_by_source_and_day_and_is_idempotent(
    warehouse, data, tmp_path
):
    write_daily_csv(data.project_sources, str(tmp_path / "csv"))
    for _ in range(2):
        rejected_df = load.load_daily_csv(str(tmp_path / "csv"), warehouse)
        assert_rows(
            rejected_df.select("source_id", "id", "reason"),
            [("game", "3", "unknown_page"), ("shop", "4", "too_long:event_name")],
        )
        sessions_df = warehouse.read(SESSIONS).select("id", "last_activity_at")
        assert_rows(sessions_df, [(1, at("09:30")), (2, at("09:30")), (5, at("10:26"))])
