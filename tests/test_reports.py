"""Boundary-condition tests comparing reports with hand-computed results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries.catalog import QUERIES
from tests.builders import (
    at,
    event,
    session,
    source_event,
    staged_line,
    transaction,
    write_tables,
)
from tests.compare import assert_rows

DAY = date(2025, 5, 14)
PAGES = [(1, "home", at("00:00")), (2, "cart", at("00:00"))]
RATES = [("USD", "USD", Decimal(1), DAY), ("EUR", "USD", Decimal(2), DAY)]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, **tables):
        tables = {"site_pages": PAGES, "exchange_rates": RATES, **tables}
        return QUERIES[query_name](spark, write_tables(tmp_path, tables))

    return run_report


def days_later(days: int, time_of_day: str = "10:00") -> str:
    return "+" * days + time_of_day


def reading(time: str, temp=None, speed=None, deg=None) -> tuple:
    return "here", str(at(time)), temp, None, None, None, None, speed, deg


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(report):
    def make_funnel_events(user: int, *times: str) -> list[tuple]:
        steps = zip(times, ["page_view", "add_to_cart", "checkout"])
        return [
            event(user, -n, time, name=name) for n, (time, name) in enumerate(steps)
        ]

    events = [
        *make_funnel_events(1, "10:00", "10:00", "10:00"),
        *make_funnel_events(2, "10:00", "10:10", "10:30"),
        *make_funnel_events(3, "10:00", "10:10", "10:30:00.000001"),
        *make_funnel_events(4, "10:10", "10:05", "10:20"),
        event(5, 1, "10:00", name="Page_View"),
    ]
    result = report(
        "session_funnel",
        user_sessions=[
            session(user, 1, "10:00", "10:30", "11:00") for user in range(1, 6)
        ],
        user_events=events,
        user_transactions=[
            transaction(1, 1, "11:00", 1),
            transaction(2, 1, "10:29", 1),
            transaction(2, 2, "10:40", 1, success=None),
            transaction(3, 1, "10:40", 1),
        ],
    )
    assert_rows(result, [("shop", DAY, 5, 4, 3, 2, 1)])


def test_page_transitions_break_ties_by_id_and_count_once_per_enclosing_session(report):
    page_views = [
        ("10:00", 1),
        ("10:00", 2),
        ("10:10", 2),
        ("10:20", 1),
        ("10:30", 3),
        ("10:31", 4),
    ]
    result = report(
        "page_transitions",
        user_sessions=[
            session(1, 1, "10:00", "10:30"),
            session(1, 2, "10:20", "10:30"),
            session(1, 3, "10:31", "10:00"),
        ],
        user_events=[
            event(1, n, time, page=page) for n, (time, page) in enumerate(page_views)
        ],
    )
    assert_rows(
        result,
        [("shop", 1, 2, 1, 1 / 3), ("shop", 1, 3, 2, 2 / 3), ("shop", 2, 1, 1, 1.0)],
    )


def test_peak_concurrency_uses_inclusive_bounds_and_carries_over_between_hours(report):
    intervals = [
        ("10:00", "10:20"),
        ("10:20", "11:10"),
        ("10:50", "11:00"),
        ("11:30", "11:30"),
    ]
    intervals.append(("12:30", "12:00"))
    sessions = [session(1, n, *interval) for n, interval in enumerate(intervals)]
    assert_rows(
        report("peak_concurrent_sessions", user_sessions=sessions),
        [
            ("shop", at("10:00"), 3, 2, at("10:20")),
            ("shop", at("11:00"), 1, 2, at("11:00")),
        ],
    )


def test_sessionization_allows_gap_of_exactly_thirty_minutes_across_midnight(report):
    times = ["23:45", "23:45", "+00:15", "+00:45:00.000001"]
    events = [event(1, n, time, page=n) for n, time in enumerate(times)]
    assert_rows(
        report("sessionize_events", user_events=events),
        [
            ("shop", 1, 1, at("23:45"), at("+00:15"), 0, 2, 3),
            ("shop", 1, 2, at(times[3]), at(times[3]), 3, 3, 1),
        ],
    )


def test_weekly_active_users_use_seven_day_rolling_window(report):
    visits = [(1, 0), (1, 0), (2, 6), (2, 7), (3, 7)]
    events = [event(user, n, days_later(days)) for n, (user, days) in enumerate(visits)]
    expected = [(0, 1, 1, 1), (6, 1, 1, 2), (7, 2, 1, 2)]
    assert_rows(
        report("rolling_active_users", user_events=events),
        [("shop", DAY + timedelta(days), *counts) for days, *counts in expected],
    )


def test_retention_weeks_start_on_monday_and_allow_gaps(report):
    sunday_night = days_later(4, "23:59:59.999999")
    monday = days_later(5, "00:00")
    starts = [
        (1, "10:00"),
        (1, "11:00"),
        (1, days_later(14)),
        (2, sunday_night),
        (3, monday),
    ]
    sessions = [
        session(user, n, start, start) for n, (user, start) in enumerate(starts)
    ]
    assert_rows(
        report("weekly_retention", user_sessions=sessions),
        [
            ("shop", date(2025, 5, 12), 0, 2, 2, 1.0),
            ("shop", date(2025, 5, 12), 2, 1, 2, 0.5),
            ("shop", date(2025, 5, 19), 0, 1, 1, 1.0),
        ],
    )


def test_revenue_includes_refunds_and_treats_null_success_as_neither_paid_nor_failed(
    report,
):
    transactions = [
        transaction(1, 1, "10:00", 10, "EUR"),
        transaction(1, 2, "10:00", -3, "EUR"),
        transaction(2, 1, "10:00", 5, "EUR", None),
        transaction(3, 1, "10:00", 5, "EUR", False),
        transaction(1, 3, "+00:00", 7),
    ]
    next_day = DAY + timedelta(1)
    assert_rows(
        report("daily_revenue", user_transactions=transactions),
        [
            ("currency", "shop", DAY, "EUR", 4, 2, 1, 0, 1, 14),
            ("day", "shop", DAY, None, 4, 2, 1, 0, 1, 14),
            ("currency", "shop", next_day, "USD", 1, 1, 0, 1, 1, 0),
            ("day", "shop", next_day, None, 1, 1, 0, 1, 1, 0),
            ("project", "shop", None, None, 5, 3, 1, 1, 1, 14),
            ("all", None, None, None, 5, 3, 1, 1, 1, 14),
        ],
    )


def test_payment_on_shared_session_boundary_is_double_counted(report):
    payments = [("10:00", 1), ("11:00", 10), ("12:00:00.000001", 100)]
    result = report(
        "revenue_reconciliation",
        user_sessions=[
            session(1, 1, "10:00", "10:05", "11:00"),
            session(1, 2, "11:00", "12:00"),
        ],
        user_transactions=[
            transaction(1, n, *payment) for n, payment in enumerate(payments)
        ]
        + [
            transaction(1, 8, "11:00", 1000, "XAU"),
            transaction(1, 9, "11:00", 1000, success=None),
        ],
    )
    assert_rows(result, [("shop", DAY, 111, 100, 10, 21)])


def test_payment_recovery_is_strictly_after_failure_and_within_one_day(report):
    failures = [transaction(user, 0, "10:00", 5, success=False) for user in (1, 2)]
    retries = [
        transaction(1, 1, "10:00", 5),
        transaction(1, 2, "11:00", 5, success=None),
        transaction(1, 3, "11:00", 6),
        transaction(1, 5, "+10:00", 5),
        transaction(1, 4, "+10:00", 5),
        transaction(2, 1, "11:00", 5, "usd"),
        transaction(2, 2, "+10:00:00.000001", 5),
    ]
    assert_rows(
        report("failed_payment_recovery", user_transactions=failures + retries),
        [
            ("shop", 1, 0, at("10:00"), 4, at("+10:00")),
            ("shop", 2, 0, at("10:00"), None, None),
        ],
    )


def test_last_touch_attribution_looks_back_thirty_minutes_and_breaks_ties_by_id(report):
    payments = [("09:59", 1), ("10:00", 10), ("10:30", 100), ("10:30:00.000001", 1000)]
    result = report(
        "last_touch_page_revenue",
        user_events=[event(1, 2, "10:00", page=2), event(1, 1, "10:00")],
        user_transactions=[
            transaction(1, n, *payment) for n, payment in enumerate(payments)
        ],
    )
    assert_rows(result, [("shop", 2, "cart", 2, 110), ("shop", None, None, 2, 1001)])


def test_duplicate_charges_use_inclusive_one_minute_window(report):
    times = ["10:00", "10:00", "10:01", "10:02:00.000001"]
    transactions = [transaction(1, n, time, 5) for n, time in enumerate(times)]
    transactions += [transaction(1, 7, "10:02", 5, success=None)]
    transactions += [transaction(1, n, "10:00", -5) for n in (8, 9)]
    result = report("duplicate_charges", user_transactions=transactions)
    assert_rows(result.select("id", "previous_id"), [(1, 0), (2, 1)])


def test_reconciliation_lists_mismatched_columns_and_skips_rows_past_retention(report):
    expired_event = (1, 4, "shop", "click", 1, at("10:00").replace(year=2024))
    result = report(
        "source_warehouse_reconcile",
        user_sessions=[
            session(1, 1, "10:00", "10:05"),
            session(1, 2, "10:00", "10:05"),
        ],
        source_sessions=[
            session(1, 1, "10:00", "10:05"),
            session(1, 2, "10:00", "10:05", "10:05:00.000001", page="Home"),
        ],
        user_events=[event(1, 3, "10:00"), expired_event],
        source_events=[source_event(1, 5, "10:00")],
    )
    assert_rows(
        result,
        [
            ("sessions", "shop", "shop", 1, 2, "different", "page_name,updated_at"),
            ("events", None, "shop", 1, 3, "extra", None),
            ("events", "shop", "shop", 1, 5, "missing", None),
        ],
    )


def test_missed_load_windows_count_events_not_covered_by_adjacent_batches(report):
    window_ends = ["10:00", "10:10", "10:40", "10:55"]
    lines = [
        staged_line(n, end, "events", event(1, n, "09:00"))
        for n, end in enumerate(window_ends)
    ]
    times = ["10:09:59.999999", "10:10", "10:29:59.999999", "10:30"]
    events = [source_event(1, n, time) for n, time in enumerate(times)]
    assert_rows(
        report("missed_load_windows", staged_changes=lines, source_events=events),
        [
            ("shop", at("10:10"), at("10:40"), 2, 2),
            ("shop", at("10:40"), at("10:55"), 1, 0),
        ],
    )


def test_late_event_report_counts_delays_over_ten_minutes_and_ignores_redeliveries(
    report,
):
    def make_message(
        offset: int, event_id: int, created_at: str, received_at: str
    ) -> tuple:
        field_names = [
            "user_id",
            "id",
            "project",
            "event_name",
            "page_id",
            "created_at",
        ]
        payload = json.dumps(
            dict(zip(field_names, event(1, event_id, created_at))), default=str
        )
        return offset, at(received_at), payload

    messages = [
        make_message(1, 1, "10:00", "10:10"),
        make_message(2, 2, "10:00", "10:10:00.5"),
        make_message(3, 1, "10:00", "10:50"),
        make_message(4, 3, "11:01", "11:00"),
    ]
    assert_rows(
        report("late_event_report", event_messages=messages),
        [("shop", at("10:00"), 2, 1, 600.5), ("shop", at("11:00"), 1, 0, -60.0)],
    )


def test_consecutive_rejected_batches_are_grouped_into_one_incident(report):
    batches = [
        ("10:00", 404),
        ("10:10", 404),
        ("10:10", 1),
        ("10:20", 1),
        ("10:30", 404),
    ]
    lines = [
        staged_line(n, end, "events", event(1, n, "09:00", page=page))
        for n, (end, page) in enumerate(batches)
    ]
    assert_rows(
        report("load_incidents", staged_changes=lines),
        [
            ("shop", at("10:00"), at("10:10"), at("10:20"), 2, 3, 0, 2, 0),
            ("shop", at("10:30"), at("10:30"), None, 1, 1, 0, 1, 0),
        ],
    )


def test_hourly_fill_interpolates_gaps_of_at_most_24_hours(report):
    history = [reading("00:00", -1.0), reading("00:00", -1.0), reading("00:59:59", 1.0)]
    history += [
        reading("+01:00", 25.0),
        reading("+09:00", float("nan")),
        reading("++03:00", 7.0),
    ]
    filled_rows = [
        ("here", at("00:00") + timedelta(hours=n), float(n), 0 < n < 25)
        for n in range(26)
    ]
    assert_rows(
        report("weather_hourly_fill", weather_history=history),
        [*filled_rows, ("here", at("++03:00"), 7.0, False)],
    )


def test_wind_rose_wraps_north_sector_and_excludes_calm_readings(report):
    winds = [(1.0, 349), (2.0, 360), (6.0, 11), (6.0, 11), (4.0, 12), (5.0, 348)]
    winds += [(0.0, 90), (3.0, 361), (float("inf"), 90)]
    history = [reading("10:00", speed=speed, deg=deg) for speed, deg in winds]
    expected = [(0, 3, 0.6, 3.0, 6.0), (1, 1, 0.2, 4.0, 4.0), (15, 1, 0.2, 5.0, 5.0)]
    assert_rows(
        report("wind_rose", weather_history=history),
        [("here", *row) for row in expected],
    )
