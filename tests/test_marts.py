"""Tests for mart business logic, using a few sessions with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.plans import currency, marts
from tests.builders import at, event, make_df, session, transaction
from tests.compare import assert_rows

TODAY = date(2025, 5, 14)
TOMORROW = date(2025, 5, 15)


@pytest.fixture
def sessions(spark):
    rows = [
        session(1, 1, "10:00", "10:20", "10:30"),
        session(1, 2, "10:25", "11:00", "11:10"),
        session(2, 1, "12:00", "12:10", "12:20"),
        session(3, 3, "13:00", "13:05", "13:10"),
        session(1, 1, "10:00", "10:20", "10:30", "game"),
        session(4, 4, "23:50", "+00:05", "+00:10", "game"),
        session(5, 5, "14:00", "14:05", "14:10", "game"),
    ]
    return make_df(spark, schemas.SESSIONS, rows)


@pytest.fixture
def transactions(spark):
    rows = [
        transaction(1, 1, "09:00", 5),
        transaction(1, 2, "10:00", 100, "EUR"),
        transaction(1, 3, "10:30", 20),
        transaction(1, 4, "10:40", 999, success=False),
        transaction(2, 5, "12:15", 7),
        transaction(3, 6, "13:01", 8, success=None),
        transaction(1, 7, "10:05", 10, "EUR", project="game"),
        transaction(4, 8, "23:55", 10, "EUR", project="game"),
        transaction(4, 9, "+00:01", 10, "EUR", project="game"),
        transaction(4, 10, "+00:02", 50, project="game"),
        transaction(5, 11, "14:01", 30, "PLN", project="game"),
    ]
    return make_df(spark, schemas.TRANSACTIONS, rows)


@pytest.fixture
def rates(spark):
    rows = [
        ("USD", "USD", Decimal("1"), TODAY),
        ("EUR", "USD", Decimal("1.10"), TODAY),
        ("EUR", "USD", Decimal("1.20"), TOMORROW),
        ("EUR", "PLN", Decimal("4.25"), TODAY),
    ]
    return make_df(spark, schemas.EXCHANGE_RATES, rows)


def test_counts_events_through_last_activity_with_microsecond_precision(
    spark, sessions
):
    times = ["10:00", "10:20", "10:20:00.000001", "10:26"]
    rows = [event(1, n, time) for n, time in enumerate(times)]
    rows += [
        event(2, 1, "12:05"),
        event(1, 1, "10:10", "game"),
        event(9, 1, "10:10", "game"),
    ]
    assert_rows(
        marts.user_sessions_with_events_count(
            sessions, make_df(spark, schemas.EVENTS, rows)
        ),
        [("shop", 1, 1, 2), ("shop", 1, 2, 1), ("shop", 2, 1, 1), ("game", 1, 1, 1)],
    )


def test_conversion_keeps_failed_transactions_and_requires_rate_even_for_usd(
    transactions, rates
):
    converted_df = marts.transactions_in_usd(transactions, rates).select(
        "id", "amount_in_usd"
    )
    assert_rows(converted_df, enumerate([5, 110, 20, 999, 7, 8, 11, 11, 12], start=1))


def test_shared_session_id_attributes_first_payment_to_earliest_payer(
    sessions, transactions, rates
):
    assert_rows(
        marts.session_analytics(sessions, transactions, rates),
        [
            ("shop", 1, 1, 130, at("09:00"), at("09:00")),
            ("shop", 2, 1, 20, at("09:00"), at("09:00")),
            ("shop", 1, 2, 7, None, None),
            ("game", 1, 1, 11, at("10:05"), None),
            ("game", 4, 4, 23, at("23:55"), at("+00:02")),
        ],
    )


def test_session_scope_selects_first_payments_within_session(
    sessions, transactions, rates
):
    assert_rows(
        marts.session_analytics(sessions, transactions, rates, scope="session"),
        [
            ("shop", 1, 1, 130, at("10:00"), at("10:30")),
            ("shop", 2, 1, 20, at("10:30"), at("10:30")),
            ("shop", 1, 2, 7, at("12:15"), at("12:15")),
            ("game", 1, 1, 11, at("10:05"), None),
            ("game", 4, 4, 23, at("23:55"), at("+00:02")),
        ],
    )


def test_first_payment_and_first_usd_payment_can_belong_to_different_users(
    spark, rates
):
    session_rows = [session(user_id, 1, "10:00", "11:00") for user_id in (1, 2, 3)]
    payments = [transaction(user_id, 1, "10:10", 10, "EUR") for user_id in (2, 3)]
    payments.append(transaction(1, 1, "10:20", 1))
    result_df = marts.session_analytics(
        make_df(spark, schemas.SESSIONS, session_rows),
        make_df(spark, schemas.TRANSACTIONS, payments),
        rates,
    )
    assert_rows(
        result_df.drop("project", "id"),
        [(1, 1, None, at("10:20")), (2, 11, at("10:10"), None), (3, 11, None, None)],
    )


def test_chained_conversion_uses_shortest_path_and_breaks_ties_by_currency_code(spark):
    pairs = "A>B B>C C>D D>E E>USD C>A X>EU X>EU+ EU>USD EU+>USD USD>LOST".split()
    rates = [(*pair.split(">"), Decimal(2), TODAY) for pair in pairs]
    currency_codes = ["A", "X", "USD", "LOST"]
    payments = [
        transaction(1, n, "10:00", 1, code) for n, code in enumerate(currency_codes)
    ]
    result_df = currency.chained_rate_conversion(
        make_df(spark, schemas.TRANSACTIONS, payments),
        make_df(spark, schemas.EXCHANGE_RATES, rates),
    )
    assert_rows(
        result_df.select("n_hops", "route", "amount_in_usd"),
        [
            (5, "A>B>C>D>E>USD", 32.0),
            (2, "X>EU>USD", 4.0),
            (0, "USD", 1.0),
            (None, None, None),
        ],
    )
