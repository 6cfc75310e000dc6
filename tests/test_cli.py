"""Tests for the command-line interface."""

import json
import shlex
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import cli, schemas
from tallyhouse.jobs.mart_tables import EVENT_COUNTS
from tests.builders import (
    at,
    create_embedded_database,
    make_df,
    session,
    source_event,
    transaction,
    write_tables,
)
from tests.compare import assert_rows


def test_options_are_parsed_to_parameter_types():
    def parse(command: str):
        return cli.build_parser().parse_args(command.split())

    load_args = parse(
        "load-window --sources s --store w --end 2025-04-01T22:00+02:00 --lookback 30"
    )
    assert (load_args.end, load_args.lookback) == (
        datetime(2025, 4, 1, 20),
        timedelta(minutes=30),
    )
    query_args = parse(
        "query weather_day_scan --data-dir d --days 2025-03-20 2025-03-21"
    )
    assert query_args.days == [date(2025, 3, 20), date(2025, 3, 21)]
    with pytest.raises(SystemExit):
        parse("catch-up --sources s --store w")


def test_query_writes_result(spark, small_data, tmp_path):
    command = f"query top_spenders --data-dir {small_data} --places 1 --result {tmp_path}/result"
    assert cli.main(command.split(), spark) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").select("place").distinct(), [(1,)]
    )


def test_load_completes_and_reports_rejected_project(store, tmp_path, capsys):
    tables = {
        "site_pages": [(1, "home", at("00:00"))],
        "source_sessions": [session(1, 1, "10:00", "10:05")],
        "source_events": [
            source_event(1, 1, "10:01"),
            source_event(1, 1, "10:01", "game", page=9),
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)

    def run_cli(command: str) -> int:
        return cli.main([*command.split(), "--store", store.root], store.spark)

    assert run_cli(f"load-table --table site_pages --source {data_dir}") == 0
    assert (
        run_cli(f"load-window --sources {data_dir} --end 2025-05-14T10:10")
        == cli.EXIT_PARTIALLY_REJECTED
    )
    assert "unknown_page" in capsys.readouterr().out
    assert_rows(store.read(EVENT_COUNTS), [("shop", 1, 1, 1)])
    earlier_range = "--first 2025-05-14T09:00 --last 2025-05-14T10:00"
    assert run_cli(f"catch-up --sources {data_dir} {earlier_range}") == 0


def test_prints_control_totals_for_every_project(store, tmp_path, capsys):
    rates = [(1, at("00:00"), "USD", "USD", Decimal(1), date(2025, 5, 14))]
    payments = [
        (n, at("10:00"), *transaction(1, 1, "10:00", 1, project=f"p{n}"))
        for n in range(120)
    ]
    payments.append((120, at("10:00"), *transaction(None, 1, "10:00", 1)))
    tables = {"arriving_rates": rates, "arriving_transactions": payments}
    options = [
        "--store",
        store.root,
        "--source",
        write_tables(tmp_path / "data", tables),
    ]
    for entity, exit_code in [
        ("rates", 0),
        ("transactions", cli.EXIT_PARTIALLY_REJECTED),
    ]:
        assert (
            cli.main(["load-arrivals", "--entity", entity, *options], store.spark)
            == exit_code
        )
    assert "null:user_id" in capsys.readouterr().out
    assert cli.main(["refresh-marts", *options[:2]], store.spark) == 0
    assert capsys.readouterr().out.count("transactions_in_usd") == 120


def test_loads_warehouse_from_databases_and_queries_it_with_sql(store, tmp_path):
    def create_source_config(source_id: str, **relations: tuple) -> str:
        dfs = {
            relation: make_df(store.spark, *table)
            for relation, table in relations.items()
        }
        path = tmp_path / f"{source_id}.json"
        path.write_text(
            json.dumps(
                [{"source_id": source_id, "url": create_embedded_database(**dfs)}]
            )
        )
        return str(path)

    shop_config = create_source_config(
        "shop",
        user_sessions=(schemas.SOURCE_SESSIONS, [session(1, 1, "10:00", "10:05")]),
        events=(schemas.SOURCE_EVENTS, []),
    )
    billing_config = create_source_config(
        "billing",
        payments=(schemas.TRANSACTIONS, [transaction(1, 1, "10:01", 10, "EUR")]),
        exchange_rates=(
            schemas.EXCHANGE_RATES,
            [("EUR", "USD", Decimal(2), date(2025, 5, 14))],
        ),
    )
    for command in [
        f"initial-load --sources {shop_config}",
        f"load-table --table user_transactions --source {billing_config} --relation payments",
        f"load-table --table exchange_rates --source {billing_config}",
        "refresh-marts",
        f"sql --statement 'SELECT sum_in_usd FROM session_analytics' --result {tmp_path}/r",
    ]:
        assert (
            cli.main([*shlex.split(command), "--store", store.root], store.spark) == 0
        )
    assert_rows(store.spark.read.parquet(f"{tmp_path}/r"), [(20,)])


@pytest.mark.parametrize(
    "command", ["sql --statement SELECT", "compact", "refresh-marts"]
)
def test_missing_store_exits_with_error(store, command):
    with pytest.raises(SystemExit, match="nothing has been stored"):
        cli.main([*command.split(), "--store", store.root], store.spark)
