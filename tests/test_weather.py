"""Test weather API polling and time series storage. No test opens a network connection.

The service URL, API key and responses are fake.
"""

import io
import json
from datetime import date, datetime
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl
from zoneinfo import ZoneInfo, available_timezones

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import weather
from tallyhouse.jobs.maintenance import compact_tables
from tallyhouse.plans import observations
from tallyhouse.queries.streams import stream_weather_ingest
from tallyhouse.queries.weather import (
    weather_compact_series,
    weather_day_scan,
    weather_fetch_live,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.store import Transaction
from tallyhouse.sources.weather_service import (
    Answer,
    HttpTransport,
    RetryPolicy,
    poll_with_retries,
    replay_polls,
    fetch_weather,
)
from tests.builders import at, make_df, stopping_at
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows

URL = "https://weather.invalid/current"
KEY = "made-up-key"
COORDINATES = {"lat": 0.0001, "lon": -27.5}
RESPONSE_BODY = json.dumps(
    {
        "weather": [{"main": "Clouds", "description": "thin cloud"}],
        "main": dict(
            temp=11.5, feels_like=10.2, temp_min=10.9, temp_max=12, pressure=990
        ),
        "wind": {"speed": 4.1, "deg": 320, "gust": 7.3},
        "dt": 1747266900,
    }
)


def reading(datetime_text: str, temp: float | None, speed: float | None) -> tuple:
    return "here", datetime_text, temp, None, None, None, None, speed, None


@pytest.fixture
def api_key(monkeypatch):
    monkeypatch.setenv("WEATHER_API_KEY", KEY)


@pytest.mark.usefixtures("api_key")
def test_request_uses_metric_units_and_fixed_point_coordinates():
    requests = []

    def open_url(url, timeout):
        requests.append((url, timeout))
        return addinfourl(io.BytesIO("ą".encode()), {}, url, 200)

    assert HttpTransport(URL, open_url=open_url)(COORDINATES, 1) == Answer(200, "ą")
    assert requests == [
        (f"{URL}?lat=0.000100&lon=-27.500000&appid={KEY}&units=metric", 30)
    ]


@pytest.mark.usefixtures("api_key")
@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (HTTPError(URL, 503, "busy", {}, io.BytesIO(b"later")), Answer(503, "later")),
        (URLError(f"cannot reach {URL}?appid={KEY}"), Answer(error="URLError")),
        (TimeoutError(), Answer(error="TimeoutError")),
    ],
)
def test_request_errors_return_responses_without_leaking_api_key(failure, answer):
    def open_url(url, timeout):
        raise failure

    assert HttpTransport(URL, open_url=open_url)(COORDINATES, 1) == answer


def test_failing_polls_share_retry_delays_and_stop_after_ten_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    status_sequences = [
        [200],
        [None, 429, 204],
        [500, 404, 200],
        [503] * 10 + [200],
        [None] * 11,
    ]
    results = poll_with_retries(
        [{"script": statuses} for statuses in status_sequences],
        lambda poll, attempt: Answer(poll["script"][attempt - 1]),
        RetryPolicy(),
    )
    expected = [(1, "ok"), (3, "ok"), (2, "refused"), (10, "gave_up"), (10, "gave_up")]
    assert [(result["attempts"], result["outcome"]) for result in results] == expected
    assert delays == [10] * 9


def test_fetched_responses_are_stored_then_ingested_or_quarantined(store):
    location_rows = [("good", 1.0, 2.0, None), ("down", 3.0, 4.0, None)]
    locations_df = make_df(store.spark, schemas.WEATHER_LOCATIONS, location_rows)

    def transport(poll, attempt):
        should_succeed = poll["location"] == "good" and attempt == 2
        return Answer(200, RESPONSE_BODY) if should_succeed else Answer(500, "no")

    polls_df = fetch_weather(locations_df, at("+00:00"), transport, RetryPolicy(3, 0))
    responses_df = weather.store_polls(store, polls_df)
    assert_rows(responses_df.select("location", "attempts"), [("good", 2), ("down", 3)])
    weather.weather_ingest(store, responses_df)
    wind_df = store.read(weather.SERIES_TABLES["wind"]).select(
        "location", "day", "datetime", "speed", "deg"
    )
    assert_rows(wind_df, [("good", date(2025, 5, 14), "2025-05-14 23:55:00", 4.1, 320)])
    rejected_df = store.read(weather.REJECTED_RESPONSES).select(
        "location", "body", "reason"
    )
    assert_rows(rejected_df, [("down", "no", "malformed")])


def test_missing_service_url_marks_all_polls_not_sent(spark, small_data):
    polls_df = weather_fetch_live(spark, small_data).select(
        "location", "attempts", "outcome", "error"
    )
    expected_failure = (0, "not_sent", "the service URL is not set")
    location_rows = Dataset(spark, small_data).locations.collect()
    assert_rows(polls_df, [(row.location, *expected_failure) for row in location_rows])


def test_failed_rerun_does_not_overwrite_successful_response(store):
    locations_df = make_df(
        store.spark, schemas.WEATHER_LOCATIONS, [("here", 1.0, 2.0, None)]
    )
    runs = [
        (lambda poll, attempt: Answer(404, "first"), "first"),
        (lambda poll, attempt: Answer(200, "good"), "good"),
        (HttpTransport(None), "good"),
        (lambda poll, attempt: Answer(200, "newer"), "newer"),
    ]
    for transport, expected_body in runs:
        weather.store_polls(store, fetch_weather(locations_df, at("10:00"), transport))
        assert_rows(store.read(weather.POLLS).select("body"), [(expected_body,)])


def test_replay_matches_polling_loop_without_python_udfs(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    retry_policy = RetryPolicy(3, 2.5)
    responses_by_poll = {}
    for row in (
        dataset.responses.join(dataset.locations, "location")
        .orderBy("response_id")
        .collect()
    ):
        response = Answer(row.status, row.body, row.response_id)
        responses_by_poll.setdefault((row.location, row.polled_at), []).append(response)
    columns = ["attempts", "response_id", "status", "body", "outcome", "waited_seconds"]

    def run_polling_loop(responses: list[Answer]) -> list:
        capped_policy = RetryPolicy(min(retry_policy.attempts, len(responses)), 0)
        (result,) = poll_with_retries(
            [{}], lambda poll, attempt: responses[attempt - 1], capped_policy
        )
        return [
            *map(result.get, columns[:-1]),
            (result["attempts"] - 1) * retry_policy.wait_seconds,
        ]

    replayed_df = replay_polls(dataset.locations, dataset.responses, retry_policy)
    expected = [
        (*poll_key, *run_polling_loop(responses))
        for poll_key, responses in responses_by_poll.items()
    ]
    assert_rows(replayed_df.select("location", "polled_at", *columns), expected)
    assert "Arrow" not in get_physical_plan(replayed_df)


def test_converts_to_local_time_in_every_iana_time_zone(spark):
    zones = sorted(available_timezones() - {"localtime"})
    responses = [
        (n, zone, at("+00:00"), 200, RESPONSE_BODY) for n, zone in enumerate(zones)
    ]
    parsed_df = observations.weather_parse(
        make_df(spark, schemas.WEATHER_RESPONSES, responses)
    )
    locations_df = make_df(
        spark, schemas.WEATHER_LOCATIONS, [(zone, 0.0, 0.0, zone) for zone in zones]
    )
    local_times = [
        datetime.fromtimestamp(json.loads(RESPONSE_BODY)["dt"], ZoneInfo(zone))
        for zone in zones
    ]
    assert_rows(
        observations.weather_local_series(parsed_df, locations_df).select(
            "time_zone", "datetime"
        ),
        [
            (zone, f"{local_time:%Y-%m-%d %H:%M:%S}")
            for zone, local_time in zip(zones, local_times)
        ],
    )


def test_series_projection_supports_custom_time_zone(spark):
    responses_df = make_df(
        spark,
        schemas.WEATHER_RESPONSES,
        [(1, "here", at("+00:00"), 200, RESPONSE_BODY)],
    )
    parsed_df = observations.weather_parse(responses_df)
    assert_rows(
        observations.weather_temperature(parsed_df, "Europe/Helsinki"),
        [("2025-05-15 02:55:00", 11.5, 10.2, 10.9, 12.0, 990)],
    )
    wind_df = observations.weather_history_union(
        None, observations.weather_wind(parsed_df)
    )
    assert_rows(wind_df, [("2025-05-14 23:55:00", 4.1, 320)])


def test_daily_read_prunes_partitions_and_treats_missing_data_as_empty(store):
    rows = [
        reading("2025-05-14 10:00:00", 1.0, 1.0),
        reading("2025-05-15 10:00:00", 2.0, 2.0),
    ]
    weather.start_series(
        store, make_df(store.spark, schemas.WEATHER_HISTORY, rows), ["wind"]
    )
    days = [date(2025, 5, 15), date(2025, 5, 16)]
    wind_df = weather.read_daily_partitions(store.snapshot(), "wind", days)
    assert_rows(wind_df.select("speed"), [(2.0,)])
    assert "PartitionFilters: [day" in get_physical_plan(wind_df)
    assert weather.read_daily_partitions(
        store.snapshot(), "temperature", days
    ).isEmpty()


def test_series_compaction_keeps_readings_intact_and_is_atomic_and_idempotent(store):
    timestamp = "2025-05-14 10:00:00"
    rows = [
        reading(timestamp, 1.0, 9.0),
        reading(timestamp, 2.0, 1.0),
        reading(timestamp, 2.0, 1.0),
    ]
    rows.append(reading(timestamp, 3.0, None))
    weather.start_series(store, make_df(store.spark, schemas.WEATHER_HISTORY, rows))
    rows_before = collect_sorted_rows(weather.read_all_series(store.snapshot()))
    with stopping_at(Transaction, "replace", call=2):
        weather.compact_series(store)
    assert collect_sorted_rows(weather.read_all_series(store.snapshot())) == rows_before

    for n_copies in (4, 1):
        assert_rows(weather.compact_series(store), [(*rows[1], n_copies)])
        stored_df = weather.read_all_series(store.snapshot()).select(
            "metric", "temp", "speed"
        )
        assert_rows(stored_df, [("temperature", 2.0, None), ("wind", None, 1.0)])


def test_file_compaction_preserves_rows_and_day_partitions(store):
    history_rows = [
        reading("2025-05-14 10:00:00", 1.0, 1.0),
        reading("no time", 2.0, 2.0),
    ] * 2
    weather.start_series(
        store, make_df(store.spark, schemas.WEATHER_HISTORY, history_rows)
    )
    responses = [(1, "here", at("+00:00"), 200, RESPONSE_BODY)]
    weather.weather_ingest(
        store, make_df(store.spark, schemas.WEATHER_RESPONSES, responses)
    )
    rows_before = collect_sorted_rows(weather.read_all_series(store.snapshot()))
    compact_tables(store, list(weather.SERIES_TABLES.values()))
    compacted_snapshot = store.snapshot()
    assert not compacted_snapshot.is_fragmented(weather.SERIES_TABLES["wind"])
    assert (
        collect_sorted_rows(weather.read_all_series(compacted_snapshot)) == rows_before
    )
    assert (
        weather.read_daily_partitions(
            compacted_snapshot, "wind", [date(2025, 5, 14)]
        ).count()
        == 3
    )


def test_no_data_loss_regardless_of_which_job_initializes_series(
    spark, small_data, store
):
    def get_observation_keys(metric: str) -> list[tuple]:
        return collect_sorted_rows(
            store.read(weather.SERIES_TABLES[metric])
            .select("location", "datetime")
            .distinct()
        )

    weather_day_scan(spark, small_data, store.root)
    stream_weather_ingest(spark, small_data, store.root)
    wind_keys = get_observation_keys("wind")
    temperature_keys = get_observation_keys("temperature")
    assert len(wind_keys) > len(temperature_keys)
    weather.compact_series(store)
    assert (get_observation_keys("wind"), get_observation_keys("temperature")) == (
        wind_keys,
        temperature_keys,
    )
    weather_compact_series(spark, small_data, store.root)
    assert (
        get_observation_keys("wind") == get_observation_keys("temperature") == wind_keys
    )


def test_ingest_is_idempotent_before_and_after_compaction(store):
    def ingest_and_count(*response_ids: int) -> int:
        responses = [
            (response_id, "here", at("+00:00"), 200, RESPONSE_BODY)
            for response_id in response_ids
        ]
        weather.weather_ingest(
            store, make_df(store.spark, schemas.WEATHER_RESPONSES, responses)
        )
        return store.read(weather.SERIES_TABLES["wind"]).count()

    assert [ingest_and_count(1, 2), ingest_and_count(1, 2)] == [2, 2]
    weather.compact_series(store)
    assert [ingest_and_count(1, 2), ingest_and_count(2, 3)] == [1, 2]


def test_files_per_day_do_not_grow_with_input_partition_count(store):
    rows = [reading(f"2025-05-1{n % 3} 10:00:00", 1.0, float(n)) for n in range(300)]
    history_df = make_df(store.spark, schemas.WEATHER_HISTORY, rows).repartition(16)
    weather.start_series(store, history_df, ["wind"])
    assert len(list(Path(store.root, "wind").rglob("*.parquet"))) == 3
