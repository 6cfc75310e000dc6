"""Tests for CSV staging, project database extraction and the message broker."""

import csv
import json
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallyhouse import schemas
from tallyhouse.jobs.load import extract_to_stage
from tallyhouse.sources.broker import convert_kafka_records
from tallyhouse.sources.daily_csv import read_daily_csv, write_daily_csv
from tallyhouse.sources.extraction import Entities, add_project_column
from tallyhouse.sources.stage import read_staged_csv_typed, write_staged_csv
from tests.builders import at, create_embedded_database, make_df, session, source_event
from tests.compare import assert_rows, collect_sorted_rows


def sources_of(spark, sessions, events) -> Entities:
    return Entities(
        add_project_column(make_df(spark, schemas.SOURCE_SESSIONS, sessions)),
        add_project_column(make_df(spark, schemas.SOURCE_EVENTS, events)),
    )


def test_staged_csv_round_trips_arbitrary_text_and_nulls(spark, tmp_path):
    rng = Random(1)
    tokens = [
        "\\",
        "N",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "👍",
        "5c",
        "00",
    ]
    event_names = [None, "", "\\N", "\\\\N", "event_name", "007", "x" * 100_000]
    event_names += [
        "".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(3000)
    ]
    source_ids = ["a", "A", "", "\\N", "ü/="]
    rows = [
        source_event(-(2**63), n, "10:00:00.000001", rng.choice(source_ids), name)
        for n, name in enumerate(event_names)
    ] + [("a", None, None, None, None, None)]
    events = sources_of(spark, [], rows).events
    write_staged_csv(spark, {"events": events}, str(tmp_path), "all")
    assert_rows(
        read_staged_csv_typed(spark, str(tmp_path), "events", "all"),
        collect_sorted_rows(events),
    )


def test_staged_files_are_standard_csv_partitioned_by_source(spark, tmp_path):
    source_ids = ["shop_north_main", "game"]
    rows = [
        source_event(1, 1, "10:00", source_id, 'a,"b"\nc') for source_id in source_ids
    ]
    write_staged_csv(
        spark, {"events": sources_of(spark, [], rows).events}, str(tmp_path), "all"
    )
    (csv_path,) = tmp_path.glob("all/events/*/source=shop_north_main/*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            [
                "source_id",
                "user_id",
                "id",
                "event_name",
                "page_id",
                "created_at",
                "project",
            ],
            [
                "shop_north_main",
                "1",
                "1",
                'a,"b"\nc',
                "1",
                "2025-05-14 10:00:00",
                "shop_north",
            ],
        ]


def test_daily_csv_round_trips_arbitrary_text_through_standard_csv_module(
    spark, tmp_path
):
    rng = Random(1)
    tokens = ["\\", "N", '"', ",", "\n", "\r", " ", "\t", "#", "\ufeff", "é", "👍"]
    event_names = ["", "\\N", "NA", "null", "event_name", '""', "a\r\nb"]
    event_names += [
        "".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(3000)
    ]
    rows = [
        source_event(1, n, "10:00:00.000001", name=name)
        for n, name in enumerate(event_names)
    ]
    write_daily_csv(sources_of(spark, [], rows), str(tmp_path / "ours"))
    (csv_path,) = tmp_path.glob("ours/events/source_id=shop/day=2025-05-14/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["user_id", "id", "event_name", "page_id", "created_at", "project"]
    assert {int(record[1]): record[2] for record in records} == dict(
        enumerate(event_names)
    )

    external_path = tmp_path / "theirs" / csv_path.relative_to(tmp_path / "ours")
    external_path.parent.mkdir(parents=True)
    with external_path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([header, *records])
    for folder in ("ours", "theirs"):
        assert_rows(
            read_daily_csv(spark, str(tmp_path / folder)).events.select(header), records
        )


def test_extract_overwrites_only_its_own_window(spark, tmp_path):
    stage_root = str(tmp_path)
    times = ["09:59:59.999999", "10:00", "10:09:59.999999", "10:10"]
    sources = sources_of(
        spark, [], [source_event(1, n, time) for n, time in enumerate(times)]
    )
    first_batch, second_batch = (
        extract_to_stage(sources, stage_root, at(end)) for end in ["10:10", "10:20"]
    )

    def read_staged_ids(batch_id: str, entity: str = "events") -> list[int]:
        staged_df = read_staged_csv_typed(spark, stage_root, entity, batch_id)
        return sorted(row.id for row in staged_df.collect())

    assert (read_staged_ids(first_batch), read_staged_ids(second_batch)) == (
        [1, 2],
        [3],
    )
    assert read_staged_ids(first_batch, "sessions") == []
    corrected_sources = sources_of(spark, [], [source_event(1, 9, "10:05", "game")])
    extract_to_stage(corrected_sources, stage_root, at("10:10"))
    assert (read_staged_ids(first_batch), read_staged_ids(second_batch)) == ([9], [3])


def create_project_database(spark, sessions, events) -> str:
    sessions, events = (
        df.drop("source_id", "project") for df in sources_of(spark, sessions, events)
    )
    return create_embedded_database(user_sessions=sessions, events=events)


def test_kafka_conversion_rejects_too_many_partitions_for_unique_offsets(spark):
    records = spark.sql(
        "SELECT 4096 AS partition, 0L AS offset, now() AS timestamp, '' AS value"
    )
    with pytest.raises(PySparkException, match="4096 partitions"):
        convert_kafka_records(records).collect()


@pytest.mark.usefixtures("as_if_large")
def test_kafka_records_get_unique_ordered_offsets_and_utc_timestamps(spark):
    records = spark.sql(
        """SELECT *, TIMESTAMP '2025-05-14 10:00:00Z' AS timestamp, encode('{}', 'utf-8') AS value
           FROM VALUES (0, 5L), (1, 5L), (0, 6L) AS records(partition, offset)"""
    )
    offsets, timestamps, payloads = zip(*convert_kafka_records(records).collect())
    assert offsets[0] < offsets[1] < offsets[2]
    assert (set(timestamps), set(payloads)) == ({at("10:00")}, {"{}"})
