"""Scalability tests for skew handling, broadcast thresholds and pushdown."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.times import (
    MICROSECOND,
    SECOND,
    interval_literal,
    timestamp_literal,
)
from tallyhouse.operators.joins import (
    BROADCAST_BYTES_SETTING,
    estimated_bytes,
    lookup_join,
)
from tallyhouse.operators.skew import (
    HOT_ROWS_SETTING,
    find_hot_keys,
    hot_key_salt_counts,
)
from tallyhouse.plans import attribution, marts
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.sources.dataset import Dataset
from tests.builders import at, settings
from tests.compare import (
    assert_rows,
    get_physical_plan,
    records_moved,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "spacing", [MICROSECOND, timedelta(0)], ids=["burst", "one instant"]
)
def test_hot_key_is_sliced_evenly_with_close_or_identical_timestamps(spark, spacing):
    row_id = col("id")
    in_burst = row_id % 3 == 0
    offset = (
        when(in_burst, interval_literal(spacing)).otherwise(interval_literal(SECOND))
        * row_id
    )
    df = spark.range(300_000).select(
        "id",
        when(in_burst, -1).otherwise(row_id % 5000).alias("key"),
        (timestamp_literal(at("10:00")) + offset).alias("time"),
    )
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        hot_keys = find_hot_keys(df, ["key"], ["time", "id"])
    assert_rows(df.filter(hot_keys.is_hot).select("key").distinct(), [(-1,)])
    slice_sizes = hot_keys.with_slice(df, "part").groupBy("key", "part").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 300_000 / 16


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(300_000).select(
        (col("id") % 5000).alias("key"), timestamp_literal(at("10:00")).alias("time")
    )
    with settings(spark, {HOT_ROWS_SETTING: "0"}):
        assert find_hot_keys(df, ["key"], ["time"]) is None


@pytest.mark.usefixtures("as_if_large")
def test_codegen_stays_under_jit_method_size_limit_at_max_slice_count(
    spark, small_data
):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        generated_code = get_physical_plan(
            QUERIES["unattributed_events"](spark, small_data), "codegen"
        )
    assert "_slice" in generated_code
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_fully_overlapping_sessions_are_counted_without_join_explosion(spark):
    n = 60_000
    start = timestamp_literal(at("00:00")) + interval_literal(SECOND) * col("id")
    events = spark.range(n).withColumns(
        {"project": lit("shop"), "user_id": lit(7), "created_at": start}
    )
    end = timestamp_literal(at("+00:00"))
    sessions = events.withColumns({"last_activity_at": end, "updated_at": end})
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        counts_df = marts.user_sessions_with_events_count(sessions, events)
        audit_df = attribution.session_time_audit(sessions)
    assert_rows(
        counts_df.agg(F.sum("amount_of_events_in_session")), [(n * (n + 1) // 2,)]
    )
    assert_rows(audit_df.groupBy("n_overlaps").count(), [(n - 1, n)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_when_small_and_salts_only_when_skewed(
    spark, small_data, how
):
    dataset = Dataset(spark, small_data)
    lookup_df = dataset.pages.filter("name < 'p'").select(
        col("id").alias("page_id"), "name"
    )
    hot_page_id = when(col("id") % 3 == 0, lookup_df.first().page_id)
    events = dataset.events.withColumn("page_id", coalesce(hot_page_id, "page_id"))

    def join_with_thresholds(broadcast_bytes: str, hot_rows: str) -> DataFrame:
        with settings(
            spark,
            {BROADCAST_BYTES_SETTING: broadcast_bytes, HOT_ROWS_SETTING: hot_rows},
        ):
            return lookup_join(events, lookup_df, ["page_id"], how, spread_by="id")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = join_with_thresholds("1000000", "0")
        shuffled_df = join_with_thresholds("100", "100000")
        salted_df = join_with_thresholds("100", "0")
        assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
        assert "Broadcast" not in get_physical_plan(
            shuffled_df
        ) and "_salt" not in get_physical_plan(shuffled_df)
        assert "Broadcast" not in get_physical_plan(
            salted_df
        ) and "_salt" in get_physical_plan(salted_df)
        expected = collect_sorted_rows(events.join(lookup_df, "page_id", how))
        assert (
            collect_sorted_rows(broadcast_df)
            == collect_sorted_rows(shuffled_df)
            == collect_sorted_rows(salted_df)
            == expected
        )


def test_only_hot_keys_are_salted(spark):
    df = spark.range(300_000).withColumn("key", greatest("id", lit(100_000)))
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        salt_counts = hot_key_salt_counts(df, ["key"], "id")
    assert salt_counts == {df.select(xxhash64("key")).first()[0]: 16}


def test_hot_key_is_detected_in_highly_compressed_file(spark, tmp_path):
    df = spark.range(400_000, numPartitions=1).select("id", lit(7).alias("key"))
    df.write.option("parquet.writer.version", "v2").parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert estimated_bytes(df) < 100_000
    assert find_hot_keys(df, ["key"], ["id"]) is not None


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_keys_of_different_types(spark):
    df = spark.range(1000).withColumn("key", lit(1))
    assert (
        lookup_join(df, spark.range(3).toDF("key"), ["key"], spread_by="id").count()
        == 1000
    )
    array_key_df = df.withColumn("key", array("key"))
    lookup_df = spark.createDataFrame([([1],)], ["key"])
    assert lookup_join(array_key_df, lookup_df, ["key"], spread_by="id").count() == 1000


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(80_000).withColumn("key", least("id", lit(1)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df, spark.range(10).toDF("key"), ["key"], spread_by="id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 80_000 / 3


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


def test_event_counts_use_one_shuffle_and_prune_columns(spark, medium_data):
    plan = get_physical_plan(
        QUERIES["user_sessions_with_events_count"](spark, medium_data)
    )
    assert plan.count(") Exchange") == 1
    assert "struct<user_id:bigint,project:string,created_at:timestamp_ntz>" in plan


def test_load_window_filter_is_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(QUERIES["recent_sessions"](spark, small_data))
    assert "GreaterThanOrEqual(updated_at,2025-04-01T19:50)" in plan
    assert "LessThan(updated_at,2025-04-01T20:00)" in plan


@pytest.mark.parametrize(
    ("name", "field"),
    [("weather_local_series", "humidity"), ("late_event_report", "page_id")],
)
def test_json_is_parsed_once_and_not_reparsed_in_filters(
    spark, small_data, name, field
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert plan.count(f"StructField({field},") == 1
    assert not any(
        "from_json" in line for line in plan.splitlines() if "Condition :" in line
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "session_overview",
        "session_event_join",
        "unattributed_events",
        "page_transitions",
    ],
)
def test_report_plans_avoid_non_scalable_operators(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    for operator in [
        "NestedLoop",
        "Cartesian",
        "SinglePartition",
        "Broadcast",
        "Python",
    ]:
        assert operator not in plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("session_event_join", "user_events"),
        ("session_transaction_join", "user_transactions"),
        ("page_transitions", "user_events"),
    ],
)
def test_sweep_line_queries_scan_inputs_at_most_twice(spark, medium_data, name, table):
    dataset = Dataset(spark, medium_data)
    with records_moved(spark) as metrics:
        QUERIES[name](spark, medium_data).write.format("noop").mode("append").save()
    input_dfs = dataset.sessions, dataset.read(table), dataset.pages
    assert metrics["read"] <= 2 * sum(df.count() for df in input_dfs)


def test_upsert_scans_target_table_once(spark, medium_data):
    dataset = Dataset(spark, medium_data)
    with records_moved(spark) as metrics:
        QUERIES["upsert_events"](spark, medium_data).write.format("noop").mode(
            "append"
        ).save()
    assert metrics["read"] < 1.5 * dataset.events.count()
