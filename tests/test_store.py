"""Tests for the table store: atomic commits, upserts and scratch space."""

from pathlib import Path
from random import Random
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error

from tallyhouse.jobs.maintenance import compact_tables
from tallyhouse.scratch import CHECKPOINT_SETTING, Scratch
from tallyhouse.sources.files import Files
from tallyhouse.sources.store import DELETED_COLUMN, Store, Table
from tests.builders import at, make_df
from tests.compare import assert_rows, get_physical_plan, records_moved

PRICES = Table("prices", {"item": "string", "price": "bigint"}, ["item"])
LOG = Table("log", PRICES.columns)
SALES = Table(
    "sales", {"id": "bigint", "sold_at": "timestamp_ntz"}, ["id"], time="sold_at"
)


def make_prices(store: Store, *rows: tuple):
    return make_df(store.spark, PRICES.columns, rows)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(PRICES).dtypes == list(PRICES.columns.items())
    assert store.read(PRICES).isEmpty()


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    store, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store.FOLDERS_PER_FOLD", 3)
    rng = Random(2)
    expected = {"a": -1, "b": -1, None: -1, "kept": -1}
    store.replace(PRICES, make_prices(store, *expected.items()))
    for step in range(7):
        rows = [
            (item, step, rng.random() < 0.4) for item in rng.sample([*"abcd", None], 3)
        ]
        with store.transaction() as transaction:
            schema = {**PRICES.columns, DELETED_COLUMN: "boolean"}
            transaction.upsert(PRICES, make_df(store.spark, schema, rows))
        for item, price, is_deleted in rows:
            expected[item] = price
            if is_deleted:
                del expected[item]
        assert_rows(store.read(PRICES), expected.items())
    assert len({Path(file).parent for file in store.read(PRICES).inputFiles()}) <= 4


def test_transaction_reads_own_writes_and_is_isolated_until_commit(store):
    with store.transaction() as transaction:
        transaction.upsert(PRICES, make_prices(store, ("a", 1)))
        transaction.upsert(PRICES, make_prices(store, ("a", 2)))
        transaction.append(LOG, transaction.read(PRICES))
        assert store.read(PRICES).isEmpty() and store.read(LOG).isEmpty()
    assert_rows(store.read(LOG), [("a", 2)])


def test_failed_write_rolls_back_entire_transaction(store):
    store.replace(PRICES, make_prices(store, ("a", 1)))
    failing_df = store.read(PRICES).withColumn(
        "price", raise_error("lost").cast("bigint")
    )
    with (
        pytest.raises(PySparkException, match="lost"),
        store.transaction() as transaction,
    ):
        transaction.append(LOG, make_prices(store, ("b", 2)))
        transaction.replace(PRICES, failing_df)
    assert_rows(store.read(PRICES), [("a", 1)])
    assert store.read(LOG).isEmpty()


def test_replacing_table_from_itself_preserves_reader_snapshot(store):
    original_df = store.replace(PRICES, make_prices(store, ("a", 1)))
    assert_rows(
        store.replace(PRICES, original_df.withColumn("price", col("price") + 1)),
        [("a", 2)],
    )
    assert_rows(original_df, [("a", 1)])


def test_only_superseded_folders_are_listed_as_unused(store):
    superseded_df = store.replace(PRICES, make_prices(store, ("a", 1)))
    store.replace(PRICES, make_prices(store, ("a", 2)))
    with store.transaction() as open_transaction:
        open_transaction.upsert(PRICES, make_prices(store, ("a", 3)))
        open_transaction.read(PRICES)
        (unused_folder,) = store.snapshot().unused_folders()
    assert Path(unused_folder).name == Path(superseded_df.inputFiles()[0]).parent.name


def test_compaction_does_not_rewrite_already_compacted_folders(store, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.FOLDERS_PER_FOLD", 3)
    for step in range(7):
        store.upsert(PRICES, make_prices(store, (str(step), step)))
    write_counts = (
        store.spark.read.parquet(f"{store.root}/{PRICES.name}").groupBy("item").count()
    )
    assert write_counts.agg(F.max("count")).first()[0] == 2


def test_concurrent_upserts_and_writes_to_other_tables_all_commit(store):
    with store.transaction() as slow_transaction:
        slow_transaction.upsert(PRICES, make_prices(store, ("a", 1), ("both", 1)))
        store.replace(LOG, make_prices(store, ("x", 0)))
        store.upsert(PRICES, make_prices(store, ("b", 2), ("both", 2)))
    assert_rows(store.read(PRICES), [("a", 1), ("b", 2), ("both", 1)])
    assert_rows(store.read(LOG), [("x", 0)])


def test_concurrent_compaction_and_upsert_commit_in_either_order(store):
    store.upsert(PRICES, make_prices(store, ("a", 1), ("b", 1)))
    with store.transaction() as compaction:
        compaction.rewrite(PRICES, compaction.read(PRICES))
        store.upsert(PRICES, make_prices(store, ("a", 2)))
    with store.transaction() as slow_transaction:
        slow_transaction.upsert(
            PRICES,
            slow_transaction.read(PRICES)
            .filter("item = 'b'")
            .withColumn("price", expr("3L")),
        )
        compact_tables(store, [PRICES])
    assert_rows(store.read(PRICES), [("a", 2), ("b", 3)])


def test_loading_snapshot_does_not_scan_full_commit_log(store):
    for step in range(100):
        with store.transaction() as transaction:
            transaction.progress["step"] = step
    with (
        patch.object(
            Files, "exists", autospec=True, side_effect=Files.exists
        ) as mock_exists,
        patch.object(Files, "matching", side_effect=AssertionError),
    ):
        assert store.snapshot().progress == {"step": 99}
    assert mock_exists.call_count < 20


@pytest.mark.usefixtures("as_if_large")
def test_large_table_read_prunes_by_day_and_does_not_shuffle_base_rows(store):
    rows = [(n, at("+10:00" if n % 4 else "10:00")) for n in range(4000)]
    store.replace(SALES, make_df(store.spark, SALES.columns, rows))
    store.upsert(
        SALES,
        make_df(store.spark, SALES.columns, [(0, at("+11:00")), (-1, at("+11:00"))]),
    )
    with records_moved(store.spark) as metrics:
        assert len(store.read(SALES).collect()) == 4001
    assert metrics["shuffled"] < 10
    first_day_df = store.snapshot().read(SALES, [at("10:00").date()])
    with records_moved(store.spark) as metrics:
        assert len(first_day_df.collect()) == 999
    assert metrics["read"] < 1010 and "Broadcast" not in get_physical_plan(first_day_df)


def test_bucketed_table_is_readable_without_existing_catalog_entry(store):
    rows = [(1, at("10:00")), (2, at("+10:00"))]
    existing_tables = set(store.spark.sql("SHOW TABLES").collect())
    store.replace(SALES, make_df(store.spark, SALES.columns, rows))
    (catalog_entry,) = set(store.spark.sql("SHOW TABLES").collect()) - existing_tables
    store.spark.sql(f"DROP TABLE {catalog_entry.tableName}")
    assert_rows(store.read(SALES), rows)


def test_external_files_are_read_in_place_and_not_modified(store, tmp_path):
    external_dir = tmp_path / "outside"
    make_prices(store, ("a", 1), ("b", 1)).select("item").write.parquet(
        str(external_dir)
    )
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    with store.transaction() as transaction:
        transaction.adopt(PRICES, str(external_dir), ["item"])
        transaction.upsert(PRICES, make_prices(store, ("b", 2)))
    assert_rows(store.read(PRICES), [("a", None), ("b", 2)])
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_append_rejects_keyed_table_and_upsert_requires_key(store):
    with store.transaction() as transaction:
        with pytest.raises(ValueError, match="has a key"):
            transaction.append(PRICES, make_prices(store))
        with pytest.raises(ValueError, match="has no key"):
            transaction.upsert(LOG, make_prices(store))
    assert store.snapshot().version == 0


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark):
    other_scratch_df = Scratch(spark).materialize(spark.range(2))
    with Scratch(spark) as scratch:
        assert Path(scratch.folder).parent == Path(spark.conf.get(CHECKPOINT_SETTING))
        assert_rows(scratch.materialize(spark.range(1)), [(0,)])
    assert not Path(scratch.folder).exists()
    assert_rows(other_scratch_df, [(0,), (1,)])


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        Scratch(mock_spark)
