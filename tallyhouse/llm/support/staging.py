"""Staging helpers that keep a multi-step job's disk usage close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import Scratch

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Packed arrays have little redundancy, so dictionary encoding or a higher level only adds time.
FAST_ZSTD = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_compressed(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize `rows` like `scratch.materialize`, using zstd to save disk space."""
    path = f"{scratch.folder}/{uuid4().hex}"
    rows.write.options(**FAST_ZSTD).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(rows: DataFrame, key: str, n_buckets: int) -> Iterator[DataFrame]:
    """Yield `rows` as a temporary bucketed table that can be grouped by `key` without a shuffle."""
    spark = rows.sparkSession
    name = f"tallyhouse_{uuid4().hex}"
    with Scratch(spark) as scratch:
        writer = rows.write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            name, "parquet", path=f"{scratch.folder}/{name}", **FAST_ZSTD
        )
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")
