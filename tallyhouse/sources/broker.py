"""Convert message broker records to the event log schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, unix_micros, when

from tallyhouse.functions.times import (
    EPOCH,
    MICROSECOND,
    interval_literal,
    timestamp_literal,
)

MAX_PARTITIONS = 4096


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert a single topic's records from Spark's Kafka source into event messages.

    Kafka offsets are per partition, so the partition number is encoded in the offset to make it
    unique. Corrections stay in order as long as all messages for an event go to one partition.
    """
    timestamp_utc = timestamp_literal(EPOCH) + interval_literal(
        MICROSECOND
    ) * unix_micros("timestamp")
    limit_error = raise_error(
        f"offsets are unique only for up to {MAX_PARTITIONS} partitions"
    )
    partition = when(col("partition") < MAX_PARTITIONS, col("partition")).otherwise(
        limit_error
    )
    return records.select(
        (col("offset") * MAX_PARTITIONS + partition).alias("message_offset"),
        timestamp_utc.alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
