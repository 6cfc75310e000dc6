"""Repeatable samples of whole documents, bounded in rows and bytes, for fitting small models."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tallyhouse.llm.support.batches import Batches, map_text_chunks
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.scratch import Scratch

Fitted = TypeVar("Fitted")


def sample_by_hash(rows: DataFrame, n_rows: int, by: str = "doc_id") -> DataFrame:
    """At most `n_rows` rows, chosen by the hash of a column."""
    return rows.orderBy(xxhash64(by)).limit(n_rows)


def fit_on_sample(
    documents: DataFrame,
    drawn: DataFrame,
    max_bytes: int,
    fit: Callable[[pa.Table], Fitted] = lambda sample: sample,
) -> Fitted:
    """What `fit` makes of drawn rows with the `text` of their `doc_id`, up to `max_bytes` of it.

    It gets them in the order of their ids and runs in a task, so only its result is collected.
    """

    def in_task(chunks: Batches) -> Batches:
        yield pa.record_batch(
            {"fitted": [pickle.dumps(fit(pa.Table.from_batches(chunks)))]}
        )

    found = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(drawn), "doc_id")
        .groupBy(*drawn.columns)
        .agg(F.max("text").alias("text"))
    )
    with Scratch(documents.sparkSession) as scratch:
        found = scratch.materialize(found)
        sizes = found.select(F.hash("doc_id"), "doc_id", octet_length("text")).collect()
        chosen, room = [], max_bytes
        for _, doc_id, size in sorted(sizes):
            if size <= room:
                chosen.append(doc_id)
                room -= size
        if not chosen:
            return fit(found.limit(0).toArrow())
        ids = found.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(chosen, pa.int64())})
        )
        sample = found.join(broadcast(ids), "doc_id", "left_semi").repartition(1)
        fitted = map_text_chunks(
            sample.sortWithinPartitions("doc_id"), in_task, "fitted binary"
        )
        return pickle.loads(fitted.collect()[0].fitted)
