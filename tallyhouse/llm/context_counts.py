"""Distributed context counts for a corpus, with a shard count that scales with corpus size.

Texts are partitioned into batches. Each batch pre-aggregates its symbol runs and sends each
distinct run once, with its count in the training texts, to the shard that owns the run's context.
This keeps frequent contexts from causing skew. The shard returns logits, and no process holds the
whole model.

The shuffled runs are many times larger than the texts, but the aggregated counts are not, so a
large corpus is counted in waves (groups of batches). Shards log each batch's requests and serve
later lookups from that log, so runs are shuffled only once however often the corpus is scanned.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tallyhouse.llm import context_mixing
from tallyhouse.llm.context_mixing import Alphabet, Lanes
from tallyhouse.llm.run_requests import (
    MAX_WAVES,
    REQUEST_DTYPES,
    WAVE_MASK_DTYPE,
    Requests,
    marked,
    unpack_wave_masks,
)
from tallyhouse.llm.support.arrays import (
    from_byte_planes,
    lengths_to_offsets,
    to_byte_planes,
)
from tallyhouse.llm.support.batches import release_memory, settle_worker
from tallyhouse.llm.support.staging import bucketed, materialize_compressed
from tallyhouse.llm.support.words import blank_separated
from tallyhouse.llm.symbol_runs import COMPACT_DTYPES, Counts, Runs, run_logits
from tallyhouse.scratch import Scratch
from tallyhouse.shipping import ship_package

# Arrays are serialized as binary so Spark can shuffle them without per-element overhead.
TOTAL_COLUMNS = (*COMPACT_DTYPES, "waves")
TOTALS_SCHEMA = "shard bigint, " + ", ".join(
    f"{n} binary" for n in (*TOTAL_COLUMNS, *REQUEST_DTYPES)
)
RUNS_SCHEMA = "batch bigint, shard bigint, cells binary, tails binary, counts binary"
LOGIT_COLUMNS = ("of_all", "of_others")
SHARDS_PER_BUCKET = 4


class Batch(NamedTuple):
    """A batch of rows, the lanes of its deduplicated texts, and each row's text index."""

    rows: pa.Table
    lanes: Lanes
    text_of_row: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, alphabet: Alphabet) -> "Batch":
        """Build a batch from `rows`, independent of their input order."""
        rows = rows.sort_by("text")
        texts = rows["text"].combine_chunks().dictionary_encode()
        lanes = alphabet.lanes(blank_separated(texts.dictionary))
        return cls(rows, lanes, texts.indices.to_numpy())

    @property
    def times_trained(self) -> np.ndarray:
        """The number of training rows for each distinct text."""
        return np.bincount(self.text_of_row, self.rows["trains"].to_numpy())


class ShardTotals(NamedTuple):
    """Aggregated `counts` and per-wave request logs (`notes`), each with one row per shard."""

    counts: DataFrame
    notes: list[DataFrame]

    def logits(self, waves: slice, column: str, only_training: bool) -> DataFrame:
        """Return one `compute_context_logits` column for `waves`, optionally training rows only."""

        def lookup_logits(request_logs: pa.Table, totals: pa.Table) -> pa.Table:
            settle_worker()
            return _lookup_shard_logits(request_logs, totals, [column], only_training)

        logs_by_shard = reduce(DataFrame.union, self.notes[waves]).groupBy("shard")
        shards = logs_by_shard.cogroup(self.counts.groupBy("shard"))
        return shards.applyInArrow(lookup_logits, _logits_schema([column]))


@contextmanager
def context_totals(
    waves: Sequence[DataFrame],
    alphabet: Alphabet,
    n_shards: int,
    n_tasks: int | None = None,
) -> Iterator[ShardTotals]:
    """Yield totals for every run in `waves`, counting only rows where `trains` is true."""
    if len(waves) > MAX_WAVES:
        raise ValueError(f"at most {MAX_WAVES} waves can be counted together")
    spark = waves[0].sparkSession
    totals = None
    request_logs = []
    n_cores = spark.sparkContext.defaultParallelism
    n_buckets = max(min(n_shards, 2 * n_cores), n_shards // SHARDS_PER_BUCKET)
    with Scratch(spark) as scratch, ExitStack() as stack:
        for wave_idx, wave_df in enumerate(waves):
            runs_df, merge = _counted_runs(
                wave_df, alphabet, n_shards, n_tasks
            ), partial(_merge_shard_counts, wave=wave_idx)
            if totals is None:
                shards = runs_df.repartition(n_buckets, "shard").groupBy("shard")
                merged_df = shards.applyInArrow(lambda new: merge(new), TOTALS_SCHEMA)
            else:
                shards = runs_df.groupBy("shard").cogroup(totals.groupBy("shard"))
                merged_df = shards.applyInArrow(
                    lambda new, stored: merge(new, stored), TOTALS_SCHEMA
                )
            # Release the previous totals as soon as the new ones are written.
            with stack.pop_all():
                bucketed_df = stack.enter_context(
                    bucketed(merged_df, "shard", n_buckets)
                )
            totals = bucketed_df.select("shard", *TOTAL_COLUMNS)
            request_logs.append(
                materialize_compressed(
                    bucketed_df.select("shard", *REQUEST_DTYPES), scratch
                )
            )
        yield ShardTotals(totals, request_logs)


def compute_context_logits(
    rows: DataFrame,
    alphabet: Alphabet,
    n_shards: int,
    columns: Sequence[str] = LOGIT_COLUMNS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute context logits for each `batch` from the `text` of rows where `trains` is true.

    `of_all` uses all training rows, while `of_others` leaves out the batch's own rows.
    For a corpus with multiple waves, get the logits from `context_totals` instead.
    """
    shards = _counted_runs(rows, alphabet, n_shards, n_tasks).groupBy("shard")
    return shards.applyInArrow(
        lambda request_rows: _lookup_shard_logits(request_rows, None, columns),
        _logits_schema(columns),
    )


def map_batches(
    rows: DataFrame,
    logits_df: DataFrame,
    column: str,
    alphabet: Alphabet,
    read: Callable[[Batch, np.ndarray], pa.Table],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply `read` to each batch and its symbol logits from one `compute_context_logits` column."""

    def process_batch(batch_rows: pa.Table, shard_logits: pa.Table) -> pa.Table:
        settle_worker()
        batch = Batch.of(batch_rows, alphabet)
        release_memory()
        # Shards are range-partitioned by cell, so sorting by shard puts the logits in run order.
        flat_logits = _unpack(shard_logits.sort_by("shard")[column], np.int32)
        return read(batch, context_mixing.context_cells(batch.lanes, flat_logits)[1])

    logits_by_batch = _group_by_batch(
        logits_df.select("batch", "shard", column), n_tasks
    )
    return (
        _group_by_batch(rows, n_tasks)
        .cogroup(logits_by_batch)
        .applyInArrow(process_batch, schema)
    )


def _logits_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        ["batch bigint, shard bigint", *(f"{name} binary" for name in columns)]
    )


def _group_by_batch(rows: DataFrame, n_tasks: int | None) -> GroupedData:
    """Group by batch, assigning tasks round-robin. Hashing so few keys would leave many idle."""
    n_tasks = n_tasks or rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.withColumn("turn", col("batch").cast("int"))
    return rows.repartitionById(n_tasks, "turn").groupBy("turn")


def _counted_runs(
    rows: DataFrame, alphabet: Alphabet, n_shards: int, n_tasks: int | None
) -> DataFrame:
    def count_batch(batch_rows: pa.Table) -> pa.Table:
        settle_worker()
        return _count_batch_runs(alphabet, n_shards, batch_rows)

    ship_package(rows.sparkSession)
    return _group_by_batch(rows, n_tasks).applyInArrow(count_batch, RUNS_SCHEMA)


def _count_batch_runs(alphabet: Alphabet, n_shards: int, rows: pa.Table) -> pa.Table:
    batch = Batch.of(rows, alphabet)
    release_memory()
    runs, counts = context_mixing.count_runs(batch.lanes, batch.times_trained)
    shards, lengths = np.unique((runs.cells >> 32) * n_shards >> 32, return_counts=True)
    return pa.table(
        {
            "batch": pa.repeat(rows["batch"][0], len(shards)),
            "shard": shards.astype(np.int64),
            "cells": _pack(runs.cells, lengths),
            "tails": _pack(runs.tails, lengths),
            "counts": _pack(pa.array(counts).cast(pa.uint32()).to_numpy(), lengths),
        }
    )


def _merge_shard_counts(
    new: pa.Table, *stored: pa.Table, wave: int | None = None
) -> pa.Table:
    """Merge new runs into a shard. If `wave` is set, tag the runs with it and log the requests."""
    requests = _decode_requests(new)
    stored_counts = map(_decode_counts, stored)
    if wave is None:
        arrays = reduce(Counts.plus, stored_counts, requests.summed()).compact()
    else:
        stored_counts = map(marked, stored_counts, map(_decode_waves, stored))
        counts, wave_masks = unpack_wave_masks(
            reduce(Counts.plus, stored_counts, marked(requests.summed(), 1 << wave))
        )
        arrays = {
            **counts.compact(),
            "waves": to_byte_planes(wave_masks),
            **requests.note(wave),
        }
    packed = {
        name: _pack(values, np.array([len(values)])) for name, values in arrays.items()
    }
    return pa.table({"shard": max([new, *stored], key=len)["shard"][:1], **packed})


def _lookup_shard_logits(
    request_rows: pa.Table,
    totals: pa.Table | None = None,
    columns: Sequence[str] = LOGIT_COLUMNS,
    only_training: bool = False,
) -> pa.Table:
    """Return a shard's logits for each batch in `request_rows` (either runs or request logs)."""
    if "wave" in request_rows.column_names and len(request_rows):
        shard_counts = _decode_counts(totals)
        wave_masks = _decode_waves(totals)
        request_logs = [
            _unpack_arrays(request_rows[i : i + 1], REQUEST_DTYPES)
            for i in range(len(request_rows))
        ]
        requests = Requests.recalled(
            request_logs, shard_counts, wave_masks, least=int(only_training)
        )
    elif len(request_rows):
        requests = _decode_requests(request_rows)
        shard_counts = requests.summed() if totals is None else _decode_counts(totals)
    else:
        logits = dict.fromkeys(columns, pa.array([], pa.binary()))
        return pa.table(
            {"batch": request_rows["shard"], "shard": request_rows["shard"], **logits}
        )
    batches, sizes, counts, runs, run_ids = requests
    n_symbols = np.diff(
        lengths_to_offsets(runs.lengths[run_ids])[lengths_to_offsets(sizes)]
    )
    logits = {}
    for name in columns:
        held_out = (counts, sizes) if name == "of_others" else None
        logits[name] = _pack(
            run_logits(runs, run_ids, shard_counts, held_out), n_symbols
        )
    return pa.table(
        {
            "batch": batches,
            "shard": pa.repeat(request_rows["shard"][0], len(sizes)),
            **logits,
        }
    )


def _decode_runs(rows: pa.Table) -> Runs:
    """Deserialize runs from `rows`. Without a `tails` column, every run is a single symbol."""
    cells = _unpack(rows["cells"], np.uint64)
    if "tails" not in rows.column_names:
        return Runs.single(cells)
    return Runs(cells, _unpack(rows["tails"], np.uint32))


def _decode_requests(rows: pa.Table) -> Requests:
    counts = _unpack(rows["counts"], np.uint32)
    sizes = pc.binary_length(rows["counts"]).to_numpy() // counts.itemsize
    return Requests(
        rows["batch"].to_numpy(), sizes, counts, *_decode_runs(rows).unique()
    )


def _decode_counts(shard: pa.Table) -> Counts:
    return Counts.expanded(*_unpack_arrays(shard, COMPACT_DTYPES))


def _decode_waves(shard: pa.Table) -> np.ndarray:
    return from_byte_planes(_unpack(shard["waves"], np.uint8), WAVE_MASK_DTYPE)


def _unpack_arrays(row: pa.Table, dtypes: dict[str, str]) -> list[np.ndarray]:
    return [_unpack(row[name], dtype) for name, dtype in dtypes.items()]


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _unpack(column: pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)
