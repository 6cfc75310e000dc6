"""Tokenize documents and pack them into training sequences, splitting only oversized documents.

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, which has
at most `capacity` rows. Each piece is then assigned a slot by its rank among pieces of the same
length. The packing is global across the corpus rather than per partition.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.bin_packing import PackingPattern, pack_histogram
from tallyhouse.llm.support.arrays import enumerate_runs, lengths_to_offsets
from tallyhouse.llm.support.batches import Batches, map_text_chunks
from tallyhouse.llm.tokenizing import check_byte_level, shared_encoder
from tallyhouse.scratch import materialize

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
TOKENIZE_CHUNK_BYTES = 4 << 20
SALTS_PER_PARTITION = 128
_SLOT_COLUMNS = [
    "length",
    "_from",
    "_until",
    "_copies",
    "_first_sequence",
    "_first_offset",
]


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize into one row per piece: `doc_id`, 0-based `piece`, `start`, `length`, `token_ids`.

    `end_id` is appended to each document's tokens. Documents over `capacity` are split into full
    pieces, with the remainder in the first. `token_ids` holds little-endian unsigned 32-bit ids.
    The tokenizer must be a byte-level BPE in the `tokenizers` JSON format, and its file is only
    needed on the driver. As in that library, special token strings are encoded as special tokens.

    Null or empty text yields one piece containing only `end_id`. Rows with null or duplicate ids
    are treated as separate documents.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_byte_level(definition)
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    tokenize = partial(_tokenize_and_split, broadcast_definition, capacity, end_id)
    return map_text_chunks(texts, tokenize, PIECE_SCHEMA, TOKENIZE_CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both 0-based and without gaps.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are passed
    through, so drop `token_ids` first if only the assignments are needed. Ties between pieces of
    equal length are broken by a hash of their ids. Empty input yields no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy("length").count().collect())
    patterns = pack_histogram(counts, capacity)
    # Safe to broadcast: the capacity bounds the number of patterns and therefore of slots.
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(patterns)))
    return (
        _rank_within_length(pieces, counts)
        .join(slots, "length")
        .filter("_rank >= _from AND _rank < _until")
        .select(
            "_piece.*",
            expr("_first_sequence + (_rank - _from) div _copies").alias("sequence_id"),
            expr("_first_offset + (_rank - _from) % _copies * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `token_ids`, `doc_ids` and `lengths`."""
    ordered = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(ordered.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, chunks: Batches
) -> Batches:
    encoder = shared_encoder(definition.value)
    for chunk in chunks:
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE)
        n_tokens = np.diff(offsets) + 1
        n_splits, remainder = np.divmod(n_tokens - 1, capacity)
        row_idx, piece_idx = enumerate_runs(n_splits + 1)
        ends = remainder[row_idx] + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
            }
        )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return each `_piece` with its `length` and 0-based `_rank` among pieces of that length.

    Lengths can be heavily skewed, so each is salted in proportion to its row count. The rank is
    the row number within the salted group plus the total size of the preceding groups.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = max(1, sum(counts.values()) / (SALTS_PER_PARTITION * n_partitions))
    n_groups = [
        math.ceil(counts.get(n, 0) / group_size)
        for n in range(max(counts, default=0) + 1)
    ]
    n_salts = from_json(lit(str(n_groups)), "array<int>")[col("length")]
    piece_hash = xxhash64("doc_id", "piece")
    salted = pieces.select(
        "length",
        pmod(piece_hash, n_salts).alias("salt"),
        piece_hash.alias("order"),
        struct("*").alias("_piece"),
    )
    group_offsets = _with_group_offsets(salted.groupBy("length", "salt").count())
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    return (
        salted.withColumn("in_group", rank_in_group)
        .join(group_offsets, ["length", "salt"])
        .select("_piece", "length", (col("before") + col("in_group")).alias("_rank"))
    )


def _with_group_offsets(groups: DataFrame) -> DataFrame:
    """Add `before`, each group's starting rank within its length, using a two-level prefix sum."""

    def prefix_sum(order_col: str, *keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_col)) - col(
            "count"
        )

    keys = ["length", "run"]
    groups = groups.withColumn("run", floor(col("salt") / SALTS_PER_PARTITION))
    run_counts = groups.groupBy(keys).agg(F.sum("count").alias("count"))
    starts = run_counts.select(*keys, prefix_sum("run", "length").alias("start"))
    return groups.join(starts, keys).withColumn(
        "before", col("start") + prefix_sum("salt", *keys)
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table of the rank range, first sequence and offset per pattern and length."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for n_sequences, copies_by_length in patterns:
        offset = 0
        for length, copies in copies_by_length.items():
            rank_range = n_assigned[length], n_assigned[length] + n_sequences * copies
            rows.append((length, *rank_range, copies, first_sequence, offset))
            n_assigned[length] = rank_range[1]
            offset += copies * length
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
