"""Tests for tokenization against the reference tokenizer, and packing against exhaustive search."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from tallyhouse.llm.tokenizing import WordwiseEncoder
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    add_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = WordwiseEncoder(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))


def token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_chunks(text: str | None, capacity: int) -> list[tuple]:
    ids = np.array([*token_ids(text), 0], "<u4")
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (i, start, end - start, ids[start:end].tobytes()) for i, (start, end) in spans
    ]


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    next_states = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate([*rooms, capacity])
        if free_space >= lengths[0]
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
    )


def get_sequence_lengths(chunks: list) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


FRAGMENTS = [
    *" \n\t  \x1c\x85'.a1é😀",
    ",",
    "'s",
    "word",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(token_ids, texts))


@given(st.lists(st.integers(3, 24), max_size=10))
@settings(deadline=None, max_examples=500)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 30)
    bins = [
        list(Counter(pattern).elements())
        for n_bins, pattern in fixed_patterns
        for _ in range(n_bins)
    ]
    remaining = tuple(Counter(remaining_counts).elements())
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert sorted([*sum(bins, []), *remaining]) == sorted(lengths)
    assert len(bins) + fewest_bins(remaining[::-1], 30) == fewest_bins(
        tuple(sorted(lengths))[::-1], 30
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    patterns = best_fit_decreasing(Counter(lengths), 20)
    actual = [
        sum(Counter(pattern).elements())
        for n_bins, pattern in patterns
        for _ in range(n_bins)
    ]
    assert sorted(actual) == sorted(bin_loads)


def test_dominance_reduction_packs_singles_pairs_and_triples_at_scale():
    count = 10**12
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {12: count, 9: count, 4: 4 * count}, 13
    )
    assert (fixed_patterns, remaining_counts) == (
        [(count, {12: 1}), (count, {9: 1, 4: 1}), (count, {4: 3})],
        {},
    )


def test_packing_round_trips_edge_case_documents_and_skewed_lengths(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, *["same"] * 300]
    ids = [None, 1, 1, *range(3, len(texts))]
    chunks_df = packing.split_into_pieces(
        make_documents(spark, texts, ids), TOKENIZER_FILE, capacity=64
    )
    packed_df = packing.pack_pieces(add_conflicting_columns(chunks_df), capacity=64)
    expected = [
        (doc_id, *chunk)
        for doc_id, text in zip(ids, texts)
        for chunk in reference_chunks(text, 64)
    ]
    assert_rows(packed_df.select(chunks_df.columns), expected)
    rows = packed_df.collect()
    assert max(get_sequence_lengths(rows)) == 64
    assembled_df = packing.assemble_sequences(packed_df)
    sequences = dict(assembled_df.select("sequence_id", "token_ids").collect())
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_empty_input_returns_no_sequences_and_invalid_input_raises(spark):
    corpus_df = make_documents(spark, [])
    assert packing.pack_pieces(
        packing.split_into_pieces(corpus_df, TOKENIZER_FILE)
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        packing.split_into_pieces(corpus_df, str(TOKENIZER_DIR / "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_histogram({9: 1}, 8)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, medium_data):
    rows = queries.packed_sequences(spark, medium_data).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (document["doc_id"], *chunk[:3], zlib.crc32(chunk[3]))
        for document in read_table_rows(medium_data, "documents")
        for chunk in reference_chunks(document["text"], 2048)
    )
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
    )
