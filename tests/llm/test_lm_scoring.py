"""Tests for LM scoring: baseline scores against reference counts, and mixer predictions."""

import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tallyhouse.llm import context_counts, context_mixing, lm_scoring, queries
from tallyhouse.llm.lm_scoring import score_documents, train_mixer
from tallyhouse.llm.support.words import blank_separated
from tallyhouse.llm.symbol_runs import Counts, Runs
from tallyhouse.scratch import Scratch
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    read_table_rows,
)

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
TRAINING_TEXTS = [" ".join(generate_words(Random(seed), 150)) for seed in range(60)]


def tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def reference_baseline(ids, texts, train_texts) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in zip(ids, texts):
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return rows


@pytest.fixture(scope="module")
def mixer(spark):
    with Scratch(spark) as scratch:
        return train_mixer(
            make_documents(spark, []), make_documents(spark, TRAINING_TEXTS), scratch
        )[0]


def reference_contexts(alphabet, text: str | None) -> list[tuple[list[tuple], int]]:
    result, history, prev_word = [], (0,) * 5, ()
    for token in tokenize(text):
        codes = alphabet.codes[list(token + b" " if token else b"\xff")]
        word = ()
        for symbol in (codes[codes != 0xFF] & 15).tolist():
            result.append(
                (
                    list(enumerate([history[-3:], history, word, (prev_word, word)])),
                    symbol,
                )
            )
            history = (*history[1:], symbol)
            word = (*word, symbol)
        prev_word = word
    return result


def reference_counts(alphabet, train_texts) -> dict[tuple, list[int]]:
    counts = defaultdict(lambda: [0] * 16)
    for text in train_texts:
        for contexts, symbol in reference_contexts(alphabet, text):
            for context in contexts:
                counts[context][symbol] += 1
    return counts


def reference_logits(symbol_counts: list[int], symbol: int) -> int:
    bit_logits = []
    for width in (8, 4, 2, 1):
        low = symbol - symbol % (2 * width)
        zeros, ones = (
            sum(symbol_counts[start : start + width]) + 0.3
            for start in (low, low + width)
        )
        bit_logits.append(max(-127, min(127, round(16 * math.log(ones / zeros)))))
    return np.array(bit_logits, np.int8).view(np.int32)[0]


def reference_inputs(
    alphabet, texts, train_texts
) -> tuple[context_mixing.Lanes, np.ndarray]:
    counts = reference_counts(alphabet, train_texts)
    width = context_mixing.LANE_SYMBOLS
    lanes = alphabet.lanes(blank_separated(pa.array(texts)))
    remaining = [reference_contexts(alphabet, text) for text in texts]
    lane_contexts = []
    for text_index in lanes.texts:
        lane_contexts.append(remaining[text_index][:width])
        del remaining[text_index][:width]
    steps = [
        lane[step]
        for step in range(width)
        for lane in lane_contexts
        if step < len(lane)
    ]
    logits = [
        [reference_logits(counts[c], symbol) for c in contexts]
        for contexts, symbol in steps
    ]
    return lanes, np.array(logits, np.int32).T.copy()


def bits(mixer, *texts: str) -> np.ndarray:
    return mixer.bits(*reference_inputs(mixer.alphabet, texts, TRAINING_TEXTS))


def test_distributed_scores_match_single_pass_reference(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", 8000)
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 5000)
    # Synthetic data: reversed words produce unseen contexts, and a long word spans multiple lanes.
    texts = [
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[1][::-1],
        f"a {'größe' * 150} b",
        "",
        None,
        TRAINING_TEXTS[0],
    ]
    train_texts = [*TRAINING_TEXTS, texts[2], TRAINING_TEXTS[0]]
    input_dfs = make_documents(spark, texts), make_documents(spark, train_texts)
    with Scratch(spark) as scratch:
        mixer = train_mixer(*input_dfs, scratch)[0]
    expected = mixer.bits(
        *reference_inputs(mixer.alphabet, texts, train_texts)
    ) * -math.log10(2)
    scores = collect_by_id(score_documents(*input_dfs))
    assert [scores[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected
    )


def test_multi_wave_scoring_matches_single_wave_and_cleans_up_shuffles_and_tables(
    spark, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in manager.localDirsString()
            for file in Path(local_dir).rglob("*.data")
        }

    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 20_000)
    input_dfs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *TRAINING_TEXTS]
    ), make_documents(spark, TRAINING_TEXTS[:40])
    single_wave_scores = collect_by_id(score_documents(*input_dfs))
    monkeypatch.setattr(lm_scoring, "WAVE_BATCHES", 2, raising=False)
    files_before = list_shuffle_files()
    tables_before = spark.catalog.listTables()
    multi_wave_df = score_documents(*input_dfs)
    assert (
        list_shuffle_files() <= files_before
        and spark.catalog.listTables() == tables_before
    )
    assert collect_by_id(multi_wave_df) == single_wave_scores


def test_batch_runs_are_emitted_once_for_counting_tuning_and_scoring(
    spark, monkeypatch
):
    emitted_rows = spark.sparkContext.accumulator(0)
    original_counted_runs = context_counts._counted_runs

    def count_rows(batches):
        for batch in batches:
            emitted_rows.add(len(batch))
            yield batch

    def counted_runs_spy(*args):
        return original_counted_runs(*args).mapInArrow(
            count_rows, context_counts.RUNS_SCHEMA
        )

    monkeypatch.setattr(context_counts, "_counted_runs", counted_runs_spy)
    monkeypatch.setattr(lm_scoring, "WAVE_BATCHES", 2)
    score_documents(
        make_documents(spark, TRAINING_TEXTS),
        make_documents(spark, TRAINING_TEXTS[:40]),
    )
    assert emitted_rows.value == lm_scoring.MIN_BATCHES


@pytest.mark.parametrize(
    ("column", "only_training"), [("of_all", False), ("of_others", True)]
)
def test_shard_lookup_from_stored_state_matches_lookup_from_runs(column, only_training):
    def compute_runs(batches: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(
            context_counts._count_batch_runs(alphabet, 1, batch)
            for batch in batches
            if batch
        )

    alphabet = context_mixing.Alphabet.by_frequency(np.zeros(256))
    # Synthetic data: an empty text produces large gaps, and a repeated word produces large counts.
    texts = [
        ["", ""],
        ["ba " * 300, "ko"],
        *(TRAINING_TEXTS[i : i + 2] for i in range(30)),
    ]
    batches = [
        pa.table({"batch": [i, i], "text": batch_texts, "trains": [i % 3 != 2, False]})
        for i, batch_texts in enumerate(texts)
    ]
    wave_states = []
    for wave in range(16):
        wave_runs = compute_runs(batches[2 * wave : 2 * wave + 2])
        wave_states.append(
            context_counts._merge_shard_counts(wave_runs, *wave_states[-1:], wave=wave)
        )
    totals_only = context_counts._merge_shard_counts(
        wave_runs[:0], wave_states[-1], wave=15
    )
    train_runs = compute_runs([batch.filter(batch["trains"]) for batch in batches])
    query_runs = train_runs if only_training else compute_runs(batches)
    expected = context_counts._lookup_shard_logits(
        query_runs, context_counts._merge_shard_counts(train_runs), [column]
    )
    stored_state = pa.concat_tables([*wave_states, totals_only])
    assert (
        context_counts._lookup_shard_logits(
            stored_state, totals_only, [column], only_training
        )
        == expected
    )
    assert (
        context_counts._lookup_shard_logits(totals_only, totals_only, [column])
        == expected[:0]
    )


def test_shard_size_does_not_grow_with_wave_count(spark, monkeypatch):
    def get_max_shard_size(n_waves: int) -> int:
        texts = TRAINING_TEXTS[: 3 * n_waves]
        monkeypatch.setattr(lm_scoring, "_in_waves", lambda df, *_: [df] * n_waves)
        totals_patch = patch.object(lm_scoring, "context_totals")
        with totals_patch as mock_totals, patch.object(lm_scoring, "_tuned"), Scratch(
            spark
        ) as scratch:
            train_mixer(
                make_documents(spark, []), make_documents(spark, texts), scratch
            )
        _, alphabet, n_shards = mock_totals.call_args.args
        batch = pa.table(
            {"batch": [0] * len(texts), "text": texts, "trains": [True] * len(texts)}
        )
        return max(
            map(
                len,
                context_counts._count_batch_runs(alphabet, n_shards, batch)[
                    "cells"
                ].to_pylist(),
            )
        )

    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 1000)
    assert get_max_shard_size(16) <= get_max_shard_size(4)


def test_each_batch_in_a_wave_runs_in_a_separate_task(spark, monkeypatch):
    def get_task_id(*_) -> pa.Table:
        return pa.table({"task": [TaskContext.get().taskAttemptId()]})

    monkeypatch.setattr(lm_scoring, "MIN_BATCHES", 8)
    monkeypatch.setattr(lm_scoring, "WAVE_BATCHES", 4)
    with patch.object(lm_scoring, "_tuned"), Scratch(spark) as scratch:
        _, read_corpus = train_mixer(
            make_documents(spark, []), make_documents(spark, TRAINING_TEXTS), scratch
        )
        task_ids = read_corpus("of_all", get_task_id, "task bigint").collect()
    assert len(set(task_ids)) == len(task_ids) == 8


def test_stored_counts_are_smaller_than_input_runs():
    batch = pa.table(
        {"batch": [0], "text": [" ".join(TRAINING_TEXTS)], "trains": [True]}
    )
    runs = context_counts._count_batch_runs(
        context_mixing.Alphabet.by_frequency(np.zeros(256)), 1, batch
    )
    assert context_counts._merge_shard_counts(runs).nbytes < 0.8 * runs.nbytes


def test_counts_of_any_size_stay_exact_after_serialization_and_merge():
    def round_trip(counts: Counts) -> Counts:
        return Counts.expanded(**counts.compact())

    cells = np.array([16, 17, 32, 47, 48, 64], np.uint64)
    existing_counts = Counts.of(
        Runs.single(cells[1:]), np.array([0, 254, 255, 256, 2**40])
    )
    new_counts = Counts.of(Runs.single(cells[[5, 2, 0]]), np.array([1, 1, 254]))
    expected = Counts.of(
        Runs.single(cells), np.array([254, 0, 255, 255, 256, 2**40 + 1])
    )
    assert all(
        map(
            np.array_equal,
            round_trip(new_counts.plus(round_trip(existing_counts))),
            expected,
        )
    )


def test_run_deduplication_distinguishes_hashes_differing_in_low_bits():
    rng = Random(1)
    pairs = [
        (2**63 + rng.randrange(200), rng.randrange(3) << 28 | 1) for _ in range(2000)
    ]
    cells, tails = zip(*pairs)
    runs, inverse_indices = Runs(
        np.array(cells, np.uint64), np.array(tails, np.uint32)
    ).unique()
    unique_pairs = list(zip(runs.cells.tolist(), runs.tails.tolist()))
    assert (
        unique_pairs == sorted(set(pairs))
        and [unique_pairs[i] for i in inverse_indices] == pairs
    )


def test_leave_one_out_logits_use_only_other_batches():
    # Synthetic data: words with long common prefixes, in both training and scoring-only texts.
    held_out_texts = [
        f"{TRAINING_TEXTS[0]} ba kolamonepuri",
        "ba kolamonepuso kolamoneti",
        TRAINING_TEXTS[0][::-1],
    ]
    other_texts = [*TRAINING_TEXTS[1:9], "ba kolamonepuri kolamonepura"]
    byte_counts = context_mixing.count_bytes(blank_separated(pa.array(other_texts)))
    alphabet = context_mixing.Alphabet.by_frequency(byte_counts)
    batches = [
        pa.table(
            {"batch": [0] * 3, "text": held_out_texts, "trains": [True, False, False]}
        ),
        pa.table({"batch": [1] * 9, "text": other_texts, "trains": [True] * 9}),
    ]
    runs = pa.concat_tables(
        context_counts._count_batch_runs(alphabet, 1, batch) for batch in batches
    )
    packed_logits = context_counts._lookup_shard_logits(
        runs, context_counts._merge_shard_counts(runs)
    )["of_others"][0]
    lanes, expected = reference_inputs(alphabet, held_out_texts, other_texts)
    _, actual = context_mixing.context_cells(
        lanes, np.frombuffer(packed_logits.as_py(), np.int32)
    )
    assert np.array_equal(actual, expected)


def test_context_cells_peak_memory_is_a_small_multiple_of_index_size():
    words = blank_separated(
        pa.array([" ".join(generate_words(Random(seed), 500)) for seed in range(300)])
    )
    lanes = context_mixing.Alphabet.by_frequency(
        context_mixing.count_bytes(words)
    ).lanes(words)
    tracemalloc.start()
    try:
        _, cell_indices = context_mixing.context_cells(lanes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3.5 * cell_indices.nbytes


def test_batch_emits_under_half_a_counted_cell_per_byte_of_unique_bigrams():
    # Synthetic data: long words in random order, so nearly every bigram is unique.
    words = [Random(seed).randbytes(8).hex() for seed in range(300)]
    texts = pa.array([" ".join(Random(1).choices(words, k=20_000))])
    byte_counts = context_mixing.count_bytes(blank_separated(texts))
    batch = pa.table({"batch": [0], "text": texts, "trains": [True]})
    runs = context_counts._count_batch_runs(
        context_mixing.Alphabet.by_frequency(byte_counts), 1, batch
    )
    assert runs.nbytes < (8 + 4) / 2 * texts.nbytes


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark):
    # Synthetic data: noise with a few hundred thousand contexts, plus a text using different bytes.
    noise = [Random(seed).randbytes(4000).hex(" ", 4) for seed in range(40)]
    alphabet = lm_scoring.learn_alphabet(make_documents(spark, noise))
    rows = [(0, text, True) for text in noise] + [(1, "zw" * 300, False)]
    batches_df = spark.createDataFrame(
        rows, "batch bigint, text string, trains boolean"
    )
    logit_rows = (
        context_counts.compute_context_logits(batches_df, alphabet, 3)
        .filter("batch = 1")
        .collect()
    )
    logits = np.frombuffer(b"".join(row.of_all for row in sorted(logit_rows)), np.int32)
    lanes, expected = reference_inputs(alphabet, ["zw" * 300], noise)
    actual = logits[context_mixing.context_cells(lanes)[1]]
    assert np.array_equal(actual, expected)
    # The only word contexts seen in training are the start of the word and the end of the text.
    assert np.count_nonzero(actual[2:]) < 10


def test_large_counts_do_not_overflow_in_total_or_leave_one_out_logits():
    cells = np.array([16, 17], np.uint64).tobytes()
    max_count = 2**32 - 1
    counts = [[max_count, 0], [max_count, max_count], [max_count, 1]]
    packed_counts = [
        np.array(batch_counts, np.uint32).tobytes() for batch_counts in counts
    ]
    runs = {
        "batch": [0, 1, 2],
        "shard": [0] * 3,
        "cells": [cells] * 3,
        "counts": packed_counts,
    }
    total = np.sum(counts, axis=0)
    for batch_counts, row in zip(
        counts, context_counts._lookup_shard_logits(pa.table(runs)).to_pylist()
    ):
        for column, symbol_counts in [
            ("of_all", total),
            ("of_others", total - batch_counts),
        ]:
            expected = [
                reference_logits(symbol_counts.tolist(), symbol) for symbol in (0, 1)
            ]
            assert np.frombuffer(row[column], np.int32).tolist() == expected


def test_shard_merge_and_lookup_handle_empty_runs_or_totals():
    batch = pa.table({"batch": [0], "text": [TRAINING_TEXTS[0]], "trains": [True]})
    runs = context_counts._count_batch_runs(
        context_mixing.Alphabet.by_frequency(np.zeros(256)), 1, batch
    )
    totals = context_counts._merge_shard_counts(runs)
    assert context_counts._merge_shard_counts(runs[:0], totals) == totals
    assert context_counts._merge_shard_counts(runs, totals[:0]) == totals
    assert context_counts._lookup_shard_logits(
        runs, totals
    ) == context_counts._lookup_shard_logits(runs)
    assert len(context_counts._lookup_shard_logits(runs[:0], totals)) == 0
    assert set(
        context_counts._lookup_shard_logits(runs, totals[:0], ["of_all"])["of_all"][
            0
        ].as_py()
    ) == {0}


def test_alphabet_and_initial_weights_are_learned_from_long_documents(spark):
    train_df = make_documents(spark, [f"zyzzy {n} " * 35_000 for n in range(4)])
    with Scratch(spark) as scratch:
        trained = train_mixer(make_documents(spark, []), train_df, scratch)[0]
    untuned = context_mixing.ContextMixer(trained.alphabet)
    assert trained.alphabet.codes[ord("z")].tolist() == [0, 0xFF, 0xFF, 0xFF]
    assert (
        not np.allclose(trained.weights, untuned.weights) and trained.corrections.any()
    )


def test_next_symbol_probabilities_sum_to_one(mixer):
    lane, logits = reference_inputs(
        mixer.alphabet, [TRAINING_TEXTS[0][:80]], TRAINING_TEXTS
    )
    symbols = np.repeat(lane.symbols, 17, axis=1)
    logits = np.repeat(logits, 17, axis=1)[:, :-1]
    symbols[-1, :16] = np.arange(16)
    counts = reference_counts(mixer.alphabet, TRAINING_TEXTS)
    contexts, _ = reference_contexts(mixer.alphabet, TRAINING_TEXTS[0][:80])[-1]
    logits[:, -16:] = [
        [reference_logits(counts[c], symbol) for symbol in range(16)] for c in contexts
    ]
    lengths = lane.lengths[0] - (np.arange(17) == 16)
    lanes = context_mixing.Lanes(
        symbols, lengths, np.arange(17), lane.carried.repeat(17, axis=1)
    )
    costs, *_ = mixer._read(lanes, logits, pace=1)
    assert (2 ** (costs[16] - costs[:16])).sum() == pytest.approx(1, abs=1e-4)


def test_in_distribution_text_costs_fewer_bits_and_scores_are_independent(mixer):
    unseen_text = " ".join(generate_words(Random(-99), 400))
    shuffled_text = "".join(Random(1).sample(unseen_text, len(unseen_text)))
    batch_bits = bits(
        mixer, shuffled_text, unseen_text, "", unseen_text.upper().replace(" ", "\n ")
    )
    assert (
        batch_bits[1] < 0.5 * batch_bits[0] and batch_bits[1] / len(unseen_text) < 2.6
    )
    assert batch_bits[1] == batch_bits[3] == pytest.approx(bits(mixer, unseen_text)[0])


def test_mixer_adapts_online_to_out_of_distribution_text(mixer, monkeypatch):
    reversed_text = " ".join(word[::-1] for word in generate_words(Random(1), 120))
    adaptive_bits = bits(mixer, reversed_text)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    assert adaptive_bits < 0.9 * bits(mixer, reversed_text)


@pytest.mark.parametrize("n_training", [0, 15])
def test_baseline_matches_reference_on_edge_cases_when_most_words_are_joined(
    spark, n_training
):
    texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:5], *TRAINING_TEXTS[4:8]]
    ids = [None, None, *range(12), *range(11, 15)]
    corpus_df = make_documents(spark, texts, ids)
    train_df = make_documents(spark, texts[:n_training])
    scores_df = score_documents(corpus_df, train_df, frequent_words=5)
    assert_rows(
        scores_df.select(BASE_COLUMNS),
        reference_baseline(ids, texts, texts[:n_training]),
    )
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scores_df.collect()
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(
        make_documents(spark, []), make_documents(spark, [None])
    ).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, small_data):
    ids, texts = zip(
        *[
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_data, "documents")
        ]
    )
    held_out_ids = {
        doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [
        text for doc_id, text in zip(ids, texts) if doc_id not in held_out_ids
    ]
    scores_df = queries.document_perplexity_scores(spark, small_data)
    assert_rows(
        scores_df.select(BASE_COLUMNS), reference_baseline(ids, texts, train_texts)
    )
    held_out_rows = scores_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert np.median([row.bits_per_byte for row in held_out_rows]) < 2.6
