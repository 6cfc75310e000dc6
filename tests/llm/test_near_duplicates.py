"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections.abc import Sequence
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.minhash import MinHash, intersection_sizes
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tallyhouse.llm.support.arrays import to_matrix
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    read_table_rows,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(
    texts: Sequence[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    components = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        ):
            low, high = sorted(components[[i, j]])
            components[components == high] = low
    return [
        (i, len(shingle_sets[i]), root_id, i == root_id)
        for i, root_id in enumerate(components.tolist())
    ]


def apply_random_edits(words: list[str], rng: Random, n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    rng, minhash = Random(1), MinHash(bits=bits)
    originals = [generate_words(rng, 200) for _ in range(200)]
    copies = [
        apply_random_edits(words, rng, i % 40) for i, words in enumerate(originals)
    ]
    left, right = ([" ".join(words) for words in side] for side in (originals, copies))
    sketches = [minhash.sketches(pa.array(side)) for side in (left, right)]
    signatures = [to_matrix(side.field("signature")) for side in sketches]
    estimates = minhash.estimate(minhash.differing_hashes(*signatures))
    shingle_pairs = zip(map(shingles, left), map(shingles, right))
    errors = estimates.diagonal() - [len(a & b) / len(a | b) for a, b in shingle_pairs]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.07
    assert abs(estimates[~np.eye(200, dtype=bool)].mean()) < 0.005


def test_intersection_sizes_across_multiple_column_blocks(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.minhash.CELLS_AT_ONCE", 50)
    sets = [Random(i).sample(range(60), 5 * i) for i in range(10)]
    expected = [[len({*a} & {*b}) for b in sets[4:]] for a in sets[:4]]
    assert (
        intersection_sizes(pa.array(sets[:4]), pa.array(sets[4:])).tolist() == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_group_near_threshold_transitive_chain_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.near_duplicates.BLOCK_DOCUMENTS", 16)
    rng = Random(2)
    original = generate_words(rng, 150)
    chain = [generate_words(rng, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    group = [apply_random_edits(original, rng, rng.randint(0, 4)) for _ in range(200)]
    texts = [" ".join(words) for words in group + chain] + EDGE_CASE_TEXTS * 2
    texts += ["A  b", "a\nB", "É", "é"]
    rng.shuffle(texts)
    result_df = near_duplicates(make_documents(spark, texts), MinHash(threshold=0.85))
    assert_rows(result_df, brute_force_deduplicate(texts, 85))


def test_finds_duplicates_among_documents_that_match_no_bucket_representative(spark):
    # The distractors come first, so they become the bucket representatives for the last texts,
    # but their similarity to those texts is below the threshold.
    minhash = MinHash(threshold=0.8)
    words = [f"w{n}" for n in range(104)]
    distractors = [words + generate_words(Random(seed), 40) for seed in range(30)]
    texts = [
        " ".join(doc_words)
        for doc_words in [*distractors, words, words[:84], words[21:]]
    ]
    expected = brute_force_deduplicate(texts, 80)
    assert [row[2] for row in expected[-3:]] == [30, 30, 32]
    assert_rows(near_duplicates(make_documents(spark, texts), minhash), expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = ["a b", "a b", "A B", "a b", None, None, "c"]
    ids = [5, 5, 7, None, 8, 9, -1]
    corpus_df = make_documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(deduplicated_df.select("doc_id"), [(5,), (None,), (8,), (9,), (-1,)])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_deduplication(spark, medium_data):
    rows = sorted(
        read_table_rows(medium_data, "documents"), key=lambda row: row["doc_id"]
    )
    expected = brute_force_deduplicate([row["text"] for row in rows], 85)
    assert_rows(queries.near_duplicate_groups(spark, medium_data), expected)
