"""Test benchmark leak detection and check retrieval against brute force, using synthetic items."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries, wand
from tallyhouse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    read_table_rows,
    add_conflicting_columns,
)

ITEMS = {"item_id": "bigint", "question": "string", "answer": "string"}
TEXT_ITEMS = {"item_id": "bigint", "text": "string"}


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(Random(seed), n_words))


@pytest.mark.parametrize("threshold", [0.5, 2.0, 4.0])
def test_block_max_wand_matches_brute_force_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "BOUNDS_AT_ONCE", 2000)
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 81) ** 0.7
    weights = rng.random((203, 80)) * (1.01 - term_probs)
    weights *= rng.random((203, 80)) < term_probs
    query_mask = rng.random((150, 80)) < rng.random((150, 1)) * 0.7
    entries, terms = weights.nonzero()
    index = wand.InvertedIndex(terms, entries, weights[entries, terms])
    hits = np.array(
        list(index.search(query_mask.nonzero()[1], query_mask.sum(1), threshold))
    )
    scores = query_mask @ weights.T
    assert hits[:, :2].tolist() == np.argwhere(scores >= threshold).tolist()
    assert hits[:, 2] == pytest.approx(scores[scores >= threshold])


def test_finds_leaks_regardless_of_position_or_sharding(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 8)
    long_question = generate_text(3, 300)
    items = [(1, question, answer), (1, question, answer), (2, long_question, None)]
    items += [
        (3, None, generate_text(4, 12)),
        (4, "too short", "yes"),
        (None, None, None),
    ]
    items += [
        (i, generate_text(i, 25), generate_text(i + 100, 5)) for i in range(10, 40)
    ]
    first_half = " ".join(question.split()[:15])
    reordered = " ".join(sorted(question.split()))
    texts = [
        f"{generate_text(50, 20_000)} {question.upper().replace(' ', ', ')}\nAnswer: {answer}",
        f"{generate_text(51, 115)} {question} {generate_text(52, 100)}",
        f"{first_half} {answer}",
        f"{generate_text(53, 70)} {long_question} {generate_text(4, 12)}",
        first_half,
        " ".join(question.split()[:12]),
        answer,
        f"{reordered} {answer}",
        "too short yes",
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = make_documents(spark, texts)
    benchmark_df = add_conflicting_columns(make_df(spark, ITEMS, items))
    leaks_df = find_leaks(corpus_df, benchmark_df)
    expected = [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (2, 1, 0.5, 1.0), (3, 2, 1.0, 0.0)]
    assert_rows(leaks_df.drop("score"), [*expected, (3, 3, 1.0, 0.0), (4, 1, 0.5, 0.0)])
    assert_rows(
        find_leaks(corpus_df, benchmark_df, shard_words=500),
        collect_sorted_rows(leaks_df),
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df, shard_words=500)
    assert sorted(collect_by_id(clean_df)) == list(range(5, len(texts)))


def test_flags_long_verbatim_match_regardless_of_item_coverage(spark):
    short_item = generate_text(1, 59).split()
    long_item = generate_text(2, 400).split()
    excerpts = [
        short_item[:31],
        short_item[-31:],
        long_item[50:250],
        long_item[55:68],
        long_item[-13:],
    ]
    texts = [
        f"{generate_text(60 + i, 70 * i)} {' '.join(excerpt)}"
        for i, excerpt in enumerate(excerpts)
    ]
    # A match must not span document boundaries.
    texts += [" ".join(long_item[55:67]), " ".join(long_item[67:79])]
    corpus_df = make_documents(spark, texts).coalesce(1)
    benchmark_df = make_df(
        spark, TEXT_ITEMS, [(1, " ".join(short_item)), (2, " ".join(long_item))]
    )
    leaks_df = find_leaks(corpus_df, benchmark_df).select("doc_id", "item_id")
    assert_rows(leaks_df, [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2)])
    assert sorted(collect_by_id(drop_contaminated(corpus_df, benchmark_df))) == [5, 6]


def test_drop_contaminated_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    item = generate_text(1, 20)
    texts = [item, "clean", item, "clean", "clean", None]
    corpus_df = make_documents(spark, texts, [None, None, 1, 1, 1, 2])
    clean_df = drop_contaminated(corpus_df, make_df(spark, TEXT_ITEMS, [(None, item)]))
    assert (
        clean_df.columns == corpus_df.columns
        and "Exchange" not in get_physical_plan(clean_df)
    )
    assert_rows(
        clean_df.select("doc_id", "text"),
        [(None, "clean"), *[(1, "clean")] * 2, (2, None)],
    )


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, []),
        make_df(spark, TEXT_ITEMS, [(1, generate_text(1, 20))]),
    ).isEmpty()
    report_df = contamination_report(
        make_documents(spark, ["a", "b"], [0, None]), make_df(spark, ITEMS, [])
    )
    flags_df = report_df.select("doc_id", "contaminated", "n_items")
    assert_rows(flags_df, [(0, False, 0), (None, None, 0)])


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, medium_data
):
    items = [row["text"].split() for row in read_table_rows(medium_data, "benchmark")]
    ngrams = {tuple(words[i : i + 8]) for words in items for i in range(len(words) - 7)}
    report = collect_by_id(queries.benchmark_contamination(spark, medium_data))
    assert sum(row.contaminated for row in report.values()) > 10
    for document in read_table_rows(medium_data, "documents"):
        words, flagged = (
            document["text"].split(),
            report[document["doc_id"]].contaminated,
        )
        if any(" ".join(item) in " ".join(words) for item in items):
            assert flagged
        elif flagged:
            assert any(tuple(words[i : i + 8]) in ngrams for i in range(len(words)))
