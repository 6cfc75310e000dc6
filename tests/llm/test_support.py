"""Tests for the shared utilities against pure-Python reference implementations."""

import re
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, greatest, lit

from tallyhouse.llm.support import words
from tallyhouse.llm.support.columns import running_maxima, running_totals
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.samples import sample_by_hash, fit_on_sample
from tallyhouse.llm.support.tiles import build_tiles
from tallyhouse.scratch import Scratch
from tests.compare import assert_rows
from tests.llm.corpus import make_documents

TEXTS = st.lists(st.text("aAbZ09 \t\n\x0b\0.é É漢😀́—", max_size=40), min_size=1)


def to_nested_lists(spans: words.WordSpans) -> list[list[str]]:
    strings = spans.strings(np.arange(len(spans.starts))).to_pylist()
    hashes = spans.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))
    return [strings[start:end] for start, end in zip(spans.first, spans.first[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    column = pa.array(["skipped", *texts])[1:]
    for split, lower, pattern in [
        (words.blank_separated, pc.ascii_lower, "[^ \t-\r]+"),
        (words.alphanumeric, pc.utf8_lower, "[abz09é漢́]+"),
        (words.alphabetic, pc.utf8_lower, "[abzé漢́]+"),
    ]:
        assert to_nested_lists(split(column)) == [
            re.findall(pattern, t) for t in lower(column).to_pylist()
        ]


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999,
        "a" * 998 + "b",
    ]
    assert len(set(words.blank_separated(pa.array(texts)).hashes())) == 4


def test_running_totals_and_maxima_across_block_boundaries(spark):
    arrays = [Random(n).choices(range(1000), k=n) for n in (0, 1, 127, 128, 129, 700)]
    df = spark.createDataFrame(pa.table({"numbers": arrays}))
    assert_rows(
        df.select(running_totals(col("numbers")), running_maxima(col("numbers"))),
        [
            (list(accumulate([0, *values])), list(accumulate([0, *values], max)))
            for values in arrays
        ],
    )


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, node) for node in range(50)],
        (7, 99),
        (200, 200),
    ]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "id long, other long"), scratch
        )
        expected_star = [(node, 0) for node in [*range(1, 50), 99]]
        assert_rows(
            components_df, expected_star + [(node, 100) for node in range(101, 160)]
        )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(600).withColumn("bucket", greatest(lit(49), floor(col("id") / 10)))
    with Scratch(spark) as scratch:
        tiles_df = build_tiles(df.filter("id % 4 = 0"), df, lit(1 / 40), scratch)
        tiles = tiles_df.select("left.id", "right.id").collect()
    assert max(len(side) for tile in tiles for side in tile) < 80
    assert sorted((a, b) for left, right in tiles for a in left for b in right) == [
        (a, b)
        for a in range(0, 600, 4)
        for b in range(600)
        if max(49, a // 10) == max(49, b // 10)
    ]


def test_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    corpus_df = make_documents(spark, ["x" * 10] * 30 + ["x" * 1000])
    ids_df = corpus_df.select("doc_id")
    assert len(fit_on_sample(corpus_df, sample_by_hash(ids_df, 5), 10_000)) == 5
    assert (
        fit_on_sample(corpus_df, sample_by_hash(ids_df, 99), 75)["text"].to_pylist()
        == ["x" * 10] * 7
    )
