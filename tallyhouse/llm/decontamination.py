"""Detect training documents that contain benchmark items.

Spark builds a BM25 index over the benchmark questions. Each document is split into overlapping
passages that are used as queries, and block-max WAND retrieves every index entry whose normalized
score meets a threshold. Each candidate is then verified by its n-gram overlap with the question and
the answer. A long exact n-gram match is a leak on its own. Such a match can score arbitrarily low
if its words are common, so all long n-grams are looked up by hash. The index is broadcast in shards
of bounded size, so the corpus is scanned without a shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.support.arrays import (
    GOLDEN_RATIO_64,
    enumerate_runs,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    to_list_array,
)
from tallyhouse.llm.support.batches import (
    Batches,
    make_arrow_udf,
    map_text_chunks,
    map_text_column,
)
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.words import alphanumeric
from tallyhouse.llm.wand import InvertedIndex
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch

K1, B = 1.2, 0.75
# Longer questions are split into multiple index entries. Passages are twice this length and overlap
# by half, so a copy of an entry is always fully contained in one passage.
ENTRY_WORDS = 64
# An item's word counts as matched if it is in an n-gram of this size that the document also has.
NGRAM_SIZE = 3
SHARD_WORDS = 1_000_000
LEAK_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


class LeakRule(NamedTuple):
    """Thresholds for flagging a passage as a copy of a benchmark item.

    The passage must reach the fraction `min_score` of an entry's BM25 self-score and share at least
    `min_words` words with the item, since fewer could match by chance. It must also have a question
    overlap of at least `most`, or a question overlap of at least `part` and an answer overlap of at
    least `most`. An exact match of `max(long_run, min_words)` consecutive words is a leak
    regardless of score and overlap.
    """

    min_score: float = 0.4
    min_words: int = 8
    most: float = 0.7
    part: float = 0.4
    long_run: int = 13

    def holds(
        self, n_words: int, question_overlap: float, answer_overlap: float
    ) -> bool:
        """Return whether the matched word count and overlap ratios meet the leak thresholds."""
        meets_overlap = question_overlap >= self.most or (
            question_overlap >= self.part and answer_overlap >= self.most
        )
        return meets_overlap and n_words >= self.min_words


class _IndexShard(NamedTuple):
    vocabulary: pd.Index
    index: InvertedIndex
    item_of_entry: np.ndarray
    items: pa.Table
    # CSR layout: the items containing n-gram `i` are `run_items[first_of_run[i]:first_of_run[i + 1]]`.
    runs: pd.Index
    first_of_run: np.ndarray
    run_items: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row for each benchmark item found in each document row.

    The output columns are `doc_id`, `item_id`, the normalized BM25 `score`, `question_overlap` and
    `answer_overlap`. `benchmark` must have `item_id` and either `question` and `answer`, or a
    `text` whose last quarter is treated as the answer and the rest as the question. Matching
    ignores case and punctuation.

    Null or empty documents never match. A null or empty answer has overlap 0, and if the question
    is missing, the answer is used in its place. Items shorter than `rule.min_words` never match.
    Benchmark items are deduplicated, but duplicate document rows each produce their own output
    rows. Null ids are passed through.
    """
    spark = documents.sparkSession
    text_df = documents.select(col("doc_id").cast("bigint"), "text")
    shards = map(
        spark.sparkContext.broadcast, _build_index_shards(benchmark, rule, shard_words)
    )
    scans = [
        map_text_chunks(text_df, partial(_scan, shard, rule), LEAK_SCHEMA)
        for shard in shards
    ]
    return reduce(DataFrame.union, scans or [spark.createDataFrame([], LEAK_SCHEMA)])


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items`, and maximum score and overlaps.

    Rows with the same id get the same result. `contaminated` is null for rows with a null id.
    """
    metrics = ["score", "question_overlap", "answer_overlap"]
    doc_stats = (
        find_leaks(documents, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            count_distinct("item_id").alias("n_items"),
            *[F.max(m).alias(m) for m in metrics],
        )
    )
    contaminated = when(isnotnull("doc_id"), isnotnull("n_items"))
    return (
        documents.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .select("doc_id", contaminated.alias("contaminated"), "n_items", *metrics)
        .fillna(0, ["n_items", *metrics])
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag, in a single scan, preserving all columns."""
    spark = documents.sparkSession
    for shard in map(
        spark.sparkContext.broadcast, _build_index_shards(benchmark, rule, shard_words)
    ):
        documents = documents.where(
            map_text_column(spark, partial(_is_clean, shard, rule), "boolean")
        )
    return documents


def _build_index_shards(
    benchmark: DataFrame, rule: LeakRule, shard_words: int
) -> Iterator[_IndexShard]:
    """Yield index shards of about `shard_words` words each, using global term statistics."""
    items = _tokenize_items(benchmark, rule)
    n_words, n_indexed, n_entries = items.agg(
        F.sum(size("words")), F.sum("n_indexed"), F.sum("n_entries")
    ).first()
    if not n_words:
        return
    n_shards = math.ceil(n_words / shard_words)
    with Scratch(benchmark.sparkSession) as scratch:

        def materialize(df: DataFrame) -> DataFrame:
            # Coalesce first: a partition count sized for the corpus would write many small files.
            return scratch.materialize(df.coalesce(n_shards))

        items = materialize(items)
        postings = materialize(
            _build_postings(items, n_entries, n_indexed / n_entries, materialize)
        )
        for shard_id in range(n_shards):
            in_shard = pmod(xxhash64("item"), lit(n_shards)) == shard_id
            shard_items = items.where(in_shard).toArrow()
            if len(shard_items):
                yield _build_shard(
                    shard_items, postings.where(in_shard).toArrow().to_pandas(), rule
                )


def _tokenize_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Tokenize each distinct item into word hashes: `n_question` question words, then the answer."""
    hash_words_udf = make_arrow_udf(
        benchmark.sparkSession, _hash_words, "array<bigint>"
    )

    def tokenize(col_name: str) -> Column:
        return hash_words_udf(sanitize_text(col_name)).alias(col_name)

    item_id = col("item_id").cast("bigint")
    if {"question", "answer"} <= set(benchmark.columns):
        items = benchmark.select(item_id, tokenize("question"), tokenize("answer"))
        words = concat("question", "answer")
        n_question = coalesce(nullifzero(size("question")), size("answer"))
    else:
        items = benchmark.select(item_id, tokenize("text"))
        words = col("text")
        n_question = ceil(size("text") * 0.75)
    return (
        items.select("item_id", words.alias("words"), n_question.alias("n_question"))
        .where(size("words") >= max(1, rule.min_words))
        .distinct()
        .withColumn("item", monotonically_increasing_id())
        .withColumn("n_indexed", greatest("n_question", lit(rule.min_words)))
        .withColumn("n_entries", ceil(col("n_indexed") / ENTRY_WORDS))
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = alphanumeric(texts)
    return to_list_array(words.hashes().view(np.int64), words.counts)


def _build_postings(
    items: DataFrame,
    n_entries: int,
    mean_length: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the BM25 `weight` per `item`, `part` and `term`, normalized to sum to 1 per part."""
    start, end = (expr(f"(part + {step}) * n_indexed div n_entries") for step in (0, 1))
    term_freqs = materialize(
        items.withColumn("part", explode(sequence(lit(0), col("n_entries") - 1)))
        .withColumn("length", end - start)
        .withColumn("term", explode(F.slice("words", start + 1, col("length"))))
        .groupBy("item", "part", "length", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = materialize(term_freqs.groupBy("term").agg(count("*").alias("df")))
    tf, df = col("tf"), col("df")
    idf = log1p((n_entries - df + 0.5) / (df + 0.5))
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * col("length") / mean_length))
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("item", "part"))
    return lookup_join(term_freqs, doc_freqs, ["term"], spread_by="item").select(
        "item", "part", "length", "term", normalized_weight.alias("weight")
    )


def _build_shard(
    items: pa.Table, postings: pd.DataFrame, rule: LeakRule
) -> _IndexShard:
    vocabulary = postings["term"].value_counts().index
    # Order entries by length: similar lengths have similar weights, keeping block-max bounds tight.
    entries = postings.groupby(["length", "item", "part"]).ngroup().to_numpy()
    item_of_entry = np.empty(entries.max() + 1, np.int64)
    item_of_entry[entries] = pd.Index(items["item"].to_numpy()).get_indexer(
        postings["item"]
    )
    terms = vocabulary.get_indexer(postings["term"])
    index = InvertedIndex(terms, entries, postings["weight"].to_numpy())
    words = items["words"].combine_chunks()
    item_indices, _, hashes = _hash_long_ngrams(
        words.flatten().to_numpy(), np.diff(words.offsets), rule
    )
    hashes, item_indices = np.unique([hashes, item_indices], axis=1)
    ngrams, n_items = np.unique(hashes, return_counts=True)
    ngram_index = pd.Index(ngrams), lengths_to_offsets(n_items), item_indices
    return _IndexShard(vocabulary, index, item_of_entry, items, *ngram_index)


def _hash_long_ngrams(
    words: np.ndarray, word_counts: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word offset within the text, and hash of each long n-gram."""
    ngram_size = max(1, rule.long_run, rule.min_words)
    hashes = np.zeros(max(0, len(words) - ngram_size + 1), np.uint64)
    for shift in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += words[shift : shift + len(hashes)].view(np.uint64)
    text_ids, positions = enumerate_runs(np.maximum(0, word_counts - ngram_size + 1))
    return (
        text_ids,
        positions,
        hashes.view(np.int64)[lengths_to_offsets(word_counts)[text_ids] + positions],
    )


def _scan(shard: Broadcast, rule: LeakRule, chunks: Batches) -> Batches:
    for chunk in chunks:
        if leaks := _search_shard(shard.value, rule, chunk["text"]):
            row_indices, item_indices = map(list, zip(*leaks))
            question_overlap, answer_overlap, score = map(
                pa.array, zip(*leaks.values())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "item_id": shard.value.items["item_id"]
                    .take(item_indices)
                    .combine_chunks(),
                    "score": score,
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_overlap,
                }
            )


def _is_clean(shard: Broadcast, rule: LeakRule, texts: pa.Array) -> pa.Array:
    contaminated_indices = [
        text_idx for text_idx, _ in _search_shard(shard.value, rule, texts)
    ]
    return pa.array(~np.isin(np.arange(len(texts)), contaminated_indices))


def _search_shard(
    shard: _IndexShard, rule: LeakRule, texts: pa.Array
) -> dict[tuple[int, int], tuple]:
    """Return the best verified passage's overlaps and score, keyed by (text index, item index)."""
    words = alphanumeric(texts)
    hashes = words.hashes().view(np.int64)
    n_passages = np.maximum(1, (words.counts - 1) // ENTRY_WORDS)
    text_ids, window_idx = enumerate_runs(n_passages)
    starts = words.first[text_ids] + window_idx * ENTRY_WORDS
    ends = np.minimum(starts + 2 * ENTRY_WORDS, words.first[text_ids + 1])
    terms, n_terms = _queries(shard.vocabulary.get_indexer(hashes), starts, ends)
    candidates = {}
    for passage, entry, score in shard.index.search(terms, n_terms, rule.min_score):
        key = passage, int(shard.item_of_entry[entry])
        candidates[key] = max(candidates.get(key, 0.0), score)
    exact_matches = _find_ngram_matches(shard, rule, hashes, words.counts, n_passages)
    term_offsets = lengths_to_offsets(n_terms)
    for passage, item in exact_matches - candidates.keys():
        query_terms = terms[term_offsets[passage] : term_offsets[passage + 1]]
        entries = np.flatnonzero(shard.item_of_entry == item)
        candidates[passage, item] = float(
            shard.index.scores(query_terms, entries).max()
        )
    leaks = {}
    for (passage, item), score in candidates.items():
        text_idx = int(text_ids[passage])
        item_words = shard.items["words"][item].as_py()
        # The match may be any part of the item, so extend the search window in both directions.
        start = max(words.first[text_idx], starts[passage] - len(item_words))
        end = min(words.first[text_idx + 1], ends[passage] + len(item_words))
        window_words, n_question = (
            hashes[start:end].tolist(),
            shard.items["n_question"][item].as_py(),
        )
        parts = item_words[:n_question], item_words[n_question:]
        match_counts = [_count_overlapping_words(part, window_words) for part in parts]
        overlaps = [n / max(1, len(part)) for n, part in zip(match_counts, parts)]
        if (passage, item) in exact_matches or rule.holds(sum(match_counts), *overlaps):
            leaks[text_idx, item] = max(
                leaks.get((text_idx, item), ()), (*overlaps, min(score, 1.0))
            )
    return leaks


def _find_ngram_matches(
    shard: _IndexShard,
    rule: LeakRule,
    words: np.ndarray,
    word_counts: np.ndarray,
    n_passages: np.ndarray,
) -> set[tuple[int, int]]:
    """Return the (passage, item) pairs where a long n-gram of the item starts in the passage."""
    text_ids, positions, hashes = _hash_long_ngrams(words, word_counts, rule)
    ngram_ids = shard.runs.get_indexer(hashes)
    text_ids, positions, ngram_ids = (
        values[ngram_ids >= 0] for values in (text_ids, positions, ngram_ids)
    )
    window_idx = np.minimum(positions // ENTRY_WORDS, n_passages[text_ids] - 1)
    n_items = shard.first_of_run[ngram_ids + 1] - shard.first_of_run[ngram_ids]
    passages = np.repeat(lengths_to_offsets(n_passages)[text_ids] + window_idx, n_items)
    items = shard.run_items[concat_ranges(shard.first_of_run[ngram_ids], n_items)]
    return set(zip(passages.tolist(), items.tolist()))


def _queries(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's sorted, distinct in-vocabulary terms and the term count per passage."""
    terms = terms[concat_ranges(starts, ends - starts)]
    keys = np.sort((run_indices(ends - starts) << 32 | terms)[terms >= 0])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(starts))


def _count_overlapping_words(
    item_words: Sequence[int], window_words: Sequence[int]
) -> int:
    """Count the words in `item_words` covered by an n-gram that also occurs in `window_words`."""
    ngram_size = min(NGRAM_SIZE, len(item_words))

    def iter_ngrams(words: Sequence[int]) -> Iterator[tuple]:
        return zip(*[words[shift:] for shift in range(ngram_size)])

    window_ngrams = set(iter_ngrams(window_words))
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(item_words))
        if ngram in window_ngrams
    ]
    return len({start + shift for start in starts for shift in range(ngram_size)})
