"""Word-level language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word is scored by the mean over its known n-grams, using the longest n-gram size with a match.
Each text is assigned the language with the highest mean word score.

Words are counted over all training documents, and n-grams over the distinct words. The model keeps
every feature: the most frequent are broadcast and the rest are looked up with a join. If all
features fit in the broadcast, prediction takes a single scan.
"""

from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log10,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.support.arrays import (
    distinct,
    enumerate_runs,
    from_matrix,
    hash_spans,
    mix64,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    to_list_array,
)
from tallyhouse.llm.support.batches import (
    Batches,
    map_text_chunks,
    to_struct_array,
    map_text_column,
)
from tallyhouse.llm.support.words import WordSpans, alphabetic
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch, materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 5
MAX_FEATURES = 500_000
# A feature's cost is -log10 of its relative frequency, or this value if unseen in a language.
# Large corpora raise it to the cost of half an occurrence, so seen features always cost less.
UNSEEN_COST = 7.0
COST_STEPS = 1000
COUNT_CHUNK_BYTES = 4 << 20
# Sentinel n-gram size that marks whole-word features.
_WORD_FEATURE_SIZE = 0
_WORD_SCHEMA = "lang string, text string, n bigint"
_FEATURE_SCHEMA = "lang string, size int, feature bigint, n bigint"
_FREQUENT_SCORES_SCHEMA = "n_words bigint, gains array<double>, rare array<string>"
_NGRAM_SCHEMA = "text string, size int, feature bigint"


class LanguageProfiles(NamedTuple):
    """Sparse (CSR) matrix of per-language gains for the frequent features.

    A gain is the unseen cost minus the feature's cost. The entries of feature `n` are at
    `first[n]:first[n + 1]`. Languages are sorted by training word count, descending. If some
    features do not fit in the broadcast, `table` holds the `entries` of every `feature`.
    """

    languages: list[str]
    features: pd.Index
    first: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    table: DataFrame | None = None

    def mean_gains(self, words: WordSpans) -> np.ndarray:
        """Return the mean gain per word for each text and language."""
        feature_idx = self.features.get_indexer(words.hashes().view(np.int64))
        texts = words.texts
        is_known = feature_idx >= 0
        oov_idx = np.flatnonzero(feature_idx < 0)
        sum_gains = partial(self.total_gains, len(words.counts))
        gains = sum_gains(
            texts[is_known], feature_idx[is_known], np.ones(is_known.sum())
        )
        for size in range(LONGEST_NGRAM, 0, -1):
            word_idx, ngrams = character_ngrams(words, oov_idx, size)
            feature_idx = self.features.get_indexer(ngrams)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_found = np.bincount(word_idx, minlength=len(oov_idx))
            gains = gains + sum_gains(
                texts[oov_idx[word_idx]], feature_idx, 1 / n_found[word_idx]
            )
            oov_idx = oov_idx[n_found == 0]
        return gains / np.maximum(1, words.counts)[:, None]

    def total_gains(
        self,
        n_texts: int,
        texts: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted sum of the given features' gains for each text and language."""
        n_entries = self.first[feature_idx + 1] - self.first[feature_idx]
        entry_idx = concat_ranges(self.first[feature_idx], n_entries)
        input_idx = run_indices(n_entries)
        flat_idx = (
            texts[input_idx] * len(self.languages) + self.entry_languages[entry_idx]
        )
        gains = self.entry_gains[entry_idx] * weights[input_idx]
        return np.bincount(flat_idx, gains, n_texts * len(self.languages)).reshape(
            n_texts, -1
        )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its text, returning `doc_id`, `lang_pred` and `score`.

    The score is the predicted language's per-word likelihood, normalized over all languages. Ties,
    such as text in an unknown script, resolve to the language with the most training words. Null
    texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Rows with null or duplicate ids are processed normally.
    """
    spark = documents.sparkSession
    df = documents.select(
        "doc_id", "text", col("text").rlike(r"\p{L}").alias("has_letter")
    )
    if profiles.table is None:
        predict = partial(_predict, spark.sparkContext.broadcast(profiles))
        df = df.withColumn(
            "best", map_text_column(spark, predict, "language string, score double")
        )
    else:
        df = _predict_by_join(df, profiles)
    has_letter = col("has_letter")
    return df.select(
        "doc_id",
        when(has_letter, col("best.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(has_letter, col("best.score")).otherwise(0.0).alias("score"),
    )


def learn_profiles(
    training: DataFrame, max_features: int = MAX_FEATURES
) -> LanguageProfiles:
    """Train language profiles on `text` and `lang`, ignoring rows where either is missing.

    At most `max_features` entries are broadcast. This limit does not affect the predictions.
    """
    with Scratch(training.sparkSession) as scratch:
        counts = scratch.materialize(_feature_counts(training.where(isnotnull("lang"))))
        half_count_cost = log10(2 * F.max("total").over(Window.partitionBy("size")))
        totals = scratch.materialize(
            counts.groupBy("lang", "size")
            .agg(F.sum("n").alias("total"))
            .withColumn("unseen", greatest(half_count_cost, lit(UNSEEN_COST)))
        )
        cost = log10(col("total") / col("n"))
        entry = struct("lang", (col("unseen") - cost).alias("gain"))
        table = materialize(
            lookup_join(counts, totals, ["lang", "size"], spread_by="feature")
            .groupBy("feature")
            .agg(F.min(cost).alias("cost"), collect_list(entry).alias("entries"))
        )
        word_totals = totals.where(col("size") == _WORD_FEATURE_SIZE).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in word_totals.collect()]
    frequent = _prune_features_by_cost(table, max_features)
    entries = frequent.select("feature", inline("entries")).toArrow().sort_by("feature")
    features, n_entries = np.unique(entries["feature"], return_counts=True)
    entry_languages = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    offsets = lengths_to_offsets(n_entries)
    gains = entries["gain"].to_numpy()
    table = None if frequent is table else table.drop("cost")
    return LanguageProfiles(
        languages, pd.Index(features), offsets, entry_languages, gains, table
    )


def character_ngrams(
    words: WordSpans, indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (position in `indices`, hash) arrays for the n-grams of the space-padded words."""
    lengths = words.ends[indices] - words.starts[indices] + 2
    data = np.pad(words.data[concat_ranges(words.starts[indices] - 1, lengths)], (0, 8))
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    word_offsets = np.searchsorted(char_offsets, lengths_to_offsets(lengths))
    if size == 1:
        # Skip the padding: a space on its own carries no language signal.
        word_idx, positions = enumerate_runs(np.diff(word_offsets) - 2)
        positions += 1
    else:
        word_idx, positions = enumerate_runs(
            np.maximum(0, np.diff(word_offsets) - size + 1)
        )
    starts = word_offsets[word_idx] + positions
    return word_idx, ~hash_spans(
        data, char_offsets[starts], char_offsets[starts + size]
    ).view(np.int64)


def _feature_counts(training: DataFrame) -> DataFrame:
    """Count words and n-grams per language, returning `lang`, `size`, `feature` and `n`."""
    df = training.select(col("lang").cast("string"), "text")
    words = map_text_chunks(df, _count_words, _WORD_SCHEMA, COUNT_CHUNK_BYTES)
    vocabulary = words.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    features = map_text_chunks(vocabulary, _count_features, _FEATURE_SCHEMA)
    return features.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))


def _count_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        words = alphabetic(chunk["text"])
        languages, unique_idx, codes = _distinct_by_language(
            chunk, words.texts, words.hashes()
        )
        columns = [languages, words.strings(unique_idx), np.bincount(codes)]
        yield pa.record_batch(columns, names=["lang", "text", "n"])


def _count_features(chunks: Batches) -> Batches:
    for chunk in chunks:
        words = alphabetic(chunk["text"])
        row_idx = words.texts
        all_word_idx = np.arange(len(words.starts))
        for size in range(_WORD_FEATURE_SIZE, LONGEST_NGRAM + 1):
            if size == _WORD_FEATURE_SIZE:
                word_idx = all_word_idx
                features = words.hashes().view(np.int64)
            else:
                word_idx, features = character_ngrams(words, all_word_idx, size)
            languages, unique_idx, codes = _distinct_by_language(
                chunk, row_idx[word_idx], features
            )
            totals = np.bincount(
                codes, chunk["n"].to_numpy()[row_idx[word_idx]]
            ).astype(np.int64)
            columns = [
                languages,
                np.full(len(unique_idx), size, np.int32),
                features[unique_idx],
                totals,
            ]
            yield pa.record_batch(columns, names=["lang", "size", "feature", "n"])


def _distinct_by_language(
    chunk: pa.RecordBatch, row_idx: np.ndarray, hashes: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate hashes per language. Return their languages, then the outputs of `distinct`."""
    language_ids = chunk["lang"].dictionary_encode().indices.to_numpy()
    unique_idx, codes = distinct(mix64(language_ids)[row_idx] + hashes.view(np.uint64))
    return chunk["lang"].take(row_idx[unique_idx]), unique_idx, codes


def _prune_features_by_cost(table: DataFrame, max_entries: int) -> DataFrame:
    """Keep the features in the lowest cost buckets that together fit within `max_entries`."""
    bucket = floor(col("cost") * COST_STEPS)
    histogram = sorted(table.groupBy(bucket).agg(F.sum(F.size("entries"))).collect())
    running_totals = accumulate(n for _, n in histogram)
    over_limit = [
        bucket_id
        for (bucket_id, _), n in zip(histogram, running_totals)
        if n > max_entries
    ]
    return table.where(bucket < over_limit[0]) if over_limit else table


def _predict_by_join(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's `best` language and score, using a join for words not in the broadcast."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(profiles._replace(table=None))
    frequent_scores = map_text_column(
        spark, partial(_score_frequent_words, shared), _FREQUENT_SCORES_SCHEMA
    )
    with Scratch(spark) as scratch:
        scored = scratch.materialize(
            df.withColumn("read", frequent_scores).select(
                "doc_id",
                "has_letter",
                "read.*",
                monotonically_increasing_id().alias("row"),
            )
        )
        rare_words = scored.select("row", explode("rare").alias("text"))
        word_gains = _word_gains(
            rare_words.select("text").distinct(), profiles.table, shared, scratch
        )
        rare_gains = (
            lookup_join(rare_words, word_gains, ["text"], spread_by="row")
            .groupBy("row", "lang")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(map_from_entries(collect_list(struct("lang", "gain"))).alias("added"))
        )
        languages = lit(profiles.languages)
        max_gain = array_max("gains")
        n_words = greatest("n_words", lit(1))
        mean_gains = zip_with(
            "gains",
            languages,
            lambda gain, lang: (gain + zeroifnull(try_element_at("added", lang)))
            / n_words,
        )
        total = aggregate(
            "gains", lit(0.0), lambda acc, gain: acc + 10 ** (gain - max_gain)
        )
        language = element_at(languages, array_position("gains", max_gain).cast("int"))
        prediction = struct(language.alias("language"), (1 / total).alias("score"))
        return materialize(
            scored.join(rare_gains, "row", "left")
            .withColumn("gains", mean_gains)
            .select("doc_id", "has_letter", prediction.alias("best"))
        )


def _word_gains(
    words: DataFrame, table: DataFrame, shared: Broadcast, scratch: Scratch
) -> DataFrame:
    """Compute each distinct word's `gain` per `lang`, backing off to n-grams for OOV words."""
    hashed = map_text_chunks(words, _hash_words, "text string, feature bigint")
    word_entries = scratch.materialize(
        hashed.join(table, "feature", "left").drop("feature")
    )
    oov_words = word_entries.where(isnull("entries")).select("text")
    ngrams = scratch.materialize(
        map_text_chunks(oov_words, partial(_back_off_to_ngrams, shared), _NGRAM_SCHEMA)
    )
    word_window = Window.partitionBy("text")
    backoff_gains = (
        lookup_join(ngrams, table, ["feature"], spread_by="text")
        .withColumn("longest", F.max("size").over(word_window))
        .where(col("size") == col("longest"))
        .withColumn("n_found", count("*").over(word_window))
        .select("text", "n_found", inline("entries"))
        .groupBy("text", "lang")
        .agg(F.sum(col("gain") / col("n_found")))
    )
    return scratch.materialize(
        word_entries.select("text", inline("entries")).union(backoff_gains)
    )


def _score_frequent_words(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    profiles, words = shared.value, alphabetic(texts)
    feature_idx = profiles.features.get_indexer(words.hashes().view(np.int64))
    text_idx = words.texts
    is_frequent = feature_idx >= 0
    rare_idx = np.flatnonzero(feature_idx < 0)
    gains = profiles.total_gains(
        len(texts),
        text_idx[is_frequent],
        feature_idx[is_frequent],
        np.ones(is_frequent.sum()),
    )
    rare_words = to_list_array(
        words.strings(rare_idx), np.bincount(text_idx[rare_idx], minlength=len(texts))
    )
    return to_struct_array(
        n_words=words.counts, gains=from_matrix(gains.astype(float)), rare=rare_words
    )


def _hash_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        features = alphabetic(chunk["text"]).hashes().view(np.int64)
        yield pa.record_batch({"text": chunk["text"], "feature": features})


def _back_off_to_ngrams(shared: Broadcast, chunks: Batches) -> Batches:
    """Yield each word's n-grams by decreasing size, until a size has a match in the broadcast."""
    for chunk in chunks:
        words = alphabetic(chunk["text"])
        pending = np.arange(len(chunk))
        for size in range(LONGEST_NGRAM, 0, -1):
            word_idx, ngrams = character_ngrams(words, pending, size)
            columns = [
                chunk["text"].take(pending[word_idx]),
                np.full(len(word_idx), size, np.int32),
                ngrams,
            ]
            yield pa.record_batch(columns, names=["text", "size", "feature"])
            pending = np.delete(
                pending, word_idx[shared.value.features.get_indexer(ngrams) >= 0]
            )


def _predict(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    profiles: LanguageProfiles = shared.value
    if not profiles.languages:
        return to_struct_array(
            language=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    gains = profiles.mean_gains(alphabetic(texts))
    score = 1 / (10 ** (gains - gains.max(1, keepdims=True))).sum(1)
    return to_struct_array(
        language=pa.array(profiles.languages).take(gains.argmax(1)), score=score
    )
