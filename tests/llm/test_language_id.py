"""Test language identification against a reference implementation and on held-out documents."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.language_id import (
    LONGEST_NGRAM,
    UNSEEN_COST,
    identify_languages,
    learn_profiles,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_table_rows,
)

TRAINING_TEXTS = {
    "en": "The thing is that the weather was nothing like this, and then it was the evening",
    "de": "Die Zeitung ist schön und die Wohnung ist nicht größer",
    "ru": "это просто новая книга",
}


def features(word: str, size: int) -> list[str]:
    padded = word if size == 1 else f" {word} "
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W\d_]|́)+", (text or "").lower())


def reference_prediction(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, training_text in TRAINING_TEXTS.items():
        for size in range(LONGEST_NGRAM + 1):
            counts[lang, size].update(
                f for word in split_words(training_text) for f in features(word, size)
            )

    def compute_costs(word: str) -> np.ndarray:
        for size in [0, *range(LONGEST_NGRAM, 0, -1)]:
            tables = [counts[lang, size] for lang in TRAINING_TEXTS]
            known_features = [
                f for f in features(word, size) if any(f in table for table in tables)
            ]
            if known_features:
                feature_costs = [
                    [
                        -math.log10(t[f] / t.total()) if f in t else UNSEEN_COST
                        for t in tables
                    ]
                    for f in known_features
                ]
                return np.mean(feature_costs, axis=0)
        return np.full(len(TRAINING_TEXTS), UNSEEN_COST)

    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    word_counts = Counter(split_words(text))
    likelihoods = 10 ** -np.average(
        list(map(compute_costs, word_counts)),
        axis=0,
        weights=list(word_counts.values()),
    )
    return list(TRAINING_TEXTS)[likelihoods.argmax()], float(
        likelihoods.max() / likelihoods.sum()
    )


@pytest.fixture
def training(spark):
    texts = [*TRAINING_TEXTS.values(), "unlabelled", None, "42"]
    langs = [*TRAINING_TEXTS, None, "xx", "yy"]
    return make_documents(spark, texts, langs=langs)


def test_prefers_whole_words_and_backs_off_to_ngrams_for_unseen_words(spark, training):
    texts = [
        "THE",
        "something",
        "Rechnung",
        "ö",
        "книги",
        "the die ist",
        "漢字",
        "́",
        "THE",
    ]
    texts += [text for text in EDGE_CASE_TEXTS if "İ" not in str(text)]
    ids = [None, 1, 1, *range(3, len(texts))]
    expected = [
        (doc_id, *reference_prediction(text)) for doc_id, text in zip(ids, texts)
    ]
    assert [row[1] for row in expected[:8]] == [
        "en",
        "en",
        "de",
        "de",
        "ru",
        "de",
        "en",
        "und",
    ]
    profiles = learn_profiles(training)
    assert_rows(
        identify_languages(make_documents(spark, texts, ids), profiles), expected
    )
    assert identify_languages(make_documents(spark, []), profiles).isEmpty()


def test_model_respects_max_features(training):
    assert 50 < len(learn_profiles(training, max_features=150).entry_gains) <= 150


def test_non_broadcast_features_contribute_to_predictions(spark, training):
    texts = [
        "weather",
        "something",
        "Rechnung",
        "ö",
        "книги",
        "the die ist was was",
        "漢字",
        None,
    ]
    expected = [
        (doc_id, *reference_prediction(text)) for doc_id, text in enumerate(texts)
    ]
    profiles = learn_profiles(training, max_features=20)
    assert_rows(identify_languages(make_documents(spark, texts), profiles), expected)


def test_word_seen_once_in_large_corpus_contributes_to_prediction(spark, monkeypatch):
    training_df = make_documents(
        spark, ["the the the", "die die selten"], langs=["en", "de"]
    )
    scaled_count = when(col("n") > 1, col("n") * 10**8).otherwise(1)
    counts_df = language_id._feature_counts(training_df).withColumn("n", scaled_count)
    monkeypatch.setattr(language_id, "_feature_counts", lambda _: counts_df)
    predictions_df = identify_languages(
        make_documents(spark, ["selten"]), learn_profiles(training_df)
    )
    assert predictions_df.first().lang_pred == "de"


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = learn_profiles(make_documents(spark, []))
    assert_rows(
        identify_languages(make_documents(spark, ["word"]), profiles), [(0, "und", 0.0)]
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.document_languages(spark, medium_data))
    rows = read_table_rows(medium_data, "documents")
    held_out = [row for row in rows if predictions[row["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
