"""Tests for the toxicity classifier. Made-up nonsense words stand in for toxic terms."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, text_cnn
from tallyhouse.llm.toxicity import (
    drop_toxic,
    fit_network,
    language_thresholds,
    score_toxicity,
)
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    read_table_rows,
)

LABELS = {"doc_id": "bigint", "toxic": "int"}


def make_texts_with_phrases(phrases: list[str], seed: int) -> list[str]:
    rng = Random(seed)
    return [
        " ".join([*generate_words(rng, 15), phrase, *generate_words(rng, 15)])
        for phrase in phrases
    ]


@pytest.fixture(scope="module")
def network():
    phrases = ["you zork", "zork you", "my zork", "you see"] * 100
    return text_cnn.train(
        pa.array(make_texts_with_phrases(phrases, 1)),
        np.arange(400) % 4 == 0,
        prior=0.25,
    )


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words(network):
    held_out_texts = make_texts_with_phrases(
        ["You, ZORK!", "zork you", "my zork", "you see"] * 25, seed=2
    )
    predictions = network.probabilities(pa.array(held_out_texts)) >= 0.3
    assert (predictions == (np.arange(100) % 4 == 0)).mean() >= 0.97


def test_phrase_is_detected_at_any_offset_but_not_across_texts(network, monkeypatch):
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 7)
    texts = ["qq " * n + "you zork" for n in range(500, 508)] + [
        "qq you",
        "zork qq",
        "",
    ]
    assert (
        list(network.probabilities(pa.array(texts)) >= 0.3) == [True] * 8 + [False] * 3
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    params = [network.embeddings, *network.layers]
    random_params = [rng.normal(0, 0.2, param.shape) * (param != 0) for param in params]
    model = text_cnn.TextCnn(network.keys, *random_params)
    texts = pa.array(make_texts_with_phrases(["you zork", "my zork"], 3))
    labels = np.array([1.0, 0.0])
    layer_grads, row_indices, row_grads = model.gradients(model.encode(texts), labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss() -> float:
        return -np.log(1 - np.abs(labels - model.probabilities(texts))).mean()

    for weights, gradient in zip(
        [model.embeddings, *model.layers], [embedding_grads, *layer_grads]
    ):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.03
        )
        weights.flat[index] -= 1e-3


def test_network_is_fitted_on_executor_and_matches_local_fit(spark, monkeypatch):
    texts = make_texts_with_phrases(["zork", "", "", ""] * 10, seed=6)
    labels = np.arange(40) % 4 == 0
    expected = text_cnn.train(pa.array(texts), labels, prior=0.25)
    # Python workers re-import the module, so this patch only affects the driver.
    monkeypatch.setattr(
        text_cnn, "train", lambda *_: pytest.fail("the sample was collected")
    )
    labels_df = make_df(spark, LABELS, list(enumerate(labels.astype(int).tolist())))
    fitted = fit_network(make_documents(spark, texts), labels_df, 100, 1 << 20)
    assert fitted.keys.equals(expected.keys)
    assert fitted.embeddings == pytest.approx(expected.embeddings, abs=1e-5)


def test_building_vocabulary_uses_less_memory_than_all_word_keys():
    n_texts, n_words = 4000, 1000
    texts = pa.array([" ".join(generate_words(Random(7), n_words))] * n_texts)
    text_cnn._build_vocabulary(texts[:2], np.array([True, False]))
    tracemalloc.start()
    try:
        text_cnn._build_vocabulary(texts, np.arange(n_texts) % 4 == 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 8 * n_texts * n_words


def test_per_language_thresholds_separate_classes(spark):
    cases = [("low", 0.02, 0.155, 25), ("high", 0.605, 0.9, 25), ("wide", 0.1, 0.8, 25)]
    cases += [("rare", 0.7, 0.9, 3), (None, 0.7, 0.9, 25)]
    rows = [
        (lang, class_scores[toxic], toxic)
        for lang, *class_scores, n in cases
        for toxic in (0, 1) * n
    ]
    schema = {"doc_id": "bigint", "lang": "string", "score": "double", "toxic": "int"}
    scored_df = make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    thresholds_df = language_thresholds(scored_df.drop("toxic"), scored_df)
    assert_rows(thresholds_df, [("low", 0.15), ("high", 0.61), ("wide", 0.3)])


def test_drops_only_toxic_rows_regardless_of_ids_and_preserves_columns(spark):
    labelled_texts = make_texts_with_phrases(["zork", "", "", ""] * 30, seed=4)
    toxic, clean = make_texts_with_phrases(["zork", ""], seed=5)
    texts = [*labelled_texts, toxic, clean, toxic, clean, clean, *EDGE_CASE_TEXTS]
    ids = [
        *range(120),
        None,
        None,
        200,
        200,
        200,
        *range(300, 300 + len(EDGE_CASE_TEXTS)),
    ]
    label_rows = [
        *[(n, int(n % 4 == 0)) for n in range(120)],
        (0, 0),
        (None, 1),
        (300, None),
        (999, 1),
    ]
    corpus_df = make_documents(spark, texts, ids)
    filtered_df = drop_toxic(corpus_df, make_df(spark, LABELS, label_rows))
    assert (
        filtered_df.columns == corpus_df.columns
        and ") Exchange" not in get_physical_plan(filtered_df)
    )
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [r for r in zip(ids, texts) if "zork" not in str(r)],
    )


@pytest.mark.parametrize(("texts", "marks"), [([], []), (["zork", None], [(0, 1)])])
def test_rejects_nothing_unless_labels_include_both_classes(spark, texts, marks):
    scores = score_toxicity(
        make_documents(spark, texts), make_df(spark, LABELS, marks)
    ).collect()
    assert [(0 < row.score < 0.01, row.rejected) for row in scores] == [
        (True, False)
    ] * len(texts)


def test_held_out_f1_score_exceeds_minimum(spark, large_data):
    scores = collect_by_id(queries.toxicity_scores(spark, large_data))
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labels = [
        row
        for row in read_table_rows(large_data, "labels")
        if scores[row["doc_id"]].held_out
    ]
    y_true = np.array([row["toxic"] for row in labels])
    y_pred = np.array([scores[row["doc_id"]].predicted for row in labels])
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9
