"""Score documents for toxicity with a convolutional network and apply per-language thresholds.

The network is fitted on a bounded sample of the labelled documents, with text as its only input.
Its scores are not comparable across languages, so each language's threshold is calibrated
separately using all labelled documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhouse.llm import text_cnn
from tallyhouse.llm.support.batches import map_text_column
from tallyhouse.llm.support.samples import sample_by_hash, fit_on_sample
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.scratch import Scratch, materialize

SAMPLE_ROWS = 9000
SAMPLE_BYTES = 24 << 20
DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
# Minimum labelled documents per class for a language to get its own threshold.
MIN_CALIBRATION_ROWS = 20


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `threshold` for its `lang` and `rejected` flag.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Null labels and labels without a matching
    document are ignored, and conflicting labels resolve to 1. The network is fitted on at most
    `sample_rows` whole documents totalling at most `sample_bytes`.

    Null or empty text is scored like text with no known words. A null language, or one with too
    few labels, gets the default threshold, and a score equal to the threshold is rejected.
    Without labels of both classes nothing is rejected. Rows with null or duplicate ids are scored
    like any other.
    """
    score = _score(documents, labels, sample_rows, sample_bytes)
    scores = materialize(documents.select("doc_id", "lang", score))
    classified = _apply_thresholds(
        scores, language_thresholds(scores, labels), documents
    )
    return classified.select("doc_id", "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return the rows that `score_toxicity` does not reject, with all their columns.

    One scan computes the thresholds and another applies them, to avoid shuffling the text.
    """
    score = _score(documents, labels, sample_rows, sample_bytes)
    ids, labelled = labels.select("doc_id"), documents
    if fits_broadcast(ids):
        labelled = documents.join(broadcast(ids), "doc_id", "left_semi")
    thresholds = language_thresholds(labelled.select("doc_id", "lang", score), labels)
    scored = documents.select("doc_id", "lang", score, struct("*").alias("document"))
    return (
        _apply_thresholds(scored, thresholds, documents)
        .filter("NOT rejected")
        .select("document.*")
    )


def fit_network(
    documents: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> text_cnn.TextCnn:
    """Train the network on a stratified sample with up to a third of `sample_rows` toxic."""
    with Scratch(documents.sparkSession) as scratch:
        valid_labels = scratch.materialize(
            _deduplicate_labels(labels).join(
                documents.select("doc_id"), "doc_id", "left_semi"
            )
        )
        n_toxic, n_total = valid_labels.agg(count_if("toxic"), count("*")).first()
        n_toxic_sampled = min(n_toxic, sample_rows // 3)
        sampled_labels = sample_by_hash(
            valid_labels.filter("toxic"), n_toxic_sampled
        ).union(
            sample_by_hash(
                valid_labels.filter("NOT toxic"), sample_rows - n_toxic_sampled
            )
        )
        prior = n_toxic / n_total if 0 < n_toxic < n_total else 1 / THRESHOLD_STEPS**2
        return fit_on_sample(
            documents, sampled_labels, sample_bytes, partial(_train, prior)
        )


def language_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `lang` with enough labelled `score`s.

    Ties go to the threshold closest to the default. The scores are first aggregated into a
    histogram, so each language's window partition holds at most one row per step.
    """
    step, toxic = col("step"), col("toxic")
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", floor(col("score") * THRESHOLD_STEPS).alias("step"))
        .agg(count_if(toxic).alias("n_toxic"), count_if(~toxic).alias("n_clean"))
        .filter(isnotnull("lang"))
    )
    predicted_toxic = step >= col("cut")
    confusion_counts = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            F.sum(when(predicted_toxic, col("n_toxic")).otherwise(0)).alias("caught"),
            F.sum(when(predicted_toxic, col("n_clean")).otherwise(0)).alias("wronged"),
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n_clean").alias("n_clean"),
        )
        .filter(least("n_toxic", "n_clean") >= MIN_CALIBRATION_ROWS)
        .withColumn("threshold", col("cut") / THRESHOLD_STEPS)
    )
    f1 = expr("2 * caught / (caught + wronged + n_toxic)")
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(f1.desc(), distance, "threshold")
    ranked = confusion_counts.withColumn("rank", row_number().over(rank_window))
    return ranked.filter("rank = 1").select("lang", "threshold")


def _train(prior: float, sample: pa.Table) -> text_cnn.TextCnn:
    return text_cnn.train(
        sample["text"].combine_chunks(), np.array(sample["toxic"], bool), prior
    )


def _score(
    documents: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> Column:
    spark = documents.sparkSession
    # The sample size bounds the vocabulary, and therefore the size of the broadcast network.
    network_bc = spark.sparkContext.broadcast(
        fit_network(documents, labels, sample_rows, sample_bytes)
    )
    score = map_text_column(
        spark, lambda texts: pa.array(network_bc.value.probabilities(texts)), "double"
    )
    return score.alias("score")


def _apply_thresholds(
    scores: DataFrame, thresholds: DataFrame, documents: DataFrame
) -> DataFrame:
    joined = lookup_join(
        scores,
        materialize(thresholds),
        ["lang"],
        "left",
        spread_by="doc_id",
        skewed_like=documents,
    )
    with_defaults = joined.fillna({"threshold": DEFAULT_THRESHOLD})
    return with_defaults.withColumn("rejected", col("score") >= col("threshold"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
