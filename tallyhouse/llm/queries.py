"""Queries that run the corpus operators with production parameters on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import (
    chat_layouts,
    chat_template,
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    neighbours,
    packing,
    pii,
    toxicity,
)
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.support.columns import in_fold

HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
QUERY_ID_STEP = 20
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items and how closely they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(*tables)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(embeddings, queries, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(CLASSIFIER_FOLDS, HELD_OUT_FOLD)
    profiles = language_id.learn_profiles(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLDS, HELD_OUT_FOLD)
    scores = lm_scoring.score_documents(documents, documents.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, training_labels(spark, data_dir)).select(
        "doc_id",
        in_fold(CLASSIFIER_FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return their positions."""
    pieces = pieces_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("token_ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicates(documents, MinHash(threshold=0.85))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format JSON chat records, then hash the turns and loss text parsed back from the output."""
    formatted = chat_template.format_conversations(
        chat_layouts.normalize_turns(records)
    )
    parsed = formatted.withColumns(
        {
            "turns": chat_template.parse_turns(col("formatted")),
            "trained": chat_template.extract_loss_text(
                col("formatted"), col("loss_spans")
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "layout",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_FOLDS, HELD_OUT_FOLD)
    )


def pieces_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into tokenized pieces and add an `ids_crc32` checksum.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.split_into_pieces(documents, tokenizer_file)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))
