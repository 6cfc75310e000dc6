"""Score documents with a context-mixing language model and a unigram baseline.

Both models use counts from the full training set and grow with it. The mixer's context counts are
sharded and joined with the texts. For the baseline, the most frequent words are broadcast and the
rest of the vocabulary is joined, which also keeps hot keys out of the join.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import context_mixing
from tallyhouse.llm.context_counts import (
    Batch,
    compute_context_logits,
    context_totals,
    map_batches,
)
from tallyhouse.llm.context_mixing import Alphabet, ContextMixer
from tallyhouse.llm.run_requests import MAX_WAVES
from tallyhouse.llm.support.arrays import distinct, mix64, to_list_array
from tallyhouse.llm.support.batches import ROW_BYTES, Batches, map_text_chunks
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.llm.support.staging import short_lived_shuffles
from tallyhouse.llm.support.words import blank_separated
from tallyhouse.scratch import Scratch, materialize

FREQUENT_WORDS = 1 << 18
CHUNK_BYTES = 3 << 20
# Target bytes of input text (scoring plus training) per batch and per count shard.
BATCH_BYTES = 3 << 20
SHARD_BYTES = 1 << 20
# A shard accumulates counts across all waves. Cap its total input at this multiple of SHARD_BYTES.
SHARD_GROWTH = 4
# Tuning holds out one batch at a time, and most of the corpus must remain even when it is small.
MIN_BATCHES = 4
# Only one wave's intermediate data is on disk at a time. Every wave scans all counts, so large
# corpora increase the wave size rather than the number of waves.
WAVE_BATCHES = 18
# Serving recorded lookups needs no count runs on disk, which leaves space for two waves' responses.
WAVES_PER_READ = 2
TASK_BATCHES = 4
STATE_SCHEMA = "n bigint, state array<double>"
ROW_KEY = ["batch", "row"]
SCORED_SCHEMA = (
    "batch bigint, row bigint, doc_id bigint, bits double, n_bytes bigint, n_words bigint, "
    "n_frequent bigint, frequent_log double, rare array<struct<word:bigint,n:bigint>>"
)

# Takes a `compute_context_logits` column name, a function of (batch, logits) and its output schema.
CorpusReader = Callable[[str, Callable[[Batch, np.ndarray], pa.Table], str], DataFrame]


def score_documents(
    documents: DataFrame, training: DataFrame, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Score each row of `documents` with models trained on `training`.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end-of-text
    token. The result has `doc_id` and:

    - `n_tokens`, words plus the end token; `n_known`, tokens seen in training; `train_tokens`;
    - `base_score`, the unigram log10 probability with add-one smoothing;
    - `score`, the context-mixing log10 probability of the text, and its `bits_per_byte`.

    Words are identified by 64-bit hashes, and contexts by 60-bit hashes.
    A null or empty text has only the end token. With no training data, no token is known and every
    bit starts at probability 0.5. Rows with null or duplicate ids are each counted and scored.
    """
    spark = documents.sparkSession
    with short_lived_shuffles(spark), Scratch(spark) as scratch:
        vocabulary = scratch.materialize(count_words(training))
        n_words, n_distinct = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        n_end_tokens = training.count()
        frequent = (
            vocabulary.orderBy(desc("count"), "word").limit(frequent_words).toArrow()
        )
        counts = spark.sparkContext.broadcast(
            frequent.to_pandas().set_index("word")["count"]
        )
        mixer, read_corpus = train_mixer(documents, training, scratch)
        scored = read_corpus("of_all", partial(_score, mixer, counts), SCORED_SCHEMA)
        rare_scores = (
            scored.select(*ROW_KEY, inline("rare"))
            .join(vocabulary, "word")
            .groupBy(ROW_KEY)
            .agg(
                F.sum("n").alias("n_rare"),
                expr("sum(n * log10(count + 1))").alias("rare_log"),
            )
        )
        n_tokens = col("n_words") + 1
        log_numerator = (
            col("frequent_log") + zeroifnull("rare_log") + math.log10(n_end_tokens + 1)
        )
        denominator = n_words + n_end_tokens + n_distinct + bool(n_end_tokens) + 1
        return materialize(
            scored.join(rare_scores, ROW_KEY, "left").select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (col("n_frequent") + zeroifnull("n_rare") + min(n_end_tokens, 1)).alias(
                    "n_known"
                ),
                lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
                (log_numerator - n_tokens * math.log10(denominator)).alias(
                    "base_score"
                ),
                (col("bits") * -math.log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )


def count_words(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, where `word` is the word's hash."""
    partial_counts = map_text_chunks(
        documents.select("text"), _count_words, "word bigint, count bigint", CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def train_mixer(
    documents: DataFrame, training: DataFrame, scratch: Scratch
) -> tuple[ContextMixer, CorpusReader]:
    """Return the tuned mixer and a batch reader over both inputs, valid while `scratch` is open.

    The mixer's initial state is tuned on all training texts. Each batch's own counts are held out
    while tuning on it, since target leakage would make the mixer overweight memorized contexts.
    """
    alphabet = learn_alphabet(training)
    columns = col("doc_id").cast("bigint"), sanitize_text().alias("text")
    df = documents.select(*columns, lit(False).alias("trains"))
    df = df.union(training.select(*columns, lit(True)))
    n_bytes = df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_batches = max(MIN_BATCHES, math.ceil(n_bytes / BATCH_BYTES))
    df = df.withColumn("batch", pmod(xxhash64("doc_id", "text"), lit(n_batches)))
    waves = _in_waves(df, n_batches, scratch)
    n_shards, totals = (
        math.ceil(n_bytes / min(len(waves), SHARD_GROWTH) / SHARD_BYTES),
        None,
    )
    n_tasks = math.ceil(n_batches / len(waves))
    if len(waves) > 1:
        totals = scratch.hold(
            context_totals(waves, alphabet, n_shards, n_tasks=n_tasks)
        )

    def read_waves(
        only_training: bool, column: str, batch_fn: Callable, schema: str
    ) -> DataFrame:
        parts = []
        for start in range(0, len(waves), WAVES_PER_READ):
            wave_slice = slice(start, start + WAVES_PER_READ)
            group_df = reduce(DataFrame.union, waves[wave_slice])
            n_group_tasks = n_tasks * len(waves[wave_slice])
            if only_training:
                group_df = group_df.where("trains")
            if totals is None:
                logits = compute_context_logits(
                    group_df, alphabet, n_shards, [column], n_group_tasks
                )
            else:
                logits = totals.logits(wave_slice, column, only_training)
            part = map_batches(
                group_df, logits, column, alphabet, batch_fn, schema, n_group_tasks
            )
            parts.append(scratch.materialize(part))
        return reduce(DataFrame.union, parts)

    return _tuned(partial(read_waves, True), alphabet), partial(read_waves, False)


def learn_alphabet(training: DataFrame) -> Alphabet:
    """Build the alphabet from the byte frequencies of all training texts."""
    partial_counts = map_text_chunks(
        training.select("text"), _count_bytes, "byte bigint, n bigint"
    )
    counts = np.zeros(256, np.int64)
    for byte, n in partial_counts.groupBy("byte").sum("n").collect():
        counts[byte] = n
    return Alphabet.by_frequency(counts)


def _in_waves(df: DataFrame, n_batches: int, scratch: Scratch) -> list[DataFrame]:
    """Split the rows into waves: groups of consecutive batches that can be read independently."""
    n_waves = min(MAX_WAVES, math.ceil(n_batches / WAVE_BATCHES))
    if n_waves == 1:
        return [df]
    df = df.withColumn("wave", expr(f"batch * {n_waves} div {n_batches}"))
    path = f"{scratch.hold(Scratch(df.sparkSession)).folder}/waves"
    partitioned = df.repartition(math.ceil(n_batches / TASK_BATCHES), "batch")
    # Sort a text's scoring and training copies together so they compress to the size of one.
    partitioned = partitioned.sortWithinPartitions("wave", "batch", "doc_id")
    partitioned.write.parquet(path, partitionBy="wave", compression="zstd")
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    return [staged.where(col("wave") == wave).drop("wave") for wave in range(n_waves)]


def _tuned(read_training: CorpusReader, alphabet: Alphabet) -> ContextMixer:
    """Return a mixer initialized with the weighted mean of the states learned per batch."""
    mixer = ContextMixer(alphabet)
    states = read_training("of_others", partial(_tune, mixer), STATE_SCHEMA)
    means = (
        states.select("n", posexplode("state")).groupBy("pos")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(expr("double(sum(n * cast(col as decimal(15, 10)))) / sum(n)"))
    )
    state = np.array([mean for _, mean in sorted(means.collect())], np.float32)
    if len(state):
        mixer.weights.flat, mixer.corrections.flat = np.split(
            state, [mixer.weights.size]
        )
    return mixer


def _tune(mixer: ContextMixer, batch: Batch, logits: np.ndarray) -> pa.Table:
    train_lanes = np.flatnonzero(batch.times_trained[batch.lanes.texts])
    params = (
        mixer.learn_start(batch.lanes, logits, train_lanes)
        if len(train_lanes)
        else [[]]
    )
    state = np.concatenate(params, axis=None, dtype=float)
    return pa.table({"n": [batch.lanes.lengths[train_lanes].sum()], "state": [state]})


def _count_bytes(chunks: Batches) -> Batches:
    for chunk in chunks:
        counts = context_mixing.count_bytes(blank_separated(chunk["text"]))
        yield pa.record_batch({"byte": np.arange(256), "n": counts})


def _count_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        hashes = blank_separated(chunk["text"]).hashes().view(np.int64)
        unique_idx, codes = distinct(hashes)
        yield pa.record_batch({"word": hashes[unique_idx], "count": np.bincount(codes)})


def _score(
    mixer: ContextMixer, frequent: Broadcast, batch: Batch, logits: np.ndarray
) -> pa.Table:
    counts: pd.Series = frequent.value
    scoring_idx = np.flatnonzero(~batch.rows["trains"].to_numpy())
    documents = batch.rows.take(scoring_idx)
    words = blank_separated(documents["text"].combine_chunks())
    hashes = words.hashes().view(np.int64)
    text_idx = words.texts
    vocab_idx = counts.index.get_indexer(hashes)
    is_frequent = vocab_idx >= 0
    rare_idx = np.flatnonzero(vocab_idx < 0)
    log_counts = np.log10(counts.to_numpy()[vocab_idx[is_frequent]] + 1)
    sum_by_text = partial(np.bincount, minlength=len(documents))
    unique_idx, codes = distinct(
        mix64(hashes[rare_idx]) + text_idx[rare_idx].astype(np.uint64)
    )
    rare_counts = pa.StructArray.from_arrays(
        [hashes[rare_idx[unique_idx]], np.bincount(codes)], names=["word", "n"]
    )
    return pa.table(
        {
            "batch": documents["batch"],
            "row": scoring_idx,
            "doc_id": documents["doc_id"],
            "bits": mixer.bits(batch.lanes, logits)[batch.text_of_row[scoring_idx]],
            "n_bytes": context_mixing.encode_texts(words),
            "n_words": words.counts,
            "n_frequent": sum_by_text(text_idx[is_frequent]),
            "frequent_log": sum_by_text(text_idx[is_frequent], log_counts).astype(
                float
            ),
            "rare": to_list_array(
                rare_counts, sum_by_text(text_idx[rare_idx[unique_idx]])
            ),
        }
    )
