"""End-to-end pipeline tests with injected cases. The toxic word and email address are synthetic."""

import os
from random import Random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import TOKENIZER_FILE
from tests.builders import make_arrow_table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_words

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
    **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
}


def generate_text(seed: int, n_words: int = 60) -> str:
    return " ".join(generate_words(Random(seed), n_words))


def write_data_dir(
    data_dir, documents: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    padded_rows = [row + (None,) * (len(DOCUMENTS) - len(row)) for row in documents]
    tables = {
        "documents": make_arrow_table(DOCUMENTS, padded_rows),
        "labels": make_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": make_arrow_table(
            {"item_id": "bigint", "text": "string"}, benchmark_items
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_docs = {n: generate_text(n) for n in range(90)} | dict(
        enumerate(EDGE_CASE_TEXTS, start=200)
    )
    clean_docs[None] = generate_text(400)
    toxic_docs = {
        n: f"{generate_text(n, 30)} zork {generate_text(-n - 500, 30)}"
        for n in range(100, 130)
    }
    benchmark_text = generate_text(1000, 25)
    docs_to_drop = {
        300: generate_text(1),
        301: generate_text(2) + " more",
        302: f"{generate_text(302)} {benchmark_text}",
    }
    pii_docs = {303: f"{generate_text(303)} ann@example.com"}
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(125)]
    rows = [
        *(clean_docs | toxic_docs | docs_to_drop | pii_docs).items(),
        (5, clean_docs[5]),
    ]
    input_schemas = []

    def record_input_schema(stage):
        return lambda spark, df, data_dir: input_schemas.append(df.dtypes) or stage(
            spark, df, data_dir
        )

    stages = [
        (name, record_input_schema(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, rows, labels, [(0, benchmark_text)])
    )
    assert input_schemas == [list(DOCUMENTS.items())] * 5

    tokens_by_doc = {}
    for chunk in chunks_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = {doc_id: text or "" for doc_id, text in clean_docs.items()} | {
        303: f"{generate_text(303)} <EMAIL>"
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [], [])).isEmpty()
