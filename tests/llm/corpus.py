"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi do du fa fe go gu ha ki ko la li mo mu na ne po pu ra ri so su ta ti".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "x",
    "12345 !?",
    "É ß İ 😀 漢字 é﻿",
    "a" * 200_000,
    "word " * 60_000,
]
# Column names that the operators also use.
CONFLICTING_COLUMNS = (
    "id score count word bucket component kept spans sketch threshold rejected toxic row n best "
    "fingerprint document item_id has_letter length salt order offset file finding layout norm"
).split()


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random pseudo-words, a few of which occur frequently."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
        }
    )
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS` not already present."""
    return df.withColumns(
        {c: lit("extra") for c in CONFLICTING_COLUMNS if c not in df.columns}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, Row]:
    """Collect a DataFrame's rows into a dict keyed by ID."""
    return {row[id_col]: row for row in df.collect()}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
