"""Apply vectorized functions to texts in Spark tasks, in chunks of bounded size.

Texts are never split across chunks, so task memory scales with the longest text rather than the
partition size.
"""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.support.arrays import bounded_slices
from tallyhouse.llm.support.columns import sanitize_text
from tallyhouse.shipping import ship_package

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 128

Batches = Iterator[pa.RecordBatch]


def map_text_column(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of `text`, returning one value per row. Nulls are treated as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])
        release_memory()
        return values

    return make_arrow_udf(spark, process_batch, return_type)(sanitize_text())


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Ship the package to the executors and wrap `func` in an Arrow UDF."""
    ship_package(spark)
    # Mark the UDF nondeterministic so the optimizer can't duplicate the costly call in filters.
    return arrow_udf(func, return_type).asNondeterministic()


def map_text_chunks(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run `mapInArrow` on rows chunked by `text` size. Null texts are treated as empty."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], chunk_bytes)
        )
        release_memory()

    ship_package(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(process_partition, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of at most `chunk_bytes` each. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes)


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS, so idle reused workers don't retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def settle_worker() -> None:
    """Freeze live objects once per worker, so post-task garbage collection skips loaded modules."""
    gc.collect()
    gc.freeze()


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()
