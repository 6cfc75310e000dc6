"""Group rows by bucket into tiles of bounded size, even when buckets are heavily skewed."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.support.batches import Batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch
from tallyhouse.shipping import ship_package

SIDES = ("left", "right")
TILE_KEY = ["bucket", "left_block", "right_block"]


def build_tiles(
    left: DataFrame, right: DataFrame, weight: Column, scratch: Scratch
) -> DataFrame:
    """Build one row per tile, pairing a `left` block with a `right` block of the same `bucket`.

    Both sides must have the same columns, including `bucket` and `id`. `weight` is the fraction of
    a block that a row occupies. Each side of a bucket is hash-partitioned into as many blocks as
    its total weight requires, so every left-right pair in a bucket appears in exactly one tile.
    Individual pairs are never materialized as rows.
    """
    value_cols = [name for name in left.columns if name != "bucket"]
    combined = left.withColumn("side", lit("left")).unionByName(
        right.withColumn("side", lit("right"))
    )
    is_left = col("side") == "left"
    block_counts = scratch.materialize(
        combined.groupBy("bucket")
        .agg(
            ceil(F.sum(when(is_left, weight))).alias("n_left"),
            ceil(F.sum(when(~is_left, weight))).alias("n_right"),
        )
        .dropna()
    )
    n_blocks = when(is_left, col("n_left")).otherwise(col("n_right"))
    n_opposite_blocks = col("n_left") + col("n_right") - n_blocks
    block = pmod(xxhash64("id"), n_blocks)
    opposite_block = col("facing")
    replicated = (
        lookup_join(combined, block_counts, ["bucket"], spread_by="id")
        .withColumn("facing", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .withColumn("left_block", when(is_left, block).otherwise(opposite_block))
        .withColumn("right_block", when(is_left, opposite_block).otherwise(block))
    )
    return gather_tiles(replicated, TILE_KEY, value_cols)


def gather_tiles(
    df: DataFrame, key_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Group by `key_cols` into one row per tile, collecting `value_cols` into a list per `side`."""
    side_lists = [
        collect_list(when(col("side") == side, struct(*value_cols))).alias(side)
        for side in SIDES
    ]
    # Repartition first, since map-side aggregation into lists would not reduce the shuffle size.
    return df.repartition(*key_cols).groupBy(*key_cols).agg(*side_lists)


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.StructArray, pa.StructArray], pa.RecordBatch],
    schema: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Apply `compare` to each tile's two sides and append the tile's `keep` columns."""
    keep = list(keep)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = []
            for i, (left, right) in enumerate(zip(batch["left"], batch["right"])):
                result = compare(left.values, right.values)
                for name in keep:
                    result = result.append_column(
                        name, pa.repeat(batch[name][i], len(result))
                    )
                results.append(result)
            yield pa.concat_batches(results)

    ship_package(tiles.sparkSession)
    passthrough_fields = [
        f"{name} {tiles.schema[name].dataType.simpleString()}" for name in keep
    ]
    return tiles.select(*SIDES, *keep).mapInArrow(
        process_partition, ", ".join([schema, *passthrough_fields])
    )
