"""Cluster near-duplicate documents with b-bit MinHash.

1. Sketch every text and deduplicate identical shingle sets, keeping one representative each.
2. Bucket the representatives by LSH band and compare each with its bucket's leader (smallest id).
   This is linear in the bucket size and resolves clusters of near-identical documents of any size.
3. In buckets that still span several components, compare members outside the largest component
   with all members in bounded tiles. This avoids capping buckets or materializing all pairs.

Each comparison first estimates similarity from the packed signatures. The full shingle sets are
only fetched to verify pairs that pass this filter.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tallyhouse.llm.minhash import MinHash, intersection_sizes
from tallyhouse.llm.support.arrays import to_matrix
from tallyhouse.llm.support.batches import map_text_column
from tallyhouse.llm.support.components import connected_components
from tallyhouse.llm.support.tiles import SIDES, gather_tiles, map_tiles, build_tiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch, materialize

SKETCH_TYPE = "n_shingles bigint, fingerprint binary, bands array<bigint>, signature array<bigint>"
# Approximate size limits for one side of a tile, in documents and in total shingles.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18


def near_duplicates(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents share an edge
    if the Jaccard similarity of their shingle sets is at or above the threshold. Each connected
    component is identified by its smallest id, and that document is kept.

    Rows with null text or no words have no edges. Rows with a null id also have none: they are
    kept and get a null component. Rows with duplicate ids share the same component.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        sketch = map_text_column(spark, minhash.sketches, SKETCH_TYPE).alias("sketch")
        sketches = scratch.materialize(
            documents.select(col("doc_id").cast("bigint"), sketch).select(
                "doc_id", "sketch.*"
            )
        )
        is_valid = (col("n_shingles") > 0) & isnotnull("doc_id")
        representatives = scratch.materialize(
            sketches.filter(is_valid)
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("doc_id").alias("id"),
                first("bands").alias("bands"),
                first("signature").alias("signature"),
            )
        )
        components = _find_components(documents, representatives, minhash, scratch)
        lookup = scratch.materialize(
            _with_component(representatives, components).select(
                "fingerprint", "component"
            )
        )
        component = when(is_valid, col("component")).otherwise(col("doc_id"))
        return materialize(
            lookup_join(
                sketches, lookup, ["fingerprint"], "left", spread_by="doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the full rows that `near_duplicates` keeps, deduplicated on `doc_id` and `text`."""
    duplicates = near_duplicates(documents, minhash).filter("NOT kept").select("doc_id")
    retained = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return retained.dropDuplicates(["doc_id", "text"])


def _find_components(
    documents: DataFrame, representatives: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return `id` and `component` for each representative connected to a smaller id."""
    members = scratch.materialize(_find_shared_buckets(representatives, scratch))
    candidates = scratch.materialize(
        _build_candidates(documents, representatives, members, minhash)
    )
    components = connected_components(
        _find_leader_edges(members, candidates, minhash), scratch
    )
    cross_edges = _find_cross_component_edges(
        members, candidates, components, minhash, scratch
    )
    return connected_components(
        components.toDF("id", "other").union(cross_edges), scratch
    )


def _find_shared_buckets(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `id` in a shared `bucket`, with `n_members` and the smallest id as `leader`."""
    entries = representatives.select("id", explode("bands").alias("bucket"))
    buckets = scratch.materialize(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return lookup_join(entries, buckets, ["bucket"], spread_by="id")


def _build_candidates(
    documents: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the sketch and full set of `shingles` for each `id` in a shared bucket."""
    sketches = representatives.select("id", "n_shingles", "signature").join(
        members.select("id").distinct(), "id"
    )
    shingles = map_text_column(
        documents.sparkSession, minhash.shingle_sets, "array<bigint>"
    )
    return sketches.join(
        documents.select(col("doc_id").alias("id"), "text"), "id"
    ).select(*sketches.columns, shingles.alias("shingles"))


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, col_name: str) -> DataFrame:
        values = candidates.select("id", col_name)
        leader_values = values.toDF("leader", f"leader_{col_name}")
        joined = lookup_join(
            pairs, leader_values, ["leader"], spread_by="id", skewed_like=members
        )
        return joined.join(values, "id")

    pairs = members.filter("id <> leader").select("id", "leader").distinct()
    n_differing = _count_differing_hashes(
        col("signature"), col("leader_signature"), minhash
    )
    is_candidate = minhash.estimate(n_differing) >= minhash.least_estimate
    filtered = (
        join_pair_values(pairs, "signature").filter(is_candidate).select("id", "leader")
    )
    sets = col("shingles"), col("leader_shingles")
    sizes = [
        size(shingles).cast("bigint") for shingles in (array_intersect(*sets), *sets)
    ]
    verified = join_pair_values(filtered, "shingles").filter(minhash.is_similar(*sizes))
    return verified.select("id", col("leader").alias("other"))


def _count_differing_hashes(left: Column, right: Column, minhash: MinHash) -> Column:
    plane_size = minhash.n_hashes // 64
    xor_words = [left[i].bitwiseXOR(right[i]) for i in range(plane_size * minhash.bits)]
    diff_masks = [
        reduce(Column.bitwiseOR, xor_words[i::plane_size]) for i in range(plane_size)
    ]
    return sum(map(bit_count, diff_masks))


def _find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between components whose members share a bucket but have not been compared."""
    pending = members.filter("id <> leader AND n_members > 2").select("bucket", "id")
    sketches = _with_component(candidates.drop("shingles"), components)
    pending = scratch.materialize(pending.join(sketches, "id"))
    mixed_buckets = scratch.materialize(
        pending.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        .filter("n > 1")
        .select("bucket", col("largest.component").alias("largest"))
    )
    entries = scratch.materialize(
        lookup_join(pending, mixed_buckets, ["bucket"], spread_by="id")
    )
    minority_entries = entries.filter("component <> largest")
    row_weight = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    members_type = "array<struct<id:bigint,component:bigint>>"
    # The same documents often collide in several bands. Deduplicate tiles to verify each only once.
    candidate_tiles = scratch.materialize(
        map_tiles(
            build_tiles(minority_entries, entries, least(row_weight, lit(1)), scratch),
            partial(_filter_candidate_members, minhash),
            f"left {members_type}, right {members_type}",
        )
        .distinct()
        .withColumn("tile", monotonically_increasing_id())
    )
    exploded = candidate_tiles.unpivot("tile", list(SIDES), "side", "members").select(
        "tile", "side", inline("members")
    )
    enriched = lookup_join(
        exploded, candidates.select("id", "shingles"), ["id"], spread_by="tile"
    )
    return map_tiles(
        gather_tiles(enriched, ["tile"], ["component", "shingles"]),
        partial(_find_spanning_edges, minhash),
        "id bigint, other bigint",
    )


def _filter_candidate_members(
    minhash: MinHash, strays: pa.StructArray, others: pa.StructArray
) -> pa.RecordBatch:
    """Return one row of the tile members with a candidate match, or no rows if there are none."""
    signatures = [to_matrix(side.field("signature")) for side in (strays, others)]
    matches = (
        minhash.estimate(minhash.differing_hashes(*signatures))
        >= minhash.least_estimate
    )
    left_comp, right_comp = (
        side.field("component").to_numpy() for side in (strays, others)
    )
    # Pairs with both members outside the largest component appear in both orders. Keep only one.
    matches &= (left_comp[:, None] > right_comp) | (
        right_comp == others.field("largest").to_numpy()
    )

    def filter_side(side: pa.StructArray, mask: np.ndarray) -> pa.ListArray:
        rows = (
            pa.RecordBatch.from_struct_array(side)
            .select(["id", "component"])
            .filter(mask)
        )
        return pa.ListArray.from_arrays(
            [0, len(rows)], rows.sort_by("id").to_struct_array()
        )

    sides = {
        "left": filter_side(strays, matches.any(1)),
        "right": filter_side(others, matches.any(0)),
    }
    return pa.record_batch(sides)[: int(matches.any())]


def _find_spanning_edges(
    minhash: MinHash, left: pa.StructArray, right: pa.StructArray
) -> pa.RecordBatch:
    """Return a minimal set of edges connecting the components with similar members in a tile."""
    sets = left.field("shingles"), right.field("shingles")
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy().astype(np.int64) for side in sets
    )
    is_similar = minhash.is_similar(
        intersection_sizes(*sets), left_sizes[:, None], right_sizes
    )
    components, inverse = np.unique(
        np.concatenate([left.field("component"), right.field("component")]),
        return_inverse=True,
    )
    roots = components.copy()
    for row in np.flatnonzero(is_similar.any(1)):
        roots_to_merge = roots[
            np.append(inverse[len(left) :][is_similar[row]], inverse[row])
        ]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch({"id": components, "other": roots}).filter(
        components != roots
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))
