"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `id` with its `component`, the smallest reachable ID. Root nodes are omitted.

    `edges` holds undirected edges in the columns `id` and `other`. Each iteration makes every
    node's smallest neighbour its parent, replaces edges between nodes with edges between their
    parents, and points each node at its grandparent (pointer jumping). The edge count never grows
    and paths halve in length. Iteration stops when every non-root node has a single edge, which
    leads to its root.
    """
    node, other = col("id"), col("other")
    while True:
        oriented_cols = greatest(node, other).alias("id"), least(node, other).alias(
            "other"
        )
        edges = scratch.materialize(
            edges.filter(node != other).select(*oriented_cols).distinct()
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        parents = scratch.materialize(
            edges.groupBy("id").agg(F.min(other).alias("parent"))
        )
        with_parent = lookup_join(edges, parents, ["id"], spread_by="other")
        edges = lookup_join(
            with_parent,
            parents.toDF("other", "other_parent"),
            ["other"],
            "left",
            spread_by="id",
            skewed_like=edges,
        ).select(
            when(other == col("parent"), node).otherwise(col("parent")).alias("id"),
            coalesce("other_parent", other).alias("other"),
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("id", "other")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("n_links")
    )
    return nodes.filter("end = 0 AND n_links > 1").count() == 0
