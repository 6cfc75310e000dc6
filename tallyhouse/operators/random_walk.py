"""Join-based PageRank over multiple weighted graphs at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Scratch, materialize

NODE_KEY = ["graph", "node"]
STEPS_PER_WRITE = 8
LINKS_PER_SALT = 10_000


def stationary_distribution(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank `score` of each `graph` and `node`, within a relative `tolerance`.

    `edges_df` has `graph`, `source`, `target` and `weight`. Every node must appear as a target,
    and a row with a null source only declares its target. The walk follows an edge with probability
    `damping`. Otherwise, or from a dangling node, it teleports to a random node of the same graph.

    Teleportation is uniform in both cases, so the scores are proportional to the solution of
    visits = jump + damping * P * visits, for any constant `jump`. If every node's residual is within
    a fraction of `jump`, that fraction also bounds the relative error. Every few iterations `jump`
    is refitted to the current visits, which removes the slowest-decaying error component.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    with Scratch(edges_df.sparkSession) as scratch:
        transitions_df = scratch.materialize(
            _transition_probabilities(scratch.materialize(edges_df), damping)
        )
        initial_exprs = "1D AS visits", f"{1 - damping}D AS jump"
        state_df = transitions_df.dropna(subset="n_salts").selectExpr(
            *NODE_KEY, "n_salts", *initial_exprs
        )
        while True:
            for _ in range(STEPS_PER_WRITE):
                state_df = _power_iteration_step(state_df, transitions_df)
            state_df = scratch.materialize(
                state_df.withColumn("fit", expr("jump + previous - visits"))
            )
            graph_stats_df = scratch.materialize(
                state_df.groupBy("graph").agg(
                    avg("fit").alias("best_jump"),
                    (F.max("fit") - F.min("fit")).alias("spread"),
                    F.sum("previous").alias("total"),
                )
            )
            state_df = lookup_join(
                state_df, graph_stats_df, ["graph"], spread_by="node"
            )
            if graph_stats_df.filter(
                col("spread") > tolerance * col("best_jump")
            ).isEmpty():
                return materialize(
                    state_df.selectExpr(*NODE_KEY, "previous / total AS score")
                )
            refit_exprs = "visits - jump + best_jump AS visits", "best_jump AS jump"
            state_df = state_df.selectExpr(*NODE_KEY, "n_salts", *refit_exprs)


def _transition_probabilities(edges_df: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (`chance`), salting high-out-degree nodes.

    Each node also gets a zero-probability self-loop, its only row with a non-null `n_salts`.
    """
    out_edges_df = edges_df.filter(col("source").isNotNull()).withColumnRenamed(
        "source", "node"
    )
    node_totals_df = out_edges_df.groupBy(NODE_KEY).agg(
        F.sum("weight").alias("weight_out"),
        ceil(count("*") / LINKS_PER_SALT).alias("n_salts"),
    )
    probability = (damping * col("weight") / col("weight_out")).alias("chance")
    salt = pmod(xxhash64("target"), "n_salts").alias("salt")
    self_loops_df = (
        edges_df.selectExpr("graph", "target AS node")
        .distinct()
        .join(node_totals_df, NODE_KEY, "left")
        .fillna({"n_salts": 1})
        .selectExpr(
            *NODE_KEY, "node AS target", "0D AS chance", "0L AS salt", "n_salts"
        )
    )
    return (
        lookup_join(out_edges_df, node_totals_df, NODE_KEY, spread_by="target")
        .select(*NODE_KEY, "target", probability, salt)
        .unionByName(self_loops_df, allowMissingColumns=True)
    )


def _power_iteration_step(state_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Run one iteration. Self-loops carry state forward, so the plan reads `state_df` only once."""
    salts = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    return (
        transitions_df.join(
            state_df.select(*NODE_KEY, "visits", "jump", salts), [*NODE_KEY, "salt"]
        )
        .groupBy("graph", col("target").alias("node"))
        .agg(
            (F.max("jump") + F.sum(col("chance") * col("visits"))).alias("visits"),
            F.max("jump").alias("jump"),
            F.max("n_salts").alias("n_salts"),
            F.max(when(isnotnull("n_salts"), col("visits"))).alias("previous"),
        )
    )
