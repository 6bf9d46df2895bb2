"""Weighted PageRank, computed with iterative joins until convergence.

The scores are proportional to the solution of ``x = (1 - damping) + damping * inflow(x)``, which needs
no global sum per iteration: the mass lost at dangling nodes is restored by normalizing once at the end. Loosely
connected subgraphs, such as sites, slow down power iteration, so every few steps the iterates are combined
into a better starting vector (reduced rank extrapolation; Sidi, "Vector extrapolation methods with applications
to solution of large systems of equations and to PageRank computations", 2008).

To avoid skew, a hub's outgoing edges are salted into slices once, and each iteration replicates its score to every
slice, so no single task processes all of them.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, sequence

from plantlake.config import get_hot_group_rows
from plantlake.operators.joins import Lookup, broadcast_if_small
from plantlake.sources.checkpoints import materialize

_STEPS_PER_ROUND = 8


def _build_node_lookup(edges_df: DataFrame) -> Lookup:
    """Build a lookup of each node's total outgoing weight (``outflow``) and number of salt buckets (``slices``)."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    num_slices = floor(count("weight") / get_hot_group_rows(edges_df.sparkSession)) + 1
    return Lookup(
        endpoints_df.groupBy("node").agg(
            F.sum("weight").alias("outflow"), num_slices.alias("slices")
        ),
        "node",
    )


def _build_transitions(edges_df: DataFrame, node_lookup: Lookup) -> DataFrame:
    """Compute each edge's transition probability, plus a zero-weight self-loop per node to carry earlier iterates."""
    transitions_df = node_lookup.join(
        edges_df.selectExpr("source AS node", "target", "weight"), "inner"
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), slices) AS slice",
        "target",
        "weight / outflow AS share",
        "false AS stays",
    )
    self_loops_df = node_lookup.rows.selectExpr(
        "node", "0L AS slice", "node AS target", "0D AS share", "true AS stays"
    )
    return broadcast_if_small(transitions_df.unionByName(self_loops_df))


def _along_edges(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    replicated_df = scores.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    return replicated_df.join(transitions, ["node", "slice"])


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Compute the iterates ``x1`` to ``x8``, starting from the column ``x0``."""
    for step in range(_STEPS_PER_ROUND):
        history_cols = [
            expr(f"max(if(stays, {name}, NULL)) AS {name}")
            for name in scores.columns
            if name != "node"
        ]
        next_score = (1 - damping) + damping * F.sum(col("share") * col(f"x{step}"))
        grouped_by_target = _along_edges(scores, transitions).groupBy(
            col("target").alias("node")
        )
        scores = grouped_by_target.agg(*history_cols, next_score.alias(f"x{step + 1}"))
    return materialize(scores)


def _extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Return weights, summing to 1, that minimize the norm of the combined step deltas, given their inner products."""
    gram = np.reshape(inner_products, (_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    weights = np.linalg.solve(
        gram / np.trace(gram) + 1e-14 * np.eye(_STEPS_PER_ROUND),
        np.ones(_STEPS_PER_ROUND),
    )
    return (weights / weights.sum()).tolist()


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node`` and ``score`` for an edge list with ``source``, ``target`` and a positive ``weight``.

    Scores sum to 1. Iteration stops once a step changes them by less than ``tolerance`` in L1 norm.
    ``edges_df`` is read several times, so pass a materialized DataFrame.
    """
    node_lookup = _build_node_lookup(edges_df)
    transitions = _build_transitions(edges_df, node_lookup)
    delta_exprs = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_ROUND)]
    inner_products_sql = ", ".join(
        f"sum({a} * {b})" for a in delta_exprs for b in delta_exprs
    )

    scores = node_lookup.rows.selectExpr("node", "slices", "1D AS x0")
    prev_residual = math.inf
    extrapolate = True
    while True:
        iterates_df = _run_power_iterations(scores, transitions, damping)
        total_score, residual, gram = iterates_df.selectExpr(
            f"sum(x{_STEPS_PER_ROUND})",
            f"sum(abs{delta_exprs[-1]})",
            f"array({inner_products_sql})",
        ).first()
        if not residual or residual < tolerance * total_score:
            return iterates_df.select(
                "node", (col(f"x{_STEPS_PER_ROUND}") / lit(total_score)).alias("score")
            )
        # Power iteration is guaranteed to shrink the residual by this factor; fall back to it if extrapolation doesn't.
        extrapolate = (
            extrapolate and residual <= prev_residual * damping**_STEPS_PER_ROUND
        )
        weights = (
            _extrapolation_weights(gram)
            if extrapolate
            else [0.0] * (_STEPS_PER_ROUND - 1) + [1.0]
        )
        initial_score = sum(
            weight * col(f"x{step}") for step, weight in enumerate(weights, start=1)
        )
        scores = iterates_df.select("node", "slices", initial_score.alias("x0"))
        prev_residual = residual
