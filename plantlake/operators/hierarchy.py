"""Operators for hierarchies in which each ``node`` has at most one ``parent``. Chains may be deep, broken or cyclic.

Uses pointer jumping: each iteration replaces a node's pointer with its target's pointer, doubling the distance covered.
Any depth takes a logarithmic number of iterations, each with one row per node; the transitive closure is never built.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from plantlake.operators.joins import join_lookup, salted_join
from plantlake.operators.ordered import apply_ordered
from plantlake.sources.checkpoints import materialize


def join_successor_state(df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Join each row to the state of the node it points to, added as the struct column ``ahead``."""
    targets_df = state_df.select(
        col("node").alias("pointer"), struct(*state_df.columns).alias("ahead")
    )
    # The join key is skewed: pointers converge on the root, and most are null by the last iterations.
    joined_df = salted_join(df.filter("pointer IS NOT NULL"), targets_df, "pointer")
    return joined_df.unionByName(df.filter("pointer IS NULL"), allowMissingColumns=True)


def resolve_parent_chains(links_df: DataFrame) -> DataFrame:
    """Follow each node's parent chain until it reaches a parent that is not in the table.

    Adds ``end``, the first parent that is not itself a node (null if the last node has no parent), ``hops``,
    the number of links followed to it, and ``loops``. If the chain runs into a cycle, ``end`` and ``hops`` are null.
    """
    state_df = materialize(
        links_df.selectExpr(
            "node", "parent", "parent AS pointer", "1L AS hops", "true AS open"
        )
    )
    resolved_dfs = []
    open_count = state_df.count()
    prev_open_count = None
    # Each iteration resolves at least the shortest open acyclic chain, so an unchanged count means only cycles remain.
    while open_count not in (0, prev_open_count):
        next_state_df = join_successor_state(
            state_df.filter("open"), reduce(DataFrame.union, resolved_dfs, state_df)
        ).selectExpr(
            "node",
            "parent",
            "if(ahead.node IS NULL, pointer, ahead.pointer) AS pointer",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.open, false) AS open",
        )
        resolved_dfs.append(state_df.filter("NOT open"))
        state_df = materialize(next_state_df.hint("rebalance"))
        open_count, prev_open_count = state_df.filter("open").count(), open_count
    return reduce(DataFrame.union, resolved_dfs, state_df).selectExpr(
        "node",
        "parent",
        "if(open, NULL, pointer) AS end",
        "if(open, NULL, hops) AS hops",
        "open AS loops",
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def _compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the totals and ``height`` of each node's subtree. The values are invalid where ``on_loop`` is true."""
    state_df = nodes.selectExpr(
        "node", "parent", "parent AS pointer", "0L AS height", *measures
    )
    finished_dfs = []
    stride = 1
    prev_reached_count = None
    while True:
        advanced_df = join_successor_state(state_df, state_df).select(
            "node", "parent", "ahead.pointer", "height", *measures
        )
        contributions_df = state_df.filter("pointer IS NOT NULL").select(
            col("pointer").alias("node"),
            (col("height") + stride).alias("height"),
            *measures
        )
        state_df = materialize(
            advanced_df.unionByName(contributions_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("parent", "pointer", "height")),
                *_sum_measures(measures)
            )
        )
        # Fewer nodes are reached as the stride grows, until only nodes on cycles remain.
        was_reached = col("height") >= stride
        reached_count = state_df.filter(was_reached).count()
        if reached_count in (0, prev_reached_count):
            return reduce(DataFrame.unionByName, finished_dfs, state_df).withColumn(
                "on_loop", was_reached
            )
        is_active = was_reached | col("pointer").isNotNull()
        finished_dfs.append(state_df.filter(~is_active))
        state_df = state_df.filter(is_active)
        stride = 2 * stride
        prev_reached_count = reached_count


def _compute_cycle_positions(cycle_nodes_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its cycle (``anchor``) and its ``distance`` to that node."""
    state_df = cycle_nodes_df.selectExpr(
        "node",
        "parent AS pointer",
        "node AS anchor",
        "0L AS distance",
        "true AS changed",
    )
    stride = 1
    while not state_df.filter("changed").isEmpty():
        has_smaller_anchor = col("ahead.anchor") < col("anchor")
        next_state_df = join_successor_state(state_df, state_df).select(
            "node",
            "ahead.pointer",
            least("anchor", "ahead.anchor").alias("anchor"),
            when(has_smaller_anchor, col("ahead.distance") + stride)
            .otherwise(col("distance"))
            .alias("distance"),
            has_smaller_anchor.alias("changed"),
        )
        state_df = materialize(next_state_df.hint("rebalance"))
        stride *= 2
    return state_df.select("node", "anchor", "distance")


def _compute_cycle_totals(
    nodes: DataFrame, subtrees_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals and ``height`` for nodes on cycles, covering the whole cycle and every tree attached to it."""
    positions_df = _compute_cycle_positions(subtrees_df.filter("on_loop"))
    branches_df = subtrees_df.filter("NOT on_loop").selectExpr(
        "parent AS node", "height + 1 AS height", *measures
    )
    trees_df = materialize(
        nodes.selectExpr("node", "0L AS height", *measures)
        .unionByName(branches_df)
        .join(positions_df, "node")
        .groupBy("anchor", "distance", "node")
        .agg(
            (F.max("height") + col("distance")).alias("to_anchor"),
            *_sum_measures(measures)
        )
    )
    cycles_df = trees_df.groupBy("anchor").agg(
        count("*").alias("length"),
        F.max("to_anchor").alias("farthest"),
        *_sum_measures(measures)
    )
    # Paths from trees attached closer to the anchor than a given node must wrap around the cycle to reach that node.
    running_max_df = apply_ordered(
        trees_df.drop(*measures),
        ["anchor"],
        ["distance"],
        lambda df, ordering: ordering.with_prior(
            df, farthest_nearer=(F.max, "to_anchor")
        ),
    )
    return join_lookup(running_max_df, cycles_df, "anchor").selectExpr(
        "node",
        "greatest(farthest, farthest_nearer + length) - distance AS height",
        *measures
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the ``measures`` over each node and all of its descendants, counting each node once.

    ``height`` is the longest shortest-path distance from a descendant to the node. Every non-null parent must
    exist as a node. ``nodes`` is read several times, so pass a materialized DataFrame.
    """
    subtrees_df = _compute_subtree_totals(nodes, measures)
    acyclic_df = subtrees_df.filter("NOT on_loop").select("node", "height", *measures)
    if subtrees_df.filter("on_loop").isEmpty():
        return acyclic_df
    return acyclic_df.unionByName(_compute_cycle_totals(nodes, subtrees_df, measures))
