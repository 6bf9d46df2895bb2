"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours. With ranks
re-randomized each time, the graph shrinks by a constant factor regardless of its shape, so even long chains take a
logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from plantlake.operators.joins import Lookup
from plantlake.sources.checkpoints import materialize

# The first iterations rank by node ID, which collapses stars and dense subgraphs into their smallest node.
_MAX_PASSES_BY_NODE = 4


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(edges_df.filter("a != b").select(*sorted_endpoints).distinct())


def _find_merge_targets(edges_df: DataFrame, iteration: int) -> Lookup:
    def rank_key(endpoint: str) -> Column:
        rank = (
            lit(0)
            if iteration < _MAX_PASSES_BY_NODE
            else xxhash64(lit(iteration), endpoint)
        )
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("old"),
        least(rank_key("a"), rank_key("b")).alias("best"),
    )
    return Lookup(
        candidates_df.groupBy("old").agg(F.min("best")["node"].alias("new")), "old"
    )


def _relabel(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined_df = mapping.join(df.withColumnRenamed(column, "old"))
    return joined_df.withColumn(column, coalesce("new", "old")).select(*df.columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node in a two-column edge list.

    Each component is identified by one of its nodes, chosen deterministically.
    """
    edges_df = _normalize_edges(edges_df.toDF("a", "b"))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(_find_merge_targets(edges_df, len(mappings)))
        edges_df = _normalize_edges(
            _relabel(_relabel(edges_df, "a", mappings[-1]), "b", mappings[-1])
        )

    # Compose the mappings in reverse order, smallest first, so that the full node set is joined only once.
    mapping = mappings.pop()
    while mappings:
        composed_df = _relabel(
            mappings.pop().rows.toDF("node", "component"), "component", mapping
        )
        mapping = Lookup(composed_df.toDF("old", "new"), "old")
    return mapping.rows.toDF("node", "component")
