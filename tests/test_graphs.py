"""Test components, hierarchies and centrality against brute force on chains, stars, cycles and random graphs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from plantlake.operators import centrality
from plantlake.operators.centrality import page_rank
from plantlake.operators.components import connected_components
from plantlake.operators.hierarchy import (
    resolve_parent_chains,
    join_successor_state,
    subtree_totals,
)
from plantlake.plans.badges import door_traffic_rank
from plantlake.plans.workforce.compliance import build_reporting_hierarchy
from tests.support import expected_rows, values


def test_connected_components_match_brute_force(frame):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(599, leaf) for leaf in range(500, 599)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    expected = []
    for edge in (set(edge) for edge in edges if len(set(edge)) == 2):
        expected = [group for group in expected if not group & edge] + [
            edge.union(*(g for g in expected if g & edge))
        ]

    actual = {}
    noisy_edges_df = frame(
        "a int, b int", [*edges, *edges[:9], (7000, 7000), (1, None)]
    )
    for node, component in connected_components(noisy_edges_df).collect():
        actual.setdefault(component, set()).add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in members for component_id, members in actual.items())


def random_parents_with_cycles(seed):
    """Return a node-to-parent map with a long chain, cycles of several lengths and randomly attached descendants."""
    rng = random.Random(seed)
    parents = {node: node - 1 if node else None for node in range(70)}
    for length in (1, 2, 4, 13):
        cycle = rng.sample(range(len(parents), len(parents) + length), length)
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    for node in range(len(parents), 200):
        parents[node] = rng.randrange(60, node)
    return parents


def walk(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_resolve_parent_chains_matches_sequential_traversal(frame):
    parents = {**random_parents_with_cycles(1), 300: 999, 301: 300}
    expected = []
    for node in sorted(parents):
        path, end = walk(parents, node)
        expected.append(
            (
                node,
                parents[node],
                *((None, None, True) if end in path else (end, len(path), False)),
            )
        )
    assert (
        values(resolve_parent_chains(frame("node int, parent int", parents.items())))
        == expected
    )


def test_subtree_totals_count_each_node_once(frame, either_scale):
    parents = random_parents_with_cycles(2)
    expected = {node: (0, 0) for node in parents}
    for descendant in parents:
        for distance, ancestor in enumerate(walk(parents, descendant)[0]):
            expected[ancestor] = (
                max(expected[ancestor][0], distance),
                expected[ancestor][1] + descendant,
            )
    nodes_df = frame(
        "node int, parent int, weight int",
        [(node, parent, node) for node, parent in parents.items()],
    )
    assert values(subtree_totals(nodes_df, ["weight"])) == [
        (node, *expected[node]) for node in sorted(parents)
    ]


def compute_stationary_distribution(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[source], node_index[target]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, probabilities))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1, 3)],
        [(1, 2, 5), (2, 1, 1), (2, 3, 1), (4, 4, 2), (5, 4, 1)],
        [(node, (node + 1) % 30, 1) for node in range(30)] + [(99, 0, 1)],
    ],
    ids=["single", "dead end and island", "ring"],
)
def test_page_rank_matches_stationary_distribution(frame, edges):
    scores = dict(
        page_rank(frame("source int, target int, weight int", edges)).collect()
    )
    assert scores == pytest.approx(compute_stationary_distribution(edges), rel=1e-7)


def test_page_rank_balances_partitions_for_skewed_hub_without_changing_scores(
    frame, as_if_huge, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    original_along_edges = centrality._along_edges
    captured_dfs = []

    def spy_along_edges(scores, transitions):
        captured_dfs.append(original_along_edges(scores, transitions))
        return captured_dfs[-1]

    monkeypatch.setattr(centrality, "_along_edges", spy_along_edges)
    edges = [
        edge
        for node in range(1, 900)
        for edge in ((0, node, 1 + node % 3), (node, 0, 5), (node, node, 1))
    ]
    scores = dict(
        page_rank(frame("source int, target int, weight int", edges)).collect()
    )
    assert scores == pytest.approx(compute_stationary_distribution(edges), rel=1e-7)
    partition_sizes = list(
        Counter(captured_dfs[0].select(spark_partition_id()).collect()).values()
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.4 * np.mean(
        partition_sizes
    )


def test_door_traffic_rank_matches_stationary_distribution_of_flows(spark, tiny_dir):
    rows = expected_rows(tiny_dir, "door_flow_matrix")
    flows = [
        (row["origin_door_name"], row["end_door_name"], row["segment_count"])
        for row in rows
    ]
    doors = door_traffic_rank(spark, tiny_dir).collect()
    assert {door.door_name: door.score for door in doors} == pytest.approx(
        compute_stationary_distribution(flows), rel=1e-7
    )
    for door in doors:
        assert door.arrivals == sum(
            count for _, end, count in flows if end == door.door_name
        )
        assert door.departures == sum(
            count for origin, _, count in flows if origin == door.door_name
        )


@pytest.mark.parametrize("crowded", ["0", None])
def test_hierarchy_joins_balance_partitions_for_skewed_parent_key(
    frame, as_if_huge, configure, crowded
):
    configure({"spark.sql.adaptive.enabled": False})
    edges = [
        (str(node), crowded if node % 3 == 0 else str(node - 1))
        for node in range(1, 9000)
    ] + [("0", None)]
    directory_df = frame("employee_id string, manager_email string", edges).withColumn(
        "work_email", col("employee_id")
    )
    state_df = frame("node string, pointer string", [edge for edge in edges if edge[1]])
    assert values(build_reporting_hierarchy(directory_df)) == sorted(edges)
    for joined_df in (
        build_reporting_hierarchy(directory_df),
        join_successor_state(state_df, state_df),
    ):
        partition_sizes = list(
            Counter(
                row.part
                for row in joined_df.withColumn("part", spark_partition_id()).collect()
            ).values()
        )
        assert len(partition_sizes) == 8 and max(partition_sizes) < 1.4 * np.mean(
            partition_sizes
        )
