"""The critical path method (Kelley and Walker, 1959) for many projects that share one small precedence graph.

Each project's tasks are collected into one row. The forward and backward passes over the graph are then a chain of
projections, so any number of projects takes a single shuffle and no iteration.
"""

from collections.abc import Collection, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, collect_list, expr, get, lit, struct


def _extremum_sql(func_name: str, terms: Sequence[str], default: str) -> str:
    return (
        f"{func_name}({', '.join(terms)})"
        if len(terms) > 1
        else terms[0] if terms else default
    )


def _find_parallel_tasks(
    predecessor_indices: Sequence[Sequence[int]],
) -> list[list[int]]:
    """For each task in topological order, list the tasks that are neither its ancestors nor its descendants."""
    ancestors_or_self: list[set[int]] = []
    for i, preds in enumerate(predecessor_indices):
        ancestors_or_self.append({i}.union(*(ancestors_or_self[j] for j in preds)))
    indices = range(len(predecessor_indices))
    return [
        [
            j
            for j in indices
            if j not in ancestors_or_self[i] and i not in ancestors_or_self[j]
        ]
        for i in indices
    ]


def compute_critical_path(
    tasks_df: DataFrame,
    project_keys: Sequence[str],
    task_name: Column,
    duration_col: str,
    predecessors: Mapping[str, Collection[str]],
    drag: bool = False,
) -> DataFrame:
    """Schedule each project's tasks as early as their ``predecessors`` allow. Expects one row per project and task.

    Adds the task's ``earliest_start``, the project's ``path_length``, and how far the task can slip without
    delaying the project (``total_float``) or any successor (``free_float``). Tasks that are missing from a project or
    have a null duration count as zero duration. Tasks missing from the graph get null floats. Cycles raise an error.

    If ``drag`` is set, also adds a ``drag`` column: how much shorter the project would be if the task had zero
    duration. Shortening a task by less than its drag shortens the project by the same amount.
    """
    task_names = list(TopologicalSorter(predecessors).static_order())
    predecessor_indices = [
        [task_names.index(pred) for pred in predecessors.get(name, ())]
        for name in task_names
    ]
    successor_indices = [
        [j for j, preds in enumerate(predecessor_indices) if i in preds]
        for i in range(len(task_names))
    ]

    task_index = array_position(lit(task_names), task_name).cast("int") - 1
    duration_aggs = [
        expr(f"max(if(_place = {i}, nvl(`{duration_col}`, 0), 0)) AS takes_{i}")
        for i in range(len(task_names))
    ]
    collected_tasks = collect_list(struct(*tasks_df.columns, "_place")).alias("tasks")
    projects_df = (
        tasks_df.withColumn("_place", task_index)
        .groupBy(*project_keys)
        .agg(collected_tasks, *duration_aggs)
        .drop(*project_keys)
    )

    def max_finish_sql(indices: Sequence[int]) -> str:
        return _extremum_sql(
            "greatest", [f"early_{i} + takes_{i}" for i in indices], "0"
        )

    for i, preds in enumerate(predecessor_indices):
        projects_df = projects_df.selectExpr(
            "*", f"{max_finish_sql(preds)} AS early_{i}"
        )
    projects_df = projects_df.selectExpr(
        "*",
        f"{max_finish_sql([i for i, succs in enumerate(successor_indices) if not succs])} AS path_length",
    )

    def min_successor_start_sql(prefix: str, i: int) -> str:
        return _extremum_sql(
            "least", [f"{prefix}_{j}" for j in successor_indices[i]], "path_length"
        )

    for i in reversed(range(len(task_names))):
        projects_df = projects_df.selectExpr(
            "*", f"{min_successor_start_sql('late', i)} - takes_{i} AS late_{i}"
        )

    # Drag is bounded by the task's own duration and by the total float of every parallel task.
    drag_bounds = [
        [f"takes_{i}", *(f"late_{j} - early_{j}" for j in parallel_tasks)]
        for i, parallel_tasks in enumerate(_find_parallel_tasks(predecessor_indices))
    ]
    drag_exprs = [
        f", {_extremum_sql('least', terms, '0')} AS drag" if drag else ""
        for terms in drag_bounds
    ]
    timings_sql = ", ".join(
        f"struct(early_{i} AS earliest_start, late_{i} - early_{i} AS total_float, "
        f"{min_successor_start_sql('early', i)} - early_{i} - takes_{i} AS free_float{drag_exprs[i]})"
        for i in range(len(task_names))
    )
    scheduled_df = projects_df.selectExpr(
        "tasks", "path_length", f"array({timings_sql}) AS _timings"
    )
    exploded_df = scheduled_df.selectExpr("inline(tasks)", "path_length", "_timings")
    return exploded_df.withColumn("_timing", get("_timings", "_place")).select(
        *tasks_df.columns, "path_length", "_timing.*"
    )
