"""Graph and schedule operators against hand-worked cases and brute force."""

from __future__ import annotations

import random

import pytest

from slackline.operators import graph

TASKS = "project_id bigint, task_id bigint"
EDGES = "project_id bigint, pred_task_id bigint, succ_task_id bigint"

# The worked example: edges 4, 5, 6 -> 7 -> 8 in project 1, reused ids in
# project 2, an isolated task 9.
GOLDEN_TASKS = [(1, 4), (1, 5), (1, 6), (1, 7), (1, 8), (1, 9), (2, 4), (2, 7)]
GOLDEN_EDGES = [(1, 6, 7), (1, 4, 7), (1, 5, 7), (1, 7, 8), (2, 4, 7)]
PLANNED = {(1, 4): 5, (1, 5): 3, (1, 6): 8, (1, 7): 4, (1, 8): 2, (1, 9): 6, (2, 4): 10, (2, 7): 2}
DELAY = {(1, 4): 2, (1, 5): -1, (1, 6): 0, (1, 7): 3, (1, 8): None, (1, 9): 1, (2, 4): 5, (2, 7): -2}


def _graph(spark, tasks, edges):
    nodes = graph.graph_nodes(spark.createDataFrame(tasks, TASKS))
    e = graph.graph_edges(spark.createDataFrame(edges, EDGES), nodes)
    levels, cyclic, cyclic_edges = graph.peel(nodes, e)
    return nodes, e, levels, cyclic, cyclic_edges


def _durations(spark, levels, durations):
    rows = [(p, 0, t, float(durations[(p, t)])) for p, t in durations]
    d = spark.createDataFrame(rows, "project_id bigint, scenario_id bigint, task_id bigint, duration double")
    return d.join(levels.select("project_id", "task_id"), ["project_id", "task_id"], "left_semi")


def test_cycle_reported_and_left_out(spark):
    edges = GOLDEN_EDGES + [(1, 7, 4)]
    _, _, levels, cyclic, cyclic_edges = _graph(spark, GOLDEN_TASKS, edges)
    assert {(r.project_id, r.task_id) for r in cyclic.collect()} == {(1, 4), (1, 7), (1, 8)}
    on = {(r.project_id, r.task_id) for r in graph.on_cycle_tasks(cyclic_edges).collect()}
    assert on == {(1, 4), (1, 7)}
    assert (1, 5) in {(r.project_id, r.task_id) for r in levels.collect()}


def test_unknown_and_null_ends_are_ignored(spark):
    edges = GOLDEN_EDGES + [(1, 99, 7), (1, None, 7), (1, 4, None)]
    _, e, levels, cyclic, _ = _graph(spark, GOLDEN_TASKS, edges)
    assert e.count() == len(GOLDEN_EDGES)
    assert cyclic.count() == 0


def _random_case(seed: int):
    rng = random.Random(seed)
    tasks, edges = [], []
    for p in range(1, 6):
        n = rng.randint(1, 12)
        ids = list(range(1, n + 1))
        tasks += [(p, i) for i in ids]
        for _ in range(rng.randint(0, 2 * n)):
            a, b = rng.choice(ids), rng.choice(ids)
            if a < b or rng.random() < 0.08:
                edges.append((p, a, b))
    return tasks, edges
