"""Dependency graphs of many projects at once, as joins and aggregates.

A graph is a pair of DataFrames: nodes ``(project_id, task_id)`` and edges
``(project_id, pred_task_id, succ_task_id)``.  All keys start with
``project_id``, so every project is processed in the same job, and no
project is ever gathered into one task: the mega-programmes are spread over
partitions by the task id part of the key like any other project.

Levels come from repeated peeling.  The only state is the set of edges whose
predecessor is not yet peeled: the nodes still to peel are exactly the
successors of those edges, so one step is a distinct + semi-join over the
surviving edges, and the state shrinks as levels complete.  Each step is
checkpointed into ``spark.checkpoint.dir``, which bounds the plan size and
makes the loop survive lost executors.  When a step removes nothing, the
surviving successors are the tasks on or downstream of a cycle.

Tasks *on* a cycle are told apart from tasks only downstream of one by
trimming the cyclic part from the other side (tasks that reach no cycle) and
then colouring: every task takes its highest-priority ancestor (a hash order), each
colour's root collects the tasks of its colour that reach it back, and those
form its strongly connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slackline.session import cut_and_count, cut_lineage

NODE_KEY = ["project_id", "task_id"]


class CycleError(ValueError):
    """A graph operator that needs an acyclic graph met a cycle."""


class DepthLimitError(RuntimeError):
    """An iterative graph operator exceeded its step limit."""


def graph_nodes(tasks: DataFrame) -> DataFrame:
    """Distinct non-null task keys."""
    return (
        tasks.where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull())
        .select("project_id", "task_id")
        .distinct()
    )


def graph_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct edges whose two ends are known nodes of the same project."""
    e = edges.where(
        F.col("project_id").isNotNull()
        & F.col("pred_task_id").isNotNull()
        & F.col("succ_task_id").isNotNull()
    ).select("project_id", "pred_task_id", "succ_task_id")
    pn = nodes.select("project_id", F.col("task_id").alias("pred_task_id"))
    sn = nodes.select("project_id", F.col("task_id").alias("succ_task_id"))
    return (
        e.join(pn, ["project_id", "pred_task_id"], "left_semi")
        .join(sn, ["project_id", "succ_task_id"], "left_semi")
        .select("project_id", "pred_task_id", "succ_task_id")
        .distinct()
    )


def task_roles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every node, with root and isolated flags."""
    ins = edges.groupBy("project_id", F.col("succ_task_id").alias("task_id")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    outs = edges.groupBy("project_id", F.col("pred_task_id").alias("task_id")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )
    out = nodes.join(ins, NODE_KEY, "left").join(outs, NODE_KEY, "left")
    i = F.coalesce(F.col("in_degree"), F.lit(0)).cast("long")
    o = F.coalesce(F.col("out_degree"), F.lit(0)).cast("long")
    return out.select(
        "project_id",
        "task_id",
        i.alias("in_degree"),
        o.alias("out_degree"),
        (i == 0).alias("is_root"),
        ((i == 0) & (o == 0)).alias("is_isolated"),
    )


def _successors(edges: DataFrame) -> DataFrame:
    return edges.select("project_id", F.col("succ_task_id").alias("task_id")).distinct()


def _predecessors(edges: DataFrame) -> DataFrame:
    return edges.select("project_id", F.col("pred_task_id").alias("task_id")).distinct()


def peel(nodes: DataFrame, edges: DataFrame, max_steps: int = 100_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Topological levels by peeling from the roots.

    Returns ``(levels, cyclic, cyclic_edges)``: ``levels`` has
    ``project_id, task_id, level`` for every acyclic node, ``cyclic`` the
    nodes on or downstream of a cycle, ``cyclic_edges`` the edges among them.
    """
    e, size = cut_and_count(edges.select("project_id", "pred_task_id", "succ_task_id"))
    blocked = _successors(e)
    per_level = [nodes.join(blocked, NODE_KEY, "left_anti").withColumn("level", F.lit(0).cast("long"))]
    step = 0
    while size > 0:
        step += 1
        if step > max_steps:
            raise DepthLimitError(f"graph deeper than {max_steps} levels")
        # Edges whose predecessor is still blocked survive this step.
        e_next, next_size = cut_and_count(
            e.join(
                blocked.select("project_id", F.col("task_id").alias("pred_task_id")),
                ["project_id", "pred_task_id"],
                "left_semi",
            )
        )
        if next_size == size:
            # Nothing was peeled: every surviving task is on or below a cycle.
            return _union(per_level), blocked, e_next
        # Derived from the checkpointed edges, so its plan stays short.
        blocked_next = _successors(e_next)
        per_level.append(
            blocked.join(blocked_next, NODE_KEY, "left_anti").withColumn("level", F.lit(step).cast("long"))
        )
        e, blocked, size = e_next, blocked_next, next_size
    empty_edges = edges.where(F.lit(False)).select("project_id", "pred_task_id", "succ_task_id")
    return _union(per_level), blocked.where(F.lit(False)), empty_edges


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dependency_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Level of every node: 0 without predecessors, else 1 + the highest
    predecessor level; null for nodes on or downstream of a cycle."""
    levels, cyclic, _ = peel(nodes, edges)
    return levels.unionByName(cyclic.withColumn("level", F.lit(None).cast("long")))


def _trim_to_cycle_reachers(edges: DataFrame, max_steps: int) -> DataFrame:
    """Drop edges into tasks that reach no cycle (peeling from the sinks)."""
    e, size = cut_and_count(edges)
    for _ in range(max_steps):
        starts = _predecessors(e)
        e_next, next_size = cut_and_count(
            e.join(
                starts.select("project_id", F.col("task_id").alias("succ_task_id")),
                ["project_id", "succ_task_id"],
                "left_semi",
            )
        )
        if next_size == size:
            return e_next
        e, size = e_next, next_size
    raise DepthLimitError(f"cycle trimming exceeded {max_steps} steps")


def _priority() -> Column:
    """A pseudo-random but fixed order of tasks: hash first, id to break ties.

    Colouring by the smallest ancestor *id* finds one component per chain of
    cycles and round when ids grow along the schedule; a hashed priority
    makes the rounds needed independent of how ids were assigned.
    """
    return F.struct(F.xxhash64("project_id", "task_id").alias("h"), F.col("task_id").alias("id"))


def _min_ancestor_labels(nodes: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Each node's highest-priority ancestor (itself included), by propagation."""
    lab = cut_lineage(nodes.select(*NODE_KEY, _priority().alias("label")))
    for _ in range(max_steps):
        sent = (
            edges.join(
                lab.select("project_id", F.col("task_id").alias("pred_task_id"), F.col("label").alias("sent")),
                ["project_id", "pred_task_id"],
            )
            .groupBy("project_id", F.col("succ_task_id").alias("task_id"))
            .agg(F.min("sent").alias("sent"))
        )
        new = cut_lineage(
            lab.join(sent, NODE_KEY, "left").select(
                *NODE_KEY,
                F.least(F.col("label"), F.coalesce(F.col("sent"), F.col("label"))).alias("label"),
                F.coalesce(F.col("sent") < F.col("label"), F.lit(False)).alias("_changed"),
            )
        )
        changed = new.where(F.col("_changed")).limit(1).count()
        lab = new.drop("_changed")
        if changed == 0:
            return lab
    raise DepthLimitError(f"label propagation exceeded {max_steps} steps")


def _reach_root_within_colour(lab: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Nodes that reach their colour's root through nodes of the same colour."""
    coloured = (
        edges.join(
            lab.select("project_id", F.col("task_id").alias("pred_task_id"), F.col("label").alias("lp")),
            ["project_id", "pred_task_id"],
        )
        .join(
            lab.select("project_id", F.col("task_id").alias("succ_task_id"), F.col("label").alias("ls")),
            ["project_id", "succ_task_id"],
        )
        .where(F.col("lp") == F.col("ls"))
        .select("project_id", "pred_task_id", "succ_task_id")
    )
    coloured = cut_lineage(coloured)
    member, size = cut_and_count(lab.where(F.col("task_id") == F.col("label.id")).select(*NODE_KEY))
    for _ in range(max_steps):
        back = coloured.join(
            member.select("project_id", F.col("task_id").alias("succ_task_id")),
            ["project_id", "succ_task_id"],
            "left_semi",
        ).select("project_id", F.col("pred_task_id").alias("task_id"))
        member, new_size = cut_and_count(member.unionByName(back).distinct())
        if new_size == size:
            return member
        size = new_size
    raise DepthLimitError(f"backward reachability exceeded {max_steps} steps")


def on_cycle_tasks(cyclic_edges: DataFrame, max_steps: int = 100_000) -> DataFrame:
    """Tasks that lie on a directed cycle (self-loops count), given the edges
    among the tasks on or downstream of cycles."""
    self_loops = cyclic_edges.where(F.col("pred_task_id") == F.col("succ_task_id")).select(
        "project_id", F.col("pred_task_id").alias("task_id")
    )
    e = _trim_to_cycle_reachers(cyclic_edges, max_steps)
    nodes, left = cut_and_count(_successors(e).unionByName(_predecessors(e)).distinct())
    found = []
    while left:
        lab = _min_ancestor_labels(nodes, e, max_steps)
        members = _reach_root_within_colour(lab, e, max_steps)
        comp = members.join(lab, NODE_KEY).select(*NODE_KEY, "label")
        sizes = comp.groupBy("project_id", "label").agg(F.count(F.lit(1)).alias("n"))
        found.append(
            comp.join(sizes, ["project_id", "label"]).where(F.col("n") > 1).select(*NODE_KEY)
        )
        nodes, left = cut_and_count(nodes.join(members, NODE_KEY, "left_anti"))
        e = cut_lineage(
            e.join(members.select("project_id", F.col("task_id").alias("pred_task_id")), ["project_id", "pred_task_id"], "left_anti")
            .join(members.select("project_id", F.col("task_id").alias("succ_task_id")), ["project_id", "succ_task_id"], "left_anti")
        )
    return _union([self_loops, *found]).distinct()


def cycle_audit(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Tasks on or downstream of a cycle, with ``on_cycle`` telling which."""
    _, cyclic, cyclic_edges = peel(nodes, edges)
    on = on_cycle_tasks(cyclic_edges).withColumn("_on", F.lit(True))
    return cyclic.join(on, NODE_KEY, "left").select(
        *NODE_KEY, F.coalesce(F.col("_on"), F.lit(False)).alias("on_cycle")
    )
