"""Data checks before joining: repeated task keys, orphan rows, bad edges.

Every check is an aggregate.  Counts per project are pre-aggregated on the
large side before they meet the small per-project tables, so a programme
holding a large share of the rows is never funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slackline.operators.graph import NODE_KEY


def duplicate_task_keys(tasks: DataFrame) -> DataFrame:
    """Task keys with two or more rows: row count and distinct row variants.

    Variants compare whole rows; ``distinct`` treats nulls as equal, and NaN
    was already read as null.
    """
    keyed = tasks.where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull())
    rows = keyed.groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    variants = keyed.distinct().groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("variants"))
    return rows.join(variants, NODE_KEY).select(
        *NODE_KEY, F.col("rows").cast("long"), F.col("variants").cast("long")
    )


def orphan_counts(projects: DataFrame, table: DataFrame, name: str, expected: str | None) -> DataFrame:
    """Rows, rows of unknown projects and rows of the other cohort for one table."""
    per_project = table.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    cohorts = projects.select("project_id", "cohort").dropDuplicates(["project_id"])
    j = per_project.join(cohorts, "project_id", "left")
    unknown = F.when(F.col("cohort").isNull(), F.col("n")).otherwise(F.lit(0))
    if expected is None:
        wrong = F.lit(0)
    else:
        wrong = F.when(F.col("cohort").isNotNull() & (F.col("cohort") != expected), F.col("n")).otherwise(F.lit(0))
    return j.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(unknown), F.lit(0)).cast("long").alias("unknown_project"),
        F.coalesce(F.sum(wrong), F.lit(0)).cast("long").alias("wrong_cohort"),
    )


def edge_problems(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every edge row with flags for null ids, self-loops and unknown ends."""
    pred_known = nodes.select("project_id", F.col("task_id").alias("pred_task_id"), F.lit(True).alias("_pk"))
    succ_known = nodes.select("project_id", F.col("task_id").alias("succ_task_id"), F.lit(True).alias("_sk"))
    e = edges.select("project_id", "pred_task_id", "succ_task_id")
    j = e.join(pred_known, ["project_id", "pred_task_id"], "left").join(succ_known, ["project_id", "succ_task_id"], "left")
    both = F.col("pred_task_id").isNotNull() & F.col("succ_task_id").isNotNull()
    return j.select(
        "project_id",
        "pred_task_id",
        "succ_task_id",
        (F.col("pred_task_id").isNull() | F.col("succ_task_id").isNull()).alias("null_id"),
        (both & (F.col("pred_task_id") == F.col("succ_task_id"))).alias("self_loop"),
        (both & (F.col("_pk").isNull() | F.col("_sk").isNull())).alias("unknown_task"),
    )


def graph_problems(edges: DataFrame, nodes: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """Per project: null ids, self-loops, repeated edges, unknown ends, cycle tasks.

    Only projects with at least one problem are listed.
    """
    flags = edge_problems(edges, nodes)
    copies = (
        flags.groupBy("project_id", "pred_task_id", "succ_task_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col("null_id").cast("int")).alias("null_id"),
            F.max(F.col("self_loop").cast("int")).alias("self_loop"),
            F.max(F.col("unknown_task").cast("int")).alias("unknown_task"),
        )
    )
    per_project = copies.groupBy("project_id").agg(
        F.sum(F.col("n") * F.col("null_id")).alias("null_ids"),
        F.sum(F.col("n") * F.col("self_loop")).alias("self_loops"),
        F.sum(F.col("n") - 1).alias("repeated_edges"),
        F.sum(F.col("n") * F.col("unknown_task")).alias("unknown_tasks"),
    )
    cyc = on_cycle.groupBy("project_id").agg(F.count(F.lit(1)).alias("cycle_tasks"))
    out = per_project.join(cyc, "project_id", "full")
    counts = ["null_ids", "self_loops", "repeated_edges", "unknown_tasks", "cycle_tasks"]
    out = out.select("project_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.where(" OR ".join(f"{c} > 0" for c in counts))


def split_edges(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean edge rows and quarantined ones with the reason.

    Quarantined: null ids, self-loops, unknown ends, and every copy of a
    repeated edge beyond the first.
    """
    flags = edge_problems(edges, nodes)
    from pyspark.sql import Window

    # Identical rows are one group; a row number inside such a group is cheap
    # (groups are copies of one edge, a handful of rows each).
    copy = F.row_number().over(
        Window.partitionBy("project_id", "pred_task_id", "succ_task_id").orderBy(F.lit(1))
    )
    flags = flags.withColumn("copy_index", copy)
    reason = (
        F.when(F.col("null_id"), F.lit("null_id"))
        .when(F.col("self_loop"), F.lit("self_loop"))
        .when(F.col("unknown_task"), F.lit("unknown_task"))
        .when(F.col("copy_index") > 1, F.lit("repeated_edge"))
    )
    tagged = flags.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select("project_id", "pred_task_id", "succ_task_id")
    bad = tagged.where(F.col("reason").isNotNull()).select("project_id", "pred_task_id", "succ_task_id", "reason")
    return clean, bad
