"""Where delays began: late tasks traced back through their late predecessors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slackline.session import cut_and_count


def causes(delays: DataFrame, edges: DataFrame) -> DataFrame:
    """Every late task with its ``cause``: its late predecessor with the largest delay, null without one.

    ``delays``: ``project_id, task_id, delay_days``, one row per task; a task is
    late if its delay is above 0.  Ties go to the smaller id.
    """
    late = delays.where(F.col("delay_days") > 0)
    pred = late.select("project_id", F.col("task_id").alias("pred_task_id"), F.col("delay_days").alias("_d"))
    worst = F.max(F.struct("_d", (-F.col("pred_task_id")).alias("_t")))
    found = edges.join(pred, ["project_id", "pred_task_id"]).groupBy("project_id", F.col("succ_task_id").alias("task_id")).agg(worst.alias("_w"))
    return late.join(found, ["project_id", "task_id"], "left").select("project_id", "task_id", "delay_days", (-F.col("_w._t")).alias("cause"))


def delay_origins(delays: DataFrame, edges: DataFrame) -> DataFrame:
    """The origin of every late task's delay and the number of causes (``hops``) that lead there.

    Each task points at its cause, an origin at itself.  In each step a task
    that has not reached an origin takes over the pointer of the task that it
    points at, so the distance doubles, and a chain of n causes takes about
    log2(n) steps.  ``edges`` must be free of cycles.
    """
    start = causes(delays, edges)
    cause = start.select("project_id", F.col("task_id").alias("cause"), F.col("delay_days").alias("_d"))
    known = start.join(cause, ["project_id", "cause"], "left")
    table, left = cut_and_count(
        known.select(
            "project_id",
            "task_id",
            "delay_days",
            F.coalesce("cause", "task_id").alias("origin_task_id"),
            F.coalesce("_d", "delay_days").alias("origin_delay_days"),
            F.col("cause").isNotNull().cast("long").alias("hops"),
            F.col("cause").isNull().alias("arrived"),
        ),
        "not arrived",
    )
    while left:
        pointed = table.select(
            "project_id",
            F.col("task_id").alias("origin_task_id"),
            *[F.col(c).alias(f"_{c}") for c in ("origin_task_id", "origin_delay_days", "hops", "arrived")],
        )
        moved = table.where("not arrived").join(pointed, ["project_id", "origin_task_id"]).select(
            "project_id",
            "task_id",
            "delay_days",
            F.col("_origin_task_id").alias("origin_task_id"),
            F.col("_origin_delay_days").alias("origin_delay_days"),
            (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_arrived").alias("arrived"),
        )
        table, left = cut_and_count(table.where("arrived").unionByName(moved), "not arrived")
    return table.drop("arrived")
