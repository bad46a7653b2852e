"""When crews are planned on several tasks at once.

Every task adds one to its crew's load on its first day and takes it off after
its last.  The changes are summed per crew and day before they are put in
order, so a crew's running total passes over at most one row a day, however
many tasks it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slackline.operators.task_features import norm_category


def open_assignments(tasks: DataFrame, status: DataFrame) -> DataFrame:
    """``crew``, ``first`` and ``last`` day (as day numbers) of every unfinished task with a crew.

    ``status`` holds the actual durations that the field has reported.  Rows of
    one task key count once: the earliest start, the largest planned duration
    and the first crew by code point.  A task takes at least a day.
    """
    crew = norm_category(F.col("crew_name"))
    keys = tasks.where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull()).groupBy("project_id", "task_id")
    each = keys.agg(
        F.min(F.when(crew != "", crew)).alias("crew"),
        F.unix_date(F.min("planned_start_date")).cast("long").alias("first"),
        F.greatest(F.lit(1), F.ceil(F.max("planned_duration_days"))).alias("days"),
        F.max("actual_duration_days").alias("actual"),
    )
    finished = status.where(F.col("actual_duration_days").isNotNull()).select("project_id", "task_id")
    still_open = each.where("crew IS NOT NULL AND first IS NOT NULL AND actual IS NULL")
    return still_open.join(finished, ["project_id", "task_id"], "left_anti").select(
        "crew", "first", (F.col("first") + F.col("days") - 1).alias("last")
    )


def overbooked_runs(assignments: DataFrame, least: int = 2) -> DataFrame:
    """Longest runs of days on which the same number of tasks, ``least`` or more, occupies a crew."""
    change = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("by")), F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("by"))))
    days = assignments.select("crew", change.alias("c")).groupBy("crew", "c.day").agg(F.sum("c.by").alias("by")).where("by <> 0")
    order = Window.partitionBy("crew").orderBy("day")
    runs = days.select(
        "crew",
        F.date_from_unix_date(F.col("day").cast("int")).alias("first_day"),
        F.date_from_unix_date((F.lead("day").over(order) - 1).cast("int")).alias("last_day"),
        F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("tasks"),
    )
    return runs.where(F.col("tasks") >= least)
