"""Long dependency edges -> one wide row per dependent task.

The wide row of a successor carries its own delay and planned days, the
number of predecessor edges and the ordered list of predecessors with their
delays and planned days.  The list stays an ``ARRAY<STRUCT>`` for as long as
possible; flat ``pred_*_k`` slot columns are produced only at the sink, for a
caller-chosen or data-derived K.

Plan shape: edges are joined once to the task attributes on the predecessor
key, aggregated per successor (collect + per-group sort, no global sort) and
joined once more on the successor key.  The task attributes are grouped by
their key first, so both joins reuse that partitioning and the join count
does not depend on K.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slackline.sources.tables import col_or_null

KEY = ["project_id", "succ_task_id"]

PREDECESSOR = T.StructType(
    [
        T.StructField("pred_task_id", T.LongType(), True),
        T.StructField("pred_task_delay_days", T.DoubleType(), True),
        T.StructField("pred_task_planned_days", T.DoubleType(), True),
    ]
)

SLOT_FIELDS = ("pred_task_id", "pred_task_delay_days", "pred_task_planned_days")
BASE_COLUMNS = [
    "project_id",
    "succ_task_id",
    "succ_task_delay_days",
    "succ_task_planned_days",
    "num_predecessors",
]


class DuplicateTaskKeyError(ValueError):
    """A task key has several differing rows and the strict check is on."""


def resolve_delay(tasks: DataFrame) -> Column:
    """The delay column of a scoring task table.

    The first column that exists wins, even if all its values are null:
    ``task_delay_days``, then ``pred_task_delay_days``; otherwise the delay is
    derived as actual minus planned days (null if either is unknown).
    """
    if "task_delay_days" in tasks.columns:
        return F.col("task_delay_days")
    if "pred_task_delay_days" in tasks.columns:
        return F.col("pred_task_delay_days")
    return col_or_null(tasks, "actual_duration_days") - col_or_null(
        tasks, "planned_duration_days"
    )


def task_attributes(tasks: DataFrame, delay: Column | None = None) -> DataFrame:
    """One row per task key: ``project_id, task_id, delay, planned``.

    Rows with a null key are dropped (null keys never match).  A key with
    several rows keeps the attributes of one of them, chosen by value so the
    choice is stable, and never multiplies rows downstream.  A missing
    ``planned_duration_days`` column becomes an all-null column.
    """
    delay = F.col("task_delay_days") if delay is None else delay
    planned = col_or_null(tasks, "planned_duration_days")
    return (
        tasks.where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull())
        .groupBy("project_id", "task_id")
        .agg(
            F.min(
                F.struct(delay.cast("double").alias("delay"), planned.cast("double").alias("planned"))
            ).alias("a")
        )
        .select("project_id", "task_id", F.col("a.delay").alias("delay"), F.col("a.planned").alias("planned"))
    )


def check_unique_task_keys(tasks: DataFrame) -> None:
    """Raise if a task key has rows that differ (opt-in precondition check)."""
    bad = (
        tasks.where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull())
        .distinct()
        .groupBy("project_id", "task_id")
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise DuplicateTaskKeyError(
            f"task key ({row['project_id']}, {row['task_id']}) has {row['count']} differing rows"
        )


def predecessor_rows(edges: DataFrame, attrs: DataFrame, count_null_predecessors: bool) -> DataFrame:
    """Wide rows in array form (see module doc).

    ``count_null_predecessors`` selects how ``num_predecessors`` counts: all
    edge rows of the successor (training) or only those with a known
    predecessor id (scoring).  Successors whose edges all lack a predecessor
    id get no row either way.
    """
    e = edges.where(F.col("project_id").isNotNull() & F.col("succ_task_id").isNotNull()).select(
        "project_id", "pred_task_id", "succ_task_id"
    )
    pa = attrs.select(
        F.col("project_id").alias("_p"),
        F.col("task_id").alias("_t"),
        F.col("delay").alias("pred_task_delay_days"),
        F.col("planned").alias("pred_task_planned_days"),
    )
    joined = e.join(
        pa, (e["project_id"] == pa["_p"]) & (e["pred_task_id"] == pa["_t"]), "left"
    )
    element = F.when(
        F.col("pred_task_id").isNotNull(),
        F.struct(
            F.col("pred_task_id"),
            F.col("pred_task_delay_days"),
            F.col("pred_task_planned_days"),
        ),
    )
    count = F.count(F.lit(1)) if count_null_predecessors else F.count("pred_task_id")
    grouped = (
        joined.groupBy("project_id", "succ_task_id")
        .agg(
            count.alias("num_predecessors"),
            F.count("pred_task_id").alias("_known"),
            F.sort_array(F.collect_list(element)).alias("predecessors"),
        )
        .where("_known > 0")  # on the count, so that plans that only count can drop the lists
        .drop("_known")
    )
    sa = attrs.select(
        F.col("project_id").alias("_p"),
        F.col("task_id").alias("_t"),
        F.col("delay").alias("succ_task_delay_days"),
        F.col("planned").alias("succ_task_planned_days"),
    )
    out = grouped.join(
        sa,
        (grouped["project_id"] == sa["_p"]) & (grouped["succ_task_id"] == sa["_t"]),
        "left",
    )
    return out.select(
        "project_id",
        "succ_task_id",
        "succ_task_delay_days",
        "succ_task_planned_days",
        F.col("num_predecessors").cast("long").alias("num_predecessors"),
        F.col("predecessors").cast(T.ArrayType(PREDECESSOR, True)).alias("predecessors"),
    )


def training_rows(dependencies: DataFrame, tasks: DataFrame) -> DataFrame:
    """Wide training rows: delays from ``task_delay_days``, all edges counted."""
    if "task_delay_days" not in tasks.columns:
        raise ValueError("training tasks need a task_delay_days column")
    return predecessor_rows(dependencies, task_attributes(tasks), count_null_predecessors=True)


def scoring_rows(dependencies: DataFrame, tasks: DataFrame) -> DataFrame:
    """Wide scoring rows: delay from the first available source, known ids counted."""
    return predecessor_rows(
        dependencies, task_attributes(tasks, resolve_delay(tasks)), count_null_predecessors=False
    )


def rank_predecessors(edges: DataFrame) -> DataFrame:
    """Long-form edges with ``pred_rank``: 1-based position of the predecessor
    among its successor's edges by ascending id (ties get distinct numbers,
    null ids last).  The window is one successor's edges, bounded by fan-in.
    """
    w = Window.partitionBy(*KEY).orderBy(F.asc_nulls_last("pred_task_id"))
    return (
        edges.where(F.col("project_id").isNotNull() & F.col("succ_task_id").isNotNull())
        .select("project_id", "pred_task_id", "succ_task_id")
        .withColumn("pred_rank", F.row_number().over(w).cast("long"))
    )


def max_slots(wide: DataFrame) -> int:
    """K: the longest predecessor list (one scalar aggregate)."""
    k = wide.agg(F.max(F.size("predecessors"))).first()[0]
    return int(k or 0)


def slot_columns(k: int) -> list[str]:
    return [f"{f}_{i}" for i in range(1, k + 1) for f in SLOT_FIELDS]


def flatten_slots(wide: DataFrame, k: int | None = None) -> DataFrame:
    """The flat wide table: base columns, then (id, delay, planned) per slot.

    Slot k is the k-th predecessor by ascending id; lists shorter than K are
    null-padded, and a longer one is an error.
    """
    k = max_slots(wide) if k is None else k
    slots = [
        F.get(F.col("predecessors"), i - 1).getField(f).alias(f"{f}_{i}")
        for i in range(1, k + 1)
        for f in SLOT_FIELDS
    ]
    too_long = F.raise_error(F.lit(f"a task has more than {k} predecessors; allow more slots"))
    count = F.when(F.size("predecessors") > k, too_long).otherwise(F.col("num_predecessors")).alias("num_predecessors")
    return wide.select(*[count if c == "num_predecessors" else F.col(c) for c in BASE_COLUMNS], *slots)


def predecessor_list(columns: list[str]) -> Column:
    """The ``predecessors`` list of a flat wide table with the given columns."""
    ks = sorted(int(c.rsplit("_", 1)[1]) for c in columns if c.startswith("pred_task_id_"))
    elems = [
        F.when(
            F.col(f"pred_task_id_{i}").isNotNull(),
            F.struct(*[F.col(f"{f}_{i}").alias(f) for f in SLOT_FIELDS]),
        )
        for i in ks
    ]
    arr = F.filter(F.array(*elems), lambda x: x.isNotNull()) if elems else F.array().cast(
        T.ArrayType(PREDECESSOR)
    )
    return arr.cast(T.ArrayType(PREDECESSOR, True)).alias("predecessors")


def slots_from_flat(flat: DataFrame) -> DataFrame:
    """Rebuild the array form from a flat wide table (inverse of flatten)."""
    return flat.select(*BASE_COLUMNS, predecessor_list(flat.columns))
