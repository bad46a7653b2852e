"""Summaries, profiles and error metrics over wide tables.

Each summary is a single aggregate pass: all statistics of all measures are
computed in one ``agg`` (partial aggregation on every partition, one tiny
final merge) and only the one-row result is reshaped into one row per
measure.  No summary shuffles the data itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slackline.functions.columns import stand_in_prediction, validation_flag
from slackline.operators.wide import KEY

def slot1_delay() -> Column:
    return F.get(F.col("predecessors"), 0).getField("pred_task_delay_days")


def slot1_planned() -> Column:
    return F.get(F.col("predecessors"), 0).getField("pred_task_planned_days")


def _measure(name: str) -> Column:
    if name == "pred_task_delay_days_1":
        return slot1_delay()
    if name == "pred_task_planned_days_1":
        return slot1_planned()
    return F.col(name)


WIDE_MEASURES = (
    "succ_task_delay_days",
    "succ_task_planned_days",
    "pred_task_delay_days_1",
    "pred_task_planned_days_1",
)


def _rows_per_measure(one_row: DataFrame, names: list[str], stats: list[str], types: list[str]) -> DataFrame:
    """Turn a one-row frame with columns ``m<i>_<stat>`` into one row per measure."""
    args = ", ".join(
        [f"'{n}', " + ", ".join(f"m{i}_{s}" for s in stats) for i, n in enumerate(names)]
    )
    out = one_row.selectExpr(f"stack({len(names)}, {args}) AS (measure, {', '.join(stats)})")
    return out.select(
        F.col("measure"), *[F.col(s).cast(t).alias(s) for s, t in zip(stats, types)]
    )


def fan_in_histogram(wide: DataFrame) -> DataFrame:
    """Dependent tasks per predecessor count, ascending by count."""
    return (
        wide.groupBy("num_predecessors")
        .agg(F.count(F.lit(1)).alias("tasks"))
        .select(F.col("num_predecessors").cast("long"), F.col("tasks").cast("long"))
        .orderBy("num_predecessors")
    )


def row_counts(dependencies: DataFrame, tasks: DataFrame, wide: DataFrame) -> DataFrame:
    """Sizes of the training inputs and output, with missing-target counts."""
    d = dependencies.agg(
        F.lit("dependencies").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(None).cast("long").alias("null_targets"),
    )
    t = tasks.agg(
        F.lit("tasks").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("task_delay_days").isNull()).alias("null_targets"),
    )
    w = wide.agg(
        F.lit("training_table").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("succ_task_delay_days").isNull()).alias("null_targets"),
    )
    return d.unionByName(t).unionByName(w).select(
        "table_name", F.col("rows").cast("long"), F.col("null_targets").cast("long")
    )


def delay_moments(wide: DataFrame) -> DataFrame:
    """Count, mean and sample std of successor and slot-1 delays and planned days."""
    aggs = []
    for i, name in enumerate(WIDE_MEASURES):
        c = _measure(name)
        aggs += [
            F.count(c).alias(f"m{i}_non_null"),
            F.avg(c).alias(f"m{i}_mean"),
            F.stddev_samp(c).alias(f"m{i}_stddev"),
        ]
    one = wide.agg(*aggs)
    out = _rows_per_measure(one, list(WIDE_MEASURES), ["non_null", "mean", "stddev"], ["long", "double", "double"])
    # stddev_samp of a single value is NaN in Spark; the contract wants null.
    return out.withColumn("stddev", F.nanvl(F.col("stddev"), F.lit(None).cast("double")))


def delay_coverage(wide: DataFrame, task_inputs: DataFrame) -> DataFrame:
    """Known-value counts and means of the scoring table's delay measures."""
    aggs = []
    for i, name in enumerate(WIDE_MEASURES):
        c = _measure(name)
        aggs += [F.count(c).alias(f"m{i}_non_null"), F.avg(c).alias(f"m{i}_mean")]
    wide_part = _rows_per_measure(
        wide.agg(*aggs), list(WIDE_MEASURES), ["non_null", "mean"], ["long", "double"]
    )
    if "actual_duration_days" in task_inputs.columns and "planned_duration_days" in task_inputs.columns:
        derived = F.col("actual_duration_days") - F.col("planned_duration_days")
    else:
        derived = F.lit(None).cast("double")
    task_part = task_inputs.agg(
        F.lit("derived_delay").alias("measure"),
        F.count(derived).cast("long").alias("non_null"),
        F.avg(derived).alias("mean"),
    )
    return wide_part.unionByName(task_part)


def target_summary(wide: DataFrame) -> DataFrame:
    """Count, mean, sample std, min and max of the known training targets."""
    y = F.col("succ_task_delay_days")
    return (
        wide.where(y.isNotNull())
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.avg(y).alias("mean"),
            F.stddev_samp(y).alias("stddev"),
            F.min(y).alias("min"),
            F.max(y).alias("max"),
        )
        .withColumn("stddev", F.nanvl(F.col("stddev"), F.lit(None).cast("double")))
    )


def prediction_summary(scored: DataFrame, prediction: str = "pred_succ_task_delay_days") -> DataFrame:
    """Count, mean, population std, min and max of a prediction column."""
    p = F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(p).alias("mean"),
        F.stddev_pop(p).alias("stddev"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
    )


def with_stand_in_prediction(wide: DataFrame, name: str = "pred_succ_task_delay_days") -> DataFrame:
    """Attach the fixed linear stand-in prediction (see ``stand_in_prediction``)."""
    return wide.withColumn(name, stand_in_prediction(slot1_delay(), F.col("succ_task_planned_days")))


def feature_nonzero_share(scoring_wide: DataFrame, feature_names: list[str], first: int = 5) -> DataFrame:
    """Non-zero counts and shares of the first model features on scoring rows.

    Missing values count as zero, and so does a slot the scoring rows lack.
    """
    from slackline.operators.delay_model import feature_expression

    names = feature_names[:first]
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, n in enumerate(names):
        aggs.append(F.count_if(F.coalesce(feature_expression(n), F.lit(0.0)) != 0).alias(f"nz{i}"))
    one = scoring_wide.agg(*aggs)
    if not names:
        return one.select(
            F.lit(None).cast("long").alias("position"),
            F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("long").alias("nonzero"),
            F.lit(None).cast("double").alias("percent"),
        ).where(F.lit(False))
    args = ", ".join(f"{i + 1}L, '{n}', nz{i}" for i, n in enumerate(names))
    return one.selectExpr(f"stack({len(names)}, {args}) AS (position, feature, nonzero)", "total").select(
        F.col("position").cast("long"),
        F.col("feature"),
        F.col("nonzero").cast("long"),
        (F.try_divide(F.col("nonzero") * F.lit(100.0), F.col("total"))).alias("percent"),
    )


def error_metrics(df: DataFrame, y: str, p: str, group: list[str]) -> DataFrame:
    """rows, MAE, RMSE and R² per group, in one aggregate.

    R² = 1 - SSE / SST with SST = n * var_pop(y).  A constant target gives 1
    for a perfect fit and 0 otherwise; a single row gives null.
    """
    e = F.col(p) - F.col(y)
    g = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("rows") <= 1, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    return g.select(*group, F.col("rows").cast("long"), "mae", "rmse", r2.alias("r2"))


def split_column(seed: int = 42, share: float = 0.2) -> Column:
    """'validation' for about ``share`` of the wide rows by key hash, else 'train'."""
    return F.when(validation_flag(seed, *KEY, share=share), F.lit("validation")).otherwise(F.lit("train"))


def regression_metrics(wide: DataFrame, prediction: str | None = None, seed: int = 42) -> DataFrame:
    """MAE, RMSE and R² per split over labelled rows.

    Without ``prediction`` the stand-in prediction is used, so the metric
    operator can be checked exactly.
    """
    if prediction is None:
        wide = with_stand_in_prediction(wide, "_p")
        prediction = "_p"
    labelled = wide.where(F.col("succ_task_delay_days").isNotNull()).withColumn("split", split_column(seed))
    return error_metrics(labelled, "succ_task_delay_days", prediction, ["split"])


def holdout_metrics(scored: DataFrame, prediction: str = "pred_succ_task_delay_days") -> DataFrame:
    """Total rows, labelled rows, and MAE/RMSE over the labelled ones."""
    y = F.col("succ_task_delay_days")
    e = F.col(prediction) - y
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count(y).cast("long").alias("labelled"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def preview_rows(wide: DataFrame, n: int = 5, slots: int = 2) -> DataFrame:
    """The first ``n`` wide rows by key, ranked, with the first predecessor slots."""
    cols = []
    for i in range(1, slots + 1):
        el = F.get(F.col("predecessors"), i - 1)
        cols += [
            el.getField("pred_task_id").alias(f"pred_task_id_{i}"),
            el.getField("pred_task_delay_days").alias(f"pred_task_delay_days_{i}"),
            el.getField("pred_task_planned_days").alias(f"pred_task_planned_days_{i}"),
        ]
    top = wide.orderBy(*KEY).limit(n).select(*KEY, *cols)
    rank = F.row_number().over(Window.orderBy(*KEY)).cast("long")
    return top.select(rank.alias("rank"), *KEY, *[c for c in top.columns if c not in KEY])


def project_delay_rollup(forecast: DataFrame) -> DataFrame:
    """Per project: forecast tasks, mean and worst forecast delay, and the tasks forecast late.

    ``forecast`` has ``project_id, task_id, pred_task_delay_days``; one
    aggregate, combined map-side, so the largest programme is no hot spot.
    """
    d = F.col("pred_task_delay_days")
    return forecast.groupBy("project_id").agg(
        F.count(F.lit(1)).cast("long").alias("tasks"),
        F.avg(d).alias("mean_pred_delay"),
        F.max(d).alias("worst_pred_delay"),
        F.count_if(d > 0).cast("long").alias("late_tasks"),
        F.avg((d > 0).cast("double")).alias("late_share"),
    )
