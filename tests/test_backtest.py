"""Splits by project, given validation rows, kept trees and rank selection."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slackline.operators import delay_model as dm
from slackline.operators import wide

FEW = dm.BoostSettings(max_rounds=8, patience=2, max_depth=3, min_rows_per_leaf=1)


def history(spark, projects=15):
    rng = random.Random(1)
    edges = [(p, t, t + 1) for p in range(projects) for t in range(12)]
    tasks = [(p, t, dt.date(2020, 1, 1 + p // 4), 3.0, float(rng.randint(-2, 9))) for p in range(projects) for t in range(13)]
    schema = "project_id long, task_id long, planned_start_date date, planned_duration_days double, task_delay_days double"
    return spark.createDataFrame(edges, "project_id long, pred_task_id long, succ_task_id long"), spark.createDataFrame(tasks, schema)


def test_given_validation_rows_stop_the_fit_and_are_never_trained_on(spark):
    edges, tasks = history(spark)
    rows = wide.training_rows(edges, tasks)
    first, last = rows.where("project_id < 12"), rows.where("project_id >= 12")
    result = dm.train_delay_model(first, settings=FEW, validation=last)
    assert {r.split: r.rows for r in result.metrics.collect()} == {"train": 12 * 12, "validation": 3 * 12}
    other = last.withColumn(dm.LABEL, F.lit(0.0))
    again = dm.train_delay_model(first, settings=dm.BoostSettings(**{**FEW.__dict__, "patience": 8}), validation=other)
    mae = lambda r: {m.split: m.mae for m in r.metrics.collect()}
    n = min(result.model.rounds, again.model.rounds)
    assert dm.first_trees(result.model.model, n).toDebugString.split("\n")[1:] == dm.first_trees(again.model.model, n).toDebugString.split("\n")[1:]
    assert mae(result)["validation"] != mae(again)["validation"]
    assert result.target.first().rows == rows.count()


def test_a_given_share_and_no_share_at_all(spark):
    edges, tasks = history(spark)
    rows = wide.training_rows(edges, tasks)
    half = {r.split: r.rows for r in dm.train_delay_model(rows, settings=FEW, validation_share=0.5).metrics.collect()}
    assert 60 < half["validation"] < 120 and sum(half.values()) == 180
    none = dm.train_delay_model(rows, settings=FEW, validation_share=0)
    assert none.model.rounds == FEW.max_rounds and none.curve == [] and [r.split for r in none.metrics.collect()] == ["train"]
    with pytest.raises(ValueError):
        dm.train_delay_model(rows, settings=FEW, validation_share=1.0)


def test_kept_trees_predict_as_a_fit_of_so_many_rounds(spark):
    edges, tasks = history(spark)
    rows = wide.training_rows(edges, tasks).select(dm.LABEL, dm.feature_vector(dm.feature_names(1)).alias("features")).cache()
    long, short = (dm._regressor(FEW, n, 42).fit(rows) for n in (8, 3))
    kept = dm.first_trees(long, 3).setFeaturesCol("features")
    assert kept.getNumTrees == 3 and kept.numFeatures == 3
    predictions = [m.transform(rows).select("prediction").collect() for m in (kept, short)]
    assert predictions[0] == predictions[1]


def write_tables(spark, folder, edges, tasks, reports):
    """A data folder with a history, no projects in flight and the given reports."""
    edges.write.parquet(f"{folder}/dependencies.parquet")
    tasks.withColumn("crew_name", F.lit("a")).write.parquet(f"{folder}/tasks.parquet")
    inputs = tasks.withColumns({"crew_name": F.lit("a"), "actual_duration_days": F.lit(None).cast("double")}).drop("task_delay_days")
    inputs.limit(0).write.parquet(f"{folder}/task_inputs.parquet")
    reports.write.parquet(f"{folder}/task_reports.parquet")
    return str(folder)


def finish_reports(tasks, received):
    columns = {
        "report_id": F.col("project_id") * 100 + F.col("task_id"),
        "reported_at": F.lit(received).cast("timestamp"),
        "received_at": F.lit(received).cast("timestamp"),
        "status": F.lit("finished"),
        "percent_complete": F.lit(100.0),
        "actual_duration_days": F.col("planned_duration_days") + F.col("task_delay_days"),
        "remarks": F.lit(None).cast("string"),
    }
    return tasks.select("project_id", "task_id", *[c.alias(n) for n, c in columns.items()])
