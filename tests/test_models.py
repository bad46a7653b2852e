"""Delay and forest models: quality laws, persistence, feature alignment."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from slackline.operators import delay_model as dm
from slackline.operators import wide
from slackline.plans import delay
from tests.conftest import data_dir

SMALL = dm.BoostSettings(max_rounds=30, patience=5)


@pytest.fixture(scope="module")
def trained(spark):
    d = data_dir("sf0.01")
    rows = delay.training_table(spark, d).cache()
    return d, rows, dm.train_delay_model(rows, settings=SMALL)


def test_validation_mae_beats_the_mean(spark, trained):
    _, rows, result = trained
    m = {r.split: r for r in result.metrics.collect()}
    assert set(m) == {"train", "validation"}
    labelled = dm.labelled_rows(rows).withColumn("split", F.when(
        F.substring(F.md5(F.concat_ws(":", F.lit("42"), "project_id", "succ_task_id")), 1, 8) < "33333333",
        "validation").otherwise("train"))
    mean_y = labelled.where("split = 'train'").agg(F.avg(dm.LABEL)).first()[0]
    base = labelled.where("split = 'validation'").agg(F.avg(F.abs(F.col(dm.LABEL) - F.lit(mean_y)))).first()[0]
    assert m["validation"].mae < base
    assert m["train"].rows + m["validation"].rows == labelled.count()


def test_curve_follows_the_patience_rule(trained):
    _, _, result = trained
    curve = result.curve
    best = dm.best_round(curve)
    assert len(curve) <= SMALL.max_rounds and len(curve) <= best + SMALL.patience
    assert result.model.rounds == best


def test_save_load_and_rescoring_give_same_predictions(spark, trained):
    d, _, result = trained
    scoring = delay.scoring_table(spark, d)
    path = tempfile.mkdtemp(prefix="model-")
    result.model.save(path)
    loaded = dm.DelayModel.load(path)
    assert loaded.feature_columns == result.model.feature_columns and loaded.random_state == 42
    a = {(r.project_id, r.succ_task_id): r.pred_succ_task_delay_days for r in dm.score(result.model, scoring).collect()}
    b = {(r.project_id, r.succ_task_id): r.pred_succ_task_delay_days for r in dm.score(loaded, scoring).collect()}
    c = {(r.project_id, r.succ_task_id): r.pred_succ_task_delay_days for r in dm.score(loaded, scoring).collect()}
    assert a == b == c and all(v is not None for v in a.values())


def test_slots_beyond_the_model_are_ignored(spark, trained):
    _, _, result = trained
    k = len(result.model.feature_columns) // 2
    schema = "project_id bigint, pred_task_id bigint, succ_task_id bigint"
    tasks_schema = "project_id bigint, task_id bigint, planned_duration_days double, task_delay_days double"
    preds = list(range(1, k + 3))
    edges = spark.createDataFrame([(1, p, 1000) for p in preds], schema)
    tasks = spark.createDataFrame([(1, p, 2.0, 1.0) for p in preds] + [(1, 1000, 3.0, None)], tasks_schema)
    wider = wide.scoring_rows(edges, tasks)
    narrower = wide.scoring_rows(edges.where(F.col("pred_task_id") <= k), tasks)
    p1 = dm.score(result.model, wider).first().pred_succ_task_delay_days
    p2 = dm.score(result.model, narrower).first().pred_succ_task_delay_days
    assert p1 == p2
    assert dm.score(result.model, wider).first().num_predecessors == k + 2


def test_feature_importance_ranks(spark, trained):
    _, _, result = trained
    imp = dm.feature_importance(spark, result.model).collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.feature for r in imp] != [] and all(r.importance >= 0 for r in imp)


def test_model_type_names():
    assert dm.resolve_model_type("XGBoost") == "gbt_sampled"
    assert dm.resolve_model_type(" GBT ") == "gbt"
    with pytest.raises(ValueError):
        dm.resolve_model_type("svm")


def test_patience_stops_at_a_long_plateau():
    curve = [5.0, 4.0, *[4.5] * 60, 3.0]
    assert dm.best_round(curve, patience=50) == 2
    assert dm.best_round(curve, patience=61) == len(curve) == dm.best_round(curve)
