"""Boosted trees over sparse rows: the same splits as a dense learner, and work that follows the known values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slackline.operators import boosting
from slackline.operators import delay_model as dm

ONE_TREE = dm.BoostSettings(max_rounds=1, max_depth=3, min_rows_per_leaf=5, feature_sampling=1.0)


def sparse_rows(spark, n=400):
    """Made-up rows with three features, each 0 in most of them."""
    rng = random.Random(4)
    rows = []
    for k in range(n):
        values = [rng.choice([0, 0, 0, -2, 1, 3, 7]) for _ in range(3)]
        label = 4.0 * (values[0] > 1) - 3.0 * (values[2] < 0) + 0.5 * values[1] + rng.random()
        known = [i for i, v in enumerate(values) if v]
        rows.append((k, label, k % 5 > 0, known, [float(values[i]) for i in known], [float(v) for v in values]))
    return spark.createDataFrame(rows, "k long, label double, trains boolean, feature array<int>, value array<double>, every array<double>")


def test_a_tree_equals_that_of_the_dense_learner(spark):
    rows = sparse_rows(spark).withColumn("features", dm.array_to_vector("every")).cache()
    sparse, curve = boosting.fit_boosted_trees(boosting.dealt(rows, ["k"]), 3, ONE_TREE, 42, dm.best_round)
    dense = dm._regressor(ONE_TREE, 1, 42).setLabelCol("label").fit(rows.where("trains"))
    got, want = ([r.prediction for r in m.setFeaturesCol("features").transform(rows).orderBy("k").collect()] for m in (sparse, dense))
    assert got == pytest.approx(want)
    assert sparse.featureImportances.toArray() == pytest.approx(dense.featureImportances.toArray())
    held_out = sparse.transform(rows.where("NOT trains")).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert curve == pytest.approx([held_out])


def test_long_fits_keep_their_predictions_over_checkpoints_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", (100, 150))
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    rows = sparse_rows(spark).withColumn("features", dm.array_to_vector("every")).cache()
    settings = dm.BoostSettings(max_rounds=10, patience=10, max_depth=3, min_rows_per_leaf=5, row_sampling=0.8)
    model, curve = boosting.fit_boosted_trees(boosting.dealt(rows, ["k"]), 3, settings, 42, len)
    held_out = model.setFeaturesCol("features").transform(rows.where("NOT trains"))
    assert len(curve) == model.getNumTrees == 10
    assert curve[-1] == pytest.approx(held_out.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0])


def test_features_that_no_row_has_add_no_ranges(spark):
    bins = boosting.value_ranges(sparse_rows(spark), 500, 255)
    assert len(bins.feature) == 3 * 5 + 497


def test_a_split_reads_only_the_rows_that_know_its_feature():
    beyond = 10**6  # made up: reading this row of the other feature would fail
    block = boosting.Block(0, np.zeros(3), np.ones(3, bool), np.array([1, beyond]), np.array([0, 1, 0, 1]), np.zeros(3))
    split = [[1, -1, -1], [0, -1, -1], [0, -1, -1], [True, False, False], [0.0, 1.0, 2.0], [1.0, 0.0, 0.0]]
    assert boosting._leaves(block, boosting.Tree(*map(np.array, split)), np.array([0, 2])).tolist() == [1, 2, 1]


def test_a_round_takes_one_job(spark):
    rows = boosting.dealt(sparse_rows(spark), ["k"]).cache()
    rows.count()

    def jobs(rounds):
        spark.sparkContext.setJobGroup(f"{rounds} rounds", "fit")
        settings = dm.BoostSettings(max_rounds=rounds, max_depth=4, min_rows_per_leaf=5)
        assert boosting.fit_boosted_trees(rows, 3, settings, 42, len)[0].getNumTrees == rounds
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{rounds} rounds"))

    try:
        assert jobs(14) - jobs(4) == 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_leaves_hold_what_all_earlier_trees_have_left(spark):
    rows = sparse_rows(spark).withColumn("features", dm.array_to_vector("every")).cache()
    settings = dm.BoostSettings(max_rounds=6, max_depth=3, min_rows_per_leaf=5, learning_rate=0.5)
    model, _ = boosting.fit_boosted_trees(boosting.dealt(rows, ["k"]), 3, settings, 42, len)
    # a rate of a half cancels the factor 2: after its own round, each leaf of the last tree is right on average
    leaf = model.trees[-1].setFeaturesCol("features").setPredictionCol("leaf")
    scored = leaf.transform(model.setFeaturesCol("features").transform(rows.where("trains")))
    left = scored.groupBy("leaf").agg(F.avg(F.col("label") - F.col("prediction")).alias("left")).collect()
    assert len(left) > 1 and [r.left for r in left] == pytest.approx([0.0] * len(left), abs=1e-9)
