"""Wide rows: the worked example and one change per edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slackline.operators import delay_model as dm
from slackline.operators import profile, wide

EDGES = "project_id bigint, pred_task_id bigint, succ_task_id bigint"
TASKS = "project_id bigint, task_id bigint, planned_duration_days double, task_delay_days double"
BASE_EDGES = [(1, 6, 7), (1, 4, 7), (1, 5, 7), (1, 7, 8), (2, 4, 7)]
BASE_TASKS = [
    (1, 4, 5.0, 2.0), (1, 5, 3.0, -1.0), (1, 6, 8.0, 0.0), (1, 7, 4.0, 3.0),
    (1, 8, 2.0, None), (1, 9, 6.0, 1.0), (2, 4, 10.0, 5.0), (2, 7, 2.0, -2.0),
]


def rows(spark, edges=BASE_EDGES, tasks=BASE_TASKS, scoring=False, task_schema=TASKS):
    e = spark.createDataFrame(edges, EDGES)
    t = spark.createDataFrame(tasks, task_schema)
    out = wide.scoring_rows(e, t) if scoring else wide.training_rows(e, t)
    return {(r.project_id, r.succ_task_id): r for r in out.collect()}


def slots(r):
    return [(p.pred_task_id, p.pred_task_delay_days, p.pred_task_planned_days) for p in r.predecessors]


def test_worked_example(spark):
    got = rows(spark)
    assert set(got) == {(1, 7), (1, 8), (2, 7)}
    r = got[(1, 7)]
    assert (r.succ_task_delay_days, r.succ_task_planned_days, r.num_predecessors) == (3.0, 4.0, 3)
    assert slots(r) == [(4, 2.0, 5.0), (5, -1.0, 3.0), (6, 0.0, 8.0)]
    assert slots(got[(1, 8)]) == [(7, 3.0, 4.0)]
    assert got[(1, 8)].succ_task_delay_days is None
    assert slots(got[(2, 7)]) == [(4, 5.0, 10.0)]


def test_feature_vector_of_worked_example(spark):
    e = spark.createDataFrame(BASE_EDGES, EDGES)
    t = spark.createDataFrame(BASE_TASKS, TASKS)
    w = wide.training_rows(e, t)
    names = dm.feature_names(3)
    vecs = {
        (r.project_id, r.succ_task_id): list(r.v)
        for r in w.select(*wide.KEY, dm.feature_vector(names).alias("v")).collect()
    }
    assert vecs[(1, 7)] == [2, -1, 0, 4, 5, 3, 8]
    assert vecs[(1, 8)] == [3, 0, 0, 2, 4, 0, 0]
    assert vecs[(2, 7)] == [5, 0, 0, 2, 10, 0, 0]


def test_repeated_edge_takes_two_slots(spark):
    r = rows(spark, BASE_EDGES + [(1, 4, 7)])[(1, 7)]
    assert [s[0] for s in slots(r)] == [4, 4, 5, 6] and r.num_predecessors == 4


def test_unknown_predecessor_has_null_attributes(spark):
    r = rows(spark, BASE_EDGES + [(1, 99, 7)])[(1, 7)]
    assert slots(r)[-1] == (99, None, None)


def test_unknown_successor_row_has_nulls(spark):
    r = rows(spark, BASE_EDGES + [(1, 4, 98)])[(1, 98)]
    assert r.succ_task_delay_days is None and r.succ_task_planned_days is None


def test_null_predecessor_counts_only_in_training(spark):
    edges = BASE_EDGES + [(1, None, 7)]
    assert rows(spark, edges)[(1, 7)].num_predecessors == 4
    assert rows(spark, edges, scoring=True)[(1, 7)].num_predecessors == 3
    assert len(slots(rows(spark, edges)[(1, 7)])) == 3


def test_null_only_or_null_successor_adds_no_row(spark):
    got = rows(spark, BASE_EDGES + [(1, None, 9), (1, 4, None)])
    assert set(got) == {(1, 7), (1, 8), (2, 7)}


def test_large_ids_are_exact(spark):
    big = 2**53 + 1
    got = rows(spark, [(big, big + 2, big + 4)], [(big, big + 2, 1.0, 1.0), (big, big + 4, 1.0, 1.0)])
    assert (big, big + 4) in got and slots(got[(big, big + 4)])[0][0] == big + 2


def test_nan_counts_as_null(spark):
    nan_tasks = [(p, t, pl, float("nan") if d is None else d) for p, t, pl, d in BASE_TASKS]
    from slackline.sources.tables import null_nan

    e = spark.createDataFrame(BASE_EDGES, EDGES)
    t = spark.createDataFrame(nan_tasks, TASKS).withColumn("task_delay_days", null_nan(F.col("task_delay_days")))
    got = {(r.project_id, r.succ_task_id): r for r in wide.training_rows(e, t).collect()}
    assert got[(1, 8)].succ_task_delay_days is None


def test_eleven_predecessors_order_numerically(spark):
    edges = [(3, i, 100) for i in range(11, 0, -1)]
    tasks = [(3, i, float(i), float(i)) for i in range(1, 12)]
    r = rows(spark, edges, tasks)[(3, 100)]
    assert [s[0] for s in slots(r)] == list(range(1, 12))
    w = wide.training_rows(spark.createDataFrame(edges, EDGES), spark.createDataFrame(tasks, TASKS))
    flat = wide.flatten_slots(w)
    assert flat.columns[-6:-3] == ["pred_task_id_10", "pred_task_delay_days_10", "pred_task_planned_days_10"]


@pytest.mark.parametrize(
    "columns, expected",
    [
        ("pred_task_delay_days", 7.0),
        ("actual_planned", 2.0),
        ("neither", None),
    ],
)
def test_scoring_delay_sources(spark, columns, expected):
    edges = [(1, 4, 7)]
    if columns == "pred_task_delay_days":
        schema = "project_id bigint, task_id bigint, planned_duration_days double, pred_task_delay_days double"
        tasks = [(1, 4, 5.0, 7.0), (1, 7, 4.0, 1.0)]
    elif columns == "actual_planned":
        schema = "project_id bigint, task_id bigint, planned_duration_days double, actual_duration_days double"
        tasks = [(1, 4, 5.0, 7.0), (1, 7, 4.0, 6.0)]
    else:
        schema = "project_id bigint, task_id bigint, planned_duration_days double"
        tasks = [(1, 4, 5.0), (1, 7, 4.0)]
    r = rows(spark, edges, tasks, scoring=True, task_schema=schema)[(1, 7)]
    assert slots(r)[0][1] == expected


def test_all_null_delay_column_still_wins(spark):
    schema = "project_id bigint, task_id bigint, planned_duration_days double, actual_duration_days double, task_delay_days double"
    tasks = [(1, 4, 5.0, 9.0, None), (1, 7, 4.0, 6.0, None)]
    r = rows(spark, [(1, 4, 7)], tasks, scoring=True, task_schema=schema)[(1, 7)]
    assert r.succ_task_delay_days is None and slots(r)[0][1] is None


def test_missing_planned_column_gives_nulls(spark):
    schema = "project_id bigint, task_id bigint, task_delay_days double"
    r = rows(spark, [(1, 4, 7)], [(1, 4, 2.0), (1, 7, 1.0)], task_schema=schema)[(1, 7)]
    assert r.succ_task_planned_days is None and slots(r)[0][2] is None


def test_duplicate_key_never_multiplies_rows_and_strict_check_raises(spark):
    tasks = BASE_TASKS + [(1, 4, 6.0, 9.0)]
    got = rows(spark, BASE_EDGES, tasks)
    assert got[(1, 7)].num_predecessors == 3
    with pytest.raises(wide.DuplicateTaskKeyError):
        wide.check_unique_task_keys(spark.createDataFrame(tasks, TASKS))


def test_no_edges_gives_empty_table(spark):
    e = spark.createDataFrame([], EDGES)
    t = spark.createDataFrame(BASE_TASKS, TASKS)
    w = wide.training_rows(e, t)
    assert w.count() == 0 and wide.max_slots(w) == 0
    assert wide.flatten_slots(w, 0).columns == wide.BASE_COLUMNS


def test_profiles_of_worked_example(spark):
    e = spark.createDataFrame(BASE_EDGES, EDGES)
    t = spark.createDataFrame(BASE_TASKS, TASKS)
    w = wide.training_rows(e, t)
    assert [tuple(r) for r in profile.fan_in_histogram(w).collect()] == [(1, 2), (3, 1)]
    s = profile.target_summary(w).first()
    assert (s.rows, s.mean, s.min, s.max) == (2, 0.5, -2.0, 3.0)
    assert s.stddev == pytest.approx(3.535534, rel=1e-6)
    scored = w.withColumn("p", F.when(F.col("succ_task_id") == 8, 1.0).when(F.col("project_id") == 2, 0.0).otherwise(2.0))
    ps = profile.prediction_summary(scored, "p").first()
    assert ps.mean == pytest.approx(1.0) and ps.stddev == pytest.approx(0.816497, rel=1e-6)
    h = profile.holdout_metrics(scored, "p").first()
    assert (h.total, h.labelled) == (3, 2)
    assert h.mae == pytest.approx(1.5) and h.rmse == pytest.approx(1.581139, rel=1e-6)
    m = profile.error_metrics(scored.where("succ_task_delay_days IS NOT NULL").withColumn("g", F.lit("x")),
                              "succ_task_delay_days", "p", ["g"]).first()
    assert m.r2 == pytest.approx(0.6)


def test_constant_target_r2(spark):
    df = spark.createDataFrame([("x", 2.0, 2.0), ("x", 2.0, 2.0)], "g string, y double, p double")
    assert profile.error_metrics(df, "y", "p", ["g"]).first().r2 == 1.0
    df = spark.createDataFrame([("x", 2.0, 1.0), ("x", 2.0, 2.0)], "g string, y double, p double")
    assert profile.error_metrics(df, "y", "p", ["g"]).first().r2 == 0.0
    df = spark.createDataFrame([("x", 2.0, 1.0)], "g string, y double, p double")
    assert profile.error_metrics(df, "y", "p", ["g"]).first().r2 is None


def test_too_few_slots_fail_instead_of_cutting(spark):
    w = wide.training_rows(spark.createDataFrame([(3, i, 9) for i in (1, 2, 4)], EDGES), spark.createDataFrame([], TASKS))
    with pytest.raises(Exception, match="more than 2 predecessors"):
        wide.flatten_slots(w, 2).collect()
