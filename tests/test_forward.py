"""Forecasts fed through graphs, and delay origins, against plain Python walks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slackline.functions.columns import stand_in_prediction
from slackline.operators import origins
from slackline.operators.profile import slot1_delay

EDGES = "project_id long, pred_task_id long, succ_task_id long"


class StandIn:
    """Half the first predecessor's delay plus an eighth of the planned days."""

    def transform(self, rows, output):
        return rows.withColumn(output, stand_in_prediction(slot1_delay(), F.col("succ_task_planned_days")))


def random_graph(projects=3, tasks=25):
    rng = random.Random(4)
    return [(p, a, b) for p in range(projects) for b in range(tasks) for a in range(b) if rng.random() < 2 / tasks], rng


def test_origins_equal_a_plain_walk(spark):
    edges, rng = random_graph(4, 40)
    delays = {(p, t): rng.choice([None, -1.0, 0.0, 1.0, 2.0, 2.0, 5.0]) for p in range(4) for t in range(40)}
    frame = spark.createDataFrame([(*k, v) for k, v in delays.items()], "project_id long, task_id long, delay_days double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in origins.delay_origins(frame, spark.createDataFrame(edges, EDGES)).collect()}
    want: dict = {}
    for (p, t), d in delays.items():
        if (d or 0) > 0:
            late = [(-delays[p, a], a) for q, a, b in edges if (q, b) == (p, t) and (delays[p, a] or 0) > 0]
            _, origin, origin_delay, hops = want[p, min(late)[1]] if late else (d, t, d, -1)
            want[p, t] = (d, origin, origin_delay, hops + 1)
    assert got == want and max(w[3] for w in want.values()) >= 2


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    steps, cut = [], origins.cut_and_count
    monkeypatch.setattr(origins, "cut_and_count", lambda *a: steps.append(1) or cut(*a))
    delays = spark.range(1000).select(F.lit(7).cast("long").alias("project_id"), F.col("id").alias("task_id"), (F.col("id") + 1.0).alias("delay_days"))
    edges = spark.range(999).select(F.lit(7).cast("long").alias("project_id"), F.col("id").alias("pred_task_id"), (F.col("id") + 1).alias("succ_task_id"))
    rows = origins.delay_origins(delays, edges).collect()
    assert {(r.origin_task_id, r.origin_delay_days) for r in rows} == {(0, 1.0)} and all(r.hops == r.task_id for r in rows)
    assert len(steps) <= 11
