"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from slackline.plans import delay, schedule
from slackline.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir

QUERIES = {
    "training_table": delay.training_table,
    "scoring_table": delay.scoring_table,
    "fan_in_histogram": delay.fan_in_histogram,
    "row_counts": delay.row_counts,
    "delay_moments": delay.delay_moments,
    "delay_coverage": delay.delay_coverage,
    "target_summary": delay.target_summary,
    "prediction_summary": delay.prediction_summary,
    "regression_metrics": delay.regression_metrics,
    "holdout_metrics": delay.holdout_metrics,
    "preview_rows": delay.preview_rows,
    "root_delay_baseline": delay.root_delay_baseline,
    "task_roles": schedule.task_roles,
    "duration_estimates": schedule.duration_estimates,
    "predecessor_rank": delay.predecessor_rank,
    "delay_origins": schedule.delay_origins,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    got = spark_rows(QUERIES[name](spark, d))
    want = duck_rows(duck(d), REFERENCE_SQL[name])
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, f"{name}: spark-only {only_spark} duckdb-only {only_duck}"
    assert len(got) == len(want)
