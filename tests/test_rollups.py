"""Per-project rollups of task forecasts, on small hand-built rows."""

from __future__ import annotations

import pytest

from slackline.operators import profile


def test_project_delay_rollup(spark):
    rows = [
        (1, 1, 2.0),
        (1, 2, -1.0),
        (1, 3, 0.0),
        (2, 7, 5.5),
        (3, 1, -0.5),
        (3, 2, -0.5),
    ]
    f = spark.createDataFrame(rows, "project_id long, task_id long, pred_task_delay_days double")
    got = {r.project_id: r for r in profile.project_delay_rollup(f).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].tasks, got[1].late_tasks, got[1].worst_pred_delay) == (3, 1, 2.0)
    assert got[1].mean_pred_delay == pytest.approx(1 / 3)
    assert got[1].late_share == pytest.approx(1 / 3)
    assert (got[2].tasks, got[2].mean_pred_delay, got[2].late_tasks, got[2].late_share) == (1, 5.5, 1, 1.0)
    assert (got[3].tasks, got[3].worst_pred_delay, got[3].late_tasks, got[3].late_share) == (2, -0.5, 0, 0.0)
