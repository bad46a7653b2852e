"""Jobs that write tables, on small hand-made schedules."""

from __future__ import annotations

from slackline.operators import delay_model as dm
from slackline.operators import wide
from slackline.plans import delay


def test_score_job_keeps_all_columns_with_and_without_known_delays(spark, tmp_path):
    edges = spark.createDataFrame(
        [(p, t, t + 1) for p in range(12) for t in range(5)], "project_id long, pred_task_id long, succ_task_id long"
    )
    tasks = spark.createDataFrame(
        [(p, t, 3.0, float(p % 4 + t)) for p in range(12) for t in range(6)],
        "project_id long, task_id long, planned_duration_days double, task_delay_days double",
    )
    rows = wide.training_rows(edges, tasks)
    model_dir, source = str(tmp_path / "model"), str(tmp_path / "flat")
    dm.train_delay_model(rows, settings=dm.BoostSettings(max_rounds=2, patience=1)).model.save(model_dir)
    flat = wide.flatten_slots(rows)
    flat.write.parquet(source)
    report = delay.score_job(spark, model_dir, source, str(tmp_path / "scored"))
    scored = spark.read.parquet(report.path)
    assert scored.columns == [*flat.columns[:3], dm.PREDICTION, *flat.columns[3:]]
    assert scored.drop(dm.PREDICTION).exceptAll(flat).count() == 0 and scored.count() == 60
    assert report.holdout.first().labelled == 60

    flat.drop(dm.LABEL).write.parquet(f"{source}-open")
    report = delay.score_job(spark, model_dir, f"{source}-open", str(tmp_path / "scored-open"))
    again = spark.read.parquet(report.path)
    assert again.columns == [*flat.drop(dm.LABEL).columns, dm.PREDICTION]
    assert again.select(scored.drop(dm.LABEL).columns).exceptAll(scored.drop(dm.LABEL)).count() == 0
    assert report.holdout.first().labelled == 0 and report.nonzero.count() > 0
