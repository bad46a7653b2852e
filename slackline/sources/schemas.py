"""Declared schemas of the input tables.

Tables are read against these schemas instead of trusting whatever a file
says, so a missing or mistyped column fails at read time, not deep inside a
join.  ``REQUIRED`` lists the columns a table must carry; the others are
optional and read as null when absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROJECTS = _struct(
    ("project_id", _L),
    ("project_code", _S),
    ("project_name", _S),
    ("cohort", _S),
    ("portfolio", _S),
    ("planned_start_date", T.DateType()),
    ("created_at", T.TimestampType()),
)

TASKS = _struct(
    ("project_id", _L),
    ("task_id", _L),
    ("task_label", _S),
    ("crew_name", _S),
    ("region", _S),
    ("planned_start_date", T.DateType()),
    ("planned_duration_days", _D),
    ("actual_duration_days", _D),
    ("task_delay_days", _D),
)

# Scoring-side tasks: the same columns; the delay may come from any of
# task_delay_days, pred_task_delay_days or actual - planned.
TASK_INPUTS = _struct(
    ("project_id", _L),
    ("task_id", _L),
    ("task_label", _S),
    ("crew_name", _S),
    ("region", _S),
    ("planned_start_date", T.DateType()),
    ("planned_duration_days", _D),
    ("actual_duration_days", _D),
    ("task_delay_days", _D),
    ("pred_task_delay_days", _D),
)

DEPENDENCIES = _struct(
    ("project_id", _L),
    ("pred_task_id", _L),
    ("succ_task_id", _L),
)

SCENARIOS = _struct(
    ("project_id", _L),
    ("scenario_id", _L),
    ("task_id", _L),
    ("duration_days", _D),
)

TASK_REPORTS = _struct(
    ("report_id", _L),
    ("project_id", _L),
    ("task_id", _L),
    ("reported_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("status", _S),
    ("percent_complete", _D),
    ("actual_duration_days", _D),
    ("remarks", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "tasks": TASKS,
    "task_inputs": TASK_INPUTS,
    "dependencies": DEPENDENCIES,
    "dependency_inputs": DEPENDENCIES,
    "scenarios": SCENARIOS,
    "task_reports": TASK_REPORTS,
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "projects": ("project_id", "cohort"),
    "tasks": ("project_id", "task_id", "task_delay_days"),
    "task_inputs": ("project_id", "task_id"),
    "dependencies": ("project_id", "pred_task_id", "succ_task_id"),
    "dependency_inputs": ("project_id", "pred_task_id", "succ_task_id"),
    "scenarios": ("project_id", "scenario_id", "task_id", "duration_days"),
    "task_reports": (
        "report_id",
        "project_id",
        "task_id",
        "reported_at",
        "received_at",
        "status",
    ),
}
