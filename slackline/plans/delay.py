"""Wide tables, their profiles and the delay model, as query entry points.

Every ``name(spark, data_dir)`` function reads the tables it needs from a
data folder and returns a DataFrame.  The ``*_job`` functions are the batch
jobs around them: they write the flat tables and models to explicit paths
and return the reports that go with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.operators import delay_model as dm
from slackline.operators import profile, wide
from slackline.plans import inputs
from slackline.session import work_path
from slackline.sources.tables import read_path, write_table


# ---------------------------------------------------------------- wide tables
def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide training rows: each dependent history task with its predecessors."""
    return wide.training_rows(inputs.history_edges(spark, data_dir), inputs.history_tasks(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide scoring rows for projects in flight."""
    return wide.scoring_rows(inputs.scoring_edges(spark, data_dir), inputs.scoring_tasks(spark, data_dir))


def training_table_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat wide training table as stored: base columns, then K slots.

    K is the longest predecessor list; shorter lists are null-padded.
    """
    return wide.flatten_slots(training_table(spark, data_dir))


def predecessor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """History edges in long form with each predecessor's 1-based slot number."""
    return wide.rank_predecessors(inputs.history_edges(spark, data_dir))


@dataclass
class WideTableReport:
    path: str
    slots: int
    fan_in: DataFrame
    moments: DataFrame


def prepare_training_table_job(
    spark: SparkSession,
    dependencies_path: str,
    tasks_path: str,
    output_path: str,
    slots: int | None = None,
    strict_keys: bool = False,
) -> WideTableReport:
    """Build the flat training table, write it sorted by key, and profile it.

    With ``strict_keys`` the job fails if any task key has differing rows.
    """
    edges = read_path(spark, dependencies_path, "dependencies")
    tasks = read_path(spark, tasks_path, "tasks")
    if strict_keys:
        wide.check_unique_task_keys(tasks)
    rows = wide.training_rows(edges, tasks)
    k = wide.max_slots(rows) if slots is None else slots
    write_table(wide.flatten_slots(rows, k), output_path, sort_by=wide.KEY)
    written = wide.slots_from_flat(spark.read.parquet(output_path))
    return WideTableReport(output_path, k, profile.fan_in_histogram(written), profile.delay_moments(written))


def prepare_scoring_table_job(
    spark: SparkSession,
    dependencies_path: str,
    tasks_path: str,
    output_path: str,
    slots: int | None = None,
    strict_keys: bool = False,
) -> WideTableReport:
    """Build the flat scoring table, write it sorted by key, and profile it."""
    edges = read_path(spark, dependencies_path, "dependency_inputs")
    tasks = read_path(spark, tasks_path, "task_inputs")
    if strict_keys:
        wide.check_unique_task_keys(tasks)
    rows = wide.scoring_rows(edges, tasks)
    k = wide.max_slots(rows) if slots is None else slots
    write_table(wide.flatten_slots(rows, k), output_path, sort_by=wide.KEY)
    written = wide.slots_from_flat(spark.read.parquet(output_path))
    return WideTableReport(
        output_path, k, profile.fan_in_histogram(written), profile.delay_coverage(written, tasks)
    )


# ------------------------------------------------------------------- profiles
def fan_in_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fan_in_histogram(training_table(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = inputs.history_edges(spark, data_dir)
    tasks = inputs.history_tasks(spark, data_dir)
    return profile.row_counts(edges, tasks, wide.training_rows(edges, tasks))


def delay_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delay_moments(training_table(spark, data_dir))


def delay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delay_coverage(scoring_table(spark, data_dir), inputs.scoring_tasks(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_summary(training_table(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the stand-in prediction over the scoring table."""
    return profile.prediction_summary(profile.with_stand_in_prediction(scoring_table(spark, data_dir)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split metrics of the stand-in prediction on the training table."""
    return profile.regression_metrics(training_table(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the stand-in prediction on the scoring table."""
    return profile.holdout_metrics(profile.with_stand_in_prediction(scoring_table(spark, data_dir)))


def feature_nonzero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero shares of the first five model features on the scoring table."""
    k = wide.max_slots(training_table(spark, data_dir))
    return profile.feature_nonzero_share(scoring_table(spark, data_dir), dm.feature_names(k))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(training_table(spark, data_dir))


# ---------------------------------------------------------------- delay model
_FITTED: dict[tuple[str, str], dm.TrainResult] = {}


def model_path(spark: SparkSession, data_dir: str, model_type: str = "gbt") -> str:
    """Where the delay model fitted on a data folder's history is kept."""
    mtype = dm.resolve_model_type(model_type)
    key = inputs.fingerprint(spark, data_dir, ["dependencies", "tasks"])
    return work_path(spark, "models", f"delay-model-{mtype}-{key}")


def train_job(
    spark: SparkSession,
    training_rows: DataFrame,
    output_path: str,
    model_type: str = "gbt",
    seed: int = 42,
    validation: DataFrame | None = None,
    validation_share: float = 0.2,
    slots: int | None = None,
) -> dm.TrainResult:
    """Fit on labelled training rows; save the model, its split metrics and the target summary.

    See ``delay_model.train_delay_model`` for the ways to choose validation rows.
    """
    result = dm.train_delay_model(
        training_rows, model_type, seed, slots, validation=validation, validation_share=validation_share
    )
    result.model.save(output_path)
    result.metrics.coalesce(1).write.mode("overwrite").parquet(f"{output_path}/metrics")
    result.target.coalesce(1).write.mode("overwrite").parquet(f"{output_path}/target_summary")
    return result


def kept_model(spark: SparkSession, path: str, fit: Callable[[], dm.TrainResult]) -> dm.TrainResult:
    """The model saved at ``path``: from memory, from disk, or made by ``fit``, which saves it there."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _FITTED:
        if inputs.exists(spark, f"{path}/metadata"):
            model = dm.DelayModel.load(path)
            reports = [spark.read.parquet(f"{path}/{name}") for name in ("metrics", "target_summary")]
            _FITTED[key] = dm.TrainResult(model, reports[0], model.curve, reports[1])
        else:
            _FITTED[key] = fit()
    return _FITTED[key]


def fitted_delay_model(spark: SparkSession, data_dir: str, model_type: str = "gbt") -> dm.TrainResult:
    """The delay model for a data folder's history, fitted once and then reused."""
    path = model_path(spark, data_dir, model_type)
    return kept_model(spark, path, lambda: train_job(spark, training_table(spark, data_dir), path, model_type))


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the default delay model; split metrics per row."""
    return fitted_delay_model(spark, data_dir, "gbt").metrics.orderBy("split")


def alt_boosted_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative boosted model ("gbt_sampled"); split metrics per row."""
    return fitted_delay_model(spark, data_dir, "gbt_sampled").metrics.orderBy("split")


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MAE after each round of the default model, best round flagged."""
    return dm.boosting_curve_frame(spark, fitted_delay_model(spark, data_dir).curve)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.feature_importance(spark, fitted_delay_model(spark, data_dir).model)


def score_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved model for every scoring-table row."""
    model = fitted_delay_model(spark, data_dir).model
    return dm.score(model, scoring_table(spark, data_dir))


@dataclass
class ScoreReport:
    path: str
    holdout: DataFrame
    summary: DataFrame
    nonzero: DataFrame


def score_job(spark: SparkSession, model_dir: str, scoring_path: str, output_path: str) -> ScoreReport:
    """Score a flat scoring table with a saved model and write the predictions.

    The written table is the input with ``pred_succ_task_delay_days`` as the
    fourth column, or as the last one if the table has no known delays to
    compare with; every other column is unchanged, nulls included.
    """
    model = dm.DelayModel.load(model_dir)
    flat = spark.read.parquet(scoring_path)
    rows = flat.withColumn("predecessors", wide.predecessor_list(flat.columns))
    cols = flat.columns
    place = 3 if dm.LABEL in cols else len(cols)
    out = model.transform(rows).select(*cols[:place], dm.PREDICTION, *cols[place:])
    write_table(out, output_path, sort_by=wide.KEY)
    written = spark.read.parquet(output_path)
    known = written if dm.LABEL in cols else written.withColumn(dm.LABEL, F.lit(None).cast("double"))
    return ScoreReport(
        output_path,
        profile.holdout_metrics(known),
        profile.prediction_summary(written),
        profile.feature_nonzero_share(rows, model.feature_columns),
    )


def _history_mean_delay(spark: SparkSession, data_dir: str) -> float:
    """Mean of all known history delays (repeated rows each time), 0 if none."""
    v = inputs.history_tasks(spark, data_dir).agg(F.avg("task_delay_days")).first()[0]
    return float(v) if v is not None else 0.0


def _scoring_task_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.scoring_tasks(spark, data_dir)
        .where(F.col("project_id").isNotNull() & F.col("task_id").isNotNull())
        .select("project_id", "task_id")
        .distinct()
    )


def _successors_with_known_predecessor(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.scoring_edges(spark, data_dir)
        .where(F.col("pred_task_id").isNotNull() & F.col("succ_task_id").isNotNull())
        .select("project_id", F.col("succ_task_id").alias("task_id"))
    )


def root_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root scoring tasks with the historical mean delay as their forecast."""
    mean = _history_mean_delay(spark, data_dir)
    roots = _scoring_task_keys(spark, data_dir).join(
        _successors_with_known_predecessor(spark, data_dir), ["project_id", "task_id"], "left_anti"
    )
    return roots.select("project_id", "task_id", F.lit(mean).cast("double").alias("pred_task_delay_days"))


def task_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delay forecast per scoring task: model for dependents, mean for roots."""
    mean = _history_mean_delay(spark, data_dir)
    scored = score_delays(spark, data_dir).select(
        "project_id", F.col("succ_task_id").alias("task_id"), F.col(dm.PREDICTION).alias("_p")
    )
    keys = _scoring_task_keys(spark, data_dir)
    out = keys.join(scored, ["project_id", "task_id"], "left")
    return out.select(
        "project_id",
        "task_id",
        F.coalesce(F.col("_p"), F.lit(mean)).cast("double").alias("pred_task_delay_days"),
    )


def project_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring project: mean and worst forecast task delay and the share forecast late."""
    return profile.project_delay_rollup(task_delay_forecast(spark, data_dir))
