"""The delay model: boosted regression trees on predecessor delays.

Features of a wide row, in this order: predecessor delays of slots 1..K,
the successor's planned days, predecessor planned days of slots 1..K.  A
missing value is 0.  The vector is built directly from the predecessor array
with ``array_to_vector``, so no flat slot columns are needed and the plan
stays one projection wide however large K is.

Early stopping: the validation MAE is known after every round, the fit ends
once ``patience`` rounds have not lowered it, and the trees up to the best
round are kept (see ``boosting``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slackline.operators.boosting import dealt, fit_boosted_trees
from slackline.operators.profile import error_metrics, split_column, target_summary
from slackline.operators.wide import KEY, max_slots

LABEL = "succ_task_delay_days"
PREDICTION = "pred_succ_task_delay_days"


@dataclass(frozen=True)
class BoostSettings:
    """Settings of one boosted-tree model type."""

    max_rounds: int = 500
    max_depth: int = 7
    learning_rate: float = 0.05
    min_rows_per_leaf: int = 20
    row_sampling: float = 1.0
    feature_sampling: float = 0.8
    patience: int = 50
    max_bins: int = 255


# Model types by name.  "gbt" is the default (squared error, at least 20 rows
# per leaf, 80% of features per split, no row sampling); "gbt_sampled" keeps
# the rounds, depth, rate and patience but allows single-row leaves and
# samples 80% of rows per round.  "lightgbm" and "xgboost" are accepted as
# aliases for users coming from those learners' default settings.
MODEL_TYPES: dict[str, BoostSettings] = {
    "gbt": BoostSettings(),
    "gbt_sampled": BoostSettings(min_rows_per_leaf=1, row_sampling=0.8),
}
MODEL_ALIASES = {"lightgbm": "gbt", "xgboost": "gbt_sampled"}


def resolve_model_type(name: str) -> str:
    """Canonical model type for a name, ignoring case; unknown names raise."""
    key = str(name).strip().lower()
    key = MODEL_ALIASES.get(key, key)
    if key not in MODEL_TYPES:
        known = sorted([*MODEL_TYPES, *MODEL_ALIASES])
        raise ValueError(f"unknown model type {name!r}; expected one of {known}")
    return key


def feature_names(k: int) -> list[str]:
    """Ordered feature list for K predecessor slots."""
    return (
        [f"pred_task_delay_days_{i}" for i in range(1, k + 1)]
        + ["succ_task_planned_days"]
        + [f"pred_task_planned_days_{i}" for i in range(1, k + 1)]
    )


def feature_expression(name: str) -> Column:
    """Expression for a flat feature name over the array-form wide row."""
    for prefix, fieldname in (
        ("pred_task_delay_days_", "pred_task_delay_days"),
        ("pred_task_planned_days_", "pred_task_planned_days"),
    ):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            slot = int(name[len(prefix):])
            return F.get(F.col("predecessors"), slot - 1).getField(fieldname)
    if name == "succ_task_planned_days":
        return F.col("succ_task_planned_days")
    raise ValueError(f"unknown feature {name!r}")


def feature_vector(names: list[str], available: list[str] | None = None) -> Column:
    """Dense feature vector in the order of ``feature_names``; absent or null values are 0.

    Slots are read by position from the predecessor list, so the expression has
    the same size for any number of them.
    """
    k = len(names) // 2
    if names != feature_names(k):
        raise ValueError("the features are not those of a delay model, in their order")

    def slots(field: str) -> Column:
        if not k:
            return F.array().cast("array<double>")
        value = lambda i: F.get(F.col("predecessors"), i).getField(field).cast("double")
        return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.coalesce(value(i), F.lit(0.0)))

    known = available is None or "succ_task_planned_days" in available
    planned = F.coalesce(F.col("succ_task_planned_days").cast("double"), F.lit(0.0)) if known else F.lit(0.0)
    return array_to_vector(F.concat(slots("pred_task_delay_days"), F.array(planned), slots("pred_task_planned_days")))


def known_features(k: int) -> list[Column]:
    """The entries of ``feature_vector`` for ``k`` slots that are not 0: their positions and their values, as two arrays."""
    entry = lambda at, value: F.struct(at.cast("int").alias("at"), F.coalesce(value.cast("double"), F.lit(0.0)).alias("value"))
    slots = F.slice("predecessors", 1, k) if k else F.slice("predecessors", 1, 0)
    every = F.concat(
        F.transform(slots, lambda p, i: entry(i, p["pred_task_delay_days"])),
        F.array(entry(F.lit(k), F.col("succ_task_planned_days"))),
        F.transform(slots, lambda p, i: entry(i + k + 1, p["pred_task_planned_days"])),
    )
    known = F.filter(every, lambda e: e["value"] != 0)
    return [known["at"].alias("feature"), known["value"].alias("value")]


@dataclass
class DelayModel:
    """A fitted delay model with the metadata needed to score new rows."""

    model: GBTRegressionModel
    model_type: str
    feature_columns: list[str]
    random_state: int = 42
    rounds: int = 0
    curve: list[float] = field(default_factory=list)

    def transform(self, wide: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Append the prediction to array-form wide rows (no shuffle)."""
        vec = feature_vector(self.feature_columns, wide.columns)
        featured = wide.withColumn("_features", vec)
        self.model.setFeaturesCol("_features").setPredictionCol(output)
        return self.model.transform(featured).drop("_features")

    def save(self, path: str) -> str:
        """Write the trees and a one-row metadata table, replacing old ones."""
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/trees")
        meta = {
            "model_type": self.model_type,
            "feature_columns": self.feature_columns,
            "random_state": self.random_state,
            "rounds": self.rounds,
            "curve": self.curve,
        }
        spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/metadata")
        return path

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        """Restore a saved model; a missing seed defaults to 42."""
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return cls(
            model=GBTRegressionModel.load(f"{path}/trees"),
            model_type=meta["model_type"],
            feature_columns=list(meta["feature_columns"]),
            random_state=int(meta.get("random_state", 42)),
            rounds=int(meta.get("rounds", 0)),
            curve=[float(x) for x in meta.get("curve", [])],
        )


def labelled_rows(wide: DataFrame) -> DataFrame:
    """Training rows: wide rows with a known target."""
    return wide.where(F.col(LABEL).isNotNull())


def _regressor(settings: BoostSettings, rounds: int, seed: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol="prediction",
        lossType="squared",
        maxIter=rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_rows_per_leaf,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(settings.feature_sampling),
        maxBins=settings.max_bins,
        seed=seed,
        checkpointInterval=10,
    )


def best_round(curve: list[float], patience: int | None = None) -> int:
    """1-based round with the lowest error, the earliest on ties.

    With ``patience``, rounds after so many without an improvement don't count.
    """
    best, best_err = 0, float("inf")
    for i, err in enumerate(curve):
        if patience is not None and i - best >= patience:
            break
        if err < best_err:
            best, best_err = i + 1, err
    return best


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds."""
    fitted, context = model._java_obj, SparkSession.getActiveSession().sparkContext
    ml, array = context._jvm.org.apache.spark.ml.regression, context._gateway.new_array
    trees, weights = array(ml.DecisionTreeRegressionModel, rounds), array(context._jvm.double, rounds)
    for k in range(rounds):
        trees[k], weights[k] = fitted.trees()[k], fitted.treeWeights()[k]
    return GBTRegressionModel(ml.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures()))


@dataclass
class TrainResult:
    model: DelayModel
    metrics: DataFrame
    curve: list[float]
    target: DataFrame  # summary of the known delays that the model was fitted and validated on


def train_delay_model(
    wide: DataFrame,
    model_type: str = "gbt",
    seed: int = 42,
    slots: int | None = None,
    settings: BoostSettings | None = None,
    validation: DataFrame | None = None,
    validation_share: float = 0.2,
) -> TrainResult:
    """Fit the delay model on array-form training rows and score both splits.

    ``validation`` gives the rows that early stopping watches; all of ``wide``
    is then trained on.  Without it a key hash picks about ``validation_share``
    of the rows (see ``split_column``), which does not depend on partitioning.
    Rows without a known delay are left out.  The rows are persisted while the
    learner iterates over them.
    """
    mtype = resolve_model_type(model_type)
    settings = settings or MODEL_TYPES[mtype]
    if validation is None:
        rows = wide.withColumn("split", split_column(seed, validation_share))
    else:
        rows = wide.withColumn("split", F.lit("train")).unionByName(validation.withColumn("split", F.lit("validation")))
    k = max_slots(rows) if slots is None else slots
    names = feature_names(k)
    label = F.col(LABEL).cast("double")
    columns = [*KEY, label.alias(LABEL), "split", "succ_task_planned_days", "predecessors"]
    data = labelled_rows(rows).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = data.select(*KEY, F.col(LABEL).alias("label"), (F.col("split") == "train").alias("trains"), *known_features(k))
        gbt, curve = fit_boosted_trees(dealt(known, KEY), len(names), settings, seed, best_round)
        model = DelayModel(gbt, mtype, names, seed, gbt.getNumTrees, curve)
        scored = model.transform(data)
        metrics = _materialize(error_metrics(scored, LABEL, PREDICTION, ["split"]).orderBy("split"))
        target = _materialize(target_summary(data))
    finally:
        data.unpersist()
    return TrainResult(model, metrics, curve, target)


def _materialize(df: DataFrame) -> DataFrame:
    """Collect a tiny result (a few metric rows) into a standalone frame."""
    spark = df.sparkSession
    return spark.createDataFrame(df.collect(), df.schema)


def boosting_curve_frame(spark: SparkSession, curve: list[float]) -> DataFrame:
    """One row per fitted round with its validation MAE and the kept round flagged."""
    best = best_round(curve)
    rows = [(i + 1, float(v), i + 1 == best) for i, v in enumerate(curve)]
    schema = T.StructType(
        [
            T.StructField("round", T.LongType(), False),
            T.StructField("validation_mae", T.DoubleType(), True),
            T.StructField("is_best", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, model: DelayModel) -> DataFrame:
    """Features of a fitted model ranked by importance (ties by list position)."""
    imp = model.model.featureImportances.toArray().tolist()
    names = model.feature_columns
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(imp[i]), rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature string, importance double, rank bigint")


def score(model: DelayModel, wide: DataFrame) -> DataFrame:
    """Predictions for array-form scoring rows, key and known delay beside them."""
    out = model.transform(wide)
    return out.select(
        "project_id",
        "succ_task_id",
        F.col(LABEL),
        F.col(PREDICTION).cast("double").alias(PREDICTION),
        "num_predecessors",
    )
