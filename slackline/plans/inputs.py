"""Loading the standard input tables of a data folder.

A data folder holds one Parquet table per name: ``projects``, ``tasks`` and
``dependencies`` (the history cohort), ``task_inputs`` and
``dependency_inputs`` (projects in flight), ``scenarios`` and
``task_reports``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.sources.tables import read_table, table_path


def history_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tasks")


def history_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dependencies")


def scoring_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_inputs")


def scoring_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dependency_inputs")


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projects")


def task_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_reports")


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short digest of the input tables' locations, file sizes and change times.

    Used to reuse a saved model or graph only for the very inputs it was made
    from.  Spark lists the files, so any store that it reads will do; their
    contents are not read.
    """
    h = hashlib.sha1()
    for name in names:
        path = table_path(data_dir, name)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        each = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
        h.update(f"{path}:{files.agg(F.count(F.lit(1)), F.sum(each)).first()}".encode())
    return h.hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable text table exists at ``path``."""
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False
