"""Session-level helpers: the shared work folder and lineage cutting.

Iterative jobs (graph levels, level-by-level propagation, boosting) cut their
lineage by writing to the folder that ``spark.checkpoint.dir`` names.  On a
cluster that setting must point at shared storage; this module only reads it.
In local mode, when it is unset, a fresh folder under the system temp
directory is used instead, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  If it is unset and Spark runs in local
    mode, a new temporary folder is created and registered; on a cluster an
    unset setting is an error, because executors cannot share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "for checkpoints (set it to a path every executor can reach)"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="slackline-ckpt-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder.

    The folder is ``spark.slackline.work.dir`` if set, else ``slackline`` under the
    checkpoint root.  Job outputs without an explicit path (saved models, the
    tables written by the query entry points) go here.
    """
    root = spark.conf.get("spark.slackline.work.dir", None)
    if not root:
        root = _join(checkpoint_root(spark), "slackline")
    return _join(root, *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name for one run of an iterative job."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    Reliable checkpoints survive the loss of executors, unlike cached blocks,
    and keep query plans of iterative jobs from growing with each step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_and_count(df: DataFrame, which: str = "true") -> tuple[DataFrame, int]:
    """``cut_lineage`` with the number of rows (those for which ``which`` holds), counted while they are written."""
    seen = Observation()
    out = cut_lineage(df.observe(seen, F.count_if(F.expr(which)).alias("rows")))
    return out, seen.get["rows"]
