"""Column expressions shared by several operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slackline.sources.tables import null_nan

__all__ = [
    "null_nan",
    "norm_text",
    "validation_flag",
    "stand_in_prediction",
    "floor_one",
    "is_blank",
]


def norm_text(c: Column) -> Column:
    """Trim surrounding white space and fold case, for comparing labels."""
    return F.lower(F.trim(c))


def validation_flag(seed: int, *keys: str, share: float = 0.2) -> Column:
    """Deterministic validation flag for about ``share`` of the rows, from a hash of the row key.

    The first 8 hex digits of MD5('<seed>:<key1>:<key2>...') are compared with
    share * 2^32 (0x33333333 for a fifth).  Unlike ``randomSplit`` the result
    does not depend on partitioning or row order, so reruns and other engines
    agree.
    """
    if not 0 <= share < 1:
        raise ValueError(f"the validation share must be at least 0 and below 1, not {share}")
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.substring(F.md5(text), 1, 8) < F.lit(f"{int(share * 2**32):08x}")


def stand_in_prediction(slot1_delay: Column, succ_planned: Column) -> Column:
    """A fixed linear prediction, 0.5 * slot-1 delay + 0.125 * planned days.

    It lets every metric and summary downstream of a model be checked exactly,
    without depending on a fitted learner.
    """
    return F.lit(0.5) * F.coalesce(slot1_delay, F.lit(0.0)) + F.lit(0.125) * F.coalesce(
        succ_planned, F.lit(0.0)
    )


def floor_one(c: Column) -> Column:
    """max(1, c), keeping null as null (``greatest`` alone would skip the null)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(1.0), c))


def is_blank(c: Column) -> Column:
    return F.length(F.trim(c)) == 0
