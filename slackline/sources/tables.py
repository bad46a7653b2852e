"""Reading and writing tables.

``read_table`` reads a Parquet table against its declared schema, fails
clearly when the table or a required column is missing, and turns NaN into
null in every double column (the data uses both for "unknown").  Only the
declared columns the file really has are returned, so callers can still tell
an absent optional column from an all-null one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slackline.sources.schemas import REQUIRED, SCHEMAS


class MissingInputError(FileNotFoundError):
    """An input table or one of its required columns does not exist."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _file_schema(spark: SparkSession, path: str) -> T.StructType:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        raise MissingInputError(f"input table not found or unreadable: {path}") from exc


def null_nan(c: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def read_path(
    spark: SparkSession,
    path: str,
    kind: str,
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read the Parquet table at ``path`` with the declared schema of ``kind``."""
    declared = SCHEMAS[kind]
    present = {f.name for f in _file_schema(spark, path).fields}
    need = REQUIRED[kind] if required is None else required
    missing = [c for c in need if c not in present]
    if missing:
        raise MissingInputError(f"{kind} table at {path} lacks required columns {missing}")
    fields = [f for f in declared.fields if f.name in present]
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    return df.select(
        *[
            null_nan(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in fields
        ]
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    kind: str | None = None,
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ``kind`` picks the schema (default: name)."""
    return read_path(spark, table_path(data_dir, name), kind or name, required)


def col_or_null(df: DataFrame, name: str, dtype: str = "double") -> Column:
    """The column if the frame has it, else a typed null literal."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an existing table.

    With ``sort_by`` the table is globally ordered by those columns (a range
    exchange, so the sort itself stays distributed).
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return path
