"""Parquet table access."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import normalize_missing


def read_table(spark: SparkSession, base_dir: str, name: str, *, nan_as_null: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    With ``nan_as_null`` (the default) every NaN in a float column is read as
    NULL, so NaN and NULL are one kind of missing value downstream. The
    projection is lazy and keeps column pruning and filter pushdown intact.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return normalize_missing(df) if nan_as_null else df


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists. Any other failure to read it is raised, not taken for a missing table."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
