"""Small tables made on the driver, as DataFrames to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def lookup_table(spark: SparkSession, values: list[int], index: str, value: str) -> DataFrame:
    """One row for each of ``values``: its position and the value itself."""
    listed = F.split(F.lit(",".join(map(str, values))), ",")
    return spark.range(1).select(F.posexplode(listed).alias(index, value)).withColumn(value, F.col(value).cast("int"))
