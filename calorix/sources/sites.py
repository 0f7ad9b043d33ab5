"""The sensor position file: a small dimension read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calorix import schemas


def read_sensor_sites(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read positions from Parquet or a headed CSV file, with the declared schema; identical lines once.

    Labels are kept exactly as written (no trimming or case folding).
    """
    reader = spark.read.schema(schemas.SENSOR_SITES)
    if fmt == "csv":
        df = reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    else:
        df = reader.format(fmt).load(path)
    return df.dropDuplicates()
