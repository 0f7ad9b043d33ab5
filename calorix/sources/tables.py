"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from calorix import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference, pruned and pushed down).

    Partition columns that a writer added, such as the live sinks' day and batch, are left out.
    """
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temp_messages", schemas.TOPIC_RECORDS)


def second_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "second_means", schemas.SECOND_MEANS)


def window_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_flags", schemas.WINDOW_RESULTS)


def sensor_sites_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_sites", schemas.SENSOR_SITES)
