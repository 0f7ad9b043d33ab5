"""Jobs over the per-second table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from calorix.operators import history as H
from calorix.sources import tables

#: Day the daily job handles when none is given.
DEFAULT_DAY = dt.date(2024, 3, 2)


def history_day_slice(spark: SparkSession, tables_dir: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """One UTC day of the per-second table, as a half-open range pushed to the scan."""
    return H.day_slice(tables.second_means(spark, tables_dir), day)


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole per-second table with declared types.

    Stored as Parquet the table is read in parallel file splits; from a database
    use :func:`calorix.sources.jdbc.history_table`, which reads parallel ranges.
    """
    return tables.second_means(spark, tables_dir)


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second means with their position by bucket start."""
    return H.order_by_time(tables.second_means(spark, tables_dir))


def collect_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-day series as ordered lists."""
    return H.collect_series(tables.second_means(spark, tables_dir))


def split_second_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets written more than once with different means (a second split across two appends)."""
    return H.split_second_conflicts(tables.second_means(spark, tables_dir))


def sensor_day_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and size of every sensor-day series."""
    return H.sensor_day_spans(tables.second_means(spark, tables_dir))


def sensor_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, null means, split seconds and missing seconds per sensor-day."""
    return H.sensor_day_quality(tables.second_means(spark, tables_dir))
