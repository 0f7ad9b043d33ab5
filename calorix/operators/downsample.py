"""Downsampling readings to exact per-bucket means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorix.functions.rounding import exact_mean

RECORD_ID = ["topic", "msg_partition", "msg_offset"]


def downsample(readings: DataFrame, every: str = "1 second", scale: int = 2, with_count: bool = False) -> DataFrame:
    """Exact mean per sensor and epoch-aligned tumbling bucket, rounded half away from zero.

    Copies of a record count once. The plan removes copies in a shuffle on the
    record identity (which spreads any hot sensor evenly), then pre-aggregates
    per bucket before the second, much smaller shuffle. Empty buckets give no row.
    """
    distinct = readings.select(*RECORD_ID, "id", "time", "val").dropDuplicates(RECORD_ID)
    buckets = distinct.groupBy("id", F.window("time", every).alias("bucket")).agg(
        exact_mean(F.col("val"), scale).alias("downsample_avg"), F.count("val").alias("n")
    )
    cols = [
        "id",
        F.col("bucket.start").alias("start_ts"),
        F.col("bucket.end").alias("end_ts"),
    ]
    if with_count:
        cols.append("n")
    cols.append("downsample_avg")
    return buckets.select(*cols)
