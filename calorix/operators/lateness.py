"""Readings that arrive too late for an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorix.operators.ordering import running_max_before


def late_readings(readings: DataFrame, lateness_seconds: int = 10, bucket_seconds: int = 1) -> DataFrame:
    """Readings whose bucket had already closed under the watermark when they arrived.

    Records are taken in broker order ``(broker_ts, msg_partition, msg_offset)``.
    A reading's watermark is the latest reading time among all earlier records
    minus ``lateness_seconds``; it is late when the end of its ``bucket_seconds``
    bucket is at or before that watermark. ``readings`` holds distinct valid
    readings (msg_partition, msg_offset, broker_ts, id, time).
    """
    order = [F.col("broker_ts").asc(), F.col("msg_partition").asc(), F.col("msg_offset").asc()]
    slim = readings.select("msg_partition", "msg_offset", "broker_ts", "id", "time")
    with_max = running_max_before(slim, order, "time", "_latest")
    watermark = F.col("_latest") - F.make_dt_interval(secs=F.lit(lateness_seconds))
    bucket_us = bucket_seconds * 1_000_000
    bucket_end = F.timestamp_micros(
        (F.floor(F.unix_micros("time") / F.lit(bucket_us)) * F.lit(bucket_us)).cast("long") + F.lit(bucket_us)
    )
    late = with_max.withColumn("_wm", watermark).where(F.col("_wm").isNotNull() & (bucket_end <= F.col("_wm")))
    lateness = ((F.unix_micros("_wm") - F.unix_micros("time")) / F.lit(1000)).cast("long")
    return late.select("msg_partition", "msg_offset", "id", "time", "broker_ts", lateness.alias("lateness_ms"))
