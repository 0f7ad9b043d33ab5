"""Forecast of how often a sensor will be flagged, from its own record and that of all sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calorix.operators.episodes import distinct_windows

#: Windows of the common record that are mixed into each sensor's own, so that a short record is not trusted too much.
PRIOR_WINDOWS = 5.0


def anomaly_forecast(results: DataFrame, prior: float = PRIOR_WINDOWS) -> DataFrame:
    """Per sensor and hour after its first window: the forecast share of flagged windows and the actual one.

    Hours are those with any sensor's window, and the one after the latest, which has no ``actual`` yet. A
    forecast uses only windows that start before its hour: the sensor's flagged share, drawn towards the
    share of all sensors as if ``prior`` more windows had been seen at it.
    """
    hour = F.date_trunc("hour", "start_ts")
    active = distinct_windows(results).groupBy("id", hour.alias("hour")).agg(
        F.count("*").alias("windows"), F.count_if("flagged").alias("flagged")
    )
    by_hour = active.groupBy("hour").agg(F.sum("windows").alias("_windows"), F.sum("flagged").alias("_flagged"))
    coming = by_hour.agg(F.max("hour").alias("hour")).where("hour IS NOT NULL").selectExpr("hour + INTERVAL 1 HOUR", "0L", "0L")
    # One row per hour; its running sums need no more than that.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = by_hour.union(coming).select("hour", (F.sum("_flagged").over(before) / F.sum("_windows").over(before)).alias("common"))
    every_hour = hours.agg(F.array_sort(F.collect_list("hour"))).scalar()
    first = active.groupBy("id").agg(F.min("hour").alias("_first")).withColumn("_hours", every_hour)
    later = first.select("id", F.explode(F.filter("_hours", lambda h: h > F.col("_first"))).alias("hour"))
    # The first hour of a sensor has no forecast, but its windows count for later ones.
    seen = later.join(active, ["id", "hour"], "full").join(F.broadcast(hours), "hour")
    own = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("flagged").over(own) + prior * F.col("common")) / (F.sum("windows").over(own) + prior)
    return seen.select("id", "hour", share.alias("forecast"), (F.col("flagged") / F.col("windows")).alias("actual")).where(
        F.col("forecast").isNotNull()
    )
