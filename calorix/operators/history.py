"""Operators over the per-second table (one mean per sensor and second bucket)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorix.operators.ordering import global_rank


def day_slice(means: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows with ``day 00:00 <= start_ts < next day 00:00`` UTC; a half-open range the scan can push down.

    A table stored partitioned by ``day`` (as the live sinks write it) is also
    pruned to that day's folders.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lo = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    sliced = means.where((F.col("start_ts") >= F.lit(lo)) & (F.col("start_ts") < F.lit(hi)))
    if "day" in means.columns:
        sliced = sliced.where(F.col("day") == F.lit(day))
    return sliced


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_series_points(means: DataFrame) -> DataFrame:
    """Points of the per-sensor, per-UTC-day series: identical rows once, null means dropped.

    Columns: id, day, start_ts, x.
    """
    return (
        means.where(F.col("downsample_avg").isNotNull())
        .dropDuplicates(["id", "start_ts", "downsample_avg"])
        .select("id", utc_day(F.col("start_ts")).alias("day"), "start_ts", F.col("downsample_avg").alias("x"))
    )


def collect_series(means: DataFrame) -> DataFrame:
    """One ordered list of means (and their bucket starts) per sensor and UTC day.

    A sensor-day holds at most one point per second (plus the rare second written
    twice), so every list is bounded by the length of a day.
    """
    points = day_series_points(means)
    gathered = points.groupBy("id", "day").agg(
        F.array_sort(F.collect_list(F.struct(F.col("start_ts").alias("t"), F.col("x").alias("v")))).alias("_s")
    )
    return gathered.select(
        "id",
        "day",
        F.size("_s").alias("n"),
        F.transform("_s", lambda e: e["t"]).alias("times"),
        F.transform("_s", lambda e: e["v"]).alias("vals"),
    )


def split_second_conflicts(means: DataFrame) -> DataFrame:
    """Buckets written more than once with different means."""
    grouped = means.groupBy("id", "start_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("downsample_avg").alias("distinct_means"),
        F.min("downsample_avg").alias("min_avg"),
        F.max("downsample_avg").alias("max_avg"),
    )
    return grouped.where(F.col("distinct_means") >= 2)


def sensor_day_spans(means: DataFrame) -> DataFrame:
    """First and last bucket, point count and covered seconds of every sensor-day series."""
    spans = day_series_points(means).groupBy("id", "day").agg(
        F.min("start_ts").alias("start_ts"), F.max("start_ts").alias("end_ts"), F.count(F.lit(1)).alias("n")
    )
    seconds = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)).cast("long") + 1
    return spans.select("id", "day", "start_ts", "end_ts", "n", seconds.alias("seconds"))


def order_by_time(means: DataFrame) -> DataFrame:
    """Every row with its position by bucket start, then sensor, then mean (nulls first)."""
    order = [F.col("start_ts").asc(), F.col("id").asc(), F.col("downsample_avg").asc_nulls_first()]
    ranked = global_rank(means, order, ["start_ts", "id", "downsample_avg"])
    return ranked.select("pos", "id", "start_ts", "downsample_avg")


def sensor_day_quality(means: DataFrame) -> DataFrame:
    """Data-quality counts per sensor and UTC day of the per-second table.

    rows (as stored), repeated_rows (identical copies beyond the first),
    null_means, split_seconds (seconds written with two or more different means)
    and missing_seconds (seconds between the first and last bucket with no mean).
    Two levels of partial aggregation, first per bucket, then per sensor-day.
    """
    per_second = means.groupBy("id", "start_ts").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("downsample_avg").alias("_means"),
        F.count_if(F.col("downsample_avg").isNull()).alias("_nulls"),
        F.countDistinct(F.coalesce(F.col("downsample_avg").cast("string"), F.lit("null"))).alias("_variants"),
    )
    per_day = per_second.groupBy("id", utc_day(F.col("start_ts")).alias("day")).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.col("_rows") - F.col("_variants")).alias("repeated_rows"),
        F.sum("_nulls").alias("null_means"),
        F.count_if(F.col("_means") >= 2).alias("split_seconds"),
        F.count_if(F.col("_means") >= 1).alias("_covered"),
        F.min(F.when(F.col("_means") >= 1, F.col("start_ts"))).alias("_first"),
        F.max(F.when(F.col("_means") >= 1, F.col("start_ts"))).alias("_last"),
    )
    span = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000)).cast("long") + 1
    return per_day.select(
        "id",
        "day",
        F.col("rows").cast("long").alias("rows"),
        F.col("repeated_rows").cast("long").alias("repeated_rows"),
        F.col("null_means").cast("long").alias("null_means"),
        F.col("split_seconds").cast("long").alias("split_seconds"),
        F.coalesce(span - F.col("_covered"), F.lit(0)).cast("long").alias("missing_seconds"),
    )


def repaired_means(means: DataFrame, topic_means: DataFrame) -> DataFrame:
    """The per-second table with every second that the topic covers taken from it.

    ``topic_means`` has one row per sensor and second. Distinct stored rows of all other seconds stay as
    they are. Repairing the result again from the same topic changes nothing.
    """
    second = F.date_trunc("second", "start_ts")
    fresh = topic_means.select("id", "start_ts", "downsample_avg")
    covered = fresh.select("id", F.col("start_ts").alias("_second"))
    kept = means.select("id", "start_ts", "downsample_avg", second.alias("_second")).dropDuplicates()
    return fresh.unionByName(kept.join(covered, ["id", "_second"], "left_anti").drop("_second"))


def history_levels(means: DataFrame) -> DataFrame:
    """Each sensor's usual level: mean (``normal``) and sample standard deviation (``spread``) of its stored means.

    Identical rows count once; null and non-finite means and sensors with fewer than two rows are left out.
    """
    finite = means.where(F.abs("downsample_avg") < float("inf")).select("id", "start_ts", "downsample_avg").dropDuplicates()
    levels = finite.groupBy("id").agg(
        F.avg("downsample_avg").alias("normal"), F.stddev_samp("downsample_avg").alias("_sd"), F.count(F.lit(1)).alias("_n"),
        (F.min("downsample_avg") != F.max("downsample_avg")).alias("_varied"),
    )
    return levels.where(F.col("_n") >= 2).select("id", "normal", F.when(F.col("_varied"), F.col("_sd")).otherwise(0.0).alias("spread"))


def off_level(buckets: DataFrame, levels: DataFrame, width: float = 3.0) -> DataFrame:
    """Buckets whose mean lies more than ``width`` spreads from their sensor's usual level (:func:`history_levels`)."""
    apart = F.abs(F.col("downsample_avg") - F.col("normal"))
    return buckets.join(levels, "id").where(apart > width * F.col("spread") + 1e-9).select(
        "id", "start_ts", "downsample_avg", "normal", "spread"
    )
