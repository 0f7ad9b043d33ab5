"""Daily jobs over sensor-day series of per-second means: scores, tests and the daily anomaly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix import schemas
from calorix.operators import scores as S
from calorix.operators.downsample import downsample
from calorix.operators.history import day_series_points, day_slice, utc_day
from calorix.operators.ordering import global_rank
from calorix.plans import detection
from calorix.session import fresh_folder
from calorix.sources import tables

#: Parameters of the daily job: Seasonal Hybrid ESD, at most 10 outliers, alpha 0.05.
MAX_ANOMALIES = 10
ALPHA = 0.05
#: Scale that makes the median absolute deviation match a Gaussian standard deviation.
GAUSSIAN_MAD_SCALE = 1.4826


def _means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.second_means(spark, tables_dir)


def zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classical score of every per-second mean within its sensor-day series."""
    return S.zscore(_means(spark, tables_dir))


def robust_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid score (median and unscaled MAD) of every per-second mean."""
    return S.robust_zscore(_means(spark, tables_dir))


def approx_robust_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid scores with sketch-based approximate medians, for very long series."""
    return S.approx_robust_zscore(_means(spark, tables_dir))


def max_deviate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most extreme point of every sensor-day series in both modes."""
    return S.max_deviate(_means(spark, tables_dir))


def grubbs_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grubbs critical value for the size of every sensor-day series."""
    return S.grubbs_critical(_means(spark, tables_dir))


def grubbs_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grubbs' single-outlier test on every sensor-day series."""
    return S.grubbs_test(_means(spark, tables_dir))


def seasonal_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal part and remainder of every sensor-day series."""
    parts = S.seasonal_decompose(_means(spark, tables_dir))
    return parts.select("id", "day", "pos", "x", "trend", "seasonal", "remainder")


def seasonal_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series value minus seasonal part and median: the seasonal ESD input."""
    return S.seasonal_decompose(_means(spark, tables_dir)).select("id", "day", "pos", "residual")


def generalized_esd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalized ESD outliers of every series in classical and hybrid mode."""
    return S.esd_outliers(_means(spark, tables_dir), seasonal=False, max_anomalies=MAX_ANOMALIES, alpha=ALPHA)


def seasonal_esd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ESD and Seasonal Hybrid ESD outliers of every series."""
    return S.esd_outliers(_means(spark, tables_dir), seasonal=True, max_anomalies=MAX_ANOMALIES, alpha=ALPHA)


def daily_outlier_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The individual Seasonal Hybrid ESD outliers behind each daily count."""
    out = S.esd_outliers(_means(spark, tables_dir), seasonal=True, modes=("hybrid",),
                         max_anomalies=MAX_ANOMALIES, alpha=ALPHA)
    return out.select("id", "day", "step", "start_ts", "x", "score")


# -- the daily anomaly table ------------------------------------------------------------------


def daily_table(counts: DataFrame, lone_as_none: bool = False) -> DataFrame:
    """Rows of the daily table from series counts: span of the day's buckets and the count."""
    num = F.when(F.col("lone"), F.lit(0)).otherwise(F.col("num_anomaly")) if lone_as_none else F.col("num_anomaly")
    return counts.select(
        "id",
        "day",
        "start_ts",
        (F.col("last_ts") + F.expr("INTERVAL 1 SECOND")).alias("end_ts"),
        num.cast("int").alias("num_anomaly"),
    )


def daily_anomalies(means: DataFrame, day: dt.date | str | None = None, hybrid: bool = True,
                    mad_scale: float = 1.0, lone_as_none: bool = False) -> DataFrame:
    """Daily table rows for one UTC day (or every day when ``day`` is None)."""
    source = means if day is None else day_slice(means, day)
    points = day_series_points(source)
    counts = S.daily_counts(points, hybrid=hybrid, max_anomalies=MAX_ANOMALIES, alpha=ALPHA, mad_scale=mad_scale)
    return daily_table(counts, lone_as_none)


def write_daily(rows: DataFrame, folder: str) -> None:
    """Write daily rows partitioned by day; each written day replaces that day's earlier rows only."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def run_daily_job(spark: SparkSession, tables_dir: str, day: dt.date | str, folder: str, **options) -> None:
    """One scheduled run: count one UTC day's outliers and replace that day in the daily table."""
    write_daily(daily_anomalies(_means(spark, tables_dir), day, **options), folder)


def _all_days(spark: SparkSession, tables_dir: str, folder: str | None = None, **options) -> DataFrame:
    """Fill the daily table with every UTC day present, in one pass, then read it back."""
    target = folder or fresh_folder(spark, "daily")
    rows = daily_anomalies(_means(spark, tables_dir), **options)
    write_daily(rows, target)
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAILY_RESULTS.fields])


def daily_sensor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal Hybrid ESD outlier count per sensor and UTC day, written to the daily table."""
    return _all_days(spark, tables_dir)


def daily_anomalies_reference_lone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts where a single significant outlier is reported as none."""
    return daily_anomalies(_means(spark, tables_dir), lone_as_none=True).drop("day")


def daily_anomalies_classical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Seasonal ESD counts with classical (mean, standard deviation) scores."""
    return daily_anomalies(_means(spark, tables_dir), hybrid=False).drop("day")


def daily_anomalies_scaled_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Seasonal Hybrid ESD counts with the MAD scaled to a Gaussian spread."""
    return daily_anomalies(_means(spark, tables_dir), mad_scale=GAUSSIAN_MAD_SCALE).drop("day")


def daily_anomaly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days ranked by daily Seasonal Hybrid ESD count, worst first."""
    rows = daily_anomalies(_means(spark, tables_dir)).drop("day")
    order = [F.col("num_anomaly").desc(), F.col("id").asc(), F.col("start_ts").asc()]
    ranked = global_rank(rows, order, ["num_anomaly", "id", "start_ts"])
    return ranked.select("pos", "id", "start_ts", "end_ts", "num_anomaly")


def daily_anomalies_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: one-second means of the captured topic, then daily Seasonal Hybrid ESD counts."""
    buckets = downsample(detection.readings(spark, tables_dir), "1 second")
    points = buckets.select("id", utc_day(F.col("start_ts")).alias("day"), "start_ts", F.col("downsample_avg").alias("x"))
    counts = S.daily_counts(points, hybrid=True, max_anomalies=MAX_ANOMALIES, alpha=ALPHA)
    return daily_table(counts).drop("day")


def approx_daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Seasonal Hybrid ESD counts with sketch medians, the form that scales to full-rate days."""
    counts = S.approx_daily_counts(_means(spark, tables_dir), max_anomalies=MAX_ANOMALIES, alpha=ALPHA)
    return daily_table(counts.withColumn("lone", F.lit(False))).drop("day")
