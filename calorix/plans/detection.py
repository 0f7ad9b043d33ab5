"""Batch band detection and downsampling over the captured topic.

Each job takes ``(spark, tables_dir)``, reads ``temp_messages`` from that folder,
decodes the payloads with the declared schema and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.operators import band
from calorix.operators import series as S
from calorix.operators.downsample import downsample
from calorix.operators.tuning import width_trade_off
from calorix.sources import tables
from calorix.sources.messages import SERIES_FIELDS, valid_readings

#: Fraction of topic records sampled to find oversized series before the full pass.
SAMPLE_FRACTION = 0.01


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the captured topic with the fields the series jobs use (copies not yet removed)."""
    return valid_readings(tables.topic_records(spark, tables_dir), fields=SERIES_FIELDS)


def _sampled_readings(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Readings decoded from a sample of the records; used only to size the work."""
    records = tables.topic_records(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=29)
    return valid_readings(records, fields=("topic", "msg_partition", "msg_offset", "id", "time"))


def series_options(spark: SparkSession, tables_dir: str, budget: int = S.DEFAULT_MAX_ROWS) -> dict:
    """How :func:`band.band_context` should split the series of the captured topic over tasks.

    A series cannot hold more rows than the whole table, so when the table's row
    count (read from the Parquet footers) is within the per-task budget the
    sampling pass that looks for oversized series is skipped.
    """
    rows = tables.topic_records(spark, tables_dir).count()
    sizing = {"max_rows": budget, "tasks": S.task_count(spark, rows)}
    if rows <= budget:
        return sizing | {"detect_hot": False}
    return sizing | {"sample": _sampled_readings(spark, tables_dir), "sample_fraction": SAMPLE_FRACTION}


def band_context(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Band context of every valid reading of the captured topic."""
    sizing = series_options(spark, tables_dir, options.pop("max_rows", S.DEFAULT_MAX_ROWS))
    return band.band_context(readings(spark, tables_dir), **sizing, **options)


def window_results(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Window results of every sensor and window of the captured topic."""
    min_count = options.pop("min_count", 2)
    return band.window_results(band_context(spark, tables_dir, **options), min_count)


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred three-reading rolling mean of each reading within its sensor's 5-second window."""
    ctx = band_context(spark, tables_dir)
    return ctx.select("id", "window_start", "pos", "msg_partition", "msg_offset", "time", "val", "rolling_avg")


def lagged_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline each reading is tested against: the previous rolling mean, wrapped at the start."""
    ctx = band_context(spark, tables_dir)
    return ctx.select("id", "window_start", "pos", "msg_partition", "msg_offset", "val", "baseline")


def window_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and rounded sample standard deviation per sensor and 5-second window."""
    return band.window_stddev(readings(spark, tables_dir))


def series_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading time per sensor and 5-second window."""
    return band.series_span(readings(spark, tables_dir))


def band_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings strictly outside baseline plus or minus three rounded standard deviations."""
    ctx = band_context(spark, tables_dir)
    return ctx.where("violation").select(
        "id", "window_start", "pos", "msg_partition", "msg_offset", "val", "lower", "upper"
    )


def violation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per sensor and 5-second window, windows without violations included."""
    ctx = band_context(spark, tables_dir)
    return ctx.groupBy("id", "window_start").agg(F.count_if("violation").cast("int").alias("num_anomaly"))


def band_anomalies_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results for every sensor and 5-second window of the whole captured topic."""
    return window_results(spark, tables_dir)


def band_anomalies_unwrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results where the first reading of each window is left untested."""
    return window_results(spark, tables_dir, wrap=False)


def band_anomalies_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results with one-minute windows, long enough to expose single spikes."""
    return window_results(spark, tables_dir, window="60 seconds")


def downsample_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-second means per sensor over the whole captured topic."""
    return downsample(readings(spark, tables_dir), "1 second")


def downsample_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-minute means per sensor, with the number of readings behind each."""
    out = downsample(readings(spark, tables_dir), "60 seconds", with_count=True)
    return out.select("id", "start_ts", "end_ts", "n", "downsample_avg")


def detector_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms against found spikes for a range of band widths, over the whole captured topic."""
    return width_trade_off(readings(spark, tables_dir), **series_options(spark, tables_dir))
