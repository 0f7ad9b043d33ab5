"""Rolling three-sigma band detector over per-sensor tumbling windows.

For one series ``x[0..n-1]`` (one sensor, one tumbling window, ordered by
reading time, then record identity, then value):

* ``m[i]`` is the mean of whichever of ``x[i-1], x[i], x[i+1]`` exist;
* ``sd`` is the sample standard deviation of the series, rounded half up to 3
  decimals before use (null for a single reading);
* the baseline is ``m[i-1]``; the first reading wraps to ``m[n-1]``;
* a violation is ``x[i] > baseline + 3 sd`` or ``x[i] < baseline - 3 sd``; a
  series with a null ``sd`` or with ``min == max`` has none;
* a window is flagged when it holds more than one violation.

Everything is native window and aggregate expressions; series that are too big
for one task are split by :func:`calorix.operators.series.ordered_series`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calorix.functions.rounding import half_up
from calorix.operators import series as S

RECORD_ID = ["topic", "msg_partition", "msg_offset"]
SERIES_ORDER = ["time", "msg_partition", "msg_offset", "val"]
SERIES_KEY = ["id", "window_start"]


def with_window_start(readings: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Add ``window_start``: the start of the epoch-aligned tumbling window of ``time``."""
    return readings.withColumn("window_start", F.window("time", window)["start"])


def band_context(
    readings: DataFrame,
    window: str = "5 seconds",
    k: float = 3.0,
    wrap: bool = True,
    max_rows: int = S.DEFAULT_MAX_ROWS,
    sample_fraction: float = S.DEFAULT_SAMPLE_FRACTION,
    detect_hot: bool = True,
    sample: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per reading: ``pos``, ``rolling_avg``, ``baseline``, ``std_temp``, ``varied``, ``lower``, ``upper``, ``violation``.

    ``readings`` holds valid readings with their record identity
    (topic, msg_partition, msg_offset, id, time, val); copies of a record are
    removed inside the series shuffle. With ``wrap=False`` the first reading of a
    series is never tested. ``sample`` optionally holds readings decoded from a
    ``sample_fraction`` sample of the records, used only to find oversized series. ``tasks`` is the number of
    tasks that share the series.
    """
    framed = with_window_start(readings.select(*RECORD_ID, "id", "time", "val"), window)
    ctx = S.ordered_series(
        framed,
        SERIES_KEY,
        SERIES_ORDER,
        "val",
        "time",
        distinct_on=RECORD_ID,
        max_rows=max_rows,
        sample_fraction=sample_fraction,
        detect_hot=detect_hot,
        sample=None if sample is None else with_window_start(sample, window),
        tasks=tasks,
    )
    v = F.col("val")
    rolling = _mean_of(F.col("prev1"), v, F.col("next1"))
    # m[i-1] for i >= 1 is the mean of x[i-2], x[i-1], x[i]; m[n-1] for the first reading.
    previous_mean = _mean_of(F.col("prev2"), F.col("prev1"), v)
    last_mean = _mean_of(F.col("last2"), F.col("last1"), None)
    baseline = F.when(F.col("pos") == 0, last_mean).otherwise(previous_mean)
    sd = half_up(F.col("sd"), 3)
    lower = baseline - F.lit(k) * sd
    upper = baseline + F.lit(k) * sd
    varied = F.col("vmin") != F.col("vmax")
    testable = sd.isNotNull() & varied
    if not wrap:
        testable = testable & (F.col("pos") > 0)
    violation = F.coalesce(testable & ((v > upper) | (v < lower)), F.lit(False))
    return ctx.select(
        "id",
        "window_start",
        F.col("pos").cast("int").alias("pos"),
        "topic",
        "msg_partition",
        "msg_offset",
        "time",
        "val",
        F.col("n"),
        rolling.alias("rolling_avg"),
        baseline.alias("baseline"),
        last_mean.alias("last_rolling_avg"),
        sd.alias("std_temp"),
        varied.alias("varied"),
        lower.alias("lower"),
        upper.alias("upper"),
        violation.alias("violation"),
    )


def _mean_of(a: Column | None, b: Column, c: Column | None) -> Column:
    """Mean of the non-null operands, summed left to right (``b`` is never null)."""
    total = b
    count = F.lit(1)
    if a is not None:
        total = F.coalesce(a, F.lit(0.0)) + total
        count = count + a.isNotNull().cast("int")
    if c is not None:
        total = total + F.coalesce(c, F.lit(0.0))
        count = count + c.isNotNull().cast("int")
    return total / count


def window_results(context: DataFrame, min_count: int = 2) -> DataFrame:
    """One row per series: span, rounded deviation, violation count, flag and last rolling mean."""
    grouped = context.groupBy("id", "window_start").agg(
        F.min("time").alias("start_ts"),
        F.max("time").alias("end_ts"),
        F.max("std_temp").alias("std_temp"),
        F.count_if(F.col("violation")).cast("int").alias("num_anomaly"),
        F.max("last_rolling_avg").alias("rol_avg_read"),
    )
    return grouped.select(
        "id",
        "start_ts",
        "end_ts",
        "std_temp",
        "num_anomaly",
        anomaly_flag(F.col("num_anomaly"), min_count).alias("anomaly"),
        "rol_avg_read",
    )


def anomaly_flag(num_anomaly: Column, min_count: int = 2) -> Column:
    """A window is flagged when it holds at least ``min_count`` violations (more than one by default)."""
    return num_anomaly >= F.lit(min_count)


def band_anomalies(readings: DataFrame, window: str = "5 seconds", k: float = 3.0, min_count: int = 2,
                   wrap: bool = True, **series_options) -> DataFrame:
    """Window results for every sensor and tumbling window of a table of readings."""
    return window_results(band_context(readings, window, k, wrap, **series_options), min_count)


def window_stddev(readings: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Readings per series and their sample standard deviation rounded half up to 3 decimals.

    A plain aggregate: partial aggregation keeps even a huge series cheap.
    """
    distinct = readings.select(*RECORD_ID, "id", "time", "val").dropDuplicates(RECORD_ID)
    framed = with_window_start(distinct, window)
    return framed.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), half_up(F.stddev_samp("val"), 3).alias("std_temp")
    )


def series_span(readings: DataFrame, window: str = "5 seconds") -> DataFrame:
    """First and last reading time per series, independent of arrival order."""
    framed = with_window_start(readings.select("id", "time"), window)
    return framed.groupBy("id", "window_start").agg(
        F.min("time").alias("start_ts"), F.max("time").alias("end_ts")
    )
