"""Per-series scores and outlier tests over sensor-day series of per-second means.

A series is one sensor's per-second means on one UTC day (identical rows once,
null means dropped), ordered by ``(start_ts, x)``; ``pos`` is zero-based.

Scores, spans and Grubbs' test are native window and aggregate expressions.
The sequential tests (generalized ESD and its seasonal form) run one series per
``applyInPandas`` call; the series is bounded by the length of a day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calorix.functions.tdist import grubbs_threshold_column
from calorix.operators import kernels as K
from calorix.operators.history import day_series_points
from calorix.operators.series import task_count
from calorix.session import checkpoint_root

SERIES_KEY = ["id", "day"]
MODES = {"classical": False, "hybrid": True}


def series_points(means: DataFrame) -> DataFrame:
    """Points of every sensor-day series with ``pos``: id, day, pos, start_ts, x.

    ``means`` are counted first, which for a stored table only reads its footers.
    """
    tasks = task_count(means.sparkSession, means.count())
    return numbered(day_series_points(means).repartition(tasks, *SERIES_KEY))


def numbered(points: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES_KEY).orderBy("start_ts", "x")
    return points.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def zscore(means: DataFrame) -> DataFrame:
    """Classical score ``(x - mean) / sample sd``; null for zero spread or a single point."""
    pts = series_points(means)
    whole = Window.partitionBy(*SERIES_KEY)
    sd = F.stddev_samp("x").over(whole)
    spread = F.when((F.max("x").over(whole) != F.min("x").over(whole)) & (sd > 0), sd)
    z = (F.col("x") - F.avg("x").over(whole)) / spread
    return pts.select("id", "day", "pos", "start_ts", "x", z.alias("z"))


def robust_zscore(means: DataFrame, mad_scale: float = 1.0) -> DataFrame:
    """Hybrid score ``(x - median) / (mad_scale * MAD)`` with exact medians; null when MAD is zero."""
    pts = series_points(means)
    whole = Window.partitionBy(*SERIES_KEY)
    centred = pts.withColumn("_med", F.median("x").over(whole))
    spread = centred.withColumn("_mad", F.median(F.abs(F.col("x") - F.col("_med"))).over(whole) * F.lit(mad_scale))
    z = (F.col("x") - F.col("_med")) / F.when(F.col("_mad") != 0, F.col("_mad"))
    return spread.select("id", "day", "pos", "start_ts", "x", z.alias("z"))


#: Items a level of a quantile sketch holds: ranks are right to about 0.2% of a series, and exact below that many points.
SKETCH_SIZE = 2000
#: Evenly spread ranks at which a sketch is read to stand for its series.
SKETCH_RANKS = [(i + 0.5) / 1000 for i in range(1000)]


def approx_robust_zscore(means: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Hybrid scores with approximate medians, both from one mergeable quantile sketch per series.

    The series' values at evenly spread ranks stand for all of them: their median is that of the series,
    and the median of their distances from it is its MAD. Sketches are merged from partial ones, and the
    points are neither sorted nor shuffled again for either statistic.
    """
    ranks = F.array(*map(F.lit, SKETCH_RANKS))
    points = day_series_points(means).repartition(*SERIES_KEY)
    # Naming every column keeps this shuffle the same as the one behind the scores, so it runs once.
    sketches = points.groupBy(*SERIES_KEY).agg(
        F.kll_sketch_agg_double("x", F.lit(sketch_size)).alias("_s"), F.min("start_ts").alias("_first")
    )
    spread = sketches.where(F.col("_first").isNotNull()).select(*SERIES_KEY, F.kll_sketch_get_quantile_double("_s", ranks).alias("_q"))
    middle = (len(SKETCH_RANKS) - 1) // 2
    centred = spread.withColumn("_med", F.get("_q", middle))
    apart = F.array_sort(F.transform("_q", lambda x: F.abs(x - F.col("_med"))))
    stats = centred.select(*SERIES_KEY, "_med", F.get(apart, middle).alias("_mad"))
    z = (F.col("x") - F.col("_med")) / F.when(F.col("_mad") != 0, F.col("_mad"))
    return numbered(points).join(stats, SERIES_KEY).select("id", "day", "pos", "start_ts", "x", z.alias("z"))


def max_deviate(means: DataFrame) -> DataFrame:
    """Position and size of the largest absolute score per series, for both modes (earliest on ties)."""
    both = zscore(means).withColumn("mode", F.lit("classical")).unionByName(
        robust_zscore(means).withColumn("mode", F.lit("hybrid"))
    )
    best = (
        both.where(F.col("z").isNotNull())
        .groupBy("id", "day", "mode")
        .agg(F.max_by(F.struct(F.col("pos"), F.abs("z").alias("score")), F.struct(F.abs("z"), -F.col("pos"))).alias("_b"))
    )
    return best.select("id", "day", "mode", F.col("_b.pos").alias("pos"), F.col("_b.score").alias("score"))


def series_sizes(means: DataFrame) -> DataFrame:
    return day_series_points(means).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).cast("int").alias("n"))


def grubbs_critical(means: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided Grubbs critical value for the size of every series with at least 3 points."""
    sizes = series_sizes(means).where(F.col("n") >= 3)
    return sizes.select("id", "day", "n", grubbs_threshold_column(F.col("n"), alpha).alias("threshold"))


def grubbs_test(means: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Grubbs' single-outlier test per series (n >= 3, non-zero deviation)."""
    pts = series_points(means)
    whole = Window.partitionBy(*SERIES_KEY)
    stats = pts.select(
        "*",
        F.count(F.lit(1)).over(whole).cast("int").alias("n"),
        F.avg("x").over(whole).alias("_mean"),
        F.stddev_samp("x").over(whole).alias("_sd"),
        (F.max("x").over(whole) != F.min("x").over(whole)).alias("_varies"),
    ).where((F.col("n") >= 3) & F.col("_varies") & (F.col("_sd") > 0))
    scored = stats.withColumn("_score", F.abs(F.col("x") - F.col("_mean")) / F.col("_sd"))
    best = scored.groupBy("id", "day", "n").agg(
        F.max_by(F.struct("pos", "start_ts", "x", F.col("_score").alias("score")), F.struct(F.col("_score"), -F.col("pos"))).alias("_b")
    )
    out = best.select("id", "day", "n", "_b.pos", "_b.start_ts", "_b.x", "_b.score")
    out = out.withColumn("threshold", grubbs_threshold_column(F.col("n"), alpha))
    return out.select(
        "id", "day", "pos", "start_ts", "x", "score", "threshold", (F.col("score") > F.col("threshold")).alias("outlier")
    )


# -- grouped kernels -----------------------------------------------------------------------

DECOMPOSE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("seasonal", T.DoubleType()),
    T.StructField("remainder", T.DoubleType()),
    T.StructField("residual", T.DoubleType()),
])

OUTLIER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("mode", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])

COUNT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("num_anomaly", T.IntegerType()),
    T.StructField("lone", T.BooleanType()),
])


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["start_ts", "x"], kind="mergesort").reset_index(drop=True)


def kernel_partitions(spark) -> int:
    """Partitions for CPU-heavy per-series kernels.

    The kernels' input is small in bytes, so adaptive execution would coalesce it
    into a handful of tasks; an explicit partition count keeps every core busy.
    Several tasks per core even out the hashing of a few long series.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def by_series(points: DataFrame) -> DataFrame:
    """Hash-partition series points by series key with an explicit partition count."""
    return points.repartition(kernel_partitions(points.sparkSession), *SERIES_KEY)


def _grouped_input(means: DataFrame) -> DataFrame:
    return by_series(day_series_points(means).select("id", "day", "start_ts", "x"))


def seasonal_decompose(means: DataFrame, period: int | None = None) -> DataFrame:
    """Trend, seasonal part, remainder and ESD residual of every point of every series."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        y = pdf["x"].to_numpy(dtype=float)
        trend, seasonal, remainder = K.decompose(y, period)
        residual = y - seasonal - float(np.median(y))
        return pd.DataFrame({
            "id": pdf["id"], "day": pdf["day"], "pos": np.arange(len(y), dtype="int32"),
            "start_ts": pdf["start_ts"], "x": y,
            "trend": trend, "seasonal": seasonal, "remainder": remainder, "residual": residual,
        })

    return _grouped_input(means).groupBy(*SERIES_KEY).applyInPandas(run, DECOMPOSE_SCHEMA)


def esd_outliers(
    means: DataFrame,
    seasonal: bool,
    modes: tuple[str, ...] = ("classical", "hybrid"),
    max_anomalies: int = 10,
    alpha: float = 0.05,
    mad_scale: float = 1.0,
    period: int | None = None,
) -> DataFrame:
    """Outliers (steps up to the last significant one) of every series, per mode.

    With ``seasonal=True`` the test runs on the seasonal residual (S-ESD, or
    S-H-ESD in hybrid mode); positions, times and values are the original points.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        y = pdf["x"].to_numpy(dtype=float)
        data = K.seasonal_residual(y, period) if seasonal else y
        rows = []
        for mode in modes:
            steps, J = K.generalized_esd(data, max_anomalies, alpha, MODES[mode], mad_scale)
            for step, pos, score, lam in steps[:J]:
                rows.append((pdf["id"].iloc[0], pdf["day"].iloc[0], mode, step, pos,
                             pdf["start_ts"].iloc[pos], y[pos], score, lam))
        return pd.DataFrame(rows, columns=[f.name for f in OUTLIER_SCHEMA.fields])

    return _grouped_input(means).groupBy(*SERIES_KEY).applyInPandas(run, OUTLIER_SCHEMA)


def daily_counts(
    points: DataFrame,
    hybrid: bool = True,
    max_anomalies: int = 10,
    alpha: float = 0.05,
    mad_scale: float = 1.0,
    period: int | None = None,
) -> DataFrame:
    """Seasonal ESD outlier count of every series of ``points`` (id, day, start_ts, x).

    Returns id, day, start_ts (first point), last_ts (last point), n,
    num_anomaly and ``lone`` (exactly one outlier).
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        y = pdf["x"].to_numpy(dtype=float)
        _, J = K.generalized_esd(K.seasonal_residual(y, period), max_anomalies, alpha, hybrid, mad_scale)
        return pd.DataFrame([{
            "id": pdf["id"].iloc[0], "day": pdf["day"].iloc[0], "start_ts": pdf["start_ts"].iloc[0],
            "last_ts": pdf["start_ts"].iloc[-1], "n": len(y), "num_anomaly": J, "lone": J == 1,
        }])

    return by_series(points.select("id", "day", "start_ts", "x")).groupBy(*SERIES_KEY).applyInPandas(run, COUNT_SCHEMA)


def approx_daily_counts(
    means: DataFrame,
    accuracy: int = 10_000,
    max_anomalies: int = 10,
    alpha: float = 0.05,
    mad_scale: float = 1.0,
) -> DataFrame:
    """Seasonal Hybrid ESD counts per series with sketch medians, for full-rate days.

    The decomposition is the per-series kernel. The test is native: the median
    of ``x`` and the median and MAD of the residuals come from ``percentile_approx``
    sketches (rank error at most ``n / accuracy``) and are held fixed over the
    ``max_anomalies`` steps; removing at most that many points moves a median by
    at most half as many ranks, so this stays within the same rank tolerance for
    series of more than a few hundred points. Only the highest scores of each
    series, found through a sketch threshold, are ranked exactly. The kernel's
    output is already partitioned by series, so every statistic is a window
    aggregate over that partitioning with no further shuffle. Returns id, day,
    start_ts, last_ts, n and num_anomaly.
    """
    key = SERIES_KEY
    whole = Window.partitionBy(*key)
    # The kernel output feeds several passes; materialise it once in the shared checkpoint folder.
    checkpoint_root(means.sparkSession)
    parts = seasonal_decompose(means).checkpoint(eager=True)
    stats = parts.select(
        *key, "pos", "x", "seasonal",
        F.percentile_approx("x", 0.5, accuracy).over(whole).alias("_xmed"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n"),
        F.min("start_ts").over(whole).alias("_first"),
        F.max("start_ts").over(whole).alias("_last"),
    ).withColumn("_r", F.col("x") - F.col("seasonal") - F.col("_xmed"))
    centred = stats.withColumn("_c", F.percentile_approx("_r", 0.5, accuracy).over(whole)).withColumn(
        "_d", F.abs(F.col("_r") - F.col("_c"))
    )
    scored = centred.withColumn("_mad", F.percentile_approx("_d", 0.5, accuracy).over(whole) * F.lit(mad_scale))
    scored = scored.withColumn("_score", F.when(F.col("_mad") > 0, F.col("_d") / F.col("_mad")))
    # A ladder of sketch quantiles; each series takes the highest level that still
    # leaves more rows above it than steps plus the sketch's rank error.
    levels = [0.0, 0.5, 0.9, 0.99, 0.999, 0.9999, 0.99999]
    scored = scored.withColumn("_q", F.percentile_approx("_score", levels, accuracy).over(whole))
    slack = F.ceil(F.col("n") / F.lit(accuracy)) * 2 + F.lit(max_anomalies + 1)
    room = [F.when((F.lit(1.0 - lv) * F.col("n") >= slack) | F.lit(lv == 0.0), F.get(F.col("_q"), i))
            for i, lv in enumerate(levels)]
    top = scored.where(F.col("_score").isNotNull() & (F.col("_score") >= F.coalesce(*reversed(room))))
    ranked = top.withColumn(
        "step", F.row_number().over(whole.orderBy(F.col("_score").desc(), F.col("pos").asc()))
    ).where((F.col("step") <= max_anomalies) & (F.col("n") - F.col("step") + 1 >= 3))
    judged = ranked.withColumn(
        "_passes", F.col("_score") > grubbs_threshold_column(F.col("n") - F.col("step") + 1, alpha)
    )
    counts = judged.groupBy(*key).agg(
        F.coalesce(F.max(F.when(F.col("_passes"), F.col("step"))), F.lit(0)).cast("int").alias("num_anomaly")
    )
    spans = stats.groupBy(*key).agg(
        F.first("_first").alias("start_ts"), F.first("_last").alias("last_ts"), F.first("n").alias("n")
    )
    return spans.join(counts, key, "left").select(
        *key, "start_ts", "last_ts", "n", F.coalesce(F.col("num_anomaly"), F.lit(0)).alias("num_anomaly")
    )
