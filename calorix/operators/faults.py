"""Faults that a band around the recent mean misses: stuck sensors, outages and shifted levels.

A sensor's series is cut into parts of fixed length in time. Each part is summed up by itself, in
parallel, and the small summaries are put together per sensor, so no task holds the whole series of a
sensor that sends a large share of all readings. Results are those of the unsplit series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorix.session import checkpoint_root

RECORD_ID = ["topic", "msg_partition", "msg_offset"]
#: Seconds of one part of a series of single readings, and of one of per-second means.
READING_PART = 60
SECOND_PART = 86_400
#: Whole seconds without a report that make an outage.
OUTAGE_SECONDS = 10
#: Gains this close to the largest one, as a share of it, are as good.
EQUAL_GAIN = 1e-9


def second_of(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def part_of(second: Column, length: int) -> Column:
    return F.floor(second / F.lit(length)).cast("long")


def stuck_sensors(readings: DataFrame, part: int = READING_PART) -> DataFrame:
    """Per sensor, the longest run of neighbouring readings with one value (the earliest on ties).

    Readings are ordered by time, then record identity; copies of a record count once. Columns: id, val,
    start_ts, end_ts, run_length and readings, the number of all its readings.
    """
    distinct = readings.select(*RECORD_ID, "id", "time", "val").dropDuplicates(RECORD_ID)
    order = ["time", "msg_partition", "msg_offset", "topic"]
    placed = distinct.withColumn("part", part_of(second_of(F.col("time")), part))
    in_part = Window.partitionBy("id", "part").orderBy(*order)
    changed = ~F.coalesce(F.lag("val").over(in_part) == F.col("val"), F.lit(False))
    runs = (
        placed.withColumn("_changed", changed.cast("int"))
        .withColumn("_run", F.sum("_changed").over(in_part))
        .groupBy("id", "part", "_run")
        .agg(F.min(F.struct(*order, "val")).alias("first"), F.max("time").alias("end_ts"), F.count("*").alias("length"))
    )
    run = F.struct("first", "end_ts", "length")
    parts = runs.groupBy("id", "part").agg(
        F.min_by(run, "_run").alias("head"),
        F.max_by(run, "_run").alias("tail"),
        F.min_by(run, F.struct(-F.col("length"), F.col("_run"))).alias("best"),
        F.count("*").alias("runs"),
        F.sum("length").alias("readings"),
    )

    # What can grow beyond its part is the last run of one and the first run of the next.
    def row(name: str, place: int, counted: Column) -> Column:
        return F.struct(F.lit(place).alias("place"), F.col(name).alias("run"), counted.alias("readings"))

    none = F.lit(0).cast("long")
    rows = F.array(row("best", 0, F.col("readings")), row("head", 1, none), row("tail", 2, none))
    kept = parts.select("id", "part", F.inline(F.when(F.col("runs") > 1, rows).otherwise(F.slice(rows, 1, 2))))
    edges = kept.withColumn("edge", F.col("place") > 0)
    along = Window.partitionBy("id", "edge").orderBy("part", "place")
    joined = (F.col("place") == 1) & (F.lag("run.first.val").over(along) == F.col("run.first.val"))
    merged = (
        edges.withColumn("_new", (~F.coalesce(joined, F.lit(False))).cast("int"))
        .withColumn("_run", F.sum("_new").over(along))
        .groupBy("id", "edge", "_run")
        .agg(F.min("run.first").alias("first"), F.max("run.end_ts").alias("end_ts"),
             F.sum("run.length").alias("length"), F.sum("readings").alias("readings"))
    )
    longest = F.min_by(F.struct("first", "end_ts", "length"), F.struct(-F.col("length"), F.col("first")))
    found = merged.groupBy("id").agg(longest.alias("run"), F.sum("readings").alias("readings"))
    return found.select(
        "id", F.col("run.first.val").alias("val"), F.col("run.first.time").alias("start_ts"), "run.end_ts",
        F.col("run.length").alias("run_length"), "readings",
    )


def sensor_outages(means: DataFrame, least: int = OUTAGE_SECONDS, part: int = SECOND_PART) -> DataFrame:
    """Periods of at least ``least`` whole seconds in which a sensor that had reported before did not.

    A second counts as reported when it has a row with a mean. ``start_ts`` is the end of the last reported
    second, ``end_ts`` the start of the next one: null for a sensor that did not come back, whose
    ``seconds`` run to the end of the last second in which any sensor reported.
    """
    reported = means.where(F.col("downsample_avg").isNotNull()).select("id", second_of(F.col("start_ts")).alias("second"))
    newest = reported.agg(F.max("second")).scalar()
    in_part = Window.partitionBy("id", "part").orderBy("second")
    # Of each part only its ends matter to its neighbours, besides the gaps inside it.
    edges = (
        reported.distinct()
        .withColumn("part", part_of(F.col("second"), part))
        .withColumn("_before", F.lag("second").over(in_part))
        .withColumn("_next", F.lead("second").over(in_part))
        .where(F.col("_before").isNull() | F.col("_next").isNull() | (F.col("_next") - F.col("second") > least))
    )
    following = F.coalesce("_next", F.lead("second").over(Window.partitionBy("id").orderBy("second")))
    gaps = edges.withColumn("_next", following).withColumn(
        "seconds", F.coalesce(F.col("_next") - F.col("second") - 1, newest - F.col("second"))
    )
    return gaps.where(F.col("seconds") >= least).select(
        "id", F.timestamp_seconds(F.col("second") + 1).alias("start_ts"), F.timestamp_seconds("_next").alias("end_ts"), "seconds"
    )


def level_shifts(means: DataFrame, part: int = SECOND_PART) -> DataFrame:
    """Per sensor, the split of its series into two levels that explains most of its variation.

    ``means`` has one row per sensor and bucket: id, start_ts, downsample_avg. ``shift_ts`` is the first
    bucket after the split (the earliest of equally good ones), ``before`` and ``after`` are the means of
    the two sides, ``explained`` is the share of all squared deviations that the two levels take away. All
    four are null for a constant series.
    """
    checkpoint_root(means.sparkSession)
    points = means.select(
        "id", "start_ts", F.col("downsample_avg").alias("x"), part_of(second_of(F.col("start_ts")), part).alias("part")
    ).checkpoint()  # read three times below; one row per sensor and second
    spans = points.groupBy("id").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
    # From 0 to 1, so that neither a far-off zero point nor very large values cost precision.
    width = F.col("high") / 2 - F.col("low") / 2
    level = F.when(F.col("high") > F.col("low"), (F.col("x") / 2 - F.col("low") / 2) / width).otherwise(F.lit(0.0))
    scaled = points.join(spans, "id").withColumn("y", level)
    sensor = Window.partitionBy("id")
    earlier = sensor.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = scaled.groupBy("id", "part").agg(
        F.count("*").alias("_n"), F.sum("y").alias("_sum"), F.sum(F.col("y") * F.col("y")).alias("_squares")
    ).select(
        "id", "part", F.sum("_sum").over(sensor).alias("total"), F.sum("_squares").over(sensor).alias("squares"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("n_base"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("base"),
    )
    in_part = Window.partitionBy("id", "part")
    before = in_part.orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    n, k = F.col("n"), F.col("k")
    splits = (
        scaled.join(bases, ["id", "part"])
        .withColumn("k", F.col("n_base") + F.count("*").over(before))
        .withColumn("sum", F.col("base") + F.coalesce(F.sum("y").over(before), F.lit(0.0)))
        .withColumn("apart", F.when((k > 0) & (F.col("high") > F.col("low")), F.col("sum") - F.col("total") * k / n))
        .withColumn("gain", F.col("apart") * F.col("apart") * n / (k * (n - k)))
    )
    # The best splits of a part are the only ones of it that can be the sensor's best.
    near = F.lit(1 - EQUAL_GAIN)
    first = F.col("k") == 0
    kept = splits.withColumn("_best", F.max("gain").over(in_part)).where(first | (F.col("gain") >= F.col("_best") * near))
    best = kept.withColumn("_best", F.max("gain").over(sensor)).withColumn(
        "at", F.when(F.col("gain") >= F.col("_best") * near, F.col("start_ts"))
    )
    chosen = best.groupBy("id", "n", "low", "high").agg(
        F.min("at").alias("shift_ts"),
        F.min_by(F.struct("sum", "total", "squares", "k", "gain"), "at").alias("s"),
    )

    def value(y: Column) -> Column:
        return (y * width + F.col("low") / 2) * 2

    spread = F.col("s.squares") - F.col("s.total") * F.col("s.total") / n
    return chosen.select(
        "id", "n", "shift_ts",
        value(F.col("s.sum") / F.col("s.k")).alias("before"),
        value((F.col("s.total") - F.col("s.sum")) / (n - F.col("s.k"))).alias("after"),
        F.when(F.col("shift_ts").isNotNull(), F.least(F.lit(1.0), F.col("s.gain") / spread)).alias("explained"),
    )
