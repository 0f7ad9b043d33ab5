"""From single window results to what happened: alarm changes and episodes, and plant-wide events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calorix.operators.history import utc_day

#: Seconds of the slots in which sensors are compared: the length of a detection window.
SLOT_SECONDS = 5
#: Standard deviations by which the number of flagged sensors has to exceed the expected one.
EVENT_WIDTH = 3.0


def distinct_windows(results: DataFrame) -> DataFrame:
    """One row per sensor and window start: ``flagged`` if any of its rows is, its latest end and highest count."""
    return results.groupBy("id", "start_ts").agg(
        F.max(F.coalesce("anomaly", F.lit(False))).alias("flagged"),
        F.max("end_ts").alias("end_ts"),
        F.max("num_anomaly").alias("num_anomaly"),
    )


def alarm_episodes(results: DataFrame) -> DataFrame:
    """Runs of flagged windows of one sensor, not ended by a time without windows.

    Two windows belong to one episode when as many unflagged windows precede them. Those are counted per
    day, in parallel, and only flagged windows and one row per day go on to be numbered per sensor.
    """
    days = Window.partitionBy("id", "day")
    quiet = (~F.col("flagged")).cast("long")
    first = F.row_number().over(days.orderBy("start_ts")) == 1
    marked = (
        distinct_windows(results)
        .withColumn("day", utc_day(F.col("start_ts")))
        .select("*", F.sum(quiet).over(days.orderBy("start_ts")).alias("_before"), F.sum(quiet).over(days).alias("_day"),
                first.alias("_first"))
        .where("flagged OR _first")
    )
    sensor = Window.partitionBy("id")
    per_day = F.when(F.col("_first"), F.col("_day")).otherwise(0)
    earlier = F.sum(per_day).over(sensor.orderBy("start_ts")) - F.col("_day")
    numbered = marked.select(
        "*", (earlier + F.col("_before")).alias("_episode"), F.sum(per_day).over(sensor).alias("_all")
    ).where("flagged")
    found = numbered.groupBy("id", "_episode", "_all").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.count("*").alias("windows"),
        F.sum("num_anomaly").cast("long").alias("tot_anom"), F.max("num_anomaly").alias("peak_anom"),
    )
    return found.select(
        "id", "start_ts", "end_ts", "windows", "tot_anom", "peak_anom", (F.col("_episode") == F.col("_all")).alias("ongoing")
    )


def alarm_changes(windows: DataFrame, raised: DataFrame | None) -> DataFrame:
    """Windows that raise or clear their sensor's alarm: id, start_ts, state and num_anomaly.

    ``windows`` are results of windows later than all before; ``raised`` holds the ids of sensors whose
    alarm is up (none if null). Windows without a verdict change nothing.
    """
    judged = windows.where(F.col("anomaly").isNotNull())
    up = F.lit(False)
    if raised is not None:
        judged = judged.join(raised.select("id", F.lit(True).alias("_up")), "id", "left")
        up = F.coalesce("_up", F.lit(False))
    before = F.coalesce(F.lag("anomaly").over(Window.partitionBy("id").orderBy("start_ts")), up)
    changed = judged.withColumn("_before", before).where(F.col("anomaly") != F.col("_before"))
    state = F.when(F.col("anomaly"), "raised").otherwise("cleared")
    return changed.select("id", "start_ts", state.alias("state"), "num_anomaly")


def raised_alarms(raised: DataFrame | None, windows: DataFrame) -> DataFrame:
    """Ids of the sensors whose alarm is up after ``windows``."""
    latest = windows.where(F.col("anomaly").isNotNull()).groupBy("id").agg(F.max_by("anomaly", "start_ts").alias("_up"))
    now = latest.where("_up").select("id")
    return now if raised is None else raised.join(latest, "id", "left_anti").select("id").union(now)


def plant_events(results: DataFrame, seconds: int = SLOT_SECONDS, width: float = EVENT_WIDTH) -> DataFrame:
    """Per time slot, the sensors with a window, those flagged, and how many flags their usual rates explain.

    A sensor's rate is the share of its slots in which it is flagged. ``event`` marks slots with more
    flagged sensors than expected by over ``width`` standard deviations.
    """
    slot = F.floor(F.unix_micros("start_ts") / F.lit(seconds * 1_000_000)).cast("long").alias("slot")
    seen = results.groupBy("id", slot).agg(F.max(F.coalesce("anomaly", F.lit(False))).cast("int").alias("flagged"))
    rates = seen.groupBy("id").agg(F.avg("flagged").alias("rate"))
    slots = seen.join(rates, "id").groupBy("slot").agg(
        F.count("*").alias("sensors"), F.sum("flagged").alias("flagged"), F.sum("rate").alias("expected"),
        F.sqrt(F.sum(F.col("rate") * (1 - F.col("rate")))).alias("spread"),
    )
    limit = F.col("expected") + width * F.col("spread") + 1e-9
    return slots.select(
        F.timestamp_seconds(F.col("slot") * seconds).alias("start_ts"), "sensors", "flagged", "expected", "spread",
        (F.col("flagged") > limit).alias("event"),
    )
