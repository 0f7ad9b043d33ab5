"""Reports over window results: totals, rankings, latest status and the status map.

Window results may contain identical rows from retried appends; every report
counts identical rows once. Positions are a small dimension joined with a
counted (size-checked) broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calorix.functions.display import status_color, status_label
from calorix.functions.rounding import half_even
from calorix.operators.band import anomaly_flag
from calorix.operators.ordering import global_rank, top_rows

#: Default number of newest rows on the status map.
LATEST_ROWS = 90
#: Default number of sensors in the ranking chart.
TOP_SENSORS = 10

def latest_order() -> list:
    """Newest first; among equal start times the worst, then the lowest id, then the earliest end."""
    return [F.col("start_ts").desc(), F.col("num_anomaly").desc(), F.col("id").asc(), F.col("end_ts").asc()]


def clean_window_results(results: DataFrame) -> DataFrame:
    """Distinct full rows of window results (nulls compare equal)."""
    return results.dropDuplicates()


def flag_windows(results: DataFrame, min_count: int = 2) -> DataFrame:
    """Recompute the flag of stored window results from their violation count."""
    return clean_window_results(results).select(
        "id", "start_ts", "end_ts", "num_anomaly", anomaly_flag(F.col("num_anomaly"), min_count).alias("flag")
    )


def sensor_totals(results: DataFrame) -> DataFrame:
    """All-time anomaly total, window count and flagged-window count per sensor."""
    return clean_window_results(results).groupBy("id").agg(
        F.sum("num_anomaly").cast("long").alias("tot_anom"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.coalesce(F.col("anomaly"), F.lit(False))).alias("flagged"),
    )


def rank_by_anomalies(results: DataFrame) -> DataFrame:
    """Window results worst first; equal ordering keys share the lowest position."""
    rows = clean_window_results(results)
    order = [F.col("num_anomaly").desc(), F.col("id").asc(), F.col("start_ts").asc(), F.col("end_ts").asc()]
    ranked = global_rank(rows, order, ["num_anomaly", "id", "start_ts", "end_ts"])
    return ranked.select("pos", "id", "start_ts", "end_ts", "num_anomaly", "anomaly")


def latest_status(results: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """The ``n`` newest distinct window results overall, worst first among equal start times."""
    top = top_rows(results, latest_order(), n, "start_ts")
    return top.select("id", "start_ts", "std_temp", "rol_avg_read", "num_anomaly", "anomaly")


def site_positions(sites: DataFrame) -> DataFrame:
    """Distinct ``(id, lat, lon)`` of the position file, ready to join on ``id``."""
    return sites.select(F.col("sensor_id").alias("id"), "lat", "lon").dropDuplicates()


def enrich_locations(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join of rows to distinct positions on ``id``; unknown sensors keep null coordinates."""
    return rows.join(site_positions(sites), "id", "left")


def display_rows(results: DataFrame, sites: DataFrame, scale: int = 3) -> DataFrame:
    """Distinct window rows with positions and every float rounded half to even for display."""
    rows = clean_window_results(results)
    joined = enrich_locations(rows, sites)
    return joined.select(
        "id",
        "start_ts",
        half_even(F.col("std_temp"), scale).alias("std_temp"),
        half_even(F.col("rol_avg_read"), scale).alias("rol_avg_read"),
        "num_anomaly",
        half_even(F.col("lat"), scale).alias("lat"),
        half_even(F.col("lon"), scale).alias("lon"),
    )


def with_status_color(results: DataFrame) -> DataFrame:
    rows = clean_window_results(results)
    return rows.select("id", "start_ts", "end_ts", "anomaly", status_color(F.col("anomaly")).alias("color"))


def with_status_label(results: DataFrame, scale: int = 3) -> DataFrame:
    rows = clean_window_results(results)
    label = status_label(
        F.col("id"),
        half_even(F.col("std_temp"), scale),
        half_even(F.col("rol_avg_read"), scale),
        F.col("num_anomaly"),
        F.col("anomaly"),
    )
    return rows.select("id", "start_ts", "end_ts", label.alias("label"))


def sensor_map(results: DataFrame, sites: DataFrame, n: int = LATEST_ROWS, scale: int = 3,
               distinct: bool = True) -> DataFrame:
    """The status map: newest ``n`` results with positions, display rounding, colour and label.

    The limit is applied before the join, so the join only ever sees ``n`` rows.
    ``distinct=False`` is for results known to hold no repeated rows.
    """
    latest = top_rows(results, latest_order(), n, "start_ts", distinct)
    joined = latest.join(site_positions(sites), "id", "left")
    std = half_even(F.col("std_temp"), scale)
    rol = half_even(F.col("rol_avg_read"), scale)
    return joined.select(
        "id",
        "start_ts",
        std.alias("std_temp"),
        rol.alias("rol_avg_read"),
        "num_anomaly",
        "anomaly",
        half_even(F.col("lat"), scale).alias("lat"),
        half_even(F.col("lon"), scale).alias("lon"),
        status_color(F.col("anomaly")).alias("color"),
        status_label(F.col("id"), std, rol, F.col("num_anomaly"), F.col("anomaly")).alias("label"),
    )


def top_sensors(results: DataFrame, sites: DataFrame, n: int = TOP_SENSORS, scale: int = 2,
                distinct: bool = True) -> DataFrame:
    """The ``n`` sensors with the highest all-time anomaly totals, with positions.

    Totals are partial aggregates; the top-``n`` cut happens before the join.
    """
    rows = clean_window_results(results) if distinct else results
    totals = rows.groupBy("id").agg(F.sum("num_anomaly").cast("long").alias("tot_anom"))
    ranked = totals.orderBy(F.col("tot_anom").desc(), F.col("id").asc()).limit(n)
    # The window orders only the ``n`` rows left after the limit.
    by_total = Window.orderBy(F.col("tot_anom").desc(), F.col("id").asc())
    ranked = ranked.withColumn("rank", F.row_number().over(by_total).cast("int"))
    joined = ranked.join(site_positions(sites), "id", "left")
    return joined.select(
        "rank",
        "id",
        "tot_anom",
        half_even(F.col("lat"), scale).alias("lat"),
        half_even(F.col("lon"), scale).alias("lon"),
    )


def site_coverage(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Which sensors send readings, which have a surveyed position, and how the two tables overlap.

    One row per sensor id seen in either input: readings (distinct records), the
    number of distinct positions on file, and a status of ``placed`` (both),
    ``unplaced`` (readings but no position) or ``silent`` (a position but no
    readings). Both sides are partial aggregates before a full outer join on id.
    """
    sent = (
        readings.dropDuplicates(["topic", "msg_partition", "msg_offset"])
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
    placed = site_positions(sites).groupBy("id").agg(F.count(F.lit(1)).alias("positions"))
    joined = sent.join(placed, "id", "full_outer")
    status = (
        F.when(F.col("readings").isNotNull() & F.col("positions").isNotNull(), F.lit("placed"))
        .when(F.col("readings").isNotNull(), F.lit("unplaced"))
        .otherwise(F.lit("silent"))
    )
    return joined.select(
        "id",
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.col("positions"), F.lit(0)).alias("positions"),
        "first_time",
        "last_time",
        status.alias("status"),
    )


def maintenance_report(results: DataFrame, days: DataFrame, sites: DataFrame) -> DataFrame:
    """What is known about every sensor that has window results or daily counts, one row per distinct position.

    ``days`` has one row per sensor and UTC day (id, day, num_anomaly). Counts are 0 where a sensor is
    missing from the table behind them; ``worst_day`` is null for a sensor without daily outliers.
    """
    worst = F.min_by("day", F.struct(-F.col("num_anomaly"), F.col("day")))
    daily = days.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("num_anomaly").cast("long").alias("daily_anom"), worst.alias("worst_day")
    )
    counts = ["tot_anom", "windows", "flagged", "days", "daily_anom"]
    known = sensor_totals(results).join(daily, "id", "full").select(
        "id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.when(F.col("daily_anom") > 0, F.col("worst_day")).alias("worst_day"),
    )
    return enrich_locations(known, sites)
