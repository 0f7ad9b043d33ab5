"""Report jobs over stored window results and positions, and over the captured topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calorix.operators import reports as R
from calorix.plans import detection
from calorix.sources import tables
from calorix.sources.sites import read_sensor_sites


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.window_results(spark, tables_dir)


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.sensor_sites_table(spark, tables_dir)


def load_sensor_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position file with its declared schema, identical lines once."""
    return read_sensor_sites(spark, tables.table_path(tables_dir, "sensor_sites"))


def clean_window_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results with retried-append repeats removed."""
    return R.clean_window_results(_results(spark, tables_dir))


def anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window results re-flagged: more than one violation."""
    return R.flag_windows(_results(spark, tables_dir))


def sensor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time anomaly totals per sensor."""
    return R.sensor_totals(_results(spark, tables_dir))


def rank_by_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results worst first by anomaly count."""
    return R.rank_by_anomalies(_results(spark, tables_dir))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90 newest window results overall."""
    return R.latest_status(_results(spark, tables_dir))


def enrich_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results with sensor positions; unknown sensors keep null coordinates."""
    rows = R.clean_window_results(_results(spark, tables_dir)).select(
        "id", "start_ts", "end_ts", "num_anomaly", "anomaly"
    )
    return R.enrich_locations(rows, _sites(spark, tables_dir))


def display_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows with every float rounded half to even to 3 decimals."""
    return R.display_rows(_results(spark, tables_dir), _sites(spark, tables_dir))


def status_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker colour per window result."""
    return R.with_status_color(_results(spark, tables_dir))


def status_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover label per window result."""
    return R.with_status_label(_results(spark, tables_dir))


def sensor_status_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status map from stored window results."""
    return R.sensor_map(_results(spark, tables_dir), _sites(spark, tables_dir))


def top_anomalous_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the highest all-time totals, with positions."""
    return R.top_sensors(_results(spark, tables_dir), _sites(spark, tables_dir))


def live_status_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status map computed directly from the captured topic."""
    results = detection.band_anomalies_batch(spark, tables_dir)
    return R.sensor_map(results, _sites(spark, tables_dir), distinct=False)


def live_top_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the most band violations in the captured topic, with positions."""
    results = detection.band_anomalies_batch(spark, tables_dir)
    return R.top_sensors(results, _sites(spark, tables_dir), distinct=False)


def site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors sending without a surveyed position, and positions of sensors that send nothing."""
    return R.site_coverage(detection.readings(spark, tables_dir), _sites(spark, tables_dir))
