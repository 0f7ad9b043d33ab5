"""The command-line runner finds every job and writes a job's result."""

import os

import pyarrow.parquet as pq

from calorix import cli
from tests.conftest import data_dir


def test_lists_jobs():
    names = set(cli.jobs())
    assert {"band_anomalies_batch", "sensor_status_map", "daily_sensor_anomalies", "live_band_detection"} <= names
    assert len(names) >= 60


def test_runs_a_job(spark, workdir):
    out = os.path.join(workdir, "totals")
    cli.main(["sensor_totals", data_dir("sf0.001"), out])
    table = pq.read_table(out)
    assert table.num_rows > 0 and table.column_names == ["id", "tot_anom", "windows", "flagged"]
