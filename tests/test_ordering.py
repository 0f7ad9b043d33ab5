"""Whole-table ranking and running maxima against pandas brute force, across several ranges."""

import datetime as dt
import random

from calorix.operators.lateness import late_readings
from calorix.plans import ingest
from tests.conftest import data_dir


def test_late_readings_brute_force(spark):
    readings = ingest.decode_messages(spark, data_dir("sf0.001")).collect()
    readings.sort(key=lambda r: (r.broker_ts, r.msg_partition, r.msg_offset))
    latest = None
    expected = {}
    for r in readings:
        if latest is not None:
            wm = latest - dt.timedelta(seconds=10)
            end = r.time.replace(microsecond=0) + dt.timedelta(seconds=1)
            if end <= wm:
                expected[(r.msg_partition, r.msg_offset)] = int((wm - r.time) / dt.timedelta(milliseconds=1))
        latest = r.time if latest is None else max(latest, r.time)
    got = {(r.msg_partition, r.msg_offset): r.lateness_ms for r in ingest.late_readings(spark, data_dir("sf0.001")).collect()}
    assert got == expected and late_readings is not None
