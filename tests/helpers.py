"""Builders for small, hand-made inputs; every payload built here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from calorix import schemas

T0 = dt.datetime(2024, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def payload(sensor: int, seconds: float, val: float) -> bytes:
    t = T0 + dt.timedelta(seconds=seconds)
    return json.dumps({
        "id": sensor,
        "ts": t.strftime("%Y-%m-%dT%H:%M:%S"),
        "millis": f"{t.microsecond // 1000:03d}",
        "val": val,
    }).encode()


def records(spark, rows):
    """Topic records from ``(partition, offset, payload bytes or None, broker seconds)`` tuples."""
    data = [("plant-temps", p, o, v, T0 + dt.timedelta(seconds=b)) for p, o, v, b in rows]
    return spark.createDataFrame(data, schemas.TOPIC_RECORDS)


def series_records(spark, series: dict[int, list[float]], spacing: float = 0.001):
    """One record per value; each sensor's values are ``spacing`` seconds apart inside one window."""
    rows = []
    offset = 0
    for sensor, values in series.items():
        for i, v in enumerate(values):
            rows.append((0, offset, payload(sensor, i * spacing, v), i * spacing))
            offset += 1
    return records(spark, rows)
