"""Exact downsampling against a Decimal brute force, including rounding ties."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from calorix.operators.downsample import downsample
from calorix.plans import detection
from tests.conftest import data_dir
from tests.helpers import payload, records


def brute(rows, seconds):
    groups = {}
    for r in rows:
        start = math.floor(r.time.timestamp() / seconds) * seconds
        groups.setdefault((r.id, start), []).append(Decimal(repr(r.val)))
    out = {}
    for k, vals in groups.items():
        mean = sum(vals) / len(vals)
        q = mean.copy_abs().quantize(Decimal("0.01"), ROUND_HALF_UP)
        out[k] = float(-q if mean < 0 else q)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("seconds", [1, 60])
def test_matches_decimal_brute_force(spark, scale, seconds):
    readings = detection.readings(spark, data_dir(scale))
    rows = readings.dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    expected = brute(rows, seconds)
    got = {(r.id, r.start_ts.timestamp()): r.downsample_avg for r in downsample(readings, f"{seconds} seconds").collect()}
    assert got == expected


def test_ties_round_half_away_from_zero(spark):
    rows = [(0, 0, payload(1, 0.1, 32.00), 0), (0, 1, payload(1, 0.9, 32.01), 1), (0, 2, payload(1, 1.0, 40.0), 1),
            (0, 3, payload(2, 0.0, -32.005), 1), (0, 4, payload(2, 0.5, -32.005), 1), (0, 4, payload(2, 0.5, -32.005), 1)]
    out = {(r.id, r.start_ts): r.downsample_avg for r in downsample(detection.valid_readings(records(spark, rows))).collect()}
    t0 = dt.datetime(2024, 3, 4, 10, 0, 0)
    assert out[(1, t0)] == 32.01 and out[(1, t0 + dt.timedelta(seconds=1))] == 40.0
    assert out[(2, t0)] == -32.01


def test_minute_counts_and_collected_series(spark):
    import pyarrow.parquet as pq

    rows = detection.readings(spark, data_dir("odd")).dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    counts = {}
    for r in rows:
        key = (r.id, math.floor(r.time.timestamp() / 60) * 60)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.id, r.start_ts.timestamp()): r.n for r in detection.downsample_minute(spark, data_dir("odd")).collect()}
    assert got == counts
    from calorix.plans import history

    df = pq.read_table(f"{data_dir('odd')}/second_means.parquet").to_pandas()
    df = df.dropna(subset=["downsample_avg"]).drop_duplicates()
    df["day"] = df["start_ts"].dt.tz_convert("UTC").dt.date
    series = {(r.id, r.day): (r.n, list(r.vals)) for r in history.collect_series(spark, data_dir("odd")).collect()}
    for (sensor, day), g in df.sort_values(["start_ts", "downsample_avg"]).groupby(["id", "day"]):
        assert series[(sensor, day)] == (len(g), g["downsample_avg"].tolist())
