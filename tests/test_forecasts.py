"""Forecast, tuning, cycles and the live history check against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from calorix import schemas
from calorix.operators.cycles import best_cycle, cycle_shares
from calorix.operators.forecast import anomaly_forecast
from calorix.operators.history import history_levels, off_level
from calorix.operators.tuning import WIDTHS
from calorix.plans import detection
from calorix.sources import tables
from calorix.streaming import live
from tests.conftest import data_dir

SCALES = ["odd", "sf0.001"]


# -- cycles -------------------------------------------------------------------------------------


def fitted_share(t: np.ndarray, x: np.ndarray, cycle: int) -> float:
    design = np.stack([np.ones(len(t)), np.cos(2 * np.pi * t / cycle), np.sin(2 * np.pi * t / cycle)], axis=1)
    rest = x - design @ np.linalg.lstsq(design, x, rcond=1e-8)[0]
    return 1 - rest @ rest / ((x - x.mean()) ** 2).sum()


@pytest.mark.parametrize("fraction", [0.0, 0.25])
def test_shares_of_all_cycles_equal_single_fits(fraction):
    rng = np.random.default_rng(5)
    t = np.sort(rng.choice(700, 400)) + 40_000.0 + fraction
    x = 30 + np.sin(2 * np.pi * t / 37) + 0.3 * np.cos(2 * np.pi * t / 200) + rng.normal(0, 0.2, len(t))
    cycles = np.arange(2, 350)
    assert np.abs(cycle_shares(t, x, cycles) - [fitted_share(t, x, c) for c in cycles]).max() < 1e-11
    assert best_cycle(t, x)[0] == 37 and best_cycle(t, x + 1000)[0] == 37


def test_series_without_a_cycle():
    assert best_cycle(np.arange(50.0), np.full(50, 3.0)) == (None, None)
    assert best_cycle(np.array([1.0, 4.0]), np.array([1.0, 2.0])) == (None, None)
    cycle, share = best_cycle(np.arange(86_400.0), np.sin(2 * np.pi * np.arange(86_400) / 3_600))
    assert cycle == 3_600 and share == pytest.approx(1.0)


# -- tuning -------------------------------------------------------------------------------------


def outside(values: list[float], width: float) -> list[int]:
    """Positions outside the band; the middle rule, baseline and deviation as the detector defines them."""
    n = len(values)
    if n < 2 or min(values) == max(values):
        return []
    sd = math.floor(float(np.std(values, ddof=1)) * 1000 + 0.5) / 1000
    means = [sum(values[max(i - 1, 0) : i + 2]) / len(values[max(i - 1, 0) : i + 2]) for i in range(n)]
    return [i for i in range(n) if abs(values[i] - means[i - 1]) > width * sd + 1e-9]


@pytest.mark.parametrize("scale", SCALES)
def test_band_widths(spark, scale):
    folder = data_dir(scale)
    series = defaultdict(list)
    rows = {(r.topic, r.msg_partition, r.msg_offset): r for r in detection.readings(spark, folder).collect()}
    for r in sorted(rows.values(), key=lambda r: (r.time, r.msg_partition, r.msg_offset)):
        series[r.id, r.time.timestamp() // 5].append(r.val)
    expected = []
    for width in WIDTHS:
        flagged = sum(len(outside(v, width)) > 1 for v in series.values())
        spiked = [(outside([x + 33.33 * (i == len(v) // 2) for i, x in enumerate(v)], width), len(v) // 2) for v in series.values()]
        expected.append((width, len(series), flagged, sum(len(o) > 1 for o, _ in spiked), sum(m in o for o, m in spiked)))
    assert sorted(map(tuple, detection.detector_tuning(spark, folder).collect())) == expected


# -- forecast -----------------------------------------------------------------------------------


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_the_common_share_and_ignores_the_future(spark, scale):
    results = tables.window_results(spark, data_dir(scale))
    got = {(r.id, r.hour): (r.forecast, r.actual) for r in anomaly_forecast(results).collect()}
    windows = defaultdict(bool)
    for r in results.collect():
        windows[r.id, r.start_ts] |= bool(r.anomaly)
    hour_of = lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    hours = sorted({hour_of(ts) for _, ts in windows})
    hours.append(hours[-1] + dt.timedelta(hours=1))
    assert got.keys() == {(s, h) for s in {s for s, _ in windows} for h in hours if any(i == s and ts < h for i, ts in windows)}
    errors = []
    for (sensor, hour), (forecast, actual) in got.items():
        own = [f for (s, ts), f in windows.items() if s == sensor and hour_of(ts) == hour]
        assert actual == (pytest.approx(sum(own) / len(own)) if own else None) and 0 <= forecast <= 1
        if own:
            before = [f for (_, ts), f in windows.items() if ts < hour]
            errors.append(((forecast - actual) ** 2, (sum(before) / len(before) - actual) ** 2))
    assert sum(e for e, _ in errors) < sum(e for _, e in errors) / 2
    cut = hours[3]
    early = anomaly_forecast(results.where(F.col("start_ts") < F.lit(cut)).union(results.limit(9).where(F.col("start_ts") < F.lit(cut))))
    for r in early.collect():
        assert got[r.id, r.hour][0] == pytest.approx(r.forecast, abs=1e-12)
    assert anomaly_forecast(results.limit(0)).count() == 0


# -- live history check ---------------------------------------------------------------------------


def test_live_history_check_equals_its_batch_form(spark):
    folder = data_dir("sf0.001")
    means = defaultdict(set)
    for r in tables.second_means(spark, folder).collect():
        if r.downsample_avg is not None:
            means[r.id].add((r.start_ts, r.downsample_avg))
    expected = set()
    for r in live.live_downsampling_job(spark, folder).collect():
        own = [x for _, x in means.get(r.id, ())]
        if len(own) >= 2 and abs(r.downsample_avg - np.mean(own)) > 3 * np.std(own, ddof=1) + 1e-9:
            expected.add((r.id, r.start_ts, r.downsample_avg))
    got = live.live_history_check_job(spark, folder).collect()
    assert {tuple(r)[:3] for r in got} == expected and len(got) == len(expected) > 0


def test_levels_of_constant_short_and_odd_histories(spark):
    at = lambda s: dt.datetime(2024, 3, 1, 0, 0, s)
    rows = [(1, at(0), 5.0), (1, at(1), 5.0), (1, at(1), 5.0), (2, at(0), 5.0), (2, at(0), 5.0), (3, at(0), None), (3, at(1), 1.0), (3, at(2), 3.0), (3, at(3), math.nan)]
    levels = history_levels(spark.createDataFrame(rows, schemas.SECOND_MEANS))
    assert {r.id: (r.normal, round(r.spread, 6)) for r in levels.collect()} == {1: (5.0, 0.0), 3: (2.0, 1.414214)}
    buckets = spark.createDataFrame([(1, at(9), 5.0), (1, at(10), 5.01), (2, at(9), 99.0), (3, at(9), 6.2), (3, at(10), 6.3)], schemas.SECOND_MEANS)
    assert sorted((r.id, r.downsample_avg) for r in off_level(buckets, levels).collect()) == [(1, 5.01), (3, 6.3)]
