"""Fault finding and repair jobs against plain Python, on odd tables and on series that are cut into parts."""

import datetime as dt
import itertools
import math
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from calorix import schemas
from calorix.operators import episodes, faults
from calorix.operators.history import repaired_means
from calorix.plans import detection
from calorix.sources import tables
from calorix.sources.versions import latest_version, versions, write_version
from tests.conftest import data_dir

READINGS = "topic string, msg_partition int, msg_offset long, id long, time timestamp, val double"
SCALES = ["odd", "sf0.001"]
HOUR = dt.datetime(2024, 3, 1, 23, 59, 30, tzinfo=dt.timezone.utc)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


# -- stuck sensors ------------------------------------------------------------------------------


def plain_runs(readings: list) -> list[tuple]:
    distinct = {(r.topic, r.msg_partition, r.msg_offset): r for r in readings}.values()
    series = defaultdict(list)
    for r in distinct:
        series[r.id].append((r.time, r.msg_partition, r.msg_offset, r.topic, r.val))
    out = []
    for sensor, rows in series.items():
        runs = [list(g) for _, g in itertools.groupby(sorted(rows), key=lambda r: r[4])]
        best = max(runs, key=len)  # the first of the longest
        out.append((sensor, best[0][4], best[0][0], best[-1][0], len(best), len(rows)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("part", [1, 60])
def test_longest_runs(spark, scale, part):
    readings = detection.readings(spark, data_dir(scale))
    assert rows_of(faults.stuck_sensors(readings, part)) == plain_runs(readings.collect())


def test_runs_that_cross_parts_and_tie(spark):
    # Made-up values of one sensor per row, one reading a second; parts hold three readings.
    series = [[5] * 10, [1, 5, 5, 5, 5, 5, 5, 5, 1], [1, 1, 2, 2, 3, 3], [0.0, -0.0, 1], [7], [2, 1, 2, 2, 1, 2, 2, 2, 2, 1, 1, 1, 1]]
    rows = [("t", 0, 100 * s + i, s, HOUR + dt.timedelta(seconds=i), float(v)) for s, vals in enumerate(series) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows + rows[:5], READINGS).repartition(5)
    assert rows_of(faults.stuck_sensors(df, 3)) == plain_runs(df.collect())


# -- outages ------------------------------------------------------------------------------------


def plain_outages(means: list) -> list[tuple]:
    seconds = defaultdict(set)
    for r in means:
        if r.downsample_avg is not None:
            seconds[r.id].add(math.floor(r.start_ts.timestamp()))
    newest = max((max(s) for s in seconds.values()), default=0)
    out = []
    for sensor, reported in seconds.items():
        ordered = sorted(reported)
        for a, b in zip(ordered, [*ordered[1:], None]):
            length = (newest + 1 if b is None else b) - a - 1
            if length >= 10:
                out.append((sensor, dt.datetime.fromtimestamp(a + 1), b and dt.datetime.fromtimestamp(b), length))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("part", [7, 86_400])
def test_outages(spark, scale, part):
    means = tables.second_means(spark, data_dir(scale))
    assert rows_of(faults.sensor_outages(means, part=part)) == plain_outages(means.collect())


def test_outages_over_midnight_and_without_return(spark):
    at = lambda s: HOUR + dt.timedelta(seconds=s)
    rows = [(1, at(0), 1.0), (1, at(0.4), 2.0), (1, at(11), 1.0), (1, at(60), 1.0), (1, at(61), 1.0), (2, at(0), 1.0), (2, at(10), 1.0),
            (2, at(30), None), (3, at(61), 1.0), (4, at(61.5), None), (5, at(51), 1.0)]
    got = rows_of(faults.sensor_outages(spark.createDataFrame(rows, schemas.SECOND_MEANS)))
    naive = lambda s: at(s).replace(tzinfo=None)
    assert got == [(1, naive(1), naive(11), 10), (1, naive(12), naive(60), 48), (2, naive(11), None, 51), (5, naive(52), None, 10)]
    assert faults.sensor_outages(spark.createDataFrame([], schemas.SECOND_MEANS)).count() == 0


# -- level shifts -------------------------------------------------------------------------------


def plain_shift(points: list[tuple]) -> tuple:
    xs = [x for _, x in sorted(points)]
    n = len(xs)
    if min(xs) == max(xs):
        return n, None, None, None, None
    exact = [Fraction(x) for x in xs]
    total, sums = sum(exact), list(itertools.accumulate(exact))
    gains = [(k * total - n * s) ** 2 / (n * k * (n - k)) for k, s in enumerate(sums[:-1], 1)]
    k, gain = next((k, g) for k, g in enumerate(gains, 1) if g >= max(gains) * (1 - Fraction(1, 10**9)))
    squares = sum(x * x for x in exact) - total * total / n
    return n, sorted(points)[k][0], float(sums[k - 1] / k), float((total - sums[k - 1]) / (n - k)), float(gain / squares)


def check_shifts(df, part: int) -> int:
    series = defaultdict(list)
    for r in df.collect():
        series[r.id].append((r.start_ts, r.downsample_avg))
    got = {r.id: tuple(r)[1:] for r in faults.level_shifts(df, part).collect()}
    assert got.keys() == series.keys()
    for sensor, points in series.items():
        expected = plain_shift(points)
        assert got[sensor][:2] == expected[:2], sensor
        assert got[sensor][2:] == (pytest.approx(expected[2:], rel=1e-9) if expected[1] else (None,) * 3)
    return len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_level_shifts(spark, scale):
    assert check_shifts(detection.downsample_batch(spark, data_dir(scale)), 60) > 5


@pytest.mark.parametrize("part", [4, 86_400])
def test_level_shifts_of_made_up_series(spark, part):
    series = [[3.0] * 9, [1.0], [1.0, 2.0], [1.0] * 7 + [9.0] * 6, [1.0, 2.0] * 8, [0.0, 5.0, 0.0], [1e9 + i % 3 * 0.01 for i in range(20)],
              [-1.7e308, 1.7e308, 1.7e308], [20.0 + (i > 11) + i * 7 % 5 / 10 for i in range(30)]]
    rows = [(s, HOUR + dt.timedelta(seconds=i), x) for s, xs in enumerate(series) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, schemas.SECOND_MEANS).repartition(4)
    got = {r.id: r for r in faults.level_shifts(df, part).collect()}
    assert got[3].explained == pytest.approx(1.0) and got[7].explained == pytest.approx(1.0)
    assert check_shifts(df.where("id <> 7"), part) == 8


# -- episodes, events and changes -----------------------------------------------------------------


def plain_windows(results: list) -> dict:
    windows = defaultdict(dict)
    for r in results:
        flag, end, count = windows[r.id].get(r.start_ts, (False, r.end_ts, r.num_anomaly))
        windows[r.id][r.start_ts] = (flag or bool(r.anomaly), max(end, r.end_ts), max(count, r.num_anomaly))
    return windows


def plain_episodes(results: list) -> list[tuple]:
    out = []
    for sensor, windows in plain_windows(results).items():
        runs = [(flag, list(g)) for flag, g in itertools.groupby(sorted(windows.items()), key=lambda w: w[1][0])]
        for i, (flag, run) in enumerate(runs):
            if flag:
                counts = [c for _, (_, _, c) in run]
                out.append((sensor, run[0][0], max(e for _, (_, e, _) in run), len(run), sum(counts), max(counts), i == len(runs) - 1))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_episodes(spark, scale):
    results = tables.window_results(spark, data_dir(scale))
    expected = plain_episodes(results.collect())
    assert rows_of(episodes.alarm_episodes(results)) == expected and expected


def made_up_windows(spark, flags: dict[int, str], step: float = 5.0):
    """Window results from one letter per window: A flagged, . not, ? without a verdict."""
    rows = [
        (s, HOUR + dt.timedelta(seconds=step * i), HOUR + dt.timedelta(seconds=step * i + 4), 0.1, 2 + i if f == "A" else 0, {"A": True, ".": False}.get(f), 30.0)
        for s, text in flags.items() for i, f in enumerate(text)
    ]
    return spark.createDataFrame(rows, schemas.WINDOW_RESULTS)


def test_episodes_over_days_and_repeated_rows(spark):
    # Windows seven hours apart, so that episodes span several days.
    results = made_up_windows(spark, {1: "AA.AAAAAA", 2: "..", 3: "A", 4: ".AAAAA?AAA..A.", 5: "AAAA"}, 7 * 3600)
    other = results.where("id = 4").selectExpr("id", "start_ts", "end_ts + INTERVAL 9 SECONDS AS end_ts", "std_temp",
                                               "num_anomaly + 1 AS num_anomaly", "NOT anomaly AS anomaly", "rol_avg_read")
    table = results.union(results.limit(5)).union(other.limit(3))
    assert rows_of(episodes.alarm_episodes(table)) == plain_episodes(table.collect())
    assert episodes.alarm_episodes(results.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_plant_events(spark, scale):
    results = tables.window_results(spark, data_dir(scale))
    seen = defaultdict(dict)
    for r in results.collect():
        slot = math.floor(r.start_ts.timestamp() / 5) * 5
        seen[r.id][slot] = seen[r.id].get(slot, False) or bool(r.anomaly)
    slots = defaultdict(list)
    for slots_of in seen.values():
        for slot, flag in slots_of.items():
            slots[slot].append((flag, sum(slots_of.values()) / len(slots_of)))
    got = episodes.plant_events(results).collect()
    assert {r.start_ts.timestamp() for r in got} == slots.keys()
    for r in got:
        sensors = slots[r.start_ts.timestamp()]
        expected, spread = math.fsum(p for _, p in sensors), math.sqrt(math.fsum(p * (1 - p) for _, p in sensors))
        flagged = sum(f for f, _ in sensors)
        assert (r.sensors, r.flagged) == (len(sensors), flagged)
        assert (r.expected, r.spread) == (pytest.approx(expected), pytest.approx(spread, abs=1e-9))
        assert r.event == (flagged > expected + 3 * spread + 1e-9)
    assert sum(r.flagged for r in got) == pytest.approx(sum(r.expected for r in got))


def test_an_event_of_many_sensors_stands_out(spark):
    usual = {s: "." * 40 for s in range(30)}
    flags = {s: t[:20] + "A" + t[21:] if s < 25 else t for s, t in usual.items()}
    events = [r.start_ts for r in episodes.plant_events(made_up_windows(spark, flags)).where("event").collect()]
    assert events == [(HOUR + dt.timedelta(seconds=100)).replace(tzinfo=None)]


def test_alarm_changes_do_not_depend_on_batches(spark):
    flags = {1: "AA.?A", 2: "..", 3: "?A?.", 4: "A", 5: ".A.A."}
    whole = made_up_windows(spark, flags)
    expected = rows_of(episodes.alarm_changes(whole, None))
    assert [r[2] for r in expected] == ["raised", "cleared", "raised", "raised", "cleared", "raised", "raised", "cleared", "raised", "cleared"]
    raised, found = None, []
    for i in range(5):
        batch = whole.where(f"start_ts = timestamp '2024-03-01 23:59:30' + INTERVAL {5 * i} SECONDS")
        found += rows_of(episodes.alarm_changes(batch, raised))
        raised = spark.createDataFrame(episodes.raised_alarms(raised, batch).collect(), "id long")
    assert sorted(found, key=repr) == expected


# -- repair and report ----------------------------------------------------------------------------


def test_repair_replaces_and_fills_seconds_and_survives_interruption(spark, workdir):
    at = lambda s: HOUR + dt.timedelta(seconds=s)
    stored = [(1, at(0), 1.0), (1, at(0), 2.0), (1, at(1.5), 3.0), (1, at(9), 4.0), (1, at(9), 5.0), (1, at(9), 5.0), (2, at(0), None), (2, at(0), None)]
    topic = [(1, at(0), 1.5), (1, at(1), 3.5), (1, at(2), 4.5), (3, at(0), 6.0)]
    table = spark.createDataFrame(stored, schemas.SECOND_MEANS)
    fresh = spark.createDataFrame(topic, schemas.SECOND_MEANS)
    naive = lambda s: at(s).replace(tzinfo=None)
    expected = sorted([(1, naive(0), 1.5), (1, naive(1), 3.5), (1, naive(2), 4.5), (1, naive(9), 4.0), (1, naive(9), 5.0), (2, naive(0), None),
                       (3, naive(0), 6.0)], key=repr)
    folder = os.path.join(workdir, "means")
    assert write_version(repaired_means(table, fresh), folder) == 1
    # A run that fails half-way leaves a folder without its mark of completion.
    broken = fresh.selectExpr("id", "start_ts", "IF(id < 3, downsample_avg, raise_error('lost')) AS downsample_avg")
    with pytest.raises(Exception, match="lost"):
        write_version(broken.repartition(4, "id"), folder)
    os.makedirs(os.path.join(folder, "v=2"), exist_ok=True)
    assert versions(spark, folder) == [1] and rows_of(latest_version(spark, folder)) == expected
    assert write_version(repaired_means(latest_version(spark, folder), fresh), folder) == 3
    assert rows_of(latest_version(spark, folder)) == expected
