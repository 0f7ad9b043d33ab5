"""Band detector: known answers, a brute-force twin on stored tables and the split path for huge series."""

import math
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from calorix.operators import band, series
from calorix.plans import detection
from calorix.sources import tables
from calorix.sources.messages import valid_readings
from tests.conftest import data_dir
from tests.helpers import series_records


def spike(n, at, value=42.0, base=32.0):
    xs = [base] * n
    for i in at:
        xs[i] = value
    return xs


KNOWN = {
    1: (spike(50, [10]), 1.414, 1, False),
    2: (spike(50, [10, 25]), 1.979, 2, True),
    3: ([32.0] * 50, 0.0, 0, False),
    4: (spike(50, [0]), 1.414, 2, True),
    5: (spike(50, [10, 25], 22.0), 1.979, 2, True),
    6: ([32.0], None, 0, False),
    7: (spike(20, [10]), 2.236, 0, False),
    8: (spike(21, [10]), 2.182, 1, False),
    9: ([32.0] * 25 + [42.0] * 25, 5.051, 0, False),
}


def test_known_answers(spark):
    df = series_records(spark, {k: v[0] for k, v in KNOWN.items()})
    got = {r.id: r for r in band.band_anomalies(valid_readings(df)).collect()}
    for sensor, (_, sd, count, flagged) in KNOWN.items():
        r = got[sensor]
        assert (r.std_temp, r.num_anomaly, r.anomaly) == (sd, count, flagged), sensor


def _half_up(x, places):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def brute_force(rows):
    """Window results computed with plain Python from decoded readings."""
    series = {}
    for r in rows:
        ws = math.floor(r.time.timestamp() / 5) * 5
        series.setdefault((r.id, ws), []).append((r.time, r.msg_partition, r.msg_offset, r.val))
    out = {}
    for key, pts in series.items():
        pts.sort()
        x = [p[3] for p in pts]
        n = len(x)
        m = []
        for i in range(n):
            nb = [x[j] for j in (i - 1, i, i + 1) if 0 <= j < n]
            m.append(sum(nb) / len(nb))
        sd = _half_up(statistics.stdev(x), 3) if n > 1 else None
        count = 0
        if sd is not None and min(x) != max(x):
            for i in range(n):
                b = m[-1] if i == 0 else m[i - 1]
                count += x[i] > b + 3 * sd or x[i] < b - 3 * sd
        out[(key[0], pts[0][0])] = (sd, count, count > 1, m[-1], pts[-1][0])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, scale):
    path = data_dir(scale) if scale != "odd" else data_dir("odd")
    rows = detection.readings(spark, path).dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    expected = brute_force(rows)
    got = {(r.id, r.start_ts): (r.std_temp, r.num_anomaly, r.anomaly, r.rol_avg_read, r.end_ts)
           for r in detection.band_anomalies_batch(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert g[0] == e[0] and g[1] == e[1] and g[2] == e[2] and g[4] == e[4], (k, g, e)
        assert math.isclose(g[3], e[3], rel_tol=1e-12)


def test_split_series_equal_single_task(spark):
    """Forcing every series to be split into chunks must not change any per-row value."""
    readings = valid_readings(tables.topic_records(spark, data_dir("sf0.001")))
    plain = band.band_context(readings, detect_hot=False)
    split = band.band_context(readings, max_rows=7, sample_fraction=1.0)
    cols = ["pos", "rolling_avg", "baseline", "std_temp", "violation", "last_rolling_avg", "n"]
    a = {(r.msg_partition, r.msg_offset): tuple(r[c] for c in cols) for r in plain.collect()}
    b = {(r.msg_partition, r.msg_offset): tuple(r[c] for c in cols) for r in split.collect()}
    assert a.keys() == b.keys()
    mismatched = [k for k in a if any(
        (x is None) != (y is None) or (x is not None and not (x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12))))
        for x, y in zip(a[k], b[k]))]
    assert not mismatched, mismatched[:5]


def test_single_exchange_plan(spark):
    plan = detection.band_anomalies_batch(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def brute_force_rows(rows, seconds, wrap):
    """Per-reading rolling mean, baseline and violation flag, and per-window counts, in plain Python."""
    series = {}
    for r in rows:
        ws = math.floor(r.time.timestamp() / seconds) * seconds
        series.setdefault((r.id, ws), []).append((r.time, r.msg_partition, r.msg_offset, r.val))
    per_row, per_window = {}, {}
    for key, pts in series.items():
        pts.sort()
        x = [p[3] for p in pts]
        n = len(x)
        m = [sum(x[j] for j in (i - 1, i, i + 1) if 0 <= j < n) / len([j for j in (i - 1, i, i + 1) if 0 <= j < n]) for i in range(n)]
        sd = _half_up(statistics.stdev(x), 3) if n > 1 else None
        count = 0
        for i, p in enumerate(pts):
            b = m[-1] if i == 0 else m[i - 1]
            hit = sd is not None and min(x) != max(x) and (wrap or i > 0) and (x[i] > b + 3 * sd or x[i] < b - 3 * sd)
            count += hit
            per_row[(p[1], p[2])] = (i, m[i], b, hit)
        per_window[(key[0], pts[0][0])] = count
    return per_row, per_window


@pytest.mark.parametrize("seconds,wrap", [(5, True), (5, False), (60, True)])
def test_rows_and_counts_match_brute_force(spark, seconds, wrap):
    readings = detection.readings(spark, data_dir("odd"))
    rows = readings.dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    per_row, per_window = brute_force_rows(rows, seconds, wrap)
    ctx = band.band_context(readings, window=f"{seconds} seconds", wrap=wrap).collect()
    assert len(ctx) == len(per_row)
    for r in ctx:
        pos, m, b, hit = per_row[(r.msg_partition, r.msg_offset)]
        assert r.pos == pos and r.violation == hit
        assert math.isclose(r.rolling_avg, m, rel_tol=1e-12) and math.isclose(r.baseline, b, rel_tol=1e-12)
    got = {(r.id, r.start_ts): r.num_anomaly for r in band.band_anomalies(readings, window=f"{seconds} seconds", wrap=wrap).collect()}
    assert got == per_window


def test_window_stddev_and_span_brute_force(spark):
    folder = data_dir("odd")
    rows = detection.readings(spark, folder).dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    groups = {}
    for r in rows:
        key = (r.id, math.floor(r.time.timestamp() / 5) * 5)
        groups.setdefault(key, []).append(r)
    expected = {k: (len(v), _half_up(statistics.stdev([r.val for r in v]), 3) if len(v) > 1 else None,
                    min(r.time for r in v), max(r.time for r in v)) for k, v in groups.items()}
    sd = {(r.id, r.window_start.timestamp()): (r.n, r.std_temp) for r in detection.window_stddev(spark, folder).collect()}
    span = {(r.id, r.window_start.timestamp()): (r.start_ts, r.end_ts) for r in detection.series_span(spark, folder).collect()}
    assert {k: v[:2] for k, v in expected.items()} == sd
    assert {k: v[2:] for k, v in expected.items()} == span


def test_one_window_with_a_third_of_all_rows(spark):
    """A hot sensor window split into many chunks gives the same per-reading values as one task."""
    import random

    from tests.helpers import payload, records

    random.seed(11)
    rows, offset = [], 0
    for i in range(3000):  # the hot window: sensor 7, many readings sharing a millisecond
        rows.append((i % 9, offset, payload(7, (i // 3) * 0.001, round(32 + random.gauss(0, 0.1) + (5 if i % 997 == 0 else 0), 2)), 1))
        offset += 1
    for sensor in range(1, 21):
        for i in range(300):
            rows.append((i % 9, offset, payload(sensor, 5 + i * 0.01, round(30 + random.gauss(0, 0.2), 2)), 2))
            offset += 1
    rows += rows[:50]  # copies of records
    readings = valid_readings(records(spark, rows))
    cols = ["pos", "rolling_avg", "baseline", "std_temp", "violation", "last_rolling_avg", "n"]
    plain = {(r.msg_partition, r.msg_offset): tuple(r[c] for c in cols) for r in band.band_context(readings, detect_hot=False).collect()}
    split = {(r.msg_partition, r.msg_offset): tuple(r[c] for c in cols)
             for r in band.band_context(readings, max_rows=150, sample_fraction=1.0).collect()}
    assert plain.keys() == split.keys() and len(plain) == 3000 + 20 * 300
    for k, a in plain.items():
        b = split[k]
        assert a[0] == b[0] and a[3] == b[3] and a[4] == b[4] and a[6] == b[6], (k, a, b)
        assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[1:3] + a[5:6], b[1:3] + b[5:6]))


def test_copies_of_one_record_holding_a_third_of_all_rows(spark):
    """Copies of one record are collapsed before the series shuffle and count once."""
    from tests.helpers import payload, records

    rows = [(i % 9, i, payload(1 + i % 12, (i // 12) * 0.01, 30.0 + (i % 7) / 10), 1) for i in range(2400)]
    rows += [(3, 99_999, payload(5, 1.234, 31.5), 1)] * 1200  # one record stored 1,200 times
    readings = valid_readings(records(spark, rows))
    plain = {tuple(r) for r in band.band_anomalies(readings, detect_hot=False).collect()}
    guarded_ctx = band.band_context(readings, max_rows=300, sample_fraction=1.0)
    guarded = {tuple(r) for r in band.window_results(guarded_ctx).collect()}
    assert guarded == plain
    assert guarded_ctx.where("msg_offset = 99999").count() == 1


def test_series_of_a_larger_table_are_shared_by_more_tasks(spark, monkeypatch):
    plain = {tuple(r) for r in detection.rolling_average(spark, data_dir()).collect()}
    monkeypatch.setattr(series, "TASK_ROWS", 100)
    context = detection.rolling_average(spark, data_dir())
    rows = [r["count"] for r in context.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) > 20 and max(rows) < sum(rows) / 4
    assert {tuple(r) for r in context.collect()} == plain
