"""Reports against independent DuckDB SQL and against plain-Python brute force, on the odd tables too."""

import math

import duckdb
import pytest

from calorix.plans import daily, oracle, reports
from calorix.plans import history as H
from tests.conftest import data_dir

JOBS = {
    "sensor_totals": reports.sensor_totals,
    "clean_window_results": reports.clean_window_results,
    "anomaly_flag": reports.anomaly_flag,
    "status_color": reports.status_color,
    "load_sensor_sites": reports.load_sensor_sites,
    "split_second_conflicts": H.split_second_conflicts,
    "history_day_slice": H.history_day_slice,
    "sensor_day_spans": H.sensor_day_spans,
    "rank_by_anomalies": reports.rank_by_anomalies,
    "order_by_time": H.order_by_time,
    "zscore": daily.zscore,
    "robust_zscore": daily.robust_zscore,
    "latest_status": reports.latest_status,
    "enrich_locations": reports.enrich_locations,
    "sensor_day_quality": H.sensor_day_quality,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 8)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_against_duckdb_sql(spark, scale, name):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("window_flags", "second_means", "sensor_sites"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute({**oracle.ORACLE_SQL, **oracle.APPROXIMATE_SQL}[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    got_rows = [tuple(r) for r in got]
    exp = _bag([tuple(v.astimezone(None).replace(tzinfo=None) if hasattr(v, "astimezone") and getattr(v, "tzinfo", None) else v for v in r) for r in expected])
    mine = _bag([tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in r) for r in got_rows])
    assert mine == exp


def _distinct(rows):
    return list({tuple(r): r for r in rows}.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_status_and_top_sensors(spark, scale):
    folder = data_dir(scale)
    flags = _distinct(spark.read.parquet(f"{folder}/window_flags.parquet").collect())
    flags.sort(key=lambda r: (-r.start_ts.timestamp(), -r.num_anomaly, r.id, r.end_ts))
    expected = [(r.id, r.start_ts, r.num_anomaly) for r in flags[:90]]
    got = [(r.id, r.start_ts, r.num_anomaly) for r in reports.latest_status(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    totals = {}
    for r in flags:
        totals[r.id] = totals.get(r.id, 0) + r.num_anomaly
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_top = reports.top_anomalous_sensors(spark, folder).collect()
    assert sorted({(r.rank, r.id, r.tot_anom) for r in got_top}) == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_status_map_labels(spark):
    folder = data_dir("odd")
    rows = reports.sensor_status_map(spark, folder).collect()
    assert len(rows) >= 90
    for r in rows:
        std = "nan" if r.std_temp is None else repr(r.std_temp)
        rol = "nan" if r.rol_avg_read is None else repr(r.rol_avg_read)
        flag = {True: "True", False: "False", None: "None"}[r.anomaly]
        assert r.label == f"sensor_id: {r.id}  <br>stdDev: {std} <br>rolAvg: {rol} <br>num_anomaly: {r.num_anomaly} <br>anomaly: {flag}"
        assert r.color == ("rgb(222,0,0)" if r.anomaly else "rgb(0,222,0)")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_site_coverage(spark, scale):
    from calorix.plans import detection

    folder = data_dir(scale)
    readings = detection.readings(spark, folder).dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect()
    counts = {}
    for r in readings:
        counts[r.id] = counts.get(r.id, 0) + 1
    sites = {}
    for r in {(r.sensor_id, r.lat, r.lon) for r in spark.read.parquet(f"{folder}/sensor_sites.parquet").collect()}:
        sites[r[0]] = sites.get(r[0], 0) + 1
    got = {r.id: (r.readings, r.positions, r.status) for r in reports.site_coverage(spark, folder).collect()}
    expected = {}
    for i in set(counts) | set(sites):
        status = "placed" if i in counts and i in sites else "unplaced" if i in counts else "silent"
        expected[i] = (counts.get(i, 0), sites.get(i, 0), status)
    assert got == expected


def test_map_and_ranking_edge_cases(spark):
    """Equal totals at the top-10 cut, two windows of one sensor among the newest, a null flag."""
    import datetime as dt

    from calorix import schemas
    from calorix.operators import reports as R

    t0 = dt.datetime(2024, 3, 4, 4, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for sensor in range(1, 13):
        total = 5 if sensor in (9, 10, 11) else 20 - sensor
        rows.append((sensor, t0, t0 + dt.timedelta(seconds=4), 0.5, total, total > 1, 32.0))
    # Sensor 3 has two of the newest windows; sensor 12's newest flag is null.
    rows.append((3, t0 + dt.timedelta(seconds=10), t0 + dt.timedelta(seconds=14), 0.0125, 0, False, 32.0135))
    rows.append((3, t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(seconds=9), 1.0, 0, False, None))
    rows.append((12, t0 + dt.timedelta(seconds=10), t0 + dt.timedelta(seconds=14), None, 0, None, 31.0))
    rows.append(rows[-1])
    results = spark.createDataFrame(rows, schemas.WINDOW_RESULTS)
    # Made-up positions: every tenth sensor is unknown, sensor 3 has two surveyed points.
    sites = spark.createDataFrame(
        [(i, 41 + i / 100, -88.0 + i / 1000, f"site {i}") for i in range(1, 13) if i != 10] + [(3, 41.5, -88.5, "site 3b")],
        schemas.SENSOR_SITES,
    )
    top = R.top_sensors(results, sites).collect()
    ranked = [(r.rank, r.id) for r in sorted(top, key=lambda r: (r.rank, r.lat or 0))]
    assert [i for _, i in ranked][:9] == [1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert {r.id for r in top if r.rank == 10} == {9}
    latest = R.sensor_map(results, sites, n=3).collect()
    assert sorted((r.id, r.start_ts.second) for r in latest) == [(3, 5), (3, 5), (3, 10), (3, 10), (12, 10)]
    null_flag = [r for r in latest if r.id == 12][0]
    assert null_flag.color == "rgb(0,222,0)" and null_flag.label.endswith("anomaly: None") and null_flag.lat is not None
    small = [r for r in latest if r.id == 3 and r.start_ts.second == 10][0]
    assert small.std_temp == 0.012 and small.rol_avg_read == 32.014


def _shown(x, digits=3):
    return None if x is None else round(x, digits)


def _places(spark, folder):
    places = {}
    for r in {(r.sensor_id, r.lat, r.lon) for r in spark.read.parquet(f"{folder}/sensor_sites.parquet").collect()}:
        places.setdefault(r[0], []).append(r[1:])
    return places


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rounded_rows_and_labels_of_all_results(spark, scale):
    folder = data_dir(scale)
    flags, places = _distinct(spark.read.parquet(f"{folder}/window_flags.parquet").collect()), _places(spark, folder)
    expected = [
        (r.id, r.start_ts, _shown(r.std_temp), _shown(r.rol_avg_read), r.num_anomaly, _shown(lat), _shown(lon))
        for r in flags for lat, lon in places.get(r.id, [(None, None)])
    ]
    assert _bag(reports.display_round(spark, folder).collect()) == _bag(expected)
    text = lambda x: "nan" if x is None else repr(round(x, 3))
    labels = [
        (r.id, r.start_ts, r.end_ts, f"sensor_id: {r.id}  <br>stdDev: {text(r.std_temp)} <br>rolAvg: {text(r.rol_avg_read)}"
         f" <br>num_anomaly: {r.num_anomaly} <br>anomaly: {r.anomaly}")
        for r in flags
    ]
    assert _bag(reports.status_label(spark, folder).collect()) == _bag(labels)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_map_and_ranking_of_the_topic(spark, scale):
    from calorix.plans import detection

    folder = data_dir(scale)
    results, places = detection.band_anomalies_batch(spark, folder).collect(), _places(spark, folder)
    results.sort(key=lambda r: (-r.start_ts.timestamp(), -r.num_anomaly, r.id, r.end_ts))
    newest = [
        (r.id, r.start_ts, r.num_anomaly, _shown(lat), _shown(lon))
        for r in results[:90] for lat, lon in places.get(r.id, [(None, None)])
    ]
    got = reports.live_status_map(spark, folder).select("id", "start_ts", "num_anomaly", "lat", "lon").collect()
    assert _bag(got) == _bag(newest)
    totals = {}
    for r in results:
        totals[r.id] = totals.get(r.id, 0) + r.num_anomaly
    top = sorted(totals.items(), key=lambda t: (-t[1], t[0]))[:10]
    worst = [
        (n, sensor, total, _shown(lat, 2), _shown(lon, 2))
        for n, (sensor, total) in enumerate(top, 1) for lat, lon in places.get(sensor, [(None, None)])
    ]
    assert _bag(reports.live_top_sensors(spark, folder).collect()) == _bag(worst)


def test_history_scan_returns_every_stored_row(spark):
    folder = data_dir("odd")
    stored = spark.read.parquet(f"{folder}/second_means.parquet").select("id", "start_ts", "downsample_avg")
    scanned = H.history_scan(spark, folder)
    assert [t for _, t in scanned.dtypes] == ["bigint", "timestamp", "double"]
    assert _bag(scanned.collect()) == _bag(stored.collect())
