"""Inputs that are valid but rare, and inputs that look valid but are not."""

import datetime as dt
import os

from helpers import T0, payload, records
from pyspark.sql import functions as F

from calorix import schemas
from calorix.operators.downsample import downsample
from calorix.operators.history import order_by_time
from calorix.operators.lateness import late_readings
from calorix.plans import daily, ingest
from calorix.sources import messages as M
from calorix.sources import tables
from calorix.streaming import live

GOOD = '"id":1,"ts":"2024-03-04T10:00:00","millis":"5","val":1.5'


def _topic(spark, folder, rows):
    path = f"{folder}/temp_messages.parquet"
    records(spark, rows).write.parquet(path)
    return folder


def test_only_one_json_object_is_a_reading(spark):
    # Payloads made up for the test, some of them deliberately malformed.
    cases = {
        "{" + GOOD + "}": None,
        " {" + GOOD + ',"note":"a } b","more":{"x":[1]}} \n': None,
        "{" + GOOD.replace('"', "'") + "}": "not_json",
        "{" + GOOD + "} trailing}": "not_json",
        "{" + GOOD + '}{"id":4}': "not_json",
        "{" + GOOD + '},{"id":4}': "not_json",
        "{" + GOOD.replace("10:00:00", "10:00:00\\n") + "}": "bad_ts",
        "{" + GOOD.replace('"5"', '"5\\n"') + "}": "bad_millis",
    }
    rows = records(spark, [(0, i, text.encode(), 0) for i, text in enumerate(cases)])
    found = {r["msg_offset"]: r["reason"] for r in M.classify_records(rows).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_means_of_large_and_fine_values(spark):
    series = {1: [1e18], 2: [1e300, 1e300], 3: [0.0049999999], 4: [0.005], 5: [1.7e308, 1.7e308], 6: [-2e9, 2e9], 7: [-0.005]}
    rows = [(0, 10 * s + i, payload(s, 0.001 * i, v), 0) for s, vals in series.items() for i, v in enumerate(vals)]
    got = {r["id"]: r["downsample_avg"] for r in downsample(M.valid_readings(records(spark, rows))).collect()}
    assert got == {1: 1e18, 2: 1e300, 3: 0.0, 4: 0.01, 5: 1.7e308, 6: 0.0, 7: -0.01}


def test_live_downsampling_goes_on_after_a_huge_value(spark, workdir):
    rows = [(0, 0, payload(1, 0, 1e300), 0), (0, 1, payload(1, 1, 2.0), 1), (0, 2, payload(1, 60, 3.0), 60)]
    source = f"{workdir}/topic"
    records(spark, rows).coalesce(1).write.parquet(f"{source}/temp_messages.parquet")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(f"{source}/temp_messages.parquet")
    live.run_downsampling(stream, f"{workdir}/means", f"{workdir}/checkpoints", {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(f"{workdir}/means").orderBy("start_ts").select("downsample_avg").collect()
    assert [r[0] for r in got] == [1e300, 2.0]


def test_lateness_with_a_reading_dated_far_ahead(spark):
    far = dt.datetime(2500, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(0, 0, T0, 1, T0), (0, 1, T0 + dt.timedelta(seconds=1), 1, far), (0, 2, T0 + dt.timedelta(seconds=2), 1, T0)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, broker_ts timestamp, id long, time timestamp")
    assert [r["msg_offset"] for r in late_readings(df).collect()] == [2]


def test_nan_keeps_its_own_place(spark):
    rows = [(1, T0, None), (1, T0, float("nan")), (1, T0, 1.0), (1, T0, 1.0), (1, T0, float("nan"))]
    df = spark.createDataFrame(rows, "id long, start_ts timestamp, downsample_avg double")
    got = sorted((r["pos"], str(r["downsample_avg"])) for r in order_by_time(df).collect())
    assert got == [(1, "None"), (2, "1.0"), (2, "1.0"), (4, "nan"), (4, "nan")]


def test_quarantine_of_a_clean_topic_and_of_a_second_run(spark, workdir):
    clean = _topic(spark, f"{workdir}/clean", [(0, 0, payload(1, 0, 1.0), 0)])
    assert ingest.rejected_messages(spark, clean).count() == 0
    dirty = _topic(spark, f"{workdir}/dirty", [(0, 0, b"{", 0), (0, 1, None, 0)])
    for _ in range(2):
        assert ingest.rejected_messages(spark, dirty, f"{workdir}/quarantine").count() == 2


def test_daily_table_of_no_series_and_of_a_second_run(spark, workdir):
    schema = "id long, start_ts timestamp, downsample_avg double"
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/none/second_means.parquet")
    assert daily.daily_sensor_anomalies(spark, f"{workdir}/none").count() == 0
    days = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = [(1, day + dt.timedelta(seconds=s), float(s % 3)) for day in days for s in range(40)]
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/two/second_means.parquet")
    for day in ("2024-03-01", "2024-03-02", "2024-03-01"):
        daily.run_daily_job(spark, f"{workdir}/two", day, f"{workdir}/table")
    assert spark.read.parquet(f"{workdir}/table").groupBy("day").count().where("count = 1").count() == 2


def test_reports_read_only_declared_columns_of_live_tables(spark, workdir):
    row = (1, T0, T0, 0.1, 2, True, 1.0)
    schema = "id long, start_ts timestamp, end_ts timestamp, std_temp double, num_anomaly int, anomaly boolean, rol_avg_read double"
    for batch_id in (0, 1):
        live.idempotent_append(spark.createDataFrame([row], schema), batch_id, f"{workdir}/window_flags.parquet", by_day="start_ts")
    stored = tables.window_results(spark, workdir)
    assert "batch_id" not in stored.columns and stored.dropDuplicates().count() == 1


def test_old_versions_go_and_replay_spreads_one_partition(spark, workdir):
    write = live.versioned_state(f"{workdir}/state", lambda old, new: new if old is None else old.union(new))
    for batch_id in range(5):
        write(spark.range(1), batch_id)
    assert sorted(n for n in os.listdir(f"{workdir}/state") if n[0] == "v") == ["v=2", "v=3", "v=4"]
    assert live.latest_version(spark, f"{workdir}/state").count() == 5
    encoded = spark.range(4000).select(F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit("{}").alias("value"))
    ingest.publish_text(encoded, f"{workdir}/replay")
    assert len([n for n in os.listdir(f"{workdir}/replay/msg_partition=0") if n.startswith("part-")]) > 1
