"""Sources: the position file as CSV, the day slice reaching the scan, JDBC range predicates."""

import datetime as dt
import os

from calorix.plans import history
from calorix.sources import tables
from calorix.sources.jdbc import range_predicates
from calorix.sources.sites import read_sensor_sites
from tests.conftest import data_dir


def test_positions_from_csv_keep_labels(spark, workdir):
    # Made-up position lines, with a repeated line and a label with accents and spacing.
    path = os.path.join(workdir, "nodes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("sensor_id,lat,lon,site_label\n7,44.58,-71.30, Hall 6 / level 0 \n7,44.58,-71.30, Hall 6 / level 0 \n"
                "20,44.64,-71.41,Sálon 2 / Étage 2\n21,,,\n")
    rows = sorted(read_sensor_sites(spark, path, fmt="csv").collect(), key=lambda r: r.sensor_id)
    assert [(r.sensor_id, r.lat, r.site_label) for r in rows] == [
        (7, 44.58, " Hall 6 / level 0 "), (20, 44.64, "Sálon 2 / Étage 2"), (21, None, None)]


def test_day_slice_is_pushed_to_the_scan(spark):
    df = history.history_day_slice(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_ts), GreaterThanOrEqual(start_ts," in plan and "LessThan(start_ts," in plan
    days = {r.start_ts.date() for r in df.collect()}
    assert days == {dt.date(2024, 3, 2)}
    everything = tables.second_means(spark, data_dir("sf0.001"))
    expected = everything.where("start_ts >= timestamp'2024-03-02 00:00:00' and start_ts < timestamp'2024-03-03 00:00:00'")
    assert df.count() == expected.count()


def test_range_predicates_cover_every_value_once():
    preds = range_predicates("start_ts", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                             dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), 4)
    assert len(preds) == 5 and preds[-1] == "start_ts IS NULL"
    assert preds[0].startswith("start_ts < ") and preds[3].startswith("start_ts >= ")
    numeric = range_predicates("id", 0, 100, 3)
    bounds = [0, 33.333333333333336, 66.66666666666667]

    def holds(pred, v):
        env = {"id": v}
        return eval(pred.replace("AND", "and").replace("1 = 1", "True"), {}, env)

    for v in (-5, 0, 10, 33.4, 50, 99, 100, 1000):
        assert sum(holds(p, v) for p in numeric[:-1]) == 1, (v, bounds)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_downsampling_pre_aggregates_before_its_key_shuffle(spark):
    from calorix.plans import detection

    plan = _plan(detection.downsample_batch(spark, data_dir("sf0.001")))
    assert "hashpartitioning(topic" in plan and "partial_sum" in plan
    assert "ReadSchema: struct<topic:string,msg_partition:int,msg_offset:bigint,value:binary>" in plan


def test_newest_rows_are_bounded_at_the_scan(spark):
    from calorix.plans import reports

    plan = _plan(reports.latest_status(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject(limit=90" in plan
    assert "DataFilters: [((start_ts" in plan and "Subquery" in plan
