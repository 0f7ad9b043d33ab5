"""The payload classification of every stored record, against a plain-Python classifier."""

import json
import re

import pyarrow.parquet as pq
import pytest

from calorix.sources import messages as M
from calorix.sources import tables
from tests.conftest import data_dir

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_reason(value):
    if value is None or len(value) == 0:
        return "null_payload"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    sensor = obj.get("id")
    if not isinstance(sensor, int) or isinstance(sensor, bool) or not -(2**63) <= sensor < 2**63:
        return "bad_id"
    ts = obj.get("ts")
    if not isinstance(ts, str) or not TS.fullmatch(ts):
        return "bad_ts"
    millis = obj.get("millis")
    if millis is not None:
        if isinstance(millis, bool):
            return "bad_millis"
        if isinstance(millis, int):
            ok = 0 <= millis <= 999
        elif isinstance(millis, str):
            ok = millis.isascii() and millis.isdigit() and int(millis) <= 999
        else:
            ok = False
        if not ok:
            return "bad_millis"
    val = obj.get("val")
    if isinstance(val, bool) or not isinstance(val, (int, float)) or val != val or val in (float("inf"), float("-inf")):
        return "bad_val"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_record_classified_like_python(spark, scale):
    folder = data_dir(scale)
    raw = pq.read_table(f"{folder}/temp_messages.parquet", columns=["msg_partition", "msg_offset", "value"]).to_pylist()
    expected = {(r["msg_partition"], r["msg_offset"]): python_reason(r["value"]) for r in raw}
    got = {
        (r.msg_partition, r.msg_offset): r.reason
        for r in M.classify_records(tables.topic_records(spark, folder)).select("msg_partition", "msg_offset", "reason").collect()
    }
    diff = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_summary_and_retries_like_python(spark, scale):
    folder = data_dir(scale)
    raw = pq.read_table(f"{folder}/temp_messages.parquet").to_pylist()
    records = {}
    for r in raw:
        records.setdefault((r["topic"], r["msg_partition"], r["msg_offset"]), r)
    rejected = {(k[1], k[2]): (python_reason(r["value"]), None if r["value"] is None else r["value"].decode("utf-8", "replace"))
                for k, r in records.items() if python_reason(r["value"]) is not None}
    source = tables.topic_records(spark, folder)
    got = {(r.msg_partition, r.msg_offset): (r.reason, r.raw) for r in M.rejected_messages(source).collect()}
    assert got == rejected
    counts = {}
    for r in records.values():
        reason = python_reason(r["value"]) or "ok"
        counts[reason] = counts.get(reason, 0) + 1
    summary = {r.reason: (r.records, r.share) for r in M.rejection_summary(source).collect()}
    assert summary == {k: (v, v / len(records)) for k, v in counts.items()}
    groups = {}
    for r in records.values():
        if r["value"]:
            groups.setdefault(r["value"], []).append(r["broker_ts"])
    expected = {v: (len(ts), min(ts), max(ts)) for v, ts in groups.items() if len(ts) >= 2}
    retried = {bytes(r.value): (r.copies, r.first_offset_ts, r.last_offset_ts, r.id) for r in M.retried_payloads(source).collect()}
    assert retried.keys() == expected.keys()
    for v, (copies, first, last) in expected.items():
        g = retried[v]
        assert g[0] == copies and g[1] == first.replace(tzinfo=None) and g[2] == last.replace(tzinfo=None)
        assert g[3] == (json.loads(v)["id"] if python_reason(v) is None else None)


def test_replay_round_trips_every_valid_record(spark, tmp_path):
    from calorix.plans import ingest
    from calorix import schemas

    folder = data_dir("odd")
    target = str(tmp_path / "replay")
    encoded = ingest.reading_replay(spark, folder, folder=target)
    lines = spark.read.text(target)
    assert lines.count() == encoded.count()
    replayed = encoded.selectExpr("'plant-temps' AS topic", "msg_partition", "msg_offset",
                                  "CAST(value AS BINARY) AS value", "CAST(NULL AS TIMESTAMP) AS broker_ts")
    replayed = spark.createDataFrame(replayed.rdd, schemas.TOPIC_RECORDS)
    original = {(r.msg_partition, r.msg_offset): (r.id, r.time, r.val) for r in M.decode_messages(tables.topic_records(spark, folder)).collect()}
    again = {(r.msg_partition, r.msg_offset): (r.id, r.time, r.val) for r in M.decode_messages(replayed).collect()}
    assert again == original
