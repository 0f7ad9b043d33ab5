"""Payload validation and decoding. The payloads below are made up for the tests."""

import datetime as dt

from calorix.sources import messages as M
from tests.helpers import records

CASES = [
    (b'{"id":1,"ts":"2020-01-01T00:00:00","millis":"007","val":32.05}', None, (1, dt.datetime(2020, 1, 1, 0, 0, 0, 7000), 32.05)),
    (b'{"id":1,"ts":"2020-01-01T00:00:01","millis":7,"val":32}', None, (1, dt.datetime(2020, 1, 1, 0, 0, 1, 7000), 32.0)),
    (b'{"id":1,"ts":"2020-01-01T00:00:02","val":32.1}', None, (1, dt.datetime(2020, 1, 1, 0, 0, 2), 32.1)),
    (b'{"val": 5.5, "id": 3 , "ts": "2020-01-01T00:00:02", "millis": null, "extra": [1, {"a": 2}]}', None, (3, dt.datetime(2020, 1, 1, 0, 0, 2), 5.5)),
    (b'{"id":1,"ts":"bad","millis":"000","val":32.0}', "bad_ts", None),
    (b'{"id":1,"ts":"2020-01-01T00:00:03","millis":"000"}', "bad_val", None),
    (b'{oops', "not_json", None),
    (b'{"id": 9, "ts": "2024-03-04T10:00:', "not_json", None),
    (b'[1, 2]', "not_json", None),
    (b'', "null_payload", None),
    (None, "null_payload", None),
    (b'\xff\xfeid": 5}', "not_utf8", None),
    (b'{"id": null, "ts": "2024-03-04T10:00:02", "millis": "150", "val": 25.7}', "bad_id", None),
    (b'{"id": "5", "ts": "2024-03-04T10:00:02", "val": 25.7}', "bad_id", None),
    (b'{"id": 5.0, "ts": "2024-03-04T10:00:02", "val": 25.7}', "bad_id", None),
    (b'{"id": "5"}', "bad_id", None),
    (b'{"id": 5, "ts": "", "val": 25.7}', "bad_ts", None),
    (b'{"id": 5, "ts": "NaT", "val": 25.7}', "bad_ts", None),
    (b'{"id": 5, "ts": "04/03/2024 10:01:37", "val": 25.7}', "bad_ts", None),
    (b'{"id": 5, "ts": "1709546431", "val": 25.7}', "bad_ts", None),
    (b'{"id": 5, "ts": "2024-02-30T10:00:00", "val": 25.7}', "bad_ts", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "millis": "1000", "val": 25.7}', "bad_millis", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "millis": -1, "val": 25.7}', "bad_millis", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "millis": 4.5, "val": 25.7}', "bad_millis", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "val": "25.7"}', "bad_val", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "val": NaN}', "bad_val", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "val": null}', "bad_val", None),
    (b'{"id": 5, "ts": "2024-03-04T10:00:02", "val": 1e400}', "bad_val", None),
]


def test_every_reason_is_exercised():
    from calorix.functions.payload import REASONS

    assert {reason for _, reason, _ in CASES if reason} == set(REASONS)


def test_reasons_and_values(spark):
    df = records(spark, [(0, i, v, i) for i, (v, _, _) in enumerate(CASES)])
    got = {r.msg_offset: r.reason for r in M.classify_records(df).select("msg_offset", "reason").collect()}
    for i, (_, reason, _) in enumerate(CASES):
        assert got[i] == reason, (i, CASES[i][0], got[i])
    decoded = {r.msg_offset: r for r in M.decode_messages(df).collect()}
    for i, (_, reason, expected) in enumerate(CASES):
        if reason is None:
            r = decoded[i]
            assert (r.id, r.time.replace(tzinfo=None), r.val) == expected
        else:
            assert i not in decoded


def test_copies_count_once_and_raw_text(spark):
    bad = b'{"id": 9, "ts": "2024-03-04T10:00:\xff'
    good = b'{"id": 1, "ts": "2024-03-04T10:00:00", "millis": "001", "val": 1.5}'
    df = records(spark, [(0, 1, good, 0), (0, 1, good, 0), (1, 1, bad, 0), (1, 1, bad, 0), (2, 7, good, 1)])
    assert M.decode_messages(df).count() == 2
    rej = M.rejected_messages(df).collect()
    assert len(rej) == 1 and rej[0].reason == "not_utf8" and rej[0].raw.endswith("�")
    summary = {r.reason: (r.records, r.share) for r in M.rejection_summary(df).collect()}
    assert summary == {"ok": (2, 2 / 3), "not_utf8": (1, 1 / 3)}
    retried = M.retried_payloads(df).collect()
    assert len(retried) == 1 and retried[0].copies == 2 and retried[0].id == 1


def test_encode_round_trip(spark):
    df = records(spark, [(0, i, v, i) for i, (v, reason, _) in enumerate(CASES) if reason is None])
    readings = M.decode_messages(df)
    encoded = M.encode_readings(readings).select("msg_partition", "msg_offset", "value")
    replayed = records(spark, [(r.msg_partition, r.msg_offset, r.value.encode(), 0) for r in encoded.collect()])
    again = {r.msg_offset: (r.id, r.time, r.val) for r in M.decode_messages(replayed).collect()}
    first = {r.msg_offset: (r.id, r.time, r.val) for r in readings.collect()}
    assert again == first


def test_encoding_ignores_the_session_time_zone(spark):
    df = records(spark, [(0, i, v, i) for i, (v, reason, _) in enumerate(CASES) if reason is None])
    readings = M.decode_messages(df)
    utc = sorted(r.value for r in M.encode_readings(readings).select("value").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(r.value for r in M.encode_readings(M.decode_messages(df)).select("value").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc and any('"ts":"2020-01-01T00:00:01"' in v for v in utc)
