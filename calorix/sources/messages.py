"""Decoding captured topic records into readings, and the quarantine of the rest.

A record is identified by ``(topic, msg_partition, msg_offset)``; rows sharing
that identity are copies of one record, so every operator here counts each
record once. Payloads are decoded with a declared schema (no inference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calorix.functions import payload as P

RECORD_ID = ["topic", "msg_partition", "msg_offset"]


def spread(records: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than there are cores.

    Payload decoding is the most CPU-heavy step; a table stored as a few large
    row groups would otherwise be decoded by a few tasks. Inputs that already
    have enough splits (any large table) are left untouched.
    """
    if records.isStreaming:
        return records
    try:
        cores = records.sparkSession.sparkContext.defaultParallelism
        splits = records.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the input as it is.
        return records
    return records.repartition(cores) if splits < cores else records


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``_text`` (payload as text), ``_p`` (typed parse) and ``reason`` (null when valid)."""
    parsed = records.withColumn("_text", P.payload_text(F.col("value"))).withColumn(
        "_p", P.parse_payload(F.col("_text"))
    )
    return parsed.withColumn("reason", P.rejection_reason(F.col("value"), F.col("_text"), F.col("_p")))


#: Every field a valid reading can carry, in output order.
READING_FIELDS = ("topic", "msg_partition", "msg_offset", "broker_ts", "id", "ts_text", "millis_text", "time", "val")
#: The fields the detectors and the downsampler use.
SERIES_FIELDS = ("topic", "msg_partition", "msg_offset", "id", "time", "val")


def valid_readings(records: DataFrame, spread_input: bool = True, fields: tuple[str, ...] = READING_FIELDS) -> DataFrame:
    """Valid readings, one row per stored row (copies of a record not yet removed).

    Columns: ``fields`` out of topic, msg_partition, msg_offset, broker_ts, id,
    ts_text, millis_text, time, val. Asking only for what a job uses keeps
    unused columns out of the scan. The payload bytes are projected away here
    so that no shuffle ever carries them.

    The rows are emitted through a generator so that the optimizer cannot push
    the validity test below the parse and re-evaluate ``from_json`` inside it.
    """
    classified = classify_records(spread(records) if spread_input and not records.isStreaming else records)
    available = {
        "topic": F.col("topic"),
        "msg_partition": F.col("msg_partition"),
        "msg_offset": F.col("msg_offset"),
        "broker_ts": F.col("broker_ts"),
        "id": F.col("_p.id").alias("id"),
        "ts_text": F.col("_p.ts").alias("ts_text"),
        "millis_text": F.col("_p.millis").alias("millis_text"),
        "time": P.reading_time(F.col("_p")).alias("time"),
        "val": F.col("_p.val").alias("val"),
    }
    row = F.struct(*[available[f] for f in fields])
    return classified.select(F.inline(F.when(F.col("reason").isNull(), F.array(row))))


def decode_messages(records: DataFrame) -> DataFrame:
    """Typed readings with event time, one row per distinct valid record, record identity kept."""
    readings = valid_readings(records).dropDuplicates(RECORD_ID)
    return readings.select(
        "msg_partition", "msg_offset", "broker_ts", "id", "ts_text", "millis_text", "time", "val"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records, one row per stored row: record identity, broker_ts, reason and raw text.

    Emitted through a generator for the same reason as :func:`valid_readings`.
    """
    classified = classify_records(spread(records))
    row = F.struct(
        F.col("topic"),
        F.col("msg_partition"),
        F.col("msg_offset"),
        F.col("broker_ts"),
        F.col("reason"),
        F.make_valid_utf8(F.col("_text")).alias("raw"),
    )
    return classified.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row))))


def rejected_messages(records: DataFrame) -> DataFrame:
    """Records that are not valid readings, with the first failing reason and the payload text.

    ``raw`` is the payload decoded as UTF-8 with invalid bytes replaced by U+FFFD.
    """
    rejected = rejected_records(records).dropDuplicates(RECORD_ID)
    return rejected.select("msg_partition", "msg_offset", "broker_ts", "reason", "raw")


def rejection_summary(records: DataFrame) -> DataFrame:
    """Records per class ('ok' or a rejection reason) and their share of all distinct records."""
    classes = (
        classify_records(spread(records))
        .select(*RECORD_ID, F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
        .dropDuplicates(RECORD_ID)
    )
    counts = classes.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("reason", "records", (F.col("records") / total).alias("share"))


def retried_payloads(records: DataFrame) -> DataFrame:
    """Payload byte strings stored in two or more distinct records (producer retries).

    Records are first counted by a digest of their payload, so that payloads sent once never cross the
    network; the rest are grouped by their exact bytes, with partial aggregates, and decoded once each.
    """
    filled = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    digest = F.xxhash64("value").alias("digest")
    distinct = filled.select(*RECORD_ID, digest).dropDuplicates(RECORD_ID)
    shared = distinct.groupBy("digest").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select("digest")
    repeated = (
        filled.select(*RECORD_ID, "value", "broker_ts", digest)
        .join(shared, "digest", "left_semi")
        .dropDuplicates(RECORD_ID)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_ts").alias("first_offset_ts"),
            F.max("broker_ts").alias("last_offset_ts"),
        )
        .where(F.col("copies") >= 2)
    )
    classified = classify_records(repeated)
    return classified.select(
        "value",
        "copies",
        F.when(F.col("reason").isNull(), F.col("_p.id")).alias("id"),
        "first_offset_ts",
        "last_offset_ts",
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Wire format of readings: JSON text with ``id``, ``ts`` (to the second), ``millis`` (three digits) and ``val``.

    Times are written as UTC wall-clock text whatever the session time zone.
    Decoding the result gives back id, time to the millisecond and val exactly.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("time").cast("timestamp_ntz"))
    payload = F.struct(
        F.col("id").alias("id"),
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss").alias("ts"),
        F.date_format(wall, "SSS").alias("millis"),
        F.col("val").alias("val"),
    )
    return readings.withColumn("value", F.to_json(payload))
