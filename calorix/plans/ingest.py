"""Ingest jobs over the captured topic: decoding, quarantine, monitoring and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.operators.lateness import late_readings as _late_readings
from calorix.session import fresh_folder
from calorix.sources import messages as M
from calorix.sources import tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.topic_records(spark, tables_dir)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with event time and record identity."""
    return M.decode_messages(_records(spark, tables_dir))


def write_quarantine(rejected: DataFrame, folder: str) -> None:
    """Append rejected records (with their topic) to a quarantine folder (Parquet, partitioned by reason)."""
    rejected.write.mode("append").partitionBy("reason").parquet(folder)


def rejected_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records that are not valid readings, written to a quarantine folder and read back from it.

    The folder may hold earlier runs over the same topic: each record comes back once.
    """
    folder = quarantine or fresh_folder(spark, "quarantine")
    rejected = M.rejected_records(_records(spark, tables_dir)).dropDuplicates(M.RECORD_ID)
    write_quarantine(rejected, folder)
    stored = spark.read.schema(rejected.schema).parquet(folder).dropDuplicates(M.RECORD_ID)
    return stored.select("msg_partition", "msg_offset", "broker_ts", "reason", "raw")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected records per reason, with shares."""
    return M.rejection_summary(_records(spark, tables_dir))


def retried_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once at different offsets."""
    return M.retried_payloads(_records(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings that arrived too late for a 10-second event-time watermark."""
    return _late_readings(M.decode_messages(_records(spark, tables_dir)))


def reading_replay(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Valid readings re-encoded to the wire format and published to a text folder (one per topic partition)."""
    readings = M.decode_messages(_records(spark, tables_dir))
    encoded = M.encode_readings(readings).select("msg_partition", "msg_offset", "value")
    target = folder or fresh_folder(spark, "replay")
    publish_text(encoded, target)
    return encoded


def publish_text(encoded: DataFrame, folder: str) -> None:
    """Write the wire-format payloads as text lines, one sub-folder per topic partition, in offset order."""
    tasks = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        encoded.repartitionByRange(tasks, "msg_partition", "msg_offset")
        .sortWithinPartitions("msg_partition", "msg_offset")
        .select("msg_partition", "value")
        .write.mode("append")
        .partitionBy("msg_partition")
        .text(folder)
    )


def publish_topic(encoded: DataFrame, brokers: str, topic: str) -> None:
    """Publish the payloads to a Kafka topic, keeping each record's partition (needs the Kafka connector)."""
    (
        encoded.select(F.col("msg_partition").alias("partition"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
