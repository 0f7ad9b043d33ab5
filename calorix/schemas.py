"""Declared schemas for every table the jobs read or write; nothing is inferred."""

from pyspark.sql import types as T

#: Captured topic records: one row per message as the broker stored it.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

#: The JSON payload as parsed. ``ts`` and ``millis`` stay text so that their
#: exact form can be validated; ``id`` and ``val`` are typed so that quoted
#: numbers are told apart from JSON numbers.
PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("millis", T.StringType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("_corrupt_record", T.StringType()),
])

#: The same payload with every field as text; only used to tell a malformed
#: document from a well-formed one whose fields all have the wrong type.
PAYLOAD_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("millis", T.StringType()),
    T.StructField("val", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

#: Per-second means written by the downsampler.
SECOND_MEANS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("downsample_avg", T.DoubleType()),
])

#: Window results written by the band detector.
WINDOW_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("std_temp", T.DoubleType()),
    T.StructField("num_anomaly", T.IntegerType()),
    T.StructField("anomaly", T.BooleanType()),
    T.StructField("rol_avg_read", T.DoubleType()),
])

#: Sensor positions.
SENSOR_SITES = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("site_label", T.StringType()),
])

#: Daily anomaly table written by the daily job.
DAILY_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("num_anomaly", T.IntegerType()),
])
