"""Live jobs on the reading topic.

The topic is read with a declared schema, either from Kafka or, offline, as a
file stream of captured records with the same columns. Event time is the
reading time; a 10-second watermark closes windows, readings whose window has
already closed are dropped. The state holds single records, so a busy sensor's readings
are spread over all tasks; once their window has closed, the batch operators turn
them into results, exactly once.

Sinks use ``foreachBatch`` with idempotent writes: every micro-batch goes to
its own ``batch_id`` partition, written with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output and a restart from the
checkpoint neither loses nor repeats rows. Empty micro-batches write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calorix import schemas
from calorix.operators.band import band_anomalies
from calorix.operators.downsample import downsample
from calorix.operators.episodes import alarm_changes, raised_alarms
from calorix.operators.history import history_levels, off_level, utc_day
from calorix.operators.reports import LATEST_ROWS, latest_order
from calorix.session import fresh_folder
from calorix.sources import messages as M
from calorix.sources import tables
from calorix.sources.versions import latest_version, remove_folder

LATENESS = "10 seconds"
DETECTION_WINDOW = "5 seconds"
DOWNSAMPLE_BUCKET = "1 second"
DOWNSAMPLE_TRIGGER = "10 seconds"
DETECTION_TRIGGER = "5 seconds"
#: Versions of a derived live table that are kept for readers that still use an older one.
KEPT_VERSIONS = 3


# -- sources ------------------------------------------------------------------------------------


def file_topic_stream(spark: SparkSession, folder: str, table: str = "temp_messages",
                      max_files_per_trigger: int | None = None, spread: bool = True) -> DataFrame:
    """Captured topic records arriving as Parquet files in ``folder`` (file names ``table*.parquet``).

    A few large files would be decoded by a few tasks, so by default each
    micro-batch is spread over the cores first (a Kafka source already reads
    its partitions in parallel).
    """
    reader = spark.readStream.format("parquet").schema(schemas.TOPIC_RECORDS).option(
        "pathGlobFilter", f"{table}*.parquet"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.repartition(spark.sparkContext.defaultParallelism) if spread else stream


def kafka_topic_stream(spark: SparkSession, brokers: str, topic: str, options: dict | None = None,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of a Kafka topic with the captured-record columns (needs the Kafka connector).

    ``max_offsets_per_trigger`` caps each micro-batch, which bounds the state a
    catch-up after downtime can add in one batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "value",
        F.col("timestamp").alias("broker_ts"),
    )


def live_readings(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid readings of a record stream under the event-time watermark.

    Copies of a record are not removed here: a streaming deduplication would
    also drop every reading older than the watermark, even one whose window is
    still open. :func:`closed_readings` groups by window and record instead.
    """
    return M.valid_readings(records, spread_input=False, fields=M.SERIES_FIELDS).withWatermark("time", lateness)


# -- idempotent sinks -----------------------------------------------------------------------------


def idempotent_append(batch: DataFrame, batch_id: int, folder: str, by_day: str | None = None) -> None:
    """Write one micro-batch to ``folder/[day=<d>/]batch_id=<id>``, replacing any earlier attempt of it.

    With ``by_day`` (a timestamp column) rows are also partitioned by its UTC day,
    so daily readers prune to one day's folders. The ``rebalance`` hint lets
    adaptive execution size the files: a detection batch holds about one row per
    sensor and should not become hundreds of tiny files.
    """
    # The micro-batch is used twice (emptiness check, write); keep it so the
    # incremental plan runs once.
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        out = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        parts = ["batch_id"]
        if by_day:
            out = out.withColumn("day", utc_day(F.col(by_day)))
            parts = ["day", "batch_id"]
        (
            out.hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(folder)
        )
    finally:
        batch.unpersist()


def appender(folder: str, by_day: str | None = None) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: idempotent_append(batch, batch_id, folder, by_day)


def versioned_state(folder: str, update: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps a small derived table as one version per batch.

    Batch ``b`` reads the newest version written by an earlier batch, combines it
    with the batch rows and writes version ``b`` (overwriting a partial earlier
    attempt), so a replayed batch is applied exactly once. Of the versions that
    this writer made, the newest :data:`KEPT_VERSIONS` stay.
    """
    made: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            spark = batch.sparkSession
            previous = latest_version(spark, folder, before=batch_id)
            update(previous, batch).write.mode("overwrite").parquet(f"{folder}/v={batch_id}")
            made.append(batch_id)
            while len(made) > KEPT_VERSIONS:
                remove_folder(spark, f"{folder}/v={made.pop(0)}")
        finally:
            batch.unpersist()

    return write


# -- stream definitions -----------------------------------------------------------------------------


def closed_readings(records: DataFrame, window: str, lateness: str = LATENESS) -> DataFrame:
    """Readings of each tumbling window once it has closed (append mode), copies of a record removed.

    All readings of a window arrive in the same micro-batch. The state has one
    small row per record, placed by its whole identity, whichever sensor sent it.
    """
    readings = live_readings(records, lateness)
    kept = readings.groupBy(
        F.window("time", window), *M.RECORD_ID, "id", F.unix_micros("time").alias("_micros"), "val"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return kept.select(*M.RECORD_ID, "id", F.timestamp_micros("_micros").alias("time"), "val")


def results_writer(operator: Callable[[DataFrame], DataFrame],
                   writer: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that hands the results of a batch operator on each micro-batch to ``writer``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The operator looks for oversized series first; keep the rows so that the stream's own plan runs once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                writer(operator(batch), batch_id)
        finally:
            batch.unpersist()

    return write


def start_detection(records: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                    trigger: dict) -> StreamingQuery:
    """Pass the results of closed detection windows, one row per sensor and window, to ``writer``."""
    detect = results_writer(lambda readings: band_anomalies(readings, DETECTION_WINDOW), writer)
    return start(closed_readings(records, DETECTION_WINDOW), detect, checkpoint, name, trigger)


def alarm_writer(alarms: str, states: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of window results that appends alarm changes to ``alarms``.

    The sensors whose alarm is up are kept in ``states``, one version per micro-batch. Every batch starts
    from the version before it, so a batch that is run again after a failure gives the same changes.
    """
    remember = versioned_state(states, raised_alarms)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            raised = latest_version(batch.sparkSession, states, before=batch_id)
            idempotent_append(alarm_changes(batch, raised), batch_id, alarms, by_day="start_ts")
            remember(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def run_alarms(records: DataFrame, alarms: str, states: str, checkpoints: str, trigger: dict | None = None) -> StreamingQuery:
    """Start live alarms: a row in ``alarms`` whenever a sensor's windows turn anomalous or normal again."""
    trig = trigger or {"processingTime": DETECTION_TRIGGER}
    return start_detection(records, alarm_writer(alarms, states), f"{checkpoints}/alarms", "alarms", trig)


def run_history_check(records: DataFrame, levels: DataFrame, alarms: str, checkpoints: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the live history check: per-second means far from their sensor's usual level go to ``alarms``.

    ``levels`` has one row per sensor and is joined with every micro-batch, so it should be a stored table.
    """
    trig = trigger or {"processingTime": DOWNSAMPLE_TRIGGER}
    check = results_writer(
        lambda readings: off_level(downsample(readings, DOWNSAMPLE_BUCKET), levels), appender(alarms, by_day="start_ts")
    )
    return start(closed_readings(records, DOWNSAMPLE_BUCKET), check, f"{checkpoints}/history-check", "history_check", trig)


def rejection_stream(records: DataFrame) -> DataFrame:
    """Undecodable records of a record stream, with their reason and payload text.

    Stateless, so no watermark applies and late records are kept; copies of a
    record are removed within each micro-batch by :func:`quarantine_writer` and
    across micro-batches when the quarantine folder is read (:func:`read_quarantine`).
    """
    return M.rejected_records(records)


def quarantine_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Idempotent per-batch appends of rejected records, copies within the batch removed."""
    return lambda batch, batch_id: idempotent_append(batch.dropDuplicates(M.RECORD_ID), batch_id, folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame | None:
    """The quarantine folder, one row per record identity."""
    stored = _read(spark, folder, ["topic", *REJECT_COLUMNS])
    return None if stored is None else stored.dropDuplicates(M.RECORD_ID).select(*REJECT_COLUMNS)


def start(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, name: str,
          trigger: dict, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(writer)
        .start()
    )


def run_band_detection(records: DataFrame, results: str, quarantine: str, checkpoints: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start live detection: window results appended to ``results``, bad records to ``quarantine``."""
    trig = trigger or {"processingTime": DETECTION_TRIGGER}
    return [
        start_detection(records, appender(results, by_day="start_ts"), f"{checkpoints}/detection", "band_detection", trig),
        start(rejection_stream(records), quarantine_writer(quarantine), f"{checkpoints}/quarantine", "quarantine", trig),
    ]


def run_downsampling(records: DataFrame, table: str, checkpoints: str, trigger: dict | None = None) -> StreamingQuery:
    """Start live downsampling: final per-second means appended to ``table`` every 10 seconds."""
    trig = trigger or {"processingTime": DOWNSAMPLE_TRIGGER}
    means = results_writer(lambda readings: downsample(readings, DOWNSAMPLE_BUCKET), appender(table, by_day="start_ts"))
    return start(closed_readings(records, DOWNSAMPLE_BUCKET), means, f"{checkpoints}/downsampling", "downsampling", trig)


def _until_done(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _read(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    try:
        return spark.read.parquet(folder).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


RESULT_COLUMNS = ["id", "start_ts", "end_ts", "std_temp", "num_anomaly", "anomaly", "rol_avg_read"]
MEAN_COLUMNS = ["id", "start_ts", "end_ts", "downsample_avg"]
ALARM_COLUMNS = ["id", "start_ts", "state", "num_anomaly"]
OFF_COLUMNS = ["id", "start_ts", "downsample_avg", "normal", "spread"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "broker_ts", "reason", "raw"]


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# -- jobs over the stored tables: the topic replayed as a stream up to its end --------------------


def live_band_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the captured topic through live detection to its end and return the appended window results."""
    work = fresh_folder(spark, "live-detection")
    records = file_topic_stream(spark, tables_dir)
    _until_done(run_band_detection(records, f"{work}/results", f"{work}/quarantine", f"{work}/checkpoints",
                                   {"availableNow": True}))
    out = _read(spark, f"{work}/results", RESULT_COLUMNS)
    return out if out is not None else _empty(spark, schemas.WINDOW_RESULTS)


def live_downsampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the captured topic through live downsampling and return the appended per-second means."""
    work = fresh_folder(spark, "live-downsampling")
    records = file_topic_stream(spark, tables_dir)
    run_downsampling(records, f"{work}/means", f"{work}/checkpoints", {"availableNow": True}).awaitTermination()
    out = _read(spark, f"{work}/means", MEAN_COLUMNS)
    return out if out is not None else _empty(spark, "id bigint, start_ts timestamp, end_ts timestamp, downsample_avg double")


def dual_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection and downsampling side by side from one topic; report rows per sink."""
    work = fresh_folder(spark, "dual-ingest")
    records = file_topic_stream(spark, tables_dir)
    trig = {"availableNow": True}
    queries = run_band_detection(records, f"{work}/results", f"{work}/quarantine", f"{work}/checkpoints", trig)
    queries.append(run_downsampling(records, f"{work}/means", f"{work}/checkpoints", trig))
    _until_done(queries)
    stored = {
        "window_results": _read(spark, f"{work}/results", RESULT_COLUMNS),
        "second_means": _read(spark, f"{work}/means", MEAN_COLUMNS),
        "quarantine": read_quarantine(spark, f"{work}/quarantine"),
    }
    parts = [(sink, df.count() if df is not None else 0) for sink, df in stored.items()]
    return spark.createDataFrame(parts, "sink string, rows bigint")


def stream_rejections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route undecodable records of the replayed topic to a quarantine folder and return its rows."""
    work = fresh_folder(spark, "stream-rejections")
    records = file_topic_stream(spark, tables_dir)
    start(rejection_stream(records), quarantine_writer(f"{work}/quarantine"), f"{work}/checkpoints", "rejections",
          {"availableNow": True}).awaitTermination()
    out = read_quarantine(spark, f"{work}/quarantine")
    return out if out is not None else _empty(spark, "msg_partition int, msg_offset bigint, broker_ts timestamp, reason string, raw string")


def _merge_totals(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    delta = batch.groupBy("id").agg(F.sum("num_anomaly").cast("long").alias("tot_anom"), F.count(F.lit(1)).alias("windows"))
    if previous is None:
        return delta
    return previous.unionByName(delta).groupBy("id").agg(
        F.sum("tot_anom").cast("long").alias("tot_anom"), F.sum("windows").cast("long").alias("windows")
    )


def _merge_latest(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*RESULT_COLUMNS)
    pool = rows if previous is None else previous.unionByName(rows)
    return pool.orderBy(*latest_order()).limit(LATEST_ROWS)


def stream_sensor_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-sensor anomaly totals over the live window results, updated every micro-batch."""
    work = fresh_folder(spark, "stream-totals")
    records = file_topic_stream(spark, tables_dir)
    start_detection(records, versioned_state(f"{work}/totals", _merge_totals), f"{work}/checkpoints",
                    "sensor_totals", {"availableNow": True}).awaitTermination()
    out = latest_version(spark, f"{work}/totals")
    return out.select("id", "tot_anom", "windows") if out is not None else _empty(spark, "id bigint, tot_anom bigint, windows bigint")


def stream_latest_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-90 status rows, replaced after every micro-batch of live window results."""
    work = fresh_folder(spark, "stream-latest")
    records = file_topic_stream(spark, tables_dir)
    start_detection(records, versioned_state(f"{work}/latest", _merge_latest), f"{work}/checkpoints",
                    "latest_status", {"availableNow": True}).awaitTermination()
    out = latest_version(spark, f"{work}/latest")
    cols = ["id", "start_ts", "std_temp", "rol_avg_read", "num_anomaly", "anomaly"]
    return out.select(*cols) if out is not None else _empty(spark, "id bigint, start_ts timestamp, std_temp double, rol_avg_read double, num_anomaly int, anomaly boolean")


def live_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the captured topic through live alarms and return every change of a sensor's alarm."""
    work = fresh_folder(spark, "live-alarms")
    run_alarms(file_topic_stream(spark, tables_dir), f"{work}/alarms", f"{work}/states", f"{work}/checkpoints",
               {"availableNow": True}).awaitTermination()
    out = _read(spark, f"{work}/alarms", ALARM_COLUMNS)
    return out if out is not None else _empty(spark, "id bigint, start_ts timestamp, state string, num_anomaly int")


def live_history_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the captured topic against each sensor's stored history and return the per-second means that are off."""
    work = fresh_folder(spark, "history-check")
    history_levels(tables.second_means(spark, tables_dir)).write.parquet(f"{work}/levels")
    run_history_check(file_topic_stream(spark, tables_dir), spark.read.parquet(f"{work}/levels"), f"{work}/alarms",
                      f"{work}/checkpoints", {"availableNow": True}).awaitTermination()
    out = _read(spark, f"{work}/alarms", OFF_COLUMNS)
    return out if out is not None else _empty(
        spark, "id bigint, start_ts timestamp, downsample_avg double, normal double, spread double"
    )


def idempotent_results_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored window results to a results table batch by batch; replays never duplicate."""
    work = fresh_folder(spark, "results-append")
    stream = spark.readStream.format("parquet").schema(schemas.WINDOW_RESULTS).option(
        "pathGlobFilter", "window_flags*.parquet"
    ).load(tables_dir)
    start(stream, appender(f"{work}/results"), f"{work}/checkpoints", "results_append",
          {"availableNow": True}).awaitTermination()
    out = _read(spark, f"{work}/results", RESULT_COLUMNS)
    return out if out is not None else _empty(spark, schemas.WINDOW_RESULTS)
