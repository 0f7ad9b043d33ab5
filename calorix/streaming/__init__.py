"""Structured Streaming jobs: live band detection, live downsampling and live reports."""

from calorix.streaming.live import (
    dual_stream_ingest_job,
    idempotent_results_append_job,
    live_alarms_job,
    live_band_detection_job,
    live_downsampling_job,
    live_history_check_job,
    stream_latest_status_job,
    stream_rejections_job,
    stream_sensor_totals_job,
)

__all__ = [
    "dual_stream_ingest_job",
    "idempotent_results_append_job",
    "live_alarms_job",
    "live_band_detection_job",
    "live_downsampling_job",
    "live_history_check_job",
    "stream_latest_status_job",
    "stream_rejections_job",
    "stream_sensor_totals_job",
]
