"""Collector queries that turn TCP bytes and raw device messages into standardized records."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import history, messages, wire
from pulseward.plans import captures, collector, exports
from pulseward.relational import project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming.collector import CollectorCounters, CollectorStream
from pulseward.vocabulary import HEART_RATE


def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the length-prefixed frames in each connection's byte stream."""
    return wire.decode_frames(read_table(spark, data_dir, "tcp_chunks")).drop("raw")


def connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each captured connection: the authenticated device, traffic volume and whether it closed cleanly."""
    return wire.audit_connections(read_table(spark, data_dir, "tcp_chunks"))


def capture_files_read(
    spark: SparkSession, data_dir: str, part_bytes: int = 4 << 20
) -> DataFrame:
    """Export the connections as capture files, then read back their frames and any undecodable trailing bytes."""
    capture_dir = captures.export_captures(
        spark, table_path(data_dir, "tcp_chunks"), new_scratch_path(spark, "captures")
    )
    return project(
        captures.read_frames(spark, capture_dir, part_bytes),
        "conn_id",
        "int(frame_no) AS frame_no",
        "byte_offset",
        "read_state",
        "payload_bytes",
        "payload",
    )


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device message's parse status, plus the device and patient fields of valid messages."""
    fields = {
        "device_id": "message.deviceId",
        "device_type": "message.deviceType",
        "patient_id": "message.patientId",
        "device_model": f"coalesce(message.deviceModel, '{messages.DEFAULT_DEVICE_MODEL}')",
        "observation_count": "size(observations)",
    }
    parsed_df = messages.parse_messages(read_table(spark, data_dir, "device_frames"))
    return project(
        parsed_df,
        "frame_id",
        "verdict",
        **{
            name: f"IF(verdict = 'ok', {field}, NULL)" for name, field in fields.items()
        },
    )


def observations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into one row per observation, with parameter names and normalized units."""
    return project(
        messages.observations(
            messages.get_valid_messages(read_table(spark, data_dir, "device_frames"))
        ),
        "frame_id",
        "obs_no",
        "patient_id",
        "loinc_code",
        "parameter",
        "display_name",
        "value",
        "unit",
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC event time and ingestion latency of each valid message."""
    timestamped_df = messages.with_timestamps(
        messages.get_valid_messages(read_table(spark, data_dir, "device_frames"))
    )
    return project(
        timestamped_df, "frame_id", "ts_state", "event_ts", "normalized", "latency_ms"
    )


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published validation alerts: format errors, range violations and suspected signal loss."""
    findings_df = exports.export_findings(
        spark,
        table_path(data_dir, "device_frames"),
        new_scratch_path(spark, "validation-alerts"),
    )
    return project(
        findings_df,
        "frame_id",
        "obs_no",
        "finding",
        "severity",
        "patient_id",
        "loinc_code",
        "value",
    )


def standardize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize valid messages and return each record's validation status, quality flags, event time and IDs."""
    return project(
        messages.standardize(
            messages.get_valid_messages(read_table(spark, data_dir, "device_frames")),
            ["frame_id"],
        ),
        "frame_id",
        "patient.patient_id",
        "source.device_id",
        "processing.validation_status",
        "processing.data_quality.signal_quality",
        "processing.data_quality.signal_lost",
        "processing.data_quality.artifacts_detected",
        "event_ts",
        "processing.latency_ms",
        "message_id",
        "trace_id",
    )


def device_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract login, data and disconnect events from the raw messages."""
    return messages.extract_device_events(read_table(spark, data_dir, "device_frames"))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, resent and out-of-order messages per connection."""
    return messages.sequence_gaps(read_table(spark, data_dir, "device_frames"))


def collector_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full collector pipeline on the captured bytes and return where each message was routed."""
    return collector.collect_capture(
        spark, table_path(data_dir, "tcp_chunks"), new_scratch_path(spark, "capture")
    )


def collector_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device messages through the collector and return where each one was routed."""
    return CollectorStream(spark, new_scratch_path(spark, "collector")).drain(
        stream_table(spark, data_dir, "device_frames")
    )


def collector_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's counters after streaming all device messages."""
    return CollectorCounters(spark, new_scratch_path(spark, "counters")).drain(
        stream_table(spark, data_dir, "device_frames")
    )


def dead_letter_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead-letter queue and return whether each message was recovered or dead-lettered again."""
    return collector.replay_dead_letters(
        spark, table_path(data_dir, "dead_letters"), new_scratch_path(spark, "replay")
    )


def dead_letter_loop_job(
    spark: SparkSession, data_dir: str, heart_rate_limit: float = 100.0
) -> DataFrame:
    """Ingest with an overly strict heart rate limit, replay with the correct one, and return each dead letter's outcome."""
    job = CollectorStream(
        spark,
        new_scratch_path(spark, "collector"),
        {HEART_RATE.loinc_code: (0.0, heart_rate_limit)},
    )
    job.catch_up(stream_table(spark, data_dir, "device_frames")).awaitTermination()
    return project(
        collector.replay_collector(spark, job.output),
        "entry_id AS frame_id",
        "msg_key",
        "first_reason",
        "outcome",
        "dlq_reason IS NULL AS recovered",
        "retry_count",
        "event_ts",
        "observation_count",
        "message_id",
    )


def dead_letter_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recent dead letters, oldest first."""
    return history.get_latest_dead_letters(read_table(spark, data_dir, "dead_letters"))
