"""Queries for fused snapshots and their early-warning scores (MEWS)."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import fusion, records, scoring
from pulseward.operators.timeline import Timeline
from pulseward.relational import project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table
from pulseward.streaming.monitoring import FallbackStream
from pulseward.streaming.records import WindowFusion
from pulseward.streaming.sessions import SessionFusion
from pulseward.vocabulary import TERM_COLUMNS, VITAL_COLUMNS

_RECORD_ID_COLUMNS = ("message_id", "patient_id", "event_ts")


def _read_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return records.build_snapshot_timeline(read_table(spark, data_dir, "vital_records"))


def fuse_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each patient's vital signs to get the latest known values as of each record."""
    return project(
        fusion.get_running_snapshots(_read_timeline(spark, data_dir)),
        *_RECORD_ID_COLUMNS,
        *VITAL_COLUMNS,
    )


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source devices of each fused snapshot and the timestamp of its oldest value."""
    timeline = _read_timeline(spark, data_dir)
    fused = fusion.forward_fill(
        timeline.with_rows(fusion.with_origins(timeline.rows)), *fusion.ORIGIN_COLUMNS
    )
    return project(
        fusion.with_origin_metadata(fused.rows),
        *_RECORD_ID_COLUMNS,
        "array_join(device_ids, ',') AS active_devices",
        "size(device_ids) AS device_count",
        "oldest_value_ts",
    )


def fuse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's records and return the last readings of each session."""
    return fusion.sessions(_read_timeline(spark, data_dir))


def fuse_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return each patient's scored sessions."""
    return SessionFusion(spark, new_scratch_path(spark, "sessions")).drain(
        stream_table(spark, data_dir, "vital_records")
    )


def fuse_tumbling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return one fused snapshot per patient and two-second tumbling window."""
    return WindowFusion(spark, new_scratch_path(spark, "windows")).drain(
        stream_table(spark, data_dir, "vital_records")
    )


def mews_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record using only its own readings."""
    scored = scoring.score(
        records.to_snapshots(read_table(spark, data_dir, "vital_records"))
    )
    return project(
        scored,
        *_RECORD_ID_COLUMNS,
        *TERM_COLUMNS,
        "avpu_score",
        "total_score",
        "risk_level",
    ).distinct()


def mews_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fused snapshot at each record, with and without the missing-value penalty."""
    scored = scoring.score(
        fusion.get_running_snapshots(_read_timeline(spark, data_dir))
    )
    return project(
        scored,
        *_RECORD_ID_COLUMNS,
        *TERM_COLUMNS,
        "total_score",
        "risk_level",
        "tolerant_score",
        "tolerant_level",
    )


def snapshot_previous_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's score along with the patient's previous score."""
    return project(
        scoring.with_previous_score(_read_timeline(spark, data_dir)),
        "message_id",
        "patient_id",
        "total_score",
        "risk_level",
        "previous_message_id",
        "previous_score",
        "previous_level",
    )


def bridge_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record topic through the fallback job and return the vitals and score after each entry."""
    return FallbackStream(spark, new_scratch_path(spark, "fallback")).drain(
        stream_table(spark, data_dir, "record_topic")
    )
