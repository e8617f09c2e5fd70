"""Queries for anomalies, risk levels, diagnostics and alerts derived from vital records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.clinical import classify_trend
from pulseward.operators import alerts, diagnostics, fusion, records
from pulseward.operators.timeline import Timeline
from pulseward.plans import exports, monitoring
from pulseward.queries import REPORT_TIME
from pulseward.relational import project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming.monitoring import MonitoringStream
from pulseward.vocabulary import VITAL_COLUMNS


def _read_timeline(spark: SparkSession, data_dir: str, *extra_columns: str) -> Timeline:
    return records.build_snapshot_timeline(
        read_table(spark, data_dir, "vital_records"), *extra_columns
    )


def record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rapid changes and baseline deviations detected in each record."""
    return diagnostics.explode_anomalies(
        diagnostics.assess(_read_timeline(spark, data_dir))
    )


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's final risk level and its level after escalation for baseline deviations."""
    return project(
        diagnostics.assess(_read_timeline(spark, data_dir)),
        "message_id",
        "patient_id",
        "event_ts",
        "total_score",
        "anomaly_count",
        "risk_level",
        "escalated_level",
    )


def diagnostic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the diagnostic documents and read them back as one row per reading."""
    documents = exports.export_diagnostics(
        spark,
        table_path(data_dir, "vital_records"),
        new_scratch_path(spark, "diagnostics"),
    )
    readings = project(
        documents,
        "explode(document.vitals) AS (parameter, reading)",
        message_id="document.messageId",
        trace_id="document.traceId",
        patient_id="document.patientId",
        event_ts="published_at",
        total_score="document.mews.totalScore",
        risk_level="document.mews.riskLevel",
        anomaly_count="size(document.anomalies)",
        active_device="get(document.activeDevices, 0)",
    )
    return project(
        readings,
        "message_id",
        "parameter",
        "trace_id",
        "patient_id",
        "event_ts",
        "reading.value",
        "reading.unit",
        "reading.trend",
        "reading.changeRate AS change_rate",
        "reading.isAnomalous AS is_anomalous",
        "total_score",
        "risk_level",
        "anomaly_count",
        "active_device",
    )


def diagnostic_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, risk level and current trend of each vital, using the patient's fused state at each record."""
    return project(
        diagnostics.assess_fused_state(_read_timeline(spark, data_dir)).where(
            fusion.HAS_REQUIRED_VITALS
        ),
        "message_id",
        "patient_id",
        "event_ts",
        "total_score",
        "risk_level",
        "anomaly_count",
        **{
            f"{column}_trend": classify_trend(f"{column}_current_rate")
            for column in VITAL_COLUMNS
        },
    )


def alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a candidate alert for each record whose risk level is not STABLE, before suppression."""
    return project(
        alerts.generate_alerts(
            diagnostics.assess(_read_timeline(spark, data_dir, "trace_id"))
        ),
        "message_id",
        "patient_id",
        "ts AS event_ts",
        "trace_id",
        "alert_type",
        "severity",
        "mews_score",
        "trigger_param",
        "trigger_value",
        "trigger_threshold",
        "trigger_trend",
        "alert_id",
        "suggested_action",
    )


def alert_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abnormal vitals that contribute to each alert, excluding its primary trigger."""
    return alerts.explode_contributors(
        alerts.generate_alerts(
            diagnostics.assess(_read_timeline(spark, data_dir, "trace_id"))
        )
    )


def cross_parameter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records where the trends of two vital signs match a high-risk pattern."""
    return alerts.detect_cross_patterns(_read_timeline(spark, data_dir))


def typed_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the feed of score, trend, baseline and cross-parameter alerts, after suppression."""
    feed = exports.export_typed_alerts(
        spark,
        table_path(data_dir, "vital_records"),
        new_scratch_path(spark, "typed-alerts"),
    )
    return project(
        feed, "message_id", "alert_type", "cause", "patient_id", "event_ts", "severity"
    )


def alert_topic_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Publish all five alert types to a single topic and read the documents back."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("vital_records", "device_events", "device_types")
    )
    return project(
        exports.export_alert_topic(
            spark, *input_paths, new_scratch_path(spark, "alert-topic"), as_of
        ),
        "source_id",
        "document.type AS alert_type",
        "cause",
        "msg_key",
        "published_at AS ts",
        "document.severity",
        trigger_param="document.trigger.primary.parameter",
        trigger_value="document.trigger.primary.value",
        trace_id="document.traceId",
        mews_score="document.mewsScore",
        alert_id="document.alertId",
        description="document.description",
    )


def monitoring_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring stream on the record topic and return the alert decision for each message."""
    return MonitoringStream(spark, new_scratch_path(spark, "monitoring")).drain(
        stream_table(spark, data_dir, "record_topic")
    )


def monitoring_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monitoring outputs from the archive and summarize them by patient and day."""
    return monitoring.backfill(
        spark,
        table_path(data_dir, "vital_records"),
        new_scratch_path(spark, "backfill"),
    )


def device_to_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw device messages and return the alerts sent to staff."""
    return project(
        monitoring.devices_to_alerts(
            spark,
            table_path(data_dir, "device_frames"),
            new_scratch_path(spark, "end-to-end"),
        ),
        "frame_id",
        "patient_id",
        "ts AS event_ts",
        "alert_type",
        "severity",
        "mews_score",
        "trigger_param",
        "trigger_value",
    )
