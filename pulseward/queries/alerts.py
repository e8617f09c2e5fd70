"""Queries for silencing, publishing and reviewing raised alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import Period
from pulseward.operators import alert_review, history, silencing
from pulseward.plans import exports
from pulseward.queries import REPORT_TIME
from pulseward.relational import aggregate, project, union_by_name
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming.alerts import AlertReminderStream, AlertSilencingStream
from pulseward.streaming.intake import DiagnosisIntake
from pulseward.streaming.trimming import HISTORY_DAYS


def alert_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent alerts, at most one per patient and type in 30 seconds, with the number each suppressed."""
    alerts_df = project(
        read_table(spark, data_dir, "alert_events"),
        "alert_id",
        "patient_id",
        "alert_type",
        "ts",
        "severity",
    )
    return silencing.with_suppressed_counts(alerts_df)


def alert_renotify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts the stream sends per patient, type and trigger parameter, with reminders flagged."""
    return AlertReminderStream(spark, new_scratch_path(spark, "reminders")).drain(
        stream_table(spark, data_dir, "alert_events")
    )


def silence_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stream's sent and dropped alerts and its expired and active silences per patient and type."""
    job = AlertSilencingStream(spark, new_scratch_path(spark, "silences"))
    job.drain(stream_table(spark, data_dir, "alert_events"))
    return job.tally()


def journal_expiry_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    keep_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Trim the silencing journal, then summarize the retained alerts and checkpointed state per patient and type."""
    job = AlertSilencingStream(spark, new_scratch_path(spark, "silences"))
    job.drain(stream_table(spark, data_dir, "alert_events"))
    job.trim(as_of, keep_days)
    trimmed_state_df = job.checkpoints.read(
        set(job.checkpoints.parts()) - set(job.journal.parts())
    )
    return aggregate(
        union_by_name(
            job.journal.read().select(*job.keys, "alert_id"),
            trimmed_state_df.select(*job.keys, "ts", "last_sent_micros"),
        ),
        job.keys,
        kept_alerts="count(alert_id)",
        trimmed_through="max(ts)",
        trimmed_last_sent="timestamp_micros(max(last_sent_micros))",
    )


def diagnosis_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alerts on the topics and join each to the first diagnostic for its trace and patient."""
    return DiagnosisIntake(spark, new_scratch_path(spark, "intake")).drain(
        stream_table(spark, data_dir, "topic_entries")
    )


def alert_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sent alerts as keyed JSON documents and read them back from the files."""
    return project(
        exports.export_alerts(
            spark,
            table_path(data_dir, "alert_events"),
            new_scratch_path(spark, "alert-export"),
        ),
        "document.alertId AS alert_id",
        "msg_key",
        "msg_value",
        timestamp_text="document.timestamp",
        alert_type="document.type",
        trigger_param="document.trigger.primary.parameter",
        description="document.description",
        snapshot_size="size(document.vitalSnapshot)",
    )


def alert_history(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest 100 alerts per patient and severity in the 24 hours before ``as_of``."""
    return history.alert_history(
        read_table(spark, data_dir, "alert_events"), Period.before(as_of, hours=24)
    )


def alert_store_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts retained by a store capped at 10,000 that evicts its oldest 1,000 on overflow."""
    return history.apply_alert_store_cap(read_table(spark, data_dir, "alert_events"))


def ward_alert_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert volume per ward, day and alert type, before and after silencing."""
    return alert_review.summarize_alert_burden(
        read_table(spark, data_dir, "alert_events"),
        read_table(spark, data_dir, "patients"),
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate and oxygen saturation in the hour before each urgent alert."""
    return alert_review.summarize_pre_alert_vitals(
        read_table(spark, data_dir, "alert_events"),
        read_table(spark, data_dir, "vital_points"),
    )
