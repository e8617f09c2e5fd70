"""Queries for device bindings, connections and health, based on the collector's activity log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import devices, metrics
from pulseward.plans import exports
from pulseward.queries import REPORT_TIME
from pulseward.relational import aggregate, project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming.devices import DeviceHealth, DeviceStatus, SignalLoss
from pulseward.streaming.trimming import is_before_cutoff


def device_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current or most recent patient binding."""
    return devices.get_latest_bindings(read_table(spark, data_dir, "device_events"))


def patient_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices currently bound to each patient."""
    return devices.get_devices_by_patient(read_table(spark, data_dir, "device_events"))


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online, offline and never-authenticated devices by type."""
    return devices.count_devices_by_type(read_table(spark, data_dir, "device_events"))


def device_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return open connections with their last activity time and an idle flag."""
    return devices.get_open_connections(
        read_table(spark, data_dir, "device_events"), as_of
    )


def device_status_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Export and return the feed of device online/offline transitions."""
    feed = exports.export_status_changes(
        spark,
        table_path(data_dir, "device_events"),
        new_scratch_path(spark, "status-feed"),
        as_of,
    )
    return project(feed, "device_id", "change_no", "new_status", "cause", "changed_at")


def binding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of device-to-patient bindings with their validity intervals."""
    return devices.binding_history(read_table(spark, data_dir, "device_events"))


def binding_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data messages whose patient ID does not match the device's binding at the time."""
    return devices.find_binding_mismatches(read_table(spark, data_dir, "device_events"))


def active_connections_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open connections by minute."""
    return devices.count_connections_by_minute(
        read_table(spark, data_dir, "device_events")
    )


def active_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of devices and patients that sent data, per hour, per day and overall."""
    return metrics.estimate_active_counts(read_table(spark, data_dir, "device_events"))


def device_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return each device's final status."""
    return DeviceStatus(spark, new_scratch_path(spark, "device-status")).drain(
        stream_table(spark, data_dir, "device_events")
    )


def device_health_stream_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the inactivity periods of connected devices that triggered health check warnings."""
    return DeviceHealth(spark, new_scratch_path(spark, "health"), as_of).drain(
        stream_table(spark, data_dir, "device_events")
    )


def signal_loss_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return signal-loss alerts for devices that sent no data for more than twice their reporting period."""
    job = SignalLoss(
        spark,
        new_scratch_path(spark, "signal-loss"),
        read_table(spark, data_dir, "device_types"),
        as_of,
    )
    return job.drain(stream_table(spark, data_dir, "device_events"))


def device_journal_expiry_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    keep_days: int = 1,
) -> DataFrame:
    """Trim the status journal; return the retained event count and last expired event per device and event kind."""
    job = DeviceStatus(spark, new_scratch_path(spark, "device-status"))
    job.drain(stream_table(spark, data_dir, "device_events"))
    job.trim(as_of, keep_days)
    is_expired = (
        is_before_cutoff("ts", cutoff) if (cutoff := job.journal.horizon()) else "false"
    )
    return aggregate(
        job.journal.read(),
        ["device_id", "event_kind"],
        kept_events=f"count(DISTINCT event_id) FILTER (WHERE NOT {is_expired})",
        trimmed_through=f"min(ts) FILTER (WHERE {is_expired})",
        last_trimmed_event_id=f"min(event_id) FILTER (WHERE {is_expired})",
    )
