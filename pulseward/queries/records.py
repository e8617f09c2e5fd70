"""Queries that read, export and validate standardized records."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import metrics, records
from pulseward.plans import audit, exports
from pulseward.relational import project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming import tracing
from pulseward.streaming.records import LateRecordSplit, RecordDeduplicationStream


def record_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result of each topic entry. Malformed entries are quarantined with their raw text."""
    entries = exports.archive_topic(
        spark,
        table_path(data_dir, "record_topic"),
        new_scratch_path(spark, "topic-archive"),
    )
    return project(
        records.with_patient_and_time(entries),
        "entry_id",
        "read_state",
        "message_id",
        "trace_id",
        patient_id="IF(read_state = 'ok', patient_id, NULL)",
        device_id="source.device_id",
        observation_count="IF(read_state = 'ok', coalesce(array_size(observations), 0), NULL)",
        event_ts="IF(read_state = 'ok', event_ts, NULL)",
    )


def record_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived records as keyed JSON documents and read them back from the output files."""
    return project(
        exports.export_records(
            spark,
            table_path(data_dir, "vital_records"),
            new_scratch_path(spark, "record-export"),
        ),
        "document.messageId AS message_id",
        "msg_key",
        "msg_value",
        trace_id="document.traceId",
        observation_count="array_size(document.observations)",
        first_display_name="get(document.observations, 0).displayName",
        first_value="get(document.observations, 0).value",
        first_effective="get(document.observations, 0).effectiveTimestamp",
        received_text="document.processing.receivedAt",
    )


def patient_ordered_log(
    spark: SparkSession, data_dir: str, num_partitions: int = 4
) -> DataFrame:
    """Return each record's partition and offset in a log that preserves per-patient arrival order."""
    log_df = exports.export_ordered_log(
        spark,
        table_path(data_dir, "vital_records"),
        new_scratch_path(spark, "log"),
        num_partitions,
    )
    return project(
        log_df,
        "message_id",
        "patient_id",
        "published_at",
        "patient_seq",
        "partition_no",
        "log_offset",
    )


def enum_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed values of each enum field and flag whether the schema allows them."""
    return records.count_enum_values(read_table(spark, data_dir, "vital_records"))


def redelivery_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages, returning the first delivery and the delivery count of each."""
    return RecordDeduplicationStream(
        spark, new_scratch_path(spark, "redelivery")
    ).drain(stream_table(spark, data_dir, "record_topic"))


def late_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late records, whose event time is more than ten seconds behind the latest seen for the patient."""
    return LateRecordSplit(spark, new_scratch_path(spark, "late")).drain(
        stream_table(spark, data_dir, "vital_records")
    )


def record_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each record's observations into one column per vital sign."""
    return records.to_snapshots(read_table(spark, data_dir, "vital_records")).distinct()


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of the collector's processing latency."""
    return metrics.latency_histogram(read_table(spark, data_dir, "vital_records"))


def latency_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latency of the network and publish stages with their budgets, per device type."""
    return metrics.compare_latency_to_budget(
        read_table(spark, data_dir, "vital_records")
    )


def trace_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trace's latency in every stage of the running jobs."""
    return tracing.run_traced(
        spark,
        stream_table(spark, data_dir, "device_frames"),
        new_scratch_path(spark, "tracing"),
    )


def trace_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record, diagnostic and alert counts, missing stages and latency for each trace ID in the topics."""
    return audit.audit_traces(
        spark,
        table_path(data_dir, "topic_entries"),
        new_scratch_path(spark, "trace-audit"),
    )
