"""Export jobs for downstream systems. Each job overwrites its output and returns the data it wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.sql import literal
from pulseward.functions.times import Period
from pulseward.operators import (
    alerts,
    boards,
    devices,
    diagnostics,
    documents,
    messages,
    points,
    records,
    silencing,
)
from pulseward.plans.runs import resolve_run_number
from pulseward.relational import derive, union_by_name
from pulseward.sources.outputs import SnapshotTable
from pulseward.sources.scratch import materialize, scratch_scope
from pulseward.sources.tables import read_parquet
from pulseward.vocabulary import UNKNOWN


def archive_topic(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Parse the record topic and write it partitioned by ``read_state``.

    The ``ok`` partition is an archive of typed records; the ``malformed`` partition quarantines the raw text.
    """
    parsed = records.parse_entries(read_parquet(spark, topic, schemas.TOPIC))
    archive_rows = derive(
        parsed, msg_value="IF(read_state = 'malformed', msg_value, NULL)"
    )
    return SnapshotTable(spark, output, partition_by=["read_state"]).publish(
        archive_rows, resolve_run_number(spark, output, [topic])
    )


def export_records(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Deduplicate archived records and write each as a JSON line with its key and topic document."""
    entries = documents.entries(
        records.deduplicate_records(
            read_parquet(spark, archive, schemas.VITAL_RECORDS)
        ),
        documents.record_document_expr(),
        key=records.PATIENT_ID_EXPR,
        ts="published_at",
        entry_id="xxhash64(message_id)",
    )
    return documents.read(
        _publish_json_lines(entries, archive, output), schemas.RECORD_DOCUMENT
    )


def export_alerts(spark: SparkSession, alert_events: str, output: str) -> DataFrame:
    """Apply silencing to raised alerts and write the sent alerts as JSON lines keyed by patient."""
    with scratch_scope():
        sent_alerts = silencing.sent_alerts(
            read_parquet(spark, alert_events, schemas.ALERT_EVENTS)
        )
        published = _publish_json_lines(
            documents.alert_entries(sent_alerts), alert_events, output
        )
    return documents.read(published, schemas.ALERT_DOCUMENT)


def export_diagnostics(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Assess archived records and write their diagnostic documents as a topic keyed by patient."""
    with scratch_scope():
        timeline = records.build_snapshot_timeline(
            read_parquet(spark, archive, schemas.VITAL_RECORDS), "trace_id", units=True
        )
        published = _publish_snapshot(
            documents.diagnostic_entries(diagnostics.assess(timeline)), archive, output
        )
    return documents.read(published, schemas.DIAGNOSTIC_DOCUMENT)


def export_typed_alerts(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write the four record-based alert types, after silencing, as one topic keyed by patient."""
    with scratch_scope():
        headers = (
            "message_id",
            "alert_type",
            "cause",
            "patient_id",
            "event_ts",
            "severity",
        )
        return _publish_snapshot(
            documents.alert_entries(_build_typed_alerts(spark, archive), *headers),
            archive,
            output,
        )


def export_alert_topic(
    spark: SparkSession,
    archive: str,
    device_events: str,
    device_types: str,
    output: str,
    as_of: datetime,
) -> DataFrame:
    """Write all five alert types (record-based and device signal loss), after silencing, as one topic.

    Alongside each document, ``source_id`` identifies the triggering record or event and ``cause`` gives the reason.
    """
    run = resolve_run_number(
        spark, output, [archive, device_events, device_types], as_of
    )
    with scratch_scope():
        events = read_parquet(spark, device_events, schemas.DEVICE_EVENTS)
        signal_losses = devices.detect_signal_losses(
            events, read_parquet(spark, device_types, schemas.DEVICE_TYPES), as_of
        )
        signal_loss_alerts = silencing.sent_alerts(
            materialize(alerts.build_signal_loss_alerts(signal_losses), "losses"),
            order=devices.EVENT_ORDER,
        )
        entries = union_by_name(
            documents.alert_entries(
                _build_typed_alerts(spark, archive), "message_id AS source_id", "cause"
            ),
            documents.alert_entries(
                signal_loss_alerts,
                "string(event_id) AS source_id",
                "device_id AS cause",
            ),
        )
        return documents.read(
            SnapshotTable(spark, output).publish(entries, run), schemas.ALERT_DOCUMENT
        )


def export_ward_displays(
    spark: SparkSession,
    vital_points: str,
    mews_points: str,
    patients: str,
    output: str,
    as_of: datetime,
    total_beds: int = 50,
    ward_id: str | None = None,
) -> DataFrame:
    """Write the wall display for the last six hours as one JSON document per ward, optionally for a single ward."""
    run = resolve_run_number(
        spark, output, [vital_points, mews_points, patients], as_of, total_beds, ward_id
    )
    ward_patients = read_parquet(spark, patients, schemas.PATIENTS)
    ward_patients = ward_patients.where(
        "ward_id IS NOT NULL" if ward_id is None else f"ward_id = {literal(ward_id)}"
    )
    board = boards.build_wall_board(
        read_parquet(spark, vital_points, schemas.VITAL_POINTS),
        read_parquet(spark, mews_points, schemas.MEWS_POINTS),
        Period.before(as_of, hours=6),
    )
    published = SnapshotTable(spark, output).publish(
        documents.build_ward_entries(board, ward_patients, as_of, total_beds), run
    )
    return documents.read(published, schemas.WARD_DOCUMENT)


def export_findings(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Write the validation alerts for raw device messages as a topic keyed by patient."""
    findings = messages.findings(read_parquet(spark, frames, schemas.DEVICE_FRAMES))
    entries = documents.with_topic_columns(
        findings,
        key=f"coalesce(patient_id, '{UNKNOWN}')",
        ts="received_at",
        identity=("frame_id", "obs_no", "finding"),
    )
    return _publish_snapshot(entries, frames, output)


def export_status_changes(
    spark: SparkSession, device_events: str, output: str, as_of: datetime
) -> DataFrame:
    """Write device online/offline transitions as a topic keyed by device."""
    with scratch_scope():
        changes = devices.get_status_changes(
            read_parquet(spark, device_events, schemas.DEVICE_EVENTS), as_of
        )
        entries = documents.with_topic_columns(
            changes,
            key="device_id",
            ts="changed_at",
            identity=("device_id", "change_no"),
        )
        return _publish_snapshot(entries, device_events, output, as_of)


def export_line_protocol(
    spark: SparkSession, vital_points: str, mews_points: str, output: str
) -> DataFrame:
    """Write both time series as line protocol text for bulk loading, partitioned by measurement."""
    lines = points.to_line_protocol(
        read_parquet(spark, vital_points, schemas.VITAL_POINTS),
        read_parquet(spark, mews_points, schemas.MEWS_POINTS),
    )
    run = resolve_run_number(spark, output, [vital_points, mews_points])
    SnapshotTable(
        spark, output, partition_by=["measurement"], file_format="text"
    ).write(lines.drop("write_id"), run)
    return lines


def export_ordered_log(
    spark: SparkSession, archive: str, output: str, partitions: int = 4
) -> DataFrame:
    """Write full records as a partitioned log, with each patient's records in one partition and in arrival order.

    Multiple tasks write each partition. Each file holds consecutive offsets, and file names sort in offset order.
    """
    if partitions < 1:
        raise ValueError("a log needs at least one partition")
    with scratch_scope():
        log = records.to_ordered_log(
            read_parquet(spark, archive, schemas.VITAL_RECORDS), partitions
        )
        sorted_log = log.orderBy("partition_no", "log_offset")
        run = resolve_run_number(spark, output, [archive], partitions)
        return SnapshotTable(spark, output, partition_by=["partition_no"]).publish(
            sorted_log, run
        )


def _build_typed_alerts(spark: SparkSession, archive: str) -> DataFrame:
    timeline = records.build_snapshot_timeline(
        read_parquet(spark, archive, schemas.VITAL_RECORDS), "trace_id"
    )
    return alerts.typed_alerts(diagnostics.assess_fused_state(timeline))


def _publish_snapshot(
    df: DataFrame, input_path: str, output: str, *settings: object
) -> DataFrame:
    spark = df.sparkSession
    return SnapshotTable(spark, output).publish(
        df, resolve_run_number(spark, output, [input_path], *settings)
    )


def _publish_json_lines(entries: DataFrame, input_path: str, output: str) -> DataFrame:
    spark = entries.sparkSession
    table = SnapshotTable(spark, output, file_format="json")
    return table.publish(
        entries.select("msg_key", "msg_value"),
        resolve_run_number(spark, output, [input_path]),
    )
