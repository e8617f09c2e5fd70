"""Helpers for replaying tables through streaming jobs in micro-batches and injecting failures."""

import os
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from pulseward import schemas
from pulseward.plans.runs import run_concurrently
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import read_table, stream_parquet, table_path
from pulseward.streaming.alerts import AlertReminderStream, AlertSilencingStream
from pulseward.streaming.boards import LiveBoard, PointsWithScore
from pulseward.streaming.collector import CollectorCounters, CollectorStream
from pulseward.streaming.devices import DeviceHealth, DeviceStatus, SignalLoss
from pulseward.streaming.intake import DiagnosisIntake
from pulseward.streaming.job import ClockedJob
from pulseward.streaming.monitoring import FallbackStream, MonitoringStream
from pulseward.streaming.records import (
    LateRecordSplit,
    RecordDeduplicationStream,
    WindowFusion,
)
from pulseward.streaming.sessions import SessionFusion
from tests import awkward_tables


class _AlertSilencingWithCounts(AlertSilencingStream):
    result = AlertSilencingStream.tally


class ReplayCase(NamedTuple):
    """A job, its input tables, and the sort columns for their typical arrival order (unordered if empty)."""

    job: type
    tables: tuple[str, ...]
    order: tuple[str, ...] = ()


REPLAY_CASES = {
    "monitoring_stream_job": ReplayCase(
        MonitoringStream, ("record_topic",), ("published_at", "entry_id")
    ),
    "bridge_stream_job": ReplayCase(
        FallbackStream, ("record_topic",), ("published_at", "entry_id")
    ),
    "device_health_stream_job": ReplayCase(DeviceHealth, ("device_events",)),
    "signal_loss_stream": ReplayCase(SignalLoss, ("device_events",)),
    "device_status_stream": ReplayCase(DeviceStatus, ("device_events",)),
    "points_with_score_stream": ReplayCase(
        PointsWithScore, ("vital_points", "mews_points")
    ),
    "live_board_stream": ReplayCase(LiveBoard, ("vital_points", "mews_points")),
    "collector_stream_job": ReplayCase(CollectorStream, ("device_frames",)),
    "collector_counters_stream": ReplayCase(CollectorCounters, ("device_frames",)),
    "redelivery_merge_stream": ReplayCase(RecordDeduplicationStream, ("record_topic",)),
    "late_records_stream": ReplayCase(
        LateRecordSplit, ("vital_records",), ("published_at", "message_id")
    ),
    "fuse_tumbling_stream": ReplayCase(WindowFusion, ("vital_records",)),
    "alert_renotify_stream": ReplayCase(
        AlertReminderStream, ("alert_events",), ("ts", "alert_id")
    ),
    "silence_expiry_stream": ReplayCase(
        _AlertSilencingWithCounts, ("alert_events",), ("ts", "alert_id")
    ),
    "fuse_sessions_stream": ReplayCase(SessionFusion, ("vital_records",)),
    "diagnosis_intake_stream": ReplayCase(DiagnosisIntake, ("topic_entries",)),
}
JOURNALED_JOBS = [
    "device_health_stream_job",
    "signal_loss_stream",
    "device_status_stream",
    "points_with_score_stream",
]


class ReplayHarness:
    """Replay tables through a job as Parquet part files, creating a new job instance for each run."""

    def __init__(self, spark, source, workdir, case, parts=3, **options):
        self.spark = spark
        self.workdir = workdir
        self.case = case
        self.parts = parts
        self.options = options
        self.tables = {
            name: pq.read_table(table_path(source, name)) for name in case.tables
        }
        if case.order:
            sort_keys = [(name, "ascending") for name in case.order]
            self.tables = {
                name: table.sort_by(sort_keys) for name, table in self.tables.items()
            }
        if issubclass(case.job, ClockedJob):
            options["as_of"] = REPORT_TIME
        if case.job is SignalLoss:
            options["device_types"] = read_table(spark, source, "device_types")

    def deliver(self, part):
        for name, table in self.tables.items():
            rows_per_part = table.num_rows // self.parts + 1
            path = self.workdir / name / f"{part}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(table.slice(part * rows_per_part, rows_per_part), path)
            os.utime(path, (1000 + part, 1000 + part))

    def job(self):
        return self.case.job(self.spark, str(self.workdir / "output"), **self.options)

    def run(self, job=None):
        streams = (
            stream_parquet(
                self.spark, str(self.workdir / name), schemas.TABLES[name], 1
            )
            for name in self.tables
        )
        return (job or self.job()).drain(*streams)

    def run_all(self):
        for part in range(self.parts):
            self.deliver(part)
        return self.run()


def inject_crash(job):
    """Patch a job to fail in its next micro-batch after running all writes except the first, or its only write."""
    original_compute = job.compute

    def compute_and_crash(batch_df, batch_id):
        writes = original_compute(batch_df, batch_id)
        for write in writes[1:] or writes:
            write()
        raise RuntimeError("power cut")

    job.compute = compute_and_crash
    return job


def run_batch(job, table_name, rows, batch_id):
    """Run a job on one micro-batch of a table's rows without starting a streaming query."""
    batch_df = job.spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(awkward_tables.SCHEMAS[table_name]))
    )
    run_concurrently(job.spark, *job.compute(job.prepare(batch_df), batch_id))
