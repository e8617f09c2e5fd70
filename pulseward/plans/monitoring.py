"""Monitoring batch jobs: a backfill from the record archive, and an end-to-end pipeline from raw messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.clinical import classify_risk_level
from pulseward.functions.row_keys import parse_key_timestamp
from pulseward.functions.times import to_utc_date
from pulseward.operators import (
    alerts,
    diagnostics,
    documents,
    messages,
    points,
    records,
    silencing,
    wide,
)
from pulseward.operators.timeline import Timeline
from pulseward.plans.collector import CollectorOutputs
from pulseward.plans.runs import run_concurrently, is_batch_output, resolve_run_number
from pulseward.plans.stores import wide_alerts_table, open_wide_vitals_table
from pulseward.relational import aggregate, derive, project
from pulseward.sources.outputs import (
    AppendOnlyTable,
    Publication,
    ChangelogTable,
    SnapshotTable,
    View,
)
from pulseward.sources.scratch import materialize, scratch_scope
from pulseward.sources.stores import MergeOnReadTable
from pulseward.sources.tables import read_parquet
from pulseward.sources.topics import ENTRY_KEY, Topic
from pulseward.vocabulary import VITAL_COLUMNS

# Topics consumed by downstream diagnosis systems.
DIAGNOSTIC_TOPIC = "ai.diagnostic.input"
ALERT_TOPIC = "ai.alerts"


class MonitoringOutputs:
    """The monitoring pipeline's sinks: two topics, two time series and two wide tables.

    The time series have the same columns as the stored tables, with the batch ID as ``write_id``, so the
    history and board operators can read them directly. ``by_day`` partitions every output by UTC date.
    A streaming job appends to its outputs and can update them, and also publishes both topics to the Kafka
    servers in ``publish_to``. A batch job overwrites its outputs on each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        by_day: bool = False,
        publish_to: str | None = None,
        buckets: int | None = None,
    ):
        self._by_day = by_day
        self._recomputed = is_batch_output(spark, root)

        def open_table(
            table_cls: type[AppendOnlyTable], name: str, *args: object
        ) -> AppendOnlyTable:
            table_cls, args = (
                (SnapshotTable, ()) if self._recomputed else (table_cls, args)
            )
            return table_cls(
                spark,
                f"{root}/{name}",
                *args,
                partition_by=["event_date"] if by_day else [],
            )

        self.diagnostics = open_table(Topic, DIAGNOSTIC_TOPIC, publish_to)
        self.alerts = open_table(Topic, ALERT_TOPIC, publish_to)
        self.vital_points = open_table(ChangelogTable, "vital_points", points.POINT_KEY)
        self.mews_points = open_table(ChangelogTable, "mews_points", points.SCORE_KEY)
        self.wide_vitals = open_wide_vitals_table(spark, f"{root}/wide_vitals", buckets)
        self.wide_alerts = wide_alerts_table(spark, f"{root}/wide_alerts", buckets)

    def of_records(self, later: str) -> list[Publication]:
        """Return the diagnostic, point, score and wide-row publications for assessed records.

        ``later`` is the tiebreaker for equal timestamps.
        """

        def build_score_points(assessed: DataFrame) -> DataFrame:
            return points.to_score_points(
                derive(assessed, risk_level=classify_risk_level("total_score")), later
            )

        return [
            self.diagnostic_topic(later),
            self._series(
                self.vital_points,
                points.POINT_KEY,
                partial(points.reading_points, later=later),
            ),
            self._series(self.mews_points, points.SCORE_KEY, build_score_points),
            self._wide(self.wide_vitals, partial(wide.vitals_cells, later=later)),
        ]

    def of_alerts(self, later: str) -> list[Publication]:
        """Return the document and wide-row publications for sent alerts."""
        return [
            self.alert_topic(),
            self._wide(self.wide_alerts, partial(wide.alert_cells, later=later)),
        ]

    def diagnostic_topic(self, id_column: str) -> Publication:
        """Return a publication with one diagnostic document per assessed row, uniquely identified by ``id_column``."""
        return self._topic(
            self.diagnostics,
            partial(documents.diagnostic_entries, entry_id=f"xxhash64({id_column})"),
        )

    def alert_topic(self) -> Publication:
        """Return a publication with one document per sent alert."""
        return self._topic(self.alerts, documents.alert_entries)

    def _topic(self, table: AppendOnlyTable, view: View) -> Publication:
        return Publication(
            ENTRY_KEY,
            view,
            lambda df, batch_id: table.write(self._dated(df, "published_at"), batch_id),
        )

    def _series(
        self, table: AppendOnlyTable, keys: tuple[str, ...], view: View
    ) -> Publication:
        def write(df: DataFrame, batch_id: int) -> None:
            table.write(
                self._dated(derive(df, write_id=f"{batch_id}L"), "ts"), batch_id
            )

        return Publication(keys, view, write)

    def _wide(self, table: MergeOnReadTable, view: View) -> Publication:
        write = table.overwrite if self._recomputed else table.upsert
        return Publication(
            table.keys,
            view,
            lambda df, batch_id: write(
                self._dated(df, parse_key_timestamp("row_key")), batch_id
            ),
        )

    def _dated(self, df: DataFrame, ts_expr: str) -> DataFrame:
        return derive(df, event_date=to_utc_date(ts_expr)) if self._by_day else df


def backfill(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Recompute all monitoring outputs from archived records in event time, and write them partitioned by day.

    Returns a summary of the output per patient and day, which is also written to ``report``.
    """
    run = resolve_run_number(spark, output, [archive])
    outputs = MonitoringOutputs(spark, output, by_day=True)
    report_table = SnapshotTable(spark, f"{output}/report")
    with scratch_scope():
        timeline = records.build_snapshot_timeline(
            read_parquet(spark, archive, schemas.VITAL_RECORDS), "trace_id", units=True
        )
        assessed = materialize(diagnostics.assess(timeline), "assessed")

        def write_alerts_and_report() -> None:
            sent_alerts = silencing.sent_alerts(
                alerts.generate_alerts(assessed), order=("ts", "message_id")
            )
            sent_alerts = materialize(sent_alerts, "sent")
            run_concurrently(
                spark,
                *(
                    partial(publication.add, sent_alerts, run)
                    for publication in outputs.of_alerts("message_id")
                ),
                lambda: report_table.write(
                    _build_daily_report(assessed, sent_alerts), run
                ),
            )

        write_actions = (
            partial(publication.add, assessed, run)
            for publication in outputs.of_records("message_id")
        )
        run_concurrently(spark, write_alerts_and_report, *write_actions)
    return report_table.read_batch(run)


def devices_to_alerts(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Run raw device messages through the collector and monitoring stages and return the sent alerts.

    Writes the record, dead-letter, diagnostic and alert topics, propagating each message's trace ID to all of them.
    """
    run = resolve_run_number(spark, output, [frames])
    collector_outputs = CollectorOutputs(spark, output)
    monitoring_outputs = MonitoringOutputs(spark, output)
    sent_alerts_table = SnapshotTable(spark, f"{output}/sent_alerts")
    with scratch_scope():
        routed = messages.route(
            read_parquet(spark, frames, schemas.DEVICE_FRAMES), ["frame_id"]
        )
        routed = materialize(
            derive(routed, payload="IF(verdict = 'ok', NULL, payload)"), "standardized"
        )

        def run_monitoring() -> None:
            # Use the message-level timestamp, which is available even when a message has no observations.
            valid_records = derive(
                routed.where("dlq_reason IS NULL"),
                message_ts="coalesce(event_ts, received_at)",
            )
            snapshots = records.to_snapshots(
                valid_records, "trace_id", "frame_id", "message_ts", units=True
            )
            timeline = Timeline.of(
                derive(snapshots, event_ts="message_ts"),
                ["patient_id"],
                ["event_ts", "frame_id"],
            )
            assessed = materialize(diagnostics.assess(timeline), "assessed")
            sent_alerts = silencing.sent_alerts(
                alerts.generate_alerts(assessed, "frame_id"), order=("ts", "frame_id")
            )
            run_concurrently(
                spark,
                lambda: monitoring_outputs.alert_topic().add(
                    sent_alerts_table.publish(sent_alerts, run), run
                ),
                lambda: monitoring_outputs.diagnostic_topic("frame_id").add(
                    assessed, run
                ),
            )

        run_concurrently(
            spark,
            run_monitoring,
            lambda: collector_outputs.write(routed, ("frame_id",), run),
        )
    return sent_alerts_table.read_batch(run)


def _build_daily_report(assessed: DataFrame, sent_alerts: DataFrame) -> DataFrame:
    reading_count_expr = " + ".join(f"count({column})" for column in VITAL_COLUMNS)
    daily_stats = aggregate(
        assessed,
        ["patient_id", f"{to_utc_date('event_ts')} AS event_date"],
        records="count(*)",
        readings=reading_count_expr,
        wide_row_count="count(DISTINCT unix_seconds(event_ts))",
        max_score="max(total_score)",
        anomalies="sum(anomaly_count)",
        alerts_raised="count_if(risk_level <> 'STABLE')",
    )
    alert_counts = aggregate(
        sent_alerts,
        ["patient_id", f"{to_utc_date('ts')} AS event_date"],
        alerts_sent="count(*)",
    )
    return project(
        daily_stats.join(alert_counts, ["patient_id", "event_date"], "left"),
        *daily_stats.columns,
        alerts_sent="coalesce(alerts_sent, 0)",
    )
