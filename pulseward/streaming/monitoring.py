"""Live monitoring of the record topic (``schemas.TOPIC``), and its simpler fallback.

Both jobs order and timestamp records by arrival time, so device clock skew can't reorder
a patient's history. An out-of-order entry, such as a replayed dead letter, is still applied
at its original arrival time: see ``streaming.ordered``.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import (
    alerts,
    diagnostics,
    fusion,
    records,
    silencing,
    tracking,
)
from pulseward.operators.timeline import Timeline
from pulseward.plans.monitoring import MonitoringOutputs
from pulseward.plans.runs import Action
from pulseward.relational import (
    aggregate,
    derive,
    get_latest_per_key,
    project,
    union_by_name,
)
from pulseward.sources.outputs import (
    BATCH_COLUMN,
    AppendOnlyTable,
    Publication,
    ChangelogTable,
)
from pulseward.sources.scratch import materialize_if_large
from pulseward.sources.tables import is_small
from pulseward.streaming.ordered import OrderedStream
from pulseward.streaming.seen import IDENTITY_COLUMN, SeenIdIndex
from pulseward.vocabulary import VITAL_COLUMNS

_EVENT_ORDER_KEY = "struct(event_ts, entry_id)"
_RAW_COLUMNS = ("msg_key", "msg_value", "published_at")
# Maps each alert type to the patient state column that holds its last sent time.
_LAST_SENT_COLUMNS = {
    "MEWS_THRESHOLD": "threshold_sent_micros",
    "TREND_ABNORMAL": "trend_sent_micros",
}


class _RecordTopicStream(OrderedStream):
    """Parse entries into snapshots timestamped by arrival, and quarantine malformed ones with their raw payload."""

    order = ("event_ts", "entry_id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        publish_to: str | None,
        **options: object,
    ):
        super().__init__(spark, output, **options)
        self.outputs = MonitoringOutputs(
            spark, output, publish_to=publish_to, buckets=options["buckets"]
        )
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine")

    def arrivals(self, batch_df: DataFrame) -> DataFrame:
        parsed_df = records.parse_entries(batch_df, device_times=False).where(
            "read_state <> 'empty'"
        )
        snapshots_df = records.to_snapshots(
            parsed_df, "trace_id", "entry_id", "read_state", *_RAW_COLUMNS, units=True
        )
        return derive(snapshots_df, event_ts="published_at")

    def admit(self, input_df: DataFrame, step_id: int) -> DataFrame:
        return input_df.where("read_state = 'ok'").drop("read_state", *_RAW_COLUMNS)

    def side_writes(
        self, input_df: DataFrame, applied_df: DataFrame, step_id: int
    ) -> list[Action]:
        malformed_df = project(
            input_df.where("read_state <> 'ok'"),
            "entry_id",
            *_RAW_COLUMNS,
            reason="read_state",
        )
        return [lambda: self.quarantine.write(malformed_df, step_id)]


class MonitoringStream(_RecordTopicStream):
    """Score each record, track trends and baselines, and publish diagnostics and unsuppressed alerts.

    Messages are deduplicated with no time limit, keeping the first delivery. If an earlier
    delivery arrives out of order, it replaces the one previously kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        publish_to: str | None = None,
        hold_late: bool = False,
        buckets: int | None = None,
        timed: bool = False,
    ):
        super().__init__(
            spark, output, publish_to, hold_late=hold_late, buckets=buckets, timed=timed
        )
        self.decisions = ChangelogTable(spark, f"{output}/decisions", ["message_id"])
        self.seen = SeenIdIndex(spark, f"{output}/state/messages", buckets=buckets)

    def admit(self, input_df: DataFrame, step_id: int) -> DataFrame:
        valid_df = derive(
            super().admit(input_df, step_id), **{IDENTITY_COLUMN: "message_id"}
        )
        return self.store(
            self.seen.first_deliveries(valid_df, step_id, _EVENT_ORDER_KEY).drop(
                IDENTITY_COLUMN
            ),
            "admitted",
        )

    def side_writes(
        self, input_df: DataFrame, applied_df: DataFrame, step_id: int
    ) -> list[Action]:
        seen_ids_df = project(
            applied_df, f"message_id AS {IDENTITY_COLUMN}", *self.keys, *self.order
        )
        return super().side_writes(input_df, applied_df, step_id) + self.seen.writes(
            seen_ids_df, step_id
        )

    def advance(self, df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        timeline = Timeline.of(
            tracking.with_seed_rows(df, state_df, self.keys, VITAL_COLUMNS),
            self.keys,
            self.order,
        )
        assessed_df = materialize_if_large(
            diagnostics.assess(timeline, keep_state=True), "assessed"
        )
        classified_df = derive(
            assessed_df,
            alert_type=f"IF(risk_level = 'STABLE', NULL, {alerts.classify_alert_type()})",
        )
        if state_df is not None:
            stack_args = ", ".join(
                f"'{alert_type}', {column}"
                for alert_type, column in _LAST_SENT_COLUMNS.items()
            )
            state_df = project(
                state_df,
                *self.keys,
                f"stack({len(_LAST_SENT_COLUMNS)}, {stack_args}) AS (alert_type, last_sent_micros)",
            )
        # Stable records raise no alerts, so in large batches they skip the shuffle and fold used for suppression.
        stable_df = (
            None
            if is_small(classified_df)
            else classified_df.where("alert_type IS NULL")
        )
        candidates_df = (
            classified_df
            if stable_df is None
            else classified_df.where("alert_type IS NOT NULL")
        )
        flagged_df = union_by_name(
            silencing.mark(
                silencing.arrange(candidates_df, order=self.order, state=state_df)
            ),
            stable_df,
        )
        sent_micros_expr = "IF(alert_type IS NULL, NULL, sent_micros)"
        return derive(
            flagged_df,
            sent_micros=sent_micros_expr,
            sent="sent AND alert_type IS NOT NULL",
        )

    def states(self, processed_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        vital_state_columns = [f"{column}_state" for column in VITAL_COLUMNS]
        last_sent_exprs = {
            column: f"IF(alert_type = '{alert_type}', sent_micros, NULL)"
            for alert_type, column in _LAST_SENT_COLUMNS.items()
        }
        previous_sent_df = (
            None if state_df is None else state_df.select(*self.keys, *last_sent_exprs)
        )
        merged_df = aggregate(
            union_by_name(
                project(
                    processed_df,
                    *self.keys,
                    *self.order,
                    *vital_state_columns,
                    **last_sent_exprs,
                ),
                previous_sent_df,
            ),
            self.keys,
            event_ts="max(event_ts)",
            entry_id=f"max_by(entry_id, {_EVENT_ORDER_KEY})",
            **{
                column: f"max({column})"
                for column in (*vital_state_columns, *last_sent_exprs)
            },
        )
        return merged_df.where("event_ts IS NOT NULL")

    def publications(self) -> list[Publication]:
        def build_sent_alerts(processed_df: DataFrame) -> DataFrame:
            return alerts.generate_alerts(processed_df.where("sent"), "entry_id")

        def select_decisions(processed_df: DataFrame) -> DataFrame:
            return project(
                processed_df,
                "message_id",
                "trace_id",
                "patient_id",
                "event_ts AS ts",
                "total_score",
                "risk_level",
                "anomaly_count",
                "alert_type",
                trigger_param=f"IF(alert_type IS NULL, NULL, ({alerts.get_primary_cause()}).parameter)",
                alert_sent="sent",
            )

        return [
            *(
                publication.after(build_sent_alerts)
                for publication in self.outputs.of_alerts("entry_id")
            ),
            *self.outputs.of_records("entry_id"),
            Publication.to(self.decisions, select_decisions),
        ]

    def result(self) -> DataFrame:
        return self.decisions.read().drop(BATCH_COLUMN)


class FallbackStream(_RecordTopicStream):
    """Forward-fill each patient's vitals and score them once the required ones are present, without trends or alerts."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        publish_to: str | None = None,
        hold_late: bool = False,
        buckets: int | None = None,
    ):
        super().__init__(
            spark, output, publish_to, hold_late=hold_late, buckets=buckets
        )
        self.scores = ChangelogTable(spark, f"{output}/scores", ["entry_id"])

    def advance(self, df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        readings_df = derive(
            fusion.with_origins(df), readings=f"struct({', '.join(VITAL_COLUMNS)})"
        )
        # Add each patient's stored values as a seed row with a null arrival time, which sorts first.
        seeded_df = union_by_name(
            readings_df, None if state_df is None else state_df.drop(*self.order)
        )
        timeline = Timeline.of(seeded_df, self.keys, self.order, distinct=True)
        return (
            fusion.forward_fill(timeline, *fusion.ORIGIN_COLUMNS)
            .where("entry_id IS NOT NULL")
            .result()
        )

    def as_admitted(self, processed_df: DataFrame) -> DataFrame:
        return derive(
            processed_df, **{column: f"readings.{column}" for column in VITAL_COLUMNS}
        )

    def states(self, processed_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        vitals_df = project(
            processed_df,
            *self.keys,
            *self.order,
            *VITAL_COLUMNS,
            *fusion.ORIGIN_COLUMNS,
        )
        return get_latest_per_key(vitals_df, self.keys, _EVENT_ORDER_KEY)

    def publications(self) -> list[Publication]:
        def assess_complete_records(processed_df: DataFrame) -> DataFrame:
            return diagnostics.assess_without_history(
                fusion.with_origin_metadata(
                    processed_df.where(fusion.HAS_REQUIRED_VITALS)
                )
            )

        def select_scores(df: DataFrame) -> DataFrame:
            return project(
                df,
                "entry_id",
                *self.keys,
                "event_ts AS ts",
                *VITAL_COLUMNS,
                "total_score",
                "risk_level",
            )

        publications = [
            *self.outputs.of_records("entry_id"),
            Publication.to(self.scores, select_scores),
        ]
        return [
            publication.after(assess_complete_records) for publication in publications
        ]

    def result(self) -> DataFrame:
        return self.scores.read().drop(BATCH_COLUMN)
