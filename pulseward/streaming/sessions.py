"""Incremental per-patient sessionization of a record stream that may arrive out of order.

Spark's ``session_window`` requires a watermark, which drops late records, and merges a patient's sessions
in a single task. This job instead merges each batch's records with the stored sessions they may overlap, as
intervals on a timeline, so a record that arrives days late still joins its session or bridges two sessions.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import to_utc_date
from pulseward.operators import fusion, records, scoring
from pulseward.operators.timeline import attach_salted
from pulseward.plans.runs import Action
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.outputs import ChangelogTable, compute_changelog
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.seen import IDENTITY_COLUMN, SeenIdIndex
from pulseward.vocabulary import VITAL_COLUMNS

_SESSION_KEYS = ["patient_id", "session_start"]


class SessionFusion(StreamJob):
    """Maintains each patient's fused and scored sessions, merging two when a late record bridges them.

    ``changes`` emits every new or updated session, and retracts a session that was merged into another or
    whose start time moved earlier. Redelivered records are deduplicated.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        # Partition by end date so the sessions that recent records can overlap are in the latest partition.
        end_date = to_utc_date("session_end")
        start_date = to_utc_date("session_start")
        self.table = MergeOnReadTable(
            spark,
            f"{output}/sessions",
            ["patient_id", "session_end"],
            end_date,
            buckets=buckets,
        )
        self.changes = ChangelogTable(spark, f"{output}/changes", _SESSION_KEYS)
        # Store one row per device, because the placeholder patient's sessions have an unbounded number of devices.
        self._devices = MergeOnReadTable(
            spark,
            f"{output}/state/devices",
            [*_SESSION_KEYS, "device_id"],
            start_date,
            buckets=buckets,
        )
        self._seen = SeenIdIndex(spark, f"{output}/state/messages", buckets=buckets)

    def compute(self, df: DataFrame, batch_id: int) -> list[Action]:
        snapshots_df = self.store(
            derive(records.to_snapshots(df), **{IDENTITY_COLUMN: "message_id"})
        )
        new_df = self.store(self._seen.unseen(snapshots_df, batch_id), "new")
        partials_df = fusion.to_partial_sessions(new_df)
        merged_df = self.store(
            fusion.assign_merged_sessions(
                union_by_name(partials_df, self._within_reach(partials_df, batch_id))
            ),
            "joined",
        )
        # Rows without a message ID are previously stored sessions, not records from this batch.
        replaced_df = merged_df.where("message_id IS NULL")

        stored_devices_df = self._devices_of(replaced_df, batch_id)
        devices_df = project(
            union_by_name(merged_df, stored_devices_df),
            "patient_id",
            "merged_start AS session_start",
            "device_id",
        )
        devices_df = devices_df.where("device_id IS NOT NULL").distinct()
        sessions_df = self.store(
            fusion.aggregate_sessions(merged_df, devices_df), "sessions"
        )

        def get_changes(
            before_df: DataFrame | None, after_df: DataFrame, keys: list[str]
        ) -> DataFrame:
            return (
                after_df
                if stored_devices_df is None
                else compute_changelog(before_df, after_df, keys)
            )

        def upsert_sessions() -> None:
            max_days_expr = f"max(date_diff({to_utc_date('session_end')}, {to_utc_date('session_start')}))"
            longest_days = max(
                sessions_df.selectExpr(max_days_expr).first()[0] or 0,
                self._longest_days(batch_id),
            )
            self.table.upsert(
                get_changes(replaced_df, sessions_df, self.table.keys),
                batch_id,
                longest_days=longest_days,
            )

        return [
            lambda: self.changes.write(
                get_changes(
                    stored_devices_df and _score_sessions(replaced_df),
                    _score_sessions(sessions_df),
                    _SESSION_KEYS,
                ),
                batch_id,
            ),
            upsert_sessions,
            lambda: self._devices.upsert(
                get_changes(stored_devices_df, devices_df, self._devices.keys), batch_id
            ),
            *self._seen.writes(new_df.select(IDENTITY_COLUMN), batch_id),
        ]

    def result(self) -> DataFrame:
        return _score_sessions(self.table.read())

    def _longest_days(self, batch_id: int) -> int:
        """Return the most date boundaries any stored session crosses, which bounds the partitions to search."""
        return self.table.notes(batch_id).get("longest_days", 0)

    def _within_reach(self, partials_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return stored sessions overlapping each patient's range of new records, pruned by those records' dates."""
        if not self.table.versions(batch_id):
            return None
        max_end_date = (
            f"date_add({to_utc_date('session_end')}, {self._longest_days(batch_id)})"
        )
        lookup_keys_df = project(
            partials_df,
            "patient_id",
            part=f"explode(sequence({to_utc_date('session_start')}, {max_end_date}))",
        )
        min_start_micros = (
            partials_df.selectExpr("unix_micros(min(session_start))").first()[0] or 0
        )
        stored_df = self.table.lookup(
            lookup_keys_df,
            before=batch_id,
            where=f"session_end >= timestamp_micros({min_start_micros}L)",
        )
        time_ranges_df = aggregate(
            partials_df,
            ["patient_id"],
            first_ts="min(session_start)",
            reach="max(session_end)",
        )
        candidates_df = attach_salted(
            stored_df, time_ranges_df, ["patient_id"], ["session_end"]
        )
        return candidates_df.where(
            "session_end >= first_ts AND session_start <= reach"
        ).select(stored_df.columns)

    def _devices_of(self, sessions_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the stored devices for the given sessions, each with its session's ``merged_start``."""
        stored_df = self._devices.lookup(
            project(sessions_df, "patient_id", part=to_utc_date("session_start")),
            before=batch_id,
        )
        if stored_df is None:
            return None
        joined_df = attach_salted(
            stored_df,
            sessions_df.select(*_SESSION_KEYS, "merged_start"),
            _SESSION_KEYS,
            ["device_id"],
        )
        return joined_df.where("merged_start IS NOT NULL")


def _score_sessions(sessions_df: DataFrame) -> DataFrame:
    values_df = derive(
        sessions_df, **{column: f"{column}.value" for column in VITAL_COLUMNS}
    )
    summary_columns = ("session_end", "records", "devices")
    return project(
        scoring.score(values_df),
        *_SESSION_KEYS,
        *summary_columns,
        *VITAL_COLUMNS,
        "total_score",
        "risk_level",
    )
