"""Device monitoring jobs over the device event stream (``schemas.DEVICE_EVENTS``).

Events may be duplicated or arrive out of order. Each batch is processed together with the journal rows
it can affect, so a late event corrects earlier output.
"""

from abc import abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.sql import to_epoch_micros, literal
from pulseward.functions.times import SECOND, floor_timestamp, add_micros, to_utc_date
from pulseward.operators import alerts, devices, documents
from pulseward.operators.messages import MESSAGE_TYPES
from pulseward.operators.timeline import Timeline, attach_salted, latest
from pulseward.plans.runs import Action
from pulseward.relational import (
    aggregate,
    derive,
    get_latest_per_key,
    project,
    union_by_name,
)
from pulseward.sources.outputs import AppendOnlyTable, compute_changelog
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import ClockedJob
from pulseward.streaming.journal import Journal, JournaledStream
from pulseward.streaming.timers import TimerStore
from pulseward.streaming.trimming import HISTORY_DAYS
from pulseward.vocabulary import UNKNOWN

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def _open_event_journal(
    spark: SparkSession, output: str, buckets: int | None
) -> Journal:
    return Journal(
        spark,
        f"{output}/state/events",
        "device_id",
        "event_kind",
        ["event_id"],
        buckets,
    )


class DeviceStatus(JournaledStream):
    """Maintains each device's status since its latest login: online flag, last data timestamp and message count."""

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        self.table = MergeOnReadTable(
            spark, f"{output}/status", ["device_id"], buckets=buckets
        )
        self.journal = _open_event_journal(spark, output, buckets)

    def prepare(self, events: DataFrame) -> DataFrame:
        return devices.usable(events).drop("device_type")

    def apply(self, events: DataFrame, batch_id: int) -> list[Action]:
        context = self.store(self.journal.context(events, batch_id), "context")
        return [lambda: self.table.upsert(self._statuses(context, batch_id), batch_id)]

    def result(self) -> DataFrame:
        return self.table.read()

    def _statuses(self, context: DataFrame, batch_id: int) -> DataFrame:
        """Compute device statuses. A new login counts all later messages; a known one adds new messages to its stored count."""
        timeline = Timeline.of(
            context, ["device_id"], devices.EVENT_ORDER, version="seen"
        )
        with_login = timeline.scan(
            login=latest(
                "IF(event_kind = 'auth', struct(ts, event_id, patient_id, seen), NULL)"
            )
        )
        sessions = aggregate(
            with_login.where("login IS NOT NULL").rows,
            ["device_id", "login"],
            online="bool_and(event_kind <> 'disconnect')",
            last_data_at="max(ts) FILTER (WHERE event_kind <> 'disconnect')",
            counted="count_if(event_kind = 'vitals' AND NOT (seen AND login.seen))",
        )
        latest_sessions = get_latest_per_key(sessions, ["device_id"], "login")
        stored_statuses = self.table.lookup(
            context.select("device_id"), before=batch_id
        )
        if stored_statuses is not None:
            latest_sessions = derive(
                latest_sessions.join(
                    stored_statuses.select("device_id", "data_count"),
                    "device_id",
                    "left",
                ),
                counted="counted + IF(login.seen, data_count, 0)",
            )
        return project(
            latest_sessions,
            "device_id",
            "coalesce(login.patient_id, '') AS patient_id",
            "online",
            "login.ts AS connected_at",
            "last_data_at",
            "counted AS data_count",
        )


class _InactivityMonitor(ClockedJob, JournaledStream):
    """Reports inactivity gaps, keyed by the preceding event, and retracts those that a late event fills.

    Each device has a timer that fires when its inactivity must be reported, which detects devices that
    never send again. A batch therefore processes only devices with new events or expired timers.
    Only changes are written, both to the ``alerts`` topic (keyed by patient) and to ``table``.
    """

    interval = f"{devices.HEALTH_CHECK_INTERVAL_SECONDS} seconds"
    kinds = MESSAGE_TYPES

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        as_of: datetime | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, output, as_of)
        self.alerts = AppendOnlyTable(spark, f"{output}/alerts")
        self.table = MergeOnReadTable(
            spark,
            f"{output}/silences",
            ["device_id", "event_id"],
            to_utc_date("ts"),
            buckets=buckets,
        )
        self.timers = TimerStore(
            spark,
            f"{output}/state/timers",
            ["device_id"],
            slot_seconds=30,
            buckets=buckets,
        )
        self.journal = _open_event_journal(spark, output, buckets)

    @abstractmethod
    def silences(self, events: DataFrame, now: datetime) -> DataFrame:
        """Return the inactivity gaps in ``events``, with the ``device_id``, ``ts`` and ``event_id`` of their start."""

    @abstractmethod
    def next_report(self, now: datetime) -> str:
        """Return SQL for when a gap's report next changes after ``now``, or null if never. Applied to gaps as of ``_MAX_TIMESTAMP``."""

    @abstractmethod
    def entries(self, changes: DataFrame) -> DataFrame:
        """Build the topic entries that report or retract inactivity gaps."""

    def prepare(self, events: DataFrame) -> DataFrame:
        return devices.usable(events, self.kinds)

    def trim(self, as_of: datetime, keep_days: int = HISTORY_DAYS) -> None:
        # Pending timers need every event that the job's own clock hasn't passed yet.
        clock = datetime.fromtimestamp((self.timers.clock() or 0) // SECOND, UTC)
        super().trim(min(as_of.astimezone(UTC), clock), keep_days)

    def apply(self, events: DataFrame, batch_id: int) -> list[Action]:
        now = self.time_of(batch_id)
        timers_to_clear = devices_to_recheck = self.timers.due(
            to_epoch_micros(now), batch_id
        )
        if timers_to_clear is not None:
            timers_to_clear = union_by_name(
                timers_to_clear,
                self.timers.lookup(events.select("device_id"), before=batch_id),
            )
            devices_to_recheck = project(
                timers_to_clear, "device_id", ts=add_micros("ts", 1)
            )
        context = self.store(
            self.journal.context(events, batch_id, devices_to_recheck), "context"
        )
        # The context is incomplete before a device's last lead-in event.
        lower_bounds = aggregate(
            context.where("lead_in"), ["device_id"], since="max(struct(ts, event_id))"
        )

        def filter_to_recomputed_range(gaps: DataFrame) -> DataFrame:
            joined_df = attach_salted(gaps, lower_bounds, ["device_id"], ["event_id"])
            return joined_df.where("(struct(ts, event_id) < since) IS NOT TRUE").drop(
                "since"
            )

        detected_gaps = filter_to_recomputed_range(self.silences(context, now))
        stored_gaps = self.table.lookup(
            project(context.where("seen"), "device_id", part=to_utc_date("ts")),
            before=batch_id,
        )
        changes = compute_changelog(
            (
                detected_gaps.limit(0)
                if stored_gaps is None
                else filter_to_recomputed_range(stored_gaps)
            ),
            detected_gaps,
            self.table.keys,
        )
        changes = self.store(derive(changes, withdrawn="withdrawn IS TRUE"), "changes")

        def set_timers() -> None:
            projected_gaps = derive(
                filter_to_recomputed_range(self.silences(context, _MAX_TIMESTAMP)),
                due_at=self.next_report(now),
            )
            new_timers = aggregate(
                projected_gaps.where("due_at IS NOT NULL"),
                ["device_id"],
                due_at="min(due_at)",
                ts="min(ts)",
            )
            self.timers.advance(
                to_epoch_micros(now), batch_id, new_timers, timers_to_clear
            )

        return [
            lambda: self.alerts.write(
                derive(
                    self.entries(changes), entry_id=f"xxhash64(event_id, {batch_id})"
                ),
                batch_id,
            ),
            lambda: self.table.upsert(changes, batch_id),
            set_timers,
        ]


class DeviceHealth(_InactivityMonitor):
    """Runs a health check every ten seconds and warns about connected devices that are idle."""

    def silences(self, events: DataFrame, now: datetime) -> DataFrame:
        return devices.detect_idle_warnings(events, now)

    def next_report(self, now: datetime) -> str:
        interval_micros = devices.HEALTH_CHECK_INTERVAL_SECONDS * SECOND
        next_check_expr = f"greatest(first_warning_ts, {add_micros(floor_timestamp(literal(now), interval_micros), interval_micros)})"
        return f"IF({next_check_expr} <= last_warning_ts, {next_check_expr}, NULL)"

    def entries(self, changes: DataFrame) -> DataFrame:
        return documents.with_topic_columns(
            changes,
            key=f"coalesce(patient_id, '{UNKNOWN}')",
            ts="ts",
            identity=("event_id",),
        )

    def result(self) -> DataFrame:
        return project(
            self.table.read(),
            "device_id",
            "ts AS last_activity_ts",
            "patient_id",
            "first_warning_ts",
            "last_warning_ts",
            "warnings",
        )


class SignalLoss(_InactivityMonitor):
    """Raises an alert when a device is inactive for more than twice the reporting period of its device type."""

    kinds = ("vitals", "disconnect")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        device_types: DataFrame,
        as_of: datetime | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, output, as_of, buckets)
        self._device_types = device_types

    def silences(self, events: DataFrame, now: datetime) -> DataFrame:
        return devices.detect_signal_losses(events, self._device_types, now)

    def next_report(self, now: datetime) -> str:
        return f"IF(next_event_ts IS NULL AND alert_ts >= {literal(now)}, {add_micros('alert_ts', 1)}, NULL)"

    def entries(self, changes: DataFrame) -> DataFrame:
        return documents.alert_entries(
            alerts.build_signal_loss_alerts(changes),
            "event_id",
            "next_event_ts",
            "withdrawn",
        )

    def result(self) -> DataFrame:
        return project(
            self.table.read(),
            "event_id",
            "device_id",
            "device_type",
            "patient_id",
            "alert_ts",
            "next_event_ts",
            "severity",
        )
