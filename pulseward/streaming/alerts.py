"""Streaming suppression of repeated alerts (``schemas.ALERT_EVENTS``), with state only for active silence windows."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import SECOND, add_micros
from pulseward.operators import documents, silencing
from pulseward.relational import aggregate, left_join_null_safe, derive, project
from pulseward.sources.outputs import Publication
from pulseward.sources.topics import Topic
from pulseward.streaming.ordered import StateEvictingStream
from pulseward.vocabulary import SILENCE_SECONDS

_SILENCE_MICROS = SILENCE_SECONDS * SECOND


class AlertSilencingStream(StateEvictingStream):
    """Sends at most one alert per patient and type every 30 seconds, and evicts state when a silence window expires."""

    keys, order = silencing.ALERT_TYPE_KEY, silencing.ALERT_ORDER
    _due_micros = f"last_sent_micros + {_SILENCE_MICROS}"
    _marks: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        hold_late: bool = False,
        buckets: int | None = None,
    ):
        super().__init__(spark, output, hold_late=hold_late, buckets=buckets)
        self.sent = Topic(spark, f"{output}/sent")
        self._headers = ("alert_id", *self.keys, "ts", "severity", *self._marks)

    def advance(self, batch_df: DataFrame, state: DataFrame | None) -> DataFrame:
        if state is not None:
            state = state.drop(*self.order, "due_at")
        mark_alerts = silencing.mark_reminders if self._marks else silencing.mark
        return mark_alerts(silencing.arrange(batch_df, self.keys, state=state)).drop(
            "last_raised_micros"
        )

    def states(self, processed_df: DataFrame, state: DataFrame | None) -> DataFrame:
        final_state = silencing.get_final_state(
            processed_df, self.keys, alert_id="max_by(alert_id, struct(ts, alert_id))"
        )
        return derive(
            final_state,
            ts="timestamp_micros(last_raised_micros)",
            due_at=f"timestamp_micros({self._due_micros})",
        )

    def publications(self) -> list[Publication]:
        return [
            Publication.to(
                self.sent,
                lambda processed_df: documents.alert_entries(
                    processed_df.where("sent"), *self._headers
                ),
            )
        ]

    def result(self) -> DataFrame:
        return self.sent.read().select(*self._headers)

    def tally(self) -> DataFrame:
        """Summarize each key's sent and dropped alerts, evicted silence windows and active silence window.

        Days removed by retention are excluded.
        """
        expiry_expr = add_micros("ts", _SILENCE_MICROS)
        active_silences = project(self.state.read(), *self.keys, held_until="due_at")
        counts = aggregate(
            self.journal.read(),
            self.keys,
            started="count_if(sent)",
            dropped="count_if(NOT sent)",
            last_released_ts=f"max({expiry_expr}) FILTER (WHERE sent AND unix_micros({expiry_expr}) <= {self.state.clock()})",
        )
        return project(
            left_join_null_safe(counts, active_silences, self.keys),
            *self.keys,
            "started AS sent",
            "dropped",
            "greatest(started - int(held_until IS NOT NULL), 0) AS released",
            "last_released_ts",
            "held_until",
        )


class AlertReminderStream(AlertSilencingStream):
    """Silences alerts per patient, type and trigger parameter, and flags reminders while the condition persists."""

    keys = (*silencing.ALERT_TYPE_KEY, "trigger_param")
    # An alert raised exactly one silence window after the previous one still counts as a reminder.
    _due_micros = f"last_raised_micros + {_SILENCE_MICROS + 1}"
    _marks = ("updated",)
