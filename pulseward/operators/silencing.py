"""Throttle alert storms: after an alert is sent, alerts with the same key are suppressed for a silence window.

The window starts at the last alert *sent*, not the last one raised, so each decision depends on the
previous one and can't be expressed with ``lag``. It is a fold whose state is a single timestamp.

Hot keys are still processed in parallel. A window carried into a slice can only end near the slice's
start, so each slice builds a transition table mapping each candidate first alert to the last alert it
would then send. Chaining these small tables gives every slice its initial state.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pulseward.functions.times import SECOND
from pulseward.operators.timeline import (
    IS_FIRST_COLUMN,
    SLICE_COLUMN,
    Batch,
    Timeline,
    attach_salted,
    previous_non_null,
)
from pulseward.relational import aggregate, project
from pulseward.vocabulary import SILENCE_SECONDS

ALERT_TYPE_KEY = ("patient_id", "alert_type")
ALERT_ORDER = ("ts", "alert_id")

_DECISION_SCHEMA = "sent boolean, sent_micros bigint"


def arrange(
    alerts: DataFrame,
    keys: Sequence[str] = ALERT_TYPE_KEY,
    order: Sequence[str] = ALERT_ORDER,
    state: DataFrame | None = None,
) -> Timeline:
    """Build a timeline of deduplicated alerts. The first ``order`` column must be the timestamp.

    ``state``, from :func:`get_final_state`, carries over the silence windows of earlier alerts.
    """
    seeded_df = alerts if state is None else attach_salted(alerts, state, keys, order)
    return Timeline.of(seeded_df, keys, order, distinct=True)


def mark(line: Timeline, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Add the ``sent`` flag and ``sent_micros``, the send time of this alert or of the one that suppressed it."""
    silence = seconds * SECOND
    line = line.derive(
        _at=f"unix_micros({line.order[0]})",
        _seed=_column_or_null(line, "last_sent_micros"),
    )
    if line.is_sliced:
        seeded_df = line.rows.join(
            broadcast(_compute_slice_seeds(line, silence)), SLICE_COLUMN, "left"
        )
        line = line.with_rows(seeded_df).derive(_seed="coalesce(_slice_seed, _seed)")
    marked_timeline = line.fold(
        partial(_throttle_batches, silence, "_at"), ["_seed", "_at"], _DECISION_SCHEMA
    )
    return marked_timeline.result().drop(
        "_at", "_seed", "_slice_seed", "last_sent_micros"
    )


def mark_reminders(line: Timeline, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Apply :func:`mark` and add ``updated``: whether the previous alert, sent or not, was at most ``seconds`` earlier."""
    current_micros = f"unix_micros({line.order[0]})"
    previous_micros = (
        f"greatest(_before, {_column_or_null(line, 'last_raised_micros')})"
    )
    flagged_timeline = line.scan(_before=previous_non_null(current_micros)).derive(
        updated=f"({current_micros} - {previous_micros} <= {seconds * SECOND}) IS TRUE"
    )
    return mark(flagged_timeline, seconds).drop("_before")


def get_final_state(
    marked_df: DataFrame,
    keys: Sequence[str] = ALERT_TYPE_KEY,
    ts_column: str = "ts",
    **extra_aggs: str,
) -> DataFrame:
    """Return the last sent and last raised times per key of the marked alerts, plus any ``extra_aggs``."""
    raised_micros = f"unix_micros({ts_column})"
    if "last_raised_micros" in marked_df.columns:
        raised_micros = f"greatest({raised_micros}, last_raised_micros)"
    return aggregate(
        marked_df,
        keys,
        last_sent_micros="max(sent_micros)",
        last_raised_micros=f"max({raised_micros})",
        **extra_aggs,
    )


def sent_alerts(
    alerts: DataFrame,
    keys: Sequence[str] = ALERT_TYPE_KEY,
    order: Sequence[str] = ALERT_ORDER,
) -> DataFrame:
    """Return the alerts that are sent to staff rather than suppressed."""
    return mark(arrange(alerts, keys, order)).where("sent").drop("sent", "sent_micros")


def with_suppressed_counts(alerts: DataFrame) -> DataFrame:
    """Return the sent alerts, each with the number of alerts ``suppressed`` during its silence window."""
    sent_alert_exprs = {
        name: f"max_by({name}, sent)"
        for name in alerts.columns
        if name not in ALERT_TYPE_KEY
    }
    windows_df = aggregate(
        mark(arrange(alerts)),
        [*ALERT_TYPE_KEY, "sent_micros"],
        **sent_alert_exprs,
        suppressed="count_if(NOT sent)",
    )
    return project(windows_df, *alerts.columns, "suppressed")


def _column_or_null(line: Timeline, column: str) -> str:
    return column if column in line.rows.columns else "bigint(NULL)"


def _throttle_batches(
    silence: int, outcome: str, batches: Iterator[Batch]
) -> Iterator[list[pa.Array]]:
    """Flag each row whose ``_at`` is at least ``silence`` after the last send time, then set that time to its ``outcome``."""
    last_sent = None
    for batch in batches:
        sent_flags, sent_times = [], []
        for is_first, seed, alert_time, outcome_time in zip(
            *(
                batch[name].to_pylist()
                for name in (IS_FIRST_COLUMN, "_seed", "_at", outcome)
            )
        ):
            if is_first:
                last_sent = seed
            should_send = last_sent is None or alert_time - last_sent >= silence
            if should_send:
                last_sent = outcome_time
            sent_flags.append(should_send)
            sent_times.append(last_sent)
        yield [pa.array(sent_flags, pa.bool_()), pa.array(sent_times, pa.int64())]


def _compute_slice_seeds(line: Timeline, silence: int) -> DataFrame:
    """Return each slice's initial state: the last send time of its key in the preceding slices."""

    def compute_transitions(table: pa.Table) -> pa.Table:
        return _compute_slice_transitions(table, silence)

    eligible_df = line.hot_rows.where(f"(_at - _seed < {silence}) IS NOT TRUE")
    times_df = eligible_df.select(*line.keys, SLICE_COLUMN, "_seed", "_at").distinct()
    transitions_df = times_df.groupBy(SLICE_COLUMN).applyInArrow(
        compute_transitions, project(times_df, "*", _outcome="_at").schema
    )
    chained_timeline = Timeline(transitions_df, line.keys, (SLICE_COLUMN, "_at")).fold(
        partial(_throttle_batches, silence, "_outcome"),
        ["_seed", "_at", "_outcome"],
        _DECISION_SCHEMA,
    )
    last_sent_df = aggregate(
        chained_timeline.rows, [*line.keys, SLICE_COLUMN], last_sent="max(sent_micros)"
    )
    return project(
        last_sent_df,
        SLICE_COLUMN,
        _slice_seed=f"lag(last_sent) OVER (PARTITION BY {', '.join(line.keys)} ORDER BY {SLICE_COLUMN})",
    )


def _compute_slice_transitions(table: pa.Table, silence: int) -> pa.Table:
    """Map each possible first send time in a slice to the resulting last send time."""
    table = table.sort_by("_at")
    alert_times = table["_at"].to_numpy()
    next_indices = np.searchsorted(alert_times, alert_times + silence)
    last_indices = np.arange(min(next_indices[0] + 1, len(alert_times)))
    while (has_next := next_indices[last_indices] < len(alert_times)).any():
        last_indices[has_next] = next_indices[last_indices[has_next]]
    # Among consecutive candidates with the same outcome, keep only the latest: it is eligible whenever the others are.
    candidate_indices = np.flatnonzero(
        np.append(last_indices[:-1] != last_indices[1:], True)
    )
    return table.take(candidate_indices).append_column(
        "_outcome", pa.array(alert_times[last_indices[candidate_indices]])
    )
