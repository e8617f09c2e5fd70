"""Fuse the snapshots from a patient's devices into a single patient state."""

from pyspark.sql import DataFrame

from pulseward.functions.sql import last_non_null, struct
from pulseward.functions.times import (
    SECOND,
    floor_timestamp,
    micros_between,
    add_micros,
)
from pulseward.operators.records import EVENT_ORDER
from pulseward.operators.timeline import (
    Timeline,
    preceding_max,
    latest,
    previous_non_null,
)
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.vocabulary import VITAL_COLUMNS

FUSION_WINDOW_SECONDS = 2

# A fused snapshot is scored only once these three vitals are non-null.
HAS_REQUIRED_VITALS = (
    "heart_rate IS NOT NULL AND sys_bp IS NOT NULL AND resp_rate IS NOT NULL"
)

ORIGIN_COLUMNS = tuple(f"{column}_origin" for column in VITAL_COLUMNS)


def forward_fill(timeline: Timeline, *extra_columns: str) -> Timeline:
    """Fill each vital and any ``extra_columns`` with the latest non-null value. Values never expire."""
    return timeline.scan(
        **{column: latest(column) for column in (*VITAL_COLUMNS, *extra_columns)}
    )


def get_running_snapshots(timeline: Timeline) -> DataFrame:
    """Return the forward-filled snapshot at each record, once the vitals required for scoring are known."""
    return forward_fill(timeline).result().where(HAS_REQUIRED_VITALS)


def with_origins(snapshots: DataFrame) -> DataFrame:
    """Add a ``<column>_origin`` to each reading, so that its device, time and unit can be forward-filled with it."""
    origin_exprs = {}
    for column, origin in zip(VITAL_COLUMNS, ORIGIN_COLUMNS):
        unit = (
            f"{column}_unit"
            if f"{column}_unit" in snapshots.columns
            else "string(NULL)"
        )
        origin_exprs[origin] = (
            f"IF({column} IS NULL, NULL, {struct(device_id='device_id', ts='event_ts', unit=unit)})"
        )
    return derive(snapshots, **origin_exprs)


def with_origin_metadata(fused_df: DataFrame) -> DataFrame:
    """Derive the source ``device_ids``, ``oldest_value_ts`` and the units from the forward-filled origins."""
    device_id_fields = ", ".join(f"{origin}.device_id" for origin in ORIGIN_COLUMNS)
    return derive(
        fused_df,
        device_ids=f"sort_array(array_distinct(array_compact(array({device_id_fields}))))",
        oldest_value_ts=f"least({', '.join(f'{origin}.ts' for origin in ORIGIN_COLUMNS)})",
        **{
            f"{column}_unit": f"{origin}.unit"
            for column, origin in zip(VITAL_COLUMNS, ORIGIN_COLUMNS)
        },
    )


def sessions(timeline: Timeline, gap_seconds: int = FUSION_WINDOW_SECONDS) -> DataFrame:
    """Sessionize records at most ``gap_seconds`` apart, returning one row per session with its latest readings.

    ``session_window`` would merge all of a patient's sessions in one task. Instead, a timeline scan
    assigns each record its session start, which a regular aggregation then groups by.
    """
    gap_micros = gap_seconds * SECOND
    is_same_session = f"{micros_between('previous_ts', 'event_ts')} <= {gap_micros}"
    sessionized = timeline.scan(previous_ts=previous_non_null("event_ts")).scan(
        session_start=latest(f"IF({is_same_session}, NULL, event_ts)")
    )
    return aggregate(
        sessionized.result(),
        ["patient_id", "session_start"],
        session_end=add_micros("max(event_ts)", gap_micros),
        records="count(*)",
        devices="count(DISTINCT device_id)",
        **_latest_reading_aggs(),
    )


def to_partial_windows(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to a partial aggregate of its patient's tumbling window. Readings keep their sort key."""
    return project(
        snapshots,
        "patient_id",
        window_start=floor_timestamp("event_ts", FUSION_WINDOW_SECONDS * SECOND),
        records="1L",
        **_ordered_reading_exprs(),
    )


def merge_shares(column: str) -> str:
    """Return the commutative, associative aggregate expression that merges ``column`` across partial windows."""
    return "sum(records)" if column == "records" else f"max({column})"


def windows(merged_df: DataFrame) -> DataFrame:
    """Finalize merged partial aggregates into windows with their latest readings."""
    return project(
        merged_df,
        "patient_id",
        "window_start",
        f"{add_micros('window_start', FUSION_WINDOW_SECONDS * SECOND)} AS window_end",
        "records",
        **{column: f"{column}.value" for column in VITAL_COLUMNS},
    )


def to_partial_sessions(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to a single-record session. Readings keep their sort key."""
    return project(
        snapshots,
        "patient_id",
        "message_id",
        "device_id",
        "event_ts AS session_start",
        session_end=add_micros("event_ts", FUSION_WINDOW_SECONDS * SECOND),
        records="1L",
        **_ordered_reading_exprs(),
    )


def assign_merged_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Add ``merged_start``, shared by all of a patient's sessions that transitively overlap or touch."""
    timeline = Timeline.of(
        partial_sessions, ["patient_id"], ["session_start", "message_id"]
    )
    merged_start = latest("IF(session_start <= _reach, NULL, session_start)")
    return (
        timeline.scan(_reach=preceding_max("session_end"))
        .scan(merged_start=merged_start)
        .result()
        .drop("_reach")
    )


def aggregate_sessions(
    assigned_sessions: DataFrame, session_devices: DataFrame
) -> DataFrame:
    """Return one row per merged session. ``session_devices`` has one row per merged session and device."""
    return aggregate(
        union_by_name(
            derive(assigned_sessions, session_start="merged_start").drop("device_id"),
            session_devices,
        ),
        ["patient_id", "session_start"],
        session_end="max(session_end)",
        devices="count(device_id)",
        **{column: merge_shares(column) for column in ("records", *VITAL_COLUMNS)},
    )


def _ordered_reading_exprs() -> dict[str, str]:
    return {
        c: f"IF({c} IS NULL, NULL, struct({', '.join(EVENT_ORDER)}, {c} AS value))"
        for c in VITAL_COLUMNS
    }


def _latest_reading_aggs() -> dict[str, str]:
    return {
        column: last_non_null(column, f"struct({', '.join(EVENT_ORDER)})")
        for column in VITAL_COLUMNS
    }
