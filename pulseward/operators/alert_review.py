"""Retrospective alert analysis: alert burden per ward and the measurements preceding each alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseward.functions.sql import literal, is_in
from pulseward.functions.times import MINUTE, floor_timestamp, add_micros, to_utc_date
from pulseward.operators import silencing
from pulseward.operators.points import POINT_KEY, SERIES_KEY, deduplicate_points
from pulseward.operators.summaries import with_ward
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.scratch import materialize, materialize_if_large
from pulseward.vocabulary import HEART_RATE, SPO2, URGENT_LEVELS, Vital

_IS_URGENT = is_in("severity", URGENT_LEVELS)


def summarize_alert_burden(alerts: DataFrame, patients: DataFrame) -> DataFrame:
    """Count raised alerts, sent alerts and silenced urgent alerts per ward, UTC day and alert type."""
    patient_counts = aggregate(
        _flag_silenced_alerts(alerts),
        ["patient_id", f"{to_utc_date('ts')} AS alert_date", "alert_type"],
        raised="count(*)",
        sent="count_if(sent)",
        urgent_suppressed=f"count_if(NOT sent AND {_IS_URGENT})",
    )
    return aggregate(
        with_ward(patient_counts, patients),
        ["ward_id", "alert_date", "alert_type"],
        raised="sum(raised)",
        sent="sum(sent)",
        alerted_patients="count(*)",
        urgent_suppressed="sum(urgent_suppressed)",
    )


def summarize_pre_alert_vitals(
    alerts: DataFrame,
    vital_points: DataFrame,
    vitals: Sequence[Vital] = (HEART_RATE, SPO2),
    minutes: int = 60,
) -> DataFrame:
    """Compute statistics for each vital over the ``minutes`` before each urgent alert that was sent.

    Joining every alert to every point in its lookback window would explode the row count for high-volume
    patients. Instead, points are pre-aggregated per minute. An alert uses those aggregates for full minutes
    and raw points only for the two boundary minutes. The aggregates are joined on time buckets of length
    ``minutes``. A window overlaps two buckets, so the alert side of each join has at most two rows per
    alert and vital.
    """
    parameters = tuple(vital.parameter for vital in vitals)
    urgent_alerts = project(
        _flag_silenced_alerts(alerts).where(f"sent AND {_IS_URGENT}"),
        "alert_id",
        "patient_id",
        since=add_micros("ts", -minutes * MINUTE),
        until="ts",
        parameter=f"explode(array({', '.join(map(literal, parameters))}))",
    )
    urgent_alerts = materialize(urgent_alerts, "urgent-alerts")
    points = project(
        deduplicate_points(vital_points, parameters),
        *POINT_KEY,
        "value",
        minute_start=floor_timestamp("ts", MINUTE),
    )
    points = materialize_if_large(points, "context-points")

    minute_key = [*SERIES_KEY, "minute_start"]
    stat_aggs = {
        "points": "count(*)",
        "low": "min(value)",
        "high": "max(value)",
        "total": "sum(value)",
        "last_ts": "max(ts)",
        "last_value": "max_by(value, ts)",
    }

    def explode_boundary_buckets(bucket_column: str, interval: int) -> DataFrame:
        bucket_starts = f"array_distinct(array({floor_timestamp('since', interval)}, {floor_timestamp('until', interval)}))"
        # Force a sort-merge join: Spark sizes exploded rows by their compressed file and would broadcast them.
        return derive(
            urgent_alerts, **{bucket_column: f"explode({bucket_starts})"}
        ).hint("merge")

    bucket_size = max(minutes, 1) * MINUTE
    minute_stats = derive(
        aggregate(points, minute_key, **stat_aggs),
        stretch_start=floor_timestamp("minute_start", bucket_size),
    )
    is_full_minute = (
        f"minute_start > since AND minute_start < {floor_timestamp('until', MINUTE)}"
    )
    full_minutes = (
        explode_boundary_buckets("stretch_start", bucket_size)
        .join(minute_stats, [*SERIES_KEY, "stretch_start"])
        .where(is_full_minute)
    )
    boundary_points = (
        explode_boundary_buckets("minute_start", MINUTE)
        .join(points, minute_key)
        .where("ts >= since AND ts < until")
    )
    partial_stats = union_by_name(
        urgent_alerts,
        full_minutes,
        aggregate(boundary_points, ["alert_id", *SERIES_KEY], **stat_aggs),
    )
    return aggregate(
        partial_stats,
        ["alert_id", "parameter", "patient_id"],
        points="coalesce(sum(points), 0)",
        min_value="min(low)",
        max_value="max(high)",
        mean_value="sum(total) / sum(points)",
        latest_value="max_by(last_value, last_ts)",
    )


def _flag_silenced_alerts(alerts: DataFrame) -> DataFrame:
    return silencing.mark(
        silencing.arrange(
            project(alerts, "alert_id", "patient_id", "alert_type", "ts", "severity")
        )
    )
