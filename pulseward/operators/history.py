"""Patient history queries, each computed for all patients in a single plan.

To query one patient, filter the input by ``patient_id``; like the period filter, it is pushed down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pulseward.functions.sql import struct
from pulseward.functions.times import Period
from pulseward.operators.paging import top_n_per_key
from pulseward.operators.points import deduplicate_scores, filter_finite_points
from pulseward.relational import aggregate, project
from pulseward.vocabulary import TERM_COLUMNS, VITAL_COLUMNS, VITALS, Vital

# Timestamp and write id packed into one sort key. Unlike a struct it is fixed-width, so aggregates on it need no sort.
_WRITE_ORDER = f"CAST(unix_micros(ts) AS decimal(18)) * {2**64}BD + write_id"


def latest_point_aggs(vitals: Sequence[Vital] = VITALS) -> dict[str, str]:
    """Return aggregate expressions for each vital's latest point, as a struct with ``ts`` and ``value``."""

    def latest_point_expr(vital: Vital) -> str:
        filter_clause = f"FILTER (WHERE parameter = '{vital.parameter}')"
        return struct(
            ts=f"max(ts) {filter_clause}",
            value=f"max_by(value, {_WRITE_ORDER}) {filter_clause}",
        )

    return {vital.column: latest_point_expr(vital) for vital in vitals}


def latest_vitals(
    vital_points: DataFrame, period: Period, vitals: Sequence[Vital] = VITALS
) -> DataFrame:
    """Return each patient's latest value of the given vitals, with the newest and oldest of their timestamps."""
    points_df = filter_finite_points(
        vital_points.where(period.holds()), tuple(vital.parameter for vital in vitals)
    )
    timestamps = f"array({', '.join(f'{vital.column}.ts' for vital in vitals)})"
    return project(
        aggregate(points_df, ["patient_id"], **latest_point_aggs(vitals)),
        "patient_id",
        **{vital.column: f"{vital.column}.value" for vital in vitals},
        newest_ts=f"array_max({timestamps})",
        oldest_ts=f"array_min({timestamps})",
    )


def current_snapshot(
    patients: DataFrame, vital_points: DataFrame, period: Period
) -> DataFrame:
    """Return every registered patient's latest vitals in a short period; with no data, devices count as offline."""
    latest_df = aggregate(
        filter_finite_points(vital_points.where(period.holds())),
        ["patient_id"],
        last_ts="max(ts)",
        **latest_point_aggs(),
    )
    return project(
        patients.join(latest_df, "patient_id", "left"),
        "patient_id",
        "last_ts IS NOT NULL AS devices_online",
        "last_ts",
        **{column: f"{column}.value" for column in VITAL_COLUMNS},
    )


def vitals_series(
    vital_points: DataFrame,
    period: Period,
    vitals: Sequence[Vital] = VITALS,
    limit: int = 1000,
) -> DataFrame:
    """Return the earliest page of each patient's series, pivoted to one row per timestamp and one column per vital."""
    points_df = filter_finite_points(
        vital_points.where(period.holds()), tuple(vital.parameter for vital in vitals)
    )
    value_aggs = {
        vital.column: f"max_by(value, write_id) FILTER (WHERE parameter = '{vital.parameter}')"
        for vital in vitals
    }
    pivoted_df = aggregate(points_df, ["patient_id", "ts"], **value_aggs)
    pages_df = top_n_per_key(
        pivoted_df, ["patient_id"], "ts", size=limit, row_id="ts", number="entry_no"
    )
    return project(
        pages_df, "patient_id", "ts", "entry_no", *value_aggs, "total_entries"
    )


def get_score_history(
    mews_points: DataFrame, period: Period, limit: int = 1000
) -> DataFrame:
    """Return the latest page of each patient's stored scores, with their component scores."""
    scores_df = deduplicate_scores(mews_points.where(period.holds()))
    return project(
        top_n_per_key(
            scores_df,
            ["patient_id"],
            "ts DESC",
            size=limit,
            row_id="ts",
            number="recency",
        ),
        "patient_id",
        "ts",
        "recency",
        "total_score",
        "risk_level",
        **{column: f"coalesce({column}, 0)" for column in TERM_COLUMNS},
        total_entries="total_entries",
    )


def alert_history(
    alerts: DataFrame, period: Period, limit: int = 100, *, by_severity: bool = True
) -> DataFrame:
    """Return the latest page of each patient's alerts, by default one page per severity."""
    partition_keys = ["patient_id", "severity"] if by_severity else ["patient_id"]
    deduplicated_df = alerts.where(period.holds()).dropDuplicates(["alert_id"])
    return project(
        top_n_per_key(
            deduplicated_df,
            partition_keys,
            "ts DESC, alert_id",
            size=limit,
            row_id="alert_id",
            number="recency",
        ),
        "alert_id",
        "patient_id",
        "severity",
        "recency",
        "ts",
        "alert_type",
        "mews_score",
        "description",
        "total_entries",
    )


def apply_alert_store_cap(
    alerts: DataFrame, capacity: int = 10_000, evicted: int = 1_000
) -> DataFrame:
    """Return the alerts retained by a store that drops the ``evicted`` oldest whenever it exceeds ``capacity``.

    The number retained depends only on the total number of alerts, so a count and a top-k suffice.
    """
    deduplicated_df = project(
        alerts, "alert_id", "patient_id", "ts", "severity"
    ).distinct()
    total_count = deduplicated_df.count()
    retained_count = (
        total_count
        if total_count <= capacity
        else capacity - (capacity - total_count) % evicted
    )
    retained_df = deduplicated_df.orderBy(desc("ts"), desc("alert_id")).limit(
        retained_count
    )
    return project(
        retained_df,
        "alert_id",
        "row_number() OVER (ORDER BY ts, alert_id) AS store_no",
        "patient_id",
        "ts",
        "severity",
    )


def get_latest_dead_letters(
    dead_letters: DataFrame, capacity: int = 1_000
) -> DataFrame:
    """Return the latest ``capacity`` dead letters, numbered oldest first as in a bounded inspection buffer."""
    latest_df = dead_letters.orderBy(desc("failed_at"), desc("letter_id")).limit(
        capacity
    )
    return project(
        latest_df, "*", buffer_no="row_number() OVER (ORDER BY failed_at, letter_id)"
    )
