"""Aggregate the time series for ward reviews: hourly statistics, distributions and risk episodes."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import normal_range, classify_risk_level
from pulseward.functions.times import HOUR, floor_timestamp
from pulseward.operators.points import (
    SERIES_KEY,
    deduplicate_points,
    build_score_timeline,
)
from pulseward.operators.timeline import next_non_null
from pulseward.relational import aggregate, derive, project, salted_join
from pulseward.vocabulary import MIN_SCORE_BY_RISK_LEVEL, PARAMETERS, UNASSIGNED


def with_ward(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add each patient's ``ward_id``, defaulting to ``unassigned`` if it is null or the patient is unregistered.

    The patients table keeps growing, so the join has no broadcast hint, and hot patient keys are salted.
    """
    joined_df = salted_join(
        df, patients.select("patient_id", "ward_id"), "patient_id", "left"
    )
    return derive(joined_df, ward_id=f"coalesce(ward_id, '{UNASSIGNED}')")


def summarize_hourly(vital_points: DataFrame) -> DataFrame:
    """Compute statistics per patient, vital sign and UTC hour, including counts outside the normal range."""
    low, high = normal_range("parameter")
    return aggregate(
        deduplicate_points(vital_points, PARAMETERS),
        [*SERIES_KEY, f"{floor_timestamp('ts', HOUR)} AS hour_start"],
        points="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        latest_value="max_by(value, ts)",
        below_normal=f"count_if(value < {low})",
        above_normal=f"count_if(value > {high})",
    )


def compute_ward_quantiles(
    vital_points: DataFrame, patients: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per ward and parameter, with a rank error of 1/``accuracy``."""
    quantiles_df = aggregate(
        with_ward(
            deduplicate_points(vital_points).select(*SERIES_KEY, "ts", "value"),
            patients,
        ),
        ["ward_id", "parameter"],
        points="count(*)",
        found=f"percentile_approx(value, array(0.05, 0.5, 0.95), {accuracy})",
    )
    return project(
        quantiles_df,
        "ward_id",
        "parameter",
        "points",
        p05="found[0]",
        p50="found[1]",
        p95="found[2]",
    )


def risk_episodes(mews_points: DataFrame) -> DataFrame:
    """Return one row per run of consecutive scores at or above the warning level.

    All scores in a run share the same recovery timestamp, so it serves as the episode's grouping key.
    """
    is_elevated = f"total_score >= {MIN_SCORE_BY_RISK_LEVEL['WARNING']}"
    elevated_timeline = (
        build_score_timeline(mews_points)
        .scan(recovered_at=next_non_null(f"IF({is_elevated}, NULL, ts)"))
        .where(is_elevated)
    )
    episodes_df = aggregate(
        elevated_timeline.rows,
        ["patient_id", "recovered_at"],
        started_at="min(ts)",
        last_raised_at="max(ts)",
        scores="count(*)",
        peak_score="max(total_score)",
        peak_at="min_by(ts, struct(-total_score, ts))",
    )
    return project(
        episodes_df,
        "patient_id",
        "started_at",
        "last_raised_at",
        "recovered_at",
        "scores",
        "peak_score",
        "peak_at",
        peak_level=classify_risk_level("peak_score"),
    )
