"""Queries for trends, baselines and summaries of the stored time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.sql import literal
from pulseward.operators import baselines, summaries, trends
from pulseward.plans.incremental import SeriesStateTable
from pulseward.queries import REPORT_TIME
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table
from pulseward.streaming.boards import PointsWithScore


def trend_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's change rate over the last ten values and classify the trend."""
    return trends.compute_short_term_trends(read_table(spark, data_dir, "vital_points"))


def trend_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's change over a trailing five-minute window."""
    return trends.compute_time_window_trends(
        read_table(spark, data_dir, "vital_points")
    )


def baseline_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's rounded baseline at each measurement and flag values that deviate from it."""
    return baselines.compute_rounded_baseline(
        read_table(spark, data_dir, "vital_points")
    )


def baseline_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded baseline at each measurement."""
    return baselines.compute_exact_baseline(read_table(spark, data_dir, "vital_points"))


def baseline_state_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORT_TIME
) -> DataFrame:
    """Return the stored state of each series after two incremental runs, split at ``cutoff``."""
    points = read_table(spark, data_dir, "vital_points")
    state_table = SeriesStateTable(spark, new_scratch_path(spark, "series-state"))
    state_table.advance(points.where(f"ts < {literal(cutoff)}"), run=0)
    state_table.advance(points.where(f"ts >= {literal(cutoff)}"), run=1)
    return state_table.read()


def late_points_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' state after two incremental runs in arrival order and a recompute for late data."""
    points = read_table(spark, data_dir, "vital_points")
    split_write_id = points.selectExpr("coalesce(bigint(avg(write_id)), 0)").first()[0]
    state_table = SeriesStateTable(spark, new_scratch_path(spark, "series-state"))
    state_table.advance(points.where(f"write_id < {split_write_id}"), run=0)
    state_table.advance(points.where(f"write_id >= {split_write_id}"), run=1)
    state_table.recompute(points)
    return state_table.read().drop("new_points")


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline after removing outliers by sigma clipping."""
    return baselines.compute_clipped_baseline(
        read_table(spark, data_dir, "vital_points")
    )


def vitals_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly aggregates per patient and vital sign."""
    return summaries.summarize_hourly(read_table(spark, data_dir, "vital_points"))


def vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantiles of each parameter per ward."""
    return summaries.compute_ward_quantiles(
        read_table(spark, data_dir, "vital_points"),
        read_table(spark, data_dir, "patients"),
    )


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's episodes of elevated risk, with start, peak and recovery times."""
    return summaries.risk_episodes(read_table(spark, data_dir, "mews_points"))


def points_with_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both tables and as-of join each measurement to the latest score at or before its timestamp."""
    job = PointsWithScore(spark, new_scratch_path(spark, "scored-points"))
    return job.drain(
        stream_table(spark, data_dir, "vital_points"),
        stream_table(spark, data_dir, "mews_points"),
    )
