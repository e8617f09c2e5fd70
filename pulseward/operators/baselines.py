"""Per-patient baselines of the stored measurements: rounded, exact and sigma-clipped."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pulseward.functions.clinical import deviates
from pulseward.functions.sql import literal
from pulseward.operators import tracking
from pulseward.operators.points import (
    POINT_KEY,
    SERIES_KEY,
    deduplicate_points,
    build_point_timeline,
)
from pulseward.operators.timeline import running_sum
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.scratch import materialize
from pulseward.vocabulary import (
    BASELINE_MIN_SAMPLES,
    BASELINE_MIN_STDDEV,
    DEVIATION_SIGMAS,
)

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-6
# A series with more distinct values than this is clipped with distributed aggregations instead of in a single task.
MAX_VALUES_IN_TASK = 100_000

_CLIPPED_SCHEMA = "kept bigint, removed bigint, rounds int, baseline_mean double, baseline_stddev double"


def compute_rounded_baseline(vital_points: DataFrame) -> DataFrame:
    """Compute the monitor's running baseline, rounded after every value, and flag values that deviate from it."""
    return project(
        tracking.track_series(build_point_timeline(vital_points), ["value"]).rows,
        *POINT_KEY,
        "value",
        sample_count="value_count",
        baseline_mean="value_mean",
        baseline_stddev="value_stddev",
        deviates=deviates("value", "value_count", "value_mean", "value_stddev"),
    )


def compute_exact_baseline(vital_points: DataFrame) -> DataFrame:
    """Compute the running baseline without rounding, so it keeps adapting however long the history gets.

    Without rounding, the recurrence reduces to two running sums: one of the values, and one of each
    value's squared deviation from the running mean at that point.
    """
    with_totals = build_point_timeline(vital_points).scan(
        sample_count=running_sum("1"), total=running_sum("value")
    )
    with_squared_deviations = with_totals.derive(
        baseline_mean="total / sample_count"
    ).scan(squares=running_sum("(value - baseline_mean) * (value - baseline_mean)"))
    return project(
        with_squared_deviations.rows,
        *POINT_KEY,
        "value",
        "sample_count",
        "baseline_mean",
        baseline_stddev=_zero_below_tolerance("sqrt(squares / sample_count)"),
    )


def compute_clipped_baseline(
    vital_points: DataFrame, max_values_in_task: int = MAX_VALUES_IN_TASK
) -> DataFrame:
    """Compute the baseline of each series after iteratively removing three-sigma outliers until none remain.

    Only value frequencies matter, and sensors report few distinct values, so the points are first
    aggregated into small histograms. Nearly all of those are clipped in one step within a single task.
    """
    histogram = aggregate(
        deduplicate_points(vital_points), [*SERIES_KEY, "value"], weight="count(*)"
    )
    histogram = materialize(histogram, "histogram")
    distinct_counts = aggregate(histogram, SERIES_KEY, different="count(*)")
    large_series = distinct_counts.where(f"different > {max_values_in_task}").select(
        *SERIES_KEY
    )
    if large_series.isEmpty():
        baselines = _clip_in_tasks(histogram)
    else:
        baselines = union_by_name(
            _clip_in_tasks(histogram.join(large_series, list(SERIES_KEY), "left_anti")),
            _clip_with_aggregations(
                materialize(
                    histogram.join(large_series, list(SERIES_KEY), "left_semi"),
                    "large-series",
                )
            ),
        )
    return derive(baselines, baseline_stddev=_zero_below_tolerance("baseline_stddev"))


def _zero_below_tolerance(stddev: str) -> str:
    return f"IF({stddev} < {literal(TOLERANCE)}, 0D, {stddev})"


def _clip_in_tasks(histogram: DataFrame) -> DataFrame:
    series_bins = aggregate(
        histogram, SERIES_KEY, bins="sort_array(collect_list(struct(value, weight)))"
    )
    clipped_stats = arrow_udf(_clip_histograms, _CLIPPED_SCHEMA)(
        "bins.value", "bins.weight"
    )
    return series_bins.withColumn("outcome", clipped_stats).select(
        *SERIES_KEY, "outcome.*"
    )


def _clip_histograms(value_lists: pa.Array, weight_lists: pa.Array) -> pa.Array:
    """Apply vectorized sigma clipping to a batch of histograms. Outliers are removed by setting their weight to 0."""
    series_index = value_lists.value_parent_indices().to_numpy()
    values, weights = (
        value_lists.flatten().to_numpy(),
        weight_lists.flatten().to_numpy(),
    )

    def sum_by_series(terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            series_index, np.where(weights > 0, terms, 0), len(value_lists)
        )

    total_count = sum_by_series(weights)
    iterations = np.zeros(len(value_lists), np.int32)
    with np.errstate(all="ignore"):
        while True:
            inlier_count = sum_by_series(weights)
            mean = sum_by_series(weights * values) / inlier_count
            deviation = np.abs(values - mean[series_index])
            stddev = np.sqrt(sum_by_series(weights * deviation**2) / inlier_count)
            can_clip = (inlier_count > BASELINE_MIN_SAMPLES) & (
                stddev - BASELINE_MIN_STDDEV > TOLERANCE
            )
            is_outlier = (
                (weights > 0)
                & can_clip[series_index]
                & (deviation - DEVIATION_SIGMAS * stddev[series_index] > TOLERANCE)
            )
            if not is_outlier.any():
                break
            iterations += sum_by_series(is_outlier) > 0
            weights = np.where(is_outlier, 0, weights)
    return pa.StructArray.from_arrays(
        [
            inlier_count.astype(np.int64),
            (total_count - inlier_count).astype(np.int64),
            iterations,
            mean,
            stddev,
        ],
        ["kept", "removed", "rounds", "baseline_mean", "baseline_stddev"],
    )


def _clip_with_aggregations(histogram: DataFrame) -> DataFrame:
    """Sigma-clip with distributed aggregations. Inliers form an interval, so the state is one row per series."""
    state = aggregate(
        histogram,
        SERIES_KEY,
        low="min(value)",
        high="max(value)",
        points="sum(weight)",
        rounds="0",
    )
    tolerance = literal(TOLERANCE)
    can_clip = f"kept > {BASELINE_MIN_SAMPLES} AND baseline_stddev - {literal(BASELINE_MIN_STDDEV)} > {tolerance}"

    def is_outlier(value: str) -> str:
        return f"({can_clip} AND abs({value} - baseline_mean) - {DEVIATION_SIGMAS} * baseline_stddev > {tolerance})"

    while True:
        in_range = histogram.join(state, list(SERIES_KEY)).where(
            "value BETWEEN low AND high"
        )
        means = aggregate(
            in_range, SERIES_KEY, baseline_mean="sum(weight * value) / sum(weight)"
        )
        stats = aggregate(
            in_range.join(means, list(SERIES_KEY)),
            [*SERIES_KEY, "points", "rounds", "baseline_mean"],
            kept="sum(weight)",
            baseline_stddev="sqrt(sum(weight * pow(value - baseline_mean, 2)) / sum(weight))",
            low="min(value)",
            high="max(value)",
        )
        stats = materialize(
            derive(stats, shrinks=f"{is_outlier('low')} OR {is_outlier('high')}"),
            "clipping",
        )
        if stats.where("shrinks").isEmpty():
            return project(
                stats,
                *SERIES_KEY,
                "kept",
                "points - kept AS removed",
                "rounds",
                "baseline_mean",
                "baseline_stddev",
            )
        inliers = histogram.join(stats, list(SERIES_KEY)).where(
            f"value BETWEEN low AND high AND NOT {is_outlier('value')}"
        )
        state = aggregate(
            inliers,
            [*SERIES_KEY, "points", "rounds + int(shrinks) AS rounds"],
            low="min(value)",
            high="max(value)",
        )
