"""Per-patient normal ranges, fitted to each patient's stored measurements."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import normal_range
from pulseward.functions.sql import literal
from pulseward.operators import records
from pulseward.operators.baselines import TOLERANCE
from pulseward.operators.points import SERIES_KEY, deduplicate_points
from pulseward.relational import aggregate, derive, project
from pulseward.vocabulary import BASELINE_MIN_SAMPLES, PARAMETERS, VITAL_COLUMNS

RANGE_SIGMAS = 2


def fit_ranges(vital_points: DataFrame) -> DataFrame:
    """Compute the mean plus and minus two standard deviations for each series with enough points."""
    series_stats = aggregate(
        deduplicate_points(vital_points, PARAMETERS),
        SERIES_KEY,
        points="count(*)",
        mean="avg(value)",
        stddev="stddev_pop(value)",
    )
    return project(
        series_stats.where(f"points > {BASELINE_MIN_SAMPLES}"),
        *SERIES_KEY,
        "points",
        range_low=f"mean - {RANGE_SIGMAS} * stddev",
        range_high=f"mean + {RANGE_SIGMAS} * stddev",
    )


def count_out_of_range(vital_records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count each patient's readings outside their fitted range, falling back to the standard range.

    Readings are pre-aggregated by value before the join to limit skew from high-volume patients.
    """
    snapshots = project(
        records.to_snapshots(vital_records), "message_id", "patient_id", *VITAL_COLUMNS
    ).distinct()
    value_counts = aggregate(
        records.readings(snapshots), [*SERIES_KEY, "value"], times="count(*)"
    )
    standard_low, standard_high = normal_range("parameter")
    with_ranges = derive(
        value_counts.join(ranges, list(SERIES_KEY), "left"),
        range_kind="IF(points IS NULL, 'standard', 'personal')",
        range_low=f"coalesce(range_low, {standard_low})",
        range_high=f"coalesce(range_high, {standard_high})",
    )
    return aggregate(
        with_ranges,
        [*SERIES_KEY, "range_kind", "range_low", "range_high"],
        readings="sum(times)",
        below_range=f"sum(IF(range_low - value > {literal(TOLERANCE)}, times, 0))",
        above_range=f"sum(IF(value - range_high > {literal(TOLERANCE)}, times, 0))",
    )
