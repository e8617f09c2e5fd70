"""Tests for baselines and trends, using worked examples and series long enough to converge."""

import random
from datetime import timedelta
from functools import reduce

import pytest

from pulseward.operators import baselines, tracking, trends
from pulseward.operators.points import build_point_timeline
from pulseward.operators.timeline import MIN_SLICE_SETTING
from pulseward.plans.incremental import SeriesStateTable, advance_series
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import read_table
from tests import awkward_tables
from tests.support import (
    EXPECTED_SQL,
    TINY_SLICE_SETTINGS,
    apply_settings,
    assert_matches_sql,
    assert_same_rows,
    column,
    parametrize_slicing,
    get_file_stats,
    run_sql,
)
from tests.test_recurrence import step

pytestmark = pytest.mark.side_by_side


def points(spark, dataset_dir, **series):
    rows = [
        {
            "write_id": index,
            "patient_id": patient_id,
            "parameter": "heartRate",
            "value": float(value),
        }
        | {"ts": REPORT_TIME + timedelta(seconds=index)}
        for patient_id, values in series.items()
        for index, value in enumerate(values)
    ]
    return read_table(
        spark, awkward_tables.write(dataset_dir, {"vital_points": rows}), "vital_points"
    )


def collect_latest_per_patient(df, *columns):
    return {
        row[0]: row[1:]
        for row in df.orderBy("ts").select("patient_id", *columns).collect()
    }


def test_rounded_baseline_matches_worked_examples(spark, tmp_path):
    points_df = points(
        spark,
        tmp_path,
        far=[70] * 9 + [80],
        near=[70] * 8 + [80],
        young=[70] * 4 + [200],
        first=[70.26],
    )
    assert collect_latest_per_patient(
        baselines.compute_rounded_baseline(points_df),
        "baseline_mean",
        "baseline_stddev",
        "deviates",
    ) == {
        "far": (71.0, 2.8, True),
        "near": (71.1, 3.0, False),
        "young": (96.0, 46.5, False),
        "first": (70.26, 0, False),
    }


def test_rounding_can_change_the_trend(spark, tmp_path):
    trends_df = trends.compute_short_term_trends(
        points(spark, tmp_path, edge=[100, 100, 130.08], long=[1, 1, *[100] * 10])
    )
    assert collect_latest_per_patient(
        trends_df, "change_rate", "trend", "raw_trend"
    ) == {
        "edge": (15.0, "rising", "rapid_change"),
        "long": (0, "stable", "stable"),
    }


def test_numeric_overflow_does_not_fail_job(spark, tmp_path):
    points_df = points(
        spark,
        tmp_path,
        huge=[1e308, 1e308, -1e308, 5, 5, 5, 5],
        tiny=[5e-324, 5e-324, 1e300],
    )
    assert (
        len(baselines.compute_rounded_baseline(points_df).collect())
        == len(trends.compute_short_term_trends(points_df).collect())
        == 10
    )
    assert len(baselines.compute_clipped_baseline(points_df).collect()) == 2


@parametrize_slicing
def test_long_series_match_reference_exactly(spark, slicing, tmp_path):
    """The stable series converges, so its slices are skipped. Spikes break convergence in the other series."""
    apply_settings(spark, slicing)
    rng = random.Random(5)
    stable_values = [round(rng.gauss(70, 3), 1) for _ in range(6000)]
    series = {
        "calm": stable_values,
        "spiky": [
            9000.0 if index in (2500, 4100) else value
            for index, value in enumerate(stable_values)
        ],
    }
    expected = []
    for patient_id, values in series.items():
        state = (0, 0.0, 0.0)
        for value in values:
            state = step(*state, value)
            expected.append((patient_id, *state))
    baseline_df = baselines.compute_rounded_baseline(points(spark, tmp_path, **series))
    assert (
        sorted(
            map(
                tuple,
                baseline_df.select(
                    "patient_id", "sample_count", "baseline_mean", "baseline_stddev"
                ).collect(),
            )
        )
        == expected
    )


def test_last_ten_values_propagate_across_skipped_slices(spark, tmp_path):
    apply_settings(spark, TINY_SLICE_SETTINGS)
    rng = random.Random(6)
    points_df = points(
        spark, tmp_path, calm=[round(rng.gauss(70, 2), 1) for _ in range(8000)]
    )
    rates_df = tracking.track_series(
        build_point_timeline(points_df), ["value"]
    ).rows.selectExpr("ts", "value_rate AS change_rate")
    assert_same_rows(
        rates_df,
        run_sql(EXPECTED_SQL["trend_change_rate"], tmp_path).select(rates_df.columns),
    )


def test_sparse_spikes_add_at_most_one_spark_job(spark, tmp_path):
    apply_settings(spark, TINY_SLICE_SETTINGS | {MIN_SLICE_SETTING: "2000"})
    rng, job_counts = random.Random(7), []
    stable_values = [round(rng.gauss(70, 2), 1) for _ in range(20_000)]
    spiky_values = [
        900.0 if index % 500 == 499 else value
        for index, value in enumerate(stable_values)
    ]
    for name, values in {"calm": stable_values, "spiky": spiky_values}.items():
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{tmp_path}/{name}")
        baseline_df = baselines.compute_rounded_baseline(
            points(spark, tmp_path / name, patient=values)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        expected = reduce(
            lambda state, value: step(*state, value), values, (0, 0.0, 0.0)
        )
        assert collect_latest_per_patient(
            baseline_df, "sample_count", "baseline_mean", "baseline_stddev"
        ) == {"patient": expected}
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"{tmp_path}/{name}"
                )
            )
        )
    assert job_counts[1] <= job_counts[0] + 1


def test_incremental_load_counts_each_point_once_and_quarantines_late_points(
    spark, tmp_path
):
    for batch_id, offsets in enumerate([(1, 2, 4), (3, 5)]):
        rows = [
            {
                "write_id": offset_seconds,
                "patient_id": "p",
                "parameter": "spo2",
                "value": 90.0,
                "ts": REPORT_TIME + timedelta(0, offset_seconds),
            }
            for offset_seconds in offsets
        ]
        awkward_tables.write(tmp_path / "input" / str(batch_id), {"vital_points": rows})
        state_df = advance_series(
            spark, f"{tmp_path}/input/*/vital_points.parquet", f"{tmp_path}/state"
        )
    assert column(state_df, "(sample_count, new_points)") == [(4, 1)]
    assert column(
        SeriesStateTable(spark, f"{tmp_path}/state").late.read(), "write_id"
    ) == [3]


def test_distributed_clipping_matches_in_task_clipping(spark, awkward):
    clipped_df = baselines.compute_clipped_baseline(
        read_table(spark, awkward, "vital_points"), max_values_in_task=25
    )
    assert_matches_sql(clipped_df, "clipped_baseline", awkward)


def test_state_is_independent_of_batch_boundaries_and_reruns_are_idempotent(
    spark, awkward, tmp_path
):
    writes_df = read_table(spark, awkward, "vital_points")
    first_cutoff = "TIMESTAMP '2026-04-09 22:00:00Z'"
    second_cutoff = "TIMESTAMP '2026-04-09 23:30:00Z'"
    for run_id, predicate in enumerate(
        [
            f"ts < {first_cutoff}",
            f"ts >= {first_cutoff} AND ts < {second_cutoff}",
            f"ts >= {second_cutoff}",
        ]
    ):
        SeriesStateTable(spark, str(tmp_path)).advance(
            writes_df.where(predicate), run_id
        )
    file_stats_before = get_file_stats(tmp_path)
    state_table = SeriesStateTable(spark, str(tmp_path))
    state_table.advance(writes_df.where(f"ts >= {second_cutoff}"), 2)
    assert get_file_stats(tmp_path) == file_stats_before
    expected = run_sql(EXPECTED_SQL["baseline_state_merge"], awkward)
    assert_same_rows(
        state_table.read().drop("new_points"), expected.drop_columns("new_points")
    )


def test_recompute_backfills_late_writes_without_affecting_other_series(
    spark, tmp_path
):
    writes_df = spark.sql(
        """SELECT write_id, patient_id, 'spo2' AS parameter, '%' AS unit, value, timestamp_seconds(second) AS ts
        FROM VALUES (1L, 'P1', 90D, 10), (2L, 'P1', 92D, 30), (3L, 'P1', 94D, 40), (4L, 'P2', 99D, 10),
            (5L, 'P1', 80D, 20), (6L, 'P1', 96D, 40), (7L, 'P1', 97D, 50) t(write_id, patient_id, value, second)"""
    )
    state_table, reference_table = (
        SeriesStateTable(spark, f"{tmp_path}/{name}") for name in ("repaired", "clean")
    )
    state_table.advance(writes_df.where("write_id <= 4"), 0)
    state_table.advance(writes_df.where("write_id IN (5, 6)"), 1)
    with pytest.raises(ValueError, match="lacks points"):
        state_table.recompute(writes_df.where("write_id > 2"))
    assert column(state_table.waiting(), "write_id") == [5, 6]

    state_table.recompute(writes_df)
    state_table.recompute(writes_df)
    assert state_table.waiting().isEmpty() and state_table.next_run() == 3
    assert column(state_table.read(), "new_points", by="patient_id") == [4, 0]

    state_table.advance(writes_df, 3)
    reference_table.advance(writes_df, 0)
    assert state_table.waiting().isEmpty()
    assert_same_rows(
        state_table.read().drop("new_points"), reference_table.read().drop("new_points")
    )
