"""Tests that approximate queries match exact results within their stated error bounds."""

import pytest

from pulseward.operators import metrics
from pulseward.queries.common_sql import POINTS, to_utc_sql
from pulseward.queries.devices import active_counts_approx
from pulseward.queries.records import latency_budget
from pulseward.queries.series import vital_quantiles
from tests.support import data_dir, run_sql

pytestmark = pytest.mark.side_by_side
parametrize_datasets = pytest.mark.parametrize(
    "scale", ["sf0.01", None], ids=["given", "awkward"]
)


def query_by_composite_key(sql, dataset_dir):
    rows = (tuple(row.values()) for row in run_sql(sql, dataset_dir).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def assert_within_rank_error(estimate, values, quantile, relative_error):
    ranks = [
        rank
        for rank, value in enumerate(sorted(values), start=1)
        if value == pytest.approx(estimate)
    ]
    assert any(
        abs(rank - quantile * len(values)) <= relative_error * len(values) + 1
        for rank in ranks
    )


@parametrize_datasets
def test_ward_quantiles_are_within_rank_error(spark, awkward, scale):
    dataset_dir = data_dir(scale) if scale else awkward
    groups = query_by_composite_key(
        f"""SELECT coalesce(ward_id, 'unassigned'), parameter, list(value)
            FROM ({POINTS}) LEFT JOIN patients USING (patient_id) GROUP BY ALL""",
        dataset_dir,
    )
    rows = vital_quantiles(spark, dataset_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        (values,) = groups[row[:2]]
        assert row.points == len(values)
        for estimate, quantile in zip(row[3:], (0.05, 0.5, 0.95)):
            assert_within_rank_error(estimate, values, quantile, 0.01)


@parametrize_datasets
def test_stage_latency_quantiles_are_within_rank_error(spark, awkward, scale):
    dataset_dir = data_dir(scale) if scale else awkward
    groups = query_by_composite_key(
        """
        SELECT stage, coalesce(device_type, 'unknown'), list(greatest(micros, 0) / 1000) FROM (
            SELECT source.device_type AS device_type, unnest(['network', 'publish']) AS stage, unnest([
                epoch_us(processing.received_at) - epoch_us(list_min(list_transform(observations,
                lambda o: o.device_ts))),
                epoch_us(published_at) - epoch_us(processing.received_at)]) AS micros
            FROM (SELECT DISTINCT ON (message_id) * FROM vital_records))
        WHERE micros IS NOT NULL GROUP BY ALL""",
        dataset_dir,
    )
    rows = latency_budget(spark, dataset_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        (durations,) = groups[row[:2]]
        budget_ms = {"network": 10, "publish": 15}[row.stage]
        assert row[2:5] == (
            budget_ms,
            len(durations),
            sum(duration >= budget_ms for duration in durations),
        )
        for estimate, quantile in zip(row[5:], (0.5, 0.95, 0.99)):
            assert_within_rank_error(estimate, durations, quantile, 0.005)


@parametrize_datasets
def test_active_counts_approximate_exact_distinct_counts(spark, awkward, scale):
    dataset_dir = data_dir(scale) if scale else awkward
    counts_by_period = query_by_composite_key(
        f"""
        SELECT grain, period, count(DISTINCT event_id), count(DISTINCT device_id), count(DISTINCT patient_id) FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                unnest([strftime({to_utc_sql("ts")}, '%Y-%m-%dT%H'), strftime({to_utc_sql("ts")}, '%Y-%m-%d'), 'all']) AS period
            FROM device_events WHERE event_kind = 'vitals')
        GROUP BY ALL""",
        dataset_dir,
    )
    rows = active_counts_approx(spark, dataset_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts_by_period)
    for row in rows:
        message_count, *distinct_counts = counts_by_period[row[:2]]
        assert row.messages == message_count
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_active_counts_stay_within_tolerance_at_high_cardinality(spark):
    events_df = spark.range(300_000).selectExpr(
        "id AS event_id",
        "string(id % 100000) AS device_id",
        "IF(id % 2 = 0, '', NULL) AS patient_id",
        "'vitals' AS event_kind",
        "timestamp_seconds(id) AS ts",
    )
    totals = metrics.estimate_active_counts(events_df).where("grain = 'all'").first()
    assert (totals.device_estimate, totals.patient_estimate) == (
        pytest.approx(100_000, rel=0.05),
        1,
    )
