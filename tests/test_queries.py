"""Compare queries with their reference SQL on sample data, edge cases, sliced hot keys and empty tables."""

import pytest

from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    TINY_SLICE_SETTINGS,
    assert_matches_sql,
    data_dir,
    settings,
)

pytestmark = pytest.mark.side_by_side

# One representative query for each use of Timeline.
ORDERED_QUERIES = """
    typed_alert_feed baseline_state_merge risk_levels alert_renotify_stream alert_silence sequence_gaps
    active_connections_series binding_history binding_mismatches device_binding device_health_stream_job
    device_status_changes device_status_stream signal_loss_stream late_records_stream active_devices fuse_sessions
    snapshot_previous_score baseline_exact points_with_score_stream risk_episodes trend_change_rate wide_range_scan
    cross_parameter_alerts diagnostic_fused trend_five_minutes patient_page late_points_recompute
""".split()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_sample_tables(spark, name):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, input_dir), name, input_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_edge_case_tables(spark, awkward, name):
    assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_hot_key_slicing_preserves_results(spark, awkward, name):
    with settings(spark, TINY_SLICE_SETTINGS):
        assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty, name):
    df = QUERIES[name](spark, empty)
    if name in EXPECTED_SQL:
        assert_matches_sql(df, name, empty)
    else:
        assert df.count() == 0
