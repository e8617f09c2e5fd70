"""Tests for dashboard edge cases that the standard datasets do not cover."""

from datetime import timedelta

import pytest

from pulseward.functions.times import Period
from pulseward.operators import boards, history
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import read_table
from tests import awkward_tables
from tests.support import QUERIES, assert_matches_sql, column

pytestmark = pytest.mark.side_by_side

LAST_DAY = Period.before(REPORT_TIME, hours=24)


def test_overview_lists_patients_with_vitals_when_no_scores_exist(spark, tmp_path):
    dataset_dir = awkward_tables.write(
        tmp_path, awkward_tables.build_tables() | {"mews_points": []}
    )
    overview_df = QUERIES["ward_overview"](spark, dataset_dir)
    assert set(column(overview_df, "(risk_level, total_score, heart_rate)")) == {
        ("STABLE", 0, None)
    }
    assert_matches_sql(overview_df, "ward_overview", dataset_dir)


def test_trend_lookback_can_exceed_displayed_score_count(spark, tmp_path):
    scores = [
        {
            "write_id": seconds_ago,
            "patient_id": "P1",
            "total_score": seconds_ago,
            "ts": REPORT_TIME - timedelta(seconds=seconds_ago),
        }
        for seconds_ago in range(1, 6)
    ]
    dataset_dir = awkward_tables.write(
        tmp_path, {"vital_points": [], "mews_points": scores}
    )
    input_dfs = read_table(spark, dataset_dir, "vital_points"), read_table(
        spark, dataset_dir, "mews_points"
    )
    (row,) = boards.build_wall_display(
        *input_dfs, LAST_DAY, trend_scores=2, trend_reach=4
    ).collect()
    assert (row.total_score, row.score_trend) == (1, "23:59:56=4,23:59:57=3")


def test_alert_history_can_paginate_across_all_severities(spark, awkward):
    alerts_df = read_table(spark, awkward, "alert_events").where("patient_id = 'P0'")
    page_df = history.alert_history(alerts_df, LAST_DAY, limit=5, by_severity=False)
    assert column(page_df, "recency") == [1, 2, 3, 4, 5]
    assert (
        page_df.first().total_entries
        == alerts_df.where(LAST_DAY.holds()).select("alert_id").distinct().count()
    )
