"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from pulseward.functions.times import Period
from pulseward.operators import history, paging, wide
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import SMALL_INPUT_SETTING, read_table
from pulseward.streaming.monitoring import MonitoringStream
from pulseward.vocabulary import SPO2
from tests.support import QUERIES, column, get_physical_plan, settings

pytestmark = pytest.mark.side_by_side

LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}

QUERIES_BY_SHUFFLE_COUNT = {
    0: """message_parse observations_long normalize_timestamps standardize_messages device_event_extract
          wide_preview_scan""",
    1: """frame_decode record_snapshots fuse_latest active_devices fuse_sessions mews_fused risk_levels alert_candidates
          trend_change_rate baseline_rounded baseline_exact risk_episodes device_binding binding_history
          binding_mismatches latest_vitals discover_patients diagnostic_fused cross_parameter_alerts
          trend_five_minutes""",
}


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        (name, count)
        for count, names in QUERIES_BY_SHUFFLE_COUNT.items()
        for name in names.split()
    ],
)
def test_shuffle_count(spark, awkward, name, shuffles):
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = get_physical_plan(QUERIES[name](spark, awkward))
    assert plan.count("Exchange ") == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["latest_vitals", "current_snapshot"])
def test_latest_point_queries_avoid_sort_aggregate(spark, awkward, name):
    assert "SortAggregate" not in get_physical_plan(QUERIES[name](spark, awkward))


def test_latest_point_orders_by_timestamp_then_write_id(spark):
    points = spark.sql(
        f"""SELECT 'P1' AS patient_id, 'spo2' AS parameter, timestamp_micros(micros) AS ts, write_id, value
        FROM VALUES (0, {2**63 - 1}L, 90D), (1, {2 - 2**63}L, 91D), (1, {1 - 2**63}L, 92D) t(micros, write_id, value)"""
    )
    assert (
        points.selectExpr(*history.latest_point_aggs([SPO2]).values()).first()[0].value
        == 91
    )


@pytest.mark.parametrize("name", ["vitals_series", "mews_history", "alert_history"])
def test_page_limit_is_applied_before_shuffle(spark, awkward, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(QUERIES[name](spark, awkward))
    )


@pytest.mark.parametrize("size", [1000, 1001])
def test_top_n_per_key_reports_totals_for_small_and_large_pages(spark, size):
    df = spark.range(3000).selectExpr("id", "id < 2995 AS hot")
    pages = paging.top_n_per_key(
        df, ["hot"], "id", size=size, row_id="id", number="entry_no"
    )
    expected = [(n, n + 1, 2995) for n in range(size)] + [
        (2995 + n, n + 1, 5) for n in range(5)
    ]
    assert sorted(pages.select("id", "entry_no", "total_entries").collect()) == expected


def test_cross_parameter_alerts_use_no_python_udfs(spark, awkward):
    assert "Python" not in get_physical_plan(
        QUERIES["cross_parameter_alerts"](spark, awkward)
    )


def test_snapshots_prune_unused_fields(spark, awkward):
    with settings(spark, LARGE_INPUT_SETTINGS):
        read_schema = get_physical_plan(QUERIES["risk_levels"](spark, awkward)).split(
            "ReadSchema"
        )[1]
    assert "loinc_code" in read_schema
    assert not re.search("display_name|unit|processing|mrn|device_id", read_schema)


def test_verdict_filter_does_not_reparse_json(spark, awkward):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        unfiltered_plan, filtered_plan = (
            get_physical_plan(QUERIES[name](spark, awkward))
            for name in ("message_parse", "observations_long")
        )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")


def test_single_patient_filters_are_pushed_down(spark, awkward):
    with settings(spark, LARGE_INPUT_SETTINGS):
        points = read_table(spark, awkward, "vital_points").where("patient_id = 'P1'")
        latest = history.latest_vitals(
            points, Period.before(REPORT_TIME, hours=24), [SPO2]
        )
        pushed_filters = get_physical_plan(latest).split("PushedFilters")[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(patient_id,P1)",
            "EqualTo(parameter,spo2)",
            "LessThan(ts",
        )
    )
    assert (
        latest.columns == ["patient_id", "spo2", "newest_ts", "oldest_ts"]
        and latest.count() == 1
    )


def test_key_prefix_filter_is_pushed_down_and_excludes_longer_ids(spark, awkward):
    with settings(spark, LARGE_INPUT_SETTINGS):
        df = read_table(spark, awkward, "wide_rows")
        assert "StringStartsWith(row_key,ER_4_)" in get_physical_plan(
            wide.filter_by_patient(df, "ER_4")
        )
    assert (
        column(
            wide.get_latest_rows(wide.filter_by_patient(df, "ER_4"), limit=3),
            "patient_id",
        )
        == ["ER_4"] * 3
    )
    assert wide.filter_by_patient(df, "ER").isEmpty()


def test_monitoring_parses_a_batch_once(spark, awkward, tmp_path):
    job = MonitoringStream(spark, str(tmp_path))
    plans = []
    original_store = job.store
    job.store = lambda df, *args: plans.append(get_physical_plan(df)) or original_store(
        df, *args
    )
    job.compute(read_table(spark, awkward, "record_topic"), 0)
    assert [plan.count("FileScan") for plan in plans if "from_json" in plan] == [1]
