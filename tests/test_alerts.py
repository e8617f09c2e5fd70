"""Tests for alert generation and suppression."""

import random

import pytest

from pulseward.operators import (
    alert_review,
    alerts,
    diagnostics,
    history,
    records,
    scoring,
    silencing,
)
from pulseward.operators.timeline import Timeline
from pulseward.vocabulary import VITAL_COLUMNS
from tests.support import apply_settings, column, parametrize_slicing, get_physical_plan

pytestmark = pytest.mark.side_by_side

HEALTHY_VITALS = {
    "heart_rate": 70.0,
    "sys_bp": 120.0,
    "dia_bp": 80.0,
    "spo2": 98.0,
    "resp_rate": 16.0,
    "temperature": 36.8,
}


def create_snapshots_df(spark, readings):
    rows = [
        (f"m{index:03}", index, *map(vitals.get, VITAL_COLUMNS))
        for index, vitals in enumerate(readings)
    ]
    schema = "message_id string, place long, " + ", ".join(
        f"{name} double" for name in VITAL_COLUMNS
    )
    return spark.createDataFrame(rows, schema).selectExpr(
        "*",
        "'P1' AS patient_id",
        "'t' AS trace_id",
        "timestamp_seconds(place) AS event_ts",
    )


def assess_readings(spark, readings):
    return diagnostics.assess(
        Timeline.of(
            create_snapshots_df(spark, readings), ["patient_id"], records.EVENT_ORDER
        )
    )


def create_alerts_df(spark, timestamps_ms):
    return spark.createDataFrame(
        list(enumerate(timestamps_ms)), "alert_id long, millis long"
    ).selectExpr(
        "*",
        "'P1' AS patient_id",
        "'T' AS alert_type",
        "'WARNING' AS severity",
        "timestamp_millis(millis) AS ts",
    )


def expected_sent_alerts(timestamps_ms):
    sent_timestamps = []
    for ts in sorted(timestamps_ms):
        if not sent_timestamps or ts - sent_timestamps[-1] >= 30_000:
            sent_timestamps.append(ts)
    return sent_timestamps


def test_missing_vitals_default_to_zero_except_in_tolerant_score(spark):
    scored_df = scoring.score(
        create_snapshots_df(spark, [HEALTHY_VITALS, {"heart_rate": 72.0}, {}])
    )
    assert column(scored_df, "total_score", by="place") == [0, 8, 11]
    assert column(scored_df, "tolerant_score", by="place") == [0, 0, 0]


def test_baseline_deviation_escalates_level_without_changing_score(spark):
    fever_vitals = HEALTHY_VITALS | {"temperature": 39.0, "resp_rate": 22.0}
    last_row = (
        assess_readings(
            spark, [fever_vitals] * 9 + [fever_vitals | {"heart_rate": 80.0}]
        )
        .where("place = 9")
        .first()
    )
    assert (
        last_row.total_score,
        last_row.anomaly_count,
        last_row.risk_level,
        last_row.escalated_level,
    ) == (3, 1, "STABLE", "WARNING")


def test_first_anomaly_is_trigger_and_others_are_contributing_factors(spark):
    assessed_df = assess_readings(
        spark,
        [
            HEALTHY_VITALS,
            HEALTHY_VITALS,
            HEALTHY_VITALS | {"sys_bp": 190.0, "spo2": 60.0},
        ],
    )
    (alert,) = alerts.generate_alerts(assessed_df).collect()
    assert (alert.severity, alert.alert_type) == ("WARNING", "MEWS_THRESHOLD")
    assert (alert.trigger_param, alert.trigger_value, alert.trigger_threshold) == (
        "spo2",
        60,
        5,
    )
    assert list(map(tuple, alert.contributing)) == [
        ("sysBP", 190, "rapid_change", 29.2)
    ]
    assert (
        alerts.generate_alerts(assessed_df, type_by_score=True).first().alert_type
        == "TREND_ABNORMAL"
    )


def test_suppressed_alerts_do_not_extend_suppression_window(spark):
    sent_df = silencing.with_suppressed_counts(
        create_alerts_df(spark, [0, 20_000, 30_000, 30_000, 59_999])
    )
    assert {row.millis: row.suppressed for row in sent_df.collect()} == {
        0: 1,
        30_000: 2,
    }


@parametrize_slicing
def test_alert_storm_suppression_matches_reference_when_resumed_from_state(
    spark, slicing
):
    """Cover slices shorter than one suppression window (dense alerts) and slices spanning many (sparse alerts)."""
    apply_settings(spark, slicing)
    rng = random.Random(8)
    timestamps_ms = [
        rng.randrange(span_ms) // 50 * 50
        for span_ms in (100_000, 1_000_000, 20_000_000)
        for _ in range(400)
    ]
    alerts_df = create_alerts_df(spark, timestamps_ms)
    first_batch_df = silencing.mark(
        silencing.arrange(alerts_df.where("millis < 41000"))
    )
    second_batch_df = silencing.mark(
        silencing.arrange(
            alerts_df.where("millis >= 41000"),
            state=silencing.get_final_state(first_batch_df),
        )
    )
    assert column(first_batch_df.where("sent"), "millis") + column(
        second_batch_df.where("sent"), "millis"
    ) == expected_sent_alerts(timestamps_ms)


def test_alert_store_eviction_matches_reference(spark):
    for alert_count in (10, 11, 13, 14, 40):
        expected_ids = []
        for alert_id in range(alert_count):
            expected_ids.append(alert_id)
            if len(expected_ids) > 10:
                del expected_ids[:3]
        retained_df = history.apply_alert_store_cap(
            create_alerts_df(spark, range(alert_count)), capacity=10, evicted=3
        )
        assert column(retained_df, "alert_id", by="store_no") == expected_ids


@pytest.mark.parametrize("minutes", [1, 7, 60])
def test_alert_context_counts_each_point_once_without_broadcast(spark, minutes):
    alert_times = [7200, 7290, 10_799]
    alerts_df = spark.createDataFrame(
        [(alert_time,) for alert_time in alert_times], "at long"
    ).selectExpr(
        "string(at) AS alert_id",
        "'P1' AS patient_id",
        "'t' AS alert_type",
        "timestamp_seconds(at) AS ts",
        "'CRITICAL' AS severity",
    )
    points_df = spark.range(0, 12_000, 10).selectExpr(
        "id AS write_id",
        "'P1' AS patient_id",
        "'spo2' AS parameter",
        "double(id) AS value",
        "timestamp_seconds(id) AS ts",
    )
    context_df = alert_review.summarize_pre_alert_vitals(
        alerts_df, points_df, minutes=minutes
    )
    assert "Broadcast" not in get_physical_plan(context_df)
    stats_by_alert = {
        int(row.alert_id): row[3:]
        for row in context_df.where("parameter = 'spo2'").collect()
    }
    for alert_time in alert_times:
        values = [
            value
            for value in range(0, 12_000, 10)
            if alert_time - 60 * minutes <= value < alert_time
        ]
        assert stats_by_alert[alert_time] == (
            len(values),
            values[0],
            values[-1],
            sum(values) / len(values),
            values[-1],
        )
