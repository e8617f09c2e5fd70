"""Tests for the seen-ID index, timers and state expiry. All events, alerts and payloads are synthetic."""

import json
from datetime import timedelta

import pytest

from pulseward.plans.runs import run_concurrently
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import read_table, stream_table
from pulseward.streaming.alerts import AlertReminderStream, AlertSilencingStream
from pulseward.streaming.devices import DeviceHealth, SignalLoss
from pulseward.streaming.intake import DiagnosisIntake
from pulseward.streaming.seen import SeenIdIndex
from pulseward.streaming.sessions import SessionFusion
from tests.replays import run_batch
from tests.support import assert_matches_sql, column

pytestmark = pytest.mark.side_by_side


def at(second):
    return REPORT_TIME + timedelta(seconds=second)


def seconds_since_report_sql(ts):
    return f"unix_seconds({ts}) - {int(REPORT_TIME.timestamp())}"


def test_id_filters_have_no_false_negatives_and_few_false_positives(spark, tmp_path):
    def make_ids(start, stop, step=1):
        return spark.range(start, stop, step).selectExpr(
            "concat('message ', id) AS identity", "id"
        )

    index = SeenIdIndex(spark, str(tmp_path), buckets=2)
    assert index.find(make_ids(0, 5), 0) is None
    for batch_id, start in enumerate((0, 60_000)):
        run_concurrently(
            spark, *index.writes(make_ids(start, start + 60_000), batch_id)
        )
    assert index.filters.parts() == ["0", "1"]
    assert index.candidates(make_ids(120_000, 320_000), 2).count() < 20
    assert column(index.unseen(make_ids(0, 320_000, 100), 2), "id") == list(
        range(120_000, 320_000, 100)
    )
    assert index.unseen(make_ids(60_000, 60_003), 1).count() == 3
    recent_df = index.find(make_ids(119_990, 120_010), 2)
    assert recent_df.count() == 10 and all(
        "part=1" in path for path in recent_df.inputFiles()
    )


def test_deduplication_keeps_earliest_delivery_and_reports_superseded_one(
    spark, tmp_path
):
    def make_deliveries(*rows):
        return spark.createDataFrame(rows, "identity string, position int")

    index = SeenIdIndex(spark, str(tmp_path))
    run_concurrently(
        spark, *index.writes(make_deliveries(("a", 5), ("b", 5), ("c", 5)), 0)
    )
    next_batch_df = make_deliveries(
        ("a", 4), ("a", 3), ("b", 5), ("c", 6), ("d", 9), ("d", 8)
    )
    deduplicated_df = index.first_deliveries(next_batch_df, 1, "position")
    assert column(deduplicated_df, "(identity, position, displaces.position + 0)") == [
        ("a", 3, 5),
        ("d", 8, None),
    ]


def test_state_retains_only_active_silences_under_patient_churn(spark, tmp_path):
    job = AlertSilencingStream(spark, str(tmp_path))
    file_counts = []
    for batch_id in range(4):
        alerts = [
            {
                "alert_id": f"{batch_id}.{n}",
                "patient_id": f"{batch_id}.{n}",
                "alert_type": "t",
            }
            for n in range(50)
        ]
        run_batch(
            job,
            "alert_events",
            [alert | {"ts": at(30 * batch_id + 5)} for alert in alerts],
            batch_id,
        )
        assert set(column(job.state.read(), "left(patient_id, 1)")) == {str(batch_id)}
        file_counts.append(len(job.state.read().inputFiles()))
    assert len(set(file_counts[1:])) == 1 and job.result().count() == 200


def test_reminder_is_due_exactly_one_silence_period_after_last_alert(spark, tmp_path):
    job = AlertReminderStream(spark, str(tmp_path))
    for batch_id, (patient_id, second) in enumerate(
        [("p", 0), ("other", 30), ("p", 30)]
    ):
        alert = {
            "alert_id": str(batch_id),
            "patient_id": patient_id,
            "alert_type": "t",
            "ts": at(second),
        }
        run_batch(job, "alert_events", [alert], batch_id)
    assert (
        column(job.result(), "updated", by="alert_id") == [False, False, True]
        and job.waiting() is None
    )


def test_empty_batch_processes_only_devices_with_expired_timers(
    spark, awkward, tmp_path
):
    job = SignalLoss(spark, str(tmp_path), read_table(spark, awkward, "device_types"))
    processed_devices = []
    original_silences = job.silences

    def spy_silences(events, now):
        processed_devices.append(set(column(events, "device_id")))
        return original_silences(events, now)

    def make_event(event_id, device_id, device_type, second):
        return {
            "event_id": event_id,
            "device_id": device_id,
            "device_type": device_type,
            "event_kind": "vitals",
            "ts": at(second),
        }

    job.silences = spy_silences
    initial_events = [
        make_event(1, "fast", "Monitor", 0),
        make_event(2, "slow", "TempSensor", 0),
        make_event(3, "steady", "TempSensor", 0),
    ]
    batches = [
        (2, initial_events),
        (3, []),
        (20, [make_event(4, "steady", "TempSensor", 20)]),
        (31, []),
    ]
    for batch_id, (second, events) in enumerate(batches):
        job.now = lambda now=at(second): now
        run_batch(job, "device_events", events, batch_id)
    assert processed_devices[2::2] == [{"fast"}, {"steady"}, {"slow"}]
    assert column(job.result(), "device_id") == ["fast", "slow"]
    assert column(job.timers.read(), "device_id") == ["steady"]


def test_timer_driven_health_check_matches_batch_result(spark, awkward, tmp_path):
    events = read_table(spark, awkward, "device_events").toArrow().to_pylist()
    for batch_id, (second, rows) in enumerate(
        [(-3000, events[:200]), (-400, events[200:]), (0, [])]
    ):
        job = DeviceHealth(spark, str(tmp_path), at(second))
        run_batch(job, "device_events", rows, batch_id)
    assert_matches_sql(job.result(), "device_health_stream_job", awkward)


def test_late_record_merging_two_sessions_retracts_both(spark, tmp_path):
    def make_records(**seconds_by_id):
        return [
            {
                "message_id": message_id,
                "published_at": at(second),
                "source": {"device_id": message_id[0]},
            }
            for message_id, second in seconds_by_id.items()
        ]

    job = SessionFusion(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [
            make_records(a1=-4, a2=-2, b1=2, c1=60),
            make_records(a3=0, d1=-6, b1=2),
            make_records(e1=-5),
        ]
    ):
        run_batch(job, "vital_records", rows, batch_id)
    session_expr_prefix = f"({seconds_since_report_sql('session_start')}, {seconds_since_report_sql('session_end')}, records, devices"
    assert column(job.changes.log([1]), f"{session_expr_prefix}, withdrawn)") == [
        (-6, 4, 5, 3, None),
        (-4, 0, 2, 1, True),
        (2, 4, 1, 1, True),
    ]
    for sessions_df in (job.result(), job.changes.read()):
        assert column(sessions_df, f"{session_expr_prefix})") == [
            (-6, 4, 6, 4),
            (60, 62, 1, 1),
        ]


def test_urgent_case_is_emitted_immediately_and_enriched_when_diagnostic_arrives(
    spark, tmp_path
):
    def make_entry(second, topic, **fields):
        payload = json.dumps({"traceId": "t", "patientId": "p"} | fields)
        return {
            "entry_id": second,
            "topic": topic,
            "msg_value": payload,
            "published_at": at(second),
        }

    alert = {"alertId": "a", "severity": "CRITICAL"}
    job = DiagnosisIntake(spark, str(tmp_path))
    invalid_entry = make_entry(2, "ai.alerts")
    batches = [
        [
            make_entry(0, "ai.alerts", **alert),
            make_entry(1, "ai.alerts", alertId="b", severity="WARNING"),
            invalid_entry,
        ],
        [
            make_entry(9_000_000, "ai.diagnostic.input", mews={"totalScore": 7}),
            make_entry(9_000_001, "ai.alerts", **alert),
        ],
        [make_entry(9_000_002, "ai.diagnostic.input", mews={"totalScore": 1})],
    ]
    for batch_id, rows in enumerate(batches):
        run_batch(job, "topic_entries", rows, batch_id)
    emitted_cases = column(job.urgent.log(), "(batch, msg_key, trace_id, total_score)")
    assert emitted_cases == [(0, "p", "t", None), (1, "p", "t", 7)]
    assert column(job.result(), "(alert_id, urgent, total_score)") == [
        ("a", True, 7),
        ("b", False, 7),
    ]
    assert column(job.quarantine.read(), "msg_value") == [invalid_entry["msg_value"]]


def test_ids_are_not_kept_in_state_store(spark, awkward, tmp_path):
    query = DiagnosisIntake(spark, str(tmp_path)).catch_up(
        stream_table(spark, awkward, "topic_entries")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators
