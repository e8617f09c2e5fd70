"""Tests that ordered streams apply out-of-order rows, immediately or in a repair. All records are synthetic."""

import json
from datetime import timedelta

import pytest

from pulseward import cli, schemas
from pulseward.plans.collector import replay_collector
from pulseward.queries import REPORT_TIME
from pulseward.sources import kafka
from pulseward.sources.tables import read_table, stream_parquet, stream_table
from pulseward.streaming.alerts import AlertSilencingStream
from pulseward.streaming.collector import CollectorStream
from pulseward.streaming.monitoring import MonitoringStream
from tests.replays import REPLAY_CASES, ReplayHarness, run_batch
from tests.support import (
    TINY_SLICE_SETTINGS,
    apply_settings,
    assert_matches_sql,
    assert_same_rows,
    column,
    get_file_stats,
)

side_by_side = pytest.mark.side_by_side


def at(second):
    return REPORT_TIME + timedelta(seconds=second)


def entry(second, message_id, patient="p"):
    """Build a topic entry whose record has only a heart rate and scores high enough to trigger an alert."""
    record = {"messageId": message_id, "patient": {"patientId": patient}}
    record["observations"] = [{"loincCode": "8867-4", "value": 70}]
    return {
        "entry_id": second,
        "msg_key": patient,
        "msg_value": json.dumps(record),
        "published_at": at(second),
    }


def alerts(*seconds):
    return [
        {
            "alert_id": str(second),
            "patient_id": "p",
            "alert_type": "t",
            "ts": at(second),
        }
        for second in seconds
    ]


@side_by_side
@pytest.mark.parametrize(
    "name", [name for name, case in REPLAY_CASES.items() if case.order]
)
def test_out_of_order_micro_batches_match_batch_result(spark, awkward, tmp_path, name):
    assert_matches_sql(
        ReplayHarness(
            spark, awkward, tmp_path, REPLAY_CASES[name]._replace(order=())
        ).run_all(),
        name,
        awkward,
    )


@side_by_side
def test_skewed_patient_is_reprocessed_in_slices(spark, awkward, tmp_path):
    apply_settings(spark, TINY_SLICE_SETTINGS | {"spark.sql.shuffle.partitions": "2"})
    replay = ReplayHarness(
        spark,
        awkward,
        tmp_path,
        REPLAY_CASES["monitoring_stream_job"]._replace(order=()),
        parts=2,
    )
    assert_matches_sql(replay.run_all(), "monitoring_stream_job", awkward)


@side_by_side
def test_late_entries_are_held_unchanged_until_repair_and_stream_resumes(
    spark, awkward, tmp_path
):
    replay = ReplayHarness(
        spark, awkward, tmp_path, REPLAY_CASES["monitoring_stream_job"], hold_late=True
    )
    replay.deliver(1)
    initial_count = replay.run().count()
    replay.deliver(0)
    count_after_late_batch = replay.run().count()
    pending_df = replay.job().waiting()
    assert pending_df.count() > count_after_late_batch - initial_count
    assert pending_df.exceptAll(read_table(spark, awkward, "record_topic")).isEmpty()

    for _ in range(2):
        stats_before = get_file_stats(tmp_path)
        cli.main(["repair-monitoring", "--output", f"{tmp_path}/output"], spark)
    assert get_file_stats(tmp_path) == stats_before and replay.job().waiting() is None
    replay.deliver(2)
    assert_matches_sql(replay.run(), "monitoring_stream_job", awkward)


@side_by_side
def test_next_batch_completes_failed_repair(spark, awkward, tmp_path):
    replay = ReplayHarness(
        spark, awkward, tmp_path, REPLAY_CASES["late_records_stream"]
    )
    with pytest.raises(ValueError, match="catch up"):
        replay.job().repair()
    replay.deliver(1)
    replay.run()
    job = replay.job()
    job.checkpoints.upsert = None
    with pytest.raises(TypeError):
        job.repair(read_table(spark, awkward, "vital_records"))
    replay.deliver(2)
    assert_matches_sql(replay.run(), "late_records_stream", awkward)
    assert replay.job().checkpoints.versions() == [(0, 0), (1, 0), (2, 0)]


@side_by_side
def test_replayed_dead_letters_apply_at_original_timestamps(spark, awkward, tmp_path):
    collector = CollectorStream(spark, f"{tmp_path}/collector", {"8867-4": (0, 80)})
    collector.drain(stream_table(spark, awkward, "device_frames"))

    def run_monitoring(output_name):
        topic_df = stream_parquet(
            spark, collector.outputs.record_location(), schemas.TOPIC
        )
        return (
            MonitoringStream(spark, f"{tmp_path}/{output_name}")
            .drain(topic_df)
            .toArrow()
        )

    before = run_monitoring("live")
    replay_collector(spark, collector.output)
    after = run_monitoring("live")
    assert len(after) > len(before)
    assert_same_rows(after, run_monitoring("clean"))


@side_by_side
def test_recurring_late_data_reprocesses_only_from_preceding_checkpoint(
    spark, tmp_path
):
    job = AlertSilencingStream(spark, str(tmp_path))
    reprocessed_ids = []
    original_store = job.store

    def spy_store(rows, purpose="batch"):
        stored_df = original_store(rows, purpose)
        reprocessed_ids.extend(
            [column(stored_df, "int(alert_id)")] if purpose == "history" else []
        )
        return stored_df

    job.store = spy_store
    other_patient_alerts = [alerts(50)[0] | {"patient_id": "other", "alert_id": "-1"}]
    for batch_id, rows in enumerate(
        [alerts(0, 10, 100) + other_patient_alerts, alerts(90, 200), alerts(190, 300)]
    ):
        run_batch(job, "alert_events", rows, batch_id)
    assert reprocessed_ids == [[0, 10, 100], [90, 100, 200]]
    assert column(job.result(), "int(alert_id)") == [-1, 0, 90, 190, 300]


@side_by_side
def test_reprocessing_reads_earlier_partitions_only_for_patient_without_later_checkpoint(
    spark, tmp_path
):
    job = AlertSilencingStream(spark, str(tmp_path))
    scanned_previous_day = []
    original_store = job.store

    def spy_store(rows, purpose="batch"):
        if purpose == "plan":
            scanned_previous_day.append(
                any(f"part={at(-1).date()}" in path for path in rows.inputFiles())
            )
        return original_store(rows, purpose)

    job.store = spy_store
    for batch_id, second in enumerate([-10, 100, 200, 110, 5]):
        run_batch(job, "alert_events", alerts(second), batch_id)
    assert scanned_previous_day == [False, True]
    assert column(job.result(), "int(alert_id)") == [-10, 100, 200]


def test_publishes_missed_alerts_and_retracts_invalidated_alerts(
    spark, tmp_path, monkeypatch
):
    broker = {}

    def fake_publish(entries, servers, topic):
        broker.setdefault((servers, topic), []).append(
            kafka.to_kafka_messages(entries).collect()
        )

    monkeypatch.setattr(kafka, "publish", fake_publish)
    job = MonitoringStream(spark, str(tmp_path), publish_to="broker.invalid:9092")
    run_batch(
        job,
        "record_topic",
        [entry(10, "b"), entry(35, "c"), entry(50, "copy", "wrong")],
        0,
    )
    run_batch(job, "record_topic", [entry(40, "copy", "right"), entry(99, "b")], 1)
    run_batch(job, "record_topic", [entry(0, "a")], 2)

    assert column(job.result(), "(message_id, patient_id, alert_sent)") == [
        ("a", "p", True),
        ("b", "p", False),
        ("c", "p", True),
        ("copy", "right", True),
    ]
    messages = [
        (key, json.loads(value))
        for key, value in sum(broker["broker.invalid:9092", "ai.alerts"][1:], [])
    ]
    published = sorted(
        (key, payload["timestamp"][17:19], payload.get("withdrawn"))
        for key, payload in messages
    )
    assert published == [
        ("p", "00", None),
        ("p", "10", True),
        ("p", "35", None),
        ("right", "40", None),
        ("wrong", "50", True),
    ]
    assert list(map(len, broker["broker.invalid:9092", "ai.diagnostic.input"])) == [
        3,
        2,
        1,
    ]
    assert column(job.state.read(), "patient_id") == ["p", "right"]
    assert job.outputs.wide_vitals.read().where("row_key LIKE 'wrong%'").isEmpty()
    assert column(job.overtaken.read(), "entry_id") == [0, 40]
