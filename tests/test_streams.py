"""Tests that streams match their batch results regardless of micro-batch boundaries, restarts and crashes."""

import time
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulseward import schemas
from pulseward.operators import points
from pulseward.queries import REPORT_TIME
from pulseward.queries.collector_sql import STANDARDIZE_MESSAGES
from pulseward.queries.records import trace_latency_stream
from pulseward.sources.tables import (
    SMALL_INPUT_SETTING,
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from pulseward.streaming.collector import CollectorStream
from pulseward.streaming.devices import SignalLoss
from pulseward.streaming.journal import Journal
from pulseward.streaming.monitoring import MonitoringStream
from pulseward.streaming.tracing import run_traced
from tests import awkward_tables
from tests.replays import (
    REPLAY_CASES,
    JOURNALED_JOBS,
    ReplayCase,
    ReplayHarness,
    inject_crash,
)
from tests.support import (
    TINY_SLICE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    column,
    get_physical_plan,
    run_sql,
    settings,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("name", REPLAY_CASES)
def test_result_is_unchanged_by_restarts_and_crash(spark, awkward, tmp_path, name):
    replay = ReplayHarness(spark, awkward, tmp_path, REPLAY_CASES[name])
    replay.deliver(0)
    replay.run()
    replay.deliver(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay.run(inject_crash(replay.job()))
    replay.deliver(2)
    replay.run()
    assert_matches_sql(replay.run(), name, awkward)


@pytest.mark.parametrize("name", JOURNALED_JOBS)
def test_in_order_rows_need_only_lookback_context(spark, awkward, tmp_path, name):
    assert_matches_sql(
        ReplayHarness(
            spark, awkward, tmp_path, REPLAY_CASES[name]._replace(order=("ts",))
        ).run_all(),
        name,
        awkward,
    )


@pytest.mark.parametrize(
    "name",
    ["device_status_stream", "collector_counters_stream", "alert_renotify_stream"],
)
def test_state_survives_compaction(spark, awkward, tmp_path, name):
    assert_matches_sql(
        ReplayHarness(spark, awkward, tmp_path, REPLAY_CASES[name], parts=10).run_all(),
        name,
        awkward,
    )


@pytest.mark.parametrize(
    "name", [name for name, case in REPLAY_CASES.items() if case.order]
)
def test_stored_state_carries_over_to_sliced_batches(spark, awkward, tmp_path, name):
    with settings(spark, TINY_SLICE_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
        assert_matches_sql(
            ReplayHarness(
                spark, awkward, tmp_path, REPLAY_CASES[name], parts=2
            ).run_all(),
            name,
            awkward,
        )


@pytest.mark.parametrize("name", ["monitoring_stream_job", "bridge_stream_job"])
@pytest.mark.parametrize("in_order", [True, False], ids=["in order", "shuffled"])
def test_published_outputs_do_not_depend_on_batch_boundaries(
    spark, awkward, tmp_path, name, in_order
):
    case = REPLAY_CASES[name] if in_order else REPLAY_CASES[name]._replace(order=())
    replay = ReplayHarness(spark, awkward, tmp_path, case, parts=2, buckets=2)
    replay.run_all()
    multi_batch_job = replay.job()
    single_batch_job = REPLAY_CASES[name].job(spark, f"{tmp_path}/whole")
    result_df = single_batch_job.drain(stream_table(spark, awkward, "record_topic"))
    output_readers = [
        lambda job: job.quarantine.read(),
        lambda job: job.outputs.diagnostics.read(),
        lambda job: points.deduplicate_points(job.outputs.vital_points.read()),
        lambda job: points.deduplicate_scores(job.outputs.mews_points.read()),
        lambda job: job.outputs.wide_vitals.read(),
    ]
    if name == "monitoring_stream_job":
        output_readers += [
            lambda job: job.outputs.alerts.read(),
            lambda job: job.outputs.wide_alerts.read(),
        ]
        assert (
            single_batch_job.outputs.alerts.read().count()
            == result_df.where("alert_sent").count()
        )
    for read_output in output_readers:
        expected = read_output(single_batch_job).drop("batch", "write_id").toArrow()
        assert expected.num_rows
        assert_same_rows(
            read_output(multi_batch_job).drop("batch", "write_id"), expected
        )
    assert single_batch_job.outputs.diagnostics.read().count() == result_df.count()


def test_future_timestamp_does_not_drop_records_from_windows(spark, awkward, tmp_path):
    records_by_id = {
        record["message_id"]: record
        for record in pq.read_table(table_path(awkward, "vital_records")).to_pylist()
    }
    future_record = {
        "message_id": "ahead",
        "published_at": REPORT_TIME,
        "observations": [{"effective_ts": REPORT_TIME + timedelta(3)}],
    }
    source = awkward_tables.write(
        tmp_path / "source", {"vital_records": [future_record, *records_by_id.values()]}
    )
    replay = ReplayHarness(
        spark, source, tmp_path, REPLAY_CASES["fuse_tumbling_stream"]
    )
    assert_matches_sql(replay.run_all(), "fuse_tumbling_stream", source)


def test_first_delivery_is_never_dropped_as_late(spark, tmp_path):
    entries = [
        {"entry_id": days, "published_at": REPORT_TIME - timedelta(days)}
        | {
            "msg_value": f'{{"messageId": "m{days}", "patient": {{"patientId": "p{days}"}}}}'
        }
        for days in range(5)
    ]
    source = awkward_tables.write(tmp_path / "source", {"record_topic": entries})
    assert (
        ReplayHarness(spark, source, tmp_path, REPLAY_CASES["monitoring_stream_job"])
        .run_all()
        .count()
        == 5
    )


def test_journal_is_read_only_for_late_rows_with_partition_pruning(spark, tmp_path):
    def make_events(num_devices, hours):
        df = spark.range(num_devices).selectExpr(
            "id AS device", f"explode(array({hours})) AS hour"
        )
        return df.selectExpr(
            "device",
            "'data' AS kind",
            "timestamp_seconds(hour * 3600) AS ts",
            "hour AS event_id",
        )

    journal = Journal(spark, str(tmp_path), "device", "kind", ["event_id"], buckets=4)
    for write in journal.writes(make_events(40, "1, 25, 73, 75, 97"), 0):
        write()
    in_order_df, late_df = (
        journal.context(make_events(1, hour), 1) for hour in (98, 72)
    )
    input_files = (df.inputFiles() for df in (in_order_df, late_df))
    scanned_partitions = [
        {tuple(path.split("/")[-3:-1]) for path in paths if "/rows/" in path}
        for paths in input_files
    ]
    assert (scanned_partitions[0], column(in_order_df, "event_id")) == (set(), [97, 98])
    assert column(late_df, "event_id") == [25, 72, 73, 75, 97]
    assert (
        len(scanned_partitions[1]) == 3
        and len({bucket for _, bucket in scanned_partitions[1]}) == 1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert all(
            "EqualTo(device,0)" in scan
            for scan in get_physical_plan(late_df.select("*")).split("FileScan")[1:]
        )


def test_late_event_filling_gap_retracts_signal_loss_alert(spark, awkward, tmp_path):
    events = [
        {
            "event_id": seconds_ago,
            "device_id": "d",
            "device_type": "Monitor",
            "event_kind": "vitals",
        }
        | {"ts": REPORT_TIME - timedelta(seconds=seconds_ago)}
        for seconds_ago in (4, 0, 2)
    ]
    device_types = [{"device_type": "Monitor", "period_ms": 1000}]
    source = awkward_tables.write(
        tmp_path / "source", {"device_events": events, "device_types": device_types}
    )
    replay = ReplayHarness(
        spark, source, tmp_path, REPLAY_CASES["signal_loss_stream"], parts=2
    )
    assert replay.run_all().isEmpty()
    assert column(replay.job().alerts.read(), "(event_id, withdrawn)", by="batch") == [
        (4, False),
        (4, True),
    ]


def test_late_event_fills_gap_started_by_other_event_kind_on_previous_day(
    spark, tmp_path
):
    midnight = REPORT_TIME - timedelta(days=1)
    events = [
        {
            "event_id": second,
            "device_id": "d",
            "event_kind": kind,
            "ts": midnight + timedelta(seconds=second),
        }
        for kind, second in [("auth", -15), ("vitals", 35), ("vitals", 10)]
    ]
    source = awkward_tables.write(tmp_path / "source", {"device_events": events})
    replay = ReplayHarness(
        spark, source, tmp_path, REPLAY_CASES["device_health_stream_job"], parts=2
    )
    assert_matches_sql(replay.run_all(), "device_health_stream_job", source)


def test_records_are_deduplicated_across_batches(spark, awkward, tmp_path):
    replay = ReplayHarness(
        spark, awkward, tmp_path, REPLAY_CASES["late_records_stream"], parts=2
    )
    records = replay.tables["vital_records"]
    replay.tables["vital_records"] = pa.concat_tables([records, records])
    assert_matches_sql(replay.run_all(), "late_records_stream", awkward)
    stored_ids = column(replay.job().in_time.read(), "message_id") + column(
        replay.job().late.read(), "message_id"
    )
    assert sorted(stored_ids) == sorted(set(records["message_id"].to_pylist()))


def test_late_auth_event_recomputes_data_count(spark, tmp_path):
    batches = [
        [
            ("auth", 9000),
            ("vitals", 8000),
            ("vitals", 5000),
            ("vitals", 4900),
            ("vitals", 10),
        ],
        [
            ("auth", 6000),
            ("vitals", 10),
            ("disconnect", 7000),
            ("vitals", 5),
            ("vitals", 5),
        ],
        [("vitals", 20), ("auth", 6000), ("vitals", 6500), ("vitals", 8000)],
    ]
    events = [
        {
            "event_id": seconds_ago,
            "device_id": "d",
            "event_kind": kind,
            "ts": REPORT_TIME - timedelta(seconds=seconds_ago),
        }
        for batch in batches
        for kind, seconds_ago in batch
    ]
    source = awkward_tables.write(tmp_path / "source", {"device_events": events})
    status_df = ReplayHarness(
        spark, source, tmp_path, REPLAY_CASES["device_status_stream"]
    ).run_all()
    assert column(status_df, "(online, data_count)") == [(True, 5)]


def test_wall_clock_job_detects_signal_loss_without_new_data(spark, awkward, tmp_path):
    job = SignalLoss(
        spark, f"{tmp_path}/output", read_table(spark, awkward, "device_types")
    )
    clock = [datetime.now(UTC)]
    job.now = lambda: clock[0]
    event = {
        "event_id": 1,
        "device_id": "d",
        "device_type": "Monitor",
        "event_kind": "vitals",
        "ts": clock[0],
    }
    source = awkward_tables.write(tmp_path / "source", {"device_events": [event]})
    query = job.start(
        stream_table(spark, source, "device_events"), interval="100 milliseconds"
    )

    def get_last_batch_id():
        return max((batch_id for batch_id, _ in job.table.versions()), default=-1)

    def wait_for_batches(count):
        target_batch_id = get_last_batch_id() + count
        deadline = time.monotonic() + 120
        while get_last_batch_id() < target_batch_id:
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)

    try:
        wait_for_batches(1)
        assert job.result().isEmpty()
        clock[0] += timedelta(seconds=3)
        wait_for_batches(2)
    finally:
        query.stop()
    assert column(job.result(), "event_id") == [1]


def test_wall_clock_job_resumes_after_crash(spark, awkward, tmp_path):
    replay = ReplayHarness(spark, awkward, tmp_path, REPLAY_CASES["live_board_stream"])
    replay.options["as_of"] = None

    def make_job():
        job = replay.job()
        job.now = lambda: REPORT_TIME
        return job

    replay.deliver(0)
    replay.run(make_job())
    replay.deliver(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay.run(inject_crash(make_job()))
    replay.deliver(2)
    assert_matches_sql(replay.run(make_job()), "live_board_stream", awkward)


def test_rejects_existing_output_without_checkpoint(spark, awkward, tmp_path):
    job = CollectorStream(spark, str(tmp_path))
    job.outputs.topics.write(spark.range(1).selectExpr("id", "'earlier' AS topic"), 0)
    with pytest.raises(ValueError, match="_checkpoint"):
        job.drain(stream_table(spark, awkward, "device_frames"))


def test_trace_latency_is_measured_per_batch(spark, awkward, tmp_path):
    replay = ReplayHarness(
        spark,
        awkward,
        tmp_path,
        ReplayCase(CollectorStream, ("device_frames",), ("received_at", "frame_id")),
        parts=2,
    )
    for part in range(2):
        replay.deliver(part)
    frames_df = stream_parquet(
        spark, f"{tmp_path}/device_frames", schemas.DEVICE_FRAMES, files_per_batch=1
    )
    assert (
        len(
            set(
                column(
                    run_traced(spark, frames_df, f"{tmp_path}/traced"), "end_to_end_ms"
                )
            )
        )
        == 2
    )


def test_every_trace_has_latencies_across_both_jobs(spark, awkward):
    traces = trace_latency_stream(spark, awkward).collect()
    valid_messages = run_sql(
        f"FROM ({STANDARDIZE_MESSAGES}) WHERE validation_status <> 'failed'", awkward
    )
    assert sorted(trace.trace_id for trace in traces) == sorted(
        valid_messages["trace_id"].to_pylist()
    )
    for trace in traces:
        assert (
            trace.queue_ms >= 0
            and min(trace.publish_ms, trace.compute_ms, trace.output_ms) > 0
        )
        assert trace.end_to_end_ms > trace.queue_ms + trace.compute_ms + trace.output_ms
        assert trace.within_budget == ("end_to_end" not in trace.stages_over_budget)


def test_monitoring_skips_device_timestamp_parsing_and_explodes_readings_after_shuffle(
    spark, awkward, tmp_path
):
    job = MonitoringStream(spark, f"{tmp_path}/monitor")
    incoming_df = job.arrivals(read_table(spark, awkward, "record_topic"))
    assert "RLIKE" not in get_physical_plan(incoming_df)
    with settings(spark, {SMALL_INPUT_SETTING: "0"}):
        plan = get_physical_plan(
            points.reading_points(job.store(incoming_df), "entry_id")
        )
    assert plan.index("Generate") < plan.index("Exchange")
