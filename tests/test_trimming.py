"""Tests that trimming bounds streaming history without changing results. All test data is synthetic."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseward import cli, schemas
from pulseward.queries import REPORT_TIME
from pulseward.sources.tables import stream_parquet, table_path
from pulseward.streaming.alerts import AlertSilencingStream
from pulseward.streaming.boards import PointsWithScore
from pulseward.streaming.devices import DeviceHealth, DeviceStatus
from tests import awkward_tables
from tests.replays import REPLAY_CASES, ReplayHarness, inject_crash
from tests.support import assert_matches_sql, column, get_file_stats

pytestmark = pytest.mark.side_by_side

SECONDS_PER_DAY = 86_400


def at(second):
    """Return REPORT_TIME (midnight) offset by the given seconds. Negative offsets fall on earlier days."""
    return REPORT_TIME + timedelta(seconds=second)


def alert(second, patient="p"):
    return {
        "alert_id": str(second),
        "patient_id": patient,
        "alert_type": "t",
        "severity": "WARNING",
        "ts": at(second),
    }


def entry(second, patient="p"):
    readings = {"8867-4": 100 + second} | (
        {"8480-6": 120 + second, "9279-1": 7} if second < 0 else {}
    )
    record = {
        "messageId": f"m{second}",
        "traceId": f"t{second}",
        "patient": {"patientId": patient},
    }
    record["observations"] = [
        {"loincCode": code, "value": value} for code, value in readings.items()
    ]
    return {
        "entry_id": second,
        "msg_key": patient,
        "msg_value": json.dumps(record),
        "published_at": at(second),
    }


def record(second, patient="p"):
    observation = {
        "loinc_code": "8867-4",
        "value": 70.0,
        "effective_ts": at(200 if second == -10 else second),
    }
    ids = {
        "message_id": f"m{second}",
        "trace_id": f"t{second}",
        "patient": {"patient_id": patient},
    }
    return ids | {"published_at": at(second), "observations": [observation]}


def event(second, kind="vitals", device="d"):
    ids = {
        "event_id": second,
        "device_id": device,
        "device_type": "monitor",
        "patient_id": "p",
    }
    return ids | {"event_kind": kind, "ts": at(second)}


def deliver(job, input_dir, table, rows):
    """Write the rows to a new input file and run the job until all available input is processed."""
    return job.drain(stream_with_extra_file(job.spark, input_dir, table, rows))


def stream_with_extra_file(spark, input_dir, table, rows):
    """Write the rows to a new Parquet file and return a streaming DataFrame over the directory."""
    input_dir.mkdir(exist_ok=True)
    rows = pa.Table.from_pylist(rows, pa.schema(awkward_tables.SCHEMAS[table]))
    pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return stream_parquet(spark, str(input_dir), schemas.TABLES[table])


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, case in REPLAY_CASES.items()
        if case.order and "expiry" not in name
    ],
)
def test_late_rows_resume_from_state_at_trim_horizon(spark, tmp_path, name):
    (table,) = REPLAY_CASES[name].tables
    make_row = {"alert_events": alert, "record_topic": entry, "vital_records": record}[
        table
    ]
    initial_rows = [*map(make_row, (-45, -20, -10, 25, 40)), make_row(-15, "idle")]
    late_rows = [make_row(5), make_row(12), make_row(10, "idle")]
    job = REPLAY_CASES[name].job(spark, f"{tmp_path}/output")
    deliver(job, tmp_path / "input", table, initial_rows)
    job.trim(REPORT_TIME, keep_days=0)
    assert job.journal.read().count() == 2

    result_df = deliver(
        REPLAY_CASES[name].job(spark, job.output), tmp_path / "input", table, late_rows
    )
    assert_matches_sql(
        result_df,
        name,
        awkward_tables.write(tmp_path, {table: initial_rows + late_rows}),
    )


def test_history_stays_bounded_and_rows_before_horizon_are_quarantined(spark, tmp_path):
    job = AlertSilencingStream(spark, f"{tmp_path}/output")
    row_counts = []
    for day in range(3):
        deliver(
            job,
            tmp_path / "input",
            "alert_events",
            [alert(day * SECONDS_PER_DAY), alert(day * SECONDS_PER_DAY + 10)],
        )
        job.trim(at(day * SECONDS_PER_DAY), keep_days=0)
        row_counts.append((job.journal.read().count(), job.checkpoints.read().count()))
    assert row_counts == [(2, 1), (2, 2), (2, 2)]

    stats_before = get_file_stats(tmp_path)
    for as_of in (at(-9 * SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY)):
        cli.main(
            [
                "trim-silences",
                "--output",
                job.output,
                "--as-of",
                as_of.isoformat(),
                "--keep-days",
                "0",
            ],
            spark,
        )
    assert get_file_stats(tmp_path) == stats_before and job.horizon() == str(
        at(2 * SECONDS_PER_DAY).date()
    )

    sent_alerts_df = deliver(
        job, tmp_path / "input", "alert_events", [alert(2 * SECONDS_PER_DAY - 1)]
    )
    assert column(sent_alerts_df, "int(alert_id)") == [
        0,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY,
    ]
    assert column(job.too_late.read(), "(int(alert_id), severity)") == [
        (2 * SECONDS_PER_DAY - 1, "WARNING")
    ]


def test_trim_applies_pending_rows_first_and_can_be_retried_after_failure(
    spark, tmp_path
):
    job = AlertSilencingStream(spark, f"{tmp_path}/output", hold_late=True)
    for rows in ([alert(-10), alert(15)], [alert(-20)]):
        deliver(job, tmp_path / "input", "alert_events", rows)
    with pytest.raises(ValueError, match="negative"):
        job.trim(REPORT_TIME, keep_days=-1)
    job.journal.replace = None
    with pytest.raises(TypeError):
        job.trim(REPORT_TIME, keep_days=0)
    assert job.horizon() is None

    job = AlertSilencingStream(spark, job.output, hold_late=True)
    job.trim(REPORT_TIME, keep_days=0)
    assert column(job.result(), "int(alert_id)") == [-20, 15]
    assert column(job.journal.read(), "int(alert_id)") == [15]
    assert column(job.checkpoints.read(), "int(alert_id)") == [-10, 15]


@pytest.mark.parametrize(
    ("name", "command"),
    [
        ("device_status_stream", "trim-device-status"),
        ("device_health_stream_job", "trim-device-health"),
        ("signal_loss_stream", "trim-signal-loss"),
    ],
)
def test_trim_retains_preceding_events_needed_by_late_events(
    spark, tmp_path, name, command
):
    old_events = [
        event(-3 * SECONDS_PER_DAY, "auth"),
        event(-3 * SECONDS_PER_DAY + 5, "disconnect"),
        event(-3 * SECONDS_PER_DAY + 9, "auth"),
    ]
    old_events += [
        *(event(-SECONDS_PER_DAY - offset) for offset in (900, 300, 100)),
        event(-2 * SECONDS_PER_DAY, "auth", "idle"),
    ]
    recent_events = [event(-SECONDS_PER_DAY + 500), event(-SECONDS_PER_DAY + 900)]
    late_events = [
        event(-SECONDS_PER_DAY),
        event(-SECONDS_PER_DAY + 500),
        event(-50, device="idle"),
    ]
    device_types = [{"device_type": "monitor", "period_ms": 1000}]
    source_dir = awkward_tables.write(
        tmp_path,
        {
            "device_events": old_events + recent_events + late_events,
            "device_types": device_types,
        },
    )
    harness = ReplayHarness(spark, source_dir, tmp_path, REPLAY_CASES[name])
    deliver(
        harness.job(), tmp_path / "input", "device_events", old_events + recent_events
    )

    table_args = (
        ["--device-types", table_path(source_dir, "device_types")]
        if "device_types" in harness.options
        else []
    )
    cli.main(
        [
            command,
            "--output",
            harness.job().output,
            "--as-of",
            str(at(0)),
            "--keep-days",
            "1",
            *table_args,
        ],
        spark,
    )
    # The signal loss monitor ignores auth events.
    auth_ids = (
        []
        if name == "signal_loss_stream"
        else [-3 * SECONDS_PER_DAY + 9, -2 * SECONDS_PER_DAY]
    )
    retained_old_ids = [-3 * SECONDS_PER_DAY + 5, *auth_ids, -SECONDS_PER_DAY - 100]
    assert column(harness.job().journal.read(), "event_id") == [
        *retained_old_ids,
        -SECONDS_PER_DAY + 500,
        -SECONDS_PER_DAY + 900,
    ]
    assert_matches_sql(
        deliver(harness.job(), tmp_path / "input", "device_events", late_events),
        name,
        source_dir,
    )


def test_late_point_joins_to_latest_score_before_trim_horizon(spark, tmp_path):
    def make_rows(seconds, **values):
        return [
            {"write_id": second, "patient_id": "p", "ts": at(second)} | values
            for second in seconds
        ]

    def run_job(**tables):
        return job.drain(
            *(
                stream_with_extra_file(spark, tmp_path / table, table, rows)
                for table, rows in tables.items()
            )
        )

    points, late_points = (
        make_rows(seconds, parameter="spo2", value=97.0)
        for seconds in ((-30, -20, 20, 40), (10,))
    )
    scores = (
        make_rows([-3 * SECONDS_PER_DAY], total_score=1)
        + make_rows([-2 * SECONDS_PER_DAY], total_score=6)
        + make_rows([30], total_score=9)
    )
    job = PointsWithScore(spark, f"{tmp_path}/output")
    run_job(vital_points=points, mews_points=scores)
    job.trim(REPORT_TIME, keep_days=0)
    assert column(job.journal.read(), "write_id") == [
        -2 * SECONDS_PER_DAY,
        -20,
        20,
        30,
        40,
    ]

    source_dir = awkward_tables.write(
        tmp_path, {"vital_points": points + late_points, "mews_points": scores}
    )
    assert_matches_sql(
        run_job(vital_points=late_points, mews_points=[]),
        "points_with_score_stream",
        source_dir,
    )


def test_journal_stays_bounded_and_duplicate_of_trimmed_event_is_not_recounted(
    spark, tmp_path
):
    job = DeviceStatus(spark, f"{tmp_path}/output")
    row_counts = []
    for day in range(3):
        events = [
            event(day * SECONDS_PER_DAY + second, "vitals" if day or second else "auth")
            for second in range(5)
        ]
        deliver(job, tmp_path / "input", "device_events", events)
        job.trim(at(day * SECONDS_PER_DAY), keep_days=0)
        row_counts.append(job.journal.read().count())
    assert row_counts == [5, 7, 7]

    stats_before = get_file_stats(tmp_path)
    for as_of in (at(SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY)):
        job.trim(as_of, keep_days=0)
    assert get_file_stats(tmp_path) == stats_before and job.journal.horizon() == str(
        at(2 * SECONDS_PER_DAY).date()
    )

    assert column(
        deliver(job, tmp_path / "input", "device_events", [event(2)]), "data_count"
    ) == [14]
    assert column(job.too_late.read(), "event_id") == [2]


def test_events_after_monitor_as_of_time_are_not_trimmed(spark, tmp_path):
    events = [
        event(-3 * SECONDS_PER_DAY, "auth"),
        event(-2 * SECONDS_PER_DAY),
        event(-2 * SECONDS_PER_DAY + 100),
        event(-2 * SECONDS_PER_DAY + 200),
        event(-100),
    ]
    job = DeviceHealth(spark, f"{tmp_path}/output", at(-3 * SECONDS_PER_DAY + 60))
    deliver(job, tmp_path / "input", "device_events", events)
    job.trim(REPORT_TIME, keep_days=0)

    result_df = deliver(
        DeviceHealth(spark, job.output, REPORT_TIME),
        tmp_path / "input",
        "device_events",
        [],
    )
    assert_matches_sql(
        result_df,
        "device_health_stream_job",
        awkward_tables.write(tmp_path, {"device_events": events}),
    )


def test_trim_rejects_journal_with_incomplete_batch(spark, tmp_path):
    job = inject_crash(DeviceStatus(spark, f"{tmp_path}/output"))
    with pytest.raises(Exception, match="power cut"):
        deliver(job, tmp_path / "input", "device_events", [event(-9, "auth"), event(9)])
    with pytest.raises(ValueError, match="catch up"):
        job.trim(REPORT_TIME, keep_days=0)
