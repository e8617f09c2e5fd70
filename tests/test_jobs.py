"""Tests for batch job outputs and idempotency."""

import json
import os
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from pulseward import cli, schemas
from pulseward.functions.times import Period
from pulseward.operators import documents, history, messages, records, wide
from pulseward.plans import audit, collector, exports, monitoring, stores
from pulseward.queries import REPORT_TIME
from pulseward.queries import alerts as alert_queries
from pulseward.queries import records as record_queries
from pulseward.queries.alerts_sql import ALERTS_WITH_SENT_FLAG
from pulseward.queries.stores import RETENTION_TIME
from pulseward.sources.outputs import AppendOnlyTable, SnapshotTable
from pulseward.sources.tables import read_parquet, read_table, stream_table, table_path
from pulseward.streaming.collector import CollectorStream
from pulseward.vocabulary import VITALS
from tests.awkward_tables import to_document, format_iso_timestamp
from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    apply_settings,
    assert_same_rows,
    column,
    parametrize_slicing,
    get_file_stats,
    run_sql,
)

pytestmark = pytest.mark.side_by_side

# For each job, maps its CLI options to input table names.
INPUTS = {
    "collect-capture": {"chunks": "tcp_chunks"},
    "export-captures": {"chunks": "tcp_chunks"},
    "replay-dead-letters": {"dead-letters": "dead_letters"},
    "backfill": {"archive": "vital_records"},
    "devices-to-alerts": {"frames": "device_frames"},
    "archive-topic": {"topic": "record_topic"},
    "export-records": {"archive": "vital_records"},
    "export-alerts": {"alert-events": "alert_events"},
    "export-diagnostics": {"archive": "vital_records"},
    "export-typed-alerts": {"archive": "vital_records"},
    "export-alert-topic": {
        "archive": "vital_records",
        "device-events": "device_events",
        "device-types": "device_types",
    },
    "export-ward-displays": {
        "vital-points": "vital_points",
        "mews-points": "mews_points",
        "patients": "patients",
    },
    "audit-traces": {"topic-entries": "topic_entries"},
    "load-topics": {"topic-entries": "topic_entries"},
    "export-findings": {"frames": "device_frames"},
    "export-status-changes": {"device-events": "device_events"},
    "export-line-protocol": {
        "vital-points": "vital_points",
        "mews-points": "mews_points",
    },
    "export-ordered-log": {"archive": "vital_records"},
    "load-points": {"vital-points": "vital_points"},
    "upsert-readings": {"archive": "vital_records"},
    "load-wide-rows": {"wide-rows": "wide_rows"},
    "upsert-wide-vitals": {"archive": "vital_records"},
    "upsert-wide-alerts": {"alert-events": "alert_events"},
    "migrate-wide-keys": {"wide-rows": "wide_rows"},
    "apply-retention": {},
    "advance-series": {"vital-points": "vital_points"},
    "repair-series": {"vital-points": "vital_points"},
    "learn-ranges": {"vital-points": "vital_points"},
    "train-deterioration": {"mews-points": "mews_points"},
}


def read_table_rows(input_dir, table):
    return pq.read_table(table_path(input_dir, table)).to_pylist()


@pytest.mark.parametrize("command", INPUTS)
def test_cli_rerun_modifies_no_files(spark, awkward, tmp_path, command):
    argv = [
        command,
        "--table" if command.startswith(("load", "upsert")) else "--output",
        str(tmp_path),
    ]
    argv += [
        f"--{option}={table_path(awkward, table)}"
        for option, table in INPUTS[command].items()
    ]
    if command in (
        "export-status-changes",
        "export-alert-topic",
        "export-ward-displays",
        "apply-retention",
    ):
        argv += ["--as-of", "2026-04-18T00:00"]
    if command == "apply-retention":
        argv += ["--data-dir", awkward]
    input_stats = get_file_stats(awkward)
    cli.main(argv, spark)
    output_stats = get_file_stats(tmp_path)
    cli.main(argv, spark)
    assert output_stats and get_file_stats(tmp_path) == output_stats
    assert get_file_stats(awkward) == input_stats


def test_backfill_report_matches_outputs(spark, awkward, tmp_path):
    report = monitoring.backfill(
        spark, table_path(awkward, "vital_records"), str(tmp_path)
    )
    outputs = monitoring.MonitoringOutputs(spark, str(tmp_path), by_day=True)

    def count_by_patient_day(df, name):
        return (
            df.groupBy("patient_id", "event_date")
            .count()
            .toDF("patient_id", "event_date", name)
        )

    output_dfs = {
        "records": outputs.diagnostics.read().withColumnRenamed(
            "msg_key", "patient_id"
        ),
        "alerts_sent": outputs.alerts.read().withColumnRenamed("msg_key", "patient_id"),
        "wide_row_count": wide.with_key_parts(outputs.wide_vitals.read()),
    }
    for name, df in output_dfs.items():
        assert_same_rows(
            count_by_patient_day(df, name),
            report.select("patient_id", "event_date", name).where(f"{name} > 0"),
        )
    published_ids = column(
        documents.read(outputs.alerts.read(), schemas.ALERT_DOCUMENT),
        "document.alertId",
    )
    assert set(column(outputs.wide_alerts.read(), "a_alert_id")) <= set(published_ids)
    all_time = Period(datetime(1999, 1, 1, tzinfo=UTC), RETENTION_TIME)
    patients_with_vitals = column(
        history.latest_vitals(outputs.vital_points.read(), all_time), "patient_id"
    )
    assert set(patients_with_vitals) == set(
        column(report.where("readings > 0"), "patient_id")
    )


def test_trace_id_propagates_from_message_to_alert(spark, awkward, tmp_path):
    sent_alerts = monitoring.devices_to_alerts(
        spark, table_path(awkward, "device_frames"), str(tmp_path)
    )
    collector_outputs = collector.CollectorOutputs(spark, str(tmp_path))
    monitoring_outputs = monitoring.MonitoringOutputs(spark, str(tmp_path))
    trace_id_expr = "get_json_object(msg_value, '$.traceId')"
    trace_ids = dict(
        collector_outputs.records().selectExpr("frame_id", trace_id_expr).collect()
    )
    assert column(collector_outputs.topics.read(), "frame_id") == sorted(
        row["frame_id"] for row in read_table_rows(awkward, "device_frames")
    )
    assert column(monitoring_outputs.diagnostics.read(), trace_id_expr) == sorted(
        trace_ids.values()
    )
    assert column(monitoring_outputs.alerts.read(), trace_id_expr) == sorted(
        trace_ids[frame_id] for frame_id in column(sent_alerts, "frame_id")
    )


def test_parked_dead_letters_can_be_replayed_again(spark, awkward, tmp_path):
    first = collector.replay_dead_letters(
        spark, table_path(awkward, "dead_letters"), f"{tmp_path}/first"
    )
    second = collector.replay_dead_letters(
        spark, f"{tmp_path}/first/parked", f"{tmp_path}/second"
    )
    expected = first.where("NOT recovered AND retry_count < 100").selectExpr(
        "letter_id", "retry_count + 1 AS retry_count"
    )
    assert_same_rows(
        second.where("retry_count < 100").select("letter_id", "retry_count"), expected
    )
    assert (
        second.where("recovered").isEmpty() and not first.where("recovered").isEmpty()
    )


def test_record_json_export_round_trips(spark, awkward):
    expected = {
        record["message_id"]: to_document(record)
        for record in read_table_rows(awkward, "vital_records")
    }
    rows = record_queries.record_json_export(spark, awkward).collect()
    assert sorted(row.message_id for row in rows) == sorted(expected)
    for row in rows:
        document = expected[row.message_id]
        observations = document["observations"]
        first_obs = (observations and observations[0]) or {}
        patient_id = (document["patient"] or {}).get("patientId")
        assert json.loads(row.msg_value) == document and "\n" not in row.msg_value
        assert row.msg_key == ("unknown" if patient_id is None else patient_id)
        assert row[3:] == (
            document["traceId"],
            None if observations is None else len(observations),
            first_obs.get("displayName"),
            first_obs.get("value"),
            first_obs.get("effectiveTimestamp"),
            (document["processing"] or {}).get("receivedAt"),
        )


def test_alert_json_export_round_trips(spark, awkward):
    expected = {
        alert["alert_id"]: alert
        for alert in run_sql(
            f"FROM ({ALERTS_WITH_SENT_FLAG}) WHERE sent", awkward
        ).to_pylist()
    }
    rows = alert_queries.alert_json_export(spark, awkward).collect()
    assert sorted(row.alert_id for row in rows) == sorted(expected)
    for row in rows:
        alert = expected[row.alert_id]
        iso_ts = format_iso_timestamp(alert["ts"].astimezone(UTC))
        values = {
            vital.parameter: to_document(
                (alert["vital_snapshot"] or {}).get(vital.column)
            )
            for vital in VITALS
        }
        snapshot = {
            parameter: value for parameter, value in values.items() if value is not None
        }
        primary = {
            "parameter": alert["trigger_param"],
            "value": to_document(alert["trigger_value"]),
        }
        passthrough_fields = "alert_id trace_id patient_id severity mews_score risk_level description suggested_action".split()
        assert json.loads(row.msg_value) == to_document(
            {name: alert[name] for name in passthrough_fields}
        ) | {
            "timestamp": iso_ts,
            "windowStart": iso_ts,
            "windowEnd": iso_ts,
            "type": alert["alert_type"],
            "trigger": {
                "primary": primary | {"threshold": None, "trend": None},
                "contributing": [],
            },
            "vitalSnapshot": snapshot,
        }
        assert row.msg_key == alert["patient_id"] and "\n" not in row.msg_value
        assert row[3:] == (
            iso_ts,
            alert["alert_type"],
            alert["trigger_param"],
            alert["description"],
            len(snapshot),
        )


def test_line_protocol_files_match_returned_lines(spark, awkward, tmp_path):
    input_paths = table_path(awkward, "vital_points"), table_path(
        awkward, "mews_points"
    )
    lines = exports.export_line_protocol(spark, *input_paths, str(tmp_path)).collect()
    for measurement in ("vitals", "mews"):
        files = tmp_path.glob(f"run-0/measurement={measurement}/part-*")
        written_lines = [
            line for file in files for line in file.read_text("utf-8").splitlines()
        ]
        assert sorted(written_lines) == sorted(
            row.line_text for row in lines if row.measurement == measurement
        )


@parametrize_slicing
def test_ordered_log_partitions_by_patient_and_preserves_order(
    spark, slicing, awkward, tmp_path
):
    apply_settings(spark, slicing)
    exports.export_ordered_log(
        spark, table_path(awkward, "vital_records"), str(tmp_path), partitions=3
    )
    entries_by_patient = defaultdict(list)
    partitions_by_patient = defaultdict(set)
    for partition_dir in tmp_path.glob("run-0/partition_no=[012]"):
        rows = [
            row
            for file in sorted(partition_dir.glob("part-*"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["log_offset"] for row in rows] == list(range(len(rows)))
        for row in rows:
            entries_by_patient[row["patient_id"]].append(
                (row["published_at"], row["message_id"], row["patient_seq"])
            )
            partitions_by_patient[row["patient_id"]].add(partition_dir.name)
    assert all(len(partitions) == 1 for partitions in partitions_by_patient.values())
    for entries in entries_by_patient.values():
        assert entries == sorted(entries)
        assert [seq for *_, seq in entries] == list(range(1, len(entries) + 1))
    logged_ids = [
        message_id
        for entries in entries_by_patient.values()
        for _, message_id, _ in entries
    ]
    assert sorted(logged_ids) == sorted(
        {record["message_id"] for record in read_table_rows(awkward, "vital_records")}
    )


def test_upsert_does_not_modify_existing_files(spark, awkward, tmp_path):
    stores.load_points(spark, table_path(awkward, "vital_points"), str(tmp_path))
    stats_before = get_file_stats(tmp_path)
    stores.upsert_readings(spark, table_path(awkward, "vital_records"), str(tmp_path))
    assert stats_before.items() < get_file_stats(tmp_path).items()


def test_key_migration_is_idempotent_and_loses_no_rows(spark, awkward, tmp_path):
    migrated_once = stores.migrate_wide_keys(
        spark, table_path(awkward, "wide_rows"), f"{tmp_path}/once"
    )
    migrated_twice = stores.migrate_wide_keys(
        spark, f"{tmp_path}/once/migrated", f"{tmp_path}/twice"
    )
    assert_same_rows(
        migrated_twice.drop("merged_rows"), migrated_once.drop("merged_rows")
    )
    quarantine_count = (
        SnapshotTable(spark, f"{tmp_path}/once/quarantine").read().count()
    )
    assert quarantine_count and quarantine_count + sum(
        column(migrated_once, "merged_rows")
    ) == len(read_table_rows(awkward, "wide_rows"))


def test_retention_nulls_only_value_cells_of_expired_wide_rows(
    spark, awkward, tmp_path
):
    for as_of in (REPORT_TIME, RETENTION_TIME):
        stores.apply_retention(spark, awkward, str(tmp_path), as_of)
    assert read_parquet(
        spark, f"{tmp_path}/vital_records", schemas.VITAL_RECORDS
    ).isEmpty()
    before = wide.with_key_parts(read_table(spark, awkward, "wide_rows"))
    after = wide.with_key_parts(
        SnapshotTable(spark, f"{tmp_path}/wide_rows").read().drop("row_day")
    )
    is_expired = "(row_ts < TIMESTAMP '2026-03-19 00:00:00Z') IS TRUE"
    assert_same_rows(
        after.drop(*schemas.VALUE_CELLS), before.drop(*schemas.VALUE_CELLS)
    )
    assert_same_rows(
        after.where(f"NOT {is_expired}"), before.where(f"NOT {is_expired}")
    )
    assert {
        cell
        for row in after.where(is_expired).select(*schemas.VALUE_CELLS).collect()
        for cell in row
    } == {None}


def test_topic_entry_is_retained_at_ttl_boundary(spark, awkward, tmp_path):
    stores.load_topics(spark, table_path(awkward, "topic_entries"), str(tmp_path))
    for as_of in ("2026-04-12", "2026-04-17", "2026-04-17"):
        stats_before = get_file_stats(tmp_path)
        cli.main(["expire-topics", "--table", str(tmp_path), "--as-of", as_of], spark)
    assert get_file_stats(tmp_path) == stats_before
    cutoff = datetime(2026, 4, 10, tzinfo=UTC)
    entries = [
        entry
        for entry in read_table_rows(awkward, "topic_entries")
        if entry["topic"] == "standardized.vitals"
    ]
    unexpired = [entry for entry in entries if entry["published_at"] >= cutoff]
    assert min(entry["published_at"] for entry in unexpired) == cutoff
    remaining = (
        stores.open_topic_table(spark, str(tmp_path))
        .read()
        .where("topic = 'standardized.vitals'")
    )
    assert column(remaining, "entry_id") == sorted(
        entry["entry_id"] for entry in unexpired
    )


def test_expire_wide_vitals_applies_retention_to_loaded_table(spark, awkward, tmp_path):
    stores.load_wide_rows(spark, table_path(awkward, "wide_rows"), str(tmp_path))
    expected = stores.RETENTION_POLICIES["wide_rows"].apply(
        read_table(spark, awkward, "wide_rows"), RETENTION_TIME
    )
    for _ in range(2):
        table = stores.expire_wide_vitals(spark, str(tmp_path), RETENTION_TIME)
    assert_same_rows(table.read(), expected)
    assert table.versions() == [(0, 0), (0, 1)]


@pytest.mark.parametrize(
    ("job", "table", "kind", "output"),
    [
        (collector.replay_dead_letters, "dead_letters", AppendOnlyTable, "recovered"),
        (collector.replay_dead_letters, "dead_letters", SnapshotTable, "parked"),
        (exports.export_findings, "device_frames", SnapshotTable, ""),
        (
            monitoring.devices_to_alerts,
            "device_frames",
            SnapshotTable,
            monitoring.ALERT_TOPIC,
        ),
        (monitoring.backfill, "vital_records", stores.wide_alerts_table, "wide_alerts"),
    ],
)
def test_rerun_on_appended_and_touched_input_matches_clean_run(
    spark, awkward, tmp_path, job, table, kind, output
):
    rows = pq.read_table(table_path(awkward, table))
    source_dir = tmp_path / "input"
    source_dir.mkdir()
    for name, part in {"a": rows[:30], "b": rows[30:]}.items():
        pq.write_table(part, source_dir / f"{name}.parquet")
        os.utime(source_dir / "a.parquet")
        job(spark, str(source_dir), f"{tmp_path}/grown")
    job(spark, str(source_dir), f"{tmp_path}/clean")
    rerun_df, clean_df = (
        kind(spark, f"{tmp_path}/{run}/{output}").read().drop("batch")
        for run in ("grown", "clean")
    )
    assert (
        column(rerun_df, "to_json(struct(*))")
        == column(clean_df, "to_json(struct(*))")
        != []
    )


def test_collector_replay_recovers_rejected_records_exactly_once(
    spark, awkward, tmp_path
):
    reference_stream = CollectorStream(spark, f"{tmp_path}/right")
    reference_stream.drain(stream_table(spark, awkward, "device_frames"))
    options = [
        "--device-frames",
        table_path(awkward, "device_frames"),
        "--limits",
        "8867-4=0:80",
        "--redact-secrets",
    ]
    cli.main(
        ["stream-collector", *options, "--output", f"{tmp_path}/wrong", "--once"], spark
    )
    replays = [collector.replay_collector(spark, f"{tmp_path}/wrong") for _ in range(2)]
    assert [replay.where("dlq_reason IS NULL").isEmpty() for replay in replays] == [
        False,
        True,
    ]

    replayed_outputs = collector.CollectorOutputs(spark, f"{tmp_path}/wrong")
    downstream_df = read_parquet(
        spark, replayed_outputs.record_location(), schemas.TOPIC
    )
    for published_df in (replayed_outputs.records(), downstream_df):
        assert_same_rows(
            published_df.select(downstream_df.columns),
            reference_stream.outputs.records().select(downstream_df.columns),
        )
    expected_dead_letters = [
        (entry_id, 2)
        for entry_id in column(reference_stream.outputs.dead_letters(), "entry_id")
    ]
    assert (
        column(replayed_outputs.dead_letters(), "(entry_id, retry_count)")
        == expected_dead_letters
    )
    assert replayed_outputs.dead_letters().where("msg_value LIKE '%made-up%'").isEmpty()
    with pytest.raises(ValueError, match="letter_id"):
        collector.replay_dead_letters(
            spark, f"{tmp_path}/wrong/routed", f"{tmp_path}/refused"
        )


def test_extra_json_fields_do_not_affect_parse_status(spark):
    extra_fields = [
        '"_hash": "abc"',
        '"_hash": {"a": [1]}',
        '"_error": 1',
        '"_list": 2',
        '"sequence": {"a": 1, "a": 2}',
    ]
    known_fields = '"type": "vitals", "deviceId": "d", "deviceType": "t", "patientId": "p", "messageId": "m"'
    payloads_df = spark.createDataFrame(
        [(f"{{{known_fields}, {extra}}}",) * 2 for extra in extra_fields],
        "payload string, msg_value string",
    )
    assert (
        set(column(messages.parse_messages(payloads_df), "verdict"))
        == set(column(records.parse_entries(payloads_df), "read_state"))
        == {"ok"}
    )


def test_alert_topic_unifies_all_five_alert_types(spark, awkward):
    typed_alerts, signal_losses, fused, scores, anomalies = (
        run_sql(EXPECTED_SQL[name], awkward).to_pylist()
        for name in (
            "typed_alert_feed",
            "signal_loss_stream",
            "fuse_latest",
            "mews_fused",
            "record_anomalies",
        )
    )
    expected = [tuple(alert.values()) for alert in typed_alerts]
    last_sent = {}
    for loss in sorted(
        signal_losses, key=lambda loss: (loss["alert_ts"], loss["event_id"])
    ):
        patient_id = "unknown" if loss["patient_id"] is None else loss["patient_id"]
        ts = loss["alert_ts"]
        if (
            patient_id not in last_sent
            or (ts - last_sent[patient_id]).total_seconds() >= 30
        ):
            last_sent[patient_id] = ts
            expected.append(
                (
                    str(loss["event_id"]),
                    "SIGNAL_LOSS",
                    loss["device_id"],
                    patient_id,
                    ts,
                    "WARNING",
                )
            )
    rows = QUERIES["alert_topic_job"](spark, awkward).toArrow().to_pylist()
    assert sorted(tuple(row.values())[:6] for row in rows) == sorted(expected)
    assert len({row["alert_type"] for row in rows}) == 5 and len(
        {row["alert_id"] for row in rows}
    ) == len(rows)

    latest_values = {
        (row["message_id"], vital.parameter): row[vital.column]
        for row in fused
        for vital in VITALS
    }
    total_scores = {row["message_id"]: row["total_score"] for row in scores}
    first_anomaly_params = {
        row["message_id"]: row["parameter"]
        for row in anomalies
        if row["anomaly_no"] == 1
    }
    for row in rows:
        source_id = row["source_id"]
        trigger_overrides = {
            "MEWS_THRESHOLD": first_anomaly_params.get(source_id, "heartRate"),
            "CROSS_PARAMETER": "heartRate",
            "SIGNAL_LOSS": None,
        }
        assert row["trigger_param"] == trigger_overrides.get(
            row["alert_type"], row["cause"]
        )
        assert (
            source_id not in total_scores
            or row["trigger_value"] == latest_values[source_id, row["trigger_param"]]
        )
        assert (
            row["mews_score"] == total_scores.get(source_id)
            and row["cause"] in row["description"]
        )


def test_ward_display_export_matches_bigscreen_overview(spark, awkward):
    overview_cards = sorted(
        run_sql(EXPECTED_SQL["bigscreen_overview"], awkward).to_pylist(),
        key=lambda row: row["patient_id"],
    )
    ward_by_patient = {
        row["patient_id"]: row["ward_id"]
        for row in read_table_rows(awkward, "patients")
    }
    rows = QUERIES["ward_display_export"](spark, awkward, total_beds=1).collect()
    assert sorted(row.ward_id for row in rows) == sorted(
        set(ward_by_patient.values()) - {None}
    )
    for row in rows:
        ward_cards, document = [
            card
            for card in overview_cards
            if ward_by_patient.get(card["patient_id"]) == row.ward_id
        ], json.loads(row.document)
        assert (row.occupied_beds, row.free_beds, document["timestamp"]) == (
            len(ward_cards),
            not ward_cards,
            format_iso_timestamp(REPORT_TIME),
        )
        assert row.patient_scores == ",".join(
            f"{card['patient_id']}={card['total_score']}" for card in ward_cards
        )
        assert row.critical == sum(
            card["risk_level"] == "CRITICAL" for card in ward_cards
        )
        for exported, card in zip(document["patients"], ward_cards, strict=True):
            assert exported["vitals"] == {
                vital.parameter: card[vital.column] for vital in VITALS
            }
            assert (
                ",".join(
                    f"{point['t']}={point['s']}" for point in exported["mewsTrend"]
                )
                == card["score_trend"]
            )
    assert column(
        QUERIES["ward_display_export"](spark, awkward, ward_id="W1"), "ward_id"
    ) == ["W1"]


def test_audited_entries_are_traced_or_quarantined(spark, awkward, tmp_path):
    trace_chains = audit.audit_traces(
        spark, table_path(awkward, "topic_entries"), str(tmp_path)
    )
    quarantine = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    entries = read_table(spark, awkward, "topic_entries").where(
        "topic LIKE 'ai.%' OR topic = 'standardized.vitals'"
    )
    assert (
        0
        < quarantine.count()
        == entries.count() - sum(column(trace_chains, "records + diagnostics + alerts"))
    )
    assert quarantine.exceptAll(entries).isEmpty()


def test_cli_queries_single_patient(spark, awkward, tmp_path):
    options = [
        "--patient-id",
        "P0",
        "--end",
        "2026-04-10",
        "--parameters",
        "heartRate, spo2",
        "--page-size",
        "5",
    ]
    cli.main(
        ["patient", "--data-dir", awkward, *options, "--save-to", f"{tmp_path}/page"],
        spark,
    )
    expected = run_sql(
        f"FROM ({EXPECTED_SQL['vitals_series']}) WHERE patient_id = 'P0' AND entry_no <= 5",
        awkward,
    )
    page = spark.read.parquet(f"{tmp_path}/page")
    assert_same_rows(
        page.where("section = 'vitals'").select(expected.column_names), expected
    )
    assert page.count() == 15


def test_cli_runs_queries_and_streams(spark, awkward, tmp_path):
    cli.main(
        [
            "query",
            "risk_summary",
            "--data-dir",
            awkward,
            "--as-of",
            "2020-01-01",
            "--save-to",
            f"{tmp_path}/q",
        ],
        spark,
    )
    assert column(spark.read.parquet(f"{tmp_path}/q"), "patient_count") == [0, 0, 0, 0]
    table_args = [
        f"--{name.replace('_', '-')}={table_path(awkward, name)}"
        for name in ("device_events", "device_types")
    ]
    cli.main(
        ["stream-signal-loss", *table_args, "--output", f"{tmp_path}/s", "--once"],
        spark,
    )
    alerts_df = documents.read(
        AppendOnlyTable(spark, f"{tmp_path}/s/alerts").read(), schemas.ALERT_DOCUMENT
    )
    assert set(
        column(alerts_df, "concat(document.type, length(document.alertId))")
    ) == {"SIGNAL_LOSS30"}
