"""Tests for collector output records and the options of the related operators."""

import json

import pytest

from pulseward import schemas
from pulseward.operators import messages, records
from pulseward.plans.collector import CollectorOutputs
from pulseward.queries import REPORT_TIME
from pulseward.sources import kafka
from pulseward.sources.tables import read_table
from tests.support import column

pytestmark = pytest.mark.side_by_side

HEADER = {
    "type": "vitals",
    "deviceId": "d1",
    "deviceType": "Monitor",
    "patientId": "P1",
}


def frames(spark, *payloads):
    rows = [
        (frame_id, 1, REPORT_TIME, json.dumps(payload))
        for frame_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.DEVICE_FRAMES)


def test_routes_expected_document_to_each_topic(spark, tmp_path):
    observations = [
        {"code": "8867-4", "name": "Pulse", "value": "72", "unit": "BPM"},
        {"code": "2708-6", "deviceTimestamp": "not set"},
    ]
    valid = HEADER | {
        "timestamp": "2026-04-10T07:59:59.75+08:00",
        "observations": observations,
    }
    invalid = HEADER | {"observations": [{"code": "8867-4", "value": 300.1}]}
    unsupported = {"type": "ping"}
    outputs = CollectorOutputs(spark, str(tmp_path))
    outputs.write(
        messages.route(frames(spark, valid, invalid, unsupported), ["frame_id"]),
        ("frame_id",),
        0,
    )

    (entry,) = outputs.records().collect()
    defaults = {
        "effectiveTimestamp": "2026-04-09T23:59:59.750Z",
        "status": "final",
        "bodySite": None,
        "method": None,
    }
    assert entry.msg_key == "P1"
    assert json.loads(entry.msg_value) == {
        "schemaVersion": "2.0",
        "messageId": entry.message_id,
        "traceId": entry.trace_id,
        "source": {
            "deviceId": "d1",
            "deviceType": "Monitor",
            "deviceModel": "Simulator-v1.0",
            "bedId": None,
            "wardId": None,
        },
        "patient": {"patientId": "P1", "assignedBedId": None, "mrn": None},
        "observations": [
            {"loincCode": "8867-4", "displayName": "Pulse", "value": 72, "unit": "/min"}
            | defaults
            | {"deviceTimestamp": "2026-04-09T23:59:59.750Z"},
            {
                "loincCode": "2708-6",
                "displayName": "",
                "value": 0,
                "unit": "",
                "deviceTimestamp": "not set",
            }
            | defaults,
        ],
        "processing": {
            "receivedAt": "2026-04-10T00:00:00.000Z",
            "processingLatencyMs": 250,
            "validationStatus": "warning",
            "dataQuality": {
                "signalQuality": "poor",
                "artifactsDetected": True,
                "signalLost": True,
            },
        },
    }
    invalid_doc, unsupported_doc = map(
        json.loads, column(outputs.dead_letters(), "msg_value", by="frame_id")
    )
    assert (invalid_doc["dlqReason"], invalid_doc["observations"][0]["value"]) == (
        "validation_failed",
        300.1,
    )
    assert unsupported_doc == {
        "rawPayload": '{"type": "ping"}',
        "dlqReason": "unsupported_type",
        "routedAt": "2026-04-10T00:00:00.000Z",
    }

    (parsed,) = records.parse_entries(outputs.records().select("msg_value")).collect()
    assert (
        parsed.read_state,
        parsed.processing.latency_ms,
        parsed.processing.data_quality.signal_lost,
    ) == ("ok", 250, True)


def test_utc_offsets_can_be_ignored(spark):
    parsed = messages.parse_messages(
        frames(spark, HEADER | {"timestamp": "2026-07-21T18:00:00+08:00"})
    )
    assert (
        messages.with_timestamps(parsed).first().normalized
        == "2026-07-21T10:00:00.000Z"
    )
    assert (
        messages.with_timestamps(parsed, ignore_offsets=True).first().normalized
        == "2026-07-21T18:00:00.000Z"
    )


def test_supports_custom_unit_aliases(spark):
    frames_df = frames(
        spark,
        HEADER
        | {
            "observations": [
                {"unit": unit} for unit in ("C", "deg.", "degr", "Beats Per Minute")
            ]
        },
    )
    assert column(messages.parse_messages(frames_df), "observations.unit") == [
        ["C", "deg.", "degr", "/min"]
    ]
    aliases = messages.UNIT_ALIASES | {"°C": ("c", "deg.")}
    assert column(messages.parse_messages(frames_df, aliases), "observations.unit") == [
        ["°C", "°C", "degr", "/min"]
    ]


def test_scientific_notation_is_valid_in_numbers_but_not_strings(spark):
    payloads = (
        HEADER | {"observations": [{"value": value}]}
        for value in (1e-7, "1e-07", "NaN")
    )
    assert column(
        messages.parse_messages(frames(spark, *payloads)), "verdict", by="frame_id"
    ) == ["ok", "bad_value", "bad_value"]


def test_topic_observations_must_be_objects_with_numeric_values(spark):
    cases = (
        [{"value": 7}, {"value": None}, {}],
        [None],
        [{"value": "NaN"}],
        [{"value": ""}],
        [[]],
        "[]",
    )
    entries = spark.createDataFrame(
        [
            (index, json.dumps({"messageId": "m", "observations": items}))
            for index, items in enumerate(cases)
        ],
        "place int, msg_value string",
    )
    assert (
        column(records.parse_entries(entries), "read_state", by="place")
        == ["ok"] + ["malformed"] * 5
    )


def test_device_events_exclude_secrets(spark, awkward):
    events = messages.extract_device_events(
        read_table(spark, awkward, "device_frames")
    ).collect()
    assert any(event.event_kind == "auth" for event in events)
    assert "secret" not in repr(events)


def test_kafka_messages_round_trip(spark):
    rows = [
        (b"P1", "é".encode(), partition, offset, REPORT_TIME)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    entries = kafka.from_kafka_messages(
        spark.createDataFrame(
            rows,
            "key binary, value binary, partition int, offset long, timestamp timestamp",
        )
    )
    assert entries.dtypes == spark.createDataFrame([], schemas.TOPIC).dtypes
    assert len(set(column(entries, "entry_id"))) == 4
    assert kafka.to_kafka_messages(entries).first().asDict() == {
        "key": "P1",
        "value": "é",
    }
