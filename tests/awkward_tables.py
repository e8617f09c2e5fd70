"""Small edge-case tables covering nulls, duplicates, ties, boundary values, unusual strings and one hot key.

All data is synthetic, including the login secrets and the corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulseward import schemas
from pulseward.queries import REPORT_TIME
from pulseward.vocabulary import VITAL_COLUMNS, VITALS

NAN, INF = float("nan"), float("inf")
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), pa.string())


_OBSERVATION_FIELDS = (
    _string_fields("loinc_code display_name")
    | {
        "value": pa.float64(),
        "unit": pa.string(),
        "effective_ts": _TIMESTAMP_TYPE,
        "device_ts": _TIMESTAMP_TYPE,
    }
    | _string_fields("status body_site method")
)
_QUALITY_FIELDS = {
    "signal_quality": pa.string(),
    "artifacts_detected": pa.bool_(),
    "signal_lost": pa.bool_(),
}
_PROCESSING_FIELDS = {
    "received_at": _TIMESTAMP_TYPE,
    "latency_ms": pa.float64(),
    "validation_status": pa.string(),
}
_SCORE_COLUMNS = "total_score hr_score sbp_score rr_score temp_score avpu_score".split()

SCHEMAS = {
    "tcp_chunks": {
        "conn_id": pa.int64(),
        "chunk_no": pa.int32(),
        "received_at": _TIMESTAMP_TYPE,
        "chunk": pa.binary(),
    },
    "device_frames": {
        "frame_id": pa.int64(),
        "conn_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "payload": pa.string(),
    },
    "dead_letters": (
        {"letter_id": pa.int64()}
        | _string_fields("payload error_reason device_id patient_id")
        | {"failed_at": _TIMESTAMP_TYPE, "retry_count": pa.int32()}
    ),
    "device_events": {"event_id": pa.int64()}
    | _string_fields("device_id device_type patient_id event_kind")
    | {"ts": _TIMESTAMP_TYPE},
    "vital_records": _string_fields("message_id trace_id schema_version")
    | {
        "published_at": _TIMESTAMP_TYPE,
        "source": pa.struct(
            _string_fields("device_id device_type device_model bed_id ward_id")
        ),
        "patient": pa.struct(_string_fields("patient_id assigned_bed_id mrn")),
        "observations": pa.list_(pa.struct(_OBSERVATION_FIELDS)),
        "processing": pa.struct(
            _PROCESSING_FIELDS | {"data_quality": pa.struct(_QUALITY_FIELDS)}
        ),
    },
    "record_topic": {"entry_id": pa.int64()}
    | _string_fields("msg_key msg_value")
    | {"published_at": _TIMESTAMP_TYPE},
    "vital_points": (
        {"write_id": pa.int64()}
        | _string_fields("patient_id parameter unit")
        | {"value": pa.float64(), "ts": _TIMESTAMP_TYPE}
    ),
    "mews_points": (
        {"write_id": pa.int64()}
        | _string_fields("patient_id risk_level")
        | dict.fromkeys(_SCORE_COLUMNS, pa.int32())
        | {"ts": _TIMESTAMP_TYPE}
    ),
    "wide_rows": dict.fromkeys(("row_key", *schemas.WIDE_CELLS), pa.string()),
    "alert_events": (
        _string_fields("alert_id trace_id patient_id")
        | {"ts": _TIMESTAMP_TYPE}
        | _string_fields("alert_type severity")
        | {"mews_score": pa.int32()}
        | _string_fields("risk_level trigger_param")
        | {"trigger_value": pa.float64(), "trigger_threshold": pa.float64()}
        | _string_fields("trigger_trend description suggested_action")
        | {"vital_snapshot": pa.struct(dict.fromkeys(VITAL_COLUMNS, pa.float64()))}
    ),
    "patients": _string_fields("patient_id ward_id bed_id mrn"),
    "device_types": {"device_type": pa.string(), "period_ms": pa.int32()},
    "topic_entries": {"entry_id": pa.int64()}
    | _string_fields("topic msg_key msg_value")
    | {"published_at": _TIMESTAMP_TYPE},
    "patient_requests": (
        {
            "request_id": pa.int64(),
            "patient_id": pa.string(),
            "start_ts": _TIMESTAMP_TYPE,
            "end_ts": _TIMESTAMP_TYPE,
        }
        | {
            "parameters": pa.list_(pa.string()),
            "severity": pa.string(),
            "page_size": pa.int32(),
        }
    ),
}

_PATIENTS = ["P0"] * 5 + ["P1", "P2", "p1", "P1 ", "", "ER_4", "unknown", "Zoë, b=7\n"]
_DEVICES = ["d0"] * 4 + ["d1", "d2", "D1", "", "é"]
_DEVICE_TYPES = ["Monitor", "Monitor", "TempSensor", "monitor", "unknown", "", None]
_UNITS = ["/min", "BPM", "Celsius", " bpm", "C", "mm Hg", "%,sat", "a\\b", "", None]
_RISK_LEVELS = ["STABLE", "WARNING", "CRITICAL", "EMERGENCY", "critical"]
_TYPICAL_VALUES = {
    "heartRate": 80,
    "sysBP": 120,
    "diaBP": 75,
    "spo2": 96,
    "respiratoryRate": 16,
    "temperature": 37,
}
# Time deltas in microseconds, chosen to fall on or just either side of each time threshold in the rules.
_TIME_STEPS_MICROS = [
    0,
    1,
    999,
    500_000,
    1_000_000,
    1_000_000,
    2_000_000,
    2_000_001,
    10_000_000,
    29_999_999,
    30_000_000,
    30_000_001,
]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path. Missing fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all test tables, with their rows shuffled."""
    rng = _RandomDataGenerator(seed)
    frames = [
        {
            "frame_id": frame_id,
            "conn_id": rng.choice([1, 1, 2, 3]),
            "received_at": ts,
            "payload": rng.payload(ts),
        }
        for frame_id, ts in enumerate(rng.times(400))
    ]
    tables = {
        "tcp_chunks": rng.with_copies(
            [chunk for conn_id in range(12) for chunk in rng.connection(conn_id)]
        ),
        "device_frames": frames,
        "dead_letters": [
            rng.dead_letter(letter_id, ts) for letter_id, ts in enumerate(rng.times(60))
        ],
        "device_events": rng.with_copies([rng.event(ts) for ts in rng.times(400)]),
        "vital_records": rng.with_copies([rng.record(ts) for ts in rng.times(400)]),
        "record_topic": [rng.topic_entry(ts) for ts in rng.times(300)],
        "vital_points": [rng.point(ts) for ts in rng.times(400) for _ in range(5)],
        "mews_points": [rng.score(ts) for ts in rng.times(200) for _ in range(2)],
        "wide_rows": list(
            {
                row["row_key"]: row for row in map(rng.wide_row, rng.times(200) * 2)
            }.values()
        ),
        "alert_events": rng.with_copies(
            [rng.alert(ts) for ts in rng.times(150) for _ in range(3)]
        ),
        "patients": [
            {"patient_id": patient_id, "ward_id": ward_id, "bed_id": ward_id and "1"}
            for patient_id, ward_id in {
                "P0": "W1",
                "P1": "W1",
                "P2": None,
                "": "W2",
                "ER_4": "",
                "P9": "unassigned",
            }.items()
        ],
        "device_types": [
            {"device_type": "Monitor", "period_ms": 1000},
            {"device_type": "TempSensor", "period_ms": 15000},
        ],
        "topic_entries": [rng.traced_entry(ts) for ts in rng.times(40) * 8],
        "patient_requests": [rng.request(request_id) for request_id in range(150)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def encode_frames(*payloads: bytes) -> bytes:
    """Encode payloads in the wire format: frames with a four-byte big-endian length prefix."""
    return b"".join(len(payload).to_bytes(4, "big") + payload for payload in payloads)


def format_iso_timestamp(ts: datetime | None) -> str | None:
    """Format a UTC timestamp as ISO 8601 with millisecond precision, as used in the JSON documents."""
    return ts and ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def to_document(value: object) -> object:
    """Convert a stored record, or a nested value, to the topic's JSON representation."""
    if isinstance(value, dict):
        return {
            _to_camel_case(name): to_document(item)
            for name, item in value.items()
            if name != "published_at"
        }
    if isinstance(value, list):
        return [to_document(item) for item in value]
    if isinstance(value, float):
        return value if abs(value) < INF else None
    return format_iso_timestamp(value) if isinstance(value, datetime) else value


def _to_camel_case(column: str) -> str:
    first, *rest = (
        column.replace("_ts", "_timestamp")
        .replace("latency", "processing_latency")
        .split("_")
    )
    return first + "".join(map(str.capitalize, rest))


class _RandomDataGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def number(self) -> int:
        return self.getrandbits(60) - 2**59

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + [self.choice(rows)] * 25

    def times(self, count: int) -> list[datetime]:
        """Generate timestamps stepping back from just after the report time, plus the report period boundaries."""
        boundaries = [
            REPORT_TIME - timedelta(seconds=offset)
            for offset in (0, 10, 30, 3600, 7200, 21600, 86400, 22 * 86400)
        ]
        timestamps = [REPORT_TIME + timedelta(seconds=40)]
        for _ in range(count):
            timestamps.append(
                timestamps[-1]
                - timedelta(
                    microseconds=self.mostly(
                        self.choice(_TIME_STEPS_MICROS), 300_000_000, 60_000_000
                    )
                )
            )
        return (
            timestamps
            + boundaries * 2
            + [boundary - timedelta(microseconds=1) for boundary in boundaries]
        )

    def value(self, parameter: str) -> float:
        typical = _TYPICAL_VALUES.get(parameter, 40)
        return self.mostly(
            round(self.gauss(typical, typical / 30), 1),
            0.0,
            -3.0,
            typical * 1.7,
            typical * 0.55,
            100.0,
        )

    def payload(self, ts: datetime) -> str:
        observations = [
            {
                "code": self.mostly(vital.loinc_code, "0000-0", None),
                "name": self.mostly("Puls", "脉搏", None),
            }
            | {
                "unit": self.choice(_UNITS),
                "value": self.mostly(value, str(value), int(value)),
            }
            for vital in self.choices(VITALS, k=self.choice([0, 1, 3, 8]))
            for value in [self.value(vital.parameter)]
        ]
        edge_case_items = [
            [{}],
            [7],
            [None],
            *(
                [{"value": value}]
                for value in (None, "1e2", " 7", "", True, [1], "7\n")
            ),
        ]
        naive_ts = ts.replace(tzinfo=None)
        message = {
            "type": self.mostly("vitals", "auth", "disconnect", "Vitals", None),
            "deviceId": self.mostly(self.choice(_DEVICES), None, 17),
            "deviceType": self.mostly("Monitor", *_DEVICE_TYPES),
            "deviceModel": self.mostly(None, "", "Ørnby"),
            "patientId": self.mostly(self.choice(_PATIENTS), None),
            "timestamp": self.mostly(
                self.choice(
                    [
                        format_iso_timestamp(ts - timedelta(seconds=1)),
                        naive_ts.isoformat(),
                        f"{naive_ts.isoformat()}-00:01",
                    ]
                ),
                None,
                "",
                "soon",
                "2026-02-30T00:00:00Z",
                "2026-04-09 10:00:00",
                "2026-04-09T10:00:00.1234567Z",
            ),
            "sequence": self.mostly(
                self.randrange(150), None, "3", -1, 2.5, 2**62, 2**62 + 1
            ),
            "observations": self.mostly(
                observations,
                None,
                "none",
                {},
                *(observations + extra for extra in edge_case_items),
            ),
            "reason": self.choice([None, "", "battery"]),
            "secret": "made-up-secret",
        }
        text = json.dumps(
            {
                name: item
                for name, item in message.items()
                if item is not None or self.random() < 0.5
            }
        )
        return self.mostly(
            text,
            "",
            "null",
            f"[{text}]",
            text[:-9],
            text + text,
            text + " x",
            text.replace('"', "'"),
        )

    def connection(self, conn_id: int) -> list[dict]:
        auth_payload = json.dumps(
            {"type": "auth", "deviceId": "d1", "patientId": self.choice(["P1", None])}
        ).encode()
        payloads = [
            self.mostly(self.payload(REPORT_TIME).encode(), b"", b"\xff\xfe{}")
            for _ in range(conn_id % 4 * 3)
        ]
        payloads += [
            self.payload(REPORT_TIME).encode() for _ in range(40 if conn_id == 1 else 0)
        ]
        trailing_bytes = [
            b"",
            b"",
            b"\0\0",
            b"\0\0\0\x09cut",
            b"\0\x10\0\x01" + encode_frames(auth_payload),
        ][conn_id % 5]
        data = (
            encode_frames(*payloads)
            if conn_id in (0, 6, 7)
            else encode_frames(auth_payload, *payloads)
        ) + trailing_bytes
        offsets = sorted(
            [0, len(data), *self.choices(range(len(data) + 1), k=len(data) // 150)]
        )
        return [
            {
                "conn_id": conn_id,
                "chunk_no": 2 * index,
                "received_at": ts,
                "chunk": data[start:stop],
            }
            for index, (start, stop, ts) in enumerate(
                zip(offsets, offsets[1:], self.times(len(offsets)))
            )
        ]

    def dead_letter(self, letter_id: int, ts: datetime) -> dict:
        metadata = {
            "patient_id": self.choice(["P7", None]),
            "retry_count": self.choice([None, 0, 3, 2**31 - 1]),
        }
        return {
            "letter_id": letter_id,
            "payload": self.payload(ts),
            "failed_at": ts,
        } | metadata

    def event(self, ts: datetime) -> dict:
        return {
            "event_id": self.number(),
            "device_id": self.mostly(self.choice(_DEVICES), None, "rare", "rarer"),
            "device_type": self.choice(_DEVICE_TYPES),
            "patient_id": self.choice(["P0", "P0", "P0 ", "", None]),
            "event_kind": self.mostly(
                self.choice(["vitals"] * 4 + ["auth", "auth", "disconnect"]),
                "ping",
                "AUTH",
            ),
            "ts": ts,
        }

    def record(self, ts: datetime) -> dict:
        effective_ts = self.mostly(
            ts,
            ts - timedelta(seconds=10),
            ts - timedelta(minutes=9),
            ts.replace(year=2000),
        )
        observations = [
            {
                "loinc_code": self.mostly(
                    vital.loinc_code, None, vital.loinc_code + " "
                ),
                "display_name": self.mostly("Puls", None, '"脉搏"\n\\'),
                "value": self.mostly(self.value(vital.parameter), None, NAN, -INF),
                "unit": self.choice(_UNITS),
                "effective_ts": self.mostly(effective_ts, None),
                "device_ts": self.mostly(
                    ts - timedelta(milliseconds=self.randrange(-3, 20)), None
                ),
                "status": self.mostly("final", None, "Final"),
            }
            for vital in self.choice([VITALS, VITALS, self.choices(VITALS, k=3)])
        ]
        processing = {
            "received_at": self.mostly(ts, None),
            "latency_ms": self.choice(
                [0.0, 1.0, 1.5, 500.0, 900.0, -2.0, NAN, INF, None]
            ),
            "validation_status": self.mostly("passed", None, "PASSED"),
            "data_quality": self.mostly(
                dict(zip(_QUALITY_FIELDS, ("good", False, None))), None
            ),
        }
        return {
            "message_id": f"m{self.number()}",
            "trace_id": f"t{self.number()}",
            "schema_version": self.mostly("2.0", "1.0"),
            "published_at": ts + timedelta(milliseconds=self.choice([0, 0, 14, 15])),
            "source": self.mostly(
                {
                    "device_id": self.mostly(self.choice(_DEVICES), None),
                    "device_type": self.choice(_DEVICE_TYPES),
                },
                None,
            ),
            "patient": self.mostly({"patient_id": self.choice(_PATIENTS)}, None, {}),
            "observations": self.mostly(observations, None, [], [None, *observations]),
            "processing": self.mostly(processing, None),
        }

    def topic_entry(self, ts: datetime) -> dict:
        document = to_document(self.record(ts)) | {
            "messageId": f"m{self.randrange(600)}"
        }
        overrides = [
            {"messageId": None},
            {"messageId": ""},
            {"traceId": None},
            {"patient": "P1"},
            {"source": []},
            {"processing": ""},
            {"observations": {}},
            {"observations": [{"value": "72"}]},
            {"relay": {"hops": 2}},
            {"processing": {"processingLatencyMs": "slow", "dataQuality": 3}},
            {"schemaVersion": 2},
        ]
        text = json.dumps(document | self.choice([{}] * 40 + overrides))
        return {
            "entry_id": self.number(),
            "msg_key": self.choice(["P1", None]),
            "msg_value": self.mostly(
                text, None, "", " ", text[:-1], f"[{text}]", text + "}"
            ),
            "published_at": ts,
        }

    def traced_entry(self, ts: datetime) -> dict:
        topics = "standardized.vitals ai.diagnostic.input ai.alerts device.status AI.ALERTS".split()
        trace_fields = {
            "traceId": self.mostly(f"é{self.randrange(90)}", "", None, 7, ["t"]),
            "_hash": "x",
        }
        text = json.dumps(
            trace_fields | _RandomDataGenerator(f"{ts} {trace_fields}").findings()
        )
        age = timedelta(
            days=self.choice([0, 0, 1.5, 3, 5.5, 7, 30]),
            microseconds=self.choice([0, 0, 159_999, 160_000]),
        )
        return {
            "entry_id": self.number(),
            "topic": self.mostly(
                self.choice(topics), "validation.alert", "dead.letter.queue", ""
            ),
            "msg_value": self.mostly(
                text,
                None,
                "",
                text[:-1],
                f"[{text}]",
                text + text,
                f'{{"inner": {text}}}',
            ),
            "published_at": ts - age,
        }

    def findings(self) -> dict:
        vitals = {
            name: self.mostly(
                {"value": self.mostly(self.value(name), "72", None, 7)}, 3
            )
            for name in _TYPICAL_VALUES
        }
        score = {
            "totalScore": self.mostly(self.randrange(12), "7", 7.5, 2**40),
            "riskLevel": self.choice(_RISK_LEVELS),
        }
        return {
            "alertId": self.mostly(f"a{self.randrange(40)}", "", None, 5),
            "messageId": self.mostly(f"m{self.number()}", None, 5),
            "patientId": self.mostly("P0", "P0 ", "", None, 0),
            "type": self.mostly("MEWS_THRESHOLD", None, []),
            "severity": self.mostly(self.choice(_RISK_LEVELS), None),
            "mews": self.mostly(score, None, json.dumps(score)),
            "vitals": self.mostly(vitals, [vitals]),
        }

    def request(self, request_id: int) -> dict:
        start, end = sorted(
            self.sample(self.times(50), 2), reverse=self.mostly(False, True)
        )
        return {
            "request_id": request_id,
            "patient_id": self.choice([*_PATIENTS, "nobody"]),
            "start_ts": self.choice([start, None]),
            "end_ts": self.choice([end, None]),
            "parameters": self.choice(
                [
                    None,
                    [],
                    [None],
                    ["HeartRate"],
                    ["spo2", None, "spo2"],
                    ["sysBP", "heartRate"],
                ]
            ),
            "severity": self.choice([None, "", *_RISK_LEVELS]),
            "page_size": self.choice(
                [None, None, -1, 0, 1, 7, 1000, 1001, 10_000, 10_001]
            ),
        }

    def point(self, ts: datetime) -> dict:
        parameter = self.mostly(
            self.choice([*_TYPICAL_VALUES, "heartRate", "heartRate"]), "HeartRate", ""
        )
        return {
            "write_id": self.number(),
            "patient_id": self.choice(_PATIENTS),
            "parameter": parameter,
            "unit": self.choice(_UNITS),
            "value": self.mostly(self.value(parameter), NAN, INF),
            "ts": ts,
        }

    def score(self, ts: datetime) -> dict:
        key_fields = {
            "write_id": self.number(),
            "patient_id": self.choice([*_PATIENTS[:-1], "P8"]),
            "ts": ts,
        }
        scores = {
            column: self.mostly(self.randrange(10), None) for column in _SCORE_COLUMNS
        }
        return key_fields | scores | {"risk_level": self.choice([*_RISK_LEVELS, None])}

    def wide_row(self, ts: datetime) -> dict:
        patient_id = self.choice(_PATIENTS)
        millis = int(ts.timestamp() * 1000)
        reverse_ts = 2**63 - 1 - millis
        reverse_ts_truncated = 2**63 - 1 - millis // 1000 * 1000
        suffix = self.mostly(
            self.choice(
                [f"{reverse_ts_truncated:020}", reverse_ts_truncated, reverse_ts]
            ),
            "latest",
            f"{reverse_ts}\n",
            2**63,
            "1" * 19,
            f"00{reverse_ts}",
        )
        cells = {
            cell: self.choice(
                ["72.0", "-3", "36.66", "7", "1e2", "@R?", "", None, None]
            )
            for cell in schemas.WIDE_CELLS
        }
        return {
            "row_key": self.mostly(f"{patient_id}_{suffix}", str(suffix))
        } | self.mostly(cells, {})

    def alert(self, ts: datetime) -> dict:
        snapshot = {
            column: self.choice([72.0, 36.6, None, NAN]) for column in VITAL_COLUMNS
        }
        return {
            "alert_id": f"a{self.number()}",
            "trace_id": self.mostly("t", None),
            "patient_id": self.choice(_PATIENTS),
            "ts": ts,
            "alert_type": self.choice(
                ["MEWS_THRESHOLD", "MEWS_THRESHOLD", "SIGNAL_LOSS"]
            ),
            "severity": self.choice(_RISK_LEVELS[1:]),
            "mews_score": self.mostly(7, None),
            "trigger_param": self.choice(["heartRate", None, None, ""]),
            "trigger_value": self.choice([72.0, 0.25, None, NAN, 12345678.0]),
            "description": self.choice([None, "", 'Said "help"\r\n\t救命 \\ 🚑']),
            "suggested_action": self.choice([None, "look"]),
            "vital_snapshot": self.mostly(snapshot, None),
        }
