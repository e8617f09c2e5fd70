"""Boundary-value tests for queries, using small synthetic inputs and hand-computed expected results.

Timestamps are given as offsets in seconds from the report time.
"""

from datetime import datetime, timedelta

import pytest

from pulseward.queries import REPORT_TIME
from pulseward.vocabulary import VITALS
from tests import awkward_tables
from tests.support import QUERIES

pytestmark = pytest.mark.side_by_side
MICROSECOND_IN_SECONDS = 1e-6


def at(seconds):
    return REPORT_TIME + timedelta(seconds=seconds)


def make_device_events(*rows):
    return [
        {
            "event_id": event_id,
            "device_id": device_id,
            "event_kind": event_kind,
            "ts": at(seconds),
            "patient_id": patient_id,
        }
        | {"device_type": None if event_kind == "disconnect" else "Monitor"}
        for event_id, (device_id, event_kind, seconds, patient_id) in enumerate(rows)
    ]


def points(*rows, parameter="heartRate"):
    return [
        {
            "write_id": write_id,
            "patient_id": "p",
            "parameter": parameter,
            "ts": at(seconds),
            "value": float(value),
        }
        for write_id, (seconds, value) in enumerate(rows)
    ]


def record(message_id, seconds, device_id="d", **values):
    observations = [
        {
            "loinc_code": vital.loinc_code,
            "value": float(values[vital.column]),
            "effective_ts": at(seconds),
        }
        for vital in VITALS
        if vital.column in values
    ]
    id_fields = {"source": {"device_id": device_id}, "patient": {"patient_id": "p"}}
    return {
        "message_id": message_id,
        "published_at": at(seconds),
        "observations": observations,
    } | id_fields


def alerts(*seconds):
    common_fields = {
        "patient_id": "p",
        "alert_type": "SIGNAL_LOSS",
        "severity": "CRITICAL",
    }
    return [
        {"alert_id": f"a{index}", "ts": at(offset)} | common_fields
        for index, offset in enumerate(seconds)
    ]


# Device a is rebound from patient p to q, b authenticates and disconnects at the same timestamp,
# c never authenticates, and one event has a null device ID.
DEVICE_TABLES = {
    "device_events": make_device_events(
        ("a", "auth", -120, "p"),
        ("a", "vitals", -90, "q"),
        ("a", "auth", -60, "q"),
        ("a", "vitals", -30, "q"),
        ("b", "auth", -60 - MICROSECOND_IN_SECONDS, "p"),
        ("b", "disconnect", -60 - MICROSECOND_IN_SECONDS, None),
        ("c", "vitals", -1, None),
        ("e", "auth", -30 - MICROSECOND_IN_SECONDS, "q"),
        (None, "auth", -5, "p"),
    )
}
FALLING_VITALS_RECORDS = [
    record(f"m{n}", n, heart_rate=100, sys_bp=100) for n in (0, 1)
]

CASES = {
    "device_binding": (
        DEVICE_TABLES,
        "device_id current_patient_id last_patient_id bound_at released_at",
        [
            ("a", "q", "q", -60, None),
            (
                "b",
                None,
                "p",
                -60 - MICROSECOND_IN_SECONDS,
                -60 - MICROSECOND_IN_SECONDS,
            ),
            ("e", "q", "q", -30 - MICROSECOND_IN_SECONDS, None),
        ],
    ),
    "patient_devices": (
        DEVICE_TABLES,
        "patient_id device_ids total_devices total_patients",
        [("q", "a,e", 2, 1)],
    ),
    "device_counts": (
        DEVICE_TABLES,
        "device_type online_devices offline_devices unregistered_devices",
        [("Monitor", 2, 1, 1)],
    ),
    "device_activity": (
        DEVICE_TABLES,
        "device_id silent_ms idle",
        [("a", 30_000, False), ("e", 30_000, True)],
    ),
    "device_health_stream_job": (
        DEVICE_TABLES,
        "device_id first_warning_ts warnings",
        [("e", 0, 1)],
    ),
    "device_status_changes": (
        DEVICE_TABLES,
        "device_id change_no cause changed_at",
        [
            ("a", 1, "auth", -120),
            ("b", 1, "auth", -60 - MICROSECOND_IN_SECONDS),
            ("b", 2, "disconnect", -60 - MICROSECOND_IN_SECONDS),
            ("c", 1, "vitals", -1),
            ("e", 1, "auth", -30 - MICROSECOND_IN_SECONDS),
            ("e", 2, "idle", -MICROSECOND_IN_SECONDS),
        ],
    ),
    "binding_history": (
        DEVICE_TABLES,
        "device_id patient_id valid_to end_reason transferred",
        [
            ("a", "p", -60, "rebound", False),
            ("a", "q", None, None, True),
            ("b", "p", -60 - MICROSECOND_IN_SECONDS, "disconnect", False),
            ("e", "q", None, None, False),
        ],
    ),
    "binding_mismatches": (
        DEVICE_TABLES,
        "device_id claimed_patient_id bound_patient_id problem",
        [("a", "q", "p", "other_patient"), ("c", "", None, "unbound")],
    ),
    "active_connections_series": (
        DEVICE_TABLES,
        "minute_start opened closed active_at_end",
        [(-120, 2, 1, 1), (-60, 1, 0, 2)],
    ),
    "trend_five_minutes": (
        {
            "vital_points": points(
                (0, 1), (0, 100), (300, 115), (300 + MICROSECOND_IN_SECONDS, 138)
            )
        },
        "ts window_points start_ts change_pct abnormal",
        [
            (0, 1, 0, 0, False),
            (300, 2, 0, 15, False),
            (300 + MICROSECOND_IN_SECONDS, 2, 300, 20, True),
        ],
    ),
    "baseline_exact": (
        {"vital_points": points((0, 10), (1, 14), (2, "nan"))},
        "sample_count baseline_mean baseline_stddev",
        [(1, 10, 0), (2, 12, 2**0.5)],
    ),
    "clipped_baseline": (
        {
            "vital_points": points(*enumerate([0] * 9 + [10]))
            + points(*enumerate([0] * 10 + [10]), parameter="spo2")
        },
        "parameter kept removed baseline_mean baseline_stddev",
        [("heartRate", 10, 0, 1, 3), ("spo2", 10, 1, 0, 0)],
    ),
    "vitals_hourly_rollup": (
        {
            "vital_points": points(
                (-MICROSECOND_IN_SECONDS, 59.9),
                (0, 60),
                (1, 100),
                (3600 - MICROSECOND_IN_SECONDS, 100.1),
            )
        },
        "hour_start points latest_value below_normal above_normal",
        [(-3600, 1, 59.9, 1, 0), (0, 3, 100.1, 0, 1)],
    ),
    "risk_episodes": (
        {
            "mews_points": [
                {
                    "write_id": second,
                    "patient_id": "p",
                    "ts": at(second),
                    "total_score": score,
                }
                for second, score in enumerate([4, 5, 7, 7, None, 9])
            ]
        },
        "started_at recovered_at scores peak_at peak_level",
        [(1, 4, 3, 2, "CRITICAL"), (5, None, 1, 5, "EMERGENCY")],
    ),
    "fuse_sessions": (
        {
            "vital_records": [
                record("a", 0, spo2=90),
                record("c", 2, "e", spo2=92),
                record("b", 2, spo2=91),
                record("z", 4 + MICROSECOND_IN_SECONDS),
            ]
        },
        "session_start session_end records devices spo2",
        [
            (0, 4, 3, 2, 92),
            (4 + MICROSECOND_IN_SECONDS, 6 + MICROSECOND_IN_SECONDS, 1, 1, None),
        ],
    ),
    "active_devices": (
        {
            "vital_records": [
                record("a", 0, "y", spo2=90),
                record("b", 1, "x", sys_bp=120),
                record("c", 2, None, spo2=91),
            ]
        },
        "message_id active_devices oldest_value_ts",
        [("a", "y", 0), ("b", "x,y", 0), ("c", "x", 1)],
    ),
    "cross_parameter_alerts": (
        {
            "vital_records": [
                *FALLING_VITALS_RECORDS,
                record("m2", 2, heart_rate=89.8, sys_bp=90),
                record("m3", 3, sys_bp=90),
                record("m4", 4),
            ]
        },
        "message_id pattern_name hr_rate other_rate",
        [("m3", "hr_down_sbp_down", -5.1, -10)],
    ),
    "typed_alert_feed": (
        {
            "vital_records": [
                record(f"m{offset}", offset, heart_rate=40, sys_bp=120, resp_rate=15)
                for offset in (0, 30 - MICROSECOND_IN_SECONDS, 30)
            ]
        },
        "event_ts alert_type severity",
        [(0, "MEWS_THRESHOLD", "WARNING"), (30, "MEWS_THRESHOLD", "WARNING")],
    ),
    "patient_page": (
        {
            "patient_requests": [
                {
                    "request_id": 1,
                    "patient_id": "p",
                    "start_ts": at(0),
                    "end_ts": at(9),
                    "page_size": 2,
                }
            ],
            "vital_points": points((-MICROSECOND_IN_SECONDS, 1), (0, 2), (9, 3)),
            "alert_events": alerts(-MICROSECOND_IN_SECONDS, 0, 5, 5, 9),
        },
        "section entry_no total_entries ts alert_id",
        [
            ("alerts", 1, 3, 5, "a2"),
            ("alerts", 2, 3, 5, "a3"),
            ("mews", 0, 0, None, None),
            ("vitals", 1, 1, 0, None),
        ],
    ),
    "ward_alert_burden": (
        {
            "alert_events": alerts(-10, 20 - MICROSECOND_IN_SECONDS, 20),
            "patients": [{"patient_id": "p"}],
        },
        "ward_id raised sent urgent_suppressed",
        [("unassigned", 1, 1, 0), ("unassigned", 2, 1, 1)],
    ),
    "alert_context": (
        {
            "alert_events": alerts(10),
            "vital_points": points(
                (-3590 - MICROSECOND_IN_SECONDS, 1),
                (-3590, 2),
                (10 - MICROSECOND_IN_SECONDS, 0),
                (10, 9),
            ),
        },
        "parameter points max_value mean_value latest_value",
        [("heartRate", 2, 2, 1, 0), ("spo2", 0, None, None, None)],
    ),
    "latency_histogram": (
        {
            "vital_records": [
                record(f"m{ms}", 0) | {"processing": {"latency_ms": ms}}
                for ms in (1, 1, 500, 500.5, None)
            ]
        },
        "upper_ms records latency_sum_ms",
        [
            ("+Inf", 3, 1001.5),
            *((upper_bound, 1, 1) for upper_bound in "1 10 100 2 20 200 5 50".split()),
            ("500", 2, 501),
        ],
    ),
    "enum_conformance": (
        {"vital_records": [record("m", 0, spo2=90) | {"schema_version": "2.0 "}] * 2},
        "field_name field_value occurrences allowed",
        [
            ("device_type", "", 1, False),
            ("loinc_code", "2708-6", 1, True),
            ("schema_version", "2.0 ", 1, False),
            ("signal_quality", "", 1, False),
            ("status", "", 1, False),
            ("validation_status", "", 1, False),
        ],
    ),
}


def plain(value):
    if isinstance(value, datetime):
        value = (value - REPORT_TIME).total_seconds()
    return round(value, 7) if isinstance(value, float) else value


@pytest.mark.parametrize("name", CASES)
def test_query_handles_boundary_values(spark, tmp_path, name):
    tables, columns, expected = CASES[name]
    dataset_dir = awkward_tables.write(
        tmp_path, dict.fromkeys(awkward_tables.SCHEMAS, []) | tables
    )
    rows = (
        QUERIES[name](spark, dataset_dir).select(columns.split()).toArrow().to_pylist()
    )
    assert sorted(tuple(map(plain, row.values())) for row in rows) == [
        tuple(map(plain, row)) for row in expected
    ]
