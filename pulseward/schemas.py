"""Explicit schemas for the stored tables and JSON documents. Schema inference is never used."""

from pulseward.vocabulary import VITAL_COLUMNS

RECORD_VERSION = "2.0"
DIAGNOSTIC_VERSION = "1.0"

TCP_CHUNKS = "conn_id bigint, chunk_no int, received_at timestamp, chunk binary"

DEVICE_FRAMES = "frame_id bigint, conn_id bigint, received_at timestamp, payload string"

DEAD_LETTERS = """
    letter_id bigint, payload string, error_reason string, device_id string, patient_id string,
    failed_at timestamp, retry_count int"""

DEVICE_EVENTS = """
    event_id bigint, device_id string, device_type string, patient_id string, event_kind string,
    ts timestamp"""

VITAL_RECORDS = """
    message_id string, trace_id string, schema_version string, published_at timestamp,
    source struct<device_id string, device_type string, device_model string, bed_id string,
                  ward_id string>,
    patient struct<patient_id string, assigned_bed_id string, mrn string>,
    observations array<struct<loinc_code string, display_name string, value double, unit string,
                              effective_ts timestamp, device_ts timestamp, status string,
                              body_site string, method string>>,
    processing struct<received_at timestamp, latency_ms double, validation_status string,
                      data_quality struct<signal_quality string, artifacts_detected boolean,
                                          signal_lost boolean>>"""
RECORD_COLUMNS = (
    "message_id",
    "trace_id",
    "schema_version",
    "published_at",
    "source",
    "patient",
    "observations",
    "processing",
)

TOPIC = "entry_id bigint, msg_key string, msg_value string, published_at timestamp"

TOPIC_ENTRIES = "entry_id bigint, topic string, msg_key string, msg_value string, published_at timestamp"

VITAL_POINTS = """
    write_id bigint, patient_id string, parameter string, unit string, value double, ts timestamp"""

MEWS_POINTS = """
    write_id bigint, patient_id string, risk_level string, total_score int, hr_score int,
    sbp_score int, rr_score int, temp_score int, avpu_score int, ts timestamp"""

VALUE_CELLS = tuple(f"v_{column}" for column in VITAL_COLUMNS)
SCORE_CELLS = (
    "m_total_score",
    "m_risk_level",
    "m_heart_rate",
    "m_sys_bp",
    "m_resp_rate",
    "m_temperature",
    "m_avpu",
)
DETAIL_CELLS = ("d_device_ids", "d_timestamp", "d_data_quality")
WIDE_CELLS = VALUE_CELLS + SCORE_CELLS + DETAIL_CELLS
WIDE_ROWS = ", ".join(f"{column} string" for column in ("row_key", *WIDE_CELLS))
ALERT_CELLS = (
    "a_type",
    "a_severity",
    "a_mews_score",
    "a_risk_level",
    "a_description",
    "a_suggested_action",
    "a_timestamp",
    "a_trace_id",
    "a_trigger_param",
    "a_trigger_value",
    "a_vital_snapshot",
    "a_alert_id",
)

ALERT_EVENTS = """
    alert_id string, trace_id string, patient_id string, ts timestamp, alert_type string,
    severity string, mews_score int, risk_level string, trigger_param string, trigger_value double,
    trigger_threshold double, trigger_trend string, description string, suggested_action string,
    vital_snapshot struct<heart_rate double, sys_bp double, dia_bp double, spo2 double,
                          resp_rate double, temperature double>"""

PATIENTS = "patient_id string, ward_id string, bed_id string, mrn string"

DEVICE_TYPES = "device_type string, period_ms int"

PATIENT_REQUESTS = """
    request_id bigint, patient_id string, start_ts timestamp, end_ts timestamp, parameters array<string>,
    severity string, page_size int"""

TABLES = {
    "tcp_chunks": TCP_CHUNKS,
    "device_frames": DEVICE_FRAMES,
    "dead_letters": DEAD_LETTERS,
    "device_events": DEVICE_EVENTS,
    "vital_records": VITAL_RECORDS,
    "record_topic": TOPIC,
    "vital_points": VITAL_POINTS,
    "mews_points": MEWS_POINTS,
    "wide_rows": WIDE_ROWS,
    "alert_events": ALERT_EVENTS,
    "patients": PATIENTS,
    "device_types": DEVICE_TYPES,
    "topic_entries": TOPIC_ENTRIES,
    "patient_requests": PATIENT_REQUESTS,
}

# JSON document schemas, as DDL field lists. Fields whose JSON type affects validation are parsed as
# variants. The login secret is never read.
MESSAGE_HEADER = """
    type string, deviceId string, deviceType string, deviceModel string, patientId string,
    timestamp string, reason string"""

MESSAGE_OBSERVATIONS = """
    observations array<struct<code string, name string, value variant, unit string,
                              deviceTimestamp string>>"""

RECORD_CORE = """
    schemaVersion string, messageId string, traceId string,
    source struct<deviceId string, deviceType string, deviceModel string, bedId string, wardId string>,
    patient struct<patientId string, assignedBedId string, mrn string>,
    observations array<struct<loincCode string, displayName string, value double, unit string,
                              effectiveTimestamp string, deviceTimestamp string, status string,
                              bodySite string, method string>>"""

DATA_QUALITY = "signalQuality string, artifactsDetected boolean, signalLost boolean"

RECORD_DOCUMENT = f"""{RECORD_CORE},
    processing struct<receivedAt string, processingLatencyMs double, validationStatus string,
                      dataQuality struct<{DATA_QUALITY}>>"""

DIAGNOSTIC_DOCUMENT = """
    schemaVersion string, messageId string, traceId string, patientId string, timestamp string,
    windowStart string, windowEnd string,
    vitals map<string, struct<value double, unit string, trend string, changeRate double,
                              isAnomalous boolean>>,
    mews struct<totalScore int, components map<string, int>, riskLevel string>,
    anomalies array<struct<parameter string, type string, severity string, description string,
                           details map<string, double>>>,
    activeDevices array<string>,
    dataQuality struct<overall string, signalLost boolean, artifactsDetected boolean>"""

ALERT_DOCUMENT = """
    alertId string, traceId string, patientId string, timestamp string, type string, severity string,
    mewsScore int, riskLevel string,
    trigger struct<
        primary struct<parameter string, value double, threshold double, trend string>,
        contributing array<struct<parameter string, value double, trend string,
                                  deviationPercent double>>>,
    description string, suggestedAction string, vitalSnapshot map<string, double>,
    windowStart string, windowEnd string"""

WARD_DOCUMENT = """
    wardId string, timestamp string, totalBeds int, occupiedBeds bigint, summary map<string, bigint>,
    patients array<struct<patientId string, bedId string, riskLevel string, mewsScore int,
                          vitals map<string, double>, mewsTrend array<struct<t string, s int>>>>"""
