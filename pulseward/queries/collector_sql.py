"""DuckDB reference SQL that defines the expected results of the collector queries. Frame decoding has no SQL equivalent."""

from pulseward.queries.common_sql import (
    PARAMETERS,
    parse_timestamp_sql,
    format_iso_sql,
    parse_decimal_sql,
)


def _parsed(frames_sql: str) -> str:
    return f"""
    SELECT *, doc ->> 'deviceId' AS device_id, doc ->> 'deviceType' AS device_type, doc ->> 'patientId' AS patient_id,
        CASE WHEN doc IS NULL THEN 'invalid_json'
             WHEN (doc ->> 'type') IS DISTINCT FROM 'vitals' THEN 'unsupported_type'
             WHEN '' IN (coalesce(device_id, ''), coalesce(device_type, ''), coalesce(patient_id, ''))
                THEN 'missing_field'
             WHEN json_type(doc, '$.observations') NOT IN ('ARRAY', 'NULL') THEN 'bad_value'
             WHEN list_count(numbers) < len(numbers) THEN 'bad_value'
             ELSE 'ok' END AS verdict
    FROM (
        SELECT *, list_transform(items, lambda o: CASE
            WHEN json_type(o) <> 'OBJECT' THEN NULL
            WHEN json_type(o, '$.value') IS NULL THEN 0e0
            WHEN json_type(o, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(o ->> 'value' AS DOUBLE)
            WHEN json_type(o, '$.value') = 'VARCHAR' THEN {parse_decimal_sql("(o ->> 'value')")} END) AS numbers
        FROM (
            SELECT *, json_extract(doc, '$.observations[*]') AS items
            FROM (
                SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                    THEN TRY_CAST(payload AS JSON) END AS doc
                FROM ({frames_sql}))))"""


def _observations_sql(frames_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT frame_id, CAST(place - 1 AS INTEGER) AS obs_no, patient_id, value,
            coalesce(o ->> 'code', '') AS loinc_code, coalesce(o ->> 'name', '') AS display_name,
            CASE WHEN lower(o ->> 'unit') IN ('bpm', 'beats/min', 'beats per minute', 'breaths/min') THEN '/min'
                 WHEN lower(o ->> 'unit') = 'celsius' THEN '°C' ELSE coalesce(o ->> 'unit', '') END AS unit
        FROM (
            SELECT frame_id, patient_id, unnest(items) AS o, unnest(numbers) AS value,
                generate_subscripts(items, 1) AS place
            FROM ({_parsed(frames_sql)}) WHERE verdict = 'ok'))
    LEFT JOIN ({PARAMETERS}) USING (loinc_code)"""


def _validated_frames_sql(frames_sql: str) -> str:
    def deterministic_id_sql(prefix: str) -> str:
        return f"'{prefix}_' || left(sha256(concat_ws('|', '{prefix}', frame_id, epoch_us(received_at))), 24)"

    return f"""
    SELECT *, coalesce(doc ->> 'timestamp', '') AS sent_text,
        CASE WHEN sent_text = '' THEN date_trunc('millisecond', received_at)
            ELSE {parse_timestamp_sql("sent_text")} END AS event_ts,
        CAST(CASE WHEN event_ts IS NULL OR len(items) = 0 THEN 0
            ELSE greatest(epoch_us(received_at) // 1000 - epoch_us(event_ts) // 1000, 0) END AS DOUBLE) AS latency_ms,
        CASE WHEN verdict <> 'ok' THEN verdict WHEN broken THEN 'failed' WHEN lost THEN 'warning'
            ELSE 'passed' END AS outcome,
        coalesce(has_zero, false) AS poor,
        CASE WHEN poor THEN 'poor' ELSE 'good' END AS signal_quality,
        CASE WHEN verdict <> 'ok' THEN verdict WHEN broken THEN 'validation_failed' END AS dlq_reason,
        {deterministic_id_sql("msg")} AS message_id, {deterministic_id_sql("trace")} AS trace_id
    FROM ({_parsed(frames_sql)}) LEFT JOIN (
        SELECT frame_id, bool_or(value NOT BETWEEN low AND high) AS broken,
            bool_or(loinc_code = '2708-6' AND value = 0) AS lost, bool_or(value = 0) AS has_zero
        FROM ({_observations_sql(frames_sql)}) GROUP BY frame_id) USING (frame_id)"""


_FRAMES = "SELECT * FROM device_frames"
_DEAD_LETTERS = (
    "SELECT letter_id AS frame_id, failed_at AS received_at, payload FROM dead_letters"
)

VALIDATED_FRAMES = _validated_frames_sql(_FRAMES)

MESSAGE_PARSE = f"""
WITH parsed AS ({_parsed(_FRAMES)})
SELECT frame_id, p.verdict, ok.device_id, ok.device_type, ok.patient_id, device_model, observation_count
FROM parsed p LEFT JOIN (
    SELECT *, coalesce(doc ->> 'deviceModel', 'Simulator-v1.0') AS device_model,
        CAST(len(items) AS INTEGER) AS observation_count
    FROM parsed WHERE verdict = 'ok') ok USING (frame_id)"""

OBSERVATIONS_LONG = f"""
SELECT frame_id, obs_no, patient_id, loinc_code, parameter, display_name, value, unit FROM ({_observations_sql(_FRAMES)})"""

NORMALIZE_TIMESTAMPS = f"""
SELECT frame_id, CASE WHEN sent_text = '' THEN 'defaulted' WHEN event_ts IS NULL THEN 'unparsed'
    ELSE 'parsed' END AS ts_state,
    event_ts, CASE WHEN event_ts IS NULL OR sent_text LIKE '%Z' THEN sent_text ELSE {format_iso_sql("event_ts")} END AS normalized,
    latency_ms
FROM ({VALIDATED_FRAMES}) WHERE verdict = 'ok'"""

VALIDATION_FINDINGS = f"""
WITH observed AS ({_observations_sql(_FRAMES)})
SELECT frame_id, -1 AS obs_no, verdict AS finding, 'failed' AS severity, NULL AS patient_id, NULL AS loinc_code,
    NULL AS value
FROM ({_parsed(_FRAMES)}) WHERE verdict <> 'ok'
UNION ALL
SELECT frame_id, obs_no, 'out_of_range', 'failed', patient_id, loinc_code, value
FROM observed WHERE value NOT BETWEEN low AND high
UNION ALL
SELECT frame_id, obs_no, 'spo2_above_100', 'failed', patient_id, loinc_code, value
FROM observed WHERE loinc_code = '2708-6' AND value > 100
UNION ALL
SELECT frame_id, obs_no, 'signal_loss', 'warning', patient_id, loinc_code, value
FROM observed WHERE loinc_code = '2708-6' AND value = 0"""

STANDARDIZE_MESSAGES = f"""
SELECT frame_id, patient_id, device_id, outcome AS validation_status, signal_quality, poor AS signal_lost,
    poor AS artifacts_detected, event_ts, latency_ms, message_id, trace_id
FROM ({VALIDATED_FRAMES}) WHERE verdict = 'ok'"""

DEVICE_EVENT_EXTRACT = f"""
SELECT frame_id, conn_id, doc ->> 'type' AS event_kind, device_id, nullif(device_type, '') AS device_type,
    nullif(patient_id, '') AS patient_id, CASE WHEN event_kind = 'disconnect' THEN doc ->> 'reason' END AS reason,
    received_at AS ts
FROM ({_parsed(_FRAMES)}) WHERE event_kind IN ('auth', 'vitals', 'disconnect') AND device_id <> ''"""

SEQUENCE_GAPS = f"""
WITH numbered AS MATERIALIZED (
    SELECT conn_id, received_at, frame_id, TRY_CAST(doc ->> 'sequence' AS BIGINT) AS n
    FROM ({_parsed(_FRAMES)})
    WHERE verdict = 'ok' AND json_type(doc, '$.sequence') IN ('BIGINT', 'UBIGINT') AND n BETWEEN 0
        AND 4611686018427387904)
SELECT conn_id, count(*) AS messages, min(n) AS first_sequence, max(n) AS last_sequence,
    count(*) - count(DISTINCT n) AS resent, max(n) - min(n) + 1 - count(DISTINCT n) AS missing,
    count(*) FILTER (EXISTS (
        SELECT * FROM numbered e
        WHERE e.conn_id = f.conn_id AND e.n > f.n AND (e.received_at, e.frame_id) < (f.received_at, f.frame_id)
    )) AS out_of_order
FROM numbered f GROUP BY conn_id"""

COLLECTOR_STREAM_JOB = f"""
WITH judged AS ({VALIDATED_FRAMES})
SELECT frame_id, CASE WHEN f.dlq_reason IS NULL THEN 'standardized.vitals' ELSE 'dead.letter.queue' END AS topic,
    coalesce(f.patient_id, 'unknown') AS msg_key, f.dlq_reason, ok.outcome AS validation_status, ok.signal_quality,
    ok.event_ts, ok.latency_ms, ok.message_id
FROM judged f LEFT JOIN (SELECT * FROM judged WHERE verdict = 'ok') ok USING (frame_id)"""

COLLECTOR_COUNTERS_STREAM = f"""
WITH judged AS ({VALIDATED_FRAMES})
SELECT metric, label, count(*) AS messages FROM (
    SELECT 'received' AS metric, coalesce(nullif(device_type, ''), 'unknown') AS label FROM judged
    UNION ALL SELECT 'processed', outcome FROM judged WHERE verdict = 'ok'
    UNION ALL SELECT 'dead_letter', dlq_reason FROM judged WHERE dlq_reason IS NOT NULL)
GROUP BY ALL"""

DEAD_LETTER_REPLAY_JOB = f"""
SELECT letter_id, CASE WHEN verdict = 'ok' THEN j.patient_id ELSE l.patient_id END AS patient_id, outcome,
    outcome IN ('passed', 'warning') AS recovered,
    CAST(coalesce(l.retry_count, 0) AS BIGINT) + CASE WHEN recovered THEN 0 ELSE 1 END AS retry_count
FROM dead_letters l JOIN ({_validated_frames_sql(_DEAD_LETTERS)}) j ON frame_id = letter_id"""

DEAD_LETTER_LOOP_JOB = f"""
SELECT frame_id, coalesce(patient_id, 'unknown') AS msg_key, coalesce(dlq_reason, 'validation_failed') AS first_reason,
    outcome, dlq_reason IS NULL AS recovered, CAST(NOT recovered AS BIGINT) AS retry_count,
    CASE WHEN verdict = 'ok' THEN event_ts END AS event_ts,
    CASE WHEN verdict = 'ok' THEN CAST(len(items) AS INTEGER) END AS observation_count,
    CASE WHEN verdict = 'ok' THEN message_id END AS message_id
FROM ({VALIDATED_FRAMES})
WHERE dlq_reason IS NOT NULL
    OR frame_id IN (SELECT frame_id FROM ({_observations_sql(_FRAMES)}) WHERE loinc_code = '8867-4' AND value > 100)"""

DEAD_LETTER_BUFFER = """
SELECT *, CAST(row_number() OVER (ORDER BY failed_at, letter_id) AS INTEGER) AS buffer_no
FROM (SELECT * FROM dead_letters ORDER BY failed_at DESC, letter_id DESC LIMIT 1000)"""
