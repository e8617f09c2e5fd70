"""DuckDB SQL for the expected results of the record queries."""

from pulseward.queries.common_sql import (
    PARAMETERS,
    render_per_vital,
    parse_timestamp_sql,
)


def readings_sql(records_query: str, id_column: str) -> str:
    """Build SQL that selects the last observation with a finite value for each record and parameter."""
    return f"""
    SELECT * EXCLUDE (o, loinc_code), o.value AS value, o.unit AS unit
    FROM (SELECT * EXCLUDE (observations), unnest(observations) AS o, generate_subscripts(observations, 1) AS place
          FROM ({records_query}))
    JOIN ({PARAMETERS}) ON loinc_code = o.loinc_code
    WHERE isfinite(o.value) QUALIFY place = max(place) OVER (PARTITION BY {id_column}, parameter)"""


def snapshots_sql(records_query: str, id_column: str) -> str:
    """Build SQL that pivots each record's observations into one column per vital sign."""
    return f"""
    SELECT * EXCLUDE (observations) FROM ({records_query}) LEFT JOIN (
        SELECT {id_column}, {render_per_vital("max(value) FILTER (parameter = '{parameter}') AS {column}")}
        FROM ({readings_sql(records_query, id_column)}) GROUP BY ALL) USING ({id_column})"""


_DISTINCT_RECORDS = "SELECT DISTINCT ON (message_id) * FROM vital_records"

RECORDS = f"""
SELECT message_id, trace_id, published_at, coalesce(patient.patient_id, 'unknown') AS patient_id,
    source.device_id AS device_id, observations,
    coalesce(list_min(list_transform(observations, lambda o: o.effective_ts)), published_at) AS event_ts
FROM ({_DISTINCT_RECORDS})"""

READINGS = readings_sql(RECORDS, "message_id")
SNAPSHOTS = snapshots_sql(RECORDS, "message_id")

_TOPIC_ENTRIES = """
SELECT *, json_extract(doc, '$.observations[*]') AS items,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
         WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR (doc ->> 'messageId') IS NULL
            OR json_type(doc, '$.source') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.patient') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.processing') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.observations') NOT IN ('ARRAY', 'NULL')
            OR len(list_filter(items, lambda o: json_type(o) <> 'OBJECT'
                OR json_type(o, '$.value') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) > 0 THEN 'malformed'
         ELSE 'ok' END AS read_state
FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM record_topic)"""

TOPIC_RECORDS = f"""
SELECT entry_id, published_at, doc ->> 'messageId' AS message_id, doc ->> 'traceId' AS trace_id,
    coalesce(doc ->> '$.patient.patientId', 'unknown') AS patient_id, doc ->> '$.source.deviceId' AS device_id,
    list_transform(items, lambda o: {{
        loinc_code: o ->> 'loincCode', value: TRY_CAST(o ->> 'value' AS DOUBLE), unit: o ->> 'unit',
        effective_ts: {parse_timestamp_sql("(o ->> 'effectiveTimestamp')")}}}) AS observations
FROM ({_TOPIC_ENTRIES}) WHERE read_state = 'ok'"""

RECORD_TOPIC_READ = f"""
SELECT entry_id, read_state, message_id, trace_id, patient_id, device_id,
    CAST(len(observations) AS INTEGER) AS observation_count,
    coalesce(list_min(list_transform(observations, lambda o: o.effective_ts)), ok.published_at) AS event_ts
FROM ({_TOPIC_ENTRIES}) LEFT JOIN ({TOPIC_RECORDS}) ok USING (entry_id)"""

ENUM_CONFORMANCE = f"""
WITH records AS ({_DISTINCT_RECORDS}), observed AS (SELECT unnest(observations) AS o FROM records)
SELECT field_name, coalesce(found, '') AS field_value, count(*) AS occurrences,
    bool_and(list_contains(valid, coalesce(found, ''))) AS allowed
FROM (
    SELECT 'device_type' AS field_name, source.device_type AS found, ['Monitor', 'TempSensor'] AS valid FROM records
    UNION ALL SELECT 'validation_status', processing.validation_status, ['passed', 'warning', 'failed'] FROM records
    UNION ALL SELECT 'signal_quality', processing.data_quality.signal_quality, ['good', 'fair', 'poor'] FROM records
    UNION ALL SELECT 'schema_version', schema_version, ['2.0'] FROM records
    UNION ALL SELECT 'status', o.status, ['final', 'interim', 'amended'] FROM observed
    UNION ALL SELECT 'loinc_code', o.loinc_code, (SELECT list(loinc_code) FROM ({PARAMETERS})) FROM observed)
GROUP BY 1, 2"""

REDELIVERY_MERGE_STREAM = f"""
SELECT message_id, entry_id, published_at, patient_id, CAST(len(observations) AS INTEGER) AS observation_count,
    count(*) OVER copies AS deliveries, max(published_at) OVER copies AS last_published_at
FROM ({TOPIC_RECORDS}) WINDOW copies AS (PARTITION BY message_id)
QUALIFY row_number() OVER (copies ORDER BY published_at, entry_id) = 1"""

LATE_RECORDS_STREAM = f"""
SELECT *, (epoch_us(newest_seen_ts) - epoch_us(event_ts)) // 1000 AS behind_ms FROM (
    SELECT message_id, patient_id, event_ts, max(event_ts) OVER (
        PARTITION BY patient_id ORDER BY published_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen_ts FROM ({RECORDS}))
WHERE event_ts < newest_seen_ts - INTERVAL 10 SECOND"""

RECORD_SNAPSHOTS = f"SELECT message_id, patient_id, event_ts, device_id, {render_per_vital('{column}')} FROM ({SNAPSHOTS})"

LATENCY_HISTOGRAM = f"""
SELECT upper_ms, count(latency) AS records, coalesce(sum(latency), 0) AS latency_sum_ms
FROM unnest(['1', '2', '5', '10', '20', '50', '100', '200', '500', '+Inf']) AS buckets(upper_ms)
LEFT JOIN (SELECT processing.latency_ms AS latency FROM ({_DISTINCT_RECORDS}) WHERE isfinite(latency))
    ON latency <= CAST(upper_ms AS DOUBLE)
GROUP BY upper_ms"""

TRACE_AUDIT_JOB = """
SELECT doc ->> 'traceId' AS trace_id, count(*) FILTER (step = 1) AS records, count(*) FILTER (step = 2) AS diagnostics,
    count(*) FILTER (step = 3) AS alerts, min(published_at) FILTER (step = 1) AS record_ts,
    min(published_at) FILTER (step = 2) AS diagnostic_ts, min(published_at) FILTER (step = 3) AS alert_ts,
    CASE WHEN records = 0 THEN 'no_record' WHEN diagnostics = 0 THEN 'no_diagnostic' ELSE 'complete' END AS chain_state,
    CAST(floor((epoch_us(diagnostic_ts) - epoch_us(record_ts)) / 1000) AS BIGINT) AS delay_ms,
    delay_ms >= 160 AS over_budget
FROM (
    SELECT published_at, TRY_CAST(msg_value AS JSON) AS doc,
        list_position(['standardized.vitals', 'ai.diagnostic.input', 'ai.alerts'], topic) AS step
    FROM topic_entries)
WHERE step > 0 AND json_type(doc, '$.traceId') = 'VARCHAR' AND (doc ->> 'traceId') <> ''
GROUP BY 1"""
