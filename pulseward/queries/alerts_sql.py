"""DuckDB reference SQL that defines the expected results of the alert queries."""

from pulseward.queries.common_sql import (
    POINTS,
    render_per_vital,
    to_utc_sql,
    with_sent_flag,
    within,
)

_DISTINCT_ALERTS = "SELECT DISTINCT ON (alert_id) * FROM alert_events"

ALERTS_WITH_SENT_FLAG = with_sent_flag(
    _DISTINCT_ALERTS, "patient_id, alert_type", "ts", "alert_id"
)

ALERT_SILENCE = f"""
SELECT alert_id, patient_id, alert_type, ts, severity,
    count(*) OVER (PARTITION BY group_no, last_sent) - 1 AS suppressed
FROM ({ALERTS_WITH_SENT_FLAG}) QUALIFY sent"""

ALERT_RENOTIFY_STREAM = f"""
SELECT alert_id, patient_id, alert_type, trigger_param, ts, severity,
    coalesce(lag(ts) OVER (PARTITION BY group_no ORDER BY turn) >= ts - INTERVAL 30 SECOND, false) AS updated
FROM ({with_sent_flag(_DISTINCT_ALERTS, "patient_id, alert_type, trigger_param", "ts", "alert_id")}) QUALIFY sent"""

SILENCE_EXPIRY_STREAM = f"""
SELECT patient_id, alert_type, count(due) AS sent, count(*) - count(due) AS dropped,
    count(*) FILTER (due <= clock) AS released, max(due) FILTER (due <= clock) AS last_released_ts,
    max(due) FILTER (due > clock) AS held_until
FROM (
    SELECT patient_id, alert_type, CASE WHEN sent THEN ts + INTERVAL 30 SECOND END AS due, max(ts) OVER () AS clock
    FROM ({ALERTS_WITH_SENT_FLAG}))
GROUP BY ALL"""

JOURNAL_EXPIRY_JOB = f"""
SELECT patient_id, alert_type, count(*) FILTER (kept) AS kept_alerts,
    max(ts) FILTER (NOT kept) AS trimmed_through, max(ts) FILTER (sent AND NOT kept) AS trimmed_last_sent
FROM (
    SELECT *, utc_day >= least(DATE '2026-04-10' - 30, max(utc_day) OVER ()) AS kept
    FROM (SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS utc_day FROM ({ALERTS_WITH_SENT_FLAG})))
GROUP BY ALL"""


def _json_string_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


_VITAL_VALUES = render_per_vital(
    """CASE WHEN json_type(doc, '$.vitals.{parameter}.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(doc ->> '$.vitals.{parameter}.value' AS DOUBLE) END AS {column}"""
)

DIAGNOSIS_INTAKE_STREAM = f"""
WITH traced AS (
    SELECT *, {_json_string_sql("traceId")} AS trace_id, {_json_string_sql("patientId")} AS patient_id, {_json_string_sql("alertId")} AS alert_id
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM topic_entries) WHERE trace_id <> ''),
alerts AS (
    SELECT alert_id, trace_id, patient_id, {_json_string_sql("type")} AS alert_type, {_json_string_sql("severity")} AS severity,
        published_at AS alert_ts, coalesce(severity IN ('CRITICAL', 'EMERGENCY'), false) AS urgent
    FROM traced WHERE topic = 'ai.alerts' AND alert_id <> ''
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY published_at, entry_id) = 1),
diagnostics AS (
    SELECT trace_id, patient_id, {_json_string_sql("messageId")} AS diagnostic_id, published_at AS diagnostic_ts,
        CASE WHEN json_type(doc, '$.mews.totalScore') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(doc ->> '$.mews.totalScore' AS INTEGER) END AS total_score,
        {_json_string_sql("mews.riskLevel")} AS risk_level, {_VITAL_VALUES}
    FROM traced WHERE topic = 'ai.diagnostic.input'
    QUALIFY row_number() OVER (PARTITION BY trace_id, patient_id ORDER BY published_at, entry_id) = 1)
SELECT * FROM alerts LEFT JOIN diagnostics USING (trace_id, patient_id)"""

ALERT_HISTORY = f"""
SELECT alert_id, patient_id, severity, CAST(row_number() OVER (page ORDER BY ts DESC, alert_id) AS INTEGER) AS recency,
    ts, alert_type, mews_score, description, count(*) OVER page AS total_entries
FROM ({_DISTINCT_ALERTS}) WHERE {within("24 hours")} WINDOW page AS (PARTITION BY patient_id, severity) QUALIFY recency <= 100"""

ALERT_STORE_CAP = f"""
SELECT alert_id, CAST(row_number() OVER (ORDER BY ts, alert_id) AS INTEGER) AS store_no, patient_id, ts, severity
FROM (SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY ts DESC, alert_id DESC) AS age FROM ({_DISTINCT_ALERTS}))
WHERE n <= 10000 OR age <= 9001 + (n - 10001) % 1000"""

WARD_ALERT_BURDEN = f"""
SELECT coalesce(ward_id, 'unassigned') AS ward_id, CAST({to_utc_sql("ts")} AS DATE) AS alert_date, alert_type,
    count(*) AS raised, count(*) FILTER (a.sent) AS sent, count(DISTINCT patient_id) AS alerted_patients,
    count(*) FILTER (NOT a.sent AND severity IN ('CRITICAL', 'EMERGENCY')) AS urgent_suppressed
FROM ({ALERTS_WITH_SENT_FLAG}) a LEFT JOIN patients USING (patient_id) GROUP BY 1, 2, 3"""

ALERT_CONTEXT = f"""
SELECT alert_id, a.parameter, a.patient_id, count(value) AS points, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, arg_max(value, p.ts) AS latest_value
FROM (
    SELECT *, unnest(['heartRate', 'spo2']) AS parameter FROM ({ALERTS_WITH_SENT_FLAG})
    WHERE sent AND severity IN ('CRITICAL', 'EMERGENCY')) a
LEFT JOIN ({POINTS}) p
    ON p.patient_id = a.patient_id AND p.parameter = a.parameter AND p.ts >= a.ts - INTERVAL 1 HOUR AND p.ts < a.ts
GROUP BY ALL"""
