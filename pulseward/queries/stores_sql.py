"""DuckDB SQL for the expected results of the store queries."""

from pulseward.queries.alerts_sql import ALERTS_WITH_SENT_FLAG
from pulseward.queries.common_sql import (
    NOW,
    POINTS,
    VITAL_PARAMETER_BY_COLUMN,
    render_per_vital,
    format_iso_sql,
    parse_decimal_sql,
    with_score,
    to_utc_sql,
)
from pulseward.queries.records_sql import READINGS, SNAPSHOTS


def _key(ts: str) -> str:
    reversed_millis = f"9223372036854775807 - epoch_ms(date_trunc('second', {ts}))"
    return f"patient_id || '_' || lpad(CAST({reversed_millis} AS VARCHAR), 20, '0')"


def _last_non_null_sql(columns: list[str], order_by: str) -> str:
    return ", ".join(
        f"last({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
        for column in columns
    )


def _line_protocol_tag_sql(tag_key: str, column: str) -> str:
    sanitized = f"nullif(replace(replace({column}, chr(10), ''), chr(13), ''), '')"
    return rf"',{tag_key}=' || replace(replace(replace({sanitized}, ',', '\,'), ' ', '\ '), '=', '\=')"


_VALUE_CELLS = [f"v_{column}" for column in VITAL_PARAMETER_BY_COLUMN]
_OTHER_CELLS = (
    """m_total_score m_risk_level m_heart_rate m_sys_bp m_resp_rate m_temperature m_avpu
                  d_device_ids d_timestamp d_data_quality""".split()
)
_ALERT_CELLS = """a_type a_severity a_mews_score a_risk_level a_description a_suggested_action a_timestamp
                  a_trace_id a_trigger_param a_trigger_value a_vital_snapshot""".split()

KEY_PARTS = r"""
    regexp_extract(row_key, '(?s)^(.*)_', 1) AS patient_id,
    9223372036854775807 - TRY_CAST(regexp_extract(row_key, '_(\d{19,20})$', 1) AS HUGEINT) AS millis,
    CASE WHEN millis BETWEEN 0 AND 253402300799999
         THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(millis AS BIGINT)) END AS row_ts"""

_DECODED_WIDE_ROWS = rf"""
SELECT *, {KEY_PARTS},
    {render_per_vital(parse_decimal_sql("v_{column}") + " AS {column}")},
    CASE WHEN regexp_full_match(m_total_score, '\d{{1,9}}') THEN TRY_CAST(m_total_score AS INTEGER) END AS total_score,
    m_risk_level AS risk_level
FROM wide_rows"""

VITAL_POINTS_UPSERT = f"""
SELECT patient_id, parameter, CAST({to_utc_sql("ts")} AS DATE) AS point_date, count(*) AS points,
    count(message_id) AS new_points,
    sum(value) AS value_sum, max(ts) AS last_ts, last(value ORDER BY ts) AS latest_value,
    last(unit ORDER BY ts) AS latest_unit
FROM (
    SELECT * FROM (
        SELECT patient_id, parameter, ts, unit, value, NULL AS message_id FROM ({POINTS})
        UNION ALL SELECT patient_id, parameter, event_ts, unit, value, message_id FROM ({READINGS}))
    QUALIFY row_number() OVER (PARTITION BY patient_id, parameter, ts ORDER BY message_id DESC NULLS LAST) = 1)
GROUP BY ALL"""

LINE_PROTOCOL_EXPORT = f"""
SELECT 'vitals' AS measurement, write_id,
    concat('vitals', {_line_protocol_tag_sql("patientId", "patient_id")}, {_line_protocol_tag_sql("parameter", "parameter")}, {_line_protocol_tag_sql("unit", "unit")},
           ' value=', value, ' ', epoch_ns(ts)) AS line_text
FROM vital_points WHERE isfinite(value)
UNION ALL
SELECT 'mews', write_id,
    concat('mews', {_line_protocol_tag_sql("patientId", "patient_id")}, {_line_protocol_tag_sql("riskLevel", "risk_level")},
           ' totalScore=', coalesce(total_score, 0), 'i', ',heartRate=' || hr_score || 'i',
           ',sysBP=' || sbp_score || 'i',
           ',respiratoryRate=' || rr_score || 'i', ',temperature=' || temp_score || 'i', ',avpu=' || avpu_score || 'i',
           ' ', epoch_ns(ts))
FROM mews_points"""

WIDE_VITALS_UPSERT = f"""
WITH scores AS ({with_score(SNAPSHOTS)})
SELECT row_key, {_last_non_null_sql(_VALUE_CELLS + _OTHER_CELLS, "event_ts NULLS FIRST, message_id")}
FROM (
    SELECT * FROM wide_rows
    UNION ALL BY NAME
    SELECT {_key("event_ts")} AS row_key, event_ts, message_id, concat(total_score) AS m_total_score,
        risk_level AS m_risk_level, concat(hr_score) AS m_heart_rate, concat(sbp_score) AS m_sys_bp,
        concat(rr_score) AS m_resp_rate, concat(temp_score) AS m_temperature, '0' AS m_avpu
    FROM scores
    UNION ALL BY NAME
    SELECT {_key("event_ts")} AS row_key, event_ts, message_id, {render_per_vital("CAST({column} AS VARCHAR) AS v_{column}")},
        coalesce(device_id, '') AS d_device_ids, {format_iso_sql("date_trunc('second', event_ts)")} AS d_timestamp,
        'good' AS d_data_quality
    FROM scores WHERE coalesce({render_per_vital("{column}")}) IS NOT NULL)
GROUP BY row_key"""

_SNAPSHOT_JSON_PAIRS = render_per_vital(
    """CASE WHEN isfinite(vital_snapshot.{column}) THEN '"{parameter}":' || vital_snapshot.{column} END"""
)

WIDE_ALERTS_UPSERT = f"""
SELECT row_key, {_last_non_null_sql(_ALERT_CELLS, "ts, alert_id")}
FROM (
    SELECT {_key("ts")} AS row_key, ts, alert_id, alert_type AS a_type, severity AS a_severity,
        CAST(mews_score AS VARCHAR) AS a_mews_score, risk_level AS a_risk_level, description AS a_description,
        coalesce(suggested_action, '') AS a_suggested_action, {format_iso_sql("ts")} AS a_timestamp, trace_id AS a_trace_id,
        trigger_param AS a_trigger_param,
        CASE WHEN isfinite(trigger_value) THEN CAST(trigger_value AS VARCHAR) END AS a_trigger_value,
        CASE WHEN vital_snapshot IS NOT NULL THEN '{{' || concat_ws(',', {_SNAPSHOT_JSON_PAIRS}) || '}}' END
            AS a_vital_snapshot
    FROM ({ALERTS_WITH_SENT_FLAG}) WHERE sent)
GROUP BY row_key"""

WIDE_ALERTS_PREVIEW = f"""
SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS scan_no,
    split_part(row_key, '_', 1) AS key_prefix,
    a_type AS alert_type, a_severity AS severity, CAST(a_mews_score AS INTEGER) AS mews_score,
    a_description AS description
FROM ({WIDE_ALERTS_UPSERT}) QUALIFY scan_no <= 20"""

WIDE_LATEST_SCAN = f"""
SELECT row_key, patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY row_ts DESC, row_key) AS INTEGER)
    AS recency,
    row_ts, {render_per_vital("{column}")}, total_score, risk_level
FROM ({_DECODED_WIDE_ROWS}) WHERE row_ts IS NOT NULL QUALIFY recency <= 5"""

WIDE_RANGE_SCAN = f"""
SELECT row_key, patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY row_ts DESC, row_key) AS recency,
    row_ts, {render_per_vital("{column}")}
FROM ({_DECODED_WIDE_ROWS})
WHERE row_ts > {NOW} - INTERVAL 1 HOUR AND row_ts <= {NOW} AND coalesce({render_per_vital("v_{column}")}) IS NOT NULL"""

WIDE_HISTORY_REQUESTS = f"""
WITH vitals AS (FROM ({_DECODED_WIDE_ROWS}) WHERE row_ts IS NOT NULL),
asked AS (
    SELECT request_id, patient_id, coalesce(end_ts, {NOW}) AS until,
        coalesce(start_ts, until - INTERVAL 1 HOUR) AS since
    FROM patient_requests)
SELECT request_id, section, row_key,
    row_number() OVER (PARTITION BY request_id, section ORDER BY row_ts DESC, row_key) AS recency,
    patient_id, row_ts, {render_per_vital("{column}")}, total_score, risk_level, severity, description
FROM (
    SELECT 'latest' AS section, * FROM asked JOIN vitals USING (patient_id)
    UNION ALL BY NAME
    SELECT 'range' AS section, * EXCLUDE (total_score, risk_level) FROM asked JOIN vitals USING (patient_id)
    WHERE row_ts > since AND row_ts <= until AND coalesce({render_per_vital("v_{column}")}) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'alerts' AS section, *, a_severity AS severity, a_description AS description
    FROM asked JOIN (SELECT *, {KEY_PARTS} FROM ({WIDE_ALERTS_UPSERT})) USING (patient_id) WHERE row_ts IS NOT NULL)
QUALIFY section = 'range' OR recency <= CASE section WHEN 'latest' THEN 1 ELSE 10 END"""

WIDE_PREVIEW_SCAN = f"""
SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS scan_no,
    split_part(row_key, '_', 1) AS key_prefix,
    {render_per_vital("floor({column} * 10 + 0.5e0) / 10 AS {column}")}, total_score, risk_level
FROM ({_DECODED_WIDE_ROWS}) QUALIFY scan_no <= 50"""

WIDE_KEY_MIGRATION = f"""
SELECT new_key AS row_key, patient_id, date_trunc('second', old_ts) AS row_ts, count(*) AS merged_rows,
    {_last_non_null_sql([*_VALUE_CELLS, "m_total_score", "m_risk_level"], "old_ts, old_key DESC")}
FROM (
    SELECT * EXCLUDE (row_key, row_ts), row_key AS old_key, row_ts AS old_ts, {_key("row_ts")} AS new_key
    FROM ({_DECODED_WIDE_ROWS}) WHERE row_ts IS NOT NULL)
GROUP BY 1, 2, 3"""

RETENTION_JOB = f"""
SELECT store, coalesce(strftime({to_utc_sql("ts")}, '%Y-%m-%d'), 'unknown') AS row_day, count(*) AS rows_before,
    count(*) FILTER ({to_utc_sql("ts")} < TIMESTAMP '2026-04-18' - to_days(kept_days)) AS rows_expired,
    CASE WHEN store = 'wide_rows' THEN rows_before ELSE rows_before - rows_expired END AS rows_after
FROM (
    SELECT 'wide_rows' AS store, row_ts AS ts, 30 AS kept_days FROM ({_DECODED_WIDE_ROWS})
    UNION ALL SELECT 'alert_events', ts, 90 FROM alert_events
    UNION ALL SELECT 'dead_letters', failed_at, 30 FROM dead_letters
    UNION ALL SELECT 'vital_records', published_at, 7 FROM vital_records)
GROUP BY 1, 2"""

TOPIC_RETENTION = f"""
SELECT topic, CAST({to_utc_sql("published_at")} AS DATE) AS entry_date, count(*) AS entries_before,
    count(*) FILTER (fate = 1) AS expired_first, count(*) FILTER (fate = 2) AS expired_second,
    count(*) FILTER (fate = 3) AS entries_after,
    CAST(coalesce(sum(strlen(msg_value)) FILTER (fate = 3), 0) AS BIGINT) AS bytes_after,
    min(published_at) FILTER (fate = 3) AS oldest_kept_ts
FROM (
    SELECT *, {to_utc_sql("published_at")} + to_days(CASE
            WHEN topic IN ('standardized.vitals', 'ai.diagnostic.input') THEN 7
            WHEN topic IN ('device.status', 'validation.alert') THEN 3
            WHEN topic IN ('ai.alerts', 'dead.letter.queue') THEN 30 END) AS kept_until,
        CASE WHEN kept_until < TIMESTAMP '2026-04-10' THEN 1 WHEN kept_until < TIMESTAMP '2026-04-11 12:00' THEN 2
            ELSE 3 END AS fate
    FROM topic_entries)
GROUP BY 1, 2"""

WIDE_ALERTS_RETENTION = f"""
SELECT CASE WHEN row_ts IS NULL THEN 'unknown' ELSE patient_id END AS patient_id, count(*) AS rows_before,
    count(*) FILTER (fate = 1) AS expired_first, count(*) FILTER (fate = 2) AS expired_second,
    count(*) FILTER (fate = 3) AS rows_after, arg_min(row_key, row_ts) FILTER (fate = 3) AS oldest_row_key,
    arg_min(a_type, row_ts) FILTER (fate = 3) AS oldest_type
FROM (
    SELECT *, {KEY_PARTS},
        CASE WHEN {to_utc_sql("row_ts")} < TIMESTAMP '2026-01-10' THEN 1
             WHEN {to_utc_sql("row_ts")} < TIMESTAMP '2026-04-09 12:00' THEN 2 ELSE 3 END AS fate
    FROM ({WIDE_ALERTS_UPSERT}))
GROUP BY 1"""
