"""DuckDB SQL that computes the expected results of the monitoring queries."""

from pulseward.queries.collector_sql import VALIDATED_FRAMES, OBSERVATIONS_LONG
from pulseward.queries.common_sql import (
    render_per_vital,
    with_score,
    to_utc_sql,
    with_baseline,
    with_sent_flag,
)
from pulseward.queries.records_sql import (
    RECORDS,
    TOPIC_RECORDS,
    readings_sql,
    snapshots_sql,
)
from pulseward.queries.scores_sql import EVENT_ORDER_WINDOW_SPEC, MEWS_FUSED


def _monitoring_ctes(records_query: str, order_by: str) -> str:
    """Return a WITH clause defining the ``records``, ``tracked``, ``anomalies``, ``risks`` and ``candidates`` CTEs."""
    return f"""
    WITH records AS MATERIALIZED ({records_query}),
    tracked AS MATERIALIZED ({with_baseline(readings_sql("FROM records", "message_id"), order_by)}),
    anomalies AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY message_id ORDER BY report_no, anomaly_type DESC) AS INTEGER)
            AS anomaly_no
        FROM (
            SELECT *, 'rapid_change' AS anomaly_type, 'WARNING' AS severity FROM tracked WHERE trend = 'rapid_change'
            UNION ALL SELECT *, 'baseline_deviation', 'CRITICAL' FROM tracked WHERE deviates)),
    risks AS (
        SELECT * REPLACE (
            CAST(coalesce(anomaly_count, 0) AS INTEGER) AS anomaly_count,
            CASE WHEN total_score < 5 AND rapid THEN 'WARNING' ELSE risk_level END AS risk_level)
        FROM ({with_score(snapshots_sql("FROM records", "message_id"))}) LEFT JOIN (
            SELECT message_id, count(*) AS anomaly_count, bool_or(anomaly_type = 'rapid_change') AS rapid,
                bool_or(anomaly_type = 'baseline_deviation') AS deviating
            FROM anomalies GROUP BY message_id) USING (message_id)),
    candidates AS (
        SELECT r.*, r.risk_level AS severity, total_score AS mews_score,
            CASE WHEN anomaly_count > 0 THEN 'MEWS_THRESHOLD' ELSE 'TREND_ABNORMAL' END AS alert_type,
            coalesce(a.parameter, 'heartRate') AS trigger_param, coalesce(t.value, 0) AS trigger_value,
            CASE a.severity WHEN 'CRITICAL' THEN 7e0 WHEN 'WARNING' THEN 5e0 ELSE 0e0 END AS trigger_threshold,
            coalesce(t.trend, 'stable') AS trigger_trend
        FROM risks r
        LEFT JOIN anomalies a ON a.message_id = r.message_id AND anomaly_no = 1
        LEFT JOIN tracked t ON t.message_id = r.message_id AND t.parameter = coalesce(a.parameter, 'heartRate')
        WHERE r.risk_level <> 'STABLE')"""


_ARCHIVE_CTES = _monitoring_ctes(RECORDS, "event_ts, message_id")

_RECORD_TRENDS = render_per_vital(
    "any_value(struct_pack(trend, change_rate)) FILTER (parameter = '{parameter}') AS {column}"
)
_CURRENT_TRENDS = f"""
SELECT *, {render_per_vital("last_value({column} IGNORE NULLS) OVER so_far AS {column}_now")}
FROM records LEFT JOIN (SELECT message_id, {_RECORD_TRENDS} FROM tracked GROUP BY message_id) USING (message_id)
WINDOW so_far AS ({EVENT_ORDER_WINDOW_SPEC})"""

_CROSS_PARAMETER_PATTERNS = f"""
SELECT message_id, 'hr_down_sbp_down' AS pattern_name, patient_id, event_ts, heart_rate_now.change_rate AS hr_rate,
    sys_bp_now.change_rate AS other_rate
FROM ({_CURRENT_TRENDS}) WHERE hr_rate < -5 AND other_rate < -5 AND coalesce(heart_rate, sys_bp) IS NOT NULL
UNION ALL
SELECT message_id, 'hr_up_spo2_down', patient_id, event_ts, heart_rate_now.change_rate AS hr_rate,
    spo2_now.change_rate AS other_rate
FROM ({_CURRENT_TRENDS}) WHERE hr_rate > 5 AND other_rate < -5 AND coalesce(heart_rate, spo2) IS NOT NULL"""

RECORD_ANOMALIES = f"""{_ARCHIVE_CTES}
SELECT message_id, anomaly_no, patient_id, parameter, anomaly_type, severity, value, change_rate,
    CASE WHEN anomaly_type = 'rapid_change' THEN concat(parameter, ' changed by ', change_rate, '% within 10 readings')
         ELSE concat(parameter, ' of ', value, ' is far from its baseline ', baseline_mean, ' ± ', baseline_stddev)
    END AS description
FROM anomalies"""

RISK_LEVELS = f"""{_ARCHIVE_CTES}
SELECT message_id, patient_id, event_ts, total_score, anomaly_count, risk_level,
    CASE WHEN deviating AND total_score >= 3
         THEN CASE risk_level WHEN 'STABLE' THEN 'WARNING' WHEN 'WARNING' THEN 'CRITICAL' ELSE 'EMERGENCY' END
         ELSE risk_level END AS escalated_level
FROM risks"""

DIAGNOSTIC_RECORDS = f"""{_ARCHIVE_CTES}
SELECT message_id, parameter, r.trace_id, r.patient_id, r.event_ts, value, unit, trend, change_rate,
    trend = 'rapid_change' AS is_anomalous, total_score, risk_level, anomaly_count, r.device_id AS active_device
FROM tracked JOIN risks r USING (message_id)"""

DIAGNOSTIC_FUSED = f"""{_ARCHIVE_CTES}
SELECT message_id, f.patient_id, f.event_ts, f.total_score,
    CASE WHEN f.total_score < 5 AND rapid THEN 'WARNING' ELSE f.risk_level END AS risk_level, anomaly_count,
    {render_per_vital("{column}_now.trend AS {column}_trend")}
FROM ({MEWS_FUSED}) f JOIN risks USING (message_id) JOIN ({_CURRENT_TRENDS}) USING (message_id)"""

ALERT_CANDIDATES = f"""{_ARCHIVE_CTES}
SELECT message_id, patient_id, event_ts, trace_id, alert_type, severity, mews_score, trigger_param, trigger_value,
    trigger_threshold, trigger_trend, 'alert_' || left(sha256('alert|' || message_id), 24) AS alert_id,
    CASE severity WHEN 'EMERGENCY' THEN '立即抢救！' WHEN 'CRITICAL' THEN '立即检查！' ELSE '密切观察。' END AS suggested_action
FROM candidates"""

ALERT_CONTRIBUTORS = f"""{_ARCHIVE_CTES}
SELECT message_id, parameter, c.patient_id, trigger_param,
    CAST(row_number() OVER (PARTITION BY message_id ORDER BY report_no) AS INTEGER) AS contributor_no,
    value, trend, change_rate AS deviation_pct
FROM candidates c JOIN tracked USING (message_id)
WHERE parameter <> trigger_param AND (deviates OR trend = 'rapid_change')"""

CROSS_PARAMETER_ALERTS = f"{_ARCHIVE_CTES} {_CROSS_PARAMETER_PATTERNS}"

_ALL_ALERT_TYPES = f"""
SELECT message_id, 'MEWS_THRESHOLD' AS alert_type, 'mews' AS cause, patient_id, event_ts, risk_level AS severity
FROM ({MEWS_FUSED}) WHERE total_score >= 5
UNION ALL
SELECT message_id, CASE anomaly_type WHEN 'rapid_change' THEN 'TREND_ABNORMAL' ELSE 'BASELINE_DEVIATION' END,
    parameter, patient_id, event_ts, severity FROM anomalies
UNION ALL
SELECT message_id, 'CROSS_PARAMETER', pattern_name, patient_id, event_ts, 'CRITICAL' FROM ({_CROSS_PARAMETER_PATTERNS})"""

TYPED_ALERT_FEED = f"""{_ARCHIVE_CTES}
SELECT message_id, alert_type, cause, patient_id, event_ts, severity
FROM ({with_sent_flag(_ALL_ALERT_TYPES, "patient_id, alert_type, cause", "event_ts", "message_id")}) WHERE sent"""

MONITORING_BACKFILL_JOB = f"""{_ARCHIVE_CTES}
SELECT r.patient_id, CAST({to_utc_sql("r.event_ts")} AS DATE) AS event_date, count(*) AS records,
    CAST(coalesce(sum(own_readings), 0) AS BIGINT) AS readings,
    count(DISTINCT date_trunc('second', r.event_ts)) AS wide_row_count, max(r.total_score) AS max_score,
    CAST(sum(r.anomaly_count) AS BIGINT) AS anomalies, count(sent) AS alerts_raised,
    count(*) FILTER (sent) AS alerts_sent
FROM risks r
LEFT JOIN (SELECT message_id, count(*) AS own_readings FROM tracked GROUP BY ALL) USING (message_id)
LEFT JOIN ({with_sent_flag("FROM candidates", "patient_id, alert_type", "event_ts", "message_id")}) USING (message_id)
GROUP BY 1, 2"""

_FIRST_DELIVERIES = f"""
SELECT *, published_at AS event_ts FROM ({TOPIC_RECORDS})
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY published_at, entry_id) = 1"""

MONITORING_STREAM_JOB = f"""{_monitoring_ctes(_FIRST_DELIVERIES, "published_at, entry_id")}
SELECT message_id, r.trace_id, r.patient_id, r.event_ts AS ts, r.total_score, r.risk_level, r.anomaly_count, alert_type,
    trigger_param, coalesce(sent, false) AS alert_sent
FROM risks r
LEFT JOIN ({with_sent_flag("FROM candidates", "patient_id, alert_type", "event_ts", "entry_id")}) USING (message_id)"""

_VALID_FRAMES = f"""
SELECT frame_id AS message_id, patient_id, coalesce(event_ts, received_at) AS event_ts, observations
FROM ({VALIDATED_FRAMES}) LEFT JOIN (
    SELECT frame_id, list(struct_pack(loinc_code, value, unit) ORDER BY obs_no) AS observations
    FROM ({OBSERVATIONS_LONG}) GROUP BY frame_id) USING (frame_id)
WHERE outcome IN ('passed', 'warning')"""

DEVICE_TO_ALERT_JOB = f"""{_monitoring_ctes(_VALID_FRAMES, "event_ts, message_id")}
SELECT message_id AS frame_id, patient_id, event_ts, alert_type, severity, mews_score, trigger_param, trigger_value
FROM ({with_sent_flag("FROM candidates", "patient_id, alert_type", "event_ts", "message_id")}) WHERE sent"""
