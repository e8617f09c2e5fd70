"""DuckDB SQL for the expected results of the fusion and score queries."""

from pulseward.queries.common_sql import render_per_vital, risk_level_sql, with_score
from pulseward.queries.records_sql import SNAPSHOTS, TOPIC_RECORDS, snapshots_sql

EVENT_ORDER_WINDOW_SPEC = "PARTITION BY patient_id ORDER BY event_ts, message_id"

_FORWARD_FILLED_VITALS = render_per_vital(
    "last_value({column} IGNORE NULLS) OVER so_far AS {column}"
)
_HAS_REQUIRED_VITALS = (
    "heart_rate IS NOT NULL AND sys_bp IS NOT NULL AND resp_rate IS NOT NULL"
)
_LAST_READINGS = render_per_vital(
    "last({column} ORDER BY event_ts, message_id) FILTER ({column} IS NOT NULL) AS {column}"
)
_VITAL_SOURCES = render_per_vital(
    """last_value(CASE WHEN {column} IS NOT NULL THEN struct_pack(device_id, event_ts) END IGNORE NULLS) OVER so_far"""
)

FUSE_LATEST = f"""
SELECT * FROM (SELECT message_id, patient_id, event_ts, {_FORWARD_FILLED_VITALS} FROM ({SNAPSHOTS})
    WINDOW so_far AS ({EVENT_ORDER_WINDOW_SPEC}))
WHERE {_HAS_REQUIRED_VITALS}"""

ACTIVE_DEVICES = f"""
SELECT message_id, patient_id, event_ts, coalesce(array_to_string(ids, ','), '') AS active_devices,
    CAST(len(ids) AS INTEGER) AS device_count,
    list_min(list_transform(suppliers, lambda s: s.event_ts)) AS oldest_value_ts
FROM (
    SELECT *, list_sort(list_distinct(list_transform(suppliers, lambda s: s.device_id))) AS ids
    FROM (SELECT *, [{_VITAL_SOURCES}] AS suppliers FROM ({SNAPSHOTS}) WINDOW so_far AS ({EVENT_ORDER_WINDOW_SPEC})))"""

FUSE_SESSIONS = f"""
SELECT patient_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 2 SECOND AS session_end,
    count(*) AS records, count(DISTINCT device_id) AS devices, {_LAST_READINGS}
FROM (
    SELECT *, count(*) FILTER (gap > 2000000) OVER ({EVENT_ORDER_WINDOW_SPEC}) AS session_no
    FROM (SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER ({EVENT_ORDER_WINDOW_SPEC}) AS gap FROM ({SNAPSHOTS})))
GROUP BY patient_id, session_no"""

FUSE_SESSIONS_STREAM = f"SELECT * EXCLUDE (hr_score, sbp_score, rr_score, temp_score) FROM ({with_score(FUSE_SESSIONS)})"

FUSE_TUMBLING_STREAM = f"""
SELECT patient_id, window_start, window_start + INTERVAL 2 SECOND AS window_end, count(*) AS records, {_LAST_READINGS}
FROM (SELECT *, to_timestamp(epoch_us(event_ts) // 2000000 * 2) AS window_start FROM ({SNAPSHOTS}))
GROUP BY patient_id, window_start"""

MEWS_PER_RECORD = f"""
SELECT message_id, patient_id, event_ts, hr_score, sbp_score, rr_score, temp_score, 0 AS avpu_score, total_score,
    risk_level
FROM ({with_score(SNAPSHOTS)})"""

MEWS_FUSED = f"""
SELECT message_id, patient_id, event_ts, hr_score, sbp_score, rr_score, temp_score, total_score, risk_level,
    total_score - CASE WHEN temperature IS NULL THEN 2 ELSE 0 END AS tolerant_score,
    {risk_level_sql("tolerant_score")} AS tolerant_level
FROM ({with_score(FUSE_LATEST)})"""

SNAPSHOT_PREVIOUS_SCORE = f"""
SELECT message_id, patient_id, total_score, risk_level, lag(message_id) OVER earlier AS previous_message_id,
    lag(total_score, 1, 0) OVER earlier AS previous_score, lag(risk_level, 1, 'STABLE') OVER earlier AS previous_level
FROM ({with_score(SNAPSHOTS)}) WINDOW earlier AS ({EVENT_ORDER_WINDOW_SPEC})"""

_CURRENT_VALUES = f"""
SELECT entry_id, patient_id, published_at AS ts, {_FORWARD_FILLED_VITALS} FROM ({snapshots_sql(TOPIC_RECORDS, "entry_id")})
WINDOW so_far AS (PARTITION BY patient_id ORDER BY published_at, entry_id)"""

BRIDGE_STREAM_JOB = f"""
SELECT entry_id, patient_id, ts, {render_per_vital("{column}")}, total_score, risk_level
FROM ({with_score(_CURRENT_VALUES)}) WHERE {_HAS_REQUIRED_VITALS}"""
