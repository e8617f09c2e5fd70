"""DuckDB SQL that computes the expected results of the dashboard queries."""

from pulseward.queries.common_sql import (
    NOW,
    PARAMETERS,
    POINTS,
    SCORES,
    render_per_vital,
    to_utc_sql,
    within,
)

_LATEST_VALUES = render_per_vital(
    "arg_max(value, ts) FILTER (parameter = '{parameter}') AS {column}"
)


def _board_sql(interval: str) -> str:
    """Return a query for the latest score and vitals of each patient with data in the interval."""
    predicate = f"{within(interval)} AND patient_id <> ''"
    return f"""
    SELECT *, coalesce(newest_score, 0) AS total_score, coalesce(newest_level, 'STABLE') AS risk_level
    FROM (
        SELECT patient_id, arg_max(total_score, ts) AS newest_score, arg_max(risk_level, ts) AS newest_level,
            max(ts) AS last_update, list(strftime({to_utc_sql("ts")}, '%H:%M:%S=') || total_score ORDER BY ts DESC)[1:10]
            AS steps
        FROM ({SCORES}) WHERE {predicate} GROUP BY patient_id)
    FULL JOIN (SELECT patient_id, {_LATEST_VALUES} FROM ({POINTS}) WHERE {predicate} GROUP BY patient_id)
        USING (patient_id)"""


LATEST_VITALS = f"""
SELECT patient_id, {_LATEST_VALUES}, max(ts) AS newest_ts, min(ts) AS oldest_ts
FROM (
    SELECT * FROM ({POINTS}) JOIN ({PARAMETERS}) USING (parameter) WHERE {within("24 hours")}
    QUALIFY ts = max(ts) OVER (PARTITION BY patient_id, parameter))
GROUP BY patient_id"""

VITALS_SERIES = f"""
SELECT patient_id, ts, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY ts) AS INTEGER) AS entry_no,
    max(value) FILTER (parameter = 'heartRate') AS heart_rate, max(value) FILTER (parameter = 'spo2') AS spo2,
    count(*) OVER (PARTITION BY patient_id) AS total_entries
FROM ({POINTS}) WHERE {within("24 hours")} AND parameter IN ('heartRate', 'spo2')
GROUP BY patient_id, ts QUALIFY entry_no <= 1000"""

MEWS_HISTORY = f"""
SELECT patient_id, ts, CAST(row_number() OVER (page ORDER BY ts DESC) AS INTEGER) AS recency, total_score, risk_level,
    coalesce(hr_score, 0) AS hr_score, coalesce(sbp_score, 0) AS sbp_score, coalesce(rr_score, 0) AS rr_score,
    coalesce(temp_score, 0) AS temp_score, count(*) OVER page AS total_entries
FROM ({SCORES}) WHERE {within("24 hours")} WINDOW page AS (PARTITION BY patient_id) QUALIFY recency <= 1000"""

_REQUEST_FILTER = f"""
JOIN patient_requests r USING (patient_id)
WHERE ts >= coalesce(start_ts, {NOW} - INTERVAL '24 hours') AND ts < coalesce(end_ts, {NOW})"""

PATIENT_PAGE = f"""
WITH entries AS (
    SELECT request_id, 'vitals' AS section, epoch_us(ts) AS place, ts,
        {render_per_vital("max(value) FILTER (parameter = '{parameter}') AS {column}")}
    FROM ({POINTS}) JOIN ({PARAMETERS}) USING (parameter) {_REQUEST_FILTER}
        AND (coalesce(len(parameters), 0) = 0 OR list_contains(parameters, parameter))
    GROUP BY request_id, ts
    UNION ALL BY NAME
    SELECT request_id, 'mews' AS section, -epoch_us(ts) AS place, ts, total_score, risk_level,
        coalesce(hr_score, 0) AS hr_score, coalesce(sbp_score, 0) AS sbp_score, coalesce(rr_score, 0) AS rr_score,
        coalesce(temp_score, 0) AS temp_score
    FROM ({SCORES}) {_REQUEST_FILTER}
    UNION ALL BY NAME
    SELECT DISTINCT request_id, 'alerts' AS section, -epoch_us(ts) AS place, ts, alert_id, alert_type, a.severity,
        mews_score, description
    FROM alert_events a {_REQUEST_FILTER} AND coalesce(r.severity, '') IN ('', a.severity)),
pages AS (
    SELECT request_id, section, patient_id, coalesce(page_size, usual) AS size,
        CASE WHEN size <= largest THEN coalesce(total, 0) END AS total_entries
    FROM patient_requests
    CROSS JOIN (VALUES ('vitals', 1000, 10000), ('mews', 1000, 10000), ('alerts', 100, 1000)) s(section, usual, largest)
    LEFT JOIN (SELECT request_id, section, count(*) AS total FROM entries GROUP BY ALL) USING (request_id, section))
SELECT p.request_id, p.section, CAST(coalesce(number, 0) AS INTEGER) AS entry_no, patient_id, total_entries,
    e.* EXCLUDE (request_id, section, place, number)
FROM pages p LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY request_id, section ORDER BY place, alert_id) AS number FROM entries) e
    ON e.request_id = p.request_id AND e.section = p.section AND number <= size * sign(total_entries)"""

CURRENT_SNAPSHOT = f"""
SELECT patient_id, count(ts) > 0 AS devices_online, max(ts) AS last_ts, {_LATEST_VALUES}
FROM patients LEFT JOIN (SELECT * FROM ({POINTS}) WHERE {within("10 seconds")}) USING (patient_id)
GROUP BY patient_id"""

DISCOVER_PATIENTS = f"""
SELECT patient_id, bool_or(is_score) AS has_scores, bool_or(NOT is_score) AS has_vitals, min(ts) AS first_seen,
    max(ts) AS last_seen
FROM (
    SELECT patient_id, ts, true AS is_score FROM mews_points
    UNION ALL SELECT patient_id, ts, false FROM vital_points WHERE isfinite(value))
WHERE {within("6 hours")} AND patient_id <> '' GROUP BY patient_id"""

RISK_SUMMARY = f"""
SELECT risk_level, level_rank, count(patient_id) AS patient_count
FROM (VALUES ('STABLE', 0), ('WARNING', 1), ('CRITICAL', 2), ('EMERGENCY', 3)) AS levels(risk_level, level_rank)
FULL JOIN ({_board_sql("2 hours")}) USING (risk_level) GROUP BY ALL"""

WARD_OVERVIEW = f"""
SELECT patient_id, ward_id, bed_id, total_score, risk_level, last_update,
    {render_per_vital("CASE WHEN last_update IS NOT NULL THEN {column} END AS {column}")}
FROM ({_board_sql("2 hours")}) LEFT JOIN patients USING (patient_id)
QUALIFY last_update IS NOT NULL OR count(last_update) OVER () = 0"""

_LEVEL_COUNTS = """
count(patient_id) AS total_patients, count(*) FILTER (risk_level = 'STABLE') AS stable,
count(*) FILTER (risk_level = 'WARNING') AS warning, count(*) FILTER (risk_level = 'CRITICAL') AS critical,
count(*) FILTER (risk_level = 'EMERGENCY') AS emergency"""

WARD_SUMMARY = f"""
WITH overview AS ({WARD_OVERVIEW})
SELECT 'ward' AS scope, ward_id, {_LEVEL_COUNTS}
FROM (SELECT DISTINCT ward_id FROM patients WHERE ward_id IS NOT NULL) LEFT JOIN overview USING (ward_id)
GROUP BY ward_id
UNION ALL SELECT 'unassigned', '', {_LEVEL_COUNTS} FROM overview WHERE ward_id IS NULL
UNION ALL SELECT 'all', '', {_LEVEL_COUNTS} FROM overview"""

BIGSCREEN_OVERVIEW = f"""
SELECT patient_id, total_score, risk_level, {render_per_vital("{column}")},
    coalesce(array_to_string(list_reverse(steps), ','), '') AS score_trend,
    count(*) OVER (PARTITION BY risk_level) AS level_patients, count(*) OVER () AS occupied_beds
FROM ({_board_sql("6 hours")})"""

LIVE_BOARD_STREAM = f"""
SELECT patient_id, total_score, risk_level,
    CASE WHEN total_score >= 6 THEN 'danger' WHEN total_score >= 4 THEN 'warn' ELSE 'safe' END AS display_band,
    {render_per_vital("{column}")}
FROM ({_board_sql("2 hours")})"""
