"""Shared DuckDB SQL fragments for building the expected query results.

The SQL modules reimplement every rule and constant as directly as possible, without optimizing for
scale. They share no logic with the Spark code, so a bug there shows up as a result mismatch.
"""

NOW = "TIMESTAMPTZ '2026-04-10 00:00:00+00'"

VITAL_PARAMETER_BY_COLUMN = {
    "heart_rate": "heartRate",
    "sys_bp": "sysBP",
    "dia_bp": "diaBP",
    "spo2": "spo2",
    "resp_rate": "respiratoryRate",
    "temperature": "temperature",
}

PARAMETERS = """
SELECT * FROM (VALUES
    ('8867-4', 'heartRate', 1, 0, 300, 60e0, 100e0),
    ('8480-6', 'sysBP', 4, 0, 300, 90e0, 140e0),
    ('8462-4', 'diaBP', 5, 0, 200, 60e0, 90e0),
    ('2708-6', 'spo2', 3, 0, 100, 95e0, 100e0),
    ('9279-1', 'respiratoryRate', 2, 0, 60, 12e0, 20e0),
    ('8310-5', 'temperature', 6, 30, 43, 36.1e0, 37.5e0)
) AS known(loinc_code, parameter, report_no, low, high, normal_low, normal_high)"""

POINTS = """
SELECT * FROM vital_points WHERE isfinite(value)
QUALIFY write_id = max(write_id) OVER (PARTITION BY patient_id, parameter, ts)"""

SCORES = """
SELECT * REPLACE (coalesce(total_score, 0) AS total_score, coalesce(risk_level, 'STABLE') AS risk_level)
FROM mews_points QUALIFY write_id = max(write_id) OVER (PARTITION BY patient_id, ts)"""


def render_per_vital(template: str) -> str:
    """Format ``template`` with each vital's ``{column}`` and ``{parameter}``, and join the results with commas."""
    return ", ".join(
        template.format(column=column, parameter=parameter)
        for column, parameter in VITAL_PARAMETER_BY_COLUMN.items()
    )


def within(interval: str) -> str:
    """Return a predicate that checks whether ``ts`` is in ``[NOW - interval, NOW)``."""
    return f"ts >= {NOW} - INTERVAL '{interval}' AND ts < {NOW}"


def to_utc_sql(ts: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def format_iso_sql(ts: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 UTC string with millisecond precision."""
    return f"strftime({to_utc_sql(ts)}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a timestamp truncated to milliseconds, or null if invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""date_trunc('millisecond', TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END AS TIMESTAMPTZ))"""


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a plain decimal string to a double, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN TRY_CAST({expr} AS DOUBLE) END"


def risk_level_sql(score: str) -> str:
    """Return SQL that maps a MEWS score to its risk level."""
    return f"""CASE WHEN {score} >= 9 THEN 'EMERGENCY' WHEN {score} >= 7 THEN 'CRITICAL'
                    WHEN {score} >= 5 THEN 'WARNING' ELSE 'STABLE' END"""


def trend(pct_change: str) -> str:
    """Return SQL that maps a percent change to a trend label."""
    return f"""CASE WHEN {pct_change} > 15 OR {pct_change} < -15 THEN 'rapid_change' WHEN {pct_change} > 5 THEN 'rising'
                    WHEN {pct_change} < -5 THEN 'falling' ELSE 'stable' END"""


def with_score(snapshots_query: str) -> str:
    """Return a query that adds the MEWS component scores, total score and risk level to each snapshot."""
    return f"""
    SELECT *,
        CASE WHEN coalesce(heart_rate, 0) <= 40 THEN 3 WHEN heart_rate <= 50 THEN 2 WHEN heart_rate <= 100 THEN 0
             WHEN heart_rate <= 110 THEN 1 WHEN heart_rate <= 129 THEN 2 ELSE 3 END AS hr_score,
        CASE WHEN coalesce(sys_bp, 0) <= 70 THEN 3 WHEN sys_bp <= 80 THEN 2 WHEN sys_bp <= 100 THEN 1
             WHEN sys_bp <= 199 THEN 0 ELSE 2 END AS sbp_score,
        CASE WHEN coalesce(resp_rate, 0) <= 8 THEN 3 WHEN resp_rate <= 11 THEN 1 WHEN resp_rate <= 20 THEN 0
             WHEN resp_rate <= 25 THEN 1 WHEN resp_rate <= 35 THEN 2 ELSE 3 END AS rr_score,
        CASE WHEN coalesce(temperature, 0) <= 35 THEN 2 WHEN temperature <= 36 THEN 1 WHEN temperature <= 38 THEN 0
             WHEN temperature <= 38.5 THEN 1 ELSE 2 END AS temp_score,
        hr_score + sbp_score + rr_score + temp_score AS total_score,
        {risk_level_sql("total_score")} AS risk_level
    FROM ({snapshots_query})"""


def with_trend(readings_query: str, order_by: str) -> str:
    """Return a query that adds a running sample count, and the change rate and trend over the last ten readings."""
    return f"""
    SELECT *, (history[1] + history[2]) / 2 AS a, (history[-2] + history[-1]) / 2 AS b,
        CASE WHEN len(history) >= 3 AND a > 0 THEN ((b - a) / a) * 100 ELSE 0 END AS change,
        floor(change * 10 + 0.5e0) / 10 AS change_rate, {trend("change_rate")} AS trend
    FROM (
        SELECT *, row_number() OVER series AS sample_count, list(value) OVER (series ROWS 9 PRECEDING) AS history
        FROM ({readings_query}) WINDOW series AS (PARTITION BY patient_id, parameter ORDER BY {order_by}))"""


def with_baseline(readings_query: str, order_by: str) -> str:
    """Return a query that adds the trend and a running baseline (mean and stddev, rounded at every step)."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED ({with_trend(readings_query, order_by)}),
    steps(patient_id, parameter, sample_count, m, s) AS (
        SELECT patient_id, parameter, sample_count, value, 0e0 FROM numbered WHERE sample_count = 1
        UNION ALL
        SELECT patient_id, parameter, n + 1, floor(mean * 10 + 0.5e0) / 10,
            floor(sqrt((s * s * n + (x - mean) * (x - mean)) / (n + 1)) * 10 + 0.5e0) / 10
        FROM (
            SELECT p.patient_id, p.parameter, p.sample_count AS n, s, value AS x, (m * n + x) / (n + 1) AS mean
            FROM steps p JOIN numbered q
                ON q.patient_id = p.patient_id AND q.parameter = p.parameter AND q.sample_count = p.sample_count + 1))
    SELECT numbered.*, m AS baseline_mean, s AS baseline_stddev,
        s > 0.5 AND sample_count > 5 AND abs(value - m) / s > 3 AS deviates
    FROM numbered JOIN steps USING (patient_id, parameter, sample_count)"""


def with_sent_flag(
    alerts_query: str, partition_by: str, ts: str, tie_breaker: str
) -> str:
    """Return a query that adds a ``sent`` flag, applying a 30-second cooldown sequentially within each partition."""
    return f"""
    WITH RECURSIVE queued AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {partition_by}) AS group_no,
            row_number() OVER (PARTITION BY {partition_by} ORDER BY {ts}, {tie_breaker}) AS turn
        FROM ({alerts_query})),
    decided(group_no, turn, sent, last_sent) AS (
        SELECT group_no, turn, true, epoch_us({ts}) FROM queued WHERE turn = 1
        UNION ALL
        SELECT q.group_no, q.turn, epoch_us({ts}) - last_sent >= 30000000,
            CASE WHEN epoch_us({ts}) - last_sent >= 30000000 THEN epoch_us({ts}) ELSE last_sent END
        FROM decided d JOIN queued q ON q.group_no = d.group_no AND q.turn = d.turn + 1)
    SELECT * FROM queued JOIN decided USING (group_no, turn)"""
