"""DuckDB SQL for the expected results of the time-series queries."""

from pulseward.queries.common_sql import (
    NOW,
    PARAMETERS,
    POINTS,
    SCORES,
    risk_level_sql,
    trend,
    with_baseline,
    with_trend,
)

TREND_CHANGE_RATE = f"""
SELECT patient_id, parameter, ts, value, CAST(len(history) AS INTEGER) AS history_size, change_rate, trend,
    {trend("change")} AS raw_trend
FROM ({with_trend(POINTS, "ts")})"""

TREND_FIVE_MINUTES = f"""
SELECT patient_id, parameter, ts, value, window_points, start_ts,
    CASE WHEN a > 0 THEN ((value - a) / a) * 100 ELSE 0 END AS change_pct,
    CASE WHEN ts = start_ts THEN 0 ELSE (value - a) / ((epoch_us(ts) - epoch_us(start_ts)) / 6e7) END
        AS change_per_minute,
    change_pct NOT BETWEEN -15 AND 15 AS abnormal
FROM (
    SELECT *, count(*) OVER span AS window_points, min(ts) OVER span AS start_ts, first_value(value) OVER span AS a
    FROM ({POINTS}) WINDOW span AS (PARTITION BY patient_id,
    parameter ORDER BY epoch_us(ts) RANGE 300000000 PRECEDING))"""

BASELINE_ROUNDED = f"""
SELECT patient_id, parameter, ts, value, sample_count, baseline_mean, baseline_stddev, deviates
FROM ({with_baseline(POINTS, "ts")})"""

BASELINE_EXACT = f"""
SELECT patient_id, parameter, ts, value, sample_count, baseline_mean,
    CASE WHEN stddev < 0.000001 THEN 0 ELSE stddev END AS baseline_stddev
FROM (
    SELECT *, sqrt(avg(pow(value - baseline_mean, 2)) OVER (PARTITION BY patient_id, parameter ORDER BY ts)) AS stddev
    FROM (
        SELECT *, count(*) OVER so_far AS sample_count, avg(value) OVER so_far AS baseline_mean
        FROM ({POINTS}) WINDOW so_far AS (PARTITION BY patient_id, parameter ORDER BY ts)))"""

BASELINE_STATE_MERGE = f"""
SELECT patient_id, parameter, ts AS last_ts, value AS latest_value, sample_count, baseline_mean, baseline_stddev,
    change_rate, trend, count(*) FILTER (ts >= {NOW}) OVER whole AS new_points
FROM ({with_baseline(POINTS, "ts")}) WINDOW whole AS (PARTITION BY patient_id, parameter)
QUALIFY ts = max(ts) OVER whole"""

LATE_POINTS_RECOMPUTE = f"SELECT * EXCLUDE (new_points) FROM ({BASELINE_STATE_MERGE})"

CLIPPED_BASELINE = f"""
WITH RECURSIVE passes(patient_id, parameter, points, rounds, remaining) AS (
    SELECT patient_id, parameter, count(*), 0, list(value) FROM ({POINTS}) GROUP BY patient_id, parameter
    UNION ALL
    SELECT patient_id, parameter, points, rounds + 1, inliers
    FROM (
        SELECT *, list_filter(remaining, lambda x: abs(x - mean) - 3 * stddev <= 0.000001) AS inliers
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS stddev FROM passes))
    WHERE len(remaining) > 5 AND stddev - 0.5 > 0.000001 AND len(inliers) < len(remaining))
SELECT patient_id, parameter, len(remaining) AS kept, points - kept AS removed, rounds,
    list_avg(remaining) AS baseline_mean,
    CASE WHEN list_stddev_pop(remaining) < 0.000001 THEN 0 ELSE list_stddev_pop(remaining) END AS baseline_stddev
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY patient_id, parameter)"""

VITALS_HOURLY_ROLLUP = f"""
SELECT patient_id, parameter, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start, count(*) AS points,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, last(value ORDER BY ts) AS latest_value,
    count(*) FILTER (value < normal_low) AS below_normal, count(*) FILTER (value > normal_high) AS above_normal
FROM ({POINTS}) JOIN ({PARAMETERS}) USING (parameter) GROUP BY ALL"""

RISK_EPISODES = f"""
SELECT patient_id, min(ts) AS started_at, max(ts) AS last_raised_at, last(next_ts ORDER BY ts) AS recovered_at,
    count(*) AS scores, max(total_score) AS peak_score, first(ts ORDER BY total_score DESC, ts) AS peak_at,
    {risk_level_sql("peak_score")} AS peak_level
FROM (
    SELECT *, lead(ts) OVER history AS next_ts, count(*) FILTER (total_score < 5) OVER history AS calm_scores
    FROM ({SCORES}) WINDOW history AS (PARTITION BY patient_id ORDER BY ts))
WHERE total_score >= 5 GROUP BY patient_id, calm_scores"""

POINTS_WITH_SCORE_STREAM = f"""
SELECT p.patient_id, parameter, p.ts, value, s.ts AS score_ts, coalesce(total_score, 0) AS total_score,
    coalesce(risk_level, 'STABLE') AS risk_level
FROM ({POINTS}) p ASOF LEFT JOIN ({SCORES}) s ON p.patient_id = s.patient_id AND p.ts >= s.ts"""
