"""DuckDB SQL that computes the expected results of the device queries."""

from pulseward.queries.common_sql import NOW

_EVENT_CTES = """
WITH events AS MATERIALIZED (
    SELECT *, coalesce(patient_id, '') AS patient, row_number() OVER (PARTITION BY device_id ORDER BY ts, event_id) AS n
    FROM (SELECT DISTINCT * FROM device_events)
    WHERE device_id IS NOT NULL AND event_kind IN ('auth', 'vitals', 'disconnect')),
controls AS (SELECT * FROM events WHERE event_kind <> 'vitals'),
last_logins AS (SELECT * FROM events WHERE event_kind = 'auth' QUALIFY n = max(n) OVER (PARTITION BY device_id)),
last_controls AS (SELECT * FROM controls QUALIFY n = max(n) OVER (PARTITION BY device_id))"""

DEVICE_BINDING = f"""{_EVENT_CTES}
SELECT l.device_id, CASE WHEN count(e.n) = 0 THEN l.patient END AS current_patient_id, l.patient AS last_patient_id,
    l.ts AS bound_at, min(e.ts) AS released_at
FROM last_logins l LEFT JOIN controls e ON e.device_id = l.device_id AND e.n > l.n
GROUP BY l.device_id, l.patient, l.ts"""

PATIENT_DEVICES = f"""{_EVENT_CTES}
SELECT patient AS patient_id, string_agg(device_id, ',' ORDER BY device_id) AS device_ids, count(*) AS device_count,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_devices, count(*) OVER () AS total_patients
FROM last_controls WHERE event_kind = 'auth' GROUP BY patient"""

DEVICE_STATUS_STREAM = f"""{_EVENT_CTES}
SELECT l.device_id, l.patient AS patient_id, count(*) FILTER (e.event_kind = 'disconnect') = 0 AS online,
    l.ts AS connected_at, coalesce(max(e.ts) FILTER (e.event_kind = 'vitals'), l.ts) AS last_data_at,
    count(*) FILTER (e.event_kind = 'vitals') AS data_count
FROM last_logins l LEFT JOIN events e ON e.device_id = l.device_id AND e.n > l.n
GROUP BY l.device_id, l.patient, l.ts"""

DEVICE_COUNTS = f"""{_EVENT_CTES}
SELECT coalesce(d.known_type, 'unknown') AS device_type, count(*) FILTER (l.n = c.n) AS online_devices,
    count(*) FILTER (l.n < c.n) AS offline_devices, count(*) FILTER (l.n IS NULL) AS unregistered_devices
FROM (
    SELECT device_id, last(device_type ORDER BY n) FILTER (device_type IS NOT NULL) AS known_type
    FROM events GROUP BY device_id) d
LEFT JOIN last_logins l USING (device_id) LEFT JOIN last_controls c USING (device_id)
GROUP BY 1"""

DEVICE_ACTIVITY = f"""{_EVENT_CTES}
SELECT device_id, patient AS patient_id, ts AS connected_at, last_activity_at,
    (epoch_us({NOW}) - epoch_us(last_activity_at)) // 1000 AS silent_ms,
    last_activity_at < {NOW} - INTERVAL 30 SECOND AS idle
FROM (SELECT * FROM controls WHERE ts <= {NOW} QUALIFY n = max(n) OVER (PARTITION BY device_id))
JOIN (
    SELECT device_id, max(ts) AS last_activity_at FROM events WHERE ts <= {NOW} AND event_kind <> 'disconnect'
    GROUP BY ALL
) USING (device_id)
WHERE event_kind = 'auth'"""

DEVICE_STATUS_CHANGES = f"""{_EVENT_CTES}
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY step) AS change_no, new_status, cause, changed_at
FROM (
    SELECT * FROM (
        SELECT device_id, 2 * n AS step, CASE WHEN event_kind = 'disconnect' THEN 'offline'
            ELSE 'online' END AS new_status,
            event_kind AS cause, ts AS changed_at
        FROM events
        UNION ALL
        SELECT device_id, 2 * n + 1, 'offline', 'idle', ts + INTERVAL 30 SECOND FROM events
        QUALIFY lead(ts, 1, {NOW}) OVER (PARTITION BY device_id ORDER BY n) > ts + INTERVAL 30 SECOND)
    QUALIFY new_status <> lag(new_status, 1, 'offline') OVER (PARTITION BY device_id ORDER BY step))"""

BINDING_HISTORY = f"""{_EVENT_CTES},
openings AS (
    SELECT * FROM controls WINDOW earlier AS (PARTITION BY device_id ORDER BY n)
    QUALIFY event_kind = 'auth'
        AND NOT (lag(event_kind, 1, 'disconnect') OVER earlier = 'auth' AND lag(patient) OVER earlier = patient))
SELECT device_id, row_number() OVER earlier AS binding_no, patient AS patient_id, valid_from, valid_to, end_reason,
    coalesce(lag(patient) OVER earlier <> patient, false) AS transferred
FROM (
    SELECT o.device_id, o.n, o.patient, o.ts AS valid_from, min(e.ts) AS valid_to,
        replace(arg_min(e.event_kind, e.n), 'auth', 'rebound') AS end_reason
    FROM openings o LEFT JOIN controls e
        ON e.device_id = o.device_id AND e.n > o.n AND (e.event_kind = 'disconnect' OR e.patient <> o.patient)
    GROUP BY ALL)
WINDOW earlier AS (PARTITION BY device_id ORDER BY n)"""

BINDING_MISMATCHES = f"""{_EVENT_CTES}
SELECT e.event_id, e.device_id, e.ts, e.patient AS claimed_patient_id,
    CASE WHEN c.event_kind = 'auth' THEN c.patient END AS bound_patient_id,
    CASE WHEN c.event_kind = 'auth' THEN 'other_patient' ELSE 'unbound' END AS problem
FROM events e ASOF LEFT JOIN controls c ON e.device_id = c.device_id AND e.n > c.n
WHERE e.event_kind = 'vitals' AND claimed_patient_id IS DISTINCT FROM bound_patient_id"""

ACTIVE_CONNECTIONS_SERIES = f"""{_EVENT_CTES}
SELECT *, CAST(sum(opened - closed) OVER (ORDER BY minute_start) AS BIGINT) AS active_at_end
FROM (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (event_kind = 'auth') AS opened,
        count(*) FILTER (event_kind = 'disconnect') AS closed
    FROM (
        SELECT * FROM controls
        QUALIFY event_kind <> lag(event_kind, 1, 'disconnect') OVER (PARTITION BY device_id ORDER BY n))
    GROUP BY 1)"""

# Generate one row per health check in each inactivity period, then count the warnings.
DEVICE_HEALTH_STREAM_JOB = f"""{_EVENT_CTES},
checks AS (
    SELECT *, to_timestamp(10 * unnest(range(epoch_us(ts) // 10000000,
        epoch_us(least(next_ts, {NOW})) // 10000000 + 1))) AS check_ts
    FROM (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY n) AS next_ts FROM events))
SELECT k.device_id, k.ts AS last_activity_ts, c.patient_id, min(check_ts) AS first_warning_ts,
    max(check_ts) AS last_warning_ts, count(*) AS warnings
FROM checks k ASOF JOIN controls c ON k.device_id = c.device_id AND k.n >= c.n
WHERE check_ts > k.ts + INTERVAL 30 SECOND AND (next_ts IS NULL OR check_ts < next_ts)
GROUP BY k.device_id, k.ts, c.patient_id, c.event_kind HAVING bool_and(c.event_kind = 'auth')"""

SIGNAL_LOSS_STREAM = f"""{_EVENT_CTES}
SELECT event_id, device_id, device_type, patient_id, ts + to_milliseconds(2 * CAST(period_ms AS BIGINT)) AS alert_ts,
    next_event_ts, 'WARNING' AS severity
FROM (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY n) AS next_event_ts FROM events
WHERE event_kind <> 'auth')
JOIN device_types USING (device_type)
WHERE event_kind = 'vitals' AND (next_event_ts > alert_ts OR next_event_ts IS NULL AND alert_ts < {NOW})"""

DEVICE_JOURNAL_EXPIRY_JOB = f"""{_EVENT_CTES}
SELECT device_id, event_kind, count(*) FILTER (kept) AS kept_events,
    max(ts) FILTER (NOT kept) AS trimmed_through, arg_max(event_id, n) FILTER (NOT kept) AS last_trimmed_event_id
FROM (
    SELECT *, utc_day >= least(DATE '2026-04-10' - 1, max(utc_day) OVER ()) AS kept
    FROM (SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS utc_day FROM events))
GROUP BY ALL"""
