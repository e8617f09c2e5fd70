"""DuckDB SQL for the expected result of the personal range model. The other models are evaluated on accuracy."""

from pulseward.queries.common_sql import POINTS
from pulseward.queries.records_sql import READINGS

PERSONAL_RANGE_MODEL = f"""
SELECT patient_id, parameter, range_kind, range_low, range_high, count(*) AS readings,
    count(*) FILTER (value < range_low - 0.000001) AS below_range,
    count(*) FILTER (value > range_high + 0.000001) AS above_range
FROM (
    SELECT *, CASE WHEN mean IS NULL THEN 'standard' ELSE 'personal' END AS range_kind,
        coalesce(mean - 2 * stddev, normal_low) AS range_low, coalesce(mean + 2 * stddev, normal_high) AS range_high
    FROM ({READINGS}) LEFT JOIN (
        SELECT patient_id, parameter, avg(value) AS mean, stddev_pop(value) AS stddev
        FROM ({POINTS}) GROUP BY ALL HAVING count(*) > 5) USING (patient_id, parameter))
GROUP BY 1, 2, 3, 4, 5"""
