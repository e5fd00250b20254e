"""DuckDB SQL equivalents of the final tables produced by the ``streams`` jobs."""

from blotter.plans.common_sql import (
    AREA_STATES_CTE,
    RECORDS_CTE,
    RECOUNTED_CTE,
    as_code,
    as_time,
    flag_rate_sql,
)

CURRENT_COUNTS = f"""
WITH {RECOUNTED_CTE}
SELECT date, community_area, coalesce(new_count, stored.crime_count) AS crime_count,
    new_count IS NOT NULL AS recounted
FROM daily_crimes_by_area stored FULL JOIN recounted USING (date, community_area)
"""

LANDED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index, run_date, id, date, primary_type, community_area, arrest, domestic
FROM records
"""

CORRECTED_RATES = f"""
WITH messages AS (
    SELECT id, run_date, seq, primary_type, arrest, domestic,
        ({as_time("date")})::DATE AS day, {as_code("community_area")} AS area
    FROM bronze_incidents
), latest AS (
    FROM messages
    WHERE id IS NOT NULL AND day IS NOT NULL AND primary_type IS NOT NULL AND area IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, seq DESC) = 1
)
SELECT day AS date, area AS community_area, count(*) AS incidents,
    {flag_rate_sql("arrest")} AS arrest_rate, {flag_rate_sql("domestic")} AS domestic_rate
FROM latest GROUP BY 1, 2
"""

TRAILING_WEEKS = """
SELECT community_area, window_end, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
FROM (SELECT *, date::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM raw_crimes)
GROUP BY 1, 2
"""

SERVING_STATE = f"WITH {AREA_STATES_CTE} FROM states"

FAILURE_BURSTS = """
WITH marked AS (
    SELECT process, run_date, coalesce(
        run_date > lag(run_date) OVER (PARTITION BY process ORDER BY run_date) + INTERVAL 10 MINUTE,
        true
    ) AS starts
    FROM (SELECT DISTINCT * FROM etl_logs WHERE status = 'failed')
)
SELECT process, min(run_date) AS first_failed_at, max(run_date) AS last_failed_at,
    count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY process ORDER BY run_date) AS burst
    FROM marked
) GROUP BY process, burst HAVING count(*) >= 4
"""
