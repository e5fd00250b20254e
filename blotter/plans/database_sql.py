"""DuckDB SQL reference queries for the ``database`` jobs."""

from blotter.plans.common_sql import INSERTED_CTE, PANEL_CTE, SILVER_CTE
from blotter.plans.loads_sql import INSERTED_COUNTS_CTE

EXPORTED_INCIDENTS = """
SELECT * REPLACE (
    CASE WHEN isfinite(x_coordinate) THEN x_coordinate END AS x_coordinate,
    CASE WHEN isfinite(y_coordinate) THEN y_coordinate END AS y_coordinate,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude
) FROM raw_crimes
"""

EXPORTED_PANEL = f"WITH {PANEL_CTE} FROM panel"

LOAD_LOG = f"""
WITH {SILVER_CTE}, {INSERTED_CTE}, {INSERTED_COUNTS_CTE},
runs AS (
    SELECT run_date AS batch_date,
        (SELECT count(*) FROM silver WHERE run_date = days.run_date) AS kept,
        (SELECT count(DISTINCT (date::DATE, community_area)) FROM silver
            WHERE run_date = days.run_date) AS pairs,
        (SELECT count(*) FROM raw_crimes)
            + (SELECT count(*) FROM inserted WHERE run_date <= days.run_date) AS incidents,
        (SELECT count(*) FROM daily_crimes_by_area)
            + (SELECT count(*) FROM inserted_counts WHERE run_date <= days.run_date) AS keys,
        (SELECT coalesce(sum(crime_count), 0) FROM daily_crimes_by_area)
            + (SELECT coalesce(sum(crime_count), 0) FROM inserted_counts
                WHERE run_date <= days.run_date) AS total
    FROM (SELECT DISTINCT run_date FROM bronze_incidents) days
)
SELECT batch_date, unnest(['load_raw_crimes', 'load_daily_crimes']) AS process, 'success' AS status,
    kept AS rows_fetched, unnest([kept, pairs]) AS rows_loaded,
    if(kept = 0, 'Empty file, skipped', NULL) AS error_message,
    unnest([incidents, keys]) AS table_rows, unnest([NULL, total::BIGINT]) AS table_crime_count
FROM runs
"""
