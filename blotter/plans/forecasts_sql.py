"""DuckDB reference queries for the model-independent results of the ``forecasts`` jobs."""

from blotter.plans.loads_sql import BACKFILL_SILVER_CTE

UNANSWERED_AREAS = """
SELECT coalesce(community_area, 43) AS community_area, count(*) AS requests,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM forecast_requests
WHERE coalesce(community_area, 43) NOT IN (SELECT community_area FROM daily_crimes_by_area)
GROUP BY 1
"""

FIRST_RUN_DAYS = f"""
WITH {BACKFILL_SILVER_CTE}
SELECT (max(day) + unnest([1, 2, 3, 4, 5, 6, 7]))::VARCHAR AS date, community_area,
    count(*) AS history_rows, arg_max(size, day) AS last_count
FROM (SELECT date::DATE AS day, community_area, count(*) AS size FROM silver GROUP BY 1, 2)
GROUP BY community_area
"""
