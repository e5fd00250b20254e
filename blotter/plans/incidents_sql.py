"""DuckDB reference queries for the ``incidents`` jobs."""

from blotter.plans.common_sql import SEASON_EXPR, flag_rate_sql

_LOCATED_CTE = """
located AS (
    SELECT *, floor(x_coordinate / 1000)::BIGINT AS cell_x,
        floor(y_coordinate / 1000)::BIGINT AS cell_y
    FROM raw_crimes
    WHERE isfinite(x_coordinate) AND isfinite(y_coordinate)
        AND NOT (x_coordinate = 0 AND y_coordinate = 0)
)"""

LATEST_PER_MODE = """
SELECT mode, id, (row_number() OVER (PARTITION BY mode ORDER BY date DESC, id))::INTEGER AS recency,
    date, community_area
FROM (
    SELECT 'initial' AS mode, 50000 AS cap, * FROM raw_crimes
    WHERE date >= TIMESTAMP '2026-03-01 06:00:00' - INTERVAL 150 DAYS
    UNION ALL SELECT 'incremental', 10000, * FROM raw_crimes
    WHERE date >= TIMESTAMP '2026-02-28 06:00:00' AND date < TIMESTAMP '2026-03-01 06:00:00'
) QUALIFY recency <= cap
"""

SUMMARY_CUBE = f"""
SELECT grouping(month, primary_type, location_description)::INTEGER AS level,
    month, primary_type, location_description,
    count(*) AS incidents, count(DISTINCT case_number) AS cases,
    {flag_rate_sql("arrest")} AS arrest_rate, {flag_rate_sql("domestic")} AS domestic_rate
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM raw_crimes)
GROUP BY CUBE (month, primary_type, location_description) HAVING count(*) > 0
"""

PATROL_ROLLUP = """
WITH units AS (
    SELECT ['beat', 'district', 'all'][grouping(district) + grouping(beat) + 1] AS level,
        district, beat, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM raw_crimes GROUP BY ROLLUP (district, beat) HAVING count(*) > 0
)
SELECT *, incidents / sum(incidents) OVER parent AS share_of_parent,
    rank() OVER (parent ORDER BY incidents DESC) AS rank_in_parent
FROM units WINDOW parent AS (PARTITION BY level, CASE level WHEN 'beat' THEN district END)
"""

WEEKLY_HEATMAP = f"""
WITH hours AS (
    SELECT primary_type, {SEASON_EXPR} AS season, (isodow(date) - 1) * 24 + hour(date) AS slot,
        count(*) AS size
    FROM raw_crimes GROUP BY 1, 2, 3
), slots AS (
    SELECT primary_type, season, sum(size) AS total, unnest(range(168)) AS slot
    FROM hours GROUP BY 1, 2
)
SELECT primary_type, season, (slot // 24)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour,
    coalesce(size, 0) AS incidents, coalesce(size, 0) / total AS share
FROM slots LEFT JOIN hours USING (primary_type, season, slot)
"""

TOP_CRIME_TYPES = """
SELECT community_area, primary_type,
    (row_number() OVER (area ORDER BY incidents DESC, primary_type))::INTEGER AS type_rank,
    incidents, incidents / sum(incidents) OVER area AS area_share,
    area_share / (sum(incidents) OVER (PARTITION BY primary_type) / sum(incidents) OVER ()) AS lift
FROM (SELECT community_area, primary_type, count(*) AS incidents FROM raw_crimes GROUP BY 1, 2)
WINDOW area AS (PARTITION BY community_area) QUALIFY type_rank <= 5
"""

GRID_DENSITY = f"""
WITH {_LOCATED_CTE}
SELECT cell_x, cell_y, count(*) AS incidents, count(*) FILTER (arrest) AS arrests,
    count(DISTINCT date::DATE) AS active_days,
    first(primary_type ORDER BY of_type DESC, primary_type) AS top_type,
    avg(x_coordinate) AS mean_x, avg(y_coordinate) AS mean_y
FROM (SELECT *, count(*) OVER (PARTITION BY cell_x, cell_y, primary_type) AS of_type FROM located)
GROUP BY 1, 2
"""

HOTSPOTS = f"""
WITH RECURSIVE {_LOCATED_CTE},
busy AS (
    SELECT cell_x, cell_y, count(*) AS incidents FROM located GROUP BY 1, 2 HAVING count(*) >= 10
), reached AS (
    SELECT cell_x, cell_y, cell_x AS x, cell_y AS y, incidents AS size FROM busy
    UNION
    SELECT reached.cell_x, reached.cell_y, busy.cell_x, busy.cell_y, busy.incidents
    FROM reached JOIN busy
        ON busy.cell_x BETWEEN x - 1 AND x + 1 AND busy.cell_y BETWEEN y - 1 AND y + 1
)
SELECT cell_x, cell_y, incidents, first(x ORDER BY x, y) AS hotspot_x,
    first(y ORDER BY x, y) AS hotspot_y, count(*) AS hotspot_cells,
    sum(size)::BIGINT AS hotspot_incidents
FROM busy JOIN reached USING (cell_x, cell_y) GROUP BY 1, 2, 3
"""

REPEAT_HISTORY = """
SELECT id,
    max(date) OVER (place RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous_date,
    count(*) OVER (place RANGE INTERVAL 7 DAYS PRECEDING EXCLUDE GROUP) AS prior_7_days,
    count(*) OVER (place RANGE INTERVAL 30 DAYS PRECEDING EXCLUDE GROUP) AS prior_30_days
FROM raw_crimes WHERE block IS NOT NULL
WINDOW place AS (PARTITION BY community_area, block ORDER BY date)
"""

# Exact baselines for the approximate distinct count and quantile jobs.
EXACT_DISTINCT_COUNTS = """
SELECT month, primary_type, count(*) AS incidents, count(DISTINCT case_number) AS cases,
    count(DISTINCT (community_area, block)) FILTER (block IS NOT NULL) AS blocks
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM raw_crimes)
GROUP BY ROLLUP (month, primary_type)
"""

ALL_UPDATE_DELAYS = """
SELECT primary_type, list(date_diff('microsecond', date, updated_on) / 1e6) AS delays
FROM raw_crimes WHERE updated_on IS NOT NULL GROUP BY ROLLUP (primary_type)
"""

FREQUENT_PLACES = """
SELECT community_area, block, count(*) AS incidents,
    (sum(count(*)) OVER ())::BIGINT AS total_incidents
FROM raw_crimes WHERE block IS NOT NULL GROUP BY 1, 2 QUALIFY incidents * 500 >= total_incidents
"""
