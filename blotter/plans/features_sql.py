"""DuckDB reference queries for the ``features`` jobs."""

from blotter.plans.common_sql import (
    AREA_STATES_CTE,
    AREA_WINDOW,
    CALENDAR_COLUMNS,
    FEATURE_ROWS_CTE,
    HISTORY_COLUMNS,
    PANEL_CTE,
    SPLIT_ROWS_CTE,
    flag_rate_sql,
)

_HISTORY_AND_RATE_COLUMNS = (
    "lag_1, lag_7, lag_30, rolling_avg_7, rolling_avg_30, arrest_rate, domestic_rate"
)

PANEL_ROWS = f"WITH {PANEL_CTE} FROM panel"

REBUILT_PANEL = f"""
SELECT date::DATE AS date, community_area, count(*) AS incidents,
    count(*) FILTER (arrest) AS arrests, count(*) FILTER (domestic) AS domestics,
    {flag_rate_sql("arrest")} AS arrest_rate, {flag_rate_sql("domestic")} AS domestic_rate
FROM raw_crimes GROUP BY 1, 2
"""

TRAINING_ROWS = f"WITH {FEATURE_ROWS_CTE} FROM feature_rows"

RECENT_HISTORY = f"""
WITH {PANEL_CTE}
SELECT community_area, date, (row_number() OVER area)::INTEGER AS history_index, crime_count,
    arrest_rate, domestic_rate
FROM (FROM panel QUALIFY row_number() OVER (PARTITION BY community_area ORDER BY date DESC) <= 60)
{AREA_WINDOW}
"""

SERVING_ROWS = f"""
WITH {PANEL_CTE}, {AREA_STATES_CTE},
days AS (
    SELECT states.*, arrest_rate, domestic_rate, last_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS date
    FROM states JOIN panel
        ON panel.community_area = states.community_area AND panel.date = states.last_date
)
SELECT date, community_area, {CALENDAR_COLUMNS}, {_HISTORY_AND_RATE_COLUMNS} FROM days
"""

SPLIT_AND_FOLDS = f"""
WITH {SPLIT_ROWS_CTE}
SELECT community_area, date, pos, split,
    CASE split WHEN 'train' THEN ntile(3) OVER (PARTITION BY split ORDER BY pos) - 1 END::INTEGER
        AS fold
FROM split_rows
"""

CALENDAR_FILLED_ROWS = f"""
WITH days AS (
    SELECT community_area,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_crimes_by_area GROUP BY 1
), filled AS (
    SELECT date, community_area, coalesce(stored.crime_count, 0) AS crime_count,
        stored.crime_count IS NULL AS is_filled
    FROM days LEFT JOIN daily_crimes_by_area stored USING (date, community_area)
)
SELECT *, {HISTORY_COLUMNS} FROM filled {AREA_WINDOW}
"""

APPENDED_ROWS = f"""
WITH {FEATURE_ROWS_CTE}
SELECT date, community_area, crime_count, {_HISTORY_AND_RATE_COLUMNS}
FROM feature_rows WHERE date >= DATE '2026-02-01'
"""

FEATURE_STATISTICS = f"""
WITH {SPLIT_ROWS_CTE}
SELECT split, feature, count(*) AS feature_rows, avg(value) AS mean, stddev_pop(value) AS stddev,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT crime_count) > 1
        THEN corr(value, crime_count) END AS correlation
FROM split_rows UNPIVOT (value FOR feature IN ({_HISTORY_AND_RATE_COLUMNS})) GROUP BY 1, 2
"""

_UNPIVOT_FEATURES = f"""UNPIVOT (value FOR feature IN (
    community_area, day_of_week, month, day, quarter, week_of_year, is_weekend, season,
    {_HISTORY_AND_RATE_COLUMNS}
))"""

INPUT_DRIFT = f"""
WITH {SPLIT_ROWS_CTE},
seen AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS spread,
        min(value) AS low, max(value) AS high
    FROM split_rows {_UNPIVOT_FEATURES} WHERE split = 'train' GROUP BY 1
), asked AS (FROM ({SERVING_ROWS}) {_UNPIVOT_FEATURES})
SELECT feature, mean AS training_mean, avg(value) AS serving_mean,
    CASE WHEN low < high THEN (avg(value) - mean) / spread END AS shift,
    count(*) AS serving_rows, count(*) FILTER (value < low OR value > high) AS outside_range
FROM asked LEFT JOIN seen USING (feature) GROUP BY feature, mean, spread, low, high
"""
