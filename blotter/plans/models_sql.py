"""DuckDB reference queries for the model-independent output columns of the ``models`` jobs."""

from blotter.plans.common_sql import AREA_WINDOW, FEATURE_ROWS_CTE, SPLIT_ROWS_CTE
from blotter.plans.features_sql import SPLIT_AND_FOLDS

SIZES_AND_BASELINE = f"""
WITH {SPLIT_ROWS_CTE}
SELECT count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    avg(abs(crime_count - (SELECT avg(crime_count) FROM split_rows WHERE split = 'train')))
        FILTER (split = 'test') AS baseline_mae
FROM split_rows
"""

LABELS = f"WITH {SPLIT_ROWS_CTE} SELECT date, community_area, crime_count, split FROM split_rows"

FOLD_SIZES = f"""
SELECT fold, count(*) AS validation_rows FROM ({SPLIT_AND_FOLDS}) WHERE split = 'train' GROUP BY 1
"""

RATE_VARIANTS = f"""
WITH {SPLIT_ROWS_CTE}
SELECT unnest(['same_day', 'previous_row', 'no_rates']) AS variant,
    (SELECT count(*) FROM split_rows WHERE split = 'train') AS train_rows, count(*) AS test_rows,
    unnest([avg(arrest_rate), avg(previous), NULL]) AS mean_arrest_rate
FROM split_rows JOIN (
    SELECT date, community_area, lag(arrest_rate) OVER area AS previous FROM panel {AREA_WINDOW}
) USING (date, community_area)
WHERE split = 'test'
"""

DATE_HOLDOUT = f"""
WITH {FEATURE_ROWS_CTE},
held_out AS (
    SELECT date FROM feature_rows GROUP BY 1
    QUALIFY row_number() OVER (ORDER BY date DESC) <= ceil(count(*) OVER () / 5)
)
SELECT community_area, count(*) AS test_rows, sum(crime_count)::BIGINT AS actual_total,
    avg(abs(crime_count - rolling_avg_7)) AS baseline_mae
FROM feature_rows JOIN held_out USING (date) GROUP BY 1
"""

BACKTEST_BASELINE = """
WITH replays AS (
    SELECT *, (SELECT max(date) FROM daily_crimes_by_area) - unnest([7, 14, 21]) AS origin
    FROM daily_crimes_by_area
), levels AS (
    SELECT origin, community_area, list_avg(list(crime_count ORDER BY date DESC)[:7]) AS level
    FROM replays WHERE date <= origin GROUP BY 1, 2
)
SELECT origin, (date - origin)::INTEGER AS step, count(*) AS scored_rows,
    sum(crime_count)::BIGINT AS actual_total, avg(abs(crime_count - level)) AS baseline_mae
FROM replays JOIN levels USING (origin, community_area)
WHERE date - origin BETWEEN 1 AND 7 GROUP BY 1, 2
"""
