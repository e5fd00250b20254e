"""DuckDB SQL equivalents of the ``trends`` jobs."""

from blotter.plans.common_sql import AREA_WINDOW, SPLIT_ROWS_CTE

WEEKLY_TREND = """
WITH totals AS (
    SELECT community_area, date_trunc('week', date)::DATE AS week_start, sum(crime_count) AS total
    FROM daily_crimes_by_area GROUP BY 1, 2
), spans AS (
    SELECT community_area,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
            AS week_start
    FROM totals GROUP BY 1
), filled AS (
    SELECT community_area, week_start, coalesce(total, 0)::BIGINT AS crimes,
        lag(crimes) OVER (PARTITION BY community_area ORDER BY week_start) AS previous
    FROM spans LEFT JOIN totals USING (community_area, week_start)
)
SELECT community_area, week_start, isoyear(week_start)::INTEGER AS iso_year,
    week(week_start)::INTEGER AS week_of_year, crimes, crimes - previous AS change,
    (crimes - previous) / nullif(previous, 0) AS change_ratio,
    rank() OVER (PARTITION BY week_start ORDER BY crimes DESC) AS week_rank
FROM filled
"""

SPIKES = f"""
SELECT *, (crime_count - rolling_avg_30) / nullif(rolling_std_30, 0) AS z_score
FROM (
    SELECT *, avg(crime_count) OVER recent AS rolling_avg_30,
        stddev_samp(crime_count) OVER recent AS rolling_std_30
    FROM daily_crimes_by_area
    {AREA_WINDOW}, recent AS (area ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER area > 30
) WHERE crime_count - rolling_avg_30 - 3 * rolling_std_30 > 0.000001
"""

HISTORY_COVERAGE = f"""
SELECT community_area, min(date) AS first_date, max(date) AS last_date, count(*) AS history_rows,
    sum(gap)::BIGINT AS missing_days, max(gap) AS longest_gap_days,
    (SELECT max(date) FROM daily_crimes_by_area) - max(date) AS days_behind,
    greatest(count(*) - 30, 0) AS feature_rows, count(*) < 30 AS uses_fallback,
    list_avg(list(crime_count ORDER BY date DESC)[:60]) AS history_mean,
    arg_max(crime_count, date) AS last_count
FROM (
    SELECT *, coalesce(date - lag(date) OVER area - 1, 0) AS gap
    FROM daily_crimes_by_area {AREA_WINDOW}
) GROUP BY 1
"""

SIMPLE_PREDICTOR_ERRORS = f"""
WITH {SPLIT_ROWS_CTE},
held_out AS (
    SELECT *, (SELECT avg(crime_count) FROM split_rows WHERE split = 'train') AS train_mean
    FROM split_rows WHERE split = 'test' AND (SELECT count(*) FROM split_rows) >= 2
)
SELECT predictor, count(*) AS test_rows, round(avg(abs(guess - crime_count)), 4) AS mae,
    round(sqrt(avg((guess - crime_count) ^ 2)), 4) AS rmse,
    round(1 - avg((guess - crime_count) ^ 2) / nullif(var_pop(crime_count), 0), 4) AS r2
FROM held_out UNPIVOT (
    guess FOR predictor IN (lag_1, lag_7, lag_30, rolling_avg_7, rolling_avg_30, train_mean)
) GROUP BY 1
"""

MOVING_AVERAGE_FORECAST = """
WITH RECURSIVE steps AS (
    SELECT community_area, 0 AS step, max(date) AS date,
        list(crime_count::DOUBLE ORDER BY date DESC) AS series
    FROM daily_crimes_by_area GROUP BY 1
    UNION ALL
    SELECT community_area, step + 1, date + 1, list_prepend(list_avg(series[:7]), series)
    FROM steps WHERE step < 7
)
SELECT community_area, step, date, series[1] AS predicted_crimes FROM steps WHERE step > 0
"""

SMOOTHED_LEVELS = f"""
WITH RECURSIVE numbered AS (
    SELECT community_area, crime_count, row_number() OVER area AS place
    FROM daily_crimes_by_area {AREA_WINDOW}
), fits AS (
    SELECT community_area, place AS history_rows, unnest(range(1, 10)) / 10 AS alpha,
        0::DOUBLE AS sse, crime_count::DOUBLE AS level
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT fits.community_area, place, alpha, sse + (crime_count - level) ^ 2,
        level + alpha * (crime_count - level)
    FROM fits JOIN numbered
        ON numbered.community_area = fits.community_area AND place = history_rows + 1
), finished AS (
    FROM fits QUALIFY history_rows = max(history_rows) OVER (PARTITION BY community_area)
), good AS (
    FROM finished QUALIFY sse <= min(sse) OVER (PARTITION BY community_area) + 0.000001
)
FROM good QUALIFY alpha = min(alpha) OVER (PARTITION BY community_area)
"""
