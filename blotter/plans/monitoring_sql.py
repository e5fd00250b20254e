"""DuckDB reference queries for the ``monitoring`` jobs."""

DAILY_HEALTH = """
SELECT run_date::DATE AS log_date, process, count(*) AS attempts,
    count(*) FILTER (status = 'failed') AS failures,
    count(error_message) FILTER (status = 'success') AS skips,
    coalesce(sum(rows_fetched) FILTER (status = 'success'), 0)::BIGINT AS rows_fetched,
    coalesce(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
    avg(duration_sec) AS mean_duration_sec, max(duration_sec) AS max_duration_sec,
    first(error_message ORDER BY run_date DESC, error_message)
        FILTER (status = 'failed' AND error_message IS NOT NULL) AS last_error
FROM (SELECT DISTINCT * FROM etl_logs) GROUP BY 1, 2
"""

MISSED_RUN_RANGES = """
WITH days AS (
    SELECT unnest(generate_series(min(run_date)::DATE, max(run_date)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM etl_logs
), due AS (
    SELECT day,
        unnest(['extract_incremental', 'transform', 'load_raw_crimes', 'load_daily_crimes'])
            AS process
    FROM days
), tallied AS (
    SELECT process, day, count(*) FILTER (status = 'success') AS successes,
        count(*) FILTER (status = 'failed') AS failures
    FROM due LEFT JOIN (SELECT DISTINCT *, run_date::DATE AS day FROM etl_logs) USING (process, day)
    GROUP BY 1, 2
)
SELECT process, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS missed_days,
    sum(failures)::BIGINT AS failed_attempts
FROM (SELECT *, sum(successes) OVER (PARTITION BY process ORDER BY day) AS so_far FROM tallied)
WHERE successes = 0 GROUP BY process, so_far
"""

OUTAGES = """
SELECT failure.process, min(failure.run_date) AS first_failed_at,
    max(failure.run_date) AS last_failed_at, count(*) AS failed_attempts,
    success.run_date AS recovered_at,
    date_diff('microsecond', min(failure.run_date), success.run_date) / 1e6 AS recovery_sec
FROM (SELECT DISTINCT * FROM etl_logs WHERE status = 'failed') failure
ASOF LEFT JOIN (SELECT DISTINCT process, run_date FROM etl_logs WHERE status = 'success') success
    ON failure.process = success.process AND failure.run_date < success.run_date
GROUP BY failure.process, success.run_date
"""
