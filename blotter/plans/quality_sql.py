"""DuckDB reference queries for the ``quality`` jobs."""

from blotter.plans.common_sql import (
    RECORDS_CTE,
    SILVER_CTE,
    as_code,
    as_decimal,
    as_time,
)
from blotter.schemas import INCIDENTS, REQUIRED_COLUMNS

BATCH_VERDICTS = f"""
WITH {RECORDS_CTE},
runs AS (
    SELECT run_date, count(*) AS size, flatten(list(DISTINCT json_keys(element))) AS present
    FROM records GROUP BY 1
), checked AS (
    SELECT run_date, size,
        [name FOR name IN {list(REQUIRED_COLUMNS)} IF NOT list_contains(present, name)] AS missing
    FROM runs
)
SELECT run_date, coalesce(size, 0) AS records,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    CASE WHEN size IS NULL THEN 'empty' WHEN len(missing) > 0 THEN 'failed' ELSE 'passed' END
        AS verdict
FROM (SELECT DISTINCT run_date FROM arrays) LEFT JOIN checked USING (run_date)
"""

PAGE_VERDICTS = f"""
WITH {RECORDS_CTE}
SELECT page_id,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
        WHEN elements IS NULL THEN 'malformed' WHEN size IS NULL THEN 'empty' ELSE 'ok'
    END AS verdict,
    coalesce(size, 0) AS records, coalesce(len(elements), 0) - coalesce(size, 0) AS other_elements
FROM arrays LEFT JOIN (SELECT page_id, count(*) AS size FROM records GROUP BY 1) USING (page_id)
"""

FAILED_PAGES = f"""
SELECT feed_pages.*, verdict FROM feed_pages JOIN ({PAGE_VERDICTS}) USING (page_id)
WHERE verdict NOT IN ('ok', 'empty')
"""

FIELD_TYPES = f"""
WITH {RECORDS_CTE},
fields AS (
    SELECT run_date, element, run_records, unnest(json_keys(element)) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY run_date) AS run_records FROM records)
)
SELECT run_date, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS records, run_records, field IN {tuple(INCIDENTS.names)} AS is_stored
FROM (SELECT *, json_type(element, '/' || field) AS kind FROM fields) GROUP BY ALL
"""

CLEANING_DROP_COUNTS = f"""
WITH {SILVER_CTE},
ids AS (SELECT run_date, id, count(*) AS copies FROM bronze_incidents GROUP BY 1, 2),
batches AS (SELECT run_date, sum(copies)::BIGINT AS size, count(*) AS ids FROM ids GROUP BY 1)
SELECT run_date, size AS rows_read, size - batches.ids AS duplicates_removed,
    batches.ids - coalesce(kept, 0) AS null_rows_removed, coalesce(kept, 0) AS rows_written
FROM batches LEFT JOIN (SELECT run_date, count(*) AS kept FROM silver GROUP BY 1) USING (run_date)
"""

REJECTED_ROWS = f"""
WITH judged AS (
    SELECT seq, run_date, id,
        CASE WHEN {as_time("date")} IS NULL THEN 'bad_date'
            WHEN primary_type IS NULL THEN 'no_type'
            WHEN {as_code("community_area")} IS NULL THEN 'bad_area'
            WHEN id IS NULL THEN 'no_id' END AS defect
    FROM bronze_incidents
)
SELECT seq, run_date, id,
    CASE WHEN row_number() OVER copies > 1 THEN 'duplicate' ELSE defect END AS reason,
    defect IS NULL AND first_value(defect) OVER copies IS NOT NULL AS recoverable
FROM judged WINDOW copies AS (PARTITION BY run_date, id ORDER BY seq) QUALIFY reason IS NOT NULL
"""

CAST_FAILURE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT run_date, '{column}' AS column_name, count(*) FILTER (raw IS NULL) AS missing,
        count(raw) FILTER ({cast_fn("raw")} IS NULL) AS unreadable, count({cast_fn("raw")}) AS readable
    FROM (SELECT run_date, "{column}" AS raw FROM bronze_incidents) GROUP BY 1"""
    for cast_fn, columns in {
        as_time: ("date", "updated_on"),
        as_decimal: ("x_coordinate", "y_coordinate", "latitude", "longitude"),
        as_code: ("community_area", "district", "ward", "beat", "year"),
    }.items()
    for column in columns
)

LATENESS_PROFILE = f"""
WITH arrivals AS (
    SELECT run_date, date_diff('microsecond', happened, run_date + INTERVAL 6 HOURS) / 3.6e9 AS age
    FROM (SELECT *, {as_time("date")} AS happened FROM bronze_incidents)
    WHERE happened IS NOT NULL AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_crimes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, seq) = 1
)
SELECT run_date,
    CASE WHEN age <= 0 THEN 'future' WHEN age <= 24 THEN 'in_window' WHEN age <= 168 THEN 'week'
        WHEN age <= 3600 THEN 'backfill' ELSE 'too_old' END AS lateness,
    count(*) AS incidents, max(age) AS max_age_hours
FROM arrivals GROUP BY 1, 2
"""

COUNT_MISMATCHES = """
SELECT date, community_area, crime_count, coalesce(size, 0) AS incident_rows,
    coalesce(size, 0) - coalesce(crime_count, 0) AS difference,
    CASE WHEN crime_count IS NULL THEN 'no_count' WHEN size IS NULL THEN 'no_incidents'
        WHEN crime_count < size THEN 'too_low' ELSE 'too_high' END AS finding
FROM daily_crimes_by_area FULL JOIN (
    SELECT date::DATE AS date, community_area, count(*) AS size FROM raw_crimes GROUP BY 1, 2
) USING (date, community_area)
WHERE coalesce(size, 0) <> coalesce(crime_count, 0)
"""
