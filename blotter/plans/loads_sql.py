"""DuckDB reference queries for the ``loads`` jobs."""

from blotter.plans.common_sql import (
    INSERTED_CTE,
    RECORDS_CTE,
    RECOUNTED_CTE,
    SILVER_CTE,
    STORED_COLUMNS,
    as_time,
    build_cleaning_sql,
)
from blotter.schemas import REQUIRED_COLUMNS

_AS_OF = "TIMESTAMP '2026-03-02 06:00:00'"
_LAST_150_DAYS = f"{as_time('date')} >= {_AS_OF} - INTERVAL 150 DAYS"

INSERTED_COUNTS_CTE = """
inserted_counts AS (
    SELECT * FROM (
        SELECT date::DATE AS date, community_area, run_date, count(*) AS crime_count
        FROM silver GROUP BY 1, 2, 3
    ) ANTI JOIN daily_crimes_by_area USING (date, community_area)
    QUALIFY row_number() OVER (PARTITION BY date, community_area ORDER BY run_date) = 1
)"""


def _last_24_hours_predicate(as_of: str) -> str:
    return f"{as_time('date')} >= {as_of} - INTERVAL 24 HOURS AND {as_time('date')} < {as_of}"


def _build_silver_cte(predicate: str) -> str:
    batch_sql = f"(SELECT * REPLACE ({_AS_OF}::DATE AS run_date) FROM records WHERE {predicate})"
    return f"{RECORDS_CTE}, silver AS ({build_cleaning_sql(batch_sql, 'page_id, record_index')})"


BACKFILL_SILVER_CTE = _build_silver_cte(_LAST_150_DAYS)

BACKFILLED_COUNTS = f"""
WITH {BACKFILL_SILVER_CTE}, {INSERTED_CTE}, {INSERTED_COUNTS_CTE},
totals AS (
    SELECT date::DATE AS date, community_area, count(*) AS incident_rows
    FROM (
        SELECT date, community_area FROM raw_crimes
        UNION ALL SELECT date, community_area FROM inserted
    ) GROUP BY 1, 2
)
SELECT date, community_area, crime_count, coalesce(incident_rows, 0) AS incident_rows
FROM (FROM daily_crimes_by_area UNION ALL SELECT * EXCLUDE (run_date) FROM inserted_counts)
LEFT JOIN totals USING (date, community_area)
"""

DAILY_RUN_TOTALS = f"""
WITH {_build_silver_cte(_last_24_hours_predicate(_AS_OF))},
batch AS (
    SELECT date::DATE AS date, community_area, count(*) AS batch_rows,
        count(id) FILTER (id NOT IN (SELECT id FROM raw_crimes)) AS inserted_rows
    FROM silver GROUP BY 1, 2
)
SELECT date, community_area, batch_rows, inserted_rows,
    coalesce(crime_count, batch_rows) AS crime_count
FROM batch LEFT JOIN daily_crimes_by_area USING (date, community_area)
"""

SNAPSHOT_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index, {STORED_COLUMNS} FROM records WHERE {_LAST_150_DAYS}
"""

DAILY_BATCH_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT strftime(run_date, '%Y%m%d') AS batch, page_id, record_index, id, date, primary_type,
    community_area
FROM records WHERE {_last_24_hours_predicate("run_date + INTERVAL 6 HOURS")}
"""

SILVER_ROWS = f"WITH {SILVER_CTE} SELECT * EXCLUDE (location) FROM silver"

LOADED_INCIDENTS = f"""
WITH {SILVER_CTE}, {INSERTED_CTE}
SELECT {STORED_COLUMNS} FROM raw_crimes UNION ALL SELECT {STORED_COLUMNS} FROM inserted
"""

LOADED_COUNTS = f"""
WITH {SILVER_CTE}, {INSERTED_COUNTS_CTE}
FROM daily_crimes_by_area UNION ALL SELECT * EXCLUDE (run_date) FROM inserted_counts
"""

# Stage durations are nondeterministic, so they are excluded from the expected result.
STAGE_LOG_WITHOUT_DURATIONS = f"""
WITH {SILVER_CTE},
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM bronze_incidents
), sizes AS (
    SELECT run_date, count(*) AS kept, count(DISTINCT (date::DATE, community_area)) AS pairs
    FROM silver GROUP BY 1
)
SELECT run_date AS batch_date, process, 'success' AS status, coalesce(kept, 0) AS rows_fetched,
    coalesce(CASE process WHEN 'load_daily_crimes' THEN pairs ELSE kept END, 0) AS rows_loaded,
    CASE WHEN process = 'transform' OR kept > 0 THEN NULL
        WHEN run_date IN (SELECT run_date FROM bronze_incidents) THEN 'Empty file, skipped'
        ELSE 'File not found, skipped' END AS error_message
FROM (
    SELECT run_date, unnest(['transform', 'load_raw_crimes', 'load_daily_crimes']) AS process
    FROM days
) LEFT JOIN sizes USING (run_date)
"""

_RUNS_WITH_INSERT_COUNTS = """
SELECT runs.*, coalesce(incidents, 0) AS incidents_inserted,
    coalesce(pairs, 0) AS count_keys_inserted, coalesce(total, 0)::BIGINT AS crime_count_inserted
FROM runs
LEFT JOIN (SELECT run_date, count(*) AS incidents FROM inserted GROUP BY 1) USING (run_date)
LEFT JOIN (
    SELECT run_date, count(*) AS pairs, sum(crime_count) AS total FROM inserted_counts GROUP BY 1
) USING (run_date)"""

INSERT_COUNTS_PER_BATCH = f"""
WITH {SILVER_CTE}, {INSERTED_CTE}, {INSERTED_COUNTS_CTE},
runs AS (SELECT DISTINCT run_date FROM bronze_incidents)
{_RUNS_WITH_INSERT_COUNTS}
"""

DAILY_RUN_OUTCOMES = f"""
WITH {RECORDS_CTE},
landed AS (FROM records WHERE {_last_24_hours_predicate("run_date + INTERVAL 6 HOURS")}),
checked AS (
    SELECT run_date, count(*) AS fetched,
        list_has_all(flatten(list(DISTINCT json_keys(element))), {list(REQUIRED_COLUMNS)})
            AS is_sound
    FROM landed GROUP BY 1
), sound AS (FROM landed WHERE run_date IN (SELECT run_date FROM checked WHERE is_sound)),
silver AS ({build_cleaning_sql("sound", "page_id, record_index")}), {INSERTED_CTE}, {INSERTED_COUNTS_CTE},
runs AS (
    SELECT run_date,
        CASE WHEN is_sound THEN 'loaded' WHEN fetched > 0 THEN 'failed' ELSE 'empty' END AS outcome,
        coalesce(fetched, 0) AS rows_fetched, coalesce(kept, 0) AS rows_cleaned
    FROM (SELECT DISTINCT run_date FROM arrays) LEFT JOIN checked USING (run_date)
    LEFT JOIN (SELECT run_date, count(*) AS kept FROM silver GROUP BY 1) USING (run_date)
)
{_RUNS_WITH_INSERT_COUNTS}
"""

REFRESHED_COUNTS = f"""
WITH {RECOUNTED_CTE}
SELECT date, community_area, stored.crime_count AS old_count, inserted_rows,
    new_count AS crime_count
FROM recounted LEFT JOIN daily_crimes_by_area stored USING (date, community_area)
"""
