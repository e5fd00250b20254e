"""DuckDB SQL equivalents of the ``revisions`` jobs."""

from blotter.plans.common_sql import SILVER_CTE

_STATE_COLUMNS = "date, primary_type, community_area, arrest, domestic"

CORRECTED_FIELDS = f"""
WITH {SILVER_CTE},
newest AS (
    SELECT * FROM silver WHERE updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, run_date DESC) = 1
)
SELECT * EXCLUDE (differs) FROM (
    SELECT id, unnest(['date', 'primary_type', 'community_area', 'arrest', 'domestic']) AS field,
        unnest([
            n.date IS DISTINCT FROM s.date,
            n.primary_type IS DISTINCT FROM s.primary_type,
            n.community_area IS DISTINCT FROM s.community_area,
            n.arrest IS DISTINCT FROM s.arrest,
            n.domestic IS DISTINCT FROM s.domestic
        ]) AS differs,
        run_date, n.updated_on, s.updated_on AS stored_updated_on
    FROM newest n JOIN raw_crimes s USING (id)
    WHERE s.updated_on IS NULL OR n.updated_on > s.updated_on
) WHERE differs
"""

LATEST_VERSIONS = f"""
WITH {SILVER_CTE}
SELECT *, CASE WHEN source_batch IS NULL THEN 'kept'
    WHEN id IN (SELECT id FROM raw_crimes) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT id, {_STATE_COLUMNS}, updated_on, NULL::DATE AS source_batch FROM raw_crimes
    UNION ALL SELECT id, {_STATE_COLUMNS}, updated_on, run_date FROM silver WHERE id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_on DESC NULLS LAST, source_batch NULLS FIRST
) = 1
"""

STATE_HISTORY = f"""
WITH {SILVER_CTE},
changes AS (
    SELECT * FROM silver WHERE id IS NOT NULL
    QUALIFY json_array({_STATE_COLUMNS}) IS DISTINCT FROM
        lag(json_array({_STATE_COLUMNS})) OVER (PARTITION BY id ORDER BY run_date)
)
SELECT id, (row_number() OVER runs)::INTEGER AS version, run_date AS valid_from,
    lead(run_date) OVER runs AS valid_to, {_STATE_COLUMNS}
FROM changes WINDOW runs AS (PARTITION BY id ORDER BY run_date)
"""
