"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries expect each input table to be registered as a view with the same name.
"""

from blotter.schemas import INCIDENTS

STORED_COLUMNS = ", ".join(f'"{name}"' for name in INCIDENTS.names)


def as_time(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '),
        '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
        AND NOT starts_with(trim({text}, ' '), '0000')
        THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def as_decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(trim({text}, ' ') AS DOUBLE))
        THEN try_cast(trim({text}, ' ') AS DOUBLE) END"""


def as_code(text: str) -> str:
    """Return SQL that parses ``text`` as an integer, or null if it is invalid or fractional."""
    return f"CASE WHEN ({as_decimal(text)}) % 1 = 0 THEN try_cast({as_decimal(text)} AS BIGINT) END"


def flag_rate_sql(flag: str) -> str:
    """Return SQL for the fraction of rows where ``flag`` is true, rounded half up to 4 places."""
    return f"((20000 * count(*) FILTER ({flag}) + count(*)) // (2 * count(*))) / 10000"


def build_cleaning_sql(source: str, order_by: str) -> str:
    """Build SQL to cast types, deduplicate ids per batch and drop rows missing required values."""
    columns_by_parser = {
        as_time: ("date", "updated_on"),
        as_decimal: ("x_coordinate", "y_coordinate", "latitude", "longitude"),
        as_code: ("community_area", "district", "ward", "beat", '"year"'),
    }
    cast_exprs = ", ".join(
        f"{parser(name)} AS {name}"
        for parser, names in columns_by_parser.items()
        for name in names
    )
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({cast_exprs}) FROM {source}
        QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY {order_by}) = 1
    ) WHERE date IS NOT NULL AND primary_type IS NOT NULL AND community_area IS NOT NULL"""


def _json_field(name: str) -> str:
    if name in ("arrest", "domestic"):
        is_boolean = f"json_type(element, '$.{name}') = 'BOOLEAN'"
        return f"CASE WHEN {is_boolean} THEN (element ->> '$.{name}') = 'true' END AS {name}"
    return f"element ->> '$.{name}' AS \"{name}\""


SILVER_CTE = f"silver AS ({build_cleaning_sql('bronze_incidents', 'seq')})"

INSERTED_CTE = """
inserted AS (
    SELECT * FROM silver
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM raw_crimes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date) = 1
)"""

RECORDS_CTE = f"""
arrays AS (
    SELECT page_id, fetched_at::DATE AS run_date, http_status,
        CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS elements
    FROM feed_pages
), records AS (
    SELECT page_id, run_date, (place - 1)::INTEGER AS record_index, element,
        {", ".join(map(_json_field, INCIDENTS.names))}
    FROM (
        SELECT page_id, run_date, unnest(elements) AS element,
            generate_subscripts(elements, 1) AS place
        FROM arrays
    ) WHERE json_type(element) = 'OBJECT'
)"""

PANEL_CTE = f"""
rates AS (
    SELECT date::DATE AS date, community_area,
        {flag_rate_sql("arrest")} AS arrest_rate, {flag_rate_sql("domestic")} AS domestic_rate
    FROM raw_crimes GROUP BY 1, 2
), panel AS (
    SELECT date, community_area, crime_count,
        coalesce(arrest_rate, 0) AS arrest_rate, coalesce(domestic_rate, 0) AS domestic_rate
    FROM daily_crimes_by_area LEFT JOIN rates USING (date, community_area)
)"""

SEASON_EXPR = """CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) <= 5 THEN 2
    WHEN month(date) <= 8 THEN 3 ELSE 4 END"""

CALENDAR_COLUMNS = f"""
    (isodow(date) - 1)::INTEGER AS day_of_week, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter,
    week(date)::INTEGER AS week_of_year, (isodow(date) > 5)::INTEGER AS is_weekend,
    {SEASON_EXPR} AS season"""

HISTORY_COLUMNS = """
    (lag(crime_count, 1) OVER area)::DOUBLE AS lag_1,
    (lag(crime_count, 7) OVER area)::DOUBLE AS lag_7,
    (lag(crime_count, 30) OVER area)::DOUBLE AS lag_30,
    CASE WHEN row_number() OVER area > 7 THEN
        avg(crime_count) OVER (area ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    END AS rolling_avg_7,
    CASE WHEN row_number() OVER area > 30 THEN
        avg(crime_count) OVER (area ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    END AS rolling_avg_30"""

AREA_WINDOW = "WINDOW area AS (PARTITION BY community_area ORDER BY date)"

FEATURE_ROWS_CTE = f"""{PANEL_CTE},
feature_rows AS (
    SELECT date, community_area, {CALENDAR_COLUMNS}, {HISTORY_COLUMNS},
        arrest_rate, domestic_rate, crime_count
    FROM panel {AREA_WINDOW} QUALIFY row_number() OVER area > 30
)"""

SPLIT_ROWS_CTE = f"""{FEATURE_ROWS_CTE},
split_rows AS (
    SELECT *, row_number() OVER (ORDER BY community_area, date) - 1 AS pos,
        CASE WHEN row_number() OVER (ORDER BY community_area DESC, date DESC)
            <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
    FROM feature_rows
)"""

AREA_STATES_CTE = """
newest AS (
    SELECT *, row_number() OVER (PARTITION BY community_area ORDER BY date DESC) AS age
    FROM daily_crimes_by_area QUALIFY age <= 60
), states AS (
    SELECT community_area, max(date) AS last_date, count(*) AS history_rows,
        avg(crime_count) FILTER (age = 1) AS lag_1,
        coalesce(avg(crime_count) FILTER (age = 7), avg(crime_count)) AS lag_7,
        coalesce(avg(crime_count) FILTER (age = 30), avg(crime_count)) AS lag_30,
        avg(crime_count) FILTER (age <= 7) AS rolling_avg_7,
        avg(crime_count) FILTER (age <= 30) AS rolling_avg_30
    FROM newest GROUP BY 1
)"""

RECOUNTED_CTE = f"""{SILVER_CTE}, {INSERTED_CTE},
recounted AS (
    SELECT date::DATE AS date, community_area,
        count(*) FILTER (is_new) AS inserted_rows, count(*) AS new_count
    FROM (
        SELECT date, community_area, false AS is_new FROM raw_crimes
        UNION ALL SELECT date, community_area, true FROM inserted
    ) GROUP BY 1, 2 HAVING bool_or(is_new)
)"""
