"""DuckDB reference queries for the loading jobs."""

from flightlens.plans.common_sql import FLIGHTS_CTE, FORECASTS_CTE
from flightlens.schemas import REPORT_FIELDS

_PARSE_TEMPLATES = {
    "date": """CASE WHEN regexp_matches({0}, '^[0-9]{{10}}')
                    THEN make_timestamp(left({0}, 10)::BIGINT * 1000000)::DATE
                    WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_cast(left({0}, 10) AS DATE) END""",
    "bigint": r"try_cast(regexp_extract({0}, '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)",
    "double": r"try_cast(regexp_extract({0}, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)",
    "boolean": "if(lower({0}) IN ('true', 'false', '1', '0'), try_cast({0} AS BOOLEAN), NULL)",
    "string": "nullif({0}, '')",
}
_TYPED_COLUMNS = ", ".join(
    _PARSE_TEMPLATES[data_type.simpleString()].format(f"trim({name}, ' ')")
    + f" AS {name}"
    for name, data_type in REPORT_FIELDS.items()
)

TYPED_IMPORTS_CTE = (
    f"typed AS (SELECT import_id, source_file, {_TYPED_COLUMNS} FROM flight_imports)"
)

INGESTED_FLIGHTS = f"""
WITH {TYPED_IMPORTS_CTE}
SELECT import_id AS flight_id, year(flight_date)::INT AS stored_year,
       * EXCLUDE (import_id, source_file)
FROM typed WHERE flight_date IS NOT NULL
"""

FLIGHTS_IN_DATE_RANGE = f"""
WITH {FLIGHTS_CTE} SELECT * FROM flights WHERE flight_date BETWEEN '2018-06-01' AND '2018-10-31'
"""

EXPORTED_FORECASTS = f"WITH {FORECASTS_CTE} SELECT * FROM forecasts"

LOADED_FORECASTS = r"""
WITH split AS (
    SELECT line_id, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM forecast_lines
),
records AS (
    SELECT line_id,
           [nullif(nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), 'null')
            FOR x IN raw] AS f
    FROM split WHERE len(raw) = 10 AND array_to_string(raw, ',') = line_text
),
sound AS (
    FROM records
    WHERE (f[1] IS NULL OR try_cast(left(f[1], 10) AS DATE)::VARCHAR = left(f[1], 10))
      AND len([x FOR x IN f[2:3] IF NOT regexp_full_match(x, '[+-]?\d+')]) = 0
      AND len([x FOR x IN f[7:10]
               IF NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) = 0
)
SELECT line_id, left(f[1], 10)::DATE AS flight_date,
       f[2]::BIGINT AS crs_dep_time, f[3]::BIGINT AS crs_arr_time,
       f[4] AS airline, f[5] AS origin, f[6] AS dest,
       f[7]::DOUBLE AS actual_departure_delay, f[8]::DOUBLE AS rf_prediction,
       f[9]::DOUBLE AS markov_prediction, f[10]::DOUBLE AS hybrid_model_prediction
FROM sound
"""
