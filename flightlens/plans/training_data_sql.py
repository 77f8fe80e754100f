"""DuckDB reference queries for the training data jobs that do not use random sampling."""

from flightlens.models.features import ARRIVAL_FEATURES
from flightlens.plans.common_sql import COMPLETE_CASE_PREDICATE, FLIGHTS_CTE
from flightlens.plans.links_sql import LINKED_FLIGHTS

MODELLING_SET = f"""
WITH usable AS (
    FROM ({LINKED_FLIGHTS}) WHERE dep_delay IS NOT NULL AND dep_delay_pre IS NOT NULL
),
supported AS (SELECT airline, origin FROM usable GROUP BY ALL HAVING count(*) > 30)
SELECT flight_id, dep_delay_pre, airline, flight_date, day_of_week, flight_month,
       distance_miles_pre, dep_delay, origin_yearly_flight_count_pre, origin_yearly_flight_count,
       rolling_day_flight_count_pre, rolling_day_flight_count
FROM usable u SEMI JOIN supported s
  ON u.airline IS NOT DISTINCT FROM s.airline AND u.origin IS NOT DISTINCT FROM s.origin
"""


def _index(column: str) -> str:
    by_frequency = f"""(SELECT coalesce(list(v ORDER BY n DESC, v), []) FROM (
        SELECT {column} AS v, count(*) AS n FROM cases WHERE flight_year = 2018 GROUP BY v))"""
    return f"coalesce(list_position({by_frequency}, {column}) - 1, len({by_frequency}))::INT"


FOREST_FEATURES = f"""
WITH {FLIGHTS_CTE}, cases AS (FROM flights WHERE {COMPLETE_CASE_PREDICATE}),
encoded AS (
    SELECT *, {_index("marketing_airline_network")} AS network_index,
           {_index("dep_time_blk")} AS dep_block_index, {_index("arr_time_blk")} AS arr_block_index
    FROM cases
)
SELECT flight_id, network_index, dep_block_index, arr_block_index,
       [dep_delay_minutes, departure_delay_groups, crs_elapsed_time, actual_elapsed_time, air_time,
        taxi_out, taxi_in, crs_dep_time, crs_arr_time, distance_miles, day_of_week, flight_month,
        flight_quarter, day_of_month, origin_airport_id, dest_airport_id,
        network_index, dep_block_index, arr_block_index]::DOUBLE[] AS features
FROM encoded
"""


def _feature_drift_sql(
    feature: str, drift_expr: str, out_of_range_predicate: str
) -> str:
    return f"""
    SELECT flight_year, '{feature}' AS feature_name, sum(own)::BIGINT AS flight_count,
           sum(base)::BIGINT AS baseline_count, if(sum(base) > 0, {drift_expr}, NULL) AS drift,
           if(sum(base) > 0, sum(if({out_of_range_predicate}, own, 0)), NULL)::BIGINT AS outside_count
    FROM (
        SELECT *, sum(gap) OVER (PARTITION BY flight_year ORDER BY value) AS gap_up_to
        FROM (
            SELECT *, own / sum(own) OVER year - base / sum(base) OVER year AS gap,
                   min(value) FILTER (base > 0) OVER () AS low,
                   max(value) FILTER (base > 0) OVER () AS high
            FROM (
                SELECT years.flight_year, {feature} AS value,
                       count(*) FILTER (cases.flight_year = years.flight_year) AS own,
                       count(*) FILTER (cases.flight_year = 2018) AS base
                FROM cases, (SELECT DISTINCT flight_year FROM cases) years GROUP BY ALL
            )
            WINDOW year AS (PARTITION BY flight_year)
        )
    )
    GROUP BY flight_year"""


_FEATURE_DRIFT_QUERIES = [
    *[
        _feature_drift_sql(
            name, "max(abs(gap_up_to))", "value NOT BETWEEN low AND high"
        )
        for name in ARRIVAL_FEATURES.numeric
    ],
    *[
        _feature_drift_sql(name, "sum(abs(gap)) / 2", "base = 0")
        for name in ARRIVAL_FEATURES.categorical
    ],
]

INPUT_DRIFT = f"""
WITH {FLIGHTS_CTE}, cases AS MATERIALIZED (FROM flights WHERE {COMPLETE_CASE_PREDICATE})
{" UNION ALL ".join(_FEATURE_DRIFT_QUERIES)}
"""
