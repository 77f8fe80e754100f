"""DuckDB reference queries for the inspection jobs."""

from flightlens.plans.common_sql import (
    COMPLETE_CASE_PREDICATE,
    DEPARTURES_CTE,
    FLIGHTS_CTE,
    FORECASTS_CTE,
)

FIRST_DEPARTURES = f"""
WITH {DEPARTURES_CTE}
SELECT (row_number() OVER (ORDER BY departure_time, flight_id))::INT AS row_position,
       flight_id, departure_time, tail_number, airline, origin, dest, cancelled, dep_delay
FROM departures WHERE year(departure_time) = 2018
QUALIFY row_position <= 100
"""

RULE_VIOLATIONS = f"""
WITH {DEPARTURES_CTE}
SELECT flight_id, 'no_departure' AS rule_name FROM timed WHERE departure_time IS NULL
UNION ALL SELECT flight_id, 'no_link_key' FROM flights WHERE tail_number IS NULL OR airline IS NULL
UNION ALL SELECT flight_id, 'no_status' FROM flights WHERE cancelled IS NULL
UNION ALL SELECT flight_id, 'no_delay' FROM flights WHERE NOT cancelled AND dep_delay IS NULL
UNION ALL SELECT flight_id, 'calendar_mismatch' FROM flights
    WHERE flight_year <> year(flight_date) OR flight_quarter <> quarter(flight_date)
       OR flight_month <> month(flight_date) OR day_of_month <> day(flight_date)
       OR day_of_week <> isodow(flight_date)
UNION ALL SELECT flight_id, 'delay_mismatch' FROM flights
    WHERE dep_delay_minutes <> if(dep_delay < 0, 0, dep_delay)
UNION ALL SELECT flight_id, 'repeated_flight' FROM timed a WHERE EXISTS (
    FROM timed b WHERE b.departure_time = a.departure_time AND b.tail_number = a.tail_number
                   AND b.airline = a.airline AND b.flight_id < a.flight_id)
"""

COMPLETE_CASE_LOSSES = f"""
WITH {FLIGHTS_CTE}, marked AS (SELECT *, NOT ({COMPLETE_CASE_PREDICATE}) AS lost FROM flights)
SELECT flight_year, flight_month, count(*) AS flight_count,
       count(*) FILTER (NOT lost) AS complete_count,
       count(*) FILTER (lost AND cancelled) AS lost_cancelled,
       count(*) FILTER (lost AND cancelled IS NOT TRUE AND diverted) AS lost_diverted,
       count(*) FILTER (lost AND cancelled IS NOT TRUE AND diverted IS NOT TRUE) AS lost_other,
       avg(dep_delay_minutes) FILTER (NOT lost) AS mean_delay_complete,
       avg(dep_delay_minutes) FILTER (lost) AS mean_delay_lost
FROM marked GROUP BY ALL
"""

DEDUPED_FLIGHTS = f"""
WITH {DEPARTURES_CTE}
SELECT flight_id, departure_time, tail_number, airline, origin, dest, dep_delay,
       count(*) OVER reports AS report_count,
       count(DISTINCT dep_delay) OVER reports > 1 AS delays_differ
FROM departures WHERE NOT cancelled
WINDOW reports AS (PARTITION BY departure_time, tail_number, airline)
QUALIFY flight_id = min(flight_id) OVER reports
"""

_FLIGHT_JOIN_CONDITION = """f.flight_date = p.flight_date AND f.crs_dep_time = p.crs_dep_time
    AND f.crs_arr_time = p.crs_arr_time AND f.airline = p.airline
    AND f.origin = p.origin AND f.dest = p.dest"""

FORECAST_COVERAGE = f"""
WITH {FLIGHTS_CTE}, {FORECASTS_CTE},
sides AS (
    SELECT flight_date, airline, true AS is_flight,
           (SELECT count(*) FROM forecasts p WHERE {_FLIGHT_JOIN_CONDITION}) AS matches FROM flights f
    UNION ALL
    SELECT flight_date, airline, false,
           (SELECT count(*) FROM flights f WHERE {_FLIGHT_JOIN_CONDITION}) FROM forecasts p
)
SELECT date_trunc('month', flight_date)::DATE AS month_start, airline,
       count(*) FILTER (is_flight) AS flight_count,
       count(*) FILTER (is_flight AND matches > 0) AS covered_flights,
       count(*) FILTER (is_flight AND matches > 1) AS multiply_covered_flights,
       count(*) FILTER (NOT is_flight) AS forecast_count,
       count(*) FILTER (NOT is_flight AND matches = 0) AS orphan_forecasts
FROM sides GROUP BY ALL
"""
