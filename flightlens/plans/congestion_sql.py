"""DuckDB reference queries for the congestion jobs."""

from flightlens.plans.common_sql import DEPARTURES_CTE


def _traffic_counts_cte(condition: str) -> str:
    return f"""counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY origin, year(departure_time)) AS origin_yearly_flight_count,
           count(*) OVER (airport RANGE BETWEEN 86400 PRECEDING AND 86400 FOLLOWING)
               AS rolling_day_flight_count,
           count(*) OVER (airport RANGE BETWEEN 86400 PRECEDING AND 60 PRECEDING)
               AS past_day_flight_count
    FROM departures WHERE {condition}
    WINDOW airport AS (PARTITION BY origin ORDER BY epoch(departure_time))
)"""


TRAFFIC_COUNTS_2018_CTE = (
    f"{DEPARTURES_CTE}, {_traffic_counts_cte('year(departure_time) = 2018')}"
)

CLEAN_FLIGHTS = f"""
WITH {TRAFFIC_COUNTS_2018_CTE}
SELECT flight_id, flight_date, printf('%04d', crs_dep_time) AS dept_string,
       departure_time AS flight_departure_time, tail_number, origin, airline, dest, diverted,
       dep_delay_minutes, dep_delay, distance_miles, flight_month, day_of_week, cancelled,
       origin_yearly_flight_count, rolling_day_flight_count
FROM counted
"""

ORIGIN_TRAFFIC_COUNTS = f"""
WITH {DEPARTURES_CTE}, {_traffic_counts_cte("true")}
SELECT flight_id, origin, departure_time,
       origin_yearly_flight_count, rolling_day_flight_count, past_day_flight_count
FROM counted
"""

CONGESTION_DELAY_PROFILE = f"""
WITH {DEPARTURES_CTE}, {_traffic_counts_cte("origin IS NOT NULL")},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY origin ORDER BY rolling_day_flight_count) - 1 AS smaller,
           count(*) OVER (PARTITION BY origin) AS n
    FROM counted
)
SELECT origin, (1 + 5 * smaller // n)::INT AS traffic_band, count(*) AS flight_count,
       min(rolling_day_flight_count) AS min_traffic, max(rolling_day_flight_count) AS max_traffic,
       avg(dep_delay) AS mean_dep_delay, avg((dep_delay > 20)::INT) AS late_share
FROM ranked GROUP BY ALL
"""
