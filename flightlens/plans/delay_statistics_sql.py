"""DuckDB reference queries for the exact delay statistics."""

from flightlens.plans.common_sql import DEPARTURES_CTE, FLIGHTS_CTE

_SORTED_DELAYS_EXPR = "list(dep_delay_minutes ORDER BY dep_delay_minutes NULLS LAST)"
_PERCENTILE_COLUMNS = ", ".join(
    f"{_SORTED_DELAYS_EXPR}[({p} * count(dep_delay_minutes) + 99) // 100] AS delay_p{p}"
    for p in (50, 60, 70, 80, 90, 95, 99)
)

EXACT_DAILY_PROFILE = f"""
WITH {DEPARTURES_CTE}
SELECT departure_time::DATE AS departure_day, avg(dep_delay) AS mean_dep_delay,
       avg(dep_delay_minutes) AS mean_dep_delay_minutes, {_PERCENTILE_COLUMNS}, count(*) AS flight_count
FROM departures WHERE year(departure_time) = 2018 GROUP BY departure_day HAVING count(*) > 50
"""

AIRPORT_DELAY_PERCENTILES = f"""
WITH {FLIGHTS_CTE}
SELECT origin, flight_year, count(*) AS flight_count, count(dep_delay_minutes) AS known_count,
       {_PERCENTILE_COLUMNS}, max(dep_delay_minutes) AS max_delay
FROM flights GROUP BY origin, flight_year
"""


def _daily_anomaly_scores_sql(group_condition: str) -> str:
    return f"""centred AS (
    SELECT *, (SELECT median(mean_delay) FROM days o WHERE {group_condition}) AS median_delay FROM days d
)
SELECT *, 0.6745 * (mean_delay - median_delay) / nullif(mad, 0) AS robust_z,
       abs(robust_z) > 3.5 IS TRUE AS is_anomaly
FROM (SELECT *, (SELECT median(abs(o.mean_delay - o.median_delay)) FROM centred o WHERE {group_condition})
                AS mad
      FROM centred d)"""


DAILY_DELAY_ANOMALIES = f"""
WITH {DEPARTURES_CTE},
days AS (
    SELECT departure_time::DATE AS departure_day, count(*) AS flight_count,
           avg(dep_delay_minutes) AS mean_delay
    FROM departures GROUP BY ALL HAVING count(*) > 50 AND count(dep_delay_minutes) > 0
),
{_daily_anomaly_scores_sql("true")}
"""

AIRPORT_DAY_ANOMALIES = f"""
WITH {DEPARTURES_CTE},
days AS (
    SELECT origin, departure_time::DATE AS departure_day, count(*) AS flight_count,
           avg(dep_delay_minutes) AS mean_delay
    FROM departures WHERE origin IS NOT NULL AND dep_delay_minutes IS NOT NULL GROUP BY ALL
),
{_daily_anomaly_scores_sql("o.origin = d.origin")}
"""
