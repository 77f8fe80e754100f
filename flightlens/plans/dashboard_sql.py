"""DuckDB reference queries for the dashboard tables."""

from flightlens.plans.common_sql import FLIGHTS_CTE, daypart, whole_minutes_sql
from flightlens.plans.forecast_accuracy_sql import SLOT_FORECAST_MEANS

_DEPARTURE_DELAY_EXPR = whole_minutes_sql("dep_delay_minutes")
_ARRIVAL_DELAY_EXPR = whole_minutes_sql("arr_delay_minutes")

_SLOTS_CTE = f"""{FLIGHTS_CTE},
history AS (
    SELECT dayofweek(flight_date)::INT AS day_of_week_num, month(flight_date)::INT AS flight_month,
           crs_dep_time, crs_arr_time, origin, dest, airline,
           avg({_DEPARTURE_DELAY_EXPR} + {_ARRIVAL_DELAY_EXPR}) AS avg_delay_actual, count(flight_date) AS flight_count
    FROM flights GROUP BY ALL
),
slots AS (FROM history NATURAL LEFT JOIN ({SLOT_FORECAST_MEANS}))"""


def _format_hhmm_sql(hhmm: str) -> str:
    digits = f"{hhmm}::TEXT"
    return rf"if({digits} SIMILAR TO '...|....', regexp_replace({digits}, '..$', ':\0'), NULL)"


SCHEDULE_DELAY_REPORT = f"""
WITH {_SLOTS_CTE}
SELECT day_of_week_num, flight_month, crs_dep_time, crs_arr_time,
       {_format_hhmm_sql("crs_dep_time")} AS dep_time_text,
       {_format_hhmm_sql("crs_arr_time")} AS arr_time_text,
       {daypart("crs_dep_time")} AS dep_time_bin, {daypart("crs_arr_time")} AS arr_time_bin,
       origin, dest, airline, avg_delay_actual, flight_count AS count_of_flights,
       coalesce(sum_delay_prediction, 0) / nullif(flight_count, 0) AS avg_delay_prediction
FROM slots
"""


def airport_totals_cte(source: str, *group_keys: str) -> str:
    """Build the ``sides`` CTE: departure and arrival counts and delays, joined on airport."""
    group_keys_sql = "".join(f"{key}, " for key in group_keys)
    return f"""sides AS (
    SELECT airport, {group_keys_sql}
           coalesce(d.n, 0) AS departure_count, coalesce(a.n, 0) AS arrival_count,
           coalesce(d.delay / d.n, 0) AS avg_dep_delay, coalesce(a.delay / a.n, 0) AS avg_arr_delay,
           coalesce(d.delay, 0) + coalesce(a.delay, 0) AS total_delay_minutes
    FROM (SELECT origin AS airport, {group_keys_sql} count(*) AS n, sum({_DEPARTURE_DELAY_EXPR}) AS delay
          FROM {source} GROUP BY ALL) d
    FULL JOIN (SELECT dest AS airport, {group_keys_sql} count(*) AS n, sum({_ARRIVAL_DELAY_EXPR}) AS delay
               FROM {source} GROUP BY ALL) a USING ({group_keys_sql} airport)
)"""


AIRPORT_AIRLINE_REPORT = f"""
WITH {FLIGHTS_CTE}, {airport_totals_cte("flights", "airline")}
SELECT airport, airline, avg_dep_delay, avg_arr_delay FROM sides
"""

AIRPORT_DELAY_MAP = f"""
WITH {FLIGHTS_CTE}, {airport_totals_cte("flights")}
SELECT airport, airport_name, latitude, longitude, sides.* EXCLUDE (airport)
FROM sides LEFT JOIN airports ON airport = airport_code WHERE airport IS NOT NULL
"""

AIRLINE_DELAY_RANKING = f"""
WITH {FLIGHTS_CTE},
means AS (
    SELECT DISTINCT origin AS airport, airline,
           count(*) OVER (PARTITION BY origin, airline) AS departure_count,
           avg({_DEPARTURE_DELAY_EXPR}) OVER (PARTITION BY origin, airline) AS avg_dep_delay,
           avg({_DEPARTURE_DELAY_EXPR}) OVER (PARTITION BY origin) AS airport_avg_delay
    FROM flights WHERE origin IS NOT NULL AND airline IS NOT NULL
)
SELECT *, (SELECT 1 + count(*) FROM means o
           WHERE o.airport = m.airport AND o.avg_dep_delay > m.avg_dep_delay)::INT AS delay_rank
FROM means m
"""

DELAY_TOTALS = f"""
WITH {FLIGHTS_CTE},
labelled AS (
    SELECT * REPLACE (month(flight_date)::INT AS flight_month), {daypart("crs_dep_time")} AS daypart
    FROM flights
)
SELECT grouping(origin, airline, flight_month, daypart)::INT AS unused_mask,
       origin, airline, flight_month, daypart, count(*) AS flight_count,
       count(*) FILTER (cancelled) AS cancelled_count,
       count(*) FILTER (dep_delay > 20) AS late_count,
       avg({_DEPARTURE_DELAY_EXPR}) AS avg_dep_delay, avg({_ARRIVAL_DELAY_EXPR}) AS avg_arr_delay
FROM labelled GROUP BY CUBE (origin, airline, flight_month, daypart) HAVING count(*) > 0
"""

_RECOMMENDATION_ORDER = "round(mean_prediction, 6) NULLS LAST, avg_delay_actual, crs_dep_time, crs_arr_time, airline"
_RECOMMENDATION_COLUMNS = "crs_dep_time, crs_arr_time, airline, flight_count, avg_delay_actual, mean_prediction"
_BOOKABLE_PREDICATE = (
    "crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND airline IS NOT NULL"
)

BEST_FLIGHTS_FOR_DATE = f"""
WITH {_SLOTS_CTE}
SELECT origin, dest,
       (row_number() OVER (PARTITION BY origin, dest ORDER BY {_RECOMMENDATION_ORDER}))::INT AS choice_rank,
       {_RECOMMENDATION_COLUMNS}
FROM slots
WHERE day_of_week_num = 1 AND flight_month = 8 AND origin IS NOT NULL AND dest IS NOT NULL
  AND {_BOOKABLE_PREDICATE}
QUALIFY choice_rank <= 5
"""

BEST_FLIGHTS_FOR_REQUESTS = f"""
WITH {_SLOTS_CTE}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY {_RECOMMENDATION_ORDER}))::INT AS choice_rank,
       {_RECOMMENDATION_COLUMNS}
FROM trip_requests JOIN slots USING (origin, dest)
WHERE day_of_week_num = dayofweek(travel_date) AND flight_month = month(travel_date)
  AND (daypart IS NULL OR daypart = {daypart("crs_dep_time")}) AND {_BOOKABLE_PREDICATE}
QUALIFY choice_rank <= 5
"""
