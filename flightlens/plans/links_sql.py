"""DuckDB reference queries for the linking jobs."""

from flightlens.plans.common_sql import (
    DEPARTURES_CTE,
    FLIGHTS_CTE,
    LINKS_CTE,
    linked_cte,
    timed,
)
from flightlens.plans.congestion_sql import TRAFFIC_COUNTS_2018_CTE

_DETAIL_COLUMNS = (
    "origin, airline, dest, diverted, dep_delay_minutes, dep_delay, distance_miles, "
    "flight_month, day_of_week, tail_number"
)
_TRAFFIC_COLUMNS = "origin_yearly_flight_count, rolling_day_flight_count"


def _predecessor_columns_sql(columns: str) -> str:
    return ", ".join(f"pre.{name} AS {name}_pre" for name in columns.split(", "))


LINKED_FLIGHTS = f"""
WITH {TRAFFIC_COUNTS_2018_CTE}, {linked_cte("counted")}
SELECT flight_id, flight_date, departure_time AS flight_departure_time, {_DETAIL_COLUMNS}, {_TRAFFIC_COLUMNS},
       {_predecessor_columns_sql("flight_id, flight_date")}, pre.departure_time AS flight_departure_time_pre,
       {_predecessor_columns_sql(_DETAIL_COLUMNS)}, {_predecessor_columns_sql(_TRAFFIC_COLUMNS)}
FROM linked
"""

PREVIOUS_ARRIVALS = f"""
WITH {FLIGHTS_CTE}, {timed("flights WHERE flight_year = 2018")}, {linked_cte("timed")}
SELECT flight_id, departure_time AS flight_time, {_DETAIL_COLUMNS},
       pre.flight_id AS flight_id_pre, pre.departure_time AS flight_time_pre,
       {_predecessor_columns_sql(_DETAIL_COLUMNS)}, pre.arr_delay_minutes AS arr_delay_pre
FROM linked
"""

ALL_LINKS = f"WITH {LINKS_CTE} SELECT * FROM links"

LINK_QUALITY = f"""
WITH {LINKS_CTE}
SELECT airline, year(departure_time)::INT AS departure_year, count(*) AS leg_count,
       count(*) - count(pre.flight_id) AS unlinked_count,
       count(*) FILTER (pre.cancelled) AS after_cancelled,
       count(*) FILTER (pre.diverted) AS after_diverted,
       count(*) FILTER (pre.dest <> origin) AS airport_breaks,
       count(*) FILTER (pre.flight_date <> flight_date) AS overnight_links
FROM linked GROUP BY ALL
"""


def _leg_chains_cte(continuation_condition: str) -> str:
    return f"""{DEPARTURES_CTE},
legs AS (
    SELECT DISTINCT ON (departure_time, tail_number, airline) * FROM departures
    WHERE NOT cancelled AND tail_number IS NOT NULL AND airline IS NOT NULL ORDER BY flight_id
),
marked AS (
    SELECT *, departure_time < lag(departure_time) OVER history + INTERVAL 2 DAY
              AND {continuation_condition} AS continues
    FROM legs WINDOW history AS (PARTITION BY tail_number, airline ORDER BY departure_time)
),
chained AS (
    SELECT *, sum((continues IS NOT TRUE)::INT)
              OVER (PARTITION BY tail_number, airline ORDER BY departure_time) AS chain
    FROM marked
)"""


AIRCRAFT_ROTATIONS = f"""
WITH {_leg_chains_cte("origin = lag(dest) OVER history")}
SELECT first(flight_id ORDER BY departure_time) AS first_flight_id, tail_number, airline,
       min(departure_time) AS start_time, max(departure_time) AS end_time,
       first(origin ORDER BY departure_time) AS first_origin,
       last(dest ORDER BY departure_time) AS last_dest,
       count(*) AS leg_count, count(*) FILTER (dep_delay > 20) AS late_count,
       coalesce(sum(dep_delay_minutes), 0) AS total_delay_minutes
FROM chained GROUP BY tail_number, airline, chain
"""

_CASCADES_CTE = f"""{_leg_chains_cte("lag(dep_delay) OVER history > 20")},
cascades AS (
    SELECT flight_id, origin, dep_delay,
           first_value(flight_id) OVER run AS root_flight_id,
           first_value(origin) OVER run AS root_origin,
           first_value(dep_delay) OVER run AS root_dep_delay,
           row_number() OVER run - 1 AS legs_from_root,
           count(*) OVER (PARTITION BY tail_number, airline, chain) AS cascade_length
    FROM chained WHERE dep_delay > 20
    WINDOW run AS (PARTITION BY tail_number, airline, chain ORDER BY departure_time)
)"""

DELAY_CASCADES = f"WITH {_CASCADES_CTE} SELECT * EXCLUDE (origin) FROM cascades"

CASCADE_SOURCES = f"""
WITH {_CASCADES_CTE}
SELECT root_origin AS source_airport, origin AS affected_airport,
       count(DISTINCT root_flight_id) AS cascade_count, count(*) AS knock_on_legs,
       sum(dep_delay) AS knock_on_minutes,
       sum(dep_delay) / sum(sum(dep_delay)) OVER (PARTITION BY root_origin) AS source_share
FROM cascades WHERE flight_id <> root_flight_id GROUP BY root_origin, origin
"""

MISSED_CONNECTIONS = f"""
WITH {DEPARTURES_CTE}, {linked_cte("departures")},
inbound AS (
    SELECT flight_id, airline, dest, arr_delay_minutes, min(shown) AS arrival_time
    FROM (
        SELECT *, flight_date + to_days(shift) + to_hours(crs_arr_time // 100)
                  + to_minutes(crs_arr_time % 100) AS shown
        FROM (FROM legs WHERE crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60),
             (VALUES (-2), (-1), (0), (1)) AS shifts(shift)
    )
    WHERE shown >= departure_time - INTERVAL 120 MINUTE
    GROUP BY ALL
),
connections AS (
    SELECT i.dest AS airport, i.airline,
           date_diff('minute', i.arrival_time, o.departure_time) AS layover,
           layover + o.dep_delay - i.arr_delay_minutes < 30 AS missed
    FROM inbound i JOIN legs o
      ON o.airline = i.airline AND o.origin = i.dest AND o.flight_id <> i.flight_id
)
SELECT airport, airline, (layover // 30 * 30)::INT AS layover_band, count(*) AS connection_count,
       count(*) FILTER (missed) AS missed_count, missed_count / connection_count AS missed_share
FROM connections WHERE layover BETWEEN 30 AND 239 AND missed IS NOT NULL
GROUP BY airport, airline, layover_band
"""
