"""DuckDB expressions and common table expressions shared by the ``*_sql`` modules."""

from pyspark.sql.types import DoubleType, StructType

from flightlens import schemas


def _nan_as_null(table: str, schema: StructType) -> str:
    double_cols = [field.name for field in schema if field.dataType == DoubleType()]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_cols
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


FLIGHTS_CTE = f"flights AS ({_nan_as_null('flight_records', schemas.FLIGHTS)})"
FORECASTS_CTE = f"forecasts AS ({_nan_as_null('flight_forecasts', schemas.FORECASTS)})"
UPDATES_CTE = f"updates AS ({_nan_as_null('flight_updates', schemas.FLIGHT_UPDATES)})"

COMPLETE_CASE_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in schemas.REPORT_FIELDS
)


def delay_state_sql(delay: str) -> str:
    """Return SQL that buckets a delay into a state from 0 to 4."""
    return f"""CASE WHEN {delay} <= 0 THEN 0 WHEN {delay} <= 15 THEN 1 WHEN {delay} <= 60 THEN 2
                    WHEN {delay} <= 180 THEN 3 WHEN {delay} > 180 THEN 4 END"""


def us_2018_forecast_sql(delay: str) -> str:
    """Return SQL for the fixed propagation model's prediction given an arrival delay."""
    predictions_by_state = (
        "[6.244312359, 10.724398435, 23.992970147, 58.323950529, 155.996680878]"
    )
    return f"({predictions_by_state}::DOUBLE[])[1 + {delay_state_sql(delay)}]"


def whole_minutes_sql(delay: str) -> str:
    """Return SQL that rounds a delay to whole minutes, with null as 0, to match the dashboard."""
    return f"coalesce(round({delay}), 0)"


def daypart(hhmm: str) -> str:
    """Return SQL that maps an HHMM time to a time-of-day label."""
    return f"""CASE WHEN {hhmm} BETWEEN 400 AND 1199 THEN 'Morning'
                    WHEN {hhmm} BETWEEN 1200 AND 1699 THEN 'Afternoon'
                    WHEN {hhmm} BETWEEN 1700 AND 1999 THEN 'Evening' ELSE 'Night' END"""


def timed(source: str) -> str:
    """Build the ``timed`` CTE: flights with a nullable ``departure_time``."""
    return f"""timed AS (
    SELECT *, if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 <= 59,
                 flight_date + to_hours(crs_dep_time // 100) + to_minutes(crs_dep_time % 100),
                 NULL) AS departure_time
    FROM {source}
)"""


def departures(source: str) -> str:
    """Build the ``departures`` CTE: flights with a non-null ``departure_time``."""
    return (
        f"{timed(source)}, departures AS (FROM timed WHERE departure_time IS NOT NULL)"
    )


def linked_cte(source: str) -> str:
    """Build the ``linked`` CTE: an as-of join adding each leg's previous leg as struct ``pre``."""
    return f"""legs AS (
    SELECT DISTINCT ON (departure_time, tail_number, airline) *
    FROM {source} WHERE NOT cancelled ORDER BY flight_id
),
candidates AS (
    SELECT DISTINCT ON (departure_time, tail_number, airline) *
    FROM {source} WHERE departure_time IS NOT NULL ORDER BY flight_id DESC
),
linked AS (
    SELECT legs.*, if(p.departure_time > legs.departure_time - INTERVAL 2 DAY, p, NULL) AS pre
    FROM legs ASOF LEFT JOIN candidates p
      ON legs.tail_number = p.tail_number AND legs.airline = p.airline
     AND legs.departure_time > p.departure_time
)"""


def links(source: str) -> str:
    """Build the ``links`` CTE: the narrow link table for the flights in ``source``."""
    return f"""{departures(source)}, {linked_cte("departures")},
links AS (
    SELECT flight_id, tail_number, airline, departure_time, dep_delay,
           pre.flight_id AS flight_id_pre,
           date_diff('minute', pre.departure_time, departure_time) AS gap_minutes,
           pre.dep_delay AS dep_delay_pre, pre.arr_delay_minutes AS arr_delay_pre
    FROM linked
)"""


DEPARTURES_CTE = f"{FLIGHTS_CTE}, {departures('flights')}"
LINKS_CTE = f"{FLIGHTS_CTE}, {links('flights')}"
