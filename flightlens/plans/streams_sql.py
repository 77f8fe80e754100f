"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from flightlens.plans.common_sql import DEPARTURES_CTE, FLIGHTS_CTE, FORECASTS_CTE
from flightlens.plans.loading_sql import TYPED_IMPORTS_CTE
from flightlens.plans.propagation_sql import transition_matrix
from flightlens.plans.revisions_sql import LATEST_REVISIONS_CTE

IMPORT_RECONCILIATION = f"""
WITH {TYPED_IMPORTS_CTE}
SELECT source_file, if(flight_date IS NULL, 'quarantined', 'stored') AS outcome, flight_date,
       count(*) AS row_count,
       count(dep_delay) FILTER (flight_date IS NOT NULL) AS dep_delay_count,
       coalesce(sum(dep_delay) FILTER (flight_date IS NOT NULL), 0) AS dep_delay_sum
FROM typed GROUP BY source_file, flight_date
"""

LATEST_UPDATES = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT flight_id, update_id, revised_at, withdrawn IS TRUE AS withdrawn,
       (SELECT count(DISTINCT update_id) FROM updates u WHERE u.flight_id = w.flight_id)
           AS revision_count,
       flight_date, crs_dep_time, tail_number, airline, cancelled, dep_delay, arr_delay_minutes
FROM winners w
"""

ORIGIN_TRAFFIC_PERIODS = f"""
WITH {DEPARTURES_CTE},
periods AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, departure_time) - to_hours(unnest([0, 12, 24, 36]))
              AS period_start
    FROM departures
)
SELECT origin, period_start, period_start + INTERVAL 48 HOUR AS period_end,
       count(*) AS flight_count, count(*) FILTER (cancelled) AS cancelled_count,
       count(*) FILTER (dep_delay > 20) AS late_count
FROM periods GROUP BY origin, period_start
"""

ALL_YEARS_TRANSITION_MATRIX = transition_matrix("flights")

DAILY_FORECAST_ERRORS = f"""
WITH {FLIGHTS_CTE}, {FORECASTS_CTE}
SELECT flight_date, count(*) AS match_count,
       sqrt(avg((hybrid_model_prediction - dep_delay_minutes) ** 2)) AS rmse,
       avg(abs(hybrid_model_prediction - dep_delay_minutes)) AS mae
FROM forecasts JOIN flights USING (flight_date, crs_dep_time, crs_arr_time, airline, origin, dest)
WHERE NOT cancelled AND hybrid_model_prediction IS NOT NULL AND dep_delay_minutes IS NOT NULL
GROUP BY flight_date
"""
