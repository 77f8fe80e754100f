"""DuckDB reference queries for the forecast accuracy jobs."""

from flightlens.plans.common_sql import FORECASTS_CTE, daypart

_SCORED_CTE = f"""{FORECASTS_CTE},
stacked AS (
    SELECT *, actual_departure_delay AS actual, unnest(['rf', 'markov', 'hybrid']) AS model_name,
           unnest([rf_prediction, markov_prediction, hybrid_model_prediction]) AS prediction
    FROM forecasts
),
scored AS (SELECT *, prediction - actual AS miss FROM stacked WHERE miss IS NOT NULL),
every_model AS (
    FROM (VALUES ('rf'), ('markov'), ('hybrid')) m(model_name) LEFT JOIN scored USING (model_name)
)"""

_ERROR_METRIC_COLUMNS = (
    "count(miss) AS scored_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae"
)

FORECAST_ERRORS = f"""
WITH {_SCORED_CTE}
SELECT model_name, {_ERROR_METRIC_COLUMNS}, avg(miss) AS mean_error,
       1 - var_pop(miss) / nullif(var_pop(actual), 0) AS explained_variance
FROM every_model GROUP BY model_name
"""

LATE_CONFUSION = f"""
WITH {_SCORED_CTE}
SELECT model_name,
       count(*) FILTER (prediction > 20 AND actual > 20) AS tp,
       count(*) FILTER (prediction > 20 AND actual <= 20) AS fp,
       count(*) FILTER (prediction <= 20 AND actual > 20) AS fn,
       count(*) FILTER (prediction <= 20 AND actual <= 20) AS tn,
       (tp + tn) / greatest(count(miss), 1) AS accuracy,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM every_model GROUP BY model_name
"""

ERRORS_BY_SEGMENT = f"""
WITH {_SCORED_CTE},
segmented AS (
    SELECT model_name, miss, unnest(['airline', 'origin', 'month', 'daypart']) AS dimension_name,
           unnest([airline, origin, strftime(flight_date, '%Y-%m'), {daypart("crs_dep_time")}])
               AS segment
    FROM scored
)
SELECT model_name, dimension_name, segment, {_ERROR_METRIC_COLUMNS}, avg(miss) AS mean_error
FROM segmented GROUP BY ALL
"""

BLEND_WEIGHT_SWEEP = f"""
WITH {FORECASTS_CTE},
blended AS (
    SELECT percent, if(markov_prediction IS NULL, rf_prediction,
                       percent / 100 * rf_prediction + (1 - percent / 100) * markov_prediction)
                    - actual_departure_delay AS miss
    FROM (SELECT *, unnest(range(0, 101, 5)) AS percent FROM forecasts)
),
trials AS (
    SELECT percent::INT AS forest_percent, {_ERROR_METRIC_COLUMNS}
    FROM range(0, 101, 5) w(percent) LEFT JOIN blended USING (percent) GROUP BY percent
)
SELECT *, scored_count > 0
          AND row_number() OVER (ORDER BY round(rmse, 6), forest_percent) = 1 AS is_best
FROM trials
"""

LATE_THRESHOLD_CURVE = f"""
WITH {_SCORED_CTE},
counts AS (
    SELECT DISTINCT prediction AS threshold,
           count(nullif(actual > 20, false)) OVER warned AS tp,
           count(*) OVER warned - tp AS fp,
           count(nullif(actual > 20, false)) OVER () - tp AS fn
    FROM scored WHERE model_name = 'hybrid' WINDOW warned AS (ORDER BY prediction DESC)
)
SELECT *, tp / (tp + fp) AS late_precision, tp / greatest(tp + fn, 1) AS late_recall,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM counts
"""

SLOT_FORECAST_MEANS = f"""
WITH {FORECASTS_CTE}
SELECT dayofweek(flight_date)::INT AS day_of_week_num, month(flight_date)::INT AS flight_month,
       crs_dep_time, crs_arr_time, origin, dest, airline,
       count(*) AS row_count, count(hybrid_model_prediction) AS forecast_count,
       coalesce(sum(hybrid_model_prediction), 0) AS sum_delay_prediction,
       avg(hybrid_model_prediction) AS mean_prediction,
       avg(actual_departure_delay) FILTER (hybrid_model_prediction IS NOT NULL) AS mean_actual
FROM forecasts GROUP BY ALL
"""
