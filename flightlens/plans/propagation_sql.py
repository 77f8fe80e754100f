"""DuckDB reference queries for the propagation jobs."""

from flightlens.plans.common_sql import (
    COMPLETE_CASE_PREDICATE,
    FLIGHTS_CTE,
    LINKS_CTE,
    links,
    delay_state_sql,
    us_2018_forecast_sql,
)

_STATE_PAIRS_CTE = f"""pairs AS (
    SELECT *, {delay_state_sql("arr_delay_pre")} AS previous_state, {delay_state_sql("dep_delay")} AS current_state,
           date_trunc('month', departure_time)::DATE AS month_start,
           greatest(dep_delay, 0) AS actual
    FROM links WHERE arr_delay_pre IS NOT NULL AND dep_delay IS NOT NULL
)"""


def transition_matrix(source: str) -> str:
    """Build the transition matrix query for ``source``, which is ``flights`` or a subset of it."""
    return f"""
WITH {FLIGHTS_CTE}, {links(source)}, {_STATE_PAIRS_CTE}
SELECT previous_state, current_state, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_state) AS probability
FROM pairs GROUP BY previous_state, current_state
"""


TRANSITION_MATRIX = transition_matrix("flights WHERE flight_year = 2018")

STATE_MEAN_DELAY = f"""
WITH {FLIGHTS_CTE}
SELECT {delay_state_sql("dep_delay_minutes")} AS delay_state, count(*) AS flight_count,
       avg(dep_delay_minutes) AS mean_delay
FROM flights WHERE flight_year = 2018 AND {COMPLETE_CASE_PREDICATE} GROUP BY ALL
"""

_TO_STATE_COLUMNS = ", ".join(
    f"sum(probability * (current_state = {s})::INT) AS to_state_{s}" for s in range(5)
)

MARKOV_MODEL = f"""
WITH means AS ({STATE_MEAN_DELAY}),
moves AS (
    SELECT previous_state AS delay_state, sum(pair_count) AS pairs, {_TO_STATE_COLUMNS},
           sum(probability * coalesce(mean_delay, 0)) AS expected_delay
    FROM ({TRANSITION_MATRIX}) LEFT JOIN means ON current_state = means.delay_state
    GROUP BY previous_state
)
SELECT s.delay_state::INT AS delay_state, mean_delay, coalesce(pairs, 0)::BIGINT AS pair_count,
       to_state_0, to_state_1, to_state_2, to_state_3, to_state_4, expected_delay
FROM range(5) s(delay_state) LEFT JOIN means USING (delay_state) LEFT JOIN moves USING (delay_state)
"""

FROZEN_FORECAST = f"""
WITH {LINKS_CTE}
SELECT flight_id, arr_delay_pre, {delay_state_sql("arr_delay_pre")} AS previous_state,
       {us_2018_forecast_sql("arr_delay_pre")} AS markov_prediction
FROM links
"""

TRANSITIONS_BY_AIRLINE = f"""
WITH {LINKS_CTE}, {_STATE_PAIRS_CTE}
SELECT DISTINCT airline, previous_state, current_state,
       count(*) OVER (PARTITION BY airline, previous_state, current_state) AS pair_count,
       pair_count / count(*) OVER (PARTITION BY airline, previous_state) AS probability,
       count(*) OVER (PARTITION BY previous_state, current_state)
           / count(*) OVER (PARTITION BY previous_state) AS network_probability
FROM pairs
"""

_STATE_SHARE_EXPRS = ", ".join(f"avg((current_state = {s})::INT)" for s in range(5))

TRANSITION_DRIFT = f"""
WITH {LINKS_CTE}, {_STATE_PAIRS_CTE},
months AS (
    SELECT month_start, previous_state, count(*) AS n, [{_STATE_SHARE_EXPRS}] AS shares FROM pairs GROUP BY ALL
),
baseline AS (
    SELECT previous_state, count(*) AS n, [{_STATE_SHARE_EXPRS}] AS shares
    FROM pairs WHERE year(departure_time) = 2018 GROUP BY ALL
)
SELECT month_start, previous_state, m.n AS pair_count, coalesce(b.n, 0) AS baseline_count,
       list_sum([abs(m.shares[i] - b.shares[i]) FOR i IN range(1, 6)]) / 2 AS drift
FROM months m LEFT JOIN baseline b USING (previous_state)
"""

WALK_FORWARD_ERRORS = f"""
WITH {LINKS_CTE}, {_STATE_PAIRS_CTE},
training AS (
    SELECT m.month_start, previous_state,
           avg(actual) OVER (PARTITION BY m.month_start, current_state) AS state_mean,
           avg(actual) OVER (PARTITION BY m.month_start) AS baseline,
           count(*) OVER (PARTITION BY m.month_start) AS train_count
    FROM (SELECT DISTINCT month_start FROM pairs) m JOIN pairs ON pairs.month_start < m.month_start
),
models AS (
    SELECT month_start, previous_state, train_count, baseline, avg(state_mean) AS forecast
    FROM training GROUP BY ALL
)
SELECT month_start, train_count, count(*) AS scored_count,
       sqrt(avg((forecast - actual) ** 2)) AS rmse, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((baseline - actual) ** 2)) AS baseline_rmse
FROM pairs JOIN models USING (month_start, previous_state) GROUP BY ALL
"""

MULTI_STEP_TRANSITIONS = f"""
WITH RECURSIVE {LINKS_CTE}, {_STATE_PAIRS_CTE},
step AS (
    SELECT previous_state AS i, current_state AS j,
           count(*) / sum(count(*)) OVER (PARTITION BY previous_state) AS p
    FROM pairs GROUP BY previous_state, current_state
),
chain AS (
    SELECT s.i, coalesce(j, 0) AS j, coalesce(p, 1) AS p FROM range(5) s(i) LEFT JOIN step USING (i)
),
powers AS (
    SELECT 1 AS k, i, j, p FROM chain
    UNION ALL
    SELECT k + 1, a.i, b.j, sum(a.p * b.p) FROM powers a JOIN chain b ON a.j = b.i
    WHERE k < 6 GROUP BY k, a.i, b.j
),
walks AS (
    SELECT 1 AS k, dep_delay, arr_delay_pre, flight_id_pre FROM links
    UNION ALL
    SELECT k + 1, w.dep_delay, l.arr_delay_pre, l.flight_id_pre
    FROM walks w JOIN links l ON w.flight_id_pre = l.flight_id WHERE k < 6
),
seen AS (
    SELECT k, {delay_state_sql("arr_delay_pre")} AS i, {delay_state_sql("dep_delay")} AS j, count(*) AS n
    FROM walks GROUP BY ALL
),
cells AS (SELECT c // 25 + 1 AS k, c // 5 % 5 AS i, c % 5 AS j FROM range(150) r(c))
SELECT k::INT AS legs_ahead, i::INT AS from_state, j::INT AS to_state,
       coalesce(p, 0) AS model_probability, coalesce(n, 0) AS observed_count,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY k, i) AS observed_probability
FROM cells LEFT JOIN powers USING (k, i, j) LEFT JOIN seen USING (k, i, j)
"""

PROPAGATION_BY_GAP = f"""
WITH {LINKS_CTE}, {_STATE_PAIRS_CTE}
SELECT (gap_minutes // 60)::INT AS gap_hours, previous_state, count(*) AS pair_count,
       avg(arr_delay_pre) AS mean_arr_delay_pre, avg(dep_delay) AS mean_dep_delay,
       avg((dep_delay > 20)::INT) AS late_share
FROM pairs GROUP BY ALL
"""
