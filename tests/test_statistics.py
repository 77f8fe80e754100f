"""Estimates stay within their error bounds, and metrics and reports match hand-computed values."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.operators import airports, anomalies, metrics, percentiles, timetable
from flightlens.operators.quality import profile_table
from flightlens.plans import (
    common_sql,
    delay_statistics,
    inspection,
    propagation,
    propagation_sql,
)
from flightlens.schemas import FLIGHTS, FORECASTS
from flightlens.sources.frames import create_literal_df
from tests.helpers import (
    assert_same_rows,
    collect_by_flight_id,
    make_flight,
    make_df,
    sql,
    values,
)


def assert_percentiles_within_one_percent(row, delays, percents):
    delays, n = sorted(delays), len(delays)
    estimates = [row[f"delay_p{percent}"] for percent in percents]
    assert estimates == sorted(estimates)
    for percent, estimate in zip(percents, estimates):
        low = max((percent - 1) * n // 100, 1)
        high = min(math.ceil((percent + 1) * n / 100) + 1, n)
        assert delays[low - 1] <= estimate <= delays[high - 1]


@pytest.mark.parametrize(
    ("job", "years", "percents"),
    [
        (delay_statistics.daily_delay_profile, "= 2018", percentiles.PERCENTS),
    ],
)
def test_daily_profiles_match_reference_sql(spark, awkward_data, job, years, percents):
    expected_rows = sql(
        awkward_data,
        f"""WITH {common_sql.DEPARTURES_CTE}
        SELECT departure_time::DATE AS day, count(*) AS n, avg(dep_delay) AS mean,
               list(dep_delay_minutes) FILTER (dep_delay_minutes IS NOT NULL) AS delays
        FROM departures WHERE year(day) {years} GROUP BY day HAVING n > 50 ORDER BY day""",
    ).to_pylist()
    profile_rows = job(spark, awkward_data).orderBy("departure_day").collect()
    assert expected_rows
    for row, expected in zip(profile_rows, expected_rows, strict=True):
        assert (row.departure_day, row.flight_count) == (expected["day"], expected["n"])
        assert row.mean_dep_delay == pytest.approx(expected["mean"])
        assert row.mean_dep_delay_minutes == pytest.approx(np.mean(expected["delays"]))
        assert_percentiles_within_one_percent(row, expected["delays"], percents)


def test_merged_percentiles_are_within_tolerance_at_every_rollup_level(spark):
    flights_df = spark.range(120_000, numPartitions=5).select(
        F.expr("IF(id % 7 = 0, NULL, 'X')").alias("airline"),
        F.expr("DATE '2018-12-29' + INT(id % 6)").alias("flight_date"),
        F.expr("IF(id % 50 = 0, NULL, pow(id / 1000, 2))").alias("dep_delay_minutes"),
    )
    delays_by_group = defaultdict(list)
    for airline, day, delay in flights_df.dropna(subset="dep_delay_minutes").collect():
        period_starts = [day, day.replace(day=1), date(day.year, 1, 1), None]
        for kind, start in zip(["day", "month", "year", "all"], period_starts):
            delays_by_group[airline, kind, start].append(delay)
    for row in percentiles.compute_period_delay_percentiles(flights_df).collect():
        delays = delays_by_group.pop((row.airline, row.period_kind, row.period_start))
        assert (row.known_count, row.mean_delay) == (
            len(delays),
            pytest.approx(np.mean(delays)),
        )
        assert_percentiles_within_one_percent(row, delays, percentiles.SUMMARY_PERCENTS)
    assert not delays_by_group


@pytest.mark.parametrize("data", ["medium_data", "empty_data"])
def test_flight_profile_matches_schema_and_column_statistics(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flights = sql(data_dir, f"WITH {common_sql.FLIGHTS_CTE} FROM flights")
    profile_rows = (
        inspection.profile_flights(spark, data_dir).orderBy("column_position").collect()
    )
    for row, field in zip(profile_rows, FLIGHTS, strict=True):
        column = flights[row.column_position - 1]
        assert (row.column_name, row.data_type) == (
            field.name,
            field.dataType.simpleString(),
        )
        assert (row.row_count, row.missing_count) == (len(column), column.null_count)
        assert row.distinct_estimate == pytest.approx(
            len(column.drop_null().unique()), rel=0.05
        )


def test_profile_counts_nan_but_not_blank_strings_as_missing(spark):
    rows = [("", math.nan), (" ", 0.0), (None, -0.0)]
    profile_df = profile_table(
        create_literal_df(spark, rows, "text string, number double")
    )
    assert values(profile_df, "missing_count", "distinct_estimate") == [(1, 2), (1, 1)]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_markov_steady_state_matches_power_iteration(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(lambda: np.zeros((5, 5)))
    for row in sql(data_dir, propagation_sql.TRANSITIONS_BY_AIRLINE).to_pylist():
        counts[row["airline"]][row["previous_state"], row["current_state"]] = row[
            "pair_count"
        ]
    result_pdf = (
        propagation.markov_steady_state(spark, data_dir)
        .orderBy("delay_state")
        .toPandas()
    )
    assert set(result_pdf.airline) == set(counts)
    for airline, states_pdf in result_pdf.groupby("airline"):
        probs = initial = np.eye(5)[0]
        transitions = np.array(
            [row / row.sum() if row.any() else initial for row in counts[airline]]
        )
        while np.abs(probs @ transitions - probs).max() > 1e-14:
            probs = (probs + probs @ transitions) / 2
        assert list(states_pdf.long_run_share) == pytest.approx(list(probs), abs=1e-9)
        assert list(states_pdf.pair_count) == list(counts[airline].sum(axis=1))


def test_explained_variance_ignores_bias_and_is_null_for_constant_actuals(spark):
    rows = [("a", 2, 1), ("a", 2, 2), ("a", 5, 3), ("a", 5, 6), ("a", None, 99)]
    rows += [("b", 1, 0.1)] * 7
    df = create_literal_df(
        spark, rows, "name string, guess double, truth double"
    ).repartition(3)
    metrics_df = (
        df.groupBy("name").agg(*metrics.error_metrics("guess", "truth")).orderBy("name")
    )
    varying, constant = metrics_df.collect()
    assert varying[1:] == pytest.approx((4, 1.224745, 1.0, 0.5, 0.642857), abs=1e-6)
    assert constant.explained_variance is None


def test_f1_is_computed_for_late_class_only(spark):
    rows = [
        (True, True),
        (False, True),
        (False, True),
        (True, False),
        *[(False, False)] * 6,
    ]
    df = create_literal_df(spark, rows, "guess boolean, truth boolean")
    result = df.agg(*metrics.classification_metrics(df.guess, df.truth)).first()
    assert result.asDict() == {
        "tp": 1,
        "fp": 1,
        "fn": 2,
        "tn": 6,
        "accuracy": 0.7,
        "f1": 0.4,
    }


def test_schedule_report_averages_forecasts_over_all_flights_in_slot(spark):
    delays = [(10.0, 20.0), (None, None), (5.0, 0.0)]
    records = [
        make_flight(flight_id, dep_delay_minutes=dep_delay, arr_delay_minutes=arr_delay)
        for flight_id, (dep_delay, arr_delay) in enumerate(delays)
    ]
    forecasts_df = make_df(
        spark, [records[0] | {"hybrid_model_prediction": 9.0}], FORECASTS
    )
    [slot] = timetable.schedule_delay_report(
        make_df(spark, records), forecasts_df
    ).collect()
    assert slot[-3:] == pytest.approx((35 / 3, 3, 3.0))


def test_recommendations_and_rankings_apply_filters(spark):
    records = [
        make_flight(1, "2018-08-06 08:00", dep_delay_minutes=30.0),
        make_flight(2, "2019-08-05 09:00"),
        make_flight(3, "2018-08-06 10:00", dep_delay_minutes=90.0),
        make_flight(4, "2018-08-06 18:00"),
        make_flight(5, "2018-08-07 07:00"),
        make_flight(6, "2018-08-06 07:00", origin="CCC"),
    ]
    flights_df = make_df(spark, records)
    forecasts_df = make_df(
        spark, [records[2] | {"hybrid_model_prediction": 50.0}], FORECASTS
    )
    ranked_df = timetable.recommend_flights(
        flights_df, forecasts_df, date(2023, 8, 14), "AAA", "BBB", "Morning"
    )
    assert sorted(values(ranked_df, "choice_rank", "crs_dep_time")) == [
        (1, 1000),
        (2, 900),
        (3, 800),
    ]
    assert values(
        airports.airline_delay_ranking(flights_df, "CCC"), "departure_count"
    ) == [1]


def test_flights_identical_to_their_peers_are_not_anomalies(spark):
    records = [make_flight(n) for n in range(3000)]
    records += [
        make_flight(n, origin="FAR", dep_delay=2000.0) for n in range(3000, 3100)
    ]
    records += [
        make_flight(n, origin="HUB", taxi_out=45.0, taxi_in=None)
        for n in range(3100, 3200)
    ]
    records += [make_flight(-1, origin="HUB", taxi_out=45.0, taxi_in=90.0)]
    anomalies_df = anomalies.flight_anomaly_scores(make_df(spark, records)).where(
        "is_anomaly"
    )
    anomalies_by_id = collect_by_flight_id(
        anomalies_df, "peer_group", "main_cause", "z_taxi_out"
    )
    assert anomalies_by_id == {-1: ("network", "taxi_in", 0)}


@pytest.mark.parametrize("data", ["small_data", "empty_data"])
def test_anomaly_and_percentile_jobs_cover_full_table(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flights = sql(data_dir, f"WITH {common_sql.FLIGHTS_CTE} FROM flights")
    flags_by_id = collect_by_flight_id(
        delay_statistics.flight_anomaly_scores(spark, data_dir), "is_anomaly"
    )
    assert sorted(flags_by_id) == sorted(flights["flight_id"].to_pylist())
    assert sum(flags_by_id.values()) <= 0.05 * len(flags_by_id)
    periods_df = delay_statistics.period_delay_percentiles(spark, data_dir)
    non_null_count = (
        flights.select(["flight_date", "dep_delay_minutes"]).drop_null().num_rows
    )
    for kind in ("day", "month", "year", "all"):
        assert (
            sum(values(periods_df.where(F.col("period_kind") == kind), "known_count"))
            == non_null_count
        )


def test_anomaly_scores_are_relative_to_peer_group(spark):
    rng = random.Random(2)

    def make_typical_flight(flight_id: int, origin: str, base_taxi_out: int) -> dict:
        minutes = {
            "taxi_out": base_taxi_out + rng.randint(-4, 4),
            "dep_delay": rng.randint(-5, 25),
        }
        return make_flight(flight_id, origin=origin, **minutes)

    records = [make_typical_flight(n, "AAA", 10) for n in range(100)]
    records += [make_typical_flight(n, "HUB", 45) for n in range(100, 200)]
    measure_columns = [
        "dep_delay",
        "arr_delay_minutes",
        "taxi_out",
        "taxi_in",
        "air_time",
    ]
    records += [
        make_flight(200, origin="AAA", taxi_out=45.0),
        make_flight(201, "2018-03-01 18:00", origin="HUB", taxi_out=10.0),
        make_flight(202, origin=None, dep_delay=3000.0),
        make_flight(203, actual_elapsed_time=None, **dict.fromkeys(measure_columns)),
    ]
    scores_df = anomalies.flight_anomaly_scores(make_df(spark, records))
    assert collect_by_flight_id(
        scores_df.where("is_anomaly"), "peer_group", "main_cause"
    ) == {
        200: ("route_and_daypart", "taxi_out"),
        201: ("route", "taxi_out"),
        202: ("network", "dep_delay"),
    }
    taxi_times = [
        r["taxi_out"] for r in records if r["origin"] == "AAA" and r["taxi_out"]
    ]
    median, p95 = np.percentile(taxi_times, [50, 95])
    scores_by_id = collect_by_flight_id(scores_df, "anomaly_score")
    assert len(scores_by_id) == len(records) and scores_by_id[203] is None
    assert scores_by_id[200] == pytest.approx(
        (45 - median) / max((p95 - median) / 1.6449, 2)
    )
    assert_same_rows(
        anomalies.flight_anomaly_scores(make_df(spark, records[::-1])), scores_df
    )
