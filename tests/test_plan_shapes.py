"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from flightlens.concurrency import spread
from flightlens.operators import airports, quality, skew, timetable
from flightlens.plans import (
    congestion,
    dashboard,
    delay_statistics,
    inspection,
    inspection_sql,
    links,
    propagation,
)
from flightlens.sources.datasets import read_flights, read_forecasts
from tests.helpers import assert_same_rows, get_physical_plan, sql


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_linking_uses_one_shuffle_and_no_join(spark, small_data):
    linked = links.link_all_years(spark, small_data)
    assert count_shuffles(linked) == 1 and "Join" not in get_physical_plan(linked)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(propagation.transition_matrix(spark, small_data))
    assert "EqualTo(flight_year,2018)" in plan and "taxi_out" not in plan
    plan = get_physical_plan(delay_statistics.daily_delay_profile(spark, small_data))
    assert (
        "GreaterThanOrEqual(flight_date,2017-12-31)" in plan
        and "tail_number" not in plan
    )


def test_dashboard_reports_shuffle_each_input_once(spark, small_data):
    flights = read_flights(spark, small_data)
    forecasts = read_forecasts(spark, small_data)
    assert count_shuffles(airports.airport_airline_report(flights)) == 1
    assert count_shuffles(timetable.schedule_delay_report(flights, forecasts)) == 2


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_data):
    plan = get_physical_plan(dashboard.best_flights_for_requests(spark, small_data))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        congestion.clean_flights,
        links.link_previous_arrival,
        links.aircraft_rotations,
        links.delay_cascades,
        propagation.markov_multi_step,
    ],
)
def test_windows_over_flights_are_bounded_by_time_blocks(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("EvalPython|NestedLoop|Cartesian", plan)


def test_large_duplicate_lookup_uses_salted_join(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert "_salt" in get_physical_plan(
        quality.with_rule_violations(read_flights(spark, awkward_data))
    )
    violations = inspection.validate_flights(spark, awkward_data)
    assert_same_rows(violations, sql(awkward_data, inspection_sql.RULE_VIOLATIONS))


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert count_shuffles(spread(spark.range(100, numPartitions=2), "id")) == 1
    assert count_shuffles(spread(spark.range(100, numPartitions=3 * cores), "id")) == 0
