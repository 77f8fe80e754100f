"""Test column expressions on boundary values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.functions import clock, delays, matrices, parsing
from flightlens.sources.frames import create_literal_df


@pytest.fixture
def check(spark):
    def check_cases(function, input_type: str, cases: list[tuple]) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value, _ in cases], f"x {input_type}"
        )
        results = input_df.select(function("x")).collect()
        assert [
            (value, result) for (value, _), (result,) in zip(cases, results)
        ] == cases

    return check_cases


def test_scheduled_timestamp_ignores_session_time_zone(check):
    cases = [
        (0, datetime(2018, 3, 11, 0, 0)),
        (5, datetime(2018, 3, 11, 0, 5)),
        (230, datetime(2018, 3, 11, 2, 30)),
        (2400, datetime(2018, 3, 12, 0, 0)),
        *[(invalid, None) for invalid in (-1, 60, 1275, 2401, 2**63 - 1, None)],
    ]
    check(
        lambda hhmm: clock.scheduled_timestamp(F.lit(date(2018, 3, 11)), hhmm),
        "long",
        cases,
    )


def test_epoch_minutes_round_trip_through_timestamp(check):
    minutes = [-1, 0, 25_345_590, 4_000_000_000, None]
    cases = [(minute, minute) for minute in minutes]
    check(
        lambda x: clock.timestamp_to_epoch_minutes(clock.epoch_minutes_to_timestamp(x)),
        "long",
        cases,
    )
    check(
        clock.minute_date, "long", [(-1, date(1969, 12, 31)), (1440, date(1970, 1, 2))]
    )


def test_calendar_parts_count_weekdays_from_sunday(check):
    sunday = date(2018, 8, 12)
    check(clock.calendar_parts, "date", [(sunday, (2018, 8, 0, sunday))])


def test_hhmm_text(check):
    cases = [
        (5, None),
        (59, None),
        (100, "1:00"),
        (1730, "17:30"),
        (12345, None),
        (None, None),
    ]
    check(clock.hhmm_text, "long", cases)
    check(
        lambda x: clock.hhmm_text(x, pad_midnight=True),
        "long",
        [(5, "0:05"), (905, "9:05")],
    )


def test_daypart(check):
    dayparts = {
        "Night": [-1, 359, 2000, 2400, None],
        "Morning": [400, 1199],
        "Afternoon": [1200, 1699],
        "Evening": [1700, 1999],
    }
    check(
        clock.daypart,
        "long",
        [(x, label) for label, times in dayparts.items() for x in times],
    )


def test_delay_state_upper_bounds_are_inclusive(check):
    inputs = [-5.0, 0.0, 0.5, 15.0, 16.0, 60.0, 61.0, 180.0, 181.0, None, math.nan]
    check(
        delays.delay_state,
        "double",
        list(zip(inputs, [0, 0, 1, 1, 2, 2, 3, 3, 4, None, None])),
    )


def test_missing_delays_are_not_labelled_late(check):
    check(delays.late_label, "double", [(20.0, 0), (20.5, 1), (math.nan, 0), (None, 0)])


def test_lenient_minutes(check):
    string_cases = [("12.0", 12), ("2.5", 3), ("x", 0), ("NaN", 0), (None, 0)]
    double_cases = [
        (0.5, 1),
        (1.5, 2),
        (-2.5, -3),
        (0.49999999999999994, 0),
        (1e300, 1e300),
    ]
    check(delays.lenient_minutes, "string", string_cases)
    check(delays.lenient_minutes, "double", double_cases)


def test_blend_falls_back_to_random_forest_prediction(check):
    cases = [(20.0, 15), (None, 10), (math.nan, 10)]
    check(lambda markov: delays.blend_forecasts(F.lit(10.0), markov), "double", cases)


def test_parse_flight_date(check):
    day = date(2019, 3, 1)
    valid = [
        "2019-03-01",
        "2019-03-01T23:59:59+09:00",
        "1551484799",
        "1551398400000000",
    ]
    invalid = [
        "2019-02-29",
        "2019-3-1",
        "20190301",
        "03/01/2019",
        "0000-01-01",
        "",
        None,
    ]
    cases = [(text, day) for text in valid] + [(text, None) for text in invalid]
    check(parsing.parse_flight_date, "string", cases)
    check(
        parsing.parse_flight_date,
        "timestamp_ntz",
        [(datetime(2019, 3, 1, 23, 59), day)],
    )


def test_parse_long(check):
    valid = [("0905", 905), ("+905.00", 905), ("-0", 0), (str(2**63 - 1), 2**63 - 1)]
    invalid = [
        "905.5",
        "905.",
        "1,204",
        "12 min",
        "1e3",
        "٩٠٥",
        "905\n",
        str(2**63),
        "",
    ]
    check(parsing.parse_long, "string", valid + [(text, None) for text in invalid])


def test_parse_double(check):
    invalid = ["NaN", "Infinity", "1d", "0x10", ".5", "1e3", "9" * 400, "-" + "9" * 400]
    cases = [("-7.50", -7.5), ("12", 12.0)] + [(text, None) for text in invalid]
    check(parsing.parse_double, "string", cases)


def test_parse_scientific(check):
    invalid = ["NaN", "1e", "e3", "1e999", "-1e999", " 1"]
    cases = [("2.86E-4", 2.86e-4), ("-.5", -0.5)] + [(text, None) for text in invalid]
    check(parsing.parse_scientific, "string", cases)


def test_parse_flag(check):
    cases = [
        ("TRUE", True),
        ("1", True),
        ("False", False),
        ("0", False),
        ("y", None),
        ("", None),
    ]
    check(parsing.parse_flag, "string", cases)


def _apply_to_matrix(spark, function, matrix):
    matrix_df = create_literal_df(spark, [(matrix,)], "m array<array<double>>")
    return np.array(matrix_df.select(function(F.col("m"))).first()[0])


@pytest.mark.parametrize("exponent", [1, 4])
def test_matrix_power(spark, exponent):
    matrix = [[0.2, 0.8, 0.0], [0.1, 0.3, 0.6], [1.0, 0.0, 0.0]]
    power = _apply_to_matrix(
        spark, lambda m: matrices.matrix_power(m, F.lit(exponent)), matrix
    )
    assert power == pytest.approx(np.linalg.matrix_power(matrix, exponent))


@pytest.mark.parametrize(
    ("chain", "settled"),
    [
        pytest.param([[0, 1], [1, 0]], [0.5, 0.5], id="periodic"),
        pytest.param([[1 - 1e-14, 1e-14], [0, 1]], [0, 1], id="slowly absorbed"),
        pytest.param(
            [[0, 0.25, 0.75], [0, 1, 0], [0, 0, 1]], [0, 0.25, 0.75], id="two traps"
        ),
    ],
)
def test_long_run_matrix(spark, chain, settled):
    assert _apply_to_matrix(spark, matrices.long_run_matrix, chain)[0] == pytest.approx(
        settled
    )
