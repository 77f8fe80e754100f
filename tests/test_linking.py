"""Test flight links, chains and traffic counts on small inputs that can be verified by hand."""

from datetime import datetime, time, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.operators import chains, linking, traffic
from flightlens.operators.timeline import BLOCK_DAYS, with_scheduled_departure
from tests.awkward_data import BLOCK_BOUNDARY
from tests.helpers import collect_by_flight_id, make_flight, make_df, values

BLOCK_BOUNDARY_TIME = datetime.combine(BLOCK_BOUNDARY, time())


def timestamp_after(minutes: int, start: datetime = BLOCK_BOUNDARY_TIME) -> str:
    return str(start + timedelta(minutes=minutes))


def test_linking_rules(spark):
    flights = [
        make_flight(1, "2018-03-01 08:00"),
        make_flight(2, "2018-03-01 12:00", cancelled=True),
        make_flight(3, "2018-03-01 18:00"),
        make_flight(4, "2018-03-03 17:59"),
        make_flight(5, "2018-03-05 17:59"),
        make_flight(6, "2018-03-05 19:00", airline="Y"),
        make_flight(7, "2018-03-01 09:00", tail_number="N2"),
        make_flight(8, "2018-03-01 09:00", tail_number="N2"),
        make_flight(9, "2018-03-01 11:00", tail_number="N2"),
        make_flight(10, "2018-03-01 06:00", tail_number=None),
        make_flight(11, "2018-03-01 06:00", tail_number=None),
        make_flight(12, "2018-03-01 07:00", tail_number=None),
    ]
    links = collect_by_flight_id(
        linking.delay_links(make_df(spark, flights)), "flight_id_pre", "gap_minutes"
    )
    unlinked = dict.fromkeys([1, 5, 6, 7, 10, 12], (None, None))
    assert links == {3: (2, 360), 4: (3, 2879), 9: (8, 120), **unlinked}


_REPORTS = st.tuples(
    st.sampled_from([-2880, -2879, -1, 0, 1, 2878, 2879, 2880]),
    st.sampled_from(["N1", "N1", "N2", None]),
    st.sampled_from([False, False, True, None]),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(_REPORTS, min_size=8, max_size=30))
def test_links_match_brute_force_search(spark, reports):
    expected, seen_departures = {}, set()
    for flight_id, (minute, tail, cancelled) in enumerate(reports):
        if cancelled is False and (minute, tail) not in seen_departures:
            seen_departures.add((minute, tail))
            candidates = [
                (other_minute, other_id)
                for other_id, (other_minute, other_tail, _) in enumerate(reports)
                if tail and other_tail == tail and 0 < minute - other_minute < 2880
            ]
            expected[flight_id] = max(candidates)[1] if candidates else None
    flights = [
        make_flight(
            flight_id, timestamp_after(minute), tail_number=tail, cancelled=cancelled
        )
        for flight_id, (minute, tail, cancelled) in enumerate(reports)
    ]
    assert (
        collect_by_flight_id(
            linking.delay_links(make_df(spark, flights)), "flight_id_pre"
        )
        == expected
    )


def test_link_gap_can_span_multiple_time_blocks(spark):
    gap = 3 * BLOCK_DAYS * 1440
    flights = with_scheduled_departure(
        make_df(
            spark,
            [make_flight(1, timestamp_after(0)), make_flight(2, timestamp_after(gap))],
        )
    )
    links = linking.link_previous_flight(flights, [], ["dest"], max_gap_minutes=gap)
    assert collect_by_flight_id(links, "dest_pre") == {1: None, 2: "BBB"}


def test_chains_span_multiple_time_blocks(spark):
    length = 4 * BLOCK_DAYS
    break_index = 3 * BLOCK_DAYS + 5
    legs = [
        make_flight(n, timestamp_after(1440 * n), dest="AAA", dep_delay=30.0)
        for n in range(length)
    ]
    legs[break_index] |= {"origin": "CCC", "dep_delay": 20.0}
    flights = make_df(spark, legs)

    rotations = values(
        chains.aircraft_rotations(flights), "first_flight_id", "leg_count"
    )
    assert sorted(rotations) == [(0, break_index), (break_index, length - break_index)]

    cascades = chains.delay_cascades(flights)
    runs = [range(break_index), range(break_index + 1, length)]
    assert collect_by_flight_id(
        cascades, "root_flight_id", "legs_from_root", "cascade_length"
    ) == {leg: (run.start, leg - run.start, len(run)) for run in runs for leg in run}


def test_traffic_counts_cross_year_boundary_unless_filtered_by_year(spark):
    start = datetime(2017, 12, 31, 12)
    flights = make_df(
        spark, [make_flight(m, timestamp_after(m, start)) for m in (0, 1440, 1441)]
    )
    count_cols = [
        "origin_yearly_flight_count",
        "rolling_day_flight_count",
        "past_day_flight_count",
    ]
    all_years, one_year = (
        traffic.clean_flights(flights, year) for year in (None, 2018)
    )
    assert collect_by_flight_id(all_years, *count_cols) == {
        0: (1, 2, 0),
        1440: (2, 3, 1),
        1441: (2, 2, 1),
    }
    assert collect_by_flight_id(one_year, *count_cols) == {
        1440: (2, 2, 0),
        1441: (2, 2, 1),
    }
