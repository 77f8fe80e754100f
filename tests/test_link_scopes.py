"""Test incremental relinking when the affected scope is too large to broadcast."""

from datetime import datetime, timedelta

import pytest

from flightlens.operators import linking, skew
from flightlens.operators.timeline import with_scheduled_departure
from flightlens.plans import revisions, revisions_sql
from tests.helpers import assert_same_rows, make_flight, make_df, sql
from tests.workloads import count_shuffled_rows


@pytest.fixture(autouse=True)
def large_scopes(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)


def test_shuffles_affected_aircraft_reports_once_and_skips_others(spark):
    start = datetime(2018, 3, 1)
    reports = [
        make_flight(n, str(start + timedelta(minutes=n)), tail_number=f"N{n % 4}")
        for n in range(1000)
    ]
    flights = make_df(spark, reports)
    affected_flights = flights.filter("tail_number = 'N0'")
    scope = linking.affected_scope(with_scheduled_departure(affected_flights))
    links = linking.link_delay_reports(linking.delay_reports(flights), scope)
    assert count_shuffled_rows(links) < 400
    assert_same_rows(links, linking.delay_links(affected_flights))


def test_incremental_link_refresh_matches_full_rebuild(spark, awkward_data):
    refreshed_links = revisions.refresh_links(spark, awkward_data)
    assert_same_rows(refreshed_links, sql(awkward_data, revisions_sql.REVISED_LINKS))
