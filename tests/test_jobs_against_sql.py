"""Test that jobs with exact results match their reference SQL queries."""

import pytest

from flightlens.plans import (
    delay_statistics,
    delay_statistics_sql,
    links,
)
from tests.helpers import assert_same_rows, sql


def test_exact_daily_profile_matches_reference_sql(spark, awkward_data):
    profile = delay_statistics.daily_delay_profile(spark, awkward_data, exact=True)
    assert_same_rows(
        profile, sql(awkward_data, delay_statistics_sql.EXACT_DAILY_PROFILE)
    )
