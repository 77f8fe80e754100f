"""Tests and evaluation helpers for the random forest, Markov and blended forecast models."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from flightlens.plans import common_sql, propagation
from flightlens.schemas import FORECASTS
from flightlens.sources.forecast_csv import read_predictions
from flightlens.sources.tables import Table
from tests.helpers import sql, values


def rmse(errors) -> float:
    return float(np.sqrt(np.nanmean(np.square(errors))))


def rank_correlation(x, y) -> float:
    return x.rank().corr(y.rank())


def query_complete_flights(data_dir: str, condition: str = "flight_year = 2018"):
    query = f"WITH {common_sql.FLIGHTS_CTE} FROM flights WHERE {common_sql.COMPLETE_CASE_PREDICATE}"
    return sql(data_dir, f"{query} AND {condition}").to_pandas()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("forests")


def test_frozen_forecast_uses_saved_markov_model(spark, small_data, tmp_path):
    model = propagation.fit_markov_model(spark, small_data, tmp_path)
    forecasts = propagation.frozen_markov_forecast(
        spark, small_data, tmp_path / "markov_model"
    )
    predictions = set(values(forecasts.dropna(), "previous_state", "markov_prediction"))
    assert predictions == set(values(model.dropna(), "delay_state", "expected_delay"))
