"""Jobs that fit, apply and evaluate the Markov model of delay propagation."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.delays import delay_state
from flightlens.models.markov import US_2018_MODEL, MarkovModel, fit_markov
from flightlens.operators import propagation
from flightlens.operators.linking import delay_links
from flightlens.operators.selection import drop_incomplete, filter_period
from flightlens.plans import BASE_YEAR
from flightlens.plans.links import link_all_years
from flightlens.plans.outputs import JobOutputs
from flightlens.sources.datasets import read_flights


def transition_matrix(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Estimate transition probabilities from an aircraft's arrival delay to its next leg's delay."""
    links = delay_links(filter_period(read_flights(spark, data_dir), year))
    return propagation.transition_matrix(propagation.transition_counts(links))


def state_mean_delay(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Compute the mean departure delay per delay state over a year's complete flight records."""
    flights = filter_period(read_flights(spark, data_dir), year)
    return propagation.state_mean_delay(drop_incomplete(flights))


def fit_markov_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Fit the Markov model on one year of flights and save it with one row per state."""
    model = fit_markov(filter_period(read_flights(spark, data_dir), year))
    return model.save(
        spark, JobOutputs(spark, output_dir).path("markov_model"), year
    ).read()


def frozen_markov_forecast(
    spark: SparkSession, data_dir: str, model: str | MarkovModel | None = None
) -> DataFrame:
    """Forecast each leg's delay from its aircraft's actual previous arrival delay.

    ``model`` is a fitted ``MarkovModel`` or the path to a saved one. Defaults to the US 2018 model.
    """
    if not isinstance(model, MarkovModel):
        model = MarkovModel.load(spark, model) if model else US_2018_MODEL
    return link_all_years(spark, data_dir).select(
        "flight_id",
        "arr_delay_pre",
        delay_state("arr_delay_pre").alias("previous_state"),
        model.forecast("arr_delay_pre").alias("markov_prediction"),
    )


def transitions_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a transition matrix per airline to compare how they absorb or propagate delay."""
    return propagation.transitions_by_airline(link_all_years(spark, data_dir))


def transition_drift(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Measure monthly transition drift against a baseline year to indicate when to refit."""
    return propagation.transition_drift(link_all_years(spark, data_dir), year)


def markov_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly walk-forward backtest of the Markov model, fitting on all prior months."""
    return propagation.markov_walk_forward(link_all_years(spark, data_dir))


def markov_multi_step(
    spark: SparkSession, data_dir: str, max_legs: int = 6
) -> DataFrame:
    """Compare predicted and observed transition probabilities up to ``max_legs`` legs ahead."""
    return propagation.markov_multi_step(link_all_years(spark, data_dir), max_legs)


def markov_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of delay states for each airline."""
    return propagation.markov_steady_state(link_all_years(spark, data_dir))


def propagation_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delay propagation by the time gap between an aircraft's consecutive departures."""
    return propagation.propagation_by_gap(link_all_years(spark, data_dir))
