"""Jobs that build training datasets and features for the models.

Where a job accepts ``links``, pass the path to a stored link table to avoid recomputing the links.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.models.boosting import IS_LATE, with_late_label
from flightlens.models.features import (
    ARRIVAL_FEATURES,
    assemble_features,
    encode_categoricals,
)
from flightlens.operators import linking
from flightlens.operators.drift import input_drift
from flightlens.operators.sampling import (
    SPLIT_COLUMN,
    exact_split,
    random_split,
    stratified_sample,
)
from flightlens.operators.selection import (
    drop_incomplete,
    filter_period,
    is_complete,
    filter_known_delays,
)
from flightlens.operators.timeline import filter_departure_year
from flightlens.plans import BASE_YEAR
from flightlens.plans.outputs import validate_artifact_year
from flightlens.sources.datasets import read_flights
from flightlens.sources.scratch import materialize
from flightlens.sources.tables import Table


def _get_traffic_links(
    spark: SparkSession, data_dir: str, year: int, links: str | None
) -> DataFrame:
    if links:
        return Table(spark, validate_artifact_year(spark, links, year)).read()
    detail_columns = [
        "airline",
        "origin",
        "dep_delay",
        "distance_miles",
        "flight_month",
        "day_of_week",
    ]
    return linking.traffic_links(
        filter_departure_year(read_flights(spark, data_dir), year), detail_columns
    )


def modelling_set(
    spark: SparkSession,
    data_dir: str,
    year: int = BASE_YEAR,
    min_rows: int = 30,
    links: str | None = None,
) -> DataFrame:
    """Select the linked legs for the boosted models, excluding low-volume airline-airport pairs."""
    return linking.build_modelling_set(
        _get_traffic_links(spark, data_dir, year, links), min_rows
    )


def label_and_split(modelling_df: DataFrame) -> DataFrame:
    """Materialize the modelling set, then add ``is_late`` and an exact train/test split."""
    return exact_split(with_late_label(materialize(modelling_df)))


def stratified_origin_sample(
    spark: SparkSession,
    data_dir: str,
    year: int = BASE_YEAR,
    fraction: float = 0.1,
    seed: int = 42,
    links: str | None = None,
) -> DataFrame:
    """Deterministically sample just under ``fraction`` of each origin airport's linked legs."""
    eligible_links = filter_known_delays(
        _get_traffic_links(spark, data_dir, year, links), "dep_delay_pre"
    ).select(
        "flight_id",
        "dep_delay_pre",
        "airline",
        "origin",
        "origin_pre",
        "day_of_week",
        "flight_month",
        "distance_miles_pre",
        "dep_delay",
        "origin_yearly_flight_count_pre",
        "origin_yearly_flight_count",
    )
    return stratified_sample(materialize(eligible_links), ["origin"], fraction, seed)


def holdout_split(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Split a year's flights into train (about 80%) and test sets for the random forests."""
    split_df = random_split(filter_period(read_flights(spark, data_dir), year))
    return split_df.select(
        "flight_id", SPLIT_COLUMN, is_complete().alias("is_complete")
    )


def exact_size_split(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR, links: str | None = None
) -> DataFrame:
    """Split the modelling set into train (exactly 70%) and test sets for the boosted models."""
    split_df = label_and_split(modelling_set(spark, data_dir, year, links=links))
    return split_df.select(
        "flight_id", "airline", "flight_month", IS_LATE, SPLIT_COLUMN
    )


def forest_feature_table(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Build random forest features for all complete flights, with encodings fitted on ``year``."""
    complete_flights = drop_incomplete(read_flights(spark, data_dir))
    encoded_df = encode_categoricals(
        complete_flights,
        filter_period(complete_flights, year),
        ARRIVAL_FEATURES.categorical,
    )
    return encoded_df.select(
        "flight_id",
        F.col("marketing_airline_network_index").alias("network_index"),
        F.col("dep_time_blk_index").alias("dep_block_index"),
        F.col("arr_time_blk_index").alias("arr_block_index"),
        assemble_features(ARRIVAL_FEATURES),
    )


def forest_input_drift(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Measure the yearly drift of each random forest feature against the training year."""
    complete_flights = drop_incomplete(read_flights(spark, data_dir))
    return input_drift(
        complete_flights, ARRIVAL_FEATURES.numeric, ARRIVAL_FEATURES.categorical, year
    )
