"""Jobs that link each aircraft's consecutive legs and analyse delay propagation."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import chains, connections, linking
from flightlens.operators.selection import filter_period
from flightlens.operators.timeline import filter_departure_year
from flightlens.plans import BASE_YEAR
from flightlens.plans.outputs import JobOutputs
from flightlens.sources.datasets import read_flights

LINK_TABLE = "linked_flights"


def build_links_for_year(flights: DataFrame, year: int) -> DataFrame:
    """Build the link table rows for one departure year."""
    column_mapping = {
        name: f"flight_{name}" for name in ("departure_time", "departure_time_pre")
    }
    return linking.traffic_links(
        filter_departure_year(flights, year)
    ).withColumnsRenamed(column_mapping)


def linked_flights_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Write a year's legs linked to the aircraft's previous leg, with traffic counts for both."""
    linked_flights = build_links_for_year(read_flights(spark, data_dir), year)
    return JobOutputs(spark, output_dir).store(LINK_TABLE, linked_flights, mark=year)


def link_previous_arrival(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Enrich each leg in a reporting year with the previous flight and its arrival delay."""
    return linking.arrival_links(filter_period(read_flights(spark, data_dir), year))


def link_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every leg to its aircraft's previous flight across all years."""
    return linking.delay_links(read_flights(spark, data_dir))


def link_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and suspect links per airline and year."""
    return linking.link_quality_audit(read_flights(spark, data_dir))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's connecting legs into rotations and aggregate their delays."""
    return chains.aircraft_rotations(read_flights(spark, data_dir))


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure to the root leg of its aircraft's delay cascade."""
    return chains.delay_cascades(read_flights(spark, data_dir)).drop("origin")


def cascade_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate propagated delay by source airport and affected airport."""
    return chains.cascade_sources(chains.delay_cascades(read_flights(spark, data_dir)))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of connections missed due to delays by airport, airline and layover."""
    return connections.missed_connections(read_flights(spark, data_dir))
