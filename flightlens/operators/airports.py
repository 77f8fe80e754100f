"""Dashboard delay metrics by airport and airline.

Delays are measured in whole minutes, and missing delays are treated as zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName
from flightlens.functions.clock import daypart
from flightlens.functions.delays import is_late, lenient_minutes, ratio_or_zero
from flightlens.operators.selection import drop_incomplete, is_complete

AIRPORT_AIRLINE = ("airport", "airline")


def airport_totals(
    flights: DataFrame,
    keys: Sequence[ColumnOrName] = AIRPORT_AIRLINE,
    weight: Column | int = 1,
) -> DataFrame:
    """Aggregate departure and arrival counts and total delays by ``airport`` and any other keys.

    Each flight is exploded into a departure row and an arrival row in one pass, which avoids a
    join. A ``weight`` of -1 retracts a flight from the totals.
    """
    endpoints = [
        ("origin", "dep_delay_minutes", True),
        ("dest", "arr_delay_minutes", False),
    ]
    movements = [
        F.struct(
            F.col(airport_column).alias("airport"),
            lenient_minutes(delay_column).alias("delay"),
            F.lit(is_departure).alias("departs"),
        )
        for airport_column, delay_column, is_departure in endpoints
    ]
    departure_weight = F.col("departs").cast("int") * weight
    arrival_weight = (~F.col("departs")).cast("int") * weight
    grouped = flights.select("*", F.inline(F.array(*movements))).groupBy(*keys)
    return grouped.agg(
        F.sum(departure_weight).alias("departure_count"),
        F.sum(arrival_weight).alias("arrival_count"),
        F.sum(departure_weight * F.col("delay")).alias("departure_delay"),
        F.sum(arrival_weight * F.col("delay")).alias("arrival_delay"),
    )


def airport_departure_delay() -> Column:
    """Compute the mean departure delay from ``airport_totals``, or 0 if there are no departures."""
    return ratio_or_zero("departure_delay", "departure_count").alias("avg_dep_delay")


def airport_arrival_delay() -> Column:
    """Compute the mean arrival delay from ``airport_totals``, or 0 if there are no arrivals."""
    return ratio_or_zero("arrival_delay", "arrival_count").alias("avg_arr_delay")


def airport_airline_report(flights: DataFrame) -> DataFrame:
    """Compute the mean departure and arrival delay per airport and airline.

    As in a full outer join, null keys do not match: a null airport or airline gets separate rows
    for departures and arrivals.
    """
    unmatched_side = F.when(~is_complete(AIRPORT_AIRLINE), F.col("departs"))
    totals_df = airport_totals(flights, [*AIRPORT_AIRLINE, unmatched_side])
    return totals_df.select(
        *AIRPORT_AIRLINE, airport_departure_delay(), airport_arrival_delay()
    )


def airport_delay_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize traffic and flight-weighted delay for each airport that has flights.

    Names and coordinates are joined from ``airports`` where available.
    """
    totals_df = airport_totals(flights, ["airport"]).filter(F.isnotnull("airport"))
    return totals_df.join(
        airports, F.col("airport") == F.col("airport_code"), "left"
    ).select(
        "airport",
        "airport_name",
        "latitude",
        "longitude",
        "departure_count",
        "arrival_count",
        airport_departure_delay(),
        airport_arrival_delay(),
        (F.col("departure_delay") + F.col("arrival_delay")).alias(
            "total_delay_minutes"
        ),
    )


def airline_delay_ranking(flights: DataFrame, airport: str | None = None) -> DataFrame:
    """Rank airlines by descending mean departure delay at each airport, or only at ``airport``."""
    departures_df = drop_incomplete(flights, ["origin", "airline"])
    if airport is not None:
        departures_df = departures_df.filter(F.col("origin") == airport)
    totals_df = departures_df.groupBy(F.col("origin").alias("airport"), "airline").agg(
        F.count("*").alias("departure_count"),
        F.sum(lenient_minutes("dep_delay_minutes")).alias("departure_delay"),
    )
    window = Window.partitionBy("airport")
    airport_avg = F.sum("departure_delay").over(window) / F.sum("departure_count").over(
        window
    )
    return totals_df.select("*", airport_departure_delay()).select(
        *AIRPORT_AIRLINE,
        "departure_count",
        "avg_dep_delay",
        airport_avg.alias("airport_avg_delay"),
        F.rank().over(window.orderBy(F.desc("avg_dep_delay"))).alias("delay_rank"),
    )


def dashboard_delay_totals(flights: DataFrame) -> DataFrame:
    """Build a cube of traffic and delay metrics over origin, airline, month and daypart.

    ``unused_mask`` is the grouping id: one bit per rolled-up dimension, with origin as the most
    significant. It distinguishes a rolled-up dimension from a null value. Flights are
    pre-aggregated to the finest grain before the cube is computed.
    """
    dimensions = ["origin", "airline", "flight_month", "daypart"]
    enriched_df = flights.withColumns(
        {"flight_month": F.month("flight_date"), "daypart": daypart("crs_dep_time")}
    )
    preaggregated_df = enriched_df.groupBy(dimensions).agg(
        F.count("*").alias("flights"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(is_late("dep_delay")).alias("late"),
        F.sum(lenient_minutes("dep_delay_minutes")).alias("departure_delay"),
        F.sum(lenient_minutes("arr_delay_minutes")).alias("arrival_delay"),
    )
    measures = {
        "flight_count": F.sum("flights"),
        "cancelled_count": F.sum("cancelled"),
        "late_count": F.sum("late"),
        "avg_dep_delay": F.sum("departure_delay") / F.sum("flights"),
        "avg_arr_delay": F.sum("arrival_delay") / F.sum("flights"),
    }
    cube_df = preaggregated_df.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("unused_mask"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube_df.select("unused_mask", *dimensions, *measures)
