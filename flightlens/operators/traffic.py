"""Airport congestion: how many flights leave an airport around each departure."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTES_PER_DAY
from flightlens.functions.delays import is_late
from flightlens.operators.ordered import with_quantile_bands
from flightlens.operators.skew import find_hot_keys, join_salted
from flightlens.operators.timeline import (
    BLOCK_COLUMN,
    MINUTE,
    filter_departure_year,
    is_primary_block,
    replicate_to_time_blocks,
    year_block,
)
from flightlens.sources.scratch import materialize

AIRPORT_MINUTE_KEYS = (MINUTE, "origin")


def aggregate_traffic_by_minute(
    timed: DataFrame, *aggregates: Column, days: int = 1
) -> DataFrame:
    """One row per origin and minute, with its ``departures``, any further aggregates, and:

    - ``origin_yearly_flight_count``: the origin's departures in that calendar year;
    - ``rolling_day_flight_count``: those at most ``days`` before or after, the minute included;
    - ``past_day_flight_count``: those at most ``days`` before, the minute excluded.

    Sliding counts are differences of running sums. A sliding frame would be summed afresh for
    every row.
    """
    reach = days * MINUTES_PER_DAY
    minutes = timed.groupBy(MINUTE, "origin").agg(
        F.count("*").alias("departures"), *aggregates
    )
    airport_year = Window.partitionBy("origin", BLOCK_COLUMN).orderBy(MINUTE)
    whole_year = airport_year.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    own = is_primary_block(year_block)

    def up_to(offset: int) -> Column:
        frame = airport_year.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("departures").over(frame))

    counts = {
        "origin_yearly_flight_count": F.sum(F.when(own, F.col("departures"))).over(
            whole_year
        ),
        "rolling_day_flight_count": up_to(reach) - up_to(-reach - 1),
        "past_day_flight_count": up_to(-1) - up_to(-reach - 1),
    }
    blocked = replicate_to_time_blocks(minutes, reach, reach, year_block)
    return blocked.withColumns(counts).filter(own).drop(BLOCK_COLUMN)


def with_origin_traffic(
    timed: DataFrame,
    days: int = 1,
    among: DataFrame | None = None,
    hot: list[Row] | None = None,
) -> DataFrame:
    """Add the three counts of ``traffic_by_minute`` to each flight. Null origins are one airport.

    The counts are of the flights themselves, or of a larger set that they are ``among``. A caller
    that already has the ``hot_keys`` among the ``AIRPORT_MINUTE``s passes them as ``hot``.
    """
    counted = timed if among is None else among
    traffic = aggregate_traffic_by_minute(counted, days=days).drop("departures")
    hot = (
        find_hot_keys(counted, AIRPORT_MINUTE_KEYS, "flight_id") if hot is None else hot
    )
    return join_salted(timed, traffic, AIRPORT_MINUTE_KEYS, "left", hot, "flight_id")


def clean_flights(flights: DataFrame, year: int | None = 2018) -> DataFrame:
    """A year's departures, cancelled ones too, with their time and their airport's traffic.

    The year is selected first, so the counts don't see its neighbours. None takes all years.
    """
    timed = filter_departure_year(flights, year)
    clock_text = F.lpad(F.col("crs_dep_time").cast("string"), 4, "0")
    return with_origin_traffic(timed).withColumn("dept_string", clock_text)


def compute_congestion_delay_profile(timed: DataFrame, bands: int = 5) -> DataFrame:
    """Departure delay per airport in ``bands`` equal shares of its flights, from quiet to busy."""
    minutes = aggregate_traffic_by_minute(
        timed.filter(F.isnotnull("origin")),
        F.count("dep_delay").alias("known"),
        F.sum("dep_delay").alias("delay"),
        F.count_if(is_late("dep_delay")).alias("late"),
    )
    levels = minutes.groupBy(
        "origin", F.col("rolling_day_flight_count").alias("traffic")
    ).agg(
        *[F.sum(name).alias(name) for name in ("departures", "known", "delay", "late")]
    )
    banded = with_quantile_bands(
        materialize(levels), ["origin"], "traffic", "departures", bands
    )
    return banded.groupBy("origin", F.col("band").alias("traffic_band")).agg(
        F.sum("departures").alias("flight_count"),
        F.min("traffic").alias("min_traffic"),
        F.max("traffic").alias("max_traffic"),
        F.try_divide(F.sum("delay"), F.sum("known")).alias("mean_dep_delay"),
        F.try_divide(F.sum("late"), F.sum("known")).alias("late_share"),
    )
