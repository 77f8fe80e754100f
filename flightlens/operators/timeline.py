"""Derive departure times and partition flights into time blocks for window functions.

One airport or tail number can account for a large share of all flights, so no window is
partitioned by such a key alone. Hot keys are first reduced to one or two rows per minute, and all
rows are then assigned to time blocks. This bounds a window partition by the number of minutes in
its block, regardless of skew. Rows near a boundary are replicated to the adjacent block as window
context only, so results match those computed over the full history.
"""

import math
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import clock

MINUTE = "departure_minute"
BLOCK_COLUMN = "time_block"
BLOCK_DAYS = 90

BlockAssigner = Callable[[Column], Column]


def with_scheduled_departure(
    flights: DataFrame, keep_untimed: bool = False
) -> DataFrame:
    """Add the scheduled ``departure_minute``, ``departure_time`` and ``departure_day``.

    Flights without a date or a valid HHMM time are dropped, unless ``keep_untimed`` is set.
    """
    departures = flights.withColumn(
        MINUTE, clock.scheduled_epoch_minutes("flight_date", "crs_dep_time")
    )
    departures = departures.withColumns(
        {
            "departure_time": clock.epoch_minutes_to_timestamp(MINUTE),
            "departure_day": clock.minute_date(MINUTE),
        }
    )
    return departures if keep_untimed else departures.filter(F.isnotnull(MINUTE))


def filter_departure_year(flights: DataFrame, year: int | None) -> DataFrame:
    """Apply ``with_scheduled_departure`` and keep departures in ``year``, or all years if None."""
    if year is None:
        return with_scheduled_departure(flights)
    # A time of 2400 on December 31 rolls into the next year. This filter is pushed down to the scan.
    date_filter = F.col("flight_date").between(
        date(year - 1, 12, 31), date(year, 12, 31)
    )
    return with_scheduled_departure(flights.filter(date_filter)).filter(
        F.year("departure_day") == year
    )


def fixed_block(minute: Column) -> Column:
    """Assign an epoch minute to a fixed-size block of ``BLOCK_DAYS`` days."""
    return F.floor(minute / (BLOCK_DAYS * clock.MINUTES_PER_DAY)).cast("int")


def prune_to_blocks(
    flights: DataFrame, blocks: Collection[int], look_back: int
) -> DataFrame:
    """Keep the flights in the given fixed blocks and their lookback, using predicate pushdown."""
    # Add one day, because a time of 2400 rolls over to the next date.
    look_back_days = math.ceil(look_back / clock.MINUTES_PER_DAY) + 1
    start_days = [
        block * BLOCK_DAYS - look_back_days
        for block in sorted(blocks)
        if block - 1 not in blocks
    ]
    end_days = [
        (block + 1) * BLOCK_DAYS - 1
        for block in sorted(blocks)
        if block + 1 not in blocks
    ]
    date_filters = [
        F.col("flight_date").between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        )
        for bounds in zip(start_days, end_days, strict=True)
    ]
    return flights.filter(reduce(or_, date_filters, F.lit(False)))


def year_block(minute: Column) -> Column:
    """Assign an epoch minute to its calendar year block."""
    return F.year(clock.minute_date(minute))


def replicate_to_time_blocks(
    df: DataFrame,
    look_back: int,
    look_ahead: int = 0,
    assign_block: BlockAssigner = fixed_block,
) -> DataFrame:
    """Replicate each row to every ``time_block`` whose window frames can include it.

    ``look_back`` and ``look_ahead`` are the window frame bounds, in minutes.
    """
    minute = F.col(MINUTE)
    blocks = F.sequence(
        assign_block(minute - look_ahead), assign_block(minute + look_back)
    )
    return df.withColumn(BLOCK_COLUMN, F.explode_outer(blocks))


def is_primary_block(assign_block: BlockAssigner = fixed_block) -> Column:
    """Check whether a row from ``replicate_to_time_blocks`` is the original, not a replica."""
    return F.col(BLOCK_COLUMN).eqNullSafe(assign_block(F.col(MINUTE)))
