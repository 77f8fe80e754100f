"""Count scheduled and missed connections without joining arrivals to departures.

At a hub, the number of arrival-departure pairs is quadratic in traffic. Instead, departures are
pre-aggregated per airline and airport, grouped by day and sorted by scheduled minute. Each arrival
is replicated to the one or two days its layover window overlaps. Each layover band is then a
contiguous range of departures, and prefix sums give its offered and missed connection counts.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import MINUTES_PER_DAY, minute_of_day
from flightlens.operators.selection import (
    drop_incomplete,
    first_per_key,
    is_complete,
    operated_flights,
)
from flightlens.operators.timeline import MINUTE, with_scheduled_departure
from flightlens.schemas import AIRCRAFT_KEYS
from flightlens.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum connection time, which is also the width of a layover band.
TRANSFER_MINUTES = 30
LAYOVER_BANDS = 7

# Times are local, so a westbound flight's arrival can precede its departure by up to this much.
_CLOCK_SHIFT_MINUTES = 120

_STATION_KEYS = ["airport", "airline"]
_STATION_DAY_KEYS = [*_STATION_KEYS, "day"]


def _prepare_legs(flights: DataFrame) -> DataFrame:
    operated = drop_incomplete(
        operated_flights(with_scheduled_departure(flights)), ["airline"]
    )
    detail_columns = [
        "origin",
        "dest",
        "crs_arr_time",
        "dep_delay",
        "arr_delay_minutes",
    ]
    min_arrival = F.col(MINUTE) - _CLOCK_SHIFT_MINUTES
    arrival = min_arrival + F.pmod(
        minute_of_day("crs_arr_time") - min_arrival, MINUTES_PER_DAY
    )
    legs = first_per_key(operated, [MINUTE, *AIRCRAFT_KEYS], detail_columns)
    return legs.withColumn("arrival", arrival).drop(
        "flight_id", "tail_number", "crs_arr_time"
    )


def _count_legs_by_minute(
    legs: DataFrame, airport_col: str, minute_col: str, delay_col: str, inbound: bool
) -> DataFrame:
    """Count legs by station, departure day, and scheduled and actual minute offset in that day."""
    offsets = (
        (TRANSFER_MINUTES, TRANSFER_MINUTES * (LAYOVER_BANDS + 1) - 1)
        if inbound
        else (0, 0)
    )
    days = F.sequence(
        *[F.floor((F.col(minute_col) + offset) / MINUTES_PER_DAY) for offset in offsets]
    )
    scheduled = (F.col(minute_col) - F.col("day") * MINUTES_PER_DAY).cast("int")
    exploded = drop_incomplete(legs, [airport_col, minute_col, delay_col]).withColumn(
        "day", F.explode(days)
    )
    grouped = exploded.groupBy(
        F.col(airport_col).alias("airport"),
        "airline",
        "day",
        scheduled.alias("scheduled"),
        (scheduled + F.col(delay_col)).alias("actual"),
    )
    return grouped.agg(F.count("*").alias("legs")).withColumn("inbound", F.lit(inbound))


def _group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group in a table sorted by ``keys``."""
    is_start = np.arange(len(table)) == 0
    for key in keys:
        column = table[key].combine_chunks()
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _count_missed_departures(
    departure_times: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    ready_times: np.ndarray,
) -> np.ndarray:
    """Sum the ``weights`` of departures before each arrival's ready time, per range in ``bounds``.

    Time ranks are compared bit by bit, as in a wavelet matrix: departures are stably partitioned on
    each bit, and the bounds are remapped to those whose rank prefix still matches the arrival's.
    """
    times, ranks = np.unique(departure_times, return_inverse=True)
    ready_ranks = np.searchsorted(times, ready_times)
    totals = np.zeros_like(bounds)
    for bit in reversed(range(len(times).bit_length())):
        zero_mask = ranks >> bit & 1 == 0
        ready_bit_set = ready_ranks >> bit & 1 == 1
        totals += _prefix_sums(weights * zero_mask)[bounds] * ready_bit_set
        zeros_before = _prefix_sums(zero_mask)[bounds]
        bounds = np.where(
            ready_bit_set, zero_mask.sum() + bounds - zeros_before, zeros_before
        )
        permutation = np.argsort(~zero_mask, kind="stable")
        ranks = ranks[permutation]
        weights = weights[permutation]
    return np.diff(totals, axis=0)


def _count_daily_connections(leg_counts: pa.Table) -> pa.Table:
    """Count offered and missed connections per station and band. Requires complete, sorted days."""
    scheduled, actual, weights, inbound = (
        leg_counts[name].to_numpy()
        for name in ("scheduled", "actual", "legs", "inbound")
    )
    day_offsets = (
        np.cumsum(_group_start_mask(leg_counts, _STATION_DAY_KEYS)) * MINUTES_PER_DAY
    )
    layovers = TRANSFER_MINUTES * np.arange(1, LAYOVER_BANDS + 2)[:, None]
    band_edges = day_offsets[inbound] + np.clip(
        scheduled[inbound] + layovers, 0, MINUTES_PER_DAY
    )
    bounds = np.searchsorted((day_offsets + scheduled)[~inbound], band_edges)
    ready_times = actual[inbound] + TRANSFER_MINUTES

    counts = np.zeros((2, LAYOVER_BANDS, len(leg_counts)), np.int64)
    counts[0][:, inbound] = np.diff(_prefix_sums(weights[~inbound])[bounds], axis=0)
    counts[1][:, inbound] = _count_missed_departures(
        actual[~inbound], weights[~inbound], bounds, ready_times
    )
    station_starts = np.flatnonzero(_group_start_mask(leg_counts, _STATION_KEYS))
    offered, missed = np.add.reduceat(counts * weights, station_starts, axis=2)
    bands, stations = nonzero_idx = np.nonzero(offered)
    keys = {
        key: leg_counts[key].take(station_starts[stations]) for key in _STATION_KEYS
    }
    return pa.table(
        {
            **keys,
            "band": bands + 1,
            "offered": offered[nonzero_idx],
            "missed": missed[nonzero_idx],
        }
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``_count_daily_connections`` to a sorted partition.

    Only the last day seen is buffered, since it may continue in the next batch.
    """
    buffered = []
    for batch in batches:
        leg_counts = pa.Table.from_batches([*buffered, batch])
        if last_day_start := np.flatnonzero(
            _group_start_mask(leg_counts, _STATION_DAY_KEYS)
        )[-1]:
            yield from _count_daily_connections(
                leg_counts[:last_day_start]
            ).to_batches()
        buffered = leg_counts[last_day_start:].to_batches()
    if buffered:
        yield from _count_daily_connections(
            pa.Table.from_batches(buffered)
        ).to_batches()


def _count_all_connections(legs: DataFrame) -> DataFrame:
    departures = _count_legs_by_minute(
        legs, "origin", MINUTE, "dep_delay", inbound=False
    )
    arrivals = _count_legs_by_minute(
        legs, "dest", "arrival", "arr_delay_minutes", inbound=True
    )
    partitioned = departures.unionByName(arrivals).repartition(*_STATION_DAY_KEYS)
    return partitioned.sortWithinPartitions(*_STATION_DAY_KEYS, "scheduled").mapInArrow(
        _count_batches,
        "airport string, airline string, band long, offered long, missed long",
    )


def _counts_struct(band: Column, offered: Column, missed: Column) -> Column:
    return F.struct(
        band.alias("band"), offered.alias("offered"), missed.alias("missed")
    )


def _self_connection_corrections(legs: DataFrame) -> DataFrame:
    """Return negative counts that cancel out legs counted as connecting to themselves.

    Local times can cause this when a leg has the same origin and destination.
    """
    layover = F.col(MINUTE) - F.col("arrival")
    is_missed = (
        layover + F.col("dep_delay") - F.col("arr_delay_minutes") < TRANSFER_MINUTES
    )
    correction = _counts_struct(
        F.floor(layover / TRANSFER_MINUTES), F.lit(-1), -is_missed.cast("long")
    )
    has_timings = is_complete(["arrival", "dep_delay", "arr_delay_minutes"])
    round_trips = legs.filter(has_timings & (F.col("origin") == F.col("dest")))
    return round_trips.select("origin", "airline", F.inline(F.array(correction)))


def missed_connections(flights: DataFrame) -> DataFrame:
    """Count offered and missed connections per airport, airline and 30-minute layover band.

    A connection is any arrival and departure of the same airline, scheduled 30 to 239 minutes apart
    and both with a known delay. It is missed if the actual layover is under 30 minutes.
    """
    legs = materialize(_prepare_legs(flights))
    layover_band = (F.col("band") * TRANSFER_MINUTES).cast("int").alias("layover_band")
    return (
        _count_all_connections(legs)
        .union(_self_connection_corrections(legs))
        .filter(F.col("band").between(1, LAYOVER_BANDS))
        .groupBy("airport", "airline", layover_band)
        .agg(
            F.sum("offered").alias("connection_count"),
            F.sum("missed").alias("missed_count"),
        )
        .filter(F.col("connection_count") > 0)
        .withColumn("missed_share", F.col("missed_count") / F.col("connection_count"))
    )
