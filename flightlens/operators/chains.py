"""Chains of consecutive legs flown by one aircraft: rotations and delay cascades.

Chains have unbounded length, so they are built in two steps. Legs are first split into *segments*
within each time block. The boundary segments, at most two per block, are then merged across the
aircraft's blocks. No task has to hold all legs of an aircraft or a chain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import epoch_minutes_to_timestamp
from flightlens.functions.delays import is_late
from flightlens.operators.linking import (
    AIRCRAFT_BLOCK,
    MAX_GAP_MINUTES,
    aircraft_window,
)
from flightlens.operators.repeats import thin_repeats
from flightlens.operators.selection import drop_incomplete, operated_flights
from flightlens.operators.timeline import (
    BLOCK_COLUMN,
    MINUTE,
    is_primary_block,
    replicate_to_time_blocks,
    with_scheduled_departure,
)
from flightlens.schemas import AIRCRAFT_KEYS
from flightlens.sources.scratch import materialize

_SEGMENT_KEYS = [*AIRCRAFT_BLOCK, "segment"]
_CHAIN_KEYS = [*AIRCRAFT_KEYS, "inner_block", "chain"]


def _previous(name: str) -> Column:
    return F.lag(name).over(aircraft_window())


def _segment_legs(
    flights: DataFrame, columns: Sequence[str], continues: Column
) -> DataFrame:
    """Assign each leg a ``segment`` number in its block. Segment 0 continues an earlier block."""
    operated = with_scheduled_departure(
        drop_incomplete(operated_flights(flights), AIRCRAFT_KEYS)
    )
    same_minute_window = aircraft_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    continues_chain = (F.col(MINUTE) - _previous(MINUTE) <= MAX_GAP_MINUTES) & continues
    running_window = aircraft_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        replicate_to_time_blocks(
            thin_repeats(operated, columns), look_back=MAX_GAP_MINUTES
        )
        .withColumn("leg_id", F.min("flight_id").over(same_minute_window))
        .filter(F.col("flight_id") == F.col("leg_id"))
        .withColumn("starts", ~F.coalesce(continues_chain, F.lit(False)))
        .filter(is_primary_block())
        .withColumn("segment", F.count_if("starts").over(running_window))
    )


def _assign_chain_keys(segments: DataFrame) -> DataFrame:
    """Add the ``_CHAIN_KEYS`` columns, which identify the chain each segment belongs to."""
    segment = F.col("segment")
    last_segment = F.max(segment).over(Window.partitionBy(*AIRCRAFT_BLOCK))
    inner_block = F.when((segment > 0) & (segment < last_segment), F.col(BLOCK_COLUMN))
    running_window = Window.partitionBy(*AIRCRAFT_KEYS, "inner_block").orderBy(
        BLOCK_COLUMN, segment
    )
    keyed_segments = segments.withColumn("inner_block", inner_block)
    return keyed_segments.withColumn(
        "chain", F.count_if(segment > 0).over(running_window)
    )


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Return one summary row per rotation.

    In a rotation, each leg departs from the previous leg's destination within two days.
    """
    legs = _segment_legs(
        flights,
        ["origin", "dest", "dep_delay", "dep_delay_minutes"],
        continues=F.col("origin") == _previous("dest"),
    )
    segments = legs.groupBy(_SEGMENT_KEYS).agg(
        F.min(F.struct(MINUTE, "flight_id", "origin")).alias("first"),
        F.max(F.struct(MINUTE, "dest")).alias("last"),
        F.count("*").alias("legs"),
        F.count_if(is_late("dep_delay")).alias("late_legs"),
        F.sum("dep_delay_minutes").alias("delay"),
    )
    rotations = _assign_chain_keys(segments).groupBy(_CHAIN_KEYS)
    first_leg = F.min("first")
    last_leg = F.max("last")
    aggregations = {
        "start_time": epoch_minutes_to_timestamp(first_leg[MINUTE]),
        "end_time": epoch_minutes_to_timestamp(last_leg[MINUTE]),
        "first_origin": first_leg["origin"],
        "last_dest": last_leg["dest"],
        "leg_count": F.sum("legs"),
        "late_count": F.sum("late_legs"),
        "total_delay_minutes": F.zeroifnull(F.sum("delay")),
    }
    return rotations.agg(
        first_leg["flight_id"].alias("first_flight_id"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    ).select("first_flight_id", *AIRCRAFT_KEYS, *aggregations)


def delay_cascades(flights: DataFrame) -> DataFrame:
    """Return each late leg with its cascade root, the first in its run of consecutive late legs."""
    legs = _segment_legs(
        flights,
        ["origin", "dep_delay"],
        continues=is_late("dep_delay") & is_late(_previous("dep_delay")),
    )
    detail_columns = [MINUTE, "flight_id", "origin", "dep_delay"]
    late_legs = materialize(
        legs.filter(is_late("dep_delay")).select(*_SEGMENT_KEYS, *detail_columns)
    )
    segments = late_legs.groupBy(_SEGMENT_KEYS).agg(
        F.min(F.struct(*detail_columns)).alias("first"), F.count("*").alias("legs")
    )
    running_window = Window.partitionBy(_CHAIN_KEYS).orderBy(BLOCK_COLUMN)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cascade_segments = _assign_chain_keys(segments).select(
        *_SEGMENT_KEYS,
        F.first("first").over(running_window).alias("root"),
        (F.sum("legs").over(running_window) - F.col("legs")).alias("earlier_legs"),
        F.sum("legs").over(full_window).alias("cascade_length"),
    )
    position = (
        F.row_number().over(Window.partitionBy(_SEGMENT_KEYS).orderBy(MINUTE)) - 1
    )
    return late_legs.join(cascade_segments.hint("merge"), _SEGMENT_KEYS).select(
        "flight_id",
        "origin",
        "dep_delay",
        F.col("root.flight_id").alias("root_flight_id"),
        F.col("root.origin").alias("root_origin"),
        F.col("root.dep_delay").alias("root_dep_delay"),
        (F.col("earlier_legs") + position).alias("legs_from_root"),
        "cascade_length",
    )


def cascade_sources(cascades: DataFrame) -> DataFrame:
    """Aggregate propagated delay by the cascade's source airport and the affected airport."""
    airport_pairs = (
        cascades.filter(F.col("legs_from_root") > 0)
        .withColumnsRenamed(
            {"root_origin": "source_airport", "origin": "affected_airport"}
        )
        .groupBy("source_airport", "affected_airport")
        .agg(
            F.count_distinct("root_flight_id").alias("cascade_count"),
            F.count("*").alias("knock_on_legs"),
            F.sum("dep_delay").alias("knock_on_minutes"),
        )
    )
    source_total = F.sum("knock_on_minutes").over(Window.partitionBy("source_airport"))
    return airport_pairs.withColumn(
        "source_share", F.col("knock_on_minutes") / source_total
    )
