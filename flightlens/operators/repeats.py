"""Reduce data skew from tail numbers with far more records than one aircraft could produce.

Placeholders such as ``UNKNOWN``, null tail numbers and repeatedly ingested records can account
for a large share of a table. A real aircraft flies only a few thousand legs a year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightlens.operators.skew import HOT_KEY_ROWS, find_hot_keys
from flightlens.operators.timeline import MINUTE
from flightlens.schemas import AIRCRAFT_KEYS


def operated_flight_id() -> Column:
    """Return ``flight_id`` when ``cancelled`` is false, and null otherwise."""
    return F.when(~F.col("cancelled"), F.col("flight_id"))


def thin_repeats(
    timed: DataFrame,
    columns: Sequence[str],
    min_reports: int = HOT_KEY_ROWS,
    crowded: list[Row] | None = None,
) -> DataFrame:
    """Drop redundant duplicate records for hot tail numbers.

    Links and chains need only two records per aircraft and minute: the operated record with the
    lowest id, and the record with the highest id. Hot tail numbers are pre-aggregated to these
    before any shuffle; other records would not benefit and pass through unchanged. Pass
    ``crowded`` to reuse an existing ``find_hot_keys`` result for the tail numbers.

    Returns the flight id, aircraft keys, departure minute, cancellation status and ``columns``.
    """
    timed = timed.select(
        *dict.fromkeys(["flight_id", *AIRCRAFT_KEYS, MINUTE, "cancelled", *columns])
    )
    if crowded is None:
        crowded = find_hot_keys(timed, ["tail_number"], "flight_id", min_reports)
    hot_tails = [key.tail_number for key in crowded]
    if not hot_tails:
        return timed
    is_non_null_hot_tail = F.col("tail_number").isin(
        [tail for tail in hot_tails if tail is not None]
    )
    is_hot_tail = F.when(F.isnull("tail_number"), None in hot_tails).otherwise(
        is_non_null_hot_tail
    )
    record = F.struct(*timed.columns)
    boundary_records = F.array(
        F.min_by(record, operated_flight_id()), F.max_by(record, "flight_id")
    )
    deduped = (
        timed.filter(is_hot_tail)
        .groupBy(MINUTE, *AIRCRAFT_KEYS)
        .agg(F.array_distinct(F.array_compact(boundary_records)).alias("reports"))
        .select(F.inline("reports"))
    )
    return timed.filter(~is_hot_tail).unionByName(deduped)
