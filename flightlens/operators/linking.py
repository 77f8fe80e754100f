"""Link each departure to the same aircraft's previous flight.

A *leg* is an operated flight; among duplicate reports for an aircraft and departure, the lowest id
is used. Its *predecessor* is the aircraft's latest earlier flight within two days; among duplicate
reports, the highest id is used. A predecessor may be cancelled, and its destination need not match
the leg's origin. Flights without a tail number or an airline have no predecessor.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.clock import epoch_minutes_to_timestamp
from flightlens.operators.joins import null_safe_join, split_by_bloom_filter
from flightlens.operators.repeats import operated_flight_id, thin_repeats
from flightlens.operators.selection import (
    Period,
    is_complete,
    filter_min_support,
    filter_known_delays,
)
from flightlens.operators.skew import find_hot_keys_per_key_set, is_broadcastable
from flightlens.operators.timeline import (
    BLOCK_COLUMN,
    MINUTE,
    is_primary_block,
    replicate_to_time_blocks,
    with_scheduled_departure,
)
from flightlens.operators.traffic import AIRPORT_MINUTE_KEYS, with_origin_traffic
from flightlens.schemas import AIRCRAFT_KEYS
from flightlens.sources.scratch import materialize

# Departures two or more full days apart are not linked.
MAX_GAP_MINUTES = 2879

AIRCRAFT_BLOCK = (*AIRCRAFT_KEYS, BLOCK_COLUMN)

# Columns that the wide link tables include for both the leg and its predecessor.
LEG_DETAILS = (
    "origin",
    "airline",
    "dest",
    "diverted",
    "dep_delay_minutes",
    "dep_delay",
    "distance_miles",
    "flight_month",
    "day_of_week",
    "tail_number",
)

LINKED_DELAYS = ("dep_delay", "arr_delay_minutes")

MODELLING_COLUMNS = (
    "flight_id",
    "dep_delay_pre",
    "airline",
    "flight_date",
    "day_of_week",
    "flight_month",
    "distance_miles_pre",
    "dep_delay",
    "origin_yearly_flight_count_pre",
    "origin_yearly_flight_count",
    "rolling_day_flight_count_pre",
    "rolling_day_flight_count",
)


def aircraft_window() -> WindowSpec:
    """Return a window partitioned by aircraft and time block, ordered by departure minute."""
    return Window.partitionBy(*AIRCRAFT_BLOCK).orderBy(MINUTE)


def affected_scope(departures: DataFrame) -> DataFrame:
    """Return the time ranges in which inserting or deleting these flights can change links.

    There is one range per aircraft and time block.
    """
    grouped = replicate_to_time_blocks(departures, look_back=MAX_GAP_MINUTES).groupBy(
        *AIRCRAFT_BLOCK
    )
    return grouped.agg(
        F.min(MINUTE).alias("scope_start"),
        (F.max(MINUTE) + MAX_GAP_MINUTES).alias("scope_end"),
    )


def in_scope(minute: Column, lead: int = 0) -> Column:
    """Check whether a minute is in an ``affected_scope`` range, or at most ``lead`` before it."""
    return minute.between(F.col("scope_start") - lead, F.col("scope_end"))


def rows_in_scope(
    df: DataFrame, scope: DataFrame, minute: Column, lead: int = 0
) -> DataFrame:
    """Filter to rows that are ``in_scope`` for their aircraft and time block, adding its bounds.

    A scope too large to broadcast is applied with a union and a window. Unlike a null-safe join,
    this leaves the rows partitioned by aircraft and block, which saves a downstream shuffle.
    """
    is_in_scope = in_scope(minute, lead)
    if is_broadcastable(scope):
        return null_safe_join(
            df, F.broadcast(scope), AIRCRAFT_BLOCK, "inner", is_in_scope
        )
    candidates, _ = split_by_bloom_filter(df, scope, AIRCRAFT_BLOCK)
    block_window = Window.partitionBy(*AIRCRAFT_BLOCK)
    bounds = {
        name: F.max(name).over(block_window) for name in ("scope_start", "scope_end")
    }
    # Rows from the scope have a null minute, so the filter drops them.
    combined = candidates.unionByName(scope, allowMissingColumns=True)
    return combined.withColumns(bounds).filter(is_in_scope)


def link_previous_flight(
    departures: DataFrame,
    keep: Sequence[str],
    carry: Sequence[str],
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Perform a backward as-of self-join of flights in one shuffle, returning one row per leg.

    Each row has the leg's ``flight_id``, aircraft keys, ``departure_time`` and ``keep`` columns; the
    same for the predecessor, with ``carry`` instead of ``keep`` and the suffix ``_pre``; and the
    ``gap_minutes`` between the departures. Without a predecessor, its columns and the gap are null.
    """
    return _link_legs(
        thin_repeats(departures, [*keep, *carry]), keep, carry, max_gap_minutes
    )


def _link_legs(
    departures: DataFrame,
    keep: Sequence[str],
    carry: Sequence[str],
    max_gap_minutes: int = MAX_GAP_MINUTES,
    scope: DataFrame | None = None,
) -> DataFrame:
    reports = replicate_to_time_blocks(departures, look_back=max_gap_minutes)
    leg_filter = is_primary_block() & (F.col("flight_id") == F.col("leg_id"))
    if scope is not None:
        reports = rows_in_scope(reports, scope, F.col(MINUTE), lead=max_gap_minutes)
        leg_filter &= in_scope(F.col(MINUTE))

    carry = ["flight_id", *(name for name in carry if name not in AIRCRAFT_KEYS)]
    same_minute_window = aircraft_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    preceding_window = aircraft_window().rangeBetween(Window.unboundedPreceding, -1)
    legs = reports.withColumns(
        {
            "leg_id": F.min(operated_flight_id()).over(same_minute_window),
            "previous": F.max(F.struct(MINUTE, *carry)).over(preceding_window),
        }
    ).filter(leg_filter)

    previous_minute = F.col(f"previous.{MINUTE}")
    gap = F.col(MINUTE) - previous_minute
    is_linked = is_complete(AIRCRAFT_KEYS) & (gap <= max_gap_minutes)
    return legs.withColumn("previous", F.when(is_linked, F.col("previous"))).select(
        *dict.fromkeys(["flight_id", *AIRCRAFT_KEYS, *keep]),
        epoch_minutes_to_timestamp(MINUTE).alias("departure_time"),
        epoch_minutes_to_timestamp(previous_minute).alias("departure_time_pre"),
        gap.alias("gap_minutes"),
        *[F.col(f"previous.{name}").alias(f"{name}_pre") for name in carry],
        *[
            F.when(F.isnotnull("previous"), F.col(name)).alias(f"{name}_pre")
            for name in AIRCRAFT_KEYS
        ],
    )


def delay_links(flights: DataFrame) -> DataFrame:
    """Build the narrow link table: each leg's departure delay and both delays of its predecessor."""
    return link_delay_reports(delay_reports(flights))


def delay_reports(flights: DataFrame) -> DataFrame:
    """Select only the reports and columns needed for linking (first step of ``delay_links``)."""
    return thin_repeats(with_scheduled_departure(flights), LINKED_DELAYS)


def link_delay_reports(
    reports: DataFrame, scope: DataFrame | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Link delay reports to their predecessors (second step of ``delay_links``).

    Any ``extra`` columns are included for both flights. Pass an ``affected_scope`` to process only
    the legs within it.
    """
    links = _link_legs(
        reports, ["dep_delay", *extra], [*LINKED_DELAYS, *extra], scope=scope
    )
    return links.select(
        "flight_id",
        *AIRCRAFT_KEYS,
        "departure_time",
        "dep_delay",
        "flight_id_pre",
        "gap_minutes",
        "dep_delay_pre",
        F.col("arr_delay_minutes_pre").alias("arr_delay_pre"),
        *extra,
        *[f"{name}_pre" for name in extra],
    )


def _select_with_previous(
    links: DataFrame, columns: Sequence[str], *extra: Column
) -> DataFrame:
    return links.select(*columns, *[f"{name}_pre" for name in columns], *extra)


def arrival_links(flights: DataFrame) -> DataFrame:
    """Return each leg with its predecessor's details and arrival delay.

    Legs without a valid departure time are included.
    """
    departures = with_scheduled_departure(flights, keep_untimed=True)
    links = link_previous_flight(
        departures, LEG_DETAILS, [*LEG_DETAILS, "arr_delay_minutes"]
    )
    links = links.withColumnsRenamed(
        {"departure_time": "flight_time", "departure_time_pre": "flight_time_pre"}
    )
    arr_delay_pre = F.col("arr_delay_minutes_pre").alias("arr_delay_pre")
    return _select_with_previous(
        links, ["flight_id", "flight_time", *LEG_DETAILS], arr_delay_pre
    )


def traffic_links(
    departures: DataFrame, detail_columns: Sequence[str] = LEG_DETAILS
) -> DataFrame:
    """Link each leg to its predecessor, with origin traffic counts for both.

    Traffic is counted over all ``departures``. Spark cannot prune ``detail_columns``, which must
    include the origin, so pass only the columns needed.
    """
    report_columns = ["flight_date", *detail_columns]
    count_columns = ["origin_yearly_flight_count", "rolling_day_flight_count"]
    hot_tails, hot_minutes = find_hot_keys_per_key_set(
        departures, [["tail_number"], AIRPORT_MINUTE_KEYS], "flight_id"
    )
    deduplicated = thin_repeats(departures, report_columns, crowded=hot_tails)
    reports = with_origin_traffic(deduplicated, among=departures, hot=hot_minutes)
    columns = [*report_columns, *count_columns]
    links = _link_legs(reports, columns, columns)
    return _select_with_previous(
        links, ["flight_id", "flight_date", "departure_time", *columns[1:]]
    )


def build_modelling_set(links: DataFrame, min_rows: int = 30) -> DataFrame:
    """Build the training set for the boosted models from ``traffic_links``.

    Both departure delays must be known, and the airline must have more than ``min_rows`` such
    legs at the airport. Extreme delays are kept because the models are meant to predict them.
    """
    valid_links = filter_known_delays(links, "dep_delay_pre").select(
        *MODELLING_COLUMNS, "origin"
    )
    return filter_min_support(
        materialize(valid_links), ["airline", "origin"], min_rows
    ).drop("origin")


def legs_to_score(
    flights: DataFrame, period: Period, extra: Sequence[str] = ()
) -> DataFrame:
    """Return the ``traffic_links`` that depart in ``period`` and have a known predecessor delay.

    Results match a full-history run, but only the period's years and a few adjacent days are read.
    """
    start_date, end_date = (
        F.lit(d) for d in (date(period.years[0], 1, 1), date(period.years[-1], 12, 31))
    )
    flights_in_range = flights.filter(
        F.col("flight_date").between(F.date_sub(start_date, 3), F.date_add(end_date, 1))
    )
    detail_columns = dict.fromkeys(
        ["airline", "origin", "dep_delay", "distance_miles", *extra]
    )
    links = traffic_links(
        with_scheduled_departure(flights_in_range), list(detail_columns)
    )
    return links.filter(
        period.contains(F.to_date("departure_time")) & F.isnotnull("dep_delay_pre")
    )


def link_quality_audit(flights: DataFrame) -> DataFrame:
    """Count missing and suspect links per airline and year, broken down by reason."""
    links = link_previous_flight(
        with_scheduled_departure(flights),
        keep=["origin", "flight_date"],
        carry=["dest", "flight_date", "cancelled", "diverted"],
    )
    return links.groupBy(
        "airline", F.year("departure_time").alias("departure_year")
    ).agg(
        F.count("*").alias("leg_count"),
        F.count_if(F.isnull("flight_id_pre")).alias("unlinked_count"),
        F.count_if("cancelled_pre").alias("after_cancelled"),
        F.count_if("diverted_pre").alias("after_diverted"),
        F.count_if(F.col("dest_pre") != F.col("origin")).alias("airport_breaks"),
        F.count_if(F.col("flight_date_pre") != F.col("flight_date")).alias(
            "overnight_links"
        ),
    )
