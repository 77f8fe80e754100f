"""Incremental refresh of stored tables from a ``RevisionJournal``.

Each table commits its new rows atomically with the last applied change number. An interrupted
refresh leaves the table unchanged, and repeating a completed refresh is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.incremental.links import LinkTable
from flightlens.incremental.revisions import SIGN_COL, RevisionJournal, active_revisions
from flightlens.operators.airports import AIRPORT_AIRLINE, airport_totals
from flightlens.operators.linking import affected_scope
from flightlens.operators.selection import drop_incomplete
from flightlens.operators.timeline import with_scheduled_departure
from flightlens.sources.imports import STORED_YEAR, with_stored_year
from flightlens.sources.scratch import cached
from flightlens.sources.tables import (
    TOMBSTONE_COLUMN,
    CommitMarker,
    PatchedTable,
    Table,
)


def apply_deltas_to_totals(
    table: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    mark: CommitMarker,
) -> None:
    """Add signed ``deltas`` to stored totals, deleting keys whose ``count_cols`` drop to zero."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    has_positive_count = sum(map(F.col, count_cols)) > 0
    table.merge(
        deltas, lambda df: df.groupBy(*keys).agg(*sums).filter(has_positive_count), mark
    )


def _pending_changes(table: Table, journal: RevisionJournal) -> DataFrame | None:
    last_applied = table.mark() or 0
    return (
        journal.changes_after(last_applied)
        if last_applied < journal.last_change
        else None
    )


def revised_flights_table(spark: SparkSession, path: str) -> PatchedTable:
    """Return a flight table partitioned by year, where revisions write only the changed rows."""
    return PatchedTable(
        spark, path, partition_by=STORED_YEAR, key=["flight_id"], gather=False
    )


def store_flights(
    table: PatchedTable, flights: DataFrame, mark: CommitMarker = None
) -> None:
    """Overwrite a ``revised_flights_table`` with ``flights``."""
    table.replace(with_stored_year(flights), mark=mark)


def refresh_flights(table: PatchedTable, journal: RevisionJournal) -> None:
    """Delete revised flights from their old year partitions and upsert their new versions."""
    if (changes := _pending_changes(table, journal)) is None:
        return
    upserts = with_stored_year(active_revisions(changes)).withColumn(
        TOMBSTONE_COLUMN, F.lit(False)
    )
    retractions = with_stored_year(changes.filter(F.col(SIGN_COL) < 0))
    deletes = retractions.select(
        "flight_id", STORED_YEAR, F.lit(True).alias(TOMBSTONE_COLUMN)
    )
    table.patch(
        upserts.unionByName(deletes, allowMissingColumns=True), journal.last_change
    )


def refresh_links(table: LinkTable, journal: RevisionJournal) -> None:
    """Recompute links around each revised flight's departure, for its old and new aircraft."""
    if (changes := _pending_changes(table, journal)) is None:
        return
    with cached(
        affected_scope(with_scheduled_departure(changes.filter(F.col(SIGN_COL) != 0)))
    ) as scope:
        table.repair(journal.current_flights(), scope, journal.last_change)


def store_airport_totals(
    table: Table, flights: DataFrame, mark: CommitMarker = None
) -> None:
    """Overwrite a table with the ``airport_totals`` of ``flights``."""
    table.replace(drop_incomplete(airport_totals(flights), AIRPORT_AIRLINE), mark=mark)


def refresh_airport_totals(table: Table, journal: RevisionJournal) -> None:
    """Subtract the old versions of revised flights from stored totals and add the new versions.

    Delays are summed in whole minutes, so repeated refreshes don't accumulate rounding error.
    """
    if (changes := _pending_changes(table, journal)) is None:
        return
    deltas = drop_incomplete(
        airport_totals(changes, weight=F.col(SIGN_COL)), AIRPORT_AIRLINE
    )
    count_cols = ["departure_count", "arrival_count"]
    apply_deltas_to_totals(
        table, deltas, AIRPORT_AIRLINE, count_cols, journal.last_change
    )
