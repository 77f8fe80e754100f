"""Deduplicate flight report revisions and record their effects in a changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.joins import split_by_bloom_filter, bloom_anti_join
from flightlens.schemas import FLIGHT_UPDATES, FLIGHTS
from flightlens.sources.scratch import cached
from flightlens.sources.tables import Table

CHANGE_NUMBER_COL = "change_number"
APPLIED_UPDATE_ID_COL = "applied_update_id"

# +1 for the flight version that a change inserts, -1 for the version it retracts, and 0 for a
# withdrawal, which inserts nothing but must be retained as a tombstone.
SIGN_COL = "sign"


def _version() -> Column:
    return F.struct("revised_at", "update_id")


def latest_revisions(updates: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each flight's latest update by ``revised_at``, breaking ties by highest ``update_id``.

    Named ``aggregates`` are computed over all of a flight's updates and added as columns, replacing
    any column of the same name.
    """
    columns = [
        name for name in updates.columns if name not in ("flight_id", *aggregates)
    ]
    latest = updates.groupBy("flight_id").agg(
        F.max_by(F.struct(*columns), _version()).alias("latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select("flight_id", "latest.*", *aggregates)


def active_revisions(entries: DataFrame) -> DataFrame:
    """Return each flight's latest version in the journal entries, excluding withdrawn flights."""
    latest = latest_revisions(entries.filter(F.col(SIGN_COL) >= 0)).filter(
        F.col(SIGN_COL) > 0
    )
    return latest.select(
        *FLIGHTS.names, F.col("update_id").alias(APPLIED_UPDATE_ID_COL)
    )


class RevisionJournal:
    """A sequentially numbered changelog of revisions to a flight table.

    Only updates newer than a flight's current version are recorded, so updates can arrive out of
    order, in any batches and more than once. A derived table stores the last change number it has
    applied and passes it to ``changes_after`` to catch up.

    ``flights`` is the base snapshot and supplies the flights that were never revised. A change
    retracts the versions that were current when it was recorded, so a table derived from a
    different snapshot must be rebuilt.
    """

    def __init__(self, flights: DataFrame, path: str):
        self._flights = flights.select(FLIGHTS.names)
        self._entries = Table(
            flights.sparkSession, path, partition_by=CHANGE_NUMBER_COL, gather=False
        )

    @property
    def last_change(self) -> int:
        """The latest change number, or 0 if the journal is empty."""
        return self._entries.mark() or 0

    def changes_after(self, change_num: int) -> DataFrame:
        """Return all entries after ``change_num``. ``sign`` distinguishes old and new versions."""
        return self._entries.read(range(change_num + 1, self.last_change + 1))

    def current_flights(self) -> DataFrame:
        """Return the flights with all recorded revisions applied."""
        return self.flights_after(self.last_change)

    def flights_after(self, change_num: int) -> DataFrame:
        """Return the flights as of ``change_num`` (inclusive), with their ``applied_update_id``."""
        unrevised = self._flights.withColumn(
            APPLIED_UPDATE_ID_COL, F.lit(None).cast("long")
        )
        if not change_num:
            return unrevised
        entries = self._entries.read(range(1, change_num + 1))
        unrevised = bloom_anti_join(unrevised, entries, ["flight_id"])
        return unrevised.unionByName(active_revisions(entries))

    def record(self, updates: DataFrame) -> None:
        """Record the updates that supersede their flights' current versions as a single change."""
        latest = latest_revisions(updates.select(FLIGHT_UPDATES.names))
        if self.last_change:
            stored = (
                self._entries.read()
                .groupBy("flight_id")
                .agg(F.max(_version()).alias("known"))
            )
            latest = latest.join(stored, "flight_id", "left")
            latest = latest.filter(
                F.isnull("known") | (_version() > F.col("known"))
            ).drop("known")
        with cached(latest):
            min_id, max_id = latest.agg(F.min("flight_id"), F.max("flight_id")).first()
            if min_id is None:
                return
            incoming = latest.withColumn(
                SIGN_COL, F.when(F.col("withdrawn"), 0).otherwise(1)
            )
            # Ids are assigned in load order, so this range filter skips most old files.
            in_range = self.current_flights().filter(
                F.col("flight_id").between(min_id, max_id)
            )
            candidates, _ = split_by_bloom_filter(in_range, latest, ["flight_id"])
            # Spark would push a semi join below the Bloom filter. An inner join is safe because
            # `latest` has one row per flight.
            superseded = candidates.join(latest.select("flight_id"), "flight_id")
            retractions = superseded.withColumn(SIGN_COL, F.lit(-1)).drop(
                APPLIED_UPDATE_ID_COL
            )
            entries = incoming.unionByName(retractions, allowMissingColumns=True)
            change_num = self.last_change + 1
            self._entries.append(
                entries.withColumn(CHANGE_NUMBER_COL, F.lit(change_num)),
                mark=change_num,
            )
