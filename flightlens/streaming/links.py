"""Maintain flight links and transition probabilities, handling late and duplicate reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.incremental.links import join_scope, with_time_block
from flightlens.operators.joins import null_safe_join
from flightlens.operators.linking import (
    LINKED_DELAYS,
    affected_scope,
    delay_reports,
    link_delay_reports,
)
from flightlens.operators.propagation import (
    TRANSITION,
    transition_counts,
    transition_matrix,
)
from flightlens.operators.repeats import thin_repeats
from flightlens.operators.timeline import (
    BLOCK_COLUMN,
    MINUTE,
    fixed_block,
    with_scheduled_departure,
)
from flightlens.schemas import AIRCRAFT_KEYS
from flightlens.sources.scratch import cached
from flightlens.sources.tables import Table
from flightlens.streaming.base import BATCH, MergeJob

_DEPARTURE_KEYS = ["departure_time", *AIRCRAFT_KEYS, BLOCK_COLUMN]


def _get_latest_versions(links: DataFrame) -> DataFrame:
    value_cols = [name for name in links.columns if name not in _DEPARTURE_KEYS]
    latest = links.groupBy(_DEPARTURE_KEYS).agg(
        *[F.max_by(c, BATCH).alias(c) for c in value_cols]
    )
    return latest.select(links.columns)


class FlightLinks(MergeJob):
    """Incrementally maintains the ``delay_links`` of all reports received so far.

    Each batch recomputes links for its aircraft around the times of its reports. Reports are
    append-only, so a link changes only when its leg or its predecessor is new, and only those links
    are written. They supersede earlier versions for the same departure, which are removed when the
    time block is next compacted.
    """

    INPUTS = (
        "flight_id",
        *AIRCRAFT_KEYS,
        "flight_date",
        "crs_dep_time",
        "cancelled",
        *LINKED_DELAYS,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reports = Table(spark, f"{folder}/reports", partition_by=BLOCK_COLUMN)
        self._links = Table(spark, f"{folder}/links", partition_by=BLOCK_COLUMN)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if not self._reports.has_applied(batch_id):
            metadata_cols = {
                BATCH: F.lit(batch_id).cast("long"),
                BLOCK_COLUMN: fixed_block(F.col(MINUTE)),
            }
            prune_duplicates = partial(
                thin_repeats, columns=[*LINKED_DELAYS, *metadata_cols]
            )
            self._reports.append(
                delay_reports(batch).withColumns(metadata_cols),
                batch_id,
                compact=prune_duplicates,
            )
        if self._links.has_applied(batch_id):
            return
        with cached(affected_scope(with_scheduled_departure(batch))) as scope:
            blocks = self._reports.partitions_of(scope)
            candidate_reports = self._reports.read(
                {*blocks, *(block - 1 for block in blocks)}
            )
            links = link_delay_reports(candidate_reports, scope, extra=[BATCH])
            links = links.withColumn(BATCH, F.greatest(BATCH, f"{BATCH}_pre"))
            changed_links = links.filter(F.col(BATCH) == batch_id).drop(f"{BATCH}_pre")
            self.store_changes(with_time_block(changed_links), scope, batch_id)

    def store_changes(
        self, changed_links: DataFrame, scope: DataFrame, batch_id: int
    ) -> None:
        """Append a batch's new and updated links, all of which fall within ``scope``."""
        self._links.append(changed_links, batch_id, compact=_get_latest_versions)

    def result(self) -> DataFrame:
        """Return the latest link for each leg."""
        return _get_latest_versions(self._links.read()).drop(BATCH, BLOCK_COLUMN)


class TransitionMatrix(FlightLinks):
    """Maintains both the links and the transition matrix of all reports received so far.

    Transition counts are incremented for each changed link and decremented for the version it
    supersedes. This also retracts a pair when a late report falls between its two legs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._matrix = Table(spark, f"{folder}/matrix")

    def store_changes(
        self, changed_links: DataFrame, scope: DataFrame, batch_id: int
    ) -> None:
        # Update the matrix first, while the stored links still match its counts.
        with cached(changed_links):
            if not self._matrix.has_applied(batch_id):
                self._matrix.replace(
                    self._recounted(changed_links, scope), mark=batch_id
                )
            super().store_changes(changed_links, scope, batch_id)

    def _recounted(self, changed_links: DataFrame, scope: DataFrame) -> DataFrame:
        partial_counts = transition_counts(changed_links)
        if self._matrix.exists():
            stored_links = self._links.read(self._links.partitions_of(scope))
            scoped_links = join_scope(stored_links, scope, "left_semi")
            superseded = null_safe_join(
                scoped_links, changed_links, _DEPARTURE_KEYS, "left_semi"
            )
            retractions = transition_counts(_get_latest_versions(superseded))
            partial_counts = partial_counts.unionByName(
                retractions.withColumn("pair_count", -F.col("pair_count"))
            )
            partial_counts = partial_counts.unionByName(
                self._matrix.read().drop("probability")
            )
        counts = partial_counts.groupBy(*TRANSITION).agg(
            F.sum("pair_count").alias("pair_count")
        )
        return transition_matrix(counts.filter(F.col("pair_count") > 0))

    def result(self) -> DataFrame:
        """Return one row per observed transition."""
        return self._matrix.read()
