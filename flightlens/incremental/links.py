"""A persisted delay link table that is recomputed only where flights changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import timestamp_to_epoch_minutes
from flightlens.operators import linking
from flightlens.operators.joins import null_safe_join
from flightlens.operators.timeline import BLOCK_COLUMN, fixed_block, prune_to_blocks
from flightlens.sources.tables import TOMBSTONE_COLUMN, CommitMarker, PatchedTable


def with_time_block(df: DataFrame) -> DataFrame:
    """Add the ``time_block`` partition column, derived from ``departure_time``."""
    return df.withColumn(
        BLOCK_COLUMN, fixed_block(timestamp_to_epoch_minutes("departure_time"))
    )


def join_scope(stored_links: DataFrame, scope: DataFrame, how: str) -> DataFrame:
    """Return the links inside (``left_semi``) or outside (``left_anti``) an ``affected_scope``."""
    in_scope = linking.in_scope(timestamp_to_epoch_minutes("departure_time"))
    return null_safe_join(stored_links, scope, linking.AIRCRAFT_BLOCK, how, in_scope)


class LinkTable(PatchedTable):
    """Persisted ``delay_links`` output, partitioned by time block."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=BLOCK_COLUMN, key=["flight_id"])

    def links(self) -> DataFrame:
        """Read the stored links without the partition column."""
        return self.read().drop(BLOCK_COLUMN)

    def rebuild(self, flights: DataFrame, mark: CommitMarker = None) -> None:
        """Recompute the links for all flights and overwrite the table."""
        self.replace(with_time_block(linking.delay_links(flights)), mark=mark)

    def repair(
        self, flights: DataFrame, scope: DataFrame, mark: CommitMarker = None
    ) -> None:
        """Recompute links in an ``affected_scope`` from current flights and write the deltas."""
        blocks = self.partitions_of(scope)
        stored = self.read(blocks).withColumn("balance", F.lit(-1))
        reports = linking.delay_reports(
            prune_to_blocks(flights, blocks, linking.MAX_GAP_MINUTES)
        )
        recomputed = with_time_block(linking.link_delay_reports(reports, scope))
        combined = stored.unionByName(recomputed.withColumn("balance", F.lit(1)))
        deltas = (
            linking.rows_in_scope(
                combined, scope, timestamp_to_epoch_minutes("departure_time")
            )
            .groupBy(recomputed.columns)
            .agg(F.sum("balance").alias("balance"))
            .filter("balance <> 0")
        )
        self.patch(
            deltas.withColumn(TOMBSTONE_COLUMN, F.col("balance") < 0).drop("balance"),
            mark,
        )
