"""Track each flight's latest revision from a feed with duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.incremental.revisions import latest_revisions
from flightlens.sources.scratch import cached
from flightlens.sources.tables import Table
from flightlens.streaming.base import MergeJob

_BUCKET_COLUMN = "id_bucket"


def _get_latest_with_revision_count(versions: DataFrame) -> DataFrame:
    return latest_revisions(versions, revision_count=F.sum("revision_count"))


class LatestUpdates(MergeJob):
    """Maintains each flight's latest message, including withdrawals, and distinct message count.

    Ranges of consecutive flight IDs are assigned round-robin to buckets, one partition each.
    Revisions mostly affect recently loaded flights, so a batch touches few buckets. Neither
    ``ids_per_range`` nor ``num_buckets`` may change for an existing ``folder``. Each batch appends
    one row per updated flight; superseded rows are removed when the bucket is next compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_range: int = 2**20,
        num_buckets: int = 1024,
    ):
        super().__init__(spark, folder)
        self._bucket = F.expr(
            f"CAST(pmod(flight_id DIV {ids_per_range}, {num_buckets}) AS INT)"
        )
        self._current = Table(spark, f"{folder}/current", partition_by=_BUCKET_COLUMN)
        self._seen = Table(
            spark, f"{folder}/seen_messages", partition_by=_BUCKET_COLUMN
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        # Seen IDs are committed last, so a retried batch does not drop its messages as duplicates.
        if self._seen.has_applied(batch_id):
            return
        batch = batch.withColumn(_BUCKET_COLUMN, self._bucket)
        messages = batch.distinct()
        if self._seen.exists():
            seen_ids = self._seen.read(self._seen.partitions_of(batch))
            messages = messages.join(seen_ids, "update_id", "left_anti")
        with cached(messages):
            if not self._current.has_applied(batch_id):
                revisions = messages.withColumn("revision_count", F.lit(1).cast("long"))
                latest = _get_latest_with_revision_count(
                    revisions.fillna({"withdrawn": False})
                )
                self._current.append(
                    latest, batch_id, compact=_get_latest_with_revision_count
                )
            self._seen.append(messages.select("update_id", _BUCKET_COLUMN), batch_id)

    def result(self) -> DataFrame:
        """Return each flight's latest message and its ``revision_count``."""
        return _get_latest_with_revision_count(self._current.read()).drop(
            _BUCKET_COLUMN
        )
