"""Jobs that incrementally apply updated, new and withdrawn flight reports to stored tables.

On its first run in an output directory, a job builds its table from the unrevised flights. Every
run then journals the revisions found in the data directory and applies those still pending. Jobs
that share an output directory also share the revision journal. If the source flight files have
changed, the table is rebuilt from those files and all revisions recorded so far.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens.concurrency import run_concurrently
from flightlens.incremental import refresh
from flightlens.incremental.links import LinkTable
from flightlens.incremental.revisions import RevisionJournal
from flightlens.operators import airports
from flightlens.plans.outputs import JobOutputs
from flightlens.sources.datasets import read_flights, read_table, table_fingerprint
from flightlens.sources.imports import STORED_YEAR
from flightlens.sources.tables import CommitMarker, Table, Versions


def _refresh_table(
    table: Table,
    rebuild: Callable[[Table, DataFrame, CommitMarker], None],
    apply_revisions: Callable[[Table, RevisionJournal], None],
    data_dir: str,
    outputs: JobOutputs,
) -> None:
    spark = table.spark
    journal_path = outputs.path("revision_journal")
    journal = RevisionJournal(read_flights(spark, data_dir), journal_path)
    # Track the source fingerprints as of the table's last rebuild and the start of the journal.
    table_source, journal_source = (
        Versions(spark, f"{p}/_source") for p in (table.path, journal_path)
    )
    fingerprint = table_fingerprint(spark, data_dir, "flight_records")
    if not journal.last_change and journal_source.mark() != fingerprint:
        journal_source.note(fingerprint)

    tasks = [partial(journal.record, read_table(spark, data_dir, "flight_updates"))]
    if is_stale := table_source.mark() != fingerprint:
        change_id = 0 if journal_source.mark() == fingerprint else journal.last_change
        tasks.append(
            partial(rebuild, table, journal.flights_after(change_id), change_id)
        )
    run_concurrently(spark, tasks)
    if is_stale:
        table_source.note(fingerprint)
    apply_revisions(table, journal)


def upsert_flight_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revisions into a flight table partitioned by year."""
    outputs = JobOutputs(spark, output_dir)
    table = refresh.revised_flights_table(spark, outputs.path("revised_flights"))
    _refresh_table(
        table, refresh.store_flights, refresh.refresh_flights, data_dir, outputs
    )
    return table.read().drop(STORED_YEAR)


def refresh_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored links only for aircraft affected by a revision."""
    outputs = JobOutputs(spark, output_dir)
    table = LinkTable(spark, outputs.path("revised_links"))
    _refresh_table(table, LinkTable.rebuild, refresh.refresh_links, data_dir, outputs)
    return table.links()


def refresh_airport_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the delay aggregates by airport and airline using only the revised flights."""
    outputs = JobOutputs(spark, output_dir)
    table = outputs.table("revised_airport_totals")
    _refresh_table(
        table,
        refresh.store_airport_totals,
        refresh.refresh_airport_totals,
        data_dir,
        outputs,
    )
    return table.read().select(
        *airports.AIRPORT_AIRLINE,
        "departure_count",
        "arrival_count",
        airports.airport_departure_delay(),
        airports.airport_arrival_delay(),
    )
