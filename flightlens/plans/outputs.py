"""Helpers for writing job outputs and reusing artifacts from other jobs."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.scratch import scratch_folder
from flightlens.sources.tables import CommitMarker, PublishedTable, Versions

log = logging.getLogger("flightlens")


def stored_year(spark: SparkSession, path: str) -> int | None:
    """Return the year from a model's or link table's commit marker, or None without a marker."""
    commit_marker = Versions(spark, path).mark()
    return None if commit_marker is None else int(str(commit_marker).partition(":")[0])


def validate_artifact_year(spark: SparkSession, path: str, year: int) -> str:
    """Return ``path`` after validating that it holds a model or link table built from ``year``."""
    if not Versions(spark, path).exists():
        raise FileNotFoundError(f"Nothing has been stored at {path}")
    if (artifact_year := stored_year(spark, path)) != year:
        raise ValueError(
            f"{path} was made from {artifact_year or 'an unknown year'}, not from {year}; "
            "ask for that year, or store it again"
        )
    return str(path)


class JobOutputs:
    """Manages a job's output directory, which defaults to a temporary directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self.folder = output_dir or scratch_folder(spark)
        if not output_dir:
            log.info(
                "No output folder given; %s lasts until the application ends",
                self.folder,
            )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> PublishedTable:
        """Return a handle to the named unpartitioned table."""
        return PublishedTable(self._spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame, mark: CommitMarker = None) -> DataFrame:
        """Overwrite the named table and read it back."""
        return self.table(name).replace(df, mark=mark).read()

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write and log a single row of summary metrics."""
        row = self.store(name, metrics_df).first()
        log.info("%s: %s", name, row.asDict() if row else "no data")

    def build(
        self, stages: Mapping[str, Callable[[str], object]], mark: CommitMarker
    ) -> None:
        """Call each stage with its output name, skipping outputs committed with ``mark``."""
        for name, stage in stages.items():
            if Versions(self._spark, self.path(name)).mark() == mark:
                log.info("%s is up to date", name)
            else:
                log.info("Building %s", name)
                stage(name)
