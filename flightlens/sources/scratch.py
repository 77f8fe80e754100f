"""Materialize or cache intermediate results for reuse."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    If none is set, local sessions fall back to a temporary directory and others raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that lasts until the application exits."""
    return files.create_temporary_folder(spark, get_checkpoint_dir(spark), "flightlens")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    The copy survives executor loss, supports column pruning and has accurate size statistics, so
    Spark broadcasts it in a join only if it is small.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
