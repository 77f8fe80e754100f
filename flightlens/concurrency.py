"""Helpers that increase parallelism when a single job or a small input would leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 4
) -> list:
    """Run actions in a thread pool and return their results in input order.

    Spark jobs inherit the caller's job group and tags. This helps with workloads such as tree
    training, which runs one short job per level and would otherwise leave the cluster mostly idle.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores by a unique ``key`` before expensive per-row work.

    Input with more than two partitions per core is returned as is, to avoid shuffling large inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > 2 * cores else df.repartition(cores, key)
