"""Helpers for forcing large-table query plans on small inputs and measuring shuffle volume."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` without auto-broadcast joins or AQE and count the shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with settings(
        df.sparkSession, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    ):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_records(plan)
