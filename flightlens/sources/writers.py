"""Write partitioned output without sorting the rows first."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_lock = Lock()
_active_write_sessions: list[SparkSession] = []
_reconfigured_sessions: list[SparkSession] = []


@contextmanager
def open_file_per_partition(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers within the context, so tasks skip the pre-write sort.

    A limit already set on the session is preserved. Spark reads the setting during both planning
    and execution, so it is unset only after all overlapping contexts have exited.
    """
    with _lock:
        if spark.conf.get(OPEN_FILES_SETTING, None) is None:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _reconfigured_sessions.append(spark)
        _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _lock:
            _active_write_sessions.remove(spark)
            while _reconfigured_sessions and not _active_write_sessions:
                _reconfigured_sessions.pop().conf.unset(OPEN_FILES_SETTING)
