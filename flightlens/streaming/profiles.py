"""Streaming aggregations of flight reports: daily delays and traffic per airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightlens.functions.clock import epoch_minutes_to_timestamp
from flightlens.functions.delays import is_late
from flightlens.operators.percentiles import (
    SUMMARY_PERCENTS,
    filter_busy_days,
    compute_daily_delay_statistics,
)
from flightlens.operators.timeline import (
    BLOCK_COLUMN,
    MINUTE,
    fixed_block,
    with_scheduled_departure,
)
from flightlens.sources.tables import Table
from flightlens.streaming.base import MergeJob, StreamJob


class DailyDelayProfile(StreamJob):
    """Maintains each busy day's flight count, mean delays and approximate percentiles.

    The state store holds one sketch of bounded size per day, so it needs no watermark.
    """

    INPUTS = ("flight_date", "crs_dep_time", "dep_delay", "dep_delay_minutes")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._profile = Table(spark, f"{folder}/profile")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def write_batch(profile: DataFrame, batch_id: int) -> None:
            self._profile.replace(filter_busy_days(profile), mark=batch_id)

        daily_stats = compute_daily_delay_statistics(
            with_scheduled_departure(stream), SUMMARY_PERCENTS
        )
        return {
            "profile": daily_stats.writeStream.outputMode("complete").foreachBatch(
                write_batch
            )
        }

    def result(self) -> DataFrame:
        """Return one row per busy day."""
        profile = self._profile.read()
        leading_cols = ["departure_day", "flight_count"]
        return profile.select(*leading_cols, *profile.drop(*leading_cols).columns)


def _sum_period_counts(periods: DataFrame) -> DataFrame:
    keys = ["origin", "period_start", "period_end", BLOCK_COLUMN]
    sums = [F.sum(name).alias(name) for name in periods.columns if name not in keys]
    return periods.groupBy(keys).agg(*sums)


class OriginTraffic(MergeJob):
    """Counts each airport's flights, cancellations and late departures over sliding windows.

    Windows last 48 hours and start at every midnight and noon. Each batch is pre-aggregated into
    12-hour steps, and only those counts are exploded into the four windows that contain the step.
    The partial counts are appended, then summed on read or when a time block is compacted.
    """

    INPUTS = ("flight_date", "crs_dep_time", "origin", "cancelled", "dep_delay")
    PERIOD_MINUTES = 48 * 60
    STEP_MINUTES = 12 * 60

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._periods = Table(spark, f"{folder}/periods", partition_by=BLOCK_COLUMN)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self._periods.has_applied(batch_id):
            return
        step_start = F.col(MINUTE) - F.pmod(MINUTE, self.STEP_MINUTES)
        count_exprs = {
            "flight_count": F.count("*"),
            "cancelled_count": F.count_if("cancelled"),
            "late_count": F.count_if(is_late("dep_delay")),
        }
        grouped = with_scheduled_departure(batch).groupBy(
            "origin", step_start.alias("step")
        )
        step_counts = grouped.agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        window_offset = F.explode(
            F.lit(list(range(0, self.PERIOD_MINUTES, self.STEP_MINUTES)))
        )
        window_start = F.col("step") - F.col("lead")
        periods = step_counts.withColumn("lead", window_offset).select(
            "origin",
            epoch_minutes_to_timestamp(window_start).alias("period_start"),
            epoch_minutes_to_timestamp(window_start + self.PERIOD_MINUTES).alias(
                "period_end"
            ),
            fixed_block(window_start).alias(BLOCK_COLUMN),
            *count_exprs,
        )
        self._periods.append(periods, batch_id, compact=_sum_period_counts)

    def result(self) -> DataFrame:
        """Return one row per airport and window with at least one departure."""
        return _sum_period_counts(self._periods.read()).drop(BLOCK_COLUMN)
