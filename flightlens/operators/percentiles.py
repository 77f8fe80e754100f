"""Departure delay percentiles by day, period and airport."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.ordered import with_running_totals
from flightlens.sources.scratch import materialize

PERCENTS = (50, 60, 70, 80, 90, 95, 99)
SUMMARY_PERCENTS = (50, 90, 99)

# Days at or below this flight count have too little data for reliable statistics.
MIN_DAILY_FLIGHTS = 50

# These settings keep the rank error of both sketches well under one percent.
_APPROX_ACCURACY = 2000
_KLL_SKETCH_SIZE = 1600

_DELAY_COLUMN = "dep_delay_minutes"


def _percents_to_fractions(percents: Sequence[int]) -> Column:
    return F.array(*[F.lit(percent / 100) for percent in percents])


def _percentile_columns(values: Column, percents: Sequence[int]) -> list[Column]:
    return [values[i].alias(f"delay_p{percent}") for i, percent in enumerate(percents)]


def compute_daily_delay_statistics(
    flights: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute daily mean delays, approximate percentiles and flight counts. Supports streaming."""
    approx_percentiles = F.percentile_approx(
        _DELAY_COLUMN, _percents_to_fractions(percents), _APPROX_ACCURACY
    )
    return flights.groupBy("departure_day").agg(
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg(_DELAY_COLUMN).alias("mean_dep_delay_minutes"),
        *_percentile_columns(approx_percentiles, percents),
        F.count("*").alias("flight_count"),
    )


def filter_busy_days(
    daily_stats: DataFrame, min_flights: int = MIN_DAILY_FLIGHTS
) -> DataFrame:
    """Keep the days with more than ``min_flights`` flights."""
    return daily_stats.filter(F.col("flight_count") > min_flights)


def compute_daily_delay_profile(
    flights: DataFrame, min_flights: int = MIN_DAILY_FLIGHTS, exact: bool = False
) -> DataFrame:
    """Compute daily delay statistics for busy days, optionally with exact percentiles."""
    profile = filter_busy_days(compute_daily_delay_statistics(flights), min_flights)
    if not exact:
        return profile
    percentile_cols = [f"delay_p{percent}" for percent in PERCENTS]
    percentiles = compute_exact_delay_percentiles(flights, ["departure_day"]).select(
        "departure_day", *percentile_cols
    )
    return (
        profile.drop(*percentile_cols)
        .join(percentiles, "departure_day")
        .select(profile.columns)
    )


def compute_exact_delay_percentiles(
    flights: DataFrame, keys: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum of non-null departure delays per group.

    Uses a histogram to avoid sorting a hub's flights or moving them into a single partition.
    """
    histogram = flights.groupBy(*keys, _DELAY_COLUMN).agg(
        F.count("*").alias("flights"), F.count(_DELAY_COLUMN).alias("known")
    )
    cumulative_histogram = with_running_totals(
        materialize(histogram), keys, [_DELAY_COLUMN], ["known"]
    )
    scaled_rank = (F.col("known_before") + F.col("known")) * 100

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(scaled_rank >= F.col("known_total") * percent, F.col(_DELAY_COLUMN))
        )

    return cumulative_histogram.groupBy(*keys).agg(
        F.sum("flights").alias("flight_count"),
        F.sum("known").alias("known_count"),
        *[percentile(percent).alias(f"delay_p{percent}") for percent in percents],
        F.max(_DELAY_COLUMN).alias("max_delay"),
    )


def compute_period_delay_percentiles(
    flights: DataFrame, percents: Sequence[int] = SUMMARY_PERCENTS
) -> DataFrame:
    """Compute mean delay and approximate percentiles per airline by day, month, year and overall.

    Builds daily KLL sketches once and merges them to roll up the longer periods.
    """
    daily_sketches = (
        flights.filter(F.isnotnull("flight_date") & F.isnotnull(_DELAY_COLUMN))
        .groupBy("flight_date", "airline")
        .agg(
            F.count("*").alias("flights"),
            F.sum(_DELAY_COLUMN).alias("delay"),
            F.kll_sketch_agg_double(_DELAY_COLUMN, _KLL_SKETCH_SIZE).alias("sketch"),
        )
    )
    period_starts = {
        "day": F.col("flight_date"),
        "month": F.trunc("flight_date", "month"),
        "year": F.trunc("flight_date", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    merged_sketch = F.kll_merge_agg_double("sketch", _KLL_SKETCH_SIZE)
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("airline", "period_kind", "period_start")
        .agg(
            F.sum("flights").alias("known_count"),
            (F.sum("delay") / F.sum("flights")).alias("mean_delay"),
            *_percentile_columns(
                F.kll_sketch_get_quantile_double(
                    merged_sketch, _percents_to_fractions(percents)
                ),
                percents,
            ),
        )
    )
