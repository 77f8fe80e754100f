"""Detect anomalous days and flights using statistics that are robust to outliers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import daypart
from flightlens.operators.percentiles import MIN_DAILY_FLIGHTS, filter_busy_days
from flightlens.operators.selection import drop_incomplete
from flightlens.operators.skew import join_lookup
from flightlens.sources.scratch import materialize

# The upper quartile of the standard normal distribution, used to scale the median absolute
# deviation (MAD) to a standard deviation. 3.5 is the conventional threshold for robust z-scores.
NORMAL_QUARTILE = 0.6745
Z_LIMIT = 3.5

# Flights are scored against the 5th and 95th percentiles, which lie ``_NORMAL_TAIL`` standard
# deviations from the mean of a normal distribution.
_TAIL_SHARE = 0.05
_NORMAL_TAIL = 1.6449
_MIN_SPREAD_MINUTES = 2.0

# Peer groups, most specific first. The final fallback is the whole network.
_PEER_GROUPS = {
    "route_and_daypart": ["origin", "dest", "daypart"],
    "route": ["origin", "dest"],
}


def with_robust_z(
    daily_df: DataFrame, metric: str, keys: Sequence[str] = (), limit: float = Z_LIMIT
) -> DataFrame:
    """Add a robust z-score and anomaly flag for a daily ``metric``, using its median and MAD.

    Each series has one row per day, so window partition size is bounded by the number of days.
    """
    window = Window.partitionBy(*keys)
    deviation = F.col(metric) - F.col("median_delay")
    return (
        daily_df.withColumn("median_delay", F.median(metric).over(window))
        .withColumn("mad", F.median(F.abs(deviation)).over(window))
        .withColumn("robust_z", F.try_divide(NORMAL_QUARTILE * deviation, "mad"))
        .withColumn("is_anomaly", F.coalesce(F.abs("robust_z") > limit, F.lit(False)))
    )


def _daily_means(flights: DataFrame, *keys: str) -> DataFrame:
    return flights.groupBy(*keys, "departure_day").agg(
        F.count("*").alias("flight_count"),
        F.avg("dep_delay_minutes").alias("mean_delay"),
    )


def daily_delay_anomalies(
    flights: DataFrame, min_flights: int = MIN_DAILY_FLIGHTS, limit: float = Z_LIMIT
) -> DataFrame:
    """Score each busy day's mean departure delay against all busy days."""
    daily_df = filter_busy_days(_daily_means(flights), min_flights).filter(
        F.isnotnull("mean_delay")
    )
    return with_robust_z(daily_df, "mean_delay", limit=limit)


def airport_day_anomalies(flights: DataFrame, limit: float = Z_LIMIT) -> DataFrame:
    """Score each airport's daily mean departure delay against that airport's own baseline."""
    daily_df = _daily_means(
        drop_incomplete(flights, ["origin", "dep_delay_minutes"]), "origin"
    )
    return with_robust_z(daily_df, "mean_delay", ["origin"], limit)


def _flight_measures() -> dict[str, Column]:
    # Flight durations are relative to the schedule so that they are comparable across routes.
    scheduled_duration = F.col("crs_elapsed_time")
    return {
        "dep_delay": F.col("dep_delay"),
        "arr_delay": F.col("arr_delay_minutes"),
        "taxi_out": F.col("taxi_out"),
        "taxi_in": F.col("taxi_in"),
        "air_time": F.col("air_time") - scheduled_duration,
        "elapsed_time": F.col("actual_elapsed_time") - scheduled_duration,
    }


def _histograms(measures_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count each measure's finite values by route and daypart, rounded to the nearest minute."""
    keys = _PEER_GROUPS["route_and_daypart"]
    unpivoted_df = measures_df.unpivot(keys, measures, "measure", "minutes")
    finite_df = unpivoted_df.filter(F.abs("minutes") < float("inf"))
    return finite_df.groupBy(
        *keys, "measure", F.rint("minutes").alias("minutes")
    ).count()


def _peer_baselines(
    histograms_df: DataFrame,
    level: str,
    keys: Sequence[str],
    measures: Sequence[str],
    min_peers: int,
) -> DataFrame:
    """Compute each measure's count and 5th, 50th and 95th percentiles per peer group.

    Measures with fewer than ``min_peers`` observations get no baseline.
    """
    quantiles = [_TAIL_SHARE, 0.5, 1 - _TAIL_SHARE]
    per_measure = histograms_df.dropna(subset=[*keys, "measure"]).groupBy(
        *keys, "measure"
    )
    per_measure = per_measure.agg(
        F.sum("count").alias("peers"),
        F.percentile("minutes", quantiles, F.col("count")).alias("range"),
    )
    baseline = F.struct(F.lit(level).alias("level"), "peers", "range")
    baselines = [
        F.max(F.when(F.col("measure") == name, baseline)).alias(name)
        for name in measures
    ]
    eligible_df = per_measure.filter(F.col("peers") >= min_peers)
    return eligible_df.groupBy(*keys).agg(F.struct(*baselines).alias(level))


def _z_score(measure: str) -> Column:
    lower, median, upper = (F.col(f"norm_{measure}.range")[i] for i in range(3))
    deviation = F.col(measure) - median
    spread = (
        F.when(deviation > 0, upper - median).otherwise(median - lower) / _NORMAL_TAIL
    )
    return deviation / F.greatest(spread, F.lit(_MIN_SPREAD_MINUTES))


def flight_anomaly_scores(
    flights: DataFrame, min_peers: int = 50, limit: float = 2 * Z_LIMIT
) -> DataFrame:
    """Score each flight by how far its delays and durations deviate from its peer baselines.

    The peer group is chosen per measure: the same route and daypart, falling back to the route and
    then the whole network when there are fewer than ``min_peers`` observations. Each measure gets
    a z-score relative to the peer median, with separate upper and lower spreads because delays are
    skewed. ``anomaly_score`` is the largest absolute z-score, ``main_cause`` names that measure,
    and ``peer_group`` and ``peer_count`` describe its peers. All four are null for flights without
    actual values. The default ``limit`` is twice the daily threshold, because individual flights
    have much heavier tails than daily means.
    """
    measures = _flight_measures()
    id_columns = ["flight_id", "flight_date", "airline", "origin", "dest", "daypart"]
    measures_df = flights.withColumns({"daypart": daypart("crs_dep_time"), **measures})
    histograms_df = materialize(_histograms(measures_df, list(measures)))
    joined_df = measures_df
    for level, keys in _PEER_GROUPS.items():
        baselines_df = materialize(
            _peer_baselines(histograms_df, level, keys, list(measures), min_peers)
        )
        joined_df = join_lookup(joined_df, baselines_df, keys, "left")
    network_baseline = _peer_baselines(
        histograms_df, "network", [], list(measures), min_peers=1
    ).scalar()
    levels = [*_PEER_GROUPS, "network"]
    baselines = {
        f"norm_{m}": F.coalesce(*[F.col(level)[m] for level in levels])
        for m in measures
    }

    def select_for_main_cause(get_value: Callable[[str], Column]) -> Column:
        is_largest = {
            name: F.abs(f"z_{name}") == F.col("anomaly_score") for name in measures
        }
        return F.coalesce(
            *[F.when(cond, get_value(name)) for name, cond in is_largest.items()]
        )

    z_scores = {f"z_{name}": _z_score(name) for name in measures}
    scored_df = (
        joined_df.withColumn("network", network_baseline)
        .withColumns(baselines)
        .withColumns(z_scores)
    )
    return scored_df.withColumn(
        "anomaly_score", F.greatest(*map(F.abs, z_scores))
    ).select(
        *id_columns,
        select_for_main_cause(lambda name: F.col(f"norm_{name}.level")).alias(
            "peer_group"
        ),
        select_for_main_cause(lambda name: F.col(f"norm_{name}.peers")).alias(
            "peer_count"
        ),
        *z_scores,
        "anomaly_score",
        select_for_main_cause(F.lit).alias("main_cause"),
        F.coalesce(F.col("anomaly_score") > limit, F.lit(False)).alias("is_anomaly"),
    )
