"""Data quality checks: profiling, rule validation, deduplication and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from flightlens.functions.clock import epoch_minutes_to_timestamp
from flightlens.functions.delays import known
from flightlens.operators.selection import (
    drop_incomplete,
    first_per_key,
    is_complete,
    operated_flights,
)
from flightlens.operators.skew import join_lookup
from flightlens.operators.timeline import MINUTE, with_scheduled_departure
from flightlens.schemas import AIRCRAFT_KEYS, SCHEDULED_FLIGHT_KEYS
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14

_DEPARTURE_KEYS = [MINUTE, *AIRCRAFT_KEYS]


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type, missing count and approximate distinct count."""

    def summarize_column(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, DoubleType | FloatType):
            value = known(value)
        # Hash first, because the sketch supports only a few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(F.count(value).alias("known"), sketch.alias("sketch"))

    # Build sketches per partition and merge per column, so no single task receives all of them.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.array(*map(summarize_column, df.schema)).alias("summaries"),
    )
    column_stats = partition_stats.select(
        "rows", F.posexplode("summaries").alias("index", "summary")
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (i, field.name, field.dataType.simpleString())
            for i, field in enumerate(df.schema)
        ],
        "index int, column_name string, data_type string",
    )
    totals = column_stats.groupBy("index").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("summary.known")).alias("missing_count"),
        F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
            "distinct_estimate"
        ),
    )
    return column_metadata.join(totals, "index", "left").select(
        "column_name",
        (F.col("index") + 1).alias("column_position"),
        "data_type",
        *[F.zeroifnull(name).alias(name) for name in totals.columns[1:]],
    )


def _has_date_mismatch() -> Column:
    expected_date_parts = {
        "flight_year": F.year("flight_date"),
        "flight_quarter": F.quarter("flight_date"),
        "flight_month": F.month("flight_date"),
        "day_of_month": F.dayofmonth("flight_date"),
        "day_of_week": F.weekday("flight_date") + 1,
    }
    return F.greatest(
        *[F.col(name) != value for name, value in expected_date_parts.items()]
    )


def with_rule_violations(flights: DataFrame) -> DataFrame:
    """Add ``broken_rules``, listing the linking and modelling rules that each record violates.

    The column is null for valid records.
    """
    departures = with_scheduled_departure(flights, keep_untimed=True)
    by_departure = drop_incomplete(departures, _DEPARTURE_KEYS).groupBy(_DEPARTURE_KEYS)
    duplicate_keys = by_departure.agg(
        F.min("flight_id").alias("first_id"), F.count("*").alias("reports")
    )
    duplicate_keys = materialize(duplicate_keys.filter(F.col("reports") > 1))

    delay = F.col("dep_delay")
    rules = {
        "no_departure": F.isnull(MINUTE),
        "no_link_key": ~is_complete(AIRCRAFT_KEYS),
        "no_status": F.isnull("cancelled"),
        "no_delay": ~F.col("cancelled") & delay.isNull(),
        "calendar_mismatch": _has_date_mismatch(),
        "delay_mismatch": delay.isNotNull()
        & (F.col("dep_delay_minutes") != F.greatest(delay, F.lit(0.0))),
        "repeated_flight": F.col("flight_id") > F.col("first_id"),
    }
    rule_results = [F.when(condition, name) for name, condition in rules.items()]
    violations = F.when(
        F.coalesce(*rule_results).isNotNull(), F.array_compact(F.array(*rule_results))
    )
    joined = join_lookup(departures, duplicate_keys, _DEPARTURE_KEYS, "left")
    return joined.select(*flights.columns, violations.alias("broken_rules"))


def compute_complete_case_losses(flights: DataFrame) -> DataFrame:
    """Compute the count and mean delay of flights dropped as incomplete, per reported month."""
    outcome = (
        F.when(is_complete(), "complete_count")
        .when(F.col("cancelled"), "lost_cancelled")
        .when(F.col("diverted"), "lost_diverted")
        .otherwise("lost_other")
    )
    outcomes = ("complete_count", "lost_cancelled", "lost_diverted", "lost_other")
    is_complete_case = F.col("fate") == "complete_count"
    delay = F.col("dep_delay_minutes")
    by_month = flights.withColumn("fate", outcome).groupBy(
        "flight_year", "flight_month"
    )
    return by_month.agg(
        F.count("*").alias("flight_count"),
        *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
        F.avg(F.when(is_complete_case, delay)).alias("mean_delay_complete"),
        F.avg(F.when(~is_complete_case, delay)).alias("mean_delay_lost"),
    )


def dedupe_operated_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate operated departures, keeping the record with the lowest ``flight_id``.

    Also returns each departure's record count and whether its records have conflicting delays.
    """
    delays_differ = F.coalesce(F.min("dep_delay") < F.max("dep_delay"), F.lit(False))
    detail_cols = ["origin", "dest", "dep_delay"]
    deduped = first_per_key(
        with_scheduled_departure(operated_flights(flights)),
        _DEPARTURE_KEYS,
        detail_cols,
        F.count("*").alias("report_count"),
        delays_differ.alias("delays_differ"),
    )
    departure_time = epoch_minutes_to_timestamp(MINUTE).alias("departure_time")
    return deduped.select(
        "flight_id",
        departure_time,
        *AIRCRAFT_KEYS,
        *detail_cols,
        "report_count",
        "delays_differ",
    )


def compute_forecast_coverage(flights: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count total flights, flights with forecasts and orphan forecasts per month and airline.

    Unions both inputs and counts per key, avoiding join fan-out on duplicate keys.
    """
    combined = flights.select(
        *SCHEDULED_FLIGHT_KEYS, F.lit(True).alias("is_flight")
    ).unionByName(
        forecasts.select(*SCHEDULED_FLIGHT_KEYS, F.lit(False).alias("is_flight"))
    )
    key_counts = combined.groupBy(*SCHEDULED_FLIGHT_KEYS).agg(
        F.count_if("is_flight").alias("flights"),
        F.count_if(~F.col("is_flight")).alias("forecasts"),
    )
    is_matched = is_complete(SCHEDULED_FLIGHT_KEYS) & (
        F.least("flights", "forecasts") > 0
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    return key_counts.groupBy(
        F.trunc("flight_date", "month").alias("month_start"), "airline"
    ).agg(
        F.sum("flights").alias("flight_count"),
        sum_if("flights", is_matched).alias("covered_flights"),
        sum_if("flights", is_matched & (F.col("forecasts") > 1)).alias(
            "multiply_covered_flights"
        ),
        F.sum("forecasts").alias("forecast_count"),
        sum_if("forecasts", ~is_matched).alias("orphan_forecasts"),
    )
