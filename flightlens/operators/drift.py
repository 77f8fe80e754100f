"""Measure feature drift relative to a model's training year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.joins import null_safe_join
from flightlens.operators.ordered import with_running_totals
from flightlens.sources.scratch import materialize

# Numeric features populate the first column, and categorical features the second.
_VALUE_COLUMNS = ["number", "category"]


def input_drift(
    flights: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
    baseline_year: int,
) -> DataFrame:
    """Compute drift and the count of values outside the baseline, per reported year and feature.

    ``drift`` is the Kolmogorov-Smirnov distance for numeric features and the total variation
    distance for categorical ones. Both are exact, use a single histogram, and are evaluated only at
    values observed in that year. Without baseline flights, ``drift`` and ``outside_count`` are null.
    """
    null_number = F.lit(None).cast("double")
    null_category = F.lit(None).cast("string")
    feature_values = [
        (name, F.col(name).cast("double"), null_category) for name in numeric_features
    ]
    feature_values += [
        (name, null_number, F.col(name)) for name in categorical_features
    ]
    structs = [
        F.struct(
            F.lit(name).alias("feature_name"),
            number.alias("number"),
            category.alias("category"),
        )
        for name, number, category in feature_values
    ]
    long_form = flights.select("flight_year", F.inline(F.array(*structs)))
    histogram = materialize(
        long_form.groupBy(long_form.columns).agg(F.count("*").alias("own"))
    )

    keys = ["feature_name", *_VALUE_COLUMNS]
    count_if_baseline = F.when(
        F.col("flight_year") == baseline_year, F.col("own")
    ).otherwise(0)
    baseline_histogram = histogram.groupBy(keys).agg(
        F.sum(count_if_baseline).alias("base")
    )
    baseline = with_running_totals(
        baseline_histogram, ["feature_name"], _VALUE_COLUMNS, ["base"]
    )
    yearly = with_running_totals(
        histogram, ["flight_year", "feature_name"], _VALUE_COLUMNS, ["own"]
    )

    year_count = F.col("own")
    base_count = F.col("base")
    base_before = F.col("base_before")
    pmf_diff = year_count / F.col("own_total") - F.try_divide(base_count, "base_total")
    cdf_diff_before = F.col("own_before") / F.col("own_total") - F.try_divide(
        base_before, "base_total"
    )
    is_numeric = F.isnotnull("number")
    is_out_of_range = (base_before + base_count == 0) | (
        base_before == F.col("base_total")
    )
    is_outside_baseline = F.when(is_numeric, is_out_of_range).otherwise(base_count == 0)
    drift = F.coalesce(
        F.max(
            F.when(
                is_numeric,
                F.greatest(F.abs(cdf_diff_before), F.abs(cdf_diff_before + pmf_diff)),
            )
        ),
        F.sum(F.greatest(pmf_diff, F.lit(0.0))),
    )
    has_baseline = F.max("base_total") > 0
    joined = null_safe_join(yearly, baseline, keys, "inner")
    return joined.groupBy("flight_year", "feature_name").agg(
        F.sum(year_count).alias("flight_count"),
        F.max("base_total").alias("baseline_count"),
        F.when(has_baseline, F.least(drift, F.lit(1.0))).alias("drift"),
        F.when(
            has_baseline, F.sum(F.when(is_outside_baseline, year_count).otherwise(0))
        ).alias("outside_count"),
    )
