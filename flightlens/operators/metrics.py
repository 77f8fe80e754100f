"""Model evaluation metrics, defined as aggregate expressions so that many can share one pass."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName, as_column
from flightlens.functions.clock import daypart
from flightlens.functions.delays import (
    blend_forecasts,
    error_terms,
    is_late,
    known,
    ratio_or_zero,
)
from flightlens.operators.ordered import with_running_totals
from flightlens.operators.selection import drop_incomplete
from flightlens.sources.scratch import materialize

ACTUAL_DELAY_COL = "actual_departure_delay"
FORECAST_MODELS = {
    "rf": "rf_prediction",
    "markov": "markov_prediction",
    "hybrid": "hybrid_model_prediction",
}

Metrics = Callable[[ColumnOrName, ColumnOrName], list[Column]]


def rmse(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    """Compute the root mean squared error over rows where both values are known."""
    return F.sqrt(F.avg(error_terms(prediction, actual)["squared"]))


def explained_variance(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    """Compute ``1 - Var(error) / Var(actual)``, which unlike R squared ignores a constant bias.

    The result is null if the actual values are constant.
    """
    error = error_terms(prediction, actual)["signed"]
    actual = F.when(error.isNotNull(), as_column(actual))
    has_variance = F.min(actual) < F.max(actual)
    return F.when(has_variance, 1 - F.try_divide(F.var_pop(error), F.var_pop(actual)))


def error_metrics(prediction: ColumnOrName, actual: ColumnOrName) -> list[Column]:
    """Return ``scored_count``, ``rmse``, ``mae``, ``mean_error`` and ``explained_variance``."""
    errors = error_terms(prediction, actual)
    return [
        F.count(errors["signed"]).alias("scored_count"),
        rmse(prediction, actual).alias("rmse"),
        F.avg(errors["absolute"]).alias("mae"),
        F.avg(errors["signed"]).alias("mean_error"),
        explained_variance(prediction, actual).alias("explained_variance"),
    ]


def confusion_matrix(predicted: Column, actual: Column) -> dict[str, Column]:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for two boolean columns, ignoring rows with nulls."""
    cells = {
        "tp": (True, True),
        "fp": (True, False),
        "fn": (False, True),
        "tn": (False, False),
    }
    return {
        name: F.count_if((predicted == predicted_label) & (actual == actual_label))
        for name, (predicted_label, actual_label) in cells.items()
    }


def accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the fraction of correct predictions, or 0 if there are no rows."""
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)


def binary_f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def classification_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return the ``confusion_matrix`` counts, ``accuracy`` and ``f1`` for two boolean columns."""
    counts = confusion_matrix(predicted, actual)
    return [
        *[count.alias(name) for name, count in counts.items()],
        accuracy(**counts).alias("accuracy"),
        binary_f1_score(counts["tp"], counts["fp"], counts["fn"]).alias("f1"),
    ]


def late_warning_metrics(
    prediction: ColumnOrName, actual: ColumnOrName
) -> list[Column]:
    """Return ``classification_metrics`` for delays in minutes, binarized as late or not late."""
    predicted_late, actual_late = (
        F.when(known(x).isNotNull(), is_late(x)) for x in (prediction, actual)
    )
    return classification_metrics(predicted_late, actual_late)


def compare_models(
    df: DataFrame,
    models: Mapping[str, ColumnOrName] = FORECAST_MODELS,
    actual: ColumnOrName = ACTUAL_DELAY_COL,
    metrics: Metrics = error_metrics,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of ``metrics`` per group and ``model_name`` in a single pass.

    Each model is scored only on rows where it has a prediction, so counts can differ between models.
    """
    results = [
        F.struct(F.lit(name).alias("model_name"), *metrics(prediction, actual))
        for name, prediction in models.items()
    ]
    aggregated = df.groupBy(*by).agg(F.array(*results).alias("results"))
    return aggregated.select(*by, F.inline("results"))


def compute_errors_by_segment(forecasts: DataFrame) -> DataFrame:
    """Compute each model's error metrics separately by airline, origin, month and daypart."""
    dimensions = {
        "airline": F.col("airline"),
        "origin": F.col("origin"),
        "month": F.date_format("flight_date", "yyyy-MM"),
        "daypart": daypart("crs_dep_time"),
    }
    segments = [
        F.struct(F.lit(name).alias("dimension_name"), value.alias("segment"))
        for name, value in dimensions.items()
    ]
    keys = ["dimension_name", "segment"]
    errors = compare_models(
        forecasts.select("*", F.inline(F.array(*segments))), by=keys
    )
    return errors.filter(F.col("scored_count") > 0).select(
        "model_name", *keys, "scored_count", "rmse", "mae", "mean_error"
    )


def sweep_blend_weights(forecasts: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute the blend's error metrics for each random forest weight and flag the best one.

    RMSE is compared to six decimal places, and ties go to the lower weight.
    """

    def evaluate_weight(percent: int) -> Column:
        error = blend_forecasts(
            "rf_prediction", "markov_prediction", percent / 100
        ) - F.col(ACTUAL_DELAY_COL)
        return F.struct(
            F.lit(percent).alias("forest_percent"),
            F.count("*").alias("scored_count"),
            F.sqrt(F.try_divide(F.sum(error * error), F.count("*"))).alias("rmse"),
            F.try_divide(F.sum(F.abs(error)), F.count("*")).alias("mae"),
        )

    valid_forecasts = drop_incomplete(forecasts, ["rf_prediction", ACTUAL_DELAY_COL])
    trials = valid_forecasts.agg(
        F.array(*map(evaluate_weight, range(0, 101, step_percent))).alias("trials")
    )
    ranking = F.transform(
        "trials", lambda t: F.struct(F.round(t["rmse"], 6), t.alias("trial"))
    )
    best_percent = F.array_min(ranking)["trial"]["forest_percent"]
    is_best = F.isnotnull("rmse") & (F.col("forest_percent") == best_percent)
    return (
        trials.select("*", F.inline("trials"))
        .withColumn("is_best", is_best)
        .drop("trials")
    )


def compute_precision_recall_curve(
    df: DataFrame,
    score_col: str = FORECAST_MODELS["hybrid"],
    actual: str = ACTUAL_DELAY_COL,
) -> DataFrame:
    """Compute precision, recall and F1 using each distinct ``score_col`` value as a threshold.

    Scores at or above the threshold are classified as late.
    """
    actual_late = is_late(actual)
    histogram = (
        drop_incomplete(df, [score_col, actual])
        .groupBy(F.col(score_col).alias("threshold"))
        .agg(
            F.count_if(actual_late).alias("late"),
            F.count_if(~actual_late).alias("other"),
        )
    )
    tp = F.col("late_total") - F.col("late_before")
    fp = F.col("other_total") - F.col("other_before")
    fn = F.col("late_before")
    # Use small ranges: nearly every forecast is a distinct threshold, and all are in one group.
    totals = with_running_totals(
        materialize(histogram),
        [],
        ["threshold"],
        ["late", "other"],
        rows_per_range=1000,
    )
    return totals.select(
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        ratio_or_zero(tp, tp + fp).alias("late_precision"),
        ratio_or_zero(tp, tp + fn).alias("late_recall"),
        binary_f1_score(tp, fp, fn).alias("f1"),
    )


def aggregate_matched_errors(
    histogram: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the forecast-outcome pairs within each key and sum their errors.

    ``histogram`` holds the ``forecasts`` and ``outcomes`` counts per key and value of ``minutes``.
    The result has ``match_count``, ``squared_error`` and ``absolute_error``, grouped by the keys
    named in ``by``. Pairs are never materialized: errors are derived from each value and running
    sums over the smaller values on the other side.
    """
    minutes = F.col("minutes")
    moments = {}
    for side in ("forecasts", "outcomes"):
        moments[f"{side}_sum"] = F.col(side) * minutes
        moments[f"{side}_squares"] = F.col(side) * minutes * minutes
    sum_columns = ["forecasts", "outcomes", *moments]
    running_totals = with_running_totals(
        histogram.withColumns(moments), keys, ["minutes"], sum_columns
    )

    absolute_error = squared_error = F.lit(0.0)
    for side, other in (("forecasts", "outcomes"), ("outcomes", "forecasts")):
        count, total, sum_squares = (
            F.col(f"{other}{m}_before") for m in ("", "_sum", "_squares")
        )
        absolute_error += F.col(side) * (count * minutes - total)
        squared_error += F.col(side) * (
            count * minutes * minutes - 2 * minutes * total + sum_squares
        )
    return running_totals.groupBy(*by).agg(
        F.sum(F.col("forecasts") * F.col("outcomes_total")).alias("match_count"),
        F.sum(squared_error).alias("squared_error"),
        F.sum(absolute_error).alias("absolute_error"),
    )
