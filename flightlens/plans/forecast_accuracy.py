"""Jobs that evaluate stored forecasts against actual delays."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import metrics
from flightlens.operators.timetable import aggregate_slot_forecasts
from flightlens.sources.datasets import read_forecasts


def compare_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, bias and explained variance for the forest, Markov and hybrid models."""
    return metrics.compare_models(read_forecasts(spark, data_dir))


def forecast_late_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model as a late-departure classifier: confusion matrix, accuracy and F1."""
    forecasts = read_forecasts(spark, data_dir)
    return metrics.compare_models(forecasts, metrics=metrics.late_warning_metrics)


def forecast_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by airline, airport, month and time of day."""
    return metrics.compute_errors_by_segment(read_forecasts(spark, data_dir))


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the random forest/Markov blend weight to check whether any value outperforms 0.5."""
    return metrics.sweep_blend_weights(read_forecasts(spark, data_dir))


def late_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every decision threshold for the hybrid forecast."""
    return metrics.compute_precision_recall_curve(read_forecasts(spark, data_dir))


def slot_forecast_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean forecast and mean actual delay over the same flights for each schedule slot."""
    return aggregate_slot_forecasts(read_forecasts(spark, data_dir))
