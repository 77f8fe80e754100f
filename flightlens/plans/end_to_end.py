"""Resumable multi-stage pipelines, each run with a single command.

Each stage reads only persisted upstream outputs and tags its own with a commit marker: the year and
a fingerprint of the input files. A rerun on the same output directory skips stages whose marker
matches, so a pipeline resumes after an interruption and rebuilds if the input has changed.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.models import attributions, boosting
from flightlens.models.boosting import IS_LATE
from flightlens.models.hybrid import HybridModel
from flightlens.models.trees import load_model, save_model
from flightlens.operators.airports import airport_airline_report
from flightlens.operators.sampling import SPLIT_COLUMN, TRAIN, rows_of
from flightlens.operators.selection import filter_period
from flightlens.operators.timetable import SLOT_KEYS, schedule_delay_report
from flightlens.plans import BASE_YEAR
from flightlens.plans.boosting import LATE_CLASSIFIER
from flightlens.plans.hybrid import MODEL
from flightlens.plans.links import LINK_TABLE, build_links_for_year
from flightlens.plans.outputs import JobOutputs
from flightlens.plans.training_data import label_and_split, modelling_set
from flightlens.sources import files
from flightlens.sources.datasets import (
    locate_table,
    read_flights,
    read_table,
    table_fingerprint,
)
from flightlens.sources.forecast_csv import export_predictions, read_predictions
from flightlens.sources.imports import ingest_imports, open_yearly_table
from flightlens.sources.tables import Transform, write_scored


def raw_files_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Ingest raw data, train, forecast a year, export, reload and write both dashboard tables."""
    outputs = JobOutputs(spark, output_dir)
    commit_marker = f"{year}:{table_fingerprint(spark, data_dir, 'flight_imports')}"
    flights_table = open_yearly_table(spark, outputs.path("flight_records"))

    def ingest_flights(_: str) -> None:
        imports = read_table(spark, data_dir, "flight_imports")
        ingest_imports(
            imports, flights_table, outputs.table("import_quarantine"), commit_marker
        )

    def fit_model(name: str) -> None:
        HybridModel.fit(filter_period(flights_table.read(), year)).save(
            spark, outputs.path(name), commit_marker
        )

    def export_forecasts(name: str) -> None:
        model = HybridModel.load(spark, outputs.path(MODEL))
        forecasts = model.predict(filter_period(flights_table.read(), year))
        export_predictions(forecasts, outputs.path(name), commit_marker)

    def write_schedule_report(name: str) -> None:
        forecasts = read_predictions(spark, outputs.path("forecast_export"))
        report = schedule_delay_report(
            flights_table.read(), forecasts, with_forecast_count=True
        )
        outputs.store(name, report, commit_marker)

    def write_airport_report(name: str) -> None:
        outputs.store(name, airport_airline_report(flights_table.read()), commit_marker)

    stages = {
        "flight_records": ingest_flights,
        MODEL: fit_model,
        "forecast_export": export_forecasts,
        "schedule_delay_report": write_schedule_report,
        "airport_airline_report": write_airport_report,
    }
    outputs.build(stages, commit_marker)
    return outputs.read("schedule_delay_report").select(
        *SLOT_KEYS,
        "avg_delay_actual",
        "count_of_flights",
        "forecast_count",
        "avg_delay_prediction",
    )


def _aggregate_lateness_by_day_and_airline(
    predictions: DataFrame, shap_values: DataFrame
) -> DataFrame:
    attribution_columns = list(attributions.ATTRIBUTION_COLUMNS.values())
    shap_values = shap_values.select(
        "flight_id", "log_odds", "base_value", *attribution_columns
    )
    grouped = predictions.join(shap_values, "flight_id").groupBy(
        "flight_date", "airline"
    )
    return grouped.agg(
        F.count("*").alias("flight_count"),
        F.count_if(F.col(SPLIT_COLUMN) == TRAIN).alias("train_count"),
        F.sum(IS_LATE).alias("late_count"),
        F.sum("pred").alias("predicted_late_count"),
        F.sum(F.col(IS_LATE) * F.col("pred")).alias("tp"),
        F.avg("dep_delay_pre").alias("mean_dep_delay_pre"),
        F.avg("log_odds").alias("mean_log_odds"),
        F.max("base_value").alias("base_value"),
        *[F.avg(name).alias(name) for name in attribution_columns],
    )


def links_to_late_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = BASE_YEAR,
    links: str | None = None,
) -> DataFrame:
    """Build links, fit a classifier, and write its predictions, metrics and SHAP attributions.

    ``links`` is the path of an existing link table to reuse. Returns the written predictions and
    attributions aggregated by date and airline.
    """
    outputs = JobOutputs(spark, output_dir)
    source_path = links or locate_table(spark, data_dir, "flight_records")
    commit_marker = f"{year}:{files.fingerprint(spark, str(source_path))}"
    get_classifier = cache(lambda: load_model(spark, outputs.path(LATE_CLASSIFIER)))

    def write_links(name: str) -> None:
        outputs.store(
            name,
            build_links_for_year(read_flights(spark, data_dir), year),
            commit_marker,
        )

    def write_modelling_set(name: str) -> None:
        modelling_df = modelling_set(
            spark, data_dir, year, links=links or outputs.path(LINK_TABLE)
        )
        outputs.store(name, label_and_split(modelling_df), commit_marker)

    def fit_classifier(name: str) -> None:
        model = boosting.fit_late_classifier(
            rows_of(outputs.read("modelling_rows"), TRAIN)
        )
        save_model(spark, model, outputs.path(name), commit_marker)

    def write_predictions(name: str) -> None:
        modelling_df = outputs.read("modelling_rows")
        scored_df = boosting.attach_predictions(modelling_df, get_classifier())
        write_scored(
            scored_df, outputs.table(name), modelling_df.count(), mark=commit_marker
        )

    def compute_attributions(df: DataFrame) -> DataFrame:
        return attributions.classifier_attributions(get_classifier(), df)

    def make_stage(
        source_table: str, transform: Transform
    ) -> Callable[[str], DataFrame]:
        return lambda name: outputs.store(
            name, transform(outputs.read(source_table)), commit_marker
        )

    stages = {
        **({} if links else {LINK_TABLE: write_links}),
        "modelling_rows": write_modelling_set,
        LATE_CLASSIFIER: fit_classifier,
        "late_predictions": write_predictions,
        "late_evaluation": make_stage(
            "late_predictions", boosting.classifier_evaluation
        ),
        "daily_late_rate": make_stage(
            "late_predictions", boosting.daily_predicted_late_rate
        ),
        "late_attributions": make_stage("modelling_rows", compute_attributions),
        "attribution_maxima": make_stage(
            "late_attributions", attributions.shap_max_abs
        ),
        "attribution_distribution": make_stage(
            "late_attributions", attributions.shap_distribution
        ),
    }
    outputs.build(stages, commit_marker)
    output_dfs = map(outputs.read, ["late_predictions", "late_attributions"])
    return _aggregate_lateness_by_day_and_airline(*output_dfs)
