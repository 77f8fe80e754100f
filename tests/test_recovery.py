"""Test that incremental jobs produce the same rows regardless of batching or failures."""

import json
import random
import shutil
from contextlib import suppress
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import RandomForestRegressor

from flightlens.models.features import LEG_FEATURES
from flightlens.models.trees import score, training_set
from flightlens.plans import (
    dashboard_sql,
    end_to_end,
    links_sql,
    loading_sql,
    revisions,
    revisions_sql,
    streams_sql,
    training_data,
)
from flightlens.schemas import FLIGHT_IMPORTS, FLIGHTS
from flightlens.sources import files, tables
from flightlens.sources.datasets import table_path
from flightlens.sources.tables import Table, Versions
from flightlens.streaming.links import FlightLinks, TransitionMatrix
from tests.awkward_data import BLOCK_BOUNDARY
from tests.helpers import (
    assert_same_rows,
    collect_by_flight_id,
    make_flight,
    make_df,
    sql,
    values,
    write_table,
)
from tests.stops import Stopped, run_until_finished


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and unregister shuffle outputs to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_model_fit_is_deterministic_after_executor_loss(spark, awkward_data):
    modelling_df = training_data.modelling_set(spark, awkward_data)
    forest = RandomForestRegressor(labelCol="dep_delay", numTrees=3, seed=1)
    with training_set(modelling_df, LEG_FEATURES, "dep_delay") as training:
        model_before = training.fit(forest)
        simulate_executor_loss(spark)
        model_after = training.fit(forest)
    assert_same_rows(
        score(model_after, modelling_df), score(model_before, modelling_df)
    )


def test_late_arriving_reports_update_only_affected_links(
    spark, awkward_data, tmp_path
):
    reports = pq.read_table(table_path(awkward_data, "flight_records")).to_pylist()
    job = TransitionMatrix(spark, tmp_path)
    for batch_id, batch in enumerate([reports[60:], reports[30:60], [], reports[:30]]):
        job.merge(make_df(spark, batch), batch_id)
    assert_same_rows(
        job.result(), sql(awkward_data, streams_sql.ALL_YEARS_TRANSITION_MATRIX)
    )
    assert_same_rows(
        FlightLinks(spark, tmp_path).result(), sql(awkward_data, links_sql.ALL_LINKS)
    )
    rewritten = Table(spark, tmp_path / "links").read().filter("batch > 0")
    assert rewritten.count() <= 2 * 60


def test_link_refresh_for_small_revision_batch_matches_full_rebuild(
    spark, awkward_data, tmp_path
):
    updates = pq.read_table(table_path(awkward_data, "flight_updates")).to_pylist()
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    write_table(data_dir, "flight_updates", updates[:25])
    links = revisions.refresh_links(spark, data_dir)
    assert_same_rows(links, sql(data_dir, revisions_sql.REVISED_LINKS))


REVISION_JOBS = {
    revisions.upsert_flight_updates: revisions_sql.REVISED_FLIGHTS,
    revisions.refresh_links: revisions_sql.REVISED_LINKS,
    revisions.refresh_airport_report: revisions_sql.REVISED_AIRPORT_REPORT,
}


@pytest.mark.parametrize("job", REVISION_JOBS, ids=lambda job: job.__name__)
def test_revisions_match_full_rebuild_regardless_of_batching(
    spark, awkward_data, tmp_path, commits, job
):
    updates = pq.read_table(table_path(awkward_data, "flight_updates")).to_pylist()
    random.Random(4).shuffle(updates)
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    # Fail after the second batch's journal commit, so the next run has two batches to apply.
    commits.stop_if = lambda table, mark: (table, mark) == ("revision_journal", 2)
    for batch in (updates[:200], updates[150:350], updates[300:]):
        with suppress(Stopped):
            job(spark, write_table(data_dir, "flight_updates", batch), tmp_path / "out")
    commits.clear()
    result = job(spark, awkward_data, tmp_path / "out")
    assert_same_rows(result, sql(awkward_data, REVISION_JOBS[job]))
    assert not commits


def test_revision_moves_flight_to_another_year(spark, tmp_path):
    flights = [make_flight(year, f"{year}-03-01 08:00") for year in (2018, 2019, 2020)]
    update = make_flight(2019, "2020-03-01 12:00") | {"update_id": 1, "revised_at": 0}
    write_table(tmp_path, "flight_records", flights)
    write_table(tmp_path, "flight_updates", [update])

    stored = revisions.upsert_flight_updates(spark, tmp_path, tmp_path)
    links = revisions.refresh_links(spark, tmp_path, tmp_path)
    assert collect_by_flight_id(stored, "flight_year") == {
        2018: 2018,
        2019: 2020,
        2020: 2020,
    }
    assert collect_by_flight_id(links, "flight_id_pre") == {
        2018: None,
        2019: 2020,
        2020: None,
    }
    for table in (tmp_path / "revised_flights", tmp_path / "revised_links"):
        initial_folders = json.loads((table / "_commits/0000000001.json").read_text())[
            "folders"
        ]
        folders = Versions(spark, table).current_folders()
        assert folders[:3] == [f"{table}/{folder}" for folder in initial_folders]
        assert len(folders) == 5


def test_link_refresh_finds_predecessors_in_previous_time_block(spark, tmp_path):
    previous_flight = make_flight(1, f"{BLOCK_BOUNDARY - timedelta(2)} 00:01")
    new_flight = make_flight(2, f"{BLOCK_BOUNDARY} 00:00") | {
        "update_id": 1,
        "revised_at": 0,
    }
    write_table(tmp_path, "flight_records", [previous_flight])
    write_table(tmp_path, "flight_updates", [new_flight])
    assert collect_by_flight_id(
        revisions.refresh_links(spark, tmp_path), "gap_minutes"
    ) == {1: None, 2: 2879}


def test_end_to_end_pipeline_resumes_after_driver_failures(
    spark, awkward_data, tmp_path, commits
):
    job = partial(end_to_end.raw_files_to_dashboard, spark, awkward_data)
    stages = [
        "flight_records",
        "hybrid_model",
        "forecast_export",
        "schedule_delay_report",
    ]
    commits.stop_if = lambda table, mark: table in stages
    resumed, attempts = run_until_finished(partial(job, tmp_path / "out"))
    assert attempts == len(stages) + 1 and len(set(commits)) == len(commits)
    assert_same_rows(resumed, job())

    ingested = sql(awkward_data, loading_sql.INGESTED_FLIGHTS)
    write_table(tmp_path, "flight_records", ingested.to_pylist())
    write_table(tmp_path, "flight_forecasts", [])
    history = resumed.drop("forecast_count", "avg_delay_prediction")
    expected = sql(tmp_path, dashboard_sql.SCHEDULE_DELAY_REPORT).select(
        history.columns
    )
    assert_same_rows(history, expected)
    airports = Table(spark, tmp_path / "out/airport_airline_report").read()
    assert_same_rows(airports, sql(tmp_path, dashboard_sql.AIRPORT_AIRLINE_REPORT))
    forecast_years = ingested.drop_null()["flight_year"].to_pylist()
    assert sum(values(resumed, "forecast_count")) == forecast_years.count(2018) > 0


def test_input_fingerprint_changes_when_files_are_added(spark, tmp_path):
    (tmp_path / "a.parquet").write_text("a")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "b.parquet").write_text("b")
    assert files.fingerprint(spark, str(tmp_path)) != before
