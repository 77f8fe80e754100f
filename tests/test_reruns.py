"""Reruns in the same output directory reflect the current input and write only what changed."""

import shutil
from datetime import datetime, timedelta
from functools import partial

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from flightlens.plans import dashboard, loading, revisions
from flightlens.sources.datasets import table_path
from flightlens.sources.tables import CURRENT_VERSION_DIR
from tests.helpers import assert_same_rows, make_flight, sql, write_table
from tests.test_recovery import REVISION_JOBS


def test_revised_tables_match_full_rebuild_after_new_flights(
    spark, awkward_data, tmp_path
):
    records, updates = (
        pq.read_table(table_path(awkward_data, name)).to_pylist()
        for name in ("flight_records", "flight_updates")
    )
    write_table(tmp_path, "flight_records", records[::2])
    write_table(tmp_path, "flight_updates", updates[:150])
    for job in REVISION_JOBS:
        job(spark, tmp_path, tmp_path / "out")
    shutil.copy(table_path(awkward_data, "flight_records"), tmp_path)
    write_table(tmp_path, "flight_updates", updates[150:])
    for job, query in REVISION_JOBS.items():
        assert_same_rows(
            job(spark, tmp_path, tmp_path / "out"), sql(awkward_data, query)
        )


def test_rows_written_scale_with_revisions_not_table_size(spark, tmp_path):
    start = datetime(2018, 1, 1, 8)
    records = [make_flight(day, str(start + timedelta(day))) for day in range(5 * 365)]
    updates = [
        record | {"dep_delay": 9.0, "update_id": update_id, "revised_at": 0}
        for update_id, record in enumerate(records[::60])
    ]
    write_table(tmp_path, "flight_records", records)
    write_table(tmp_path, "flight_updates", updates)
    # Each revision deletes and reinserts the flight, its link and the next leg's link.
    for job, table, rows_per_update in [
        (revisions.upsert_flight_updates, "revised_flights", 2),
        (revisions.refresh_links, "revised_links", 4),
    ]:
        assert_same_rows(
            job(spark, tmp_path, tmp_path), sql(tmp_path, REVISION_JOBS[job])
        )
        [patch_dir] = (tmp_path / table).glob("version=v2-*")
        assert ds.dataset(patch_dir).count_rows() == rows_per_update * len(updates)


def test_direct_file_reads_exclude_stale_output(spark, awkward_data, tmp_path):
    read_csv = partial(spark.read.csv, header=True, escape='"', multiLine=True)
    for job, name, read in [
        (loading.export_forecast_csv, "forecast_export", read_csv),
        (loading.ingest_yearly_files, "flight_records", spark.read.parquet),
        (
            dashboard.airport_airline_report,
            "airport_airline_report",
            spark.read.parquet,
        ),
    ]:
        job(spark, awkward_data, tmp_path)
        expected_count = job(spark, awkward_data, tmp_path).count()
        assert read(str(tmp_path / name)).count() == expected_count
        assert (
            read(str(tmp_path / name / CURRENT_VERSION_DIR)).count() == expected_count
        )
