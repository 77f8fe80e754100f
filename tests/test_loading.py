"""Test that ingestion, export and validation account for every row without data loss."""

import csv
import math
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from flightlens.operators.selection import Period
from flightlens.plans import inspection, loading
from flightlens.schemas import FLIGHTS, FORECAST_LINES, FORECASTS, REPORT_FIELDS
from flightlens.sources import forecast_csv, imports
from flightlens.sources.datasets import (
    read_flights,
    read_forecasts,
    read_table,
    table_path,
)
from flightlens.sources.tables import Table
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_flight,
    make_df,
    values,
)


def test_imports_are_partitioned_by_year_or_quarantined_unchanged(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        stored = loading.ingest_yearly_files(spark, awkward_data, tmp_path)
    raw = read_table(spark, awkward_data, "flight_imports")
    quarantine = Table(spark, tmp_path / "import_quarantine").read()
    assert stored.count() + quarantine.count() == raw.count()
    assert_same_rows(
        quarantine, raw.join(stored, raw.import_id == stored.flight_id, "left_anti")
    )
    folders = imports.open_yearly_table(
        spark, tmp_path / "flight_records"
    ).current_folders()
    assert {Path(f).name for f in folders} >= {
        f"stored_year={year}" for year in (2017, 2018, 2019)
    }


def test_ingests_parquet_and_csv_source_files(spark, tmp_path):
    reports = [
        make_flight(0, "2018-01-01 09:05"),
        make_flight(0, "2019-07-04 00:05", airline='Ñu "Sky", Inc.'),
    ]
    headers = {name: header for header, name in imports.SOURCE_COLUMN_MAPPING.items()}
    parquet_row, csv_row = (
        {headers.get(name, name.title()): report[name] for name in REPORT_FIELDS}
        | {"Extra": 1}
        for report in reports
    )
    parquet_row["FlightDate"] = datetime(2018, 1, 1, tzinfo=UTC)
    (folder := tmp_path / "yearly_files").mkdir()
    pq.write_table(pa.Table.from_pylist([parquet_row]), folder / "2018.parquet")
    pyarrow.csv.write_csv(pa.Table.from_pylist([csv_row]), folder / "2019.csv")

    loading.ingest_yearly_files(spark, tmp_path, tmp_path / "out")
    stored = read_flights(spark, tmp_path / "out").orderBy("flight_date")
    assert values(stored, *REPORT_FIELDS) == [
        tuple(map(r.get, REPORT_FIELDS)) for r in reports
    ]
    assert len(set(values(stored, "flight_id"))) == 2


def test_files_with_same_format_and_schema_share_one_scan(spark, tmp_path):
    for index in range(12):
        report = make_arrow_table(
            [make_flight(0, distance_miles=float(index))], FLIGHTS
        )
        report = report.select(report.column_names[:: (1, -1)[index % 2]])
        if index < 6:
            pq.write_table(report, tmp_path / f"{index}.parquet")
        else:
            with pa.output_stream(
                str(tmp_path / f"{index}.csv{'.gz' * (index > 9)}")
            ) as file:
                pyarrow.csv.write_csv(report, file)
    paths = sorted(map(str, tmp_path.iterdir()))
    assert [
        len(scan.inputFiles()) for scan in imports.scan_grouped_by_schema(spark, paths)
    ] == [3] * 4
    loaded = imports.parse_valid_imports(imports.read_yearly_files(spark, paths))
    assert sorted(values(loaded, "distance_miles")) == list(range(12))


def test_exported_forecasts_load_as_source_files(spark, small_data, tmp_path):
    loading.export_forecast_csv(spark, small_data, tmp_path)
    [export_dir] = Table(spark, tmp_path / "forecast_export").current_folders()
    shutil.copytree(export_dir, tmp_path / "forecast_files")
    loading.load_forecast_files(spark, tmp_path, tmp_path)
    assert_same_rows(read_forecasts(spark, tmp_path), read_forecasts(spark, small_data))


def test_missing_table_error_lists_expected_paths(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="flight_imports.parquet nor .*yearly_files"
    ):
        loading.ingest_yearly_files(spark, tmp_path)


def test_date_range_extract_prunes_year_partitions(spark, awkward_data, tmp_path):
    january = loading.extract_date_range(
        spark, awkward_data, tmp_path, Period.parse("2019:1")
    )
    flights = read_flights(spark, awkward_data)
    assert_same_rows(
        january, flights.filter("flight_date BETWEEN '2019-01-01' AND '2019-01-31'")
    )
    assert all("stored_year=2019" in path for path in january.inputFiles())
    yearly_table = imports.open_yearly_table(spark, tmp_path / "flights_by_year")
    assert yearly_table.read().count() == flights.count()


def test_schema_error_lists_missing_columns(spark, tmp_path):
    incomplete = make_arrow_table([make_flight(1)], FLIGHTS).drop_columns(
        ["tail_number", "taxi_in"]
    )
    pq.write_table(incomplete, table_path(tmp_path, "flight_records"))
    with pytest.raises(ValueError, match="tail_number, taxi_in"):
        inspection.validate_flights(spark, str(tmp_path))


def test_each_flight_is_either_valid_or_quarantined(spark, awkward_data, tmp_path):
    inspection.validate_flights(spark, awkward_data, tmp_path)
    valid_flights = Table(spark, tmp_path / "sound_flights").read()
    quarantine = Table(spark, tmp_path / "flight_quarantine").read()
    all_flights = valid_flights.unionByName(quarantine.drop("broken_rules"))
    assert_same_rows(all_flights, read_flights(spark, awkward_data))


def test_forecast_csv_round_trip(spark, tmp_path):
    texts = [
        "",
        " ",
        None,
        "null",
        ' Ñu "Sky", Inc. ',
        '"',
        '""',
        "a\nb",
        "a\r\nb\r",
        "\\",
        "#x",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    records = [{}, {}, {"flight_date": date(1, 1, 1), "crs_dep_time": -(2**63)}]
    records += [{"airline": text, "dest": text} for text in texts]
    records += [{"rf_prediction": number} for number in numbers]
    forecasts = make_df(spark, records, FORECASTS)
    forecast_csv.export_predictions(forecasts.limit(1), tmp_path)
    export = forecast_csv.export_predictions(forecasts, tmp_path)

    loaded = forecast_csv.read_predictions(spark, tmp_path)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, forecasts.collect()))
    for part in Path(*export.current_folders()).glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == list(forecast_csv.DISPLAY_NAMES.values())
        assert all(len(line) == len(header) for line in lines)


def _parse(spark, texts):
    lines = [
        {"line_id": i, "file_name": "f.csv", "line_text": t}
        for i, t in enumerate(texts)
    ]
    return forecast_csv.parse_forecast_lines(make_df(spark, lines, FORECAST_LINES))


def test_parses_valid_forecast_lines(spark):
    long_name = 'x"' * 20_000
    texts = [
        "FlightDate,CRSDepTime",
        '"FlightDate"',
        '2022-03-06T00:00:00.000+0000,-5,"9999","Ñu ""Sky"", Inc.", A ,"",2.86E-4,null,,7',
        ",,,,,,,,,",
        f',,,"{long_name.replace('"', '""')}",,,,,,',
    ]
    assert values(_parse(spark, texts), *FORECASTS.names, "problem") == [
        (
            date(2022, 3, 6),
            -5,
            9999,
            'Ñu "Sky", Inc.',
            " A ",
            None,
            2.86e-4,
            None,
            None,
            7.0,
            None,
        ),
        (None,) * 11,
        (None,) * 3 + (long_name,) + (None,) * 7,
    ]


def test_malformed_forecast_lines_report_rejection_reason(spark):
    # The malformed lines are synthetic.
    format_error = "not a record of 10 fields"
    expected_errors = {
        None: format_error,
        "": format_error,
        "download interrupted " * 5000: format_error,
        "2022-03-06,925,1033,X,A,B,0,1,2": format_error,
        "2022-03-06,925,1033,X,A,B,0,1,2,3,4": format_error,
        '2022-03-06,925,1033,X,A,B,0,1,2,"3': format_error,
        '2022-03-06,925,1033,X",A,B,0,1,2,3': format_error,
        "2022-02-30,925,1033,X,A,B,0,1,2,3": "unreadable flight_date",
        "2022-03-06,9:25,1033,X,A,B,0,1,2,3": "unreadable crs_dep_time",
        "2022-03-06,925, 1033,X,A,B,0,1,2,3": "unreadable crs_arr_time",
        "2022-03-06,925,1033,X,A,B,0,NaN,2,3": "unreadable rf_prediction",
    }
    assert (
        dict(values(_parse(spark, expected_errors), "line_text", "problem"))
        == expected_errors
    )


def test_every_forecast_line_is_accounted_for(spark, awkward_data, tmp_path):
    loaded = loading.load_forecast_files(spark, awkward_data, tmp_path)
    quarantine = Table(spark, tmp_path / "forecast_quarantine").read()
    lines = read_table(spark, awkward_data, "forecast_lines")
    headers = lines.filter("line_text LIKE 'FlightDate,%'")
    not_loaded = lines.join(loaded, "line_id", "left_anti")
    assert_same_rows(quarantine.drop("problem").unionByName(headers), not_loaded)
