"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.schemas import FLIGHTS
from flightlens.sources.datasets import TABLE_SCHEMAS, table_path
from flightlens.sources.frames import conform_to_schema


def make_flight(
    flight_id: int, departure: str = "2018-03-01 08:00", **overrides
) -> dict:
    """Build a complete, consistent flight record, then apply ``overrides``."""
    dep_time = datetime.fromisoformat(departure)
    defaults = {
        "flight_id": flight_id,
        "flight_date": dep_time.date(),
        "flight_year": dep_time.year,
        "flight_quarter": (dep_time.month + 2) // 3,
        "flight_month": dep_time.month,
        "day_of_month": dep_time.day,
        "day_of_week": dep_time.isoweekday(),
        "airline": "X",
        "marketing_airline_network": "XX",
        "tail_number": "N1",
        "origin": "AAA",
        "dest": "BBB",
        "origin_airport_id": 1,
        "dest_airport_id": 2,
        "crs_dep_time": dep_time.hour * 100 + dep_time.minute,
        "crs_arr_time": 2300,
        "dep_time_blk": f"{dep_time.hour:02d}00-{dep_time.hour:02d}59",
        "arr_time_blk": "2300-2359",
        "cancelled": False,
        "diverted": False,
        "dep_delay": 0.0,
        "dep_delay_minutes": 0.0,
        "arr_delay_minutes": 0.0,
        "departure_delay_groups": 0.0,
        "crs_elapsed_time": 90.0,
        "actual_elapsed_time": 90.0,
        "air_time": 70.0,
        "taxi_out": 12.0,
        "taxi_in": 8.0,
        "distance_miles": 500.0,
    }
    return defaults | overrides


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema=FLIGHTS
) -> DataFrame:
    """Build a DataFrame matching the output of the library's readers. Missing keys become null."""
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(records, schema), schema), schema
    )


def write_table(data_dir: Path | str, name: str, records: Iterable[Mapping]) -> str:
    """Write records to the named input table and return the data directory."""
    Path(data_dir).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(records, TABLE_SCHEMAS[name]), table_path(str(data_dir), name)
    )
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, which would mislead this optimizer.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in TABLE_SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(path).create_view(name)
        return connection.sql(query).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, preserving row order."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def collect_by_flight_id(df: DataFrame, *columns: str) -> dict:
    """Collect column values into a dict keyed by flight ID, which must be unique."""
    rows = values(df, "flight_id", *columns)
    values_by_id = {
        key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        f.name
        for f in table.schema
        if f.name not in float_cols and not pa.types.is_list(f.type)
    ]
    sorted_table = table.sort_by(
        [(name, "ascending") for name in exact_cols + float_cols]
    )
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(x, 1e-9, 1e-7) if isinstance(x, float) else x
                for x in expected_row
            )
            assert actual_row == tuple(
                approx_row
            ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
