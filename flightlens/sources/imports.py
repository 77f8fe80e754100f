"""Ingest yearly flight files with differing schemas into a single typed table."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from flightlens.concurrency import run_concurrently, spread
from flightlens.functions import parsing
from flightlens.schemas import REPORT_FIELDS
from flightlens.sources import files
from flightlens.sources.frames import require_columns
from flightlens.sources.scratch import materialize
from flightlens.sources.tables import CommitMarker, PublishedTable, Table

STORED_YEAR = "stored_year"

# Maps column names in the public US on-time performance files to ours. Names that differ only by
# case are omitted.
SOURCE_COLUMN_MAPPING = {
    "FlightDate": "flight_date",
    "Year": "flight_year",
    "Quarter": "flight_quarter",
    "Month": "flight_month",
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "OriginAirportID": "origin_airport_id",
    "DestAirportID": "dest_airport_id",
    "CRSDepTime": "crs_dep_time",
    "CRSArrTime": "crs_arr_time",
    "DepTimeBlk": "dep_time_blk",
    "ArrTimeBlk": "arr_time_blk",
    "DepDelay": "dep_delay",
    "DepDelayMinutes": "dep_delay_minutes",
    "ArrDelayMinutes": "arr_delay_minutes",
    "DepartureDelayGroups": "departure_delay_groups",
    "CRSElapsedTime": "crs_elapsed_time",
    "ActualElapsedTime": "actual_elapsed_time",
    "AirTime": "air_time",
    "TaxiOut": "taxi_out",
    "TaxiIn": "taxi_in",
    "Distance": "distance_miles",
}

_PARSERS = {
    DateType(): parsing.parse_flight_date,
    LongType(): parsing.parse_long,
    DoubleType(): parsing.parse_double,
    BooleanType(): parsing.parse_flag,
    StringType(): lambda text: F.nullif(text, F.lit("")),
}


def _has_valid_date() -> Column:
    return parsing.parse_flight_date(F.trim("flight_date")).isNotNull()


def open_yearly_table(spark: SparkSession, path: str) -> Table:
    """Open a flight table partitioned by year. Apply ``with_stored_year`` before writing to it."""
    return PublishedTable(spark, path, partition_by=STORED_YEAR, gather=False)


def with_stored_year(flights: DataFrame) -> DataFrame:
    """Add the year partition column, derived from ``flight_date`` rather than the reported year."""
    return flights.withColumn(STORED_YEAR, F.year("flight_date"))


def parse_valid_imports(imports: DataFrame) -> DataFrame:
    """Parse raw rows with a valid date into typed flights with their source file and year.

    Other unparseable values become null without dropping the row. Supports streaming DataFrames.
    """
    # Trim in a separate projection to keep each generated method small enough for the JIT compiler.
    trimmed = imports.filter(_has_valid_date()).withColumns(
        {c: F.trim(c) for c in REPORT_FIELDS}
    )
    flights = trimmed.select(
        F.col("import_id").alias("flight_id"),
        *[
            _PARSERS[data_type](name).alias(name)
            for name, data_type in REPORT_FIELDS.items()
        ],
        "source_file",
    )
    return with_stored_year(flights)


def filter_invalid_imports(imports: DataFrame) -> DataFrame:
    """Return the raw rows with a missing or unparseable date, unmodified."""
    return imports.filter(~_has_valid_date())


def ingest_imports(
    imports: DataFrame, flights: Table, quarantine: Table, marker: CommitMarker = None
) -> Table:
    """Overwrite the yearly table with valid rows and the quarantine table with invalid rows.

    The flights are committed last, so their ``marker`` confirms that both tables were written.
    """
    quarantine.replace(filter_invalid_imports(imports), mark=marker)
    return flights.replace(
        parse_valid_imports(spread(imports, "import_id")), mark=marker
    )


def read_yearly_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read source Parquet or CSV files as strings and assign row IDs for ``ingest_imports``.

    Files may differ in column order, types and extra columns. Files with the same CSV header or
    Parquet schema share one scan. The result is materialized because the generated IDs would
    otherwise depend on the partitioning of each later scan.
    """
    df = reduce(
        DataFrame.unionByName, scan_grouped_by_schema(spark, list(map(str, paths)))
    )
    return materialize(
        df.select(F.monotonically_increasing_id().alias("import_id"), "*")
    )


def scan_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Group files by schema and read each group as strings. Each directory is read separately."""
    signatures = run_concurrently(
        spark,
        [partial(_read_schema_signature, spark, path) for path in paths],
        at_once=16,
    )
    paths_by_schema = defaultdict(list)
    for path, signature in zip(paths, signatures, strict=True):
        paths_by_schema[signature].append(path)
    return [_read_as_text(spark, group) for group in paths_by_schema.values()]


def _is_csv(path: str) -> bool:
    return ".csv" in path.rstrip("/").rpartition("/")[2].lower()


def _read_schema_signature(spark: SparkSession, path: str) -> str | None:
    if files.is_folder(spark, path):
        return path
    return (
        files.read_first_line(spark, path)
        if _is_csv(path)
        else files.read_parquet_schema(spark, path)
    )


def _read_as_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    options = {"format": "csv", "header": True, "escape": '"'}
    options = options if _is_csv(paths[0]) else {"format": "parquet"}
    df = spark.read.load(
        paths, schema=spark.read.load(paths[0], **options).schema, **options
    )
    df = df.withColumnsRenamed(SOURCE_COLUMN_MAPPING)
    require_columns(df, REPORT_FIELDS)
    if isinstance(df.select("flight_date").schema[0].dataType, TimestampType):
        # Casting a timestamp to string uses the session time zone, which could shift the date.
        utc_timestamp = F.convert_timezone(None, F.lit("UTC"), "flight_date")
        df = df.withColumn("flight_date", utc_timestamp)
    return df.select(
        F.col("_metadata.file_name").alias("source_file"),
        *[F.col(name).cast("string").alias(name) for name in REPORT_FIELDS],
    )
