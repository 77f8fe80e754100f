"""Lossless CSV export of forecasts, and a strict loader for potentially malformed downloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from flightlens.concurrency import spread
from flightlens.functions import parsing
from flightlens.schemas import FORECASTS
from flightlens.sources.frames import conform_to_schema
from flightlens.sources.scratch import cached, materialize
from flightlens.sources.tables import FileFormat, CommitMarker, PublishedTable, Table

# The CSV header that the dashboard expects for each forecast column.
DISPLAY_NAMES = {
    "flight_date": "FlightDate",
    "crs_dep_time": "CRSDepTime",
    "crs_arr_time": "CRSArrTime",
    "airline": "Airline",
    "origin": "Origin",
    "dest": "Dest",
    "actual_departure_delay": "Actual Departure Delay",
    "rf_prediction": "RF Prediction",
    "markov_prediction": "Markov Prediction",
    "hybrid_model_prediction": "Hybrid Model Prediction",
}

_KEY_COLUMNS = tuple(
    column.name for column in FORECASTS if column.dataType != DoubleType()
)
_MEASURE_COLUMNS = tuple(
    column.name for column in FORECASTS if column.dataType == DoubleType()
)

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_CSV_FORMAT = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Null is written as an empty field and an empty string as "". Spark reads both as null unless
    # nullValue is overridden, so set it to Unicode noncharacters, which never occur in text.
    read_options={
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\ufdd0\ufdd1",
        "mode": "FAILFAST",
    },
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")(?:[^",]++|"[^",]*+")*+'
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FORECASTS) - 1}}}\z"
_HEADER_PATTERN = rf'\A("?){DISPLAY_NAMES["flight_date"]}\1(?:,|\z)'

_PARSERS = {
    DateType(): parsing.parse_iso_date,
    LongType(): lambda text: parsing.parse_long(text, parsing.INTEGER),
    DoubleType(): parsing.parse_scientific,
    StringType(): lambda text: text,
}


def build_prediction_report(
    forecasts: DataFrame, keys: tuple[str, ...] = _KEY_COLUMNS
) -> DataFrame:
    """Select ``keys``, the actual delay and the three predictions, renamed to display names."""
    return forecasts.select(*keys, *_MEASURE_COLUMNS).withColumnsRenamed(DISPLAY_NAMES)


def open_csv_export(spark: SparkSession, path: str) -> Table:
    """Return a table handle for the CSV export at ``path``."""
    return PublishedTable(spark, path, file_format=_CSV_FORMAT)


def export_predictions(
    forecasts: DataFrame, path: str, commit_marker: CommitMarker = None
) -> Table:
    """Overwrite the CSV export at ``path``, using the display names as each file's header."""
    report = build_prediction_report(conform_to_schema(forecasts, FORECASTS))
    return open_csv_export(forecasts.sparkSession, path).replace(
        report, mark=commit_marker
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export at ``path``, restoring the forecast schema's column names and types."""
    display_to_column = {display: name for name, display in DISPLAY_NAMES.items()}
    return conform_to_schema(
        open_csv_export(spark, path).read().withColumnsRenamed(display_to_column),
        FORECASTS,
    )


def read_forecast_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read downloaded CSV files as raw lines, materialized to keep ``line_id`` stable."""
    lines = spark.read.text(list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )
    return materialize(lines)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_missing = field.isin("", "null", '""', '"null"')
    return (
        F.when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_forecast_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed forecast columns, with any parse error in ``problem``.

    Spark's CSV reader silently repairs unclosed quotes and accepts numbers such as ``NaN`` or
    ``1d``, which would let a truncated download pass validation.
    """
    text = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    records = lines.filter(text.isNull() | ~text.rlike(_HEADER_PATTERN)).withColumn(
        "fields", F.when(text.rlike(_RECORD_PATTERN), fields)
    )
    raw_columns = {
        f"raw_{c.name}": _unquote_field(F.col("fields")[i])
        for i, c in enumerate(FORECASTS)
    }
    typed_columns = {
        c.name: _PARSERS[c.dataType](F.col(f"raw_{c.name}")) for c in FORECASTS
    }
    parse_error = F.coalesce(
        F.when(F.col("fields").isNull(), f"not a record of {len(FORECASTS)} fields"),
        *[
            F.when(F.isnotnull(f"raw_{name}") & F.isnull(name), f"unreadable {name}")
            for name in FORECASTS.names
        ],
    )
    parsed_df = records.withColumns(raw_columns).withColumns(typed_columns)
    return parsed_df.select(
        *lines.columns, *FORECASTS.names, parse_error.alias("problem")
    )


def load_forecast_lines(lines: DataFrame, forecasts: Table, quarantine: Table) -> Table:
    """Overwrite ``forecasts`` with the valid records and ``quarantine`` with the malformed lines."""
    is_malformed = F.isnotnull("problem")
    parsed_df = parse_forecast_lines(spread(lines, "line_id"))
    with cached(
        parsed_df.withColumn("line_text", F.when(is_malformed, F.col("line_text")))
    ) as cached_df:
        quarantine.replace(
            cached_df.filter(is_malformed).select(*lines.columns, "problem")
        )
        return forecasts.replace(
            cached_df.filter(~is_malformed).select("line_id", *FORECASTS.names)
        )
