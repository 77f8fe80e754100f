"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields a carrier reports per scheduled flight. crs_dep_time and crs_arr_time are HHMM integers.
REPORT_FIELDS = {
    "flight_date": DateType(),
    "flight_year": LongType(),
    "flight_quarter": LongType(),
    "flight_month": LongType(),
    "day_of_month": LongType(),
    "day_of_week": LongType(),
    "airline": StringType(),
    "marketing_airline_network": StringType(),
    "tail_number": StringType(),
    "origin": StringType(),
    "dest": StringType(),
    "origin_airport_id": LongType(),
    "dest_airport_id": LongType(),
    "crs_dep_time": LongType(),
    "crs_arr_time": LongType(),
    "dep_time_blk": StringType(),
    "arr_time_blk": StringType(),
    "cancelled": BooleanType(),
    "diverted": BooleanType(),
    "dep_delay": DoubleType(),
    "dep_delay_minutes": DoubleType(),
    "arr_delay_minutes": DoubleType(),
    "departure_delay_groups": DoubleType(),
    "crs_elapsed_time": DoubleType(),
    "actual_elapsed_time": DoubleType(),
    "air_time": DoubleType(),
    "taxi_out": DoubleType(),
    "taxi_in": DoubleType(),
    "distance_miles": DoubleType(),
}

FLIGHTS = _build_schema(flight_id=LongType(), **REPORT_FIELDS)

FLIGHT_IMPORTS = _build_schema(
    import_id=LongType(),
    source_file=StringType(),
    **dict.fromkeys(REPORT_FIELDS, StringType()),
)

FLIGHT_UPDATES = _build_schema(
    update_id=LongType(),
    revised_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    flight_id=LongType(),
    **REPORT_FIELDS,
)

FORECASTS = _build_schema(
    flight_date=DateType(),
    crs_dep_time=LongType(),
    crs_arr_time=LongType(),
    airline=StringType(),
    origin=StringType(),
    dest=StringType(),
    actual_departure_delay=DoubleType(),
    rf_prediction=DoubleType(),
    markov_prediction=DoubleType(),
    hybrid_model_prediction=DoubleType(),
)

FORECAST_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

TRIP_REQUESTS = _build_schema(
    request_id=LongType(),
    travel_date=DateType(),
    origin=StringType(),
    dest=StringType(),
    daypart=StringType(),
)

AIRPORTS = _build_schema(
    airport_code=StringType(),
    airport_id=LongType(),
    airport_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

# The same tail number under a different airline is treated as a different aircraft.
AIRCRAFT_KEYS = ("tail_number", "airline")

# Identifies a scheduled service regardless of date.
SERVICE_KEYS = ("crs_dep_time", "crs_arr_time", "origin", "dest", "airline")

# Forecasts have no flight_id, so they join to flights on date and service.
SCHEDULED_FLIGHT_KEYS = ("flight_date", *SERVICE_KEYS)
