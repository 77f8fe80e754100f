"""Historical and forecast delay per schedule slot, and flight recommendations.

A *slot* is a service on one weekday of one month, aggregated across all years.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import (
    calendar_parts,
    daypart,
    hhmm_text,
    same_weekday_and_month,
)
from flightlens.functions.delays import lenient_minutes, per_flight
from flightlens.operators.selection import drop_incomplete, top_k_per_group
from flightlens.operators.skew import find_hot_keys, join_salted
from flightlens.schemas import SERVICE_KEYS

SEASON_KEYS = ("day_of_week_num", "flight_month")
SLOT_KEYS = (*SEASON_KEYS, *SERVICE_KEYS)

_ROUTE_KEYS = ("origin", "dest")
_RECOMMENDATION_COLUMNS = (
    "choice_rank",
    "crs_dep_time",
    "crs_arr_time",
    "airline",
    "flight_count",
    "avg_delay_actual",
    "mean_prediction",
)


def _season_columns(date_col: str) -> list[Column]:
    date_parts = calendar_parts(date_col)
    return [
        date_parts["weekday"].alias("day_of_week_num"),
        date_parts["month"].alias("flight_month"),
    ]


def aggregate_slot_history(flights: DataFrame) -> DataFrame:
    """Compute the mean of departure plus arrival delay and the flight count per slot.

    Missing delays are treated as 0. The count includes only flights with a ``flight_date``.
    """
    total_delay = lenient_minutes("dep_delay_minutes") + lenient_minutes(
        "arr_delay_minutes"
    )
    return flights.groupBy(*_season_columns("flight_date"), *SERVICE_KEYS).agg(
        F.avg(total_delay).alias("avg_delay_actual"),
        F.count("flight_date").alias("count_of_flights"),
    )


def aggregate_slot_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the sum and mean of hybrid forecasts per slot, and those flights' mean delay."""
    prediction = F.col("hybrid_model_prediction")
    return forecasts.groupBy(*_season_columns("flight_date"), *SERVICE_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count(prediction).alias("forecast_count"),
        F.zeroifnull(F.sum(prediction)).alias("sum_delay_prediction"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(F.when(prediction.isNotNull(), F.col("actual_departure_delay"))).alias(
            "mean_actual"
        ),
    )


def join_slot_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Left join slot history to slot forecasts. Slots with a null join key get no forecast."""
    # Both sides are already partitioned by slot, so a sort-merge join needs no extra shuffle.
    return history.join(forecast.hint("merge"), list(SLOT_KEYS), "left")


def schedule_delay_report(
    flights: DataFrame, forecasts: DataFrame, with_forecast_count: bool = False
) -> DataFrame:
    """Build the dashboard's slot table, with labels, historical delay and forecast delay.

    ``avg_delay_prediction`` divides the slot's forecast total by its flight count, including
    flights without a forecast. ``with_forecast_count`` adds the number of forecasts. See
    ``aggregate_slot_forecasts`` for the mean over forecast flights only.
    """
    slots = join_slot_forecast(
        aggregate_slot_history(flights), aggregate_slot_forecasts(forecasts)
    )
    report = slots.select(
        *SEASON_KEYS,
        "crs_dep_time",
        "crs_arr_time",
        hhmm_text("crs_dep_time").alias("dep_time_text"),
        hhmm_text("crs_arr_time").alias("arr_time_text"),
        daypart("crs_dep_time").alias("dep_time_bin"),
        daypart("crs_arr_time").alias("arr_time_bin"),
        *_ROUTE_KEYS,
        "airline",
        "avg_delay_actual",
        "count_of_flights",
        F.zeroifnull("forecast_count").alias("forecast_count"),
        per_flight("sum_delay_prediction", "count_of_flights").alias(
            "avg_delay_prediction"
        ),
    )
    return report if with_forecast_count else report.drop("forecast_count")


def _get_bookable_slots(flights: DataFrame, forecasts: DataFrame) -> DataFrame:
    history = aggregate_slot_history(
        drop_incomplete(flights, ["flight_date", *SERVICE_KEYS])
    )
    slots = join_slot_forecast(history, aggregate_slot_forecasts(forecasts))
    return slots.withColumnRenamed("count_of_flights", "flight_count")


def _select_least_delayed(slots: DataFrame, keys: tuple[str, ...], k: int) -> DataFrame:
    # Round so that floating-point summation order cannot affect tie-breaking.
    forecast_order = F.round("mean_prediction", 6).asc_nulls_last()
    order_by = [
        forecast_order,
        "avg_delay_actual",
        "crs_dep_time",
        "crs_arr_time",
        "airline",
    ]
    return top_k_per_group(slots, keys, order_by, k, "choice_rank")


def recommend_flights(
    flights: DataFrame,
    forecasts: DataFrame,
    target_date: date,
    origin: str | None = None,
    dest: str | None = None,
    time_of_day: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` slots per route with the lowest forecast delay for ``target_date``.

    Slots are matched on weekday and month. Those without a forecast rank last, ordered by
    historical delay.
    """
    predicate = same_weekday_and_month("flight_date", target_date)
    filter_cols = (F.col("origin"), F.col("dest"), daypart("crs_dep_time"))
    for column, value in zip(filter_cols, (origin, dest, time_of_day), strict=True):
        if value is not None:
            predicate &= column == value
    slots = _get_bookable_slots(flights.filter(predicate), forecasts.filter(predicate))
    return _select_least_delayed(slots, _ROUTE_KEYS, k).select(
        *_ROUTE_KEYS, *_RECOMMENDATION_COLUMNS
    )


def recommend_flights_for_requests(
    requests: DataFrame, flights: DataFrame, forecasts: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend flights for a table of search requests, as in ``recommend_flights``.

    A null ``daypart`` matches any time of day. Slots are ranked once per search key, so each
    request joins to at most ``k`` rows, however popular or densely served its route is.
    """
    search_keys = (*_ROUTE_KEYS, *SEASON_KEYS, "daypart")
    matching_dayparts = F.explode(F.array(daypart("crs_dep_time"), F.lit(None)))
    slots = _get_bookable_slots(flights, forecasts).withColumn(
        "daypart", matching_dayparts
    )
    searches = requests.select(
        "request_id", *_ROUTE_KEYS, *_season_columns("travel_date"), "daypart"
    )
    top_slots = _select_least_delayed(slots, search_keys, k)
    hot_keys = find_hot_keys(searches, search_keys, "request_id")
    recommendations = join_salted(
        searches, top_slots, search_keys, "inner", hot_keys, "request_id"
    )
    return recommendations.select("request_id", *_RECOMMENDATION_COLUMNS)
