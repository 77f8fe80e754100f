"""Filter rows by period, status, completeness, group size and rank."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName
from flightlens.operators.skew import join_lookup
from flightlens.schemas import REPORT_FIELDS
from flightlens.sources.scratch import materialize


def filter_period(
    flights: DataFrame,
    year: int | None = None,
    months: Sequence[int] | None = None,
    day: int | None = None,
) -> DataFrame:
    """Filter flights by reported year, months and day of month. None skips that filter."""
    if year is not None:
        flights = flights.filter(F.col("flight_year") == year)
    if months is not None:
        flights = flights.filter(F.col("flight_month").isin(list(months)))
    if day is not None:
        flights = flights.filter(F.col("day_of_month") == day)
    return flights


def filter_dates(df: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Filter ``flight_date`` to an inclusive range. ``end`` defaults to ``start``."""
    return df.filter(F.col("flight_date").between(start, end or start))


@dataclass(frozen=True)
class Period:
    """An inclusive range of flight dates, optionally restricted to specific months."""

    start: date
    end: date
    months: Sequence[int] | None = None

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of_year(cls, year: int, months: Sequence[int] | None = None) -> "Period":
        """Create a period for a full year or specific months of it."""
        return cls(date(year, 1, 1), date(year, 12, 31), months)

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Create a period for a single day."""
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse ``2018``, ``2019:1,2`` (months), ``2018-08-13`` or ``2018-06-01..2018-10-31``."""
        if "-" in text:
            start, _, end = text.partition("..")
            return cls(date.fromisoformat(start), date.fromisoformat(end or start))
        year, _, months = text.partition(":")
        return cls.of_year(
            int(year), tuple(map(int, months.split(","))) if months else None
        )

    @property
    def years(self) -> range:
        """The calendar years that overlap the period."""
        return range(self.start.year, self.end.year + 1)

    def contains(self, date_col: Column) -> Column:
        """Return a predicate that is true for dates in the period."""
        in_range = date_col.between(self.start, self.end)
        return (
            in_range
            if self.months is None
            else in_range & F.month(date_col).isin(list(self.months))
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``flight_date`` is in the period."""
        return df.filter(self.contains(F.col("flight_date")))


@dataclass(frozen=True)
class ReportedPeriod:
    """A named period matched on the reported date parts. ``onward`` also includes later years."""

    name: str
    year: int
    months: Sequence[int] | None = None
    day: int | None = None
    onward: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"{self.name!r} cannot name a folder; use letters, digits, _ and -"
            )

    @classmethod
    def parse(cls, text: str) -> "ReportedPeriod":
        """Parse ``NAME=`` plus ``2018``, ``2019:1,2`` (months), ``2018-08-13`` or ``2019..``."""
        name, _, period_spec = text.partition("=")
        if "-" in period_spec:
            day = date.fromisoformat(period_spec)
            return cls(name, day.year, (day.month,), day.day)
        period = Period.parse(period_spec.removesuffix(".."))
        return cls(
            name, period.start.year, period.months, onward=period_spec.endswith("..")
        )

    def select(self, flights: DataFrame) -> DataFrame:
        """Return the flights whose reported date parts match the period."""
        year = F.col("flight_year")
        flights_in_years = flights.filter(
            year >= self.year if self.onward else year == self.year
        )
        return filter_period(flights_in_years, None, self.months, self.day)


def operated_flights(flights: DataFrame) -> DataFrame:
    """Return flights where ``cancelled`` is false. Diverted flights count as operated."""
    return flights.filter(~F.col("cancelled"))


def is_complete(columns: Sequence[str] = tuple(REPORT_FIELDS)) -> Column:
    """Check that all ``columns`` are non-null. Defaults to every flight report field."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = tuple(REPORT_FIELDS)
) -> DataFrame:
    """Drop rows with a null in ``columns``. By default this drops flights without actual times."""
    return df.filter(is_complete(columns))


def filter_known_delays(linked_legs: DataFrame, previous_delay_col: str) -> DataFrame:
    """Keep linked legs whose departure delay and previous leg's delay are both non-null."""
    return drop_incomplete(linked_legs, ["dep_delay", previous_delay_col])


def filter_min_support(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keep rows in groups with more than ``min_rows`` rows. Scans the input twice."""
    frequent_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > min_rows).select(*keys)
    )
    return join_lookup(df, materialize(frequent_keys), keys, "inner")


def first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``flight_id`` per key, plus ``aggregates``.

    Uses an aggregation instead of a ranking window, so large groups are reduced before the shuffle.
    """
    first_row = F.min(F.struct("flight_id", *columns)).alias("first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *aggregates)
        .select("first.*", "*")
        .drop("first")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 100) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a one-based ``row_position``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_position"), "*"
    )
