"""Date and time expressions for flight schedules.

Schedules store local times as HHMM integers (905 is 09:05, 2400 is the next midnight) with no time
zone. Operators use epoch minutes (whole minutes since 1970-01-01), so results are independent of
the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 1440
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Inclusive HHMM range of each daypart; everything else is night.
DAYPARTS = {"Morning": (400, 1199), "Afternoon": (1200, 1699), "Evening": (1700, 1999)}
NIGHT = "Night"


def minute_of_day(hhmm: ColumnOrName) -> Column:
    """Convert HHMM to minutes after midnight; null if outside 0-2400 or if minutes exceed 59."""
    hhmm = as_column(hhmm)
    minutes = hhmm % 100
    return F.when(
        hhmm.between(0, 2400) & (minutes < 60), F.floor(hhmm / 100) * 60 + minutes
    )


def scheduled_epoch_minutes(day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Convert a date and HHMM time to epoch minutes; null if either is null or invalid."""
    return F.unix_date(day).cast("long") * MINUTES_PER_DAY + minute_of_day(hhmm)


def scheduled_timestamp(day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Convert a date and HHMM time to ``TIMESTAMP_NTZ``; null if either is null or invalid."""
    return epoch_minutes_to_timestamp(scheduled_epoch_minutes(day, hhmm))


def epoch_minutes_to_timestamp(minute: ColumnOrName) -> Column:
    """Convert epoch minutes to ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MINUTE", minute, F.expr(_EPOCH))


def timestamp_to_epoch_minutes(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch minutes."""
    return minutes_between(F.expr(_EPOCH), timestamp)


def minute_date(minute: ColumnOrName) -> Column:
    """Convert epoch minutes to a date."""
    return F.date_from_unix_date(
        F.floor(as_column(minute) / MINUTES_PER_DAY).cast("int")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("long")


def calendar_parts(day: ColumnOrName) -> Column:
    """Return a struct of ``year``, ``month``, ``weekday`` (Sunday is 0) and the date as ``day``."""
    return F.struct(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        (F.dayofweek(day) - 1).alias("weekday"),
        as_column(day).cast("date").alias("day"),
    )


def same_weekday_and_month(day: ColumnOrName, target: date) -> Column:
    """Check whether a date has the same weekday and month as ``target``, ignoring the year."""
    return (F.weekday(day) == target.weekday()) & (F.month(day) == target.month)


def hhmm_text(hhmm: ColumnOrName, pad_midnight: bool = False) -> Column:
    """Format an HHMM time, e.g. 905 as ``9:05``; null unless it has three or four characters.

    Times in the first hour of the day are therefore null, unless ``pad_midnight`` is set to
    zero-pad them (``0:05``).
    """
    hhmm = as_column(hhmm)
    digits = hhmm.cast("string")
    if pad_midnight:
        digits = F.when(hhmm.between(0, 99), F.lpad(digits, 3, "0")).otherwise(digits)
    width = F.length(digits)
    return F.when(
        width.isin(3, 4),
        F.concat_ws(":", F.left(digits, width - 2), F.right(digits, F.lit(2))),
    )


def daypart(hhmm: ColumnOrName) -> Column:
    """Map an HHMM time to its daypart. Nulls and values outside ``DAYPARTS`` map to night."""
    hhmm = as_column(hhmm)
    cases = [F.when(hhmm.between(*bounds), name) for name, bounds in DAYPARTS.items()]
    return F.coalesce(*cases, F.lit(NIGHT))
