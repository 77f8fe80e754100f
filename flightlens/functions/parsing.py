"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts alone are too permissive: they accept ``NaN``, ``1d`` or ``2021-7-4``. Values are
therefore validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName, as_column

INTEGER = r"[+-]?[0-9]+"
WHOLE_NUMBER = INTEGER + r"(\.0+)?"

# Any number with up to 308 integer digits is within the range of a double.
_PLAIN_DECIMAL = r"[+-]?0*[0-9]{1,308}(\.[0-9]+)?"
_SCIENTIFIC_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH_SECONDS = r"[0-9]{10}"
_DATE_WIDTH = 10
_SECONDS_PER_DAY = 86_400


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid leading yyyy-MM-dd date, ignoring any trailing time or time zone."""
    prefix = F.substring(text, 1, _DATE_WIDTH)
    return F.when(_matches(prefix, _ISO_DATE), prefix.try_cast("date"))


def parse_flight_date(value: ColumnOrName) -> Column:
    """Extract the date from a date, timestamp, ISO string or UTC epoch (seconds or finer)."""
    prefix = F.substring(as_column(value).cast("string"), 1, _DATE_WIDTH)
    epoch_day = F.floor(prefix.try_cast("long") / _SECONDS_PER_DAY).cast("int")
    from_epoch = F.when(
        _matches(prefix, _EPOCH_SECONDS), F.date_from_unix_date(epoch_day)
    )
    return F.coalesce(parse_iso_date(prefix), from_epoch)


def parse_long(text: ColumnOrName, pattern: str = WHOLE_NUMBER) -> Column:
    """Parse a 64-bit integer, such as ``905``, ``0905`` or, by default, ``905.0``."""
    text = as_column(text)
    return F.when(
        _matches(text, pattern), F.substring_index(text, ".", 1).try_cast("long")
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign and fractional part."""
    text = as_column(text)
    return F.when(_matches(text, _PLAIN_DECIMAL), text.try_cast("double"))


def parse_scientific(text: ColumnOrName) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    text = as_column(text)
    number = F.when(_matches(text, _SCIENTIFIC_DECIMAL), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean from ``true``/``false`` (case-insensitive) or ``1``/``0``."""
    normalized = F.lower(text)
    return F.when(normalized.isin("false", "0"), False).when(
        normalized.isin("true", "1"), True
    )
