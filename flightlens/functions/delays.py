"""Delay states, the lateness threshold and metric expressions shared by reports and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions import ColumnOrName, as_column

# Inclusive upper bounds, in minutes, of the early, on-time, small and significant delay states.
# Anything above the last bound is severe.
STATE_BOUNDS = (0, 15, 60, 180)
STATES = range(len(STATE_BOUNDS) + 1)

# A departure is late when it leaves more than this many minutes behind schedule.
LATE_MINUTES = 20.0


def known(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would count as late."""
    return F.nanvl(value, F.lit(None).cast("double"))


def delay_state(delay: ColumnOrName, bounds: Sequence[float] = STATE_BOUNDS) -> Column:
    """Bucket a delay by the number of ``bounds`` it exceeds; null if the delay is null or NaN."""
    delay = known(delay)
    return sum((delay > bound).cast("int") for bound in bounds)


def is_late(delay: ColumnOrName, threshold: float = LATE_MINUTES) -> Column:
    """Check whether a delay exceeds the threshold; false if the delay is null or NaN."""
    return F.coalesce(known(delay) > threshold, F.lit(False))


def late_label(delay: ColumnOrName, threshold: float = LATE_MINUTES) -> Column:
    """Return ``is_late`` as a binary label (1 or 0)."""
    return is_late(delay, threshold).cast("int")


def late_share(delay: ColumnOrName) -> Column:
    """Aggregate the fraction of delays that are late, ignoring null and NaN; null if none remain."""
    return F.try_divide(F.count_if(is_late(delay)), F.count(known(delay)))


def lenient_minutes(delay: ColumnOrName) -> Column:
    """Round a number or numeric string to whole minutes, with ties away from zero.

    Null, NaN and unparseable values become 0.
    """
    minutes = known(as_column(delay).try_cast("double"))
    # F.round gives the same result, but allocates a BigDecimal for every row.
    nearest = F.rint(minutes)
    rounded_tie = F.when(
        F.abs(minutes - nearest) == 0.5, minutes + F.signum(minutes) / 2
    )
    return F.coalesce(rounded_tie, nearest, F.lit(0.0))


def per_flight(total: ColumnOrName, flight_count: ColumnOrName) -> Column:
    """Return the per-flight average, treating a null total as 0; null if there are no flights."""
    return F.try_divide(F.coalesce(total, F.lit(0.0)), flight_count)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def error_terms(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return a struct of ``signed`` (prediction - actual), ``squared`` and ``absolute`` errors."""
    error = known(prediction) - known(actual)
    return F.struct(
        error.alias("signed"),
        (error * error).alias("squared"),
        F.abs(error).alias("absolute"),
    )


def blend_forecasts(
    forest: ColumnOrName, markov: ColumnOrName, weight: float = 0.5
) -> Column:
    """Return the weighted mean of two forecasts, or ``forest`` if ``markov`` is null or NaN."""
    forest = as_column(forest)
    return F.coalesce(weight * forest + (1 - weight) * known(markov), forest)
