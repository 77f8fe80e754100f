"""Deterministic samples, splits and folds. Assignment depends only on the seed and flight ids."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash, seeded_uniform
from flightlens.operators.ordered import with_group_position

SPLIT_COLUMN = "split_name"
TRAIN, TEST = "train", "test"

# Each histogram of hash values has 2^12 bins.
_BIN_BITS = 12


def rows_of(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split, ``TRAIN`` or ``TEST``."""
    return split_df.filter(F.col(SPLIT_COLUMN) == split_name)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST).alias(SPLIT_COLUMN)


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert to a rational to avoid floating-point error, such as 0.7 * 90 falling below 63."""
    return Fraction(fraction).limit_denominator(1_000_000)


def _with_random_position(
    rows: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    hashed = rows.withColumn("_draw", seeded_hash(seed, "flight_id"))
    return with_group_position(hashed, strata, ["_draw", "flight_id"])


def _collect_draw_histogram(
    hashes: DataFrame, shift: int
) -> list[tuple[int, int, int]]:
    bins = hashes.groupBy(F.shiftright("draw", shift))
    histogram = bins.agg(F.min("draw"), F.max("draw"), F.count("*"))
    return sorted(row[1:] for row in histogram.collect())


def _find_draw_threshold(hashes: DataFrame, fraction: Fraction) -> int | None:
    """Return the k-th smallest of n hashes, where ``k = floor(fraction * n)``, or None if k is 0.

    Narrows the range with successively finer histograms. The hashes are uniformly distributed,
    so even a trillion rows need only four passes.
    """
    rank = None
    for shift in range(64 - _BIN_BITS, -_BIN_BITS, -_BIN_BITS):
        bins = _collect_draw_histogram(hashes, max(shift, 0))
        cumulative_counts = [0, *accumulate(size for _, _, size in bins)]
        rank = math.floor(fraction * cumulative_counts[-1]) if rank is None else rank
        if not rank:
            return None
        index = bisect_left(cumulative_counts, rank) - 1
        low, high, size = bins[index]
        rank -= cumulative_counts[index]
        if rank == size or low == high:
            break
        hashes = hashes.filter(F.col("draw").between(low, high))
    return high


def random_split(
    rows: DataFrame, train_share: float = 0.8, seed: int = 6242
) -> DataFrame:
    """Add ``split_name``, assigning each row independently without a shuffle."""
    return rows.select(
        "*", _split_name(seeded_uniform(seed, "flight_id") < train_share)
    )


def exact_split(rows: DataFrame, train_share: float = 0.7, seed: int = 13) -> DataFrame:
    """Add ``split_name``, with exactly ``floor(train_share * n)`` of the n rows for training.

    Training rows are selected by a hash threshold, which avoids ranking or shuffling the rows.
    """
    row_hash = seeded_hash(seed, "flight_id")
    threshold = _find_draw_threshold(
        rows.select(row_hash.alias("draw")), _to_exact_fraction(train_share)
    )
    return rows.select("*", _split_name(row_hash <= F.lit(threshold)))


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str] = ("origin",),
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Sample ``ceil(fraction * n) - 1`` rows per stratum of n rows, just under the fraction."""
    ratio = _to_exact_fraction(fraction)
    is_sampled = (F.col("position") + 1) * ratio.denominator < F.col(
        "group_size"
    ) * ratio.numerator
    return (
        _with_random_position(rows, strata, seed)
        .filter(is_sampled)
        .select(rows.columns)
    )


def assign_stratified_folds(
    rows: DataFrame, strata: Sequence[str], folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a stratum, fold sizes differ by at most one."""
    fold = (F.col("position") % folds).cast("int").alias("fold")
    return _with_random_position(rows, strata, seed).select(*rows.columns, fold)
