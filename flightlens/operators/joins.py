"""Null-safe joins, and Bloom filtering to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum Bloom filter size in 64-bit words (one per row), regardless of key count. The false
# positive rate is 4% with four million keys and 25% with ten million.
FILTER_WORDS = 500_000
_BITS_PER_KEY = 3


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match, as in a groupBy."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*right_aliases.values())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _bloom_filter_bits(
    rows: DataFrame, keys: Sequence[str], size: int
) -> tuple[Column, Column]:
    """Return the word index and bitmask of each row's keys in a blocked Bloom filter."""
    widened_keys = [
        (
            F.col(key).cast("long")
            if isinstance(field.dataType, IntegralType)
            else F.col(key)
        )
        for key, field in zip(keys, rows.select(*keys).schema, strict=True)
    ]
    key_hash = F.xxhash64(*widened_keys)
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % size, mask


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``lookup`` on ``keys``.

    A Bloom filter of at most ``size`` words is broadcast, so only the possible matches need a later
    shuffle. They include every matching key, null or not, plus false positives that increase as the
    filter saturates. Non-integer keys must have the same type in both tables.
    """
    temp_columns = word_col, bits_col = unique_column_name(
        rows, "filter_word"
    ), unique_column_name(rows, "filter_bits")
    word_index, mask = _bloom_filter_bits(lookup, keys, size or FILTER_WORDS)
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = _bloom_filter_bits(rows, keys, size or FILTER_WORDS)
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*temp_columns), joined.filter(
        ~might_match
    ).drop(*temp_columns)


def bloom_anti_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join, scanning ``rows`` twice but shuffling only possible matches."""
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    match_col = unique_column_name(rows, "is_listed")
    # Use an outer join, because Spark would push an anti join down below the Bloom filter.
    joined = null_safe_join(
        candidates, lookup.select(*keys, F.lit(True).alias(match_col)), keys, "left"
    )
    return unmatched.unionByName(joined.filter(F.isnull(match_col)).drop(match_col))
