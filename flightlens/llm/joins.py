"""Skew-resistant joins and pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.operators.joins import (
    FILTER_WORDS,
    split_by_bloom_filter,
    unique_column_name,
)
from flightlens.operators.skew import HOT_KEY_ROWS, MAX_HOT_KEYS

# For rows of one or two IDs or digests, this keeps a broadcast below about 100 MB.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a materialized table of narrow, fixed-width rows is small enough to broadcast."""
    return lookup.count() <= MAX_BROADCAST_ROWS


def prefilter_by_key(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Bloom-filter ``rows`` on an integer ``key`` into possible ``lookup`` matches and the rest."""
    return split_by_bloom_filter(rows, lookup, [key], FILTER_WORDS)


def filter_by_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` with ``lookup`` on ``doc_id``.

    No text is shuffled if the IDs can be broadcast. Otherwise, only the rows that pass
    ``prefilter_by_key`` are shuffled.
    """
    ids = lookup.select(
        F.col("doc_id").alias(id_col := unique_column_name(docs, "listed_id"))
    )
    join_condition = F.col("doc_id") == F.col(id_col)
    if fits_broadcast(ids):
        return docs.join(F.broadcast(ids), join_condition, how)
    candidates, unmatched = prefilter_by_key(docs, lookup, "doc_id")
    joined = candidates.join(ids, join_condition, how)
    return joined.union(unmatched) if how == "anti" else joined


def find_skewed_keys(group_counts: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return the keys that ``join_salted`` should salt, given per-key row counts in ``members``."""
    n_salts = F.ceil(F.col("members") / HOT_KEY_ROWS).alias("parts")
    skewed_keys = group_counts.filter(F.col("members") > HOT_KEY_ROWS).select(
        *keys, n_salts
    )
    return skewed_keys.orderBy(F.desc("parts")).limit(MAX_HOT_KEYS).collect()


def assign_tiles(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Split each group's pairwise comparison matrix into tiles of bounded size.

    Members with ``is_row`` are hashed into ``row_blocks`` blocks, and all members into
    ``column_blocks``. A member is replicated to every ``tile`` that involves one of its blocks, and
    flagged ``as_row`` or ``as_column`` there. Each (row, column) pair is thus in exactly one tile.
    """
    row_blocks = F.col("row_blocks")
    column_blocks = F.col("column_blocks")
    column_index = F.pmod(seeded_hash(0, member_col, group_col), column_blocks)
    row_start = (
        F.pmod(seeded_hash(1, member_col, group_col), row_blocks) * column_blocks
    )
    row_end = row_start + column_blocks - 1
    column_tiles = F.sequence(
        column_index, row_blocks * column_blocks - 1, column_blocks
    )
    member_tiles = F.when(
        F.col("is_row"), F.array_union(column_tiles, F.sequence(row_start, row_end))
    )
    tile_number = F.col("tile_number")
    output_columns = {
        "tile": F.xxhash64(group_col, tile_number),
        "as_row": F.col("is_row") & tile_number.between(row_start, row_end),
        "as_column": tile_number % column_blocks == column_index,
    }
    replicated = members.withColumn(
        "tile_number", F.explode(member_tiles.otherwise(column_tiles))
    )
    return replicated.withColumns(output_columns).drop(
        "is_row", "row_blocks", "column_blocks", "tile_number"
    )
