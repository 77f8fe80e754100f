"""Build size-balanced shards using longest-processing-time (LPT) scheduling.

Groups that must be co-located are assigned to the least-loaded shard in descending order of size.
Groups of equal size are interchangeable, so the scheduler needs only their count: it processes a
size histogram and gives each shard a quota per size. Spark then ranks the groups within each size
and maps each rank to a shard.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.joins import find_skewed_keys, unique_column_name
from flightlens.operators.ordered import with_group_position
from flightlens.operators.skew import join_salted
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import materialize

# Sizes that match in this many leading bits (within 0.05%) are bucketed and scheduled using their
# mean. This caps the histogram at 110,000 rows for any input.
SIZE_BITS = 12

# Approximate number of window partitions (lanes), across all shards, for numbering slots.
LANES = 32_768


def allocate_groups_to_shards(
    histogram: Iterable[tuple[float, int]], num_shards: int
) -> Iterator[Counter]:
    """Yield per-shard group counts for each (size, count) pair, given in descending size order."""
    heap = [(0.0, shard) for shard in range(num_shards)]
    for size, remaining in histogram:
        quotas = Counter()
        while remaining:
            load, shard = heap[0]
            # Assign in bulk: one at a time, the least-loaded shard would still get at least an
            # even share of the remaining groups.
            assigned = -(-remaining // num_shards)
            heapq.heapreplace(heap, (load + assigned * size, shard))
            quotas[shard] += assigned
            remaining -= assigned
        yield quotas


def document_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def _assign_group_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    dropped_bits = f"greatest(length(bin(size)) - {SIZE_BITS}, 0)"
    size_class = F.expr(f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})")
    groups = groups.select("group", "size", size_class.alias("size_class"))
    totals = groups.groupBy("size_class").agg(F.sum("size"), F.count("*"))
    histogram = sorted(totals.collect(), reverse=True)
    quotas = allocate_groups_to_shards(
        ((total / count, count) for _, total, count in histogram), num_shards
    )
    plan = create_literal_df(
        groups.sparkSession,
        (
            (row.size_class, list(quota), list(accumulate(quota.values())))
            for row, quota in zip(histogram, quotas, strict=True)
        ),
        "size_class long, takers array<int>, ends array<long>",
    )
    ranked = with_group_position(groups.drop("size"), ["size_class"], ["group"])
    quota_index = F.size(F.filter("ends", lambda end: end <= F.col("position")))
    shard = F.get("takers", quota_index).alias("shard")
    return ranked.join(F.broadcast(plan), "size_class").select("group", shard)


def _compute_slot_offsets(entries: DataFrame, num_shards: int) -> DataFrame:
    """Compute each entry's first slot within its shard, ordering entries by hash."""
    entries = entries.withColumn(
        "lane", F.pmod(F.xxhash64("entry"), max(LANES // num_shards, 1))
    )

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.zeroifnull(
            F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    lane_counts = entries.groupBy("shard", "lane").agg(F.sum("rows").alias("rows"))
    offsets = lane_counts.select(
        "shard", "lane", count_preceding_rows("lane", "shard").alias("offset")
    )
    first_slot = F.col("offset") + count_preceding_rows("entry", "shard", "lane")
    joined = entries.join(F.broadcast(offsets), ["shard", "lane"])
    return joined.select("entry", "shard", first_slot.alias("slot"))


def _assign_slots(
    keyed_docs: DataFrame, key_col: str, slot_offsets: DataFrame
) -> DataFrame:
    """Assign consecutive slots to the rows of each non-skewed entry."""
    row_index = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    joined = keyed_docs.join(
        slot_offsets.withColumnRenamed("entry", key_col), key_col, "left"
    )
    return joined.withColumn("slot", F.col("slot") + row_index).drop(key_col)


def _assign_skewed_slots(
    keyed_docs: DataFrame, key_col: str, slot_offsets: DataFrame
) -> DataFrame:
    """Like ``_assign_slots``, for a bounded number of entries with too many rows for one task."""
    # Duplicate rows differ only by read position. Materialize the ids so they are stable on retry.
    row_id = F.monotonically_increasing_id().alias("number")
    rows = keyed_docs.select(
        F.col(key_col).alias("entry"), F.struct("*").alias("row"), row_id
    )
    rows = materialize(rows.join(F.broadcast(slot_offsets), "entry"))
    slot = (F.col("slot") + F.col("position")).alias("slot")
    return (
        with_group_position(rows, ["entry"], ["number"])
        .select("row.*", "shard", slot)
        .drop(key_col)
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows with the same ``group`` share a shard; null counts as the empty string. ``size`` defaults
    to ``document_bytes``, and null counts as 0. A group larger than the average shard gets its own
    shard. Slots are in hash order, so each shard is well shuffled, and ties are broken
    deterministically.

    Duplicate rows get consecutive slots, however many there are, and null ids are handled like any
    other. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved and
    shuffled once. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    group_hash = F.md5(F.concat_ws("", group))
    entry_key = F.unhex(F.md5(F.concat_ws(" ", group_hash, "doc_id")))
    size = F.zeroifnull(document_bytes() if size is None else size).cast("long")
    entries = materialize(
        docs.select(
            entry_key.alias("entry"),
            F.unhex(group_hash).alias("group"),
            size.alias("size"),
        )
        .groupBy("entry", "group")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    )
    groups = materialize(
        entries.groupBy("group").agg(
            F.count("*").alias("members"), F.sum("size").alias("size")
        )
    )
    skewed_groups = find_skewed_keys(groups, ["group"])
    group_shards = _assign_group_shards(groups, num_shards)
    sharded = join_salted(
        entries, group_shards, ["group"], "inner", skewed_groups, "entry"
    )
    slot_offsets = _compute_slot_offsets(
        materialize(sharded.select("entry", "rows", "shard")), num_shards
    )

    key_col = unique_column_name(docs, "entry")
    keyed_docs = docs.withColumn(key_col, entry_key).drop("shard", "slot")
    skewed_entries = find_skewed_keys(
        entries.withColumnRenamed("rows", "members"), ["entry"]
    )
    if not skewed_entries:
        return _assign_slots(keyed_docs, key_col, slot_offsets)
    slot_offsets = materialize(slot_offsets)
    skewed_keys = [row.entry for row in skewed_entries]
    non_skewed = _assign_slots(
        keyed_docs.filter(~F.col(key_col).isin(skewed_keys)), key_col, slot_offsets
    )
    return non_skewed.union(
        _assign_skewed_slots(
            keyed_docs, key_col, slot_offsets.filter(F.col("entry").isin(skewed_keys))
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
