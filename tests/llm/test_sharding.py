"""Test sharding against a greedy reference that assigns one group at a time."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.llm import jobs, joins
from flightlens.llm.sharding import (
    assign_shards,
    allocate_groups_to_shards,
    write_shards,
)
from flightlens.operators.skew import HOT_KEY_ROWS
from flightlens.sources.frames import create_literal_df
from tests.llm import helpers


def greedy_shard_loads(sizes, n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@given(st.dictionaries(st.integers(1, 500), st.integers(1, 60)), st.integers(1, 9))
def test_allocation_matches_greedy_shard_loads(histogram, n_shards):
    size_counts = sorted(histogram.items(), reverse=True)
    loads = [0] * n_shards
    for (size, _), quotas in zip(
        size_counts, allocate_groups_to_shards(size_counts, n_shards), strict=True
    ):
        for shard, count in quotas.items():
            loads[shard] += size * count
    assert loads == greedy_shard_loads(Counter(histogram).elements(), n_shards)


def test_job_balances_bytes_and_colocates_duplicates(spark, small_data):
    texts = dict(helpers.stored(small_data, "documents", "doc_id", "text"))
    rows = jobs.document_shards(spark, small_data).collect()
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None)
        for i, t in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(loads) < 1.01 * min(loads)
    assert_contiguous_slots(rows)


def test_sharding_handles_hot_keys_ties_and_edge_case_rows(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    rng = random.Random(0)
    rows = [(i, f"{i:04d}" + "x" * rng.choice([1, 50, 300])) for i in range(2000)]
    rows += [(i, "a common text") for i in range(2000, 3000)]
    rows += [
        (doc_id, text)
        for doc_id in (None, None, 7, 7)
        for text in helpers.EDGE_CASE_TEXTS
    ]
    docs_df = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    path = tmp_path / "shards"
    write_shards(assign_shards(docs_df.withColumn("shard", docs_df.text), 4), str(path))
    helpers.assert_columns_preserved(spark.read.parquet(str(path)))
    actual = spark.read.parquet(str(path)).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_contiguous_slots(actual)
    group_sizes, loads = Counter(), [0] * 4
    for row in actual:
        size = len((row.text or "").encode()) + 1
        group_sizes[row.text or "", row.shard] += size
        loads[row.shard] += size
    assert len(group_sizes) == len({text or "" for _, text in rows})
    assert loads == greedy_shard_loads(group_sizes.values(), 4)
    files = sorted(path.glob("shard=2/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots and slots == list(range(len(slots)))


def test_slot_assignment_for_heavily_duplicated_row_spans_multiple_tasks(spark):
    n_duplicates = 8 * HOT_KEY_ROWS
    duplicates_df = spark.range(n_duplicates).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "'same' AS text"
    )
    docs_df = duplicates_df.union(
        helpers.documents(spark, ["same", "same", "other", None])
    )
    conflicting_cols = {
        name: F.lit(name) for name in ("entry", "row", "number", "position", "a.b")
    }
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        sharded_df = assign_shards(docs_df.withColumns(conflicting_cols), 3)
        actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert sharded_df.columns == ["doc_id", "text", *conflicting_cols, "shard", "slot"]
    assert len(actual) == n_duplicates + 4 and {row[2:7] for row in actual} == {
        tuple(conflicting_cols)
    }
    assert len({row.shard for row in actual if row.text == "same"}) == 1
    assert len({row.task for row in actual if row.doc_id is None}) > 1
    assert_contiguous_slots(actual)
