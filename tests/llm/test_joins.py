"""Test that prefiltering before a shuffle never loses rows, even with a saturated filter."""

import pytest
from pyspark.sql import functions as F

from flightlens.llm import joins
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def ids(rows) -> list[int | None]:
    return [row.doc_id for row in rows.select("doc_id").orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    "words, most_passed", [(joins.FILTER_WORDS, 400), (50, 600), (1, 4000)]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_passed):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-2000, 2000).select(F.col("id").cast("int").alias("doc_id"))
    keys_df = spark.range(-2000, 2000, 10).toDF("doc_id")
    candidate_ids, rejected_ids = map(
        ids, joins.prefilter_by_key(df, keys_df.union(keys_df), "doc_id")
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(-2000, 2000))
    assert set(ids(keys_df)) <= set(candidate_ids) and len(candidate_ids) <= most_passed


def test_prefilter_with_no_keys_rejects_all_rows(spark):
    docs_df = documents(spark, {None: "a", 1: "b"})
    assert [*map(ids, joins.prefilter_by_key(docs_df, docs_df.limit(0), "doc_id"))] == [
        [],
        [None, 1],
    ]


@pytest.mark.parametrize(
    "broadcast_rows, words", [(100, 1), (0, 1), (0, joins.FILTER_WORDS)]
)
def test_filter_by_id_is_exact_for_every_join_strategy(
    spark, monkeypatch, broadcast_rows, words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    docs_df = with_conflicting_columns(
        documents(spark, dict.fromkeys([None, *range(100)], "text"))
    )
    keys_df = spark.range(0, 100, 2).toDF("doc_id")
    matched_df, unmatched_df = (
        joins.filter_by_id(docs_df, keys_df, how) for how in ("semi", "anti")
    )
    assert ids(matched_df) == list(range(0, 100, 2)) and ids(unmatched_df) == [
        None,
        *range(1, 100, 2),
    ]
    assert matched_df.columns == unmatched_df.columns == docs_df.columns
    assert_columns_preserved(unmatched_df)
