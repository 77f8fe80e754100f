"""Test the FM-index against a linear scan, and benchmark overlap against a full n-gram lookup."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import decontamination, jobs, joins
from flightlens.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    remove_spans,
)
from flightlens.llm.fm_index import FMIndex, suffix_array
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import materialize
from tests.helpers import get_physical_plan
from tests.llm import helpers
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_key,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
SYMBOL_SEQUENCES = st.lists(st.integers(1, 3), max_size=200) | st.integers(0, 99).map(
    lambda n: [2, 1] * n
)


def brute_force(texts: dict, items: list[tuple]) -> dict:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(str(item_id))
    results, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for start in range(len(tokens)):
            for ngram in {
                tokens[start : start + length] for length in lengths
            } & ngram_index.keys():
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(item_ids),
            contaminated,
        )
    return results


@settings(deadline=None)
@given(
    SYMBOL_SEQUENCES,
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5)),
    st.integers(1, 20),
)
def test_fm_index_matches_linear_scan(text, patterns, sample_interval):
    terminated = [*text, 0]
    expected_order = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_order
    padded = np.array([p + [0] * (5 - len(p)) for p in patterns], np.int32).reshape(
        -1, 5
    )
    matches = FMIndex(np.array(text, np.int32), 5, sample_interval).find(padded)
    assert sorted(zip(*matches, strict=True)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


def test_job_matches_brute_force(spark, small_data):
    texts = dict(helpers.stored(small_data, "documents", "doc_id", "text"))
    items = helpers.stored(small_data, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, ids, contaminated) in brute_force(
            texts, items
        ).items()
    }
    result_df = jobs.benchmark_overlap(spark, small_data)
    assert collect_by_key(result_df, *result_df.columns) == expected
    assert any(
        row[-1] for row in expected.values()
    ) and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "part_bytes": 50}])
def test_edge_case_texts_and_items_match_brute_force(spark, sizes):
    item_words = words(1, 30)
    items = [(9, " ".join(item_words)), (10, " ".join(item_words[5:18]))]
    items += [(10, "Short ÉTÉ, one"), (3, "la " * 13)]
    items += [items[0], (4, None), (5, " ... ")]
    texts = [
        *[
            " ".join(item_words[:13]) + " " + generate_text(2, n_filler)
            for n_filler in (247, 248)
        ],
        *[
            " ".join(part)
            for part in (
                item_words[:12],
                item_words[12:24],
                item_words[::-1],
                item_words + item_words,
            )
        ],
        "; ".join(item_words).upper(),
        "漢 short ÉTÉ one " + " ".join(item_words[3:20]),
        "short été one",
        "la " * 5000,
        generate_text(3, 100_000) + " " + " ".join(item_words),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)
    result_df = find_benchmark_passages(documents(spark, texts), benchmark_df, **sizes)
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert collect_by_key(result_df, *columns) == brute_force(
        dict(enumerate(texts)), items
    )


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_partitioned_benchmark_gives_same_result_without_materializing_text(
    spark, monkeypatch, filter_words
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    passage = words(1, 60)
    items = [
        (start, " ".join(passage[start : start + 15])) for start in range(0, 50, 10)
    ]
    rows = [(i, generate_text(1, 60)) for i in range(50)] + [
        (i, generate_text(1, i - 50)) for i in range(50, 100)
    ]
    rows += [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 20)]] + [
        rows[0],
        rows[51],
    ]
    docs_df = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)
    expected_df = find_benchmark_passages(docs_df, benchmark_df)
    result_df = find_benchmark_passages(docs_df, benchmark_df, part_bytes=100)
    assert Counter(map(repr, result_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )
    assert len(materialized_dfs) > 2 and not any(
        "text" in df.schema.simpleString() for df in materialized_dfs
    )


def test_empty_table_with_partitioned_benchmark(spark):
    benchmark_df = create_literal_df(
        spark, [(1, "one item"), (2, "another item")], ITEMS_SCHEMA
    )
    assert (
        find_benchmark_passages(
            documents(spark, []), benchmark_df, part_bytes=1
        ).collect()
        == []
    )


def test_spans_are_merged_and_removed(spark):
    benchmark_df = create_literal_df(spark, [(1, "ä b c"), (None, "c d")], ITEMS_SCHEMA)
    result_df = find_benchmark_passages(
        documents(spark, ["🙂 (ä B, c d) é: c d.", None]), benchmark_df
    )
    result_df = result_df.withColumn("rest", remove_spans())
    assert collect_by_key(result_df, "doc_id", "spans", "item_ids", "rest") == {
        0: ([(3, 11, 1, 4), (16, 19, 6, 2)], ["1", None], "🙂 () é: ."),
        1: ([], [], None),
    }


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(None, "clean"), (1, "clean"), (1, "clean"), (None, "an answer"), (2, None)]
    docs_df = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(
        docs_df, create_literal_df(spark, [(1, "An answer")], ITEMS_SCHEMA)
    )
    assert [row[:2] for row in clean_df.collect()] == [*rows[:3], rows[4]]
    helpers.assert_columns_preserved(clean_df)
    assert drop_contaminated(
        docs_df, create_literal_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(rows)
