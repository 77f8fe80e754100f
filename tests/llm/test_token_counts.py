"""Test the token-counting transducer against SentencePiece and a reference BPE implementation."""

import random
from operator import add

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import jobs, token_counts
from flightlens.llm.token_counts import (
    TokenCounter,
    count_tokens,
    prefix_scan,
    tokenizer_path,
)
from flightlens.sources.frames import create_literal_df
from tests.helpers import get_physical_plan
from tests.llm import helpers


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def reference_bpe_token_count(text: str, ranks: dict[str, int]) -> int:
    parts = list(f" {text}".replace(" ", "▁")) if text else []
    while pairs := [
        (ranks[p], i) for i, p in enumerate(map(add, parts, parts[1:])) if p in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return sum(1 if part in ranks else len(part.encode()) for part in parts)


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(0, 9), min_size=15
    ),
    st.lists(st.text("aabb é", max_size=60), max_size=6),
    st.integers(1, 9),
)
def test_counts_match_reference_bpe_with_tied_or_unordered_ranks(
    merges, texts, chunk_width
):
    ranks = merges | dict.fromkeys("ab▁", 99)
    counts = TokenCounter(ranks, chunk_width).count(texts)
    assert counts.tolist() == [reference_bpe_token_count(text, ranks) for text in texts]


def test_prefix_scan_matches_sequential_composition():
    targets, tokens = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    slots, totals = np.arange(4), 0
    for chunk, (end_slots, counts) in enumerate(
        zip(*prefix_scan(targets, tokens), strict=True)
    ):
        slots, totals = targets[chunk, slots], totals + tokens[chunk, slots]
        assert (end_slots == slots).all() and (counts == totals).all()


def test_counts_are_exact_with_small_scans_and_recompilation(
    model_path, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 150)
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    ranks = token_counts.read_ranks(model_path)
    rng = random.Random(0)
    pieces = list(ranks)
    joined = ("".join(rng.choices(pieces, k=12)) for _ in range(200))
    texts = [text.replace("▁", rng.choice(["", " "])) for text in joined]
    texts += [
        unit * n for unit in (" ", "a", "-", "ab", "▁") for n in (1, 16, 17, 500, 9001)
    ]
    texts += ["<s>a</s><unk><0x41>", *helpers.EDGE_CASE_TEXTS]
    expected = [len(library.encode(text or "")) for text in texts]
    assert TokenCounter(ranks).count(texts).tolist() == expected


def test_job_matches_sentencepiece(spark, small_data, library):
    result_df = jobs.token_counts(spark, small_data)
    expected = {
        doc_id: (len(text.encode()), count := len(library.encode(text)), count > 4096)
        for doc_id, text in helpers.stored(small_data, "documents", "doc_id", "text")
    }
    assert (
        helpers.collect_by_key(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(spark, model_path, library):
    rows = [(None, text) for text in helpers.EDGE_CASE_TEXTS * 2]
    docs = create_literal_df(spark, rows, "doc_id long, text string").coalesce(1)
    results = count_tokens(helpers.with_conflicting_columns(docs), model_path).collect()
    assert [row.n_tokens for row in results] == [
        len(library.encode(t or "")) for _, t in rows
    ]
    assert {row["a.b"] for row in results} == {"a.b"}
    assert count_tokens(docs.limit(0), model_path).collect() == []
