"""Test near-duplicate clusters against an all-pairs Jaccard comparison of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import jobs, joins, sketches
from flightlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from flightlens.llm.sketches import Similarity
from flightlens.llm.tasks import as_matrix
from flightlens.operators import skew
from flightlens.sources.frames import create_literal_df
from tests.llm import helpers
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_key,
    reference_connected_components,
    generate_text,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y)) and 5 * overlap >= 4 * (len(x) + len(y) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return {
        i: (len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    }


def apply_random_edits(tokens: list[str], seed: int, n_edits: int) -> str:
    edited = list(tokens)
    for i in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[i] = f"edit{seed}"
    return " ".join(edited)


def test_job_matches_brute_force(spark, small_data):
    texts = dict(helpers.stored(small_data, "documents", "doc_id", "text"))
    assert collect_by_key(
        jobs.near_duplicates(spark, small_data), *COLUMNS
    ) == brute_force(texts, 4)


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    chain_words = words(3, 400)
    boundary_words = words(4, 104)
    long_doc = words(5, 30_000)
    texts = [
        *[apply_random_edits(words(1, 150), seed, 1 + seed % 5) for seed in range(120)],
        *[generate_text(2, 50)] * 60,
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
        *[
            f"{generate_text(6, 80)} {generate_text(seed, 12)}"
            for seed in range(100, 150)
        ],
        # The second text shares exactly 80 of the first's 100 shingles; the third, a different 79.
        *[
            " ".join(part)
            for part in (boundary_words, boundary_words[:84], boundary_words[21:])
        ],
        *[
            " ".join(long_doc),
            apply_random_edits(long_doc, 1, 300),
            " ".join(long_doc[:15_000] + words(7, 15_000)),
        ],
        *[
            "Two  WORDS",
            "two\nwords",
            "two words more",
            "É",
            "é",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    random.Random(0).shuffle(texts)
    docs_df = helpers.with_conflicting_columns(documents(spark, texts))
    actual = collect_by_key(
        cluster_near_duplicates(docs_df, block_documents=8), *COLUMNS
    )
    assert actual == brute_force(dict(enumerate(texts)), 5)


def test_hot_representative_key_is_salted_across_tasks(spark, monkeypatch):
    salt_counts = {}
    original_join_salted = skew.join_salted

    def spy_join_salted(df, lookup_df, keys, how, hot_keys, row_id):
        salt_counts.update(hot_keys)
        return original_join_salted(df, lookup_df, keys, how, hot_keys, row_id)

    monkeypatch.setattr(skew, "join_salted", spy_join_salted)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    texts = [apply_random_edits(words(1, 300), seed, 1) for seed in range(60)]
    texts += [generate_text(seed, 100) for seed in range(2, 100)]
    actual = collect_by_key(cluster_near_duplicates(documents(spark, texts)), *COLUMNS)
    assert actual == brute_force(dict(enumerate(texts)), 5)
    assert salt_counts[0] == 6


def test_drop_near_duplicates_handles_duplicate_rows_and_null_ids(spark):
    a, b = generate_text(1, 60), generate_text(2, 60)
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (3, b),
        (None, b),
        (None, b),
        (4, None),
        (4, None),
        (5, None),
    ]
    docs_df = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 0, 1, 3, 4, 5]
    helpers.assert_columns_preserved(deduped_df)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.98])
def test_pairs_at_threshold_pass_lsh_band_and_sketch_filters(threshold):
    similarity = Similarity(1, threshold)

    def build_sketches(fraction: float) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            " ".join(f"{i}-{j}" for j in range(round(100 * fraction)))
            for i in range(1500)
        ]
        sketch = similarity.sketch(pa.array(texts))
        return as_matrix(sketch.field("bands")), as_matrix(sketch.field("odd"))

    (bands, odd_sketches), (similar_bands, similar_odd_sketches) = build_sketches(
        1
    ), build_sketches(threshold)
    assert (bands == similar_bands).any(axis=1).all()
    assert (
        sketches.sketch_distance(odd_sketches, similar_odd_sketches)
        <= similarity.max_distance
    ).all()
    dissimilar_distances = sketches.sketch_distance(
        odd_sketches, build_sketches(max(2 * threshold - 1.05, 0.1))[1]
    )
    assert (dissimilar_distances > similarity.max_distance).mean() > 0.8
