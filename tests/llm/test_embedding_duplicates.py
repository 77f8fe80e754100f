"""Test lattice hashing, and check embedding clusters against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from flightlens.llm import jobs, joins
from flightlens.llm.embedding_duplicates import cluster_embeddings
from flightlens.llm.lattice import NEIGHBOURS, LatticeHash, nearest_point
from flightlens.sources.frames import create_literal_df
from tests.llm.helpers import (
    collect_by_key,
    reference_connected_components,
    stored,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force(rows: list[tuple]) -> dict:
    valid_rows = [
        (
            vec_id,
            l2_normalize(np.array(vector) / max(map(abs, vector))),
            (label, len(vector)),
        )
        for vec_id, vector, label in rows
        if label is not None
        and any(vector or ())
        and np.isfinite(np.array(vector, float)).all()
    ]
    edges = [
        (a, b)
        for (a, x, key_a), (b, y, key_b) in combinations(valid_rows, 2)
        if key_a == key_b and x @ y >= 0.98
    ]
    endpoints = [node for edge in edges for node in edge]
    component_ids = reference_connected_components([row[0] for row in rows], edges)
    return {
        i: (endpoints.count(i), component_ids[i], component_ids[i] == i)
        for i in component_ids
    }


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_point(points)
    assert len(NEIGHBOURS) == 240
    assert (nearest % 1 == nearest[:, :1] % 1).all() and not (
        nearest.sum(axis=1) % 2
    ).any()
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


def test_multi_probe_has_high_recall_at_threshold_and_few_false_positives():
    a, unrelated = l2_normalize(np.random.default_rng(1).normal(size=(2, 3000, 64)))
    orthogonal = l2_normalize(
        unrelated - a * (a * unrelated).sum(axis=1, keepdims=True)
    )
    similar = 0.98 * a + np.sqrt(1 - 0.98**2) * orthogonal

    def collision_rate(hasher: LatticeHash, b: np.ndarray) -> float:
        x = hasher.cells(a, 0.98)
        y = hasher.cells(b, 0.98)
        return ((x[:, :, :1] == y) | (y[:, :, :1] == x)).any(axis=(1, 2)).mean()

    assert (
        collision_rate(LatticeHash(), similar)
        >= 0.999
        > 0.95
        > collision_rate(LatticeHash(probes=1), similar)
    )
    assert collision_rate(LatticeHash(), unrelated) <= 0.001


def test_job_matches_brute_force(spark, small_data):
    rows = stored(small_data, "embeddings", "vec_id", "embedding", "label")
    assert collect_by_key(
        jobs.embedding_duplicates(spark, small_data), *COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_skewed_cells_count_each_edge_once(spark, monkeypatch, filter_words):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rng = np.random.default_rng(2)
    centre, direction = l2_normalize(rng.normal(size=(2, 32)))
    cluster = centre + rng.normal(0, 0.025, (120, 32))
    arc = [
        np.cos(angle) * -centre + np.sin(angle) * direction
        for angle in np.arange(0, 2, 0.15)
    ]
    valid = [
        *cluster,
        *arc,
        *[cluster[0]] * 30,
        1e200 * cluster[1],
        *rng.normal(size=(50, 32)),
    ]
    invalid = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    items = [(vector.tolist(), 1) for vector in valid] + [
        (vector, 1) for vector in invalid * 2
    ]
    items += [(cluster[2].tolist(), label) for label in (2, None, None)]
    items += [([1.0, 0.0], 1), ([2.0, 0.1], 1), ([1.0] * 5000, 1), ([2.0] * 5000, 1)]
    rows = [
        (int(i), *item)
        for i, item in zip(rng.permutation(len(items)), items, strict=True)
    ]
    vectors_df = with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    assert collect_by_key(
        cluster_embeddings(vectors_df, block_vectors=16), *COLUMNS
    ) == brute_force(rows)


def test_duplicate_and_null_ids(spark):
    rows = [(vec_id, [1.0, 0.0], 0) for vec_id in (1, 1, None)]
    rows += [(1, [0.0, 1.0], 0), (2, [0.01, 1.0], 0)]
    actual = (
        cluster_embeddings(create_literal_df(spark, rows, SCHEMA))
        .orderBy(*COLUMNS)
        .collect()
    )
    assert actual == [(None, 0, None, True), *[(1, 1, 1, True)] * 3, (2, 1, 1, False)]


def test_empty_table(spark):
    assert cluster_embeddings(create_literal_df(spark, [], SCHEMA)).collect() == []
