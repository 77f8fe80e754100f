"""Test secret scanning against Python regular expressions and textbook randomness tests.

All keys and passwords here are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from math import sqrt
from operator import itemgetter
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from flightlens.llm import jobs
from flightlens.llm.randomness import (
    ENCODINGS,
    with_randomness_p_value,
    with_randomness_flag,
)
from flightlens.sources.frames import create_literal_df
from tests.helpers import get_physical_plan
from tests.llm import helpers

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_candidate_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def randomness_p_value(token: str, alphabet: str) -> float:
    n = len(token)
    k = len(alphabet)
    normal_sf = lambda z: NormalDist().cdf(-z)
    chi_squared = sum((token.count(char) - n / k) ** 2 / (n / k) for char in alphabet)
    variance = 2 / (9 * (k - 1))
    lag_products = [
        a * b for a, b in pairwise(alphabet.index(c) - (k - 1) / 2 for c in token)
    ]
    p_values = [
        normal_sf(((chi_squared / (k - 1)) ** (1 / 3) - 1 + variance) / sqrt(variance)),
        2
        * normal_sf(
            max(abs(2 * sum(p < 0 for p in lag_products) - (n - 1)) - 1, 0)
            / sqrt(n - 1)
        ),
        2 * normal_sf(abs(sum(lag_products)) / ((k * k - 1) / 12) / sqrt(n - 1)),
    ]
    return min(3 * p / rank for rank, p in enumerate(sorted(p_values), 1))


def test_job_matches_regular_expressions(spark, medium_data):
    expected = {}
    for doc_id, text in helpers.stored(medium_data, "documents", "doc_id", "text"):
        spans = find_candidate_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[doc_id] = (*[counts[kind] for kind in SECRET_PATTERNS], digest)
    result_df = jobs.secret_spans(spark, medium_data)
    assert helpers.collect_by_key(result_df, *result_df.columns[:-1]) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_randomness_p_value_matches_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            name,
            "".join(
                [*rng.choices(alphabet, k=length), *itemgetter(-2, -1, 0, -1)(alphabet)]
            ),
        )
        for name, (_, alphabet) in ENCODINGS.items()
        for length in (80, 300)
    ]
    tokens_df = create_literal_df(spark, rows, "name string, token string")
    scored_df = with_randomness_p_value(tokens_df, F.col("token"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scored_df))
    for row in scored_df.collect():
        assert row.encoding == row.name
        assert row.p_value == pytest.approx(
            randomness_p_value(row.token, ENCODINGS[row.name][1]), abs=1e-6
        )


def test_false_discovery_rate_is_controlled_per_length(spark):
    # Randomness is rejected at p = 0.02 when grouped with many tiny p-values, but not large ones.
    rows = [(20, p) for p in [1e-30] * 8 + [0.02, 0.2]] + [
        (70, p) for p in (0.02, 0.3, 0.6, 0.9)
    ]
    scored_df = create_literal_df(spark, rows, "n int, p_value double")
    scored_df = scored_df.withColumn("encoding", F.lit("hex"))
    random_df = (
        with_randomness_flag(scored_df, F.col("n"), 0.05)
        .where("looks_random")
        .select("n", "p_value")
    )
    assert sorted(map(tuple, random_df.collect())) == rows[9:]
