"""Tests for connected components and tiled pairwise comparisons."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.joins import assign_tiles
from flightlens.sources.frames import create_literal_df
from tests.llm.helpers import collect_by_key, reference_connected_components


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, links_per_task
):
    randrange = random.Random(1).randrange
    edges = [
        *pairwise(range(-20, 120)),
        *[(999, leaf) for leaf in range(200, 300)],
        *[(randrange(400, 600), randrange(600, 700)) for _ in range(100)],
    ]
    edges_df = create_literal_df(
        spark, [*edges, *edges[:9], (5000, 5000)], "a long, b long"
    )
    actual = collect_by_key(
        connected_components(edges_df, links_per_task), "node", "component"
    )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    block_counts = {
        "row_blocks": F.lit(3).cast("long"),
        "column_blocks": F.lit(8).cast("long"),
    }
    members_df = spark.range(200).selectExpr("id", "7 AS group", "id < 60 AS is_row")
    members_df = members_df.withColumns(block_counts)
    rows = assign_tiles(members_df, "group", "id").collect()
    join_sides = [row for row in rows if row.as_row], [
        row for row in rows if row.as_column
    ]
    pairs = [(a.id, b.id) for a, b in product(*join_sides) if a.tile == b.tile]
    assert sorted(pairs) == [
        (row, member) for row in range(60) for member in range(200)
    ]
    assert max(Counter(row.tile for row in rows).values()) < 80
