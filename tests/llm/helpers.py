"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sources.datasets import table_path
from flightlens.sources.frames import create_literal_df

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "size",
    "Plan",
    "_plan",
    "matches",
    "entry",
    "listed_id",
    "row",
    "rows",
    "first",
    "case",
    "component",
    "fingerprint",
    "members",
    "digest",
    "payload",
    "toxic",
    "score",
    "turns",
    "path",
    "filter_word",
    "filter_bits",
    "opening",
    "_salt",
    "_parts",
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "ÄÖ 漢字 🙂 \x00  end", "x" * 70_000]


def documents(spark: SparkSession, texts: Iterable[str | None] | Mapping) -> DataFrame:
    """Build a multi-partition documents DataFrame, using mapping keys or 0, 1, ... as IDs."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {CONFLICTING_COLUMNS}


def words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{n}" for n in random.Random(seed).choices(range(vocab_size), k=count)]


def generate_text(seed: int, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(seed, count, vocab_size))


def stored(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
