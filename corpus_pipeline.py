"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage consumes the full output of the previous one. Stages preserve row values and all input
columns, regardless of name; only the last stage adds columns (two). All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.decontamination import drop_contaminated
from flightlens.llm.jobs import (
    SHARDS,
    fit_toxicity_on_labels,
    read_corpus_table,
    assign_source_weights,
)
from flightlens.llm.mixing import Mixer
from flightlens.llm.near_duplicates import drop_near_duplicates
from flightlens.llm.sharding import assign_shards
from flightlens.llm.toxicity import drop_toxic
from flightlens.llm.words import word_count
from flightlens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model fitted on confirmed toxic labels. Blank texts are kept."""
    return drop_toxic(
        docs, fit_toxicity_on_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are collapsed. Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep blank texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that source word counts follow the repeating weights 5, 2 and 1.

    Each document appears at most three times, and copies keep the original id. A null source is
    ordered last, and blank texts appear exactly once.
    """
    return Mixer().take(docs, assign_source_weights(docs), word_count("text"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Identical texts share a shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
