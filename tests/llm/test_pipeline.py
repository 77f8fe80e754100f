"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm import jobs
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import materialize
from tests.llm import helpers


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, medium_data):
    source_df = jobs.read_corpus_table(spark, medium_data, "documents")
    benchmark_text = helpers.stored(medium_data, "benchmark", "text")[0][0]
    text = helpers.generate_text(1, 200)
    extra_texts = {
        -1: text + " more",
        -2: text,
        -3: benchmark_text,
        -4: f"{benchmark_text} {helpers.generate_text(2, 30_000)}",
    }
    rows = [
        (i, text, None, None, None) for i, text in [*extra_texts.items(), (-2, text)]
    ]
    rows += [(None, text, None, None, None) for text in helpers.EDGE_CASE_TEXTS]
    docs_df = helpers.with_conflicting_columns(
        source_df.union(create_literal_df(spark, rows, source_df.schema))
    )
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, medium_data))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert docs_df.columns == [*columns, "shard", "slot"]
    helpers.assert_columns_preserved(docs_df)

    labels = helpers.stored(medium_data, "labels", "doc_id", "toxic")
    outcomes = Counter(
        (toxic, doc_id in id_counts["toxicity"]) for doc_id, toxic in labels
    )
    assert outcomes[1, False] > 2 * outcomes[1, True]
    assert outcomes[0, True] > 50 * outcomes[0, False]
    assert [id_counts["toxicity"][i] for i in extra_texts] == [1, 2, 1, 1]
    assert [id_counts["near_duplicates"][i] for i in extra_texts] == [0, 1, 1, 1]
    assert [id_counts["decontamination"][i] for i in extra_texts] == [0, 1, 0, 1]
    assert id_counts["decontamination"][None] == len(helpers.EDGE_CASE_TEXTS)
    assert id_counts["mixing"].keys() < id_counts["decontamination"].keys()
    assert {count for i, count in id_counts["mixing"].items() if i is not None} == {
        1,
        2,
        3,
    }
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        docs_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def test_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = jobs.read_corpus_table(spark, small_data, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
