"""Test the positive-unlabelled (PU) toxicity classifier, including held-out evaluation."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from flightlens.llm import jobs
from flightlens.llm.toxicity import drop_toxic, fit_toxicity, minimise_risk
from flightlens.sources.frames import create_literal_df
from tests.llm import helpers
from tests.llm.helpers import documents, collect_by_key, generate_text

# Made-up insults.
INSULTS = ["grobnak", "zilfwit", "dratchel"]


def test_job_is_accurate_without_label_leakage(spark, medium_data):
    truth = dict(helpers.stored(medium_data, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (truth[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in truth
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.65 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))

    docs, labels = (
        jobs.read_corpus_table(spark, medium_data, n) for n in ("documents", "labels")
    )
    flipped = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    model = jobs.fit_toxicity_on_labels(
        docs.repartition(3), labels.withColumn("toxic", flipped)
    )
    scores = collect_by_key(docs.withColumn("score", model.score()), "doc_id", "score")
    assert scores == {row.doc_id: row.score for row in rows}


def test_drops_unlabelled_toxic_documents_and_keeps_edge_case_rows(spark):
    rows = [
        (
            i,
            generate_text(i, 60, 300)
            + (f" {INSULTS[i % 3].upper()}!" if i < 200 else ""),
        )
        for i in range(800)
    ]
    rows += [(None, text) for text in helpers.EDGE_CASE_TEXTS] + [
        (900, None),
        rows[0],
        rows[700],
    ]
    rows += [
        (901, generate_text(1, 50_000, 300)),
        (-1, generate_text(1, 20_000, 300) + " zilfwits" * 400),
    ]
    docs = helpers.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    positive_ids = create_literal_df(
        spark, [(i,) for i in [*range(60), 3, None, 12345]], "doc_id long"
    )
    filtered_df = drop_toxic(
        docs, fit_toxicity(docs, positive_ids, prior=0.25, sample_size=500)
    )
    assert [row[:2] for row in filtered_df.collect()] == [
        r for r in rows if r[0] is None or r[0] >= 200
    ]
    helpers.assert_columns_preserved(filtered_df)


def test_class_prior_prevents_treating_unlabelled_positives_as_negatives():
    rows = np.arange(1000)
    features = rows[:300], np.zeros(300, int), np.ones(300)
    toxic, unlabelled = rows < 30, rows >= 0
    (weight,), bias = minimise_risk(
        features, np.array([50]), toxic, unlabelled, prior=0.3
    )
    assert bias < -2 and weight + bias > 2
    (weight,), bias = minimise_risk(
        features, np.array([50]), toxic, unlabelled, prior=0.03
    )
    assert weight + bias < 0


def test_scores_are_zero_without_positive_labels(spark):
    docs = documents(spark, helpers.EDGE_CASE_TEXTS)
    model = fit_toxicity(docs, create_literal_df(spark, [], "doc_id long"), prior=0.1)
    assert [row[0] for row in docs.select(model.score()).collect()] == [0] * len(
        helpers.EDGE_CASE_TEXTS
    )
