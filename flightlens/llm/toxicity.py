"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some documents as toxic and leaves the rest unlabelled. Unlabelled text is a
mixture of both classes with a known prior, so the loss on clean text can be estimated as the
unlabelled loss minus the toxic contribution. A flexible model can overfit and make this estimate
negative; the non-negative estimator takes a gradient ascent step on it when that happens (Kiryo,
Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).

Sampling and feature selection (words and their stems) run in Spark. Weights are fitted in NumPy.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_uniform
from flightlens.llm.tasks import (
    as_lists,
    offsets_to_run_ids,
    text_blocks,
    batched_text_udf,
)
from flightlens.llm.words import NON_ALPHANUMERIC, Words, split_words
from flightlens.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

# Maximum number of training texts in each of the toxic and unlabelled samples.
SAMPLE_SIZE = 20_000

MAX_FEATURES = 4096

# Word prefixes of these byte lengths are used as stems, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)

# To be selected, a feature must reach this likelihood-ratio test statistic and raise the odds of a
# text being toxic by this factor.
MIN_SIGNIFICANCE = 3.84
MIN_ODDS_RATIO = 4.0

# Features below this significance may be noise. They are regularised more strongly, so they can
# rank borderline texts but are unlikely to get one classified as toxic.
HIGH_SIGNIFICANCE = 16.0

# Term counts are normalised to the first word count. Text length is floored at the second.
_USUAL_WORDS, _FEW_WORDS = 250, 50

_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3

_FEATURES_TYPE = "array<struct<cue: int, value: float>>"


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) for whole words, then for each stem size."""
    text_ids = offsets_to_run_ids(words.bounds)
    lengths = words.ends - words.starts
    yield text_ids, words.hashes().view(np.int64)
    stems = words.stems(max(STEM_BYTES)).view(np.int64)
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        text_ids = text_ids[eligible]
        lengths = lengths[eligible]
        stems = stems[eligible]
        yield text_ids, stems & (1 << 8 * size) - 1


def _extract_features(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix as (rows, columns, sqrt of normalised term frequency)."""
    words = split_words(texts, NON_ALPHANUMERIC)
    cells = []
    for rows, terms in _hash_terms(words):
        columns = pc.index_in(terms, pa.array(vocab))
        cells.append(
            rows[np.asarray(columns.is_valid())] << 32 | columns.drop_null().to_numpy()
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows, columns = np.divmod(cells, 1 << 32)
    scale = _USUAL_WORDS / np.maximum(words.counts, _FEW_WORDS)
    return rows, columns, np.sqrt(counts * scale[rows])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over at most ``MAX_FEATURES`` hashed words and stems."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score text from 0 (likely clean) to 1 (likely toxic). Null and empty texts score lowest."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _extract_features(texts, self.cues)
            weighted_sums = np.bincount(
                rows, values * self.weights[columns], len(texts)
            )
            return pa.array(_sigmoid(weighted_sums + self.bias))

        return batched_text_udf(score_batch, "double")(text)


def minimise_risk(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    significance: np.ndarray,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam, minimising the non-negative PU risk under the sigmoid loss.

    ``is_toxic`` and ``is_unlabelled`` are row masks for the two samples, and ``significance`` has
    one value per feature. Weights are kept non-negative, so no word can offset a toxic feature.
    """
    rows, columns, values = features
    n_features = len(significance)
    decay = (
        _WEIGHT_DECAY
        / is_toxic.sum()
        * np.maximum(HIGH_SIGNIFICANCE / significance, 1) ** 4
    )
    pos_coef = prior * is_toxic / is_toxic.sum()
    neg_coef = is_unlabelled / is_unlabelled.sum() - pos_coef
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    moment1, moment2 = np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        scores = _sigmoid(
            np.bincount(rows, values * weights[columns], len(is_toxic)) + bias
        )
        is_overfit = neg_coef @ scores < 0
        logit_grad = (
            scores * (1 - scores) * (-neg_coef if is_overfit else neg_coef - pos_coef)
        )
        weight_grad = np.bincount(columns, values * logit_grad[rows], n_features)
        gradient = np.append(weight_grad + decay * weights, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-9
        parameters -= _LEARNING_RATE * moment1 / (1 - 0.9**step) / denominator
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and unlabelled texts, per block."""
    for batch in batches:
        for block in (batch[block_slice] for block_slice in text_blocks(batch["text"])):
            words = split_words(block["text"], NON_ALPHANUMERIC)
            rows, terms = map(np.concatenate, zip(*_hash_terms(words), strict=True))
            terms = pa.array(terms).dictionary_encode()
            cells = np.sort(rows << 32 | terms.indices.to_numpy())
            rows, columns = np.divmod(cells[np.diff(cells, prepend=-1) != 0], 1 << 32)
            counts = {
                name: np.bincount(columns, np.asarray(block[name])[rows]).astype(
                    np.int64
                )
                for name in ("toxic", "unlabelled")
            }
            yield pa.record_batch({"term": terms.dictionary, **counts})


def _select_terms(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> pa.Table:
    """Select the terms most significantly overrepresented in toxic versus unlabelled texts."""
    p_toxic = F.col("toxic")
    p_overall = F.col("anywhere")

    def kl_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.ln(F.try_divide(observed, expected)))

    significance = (
        2
        * n_toxic
        * (kl_term(p_toxic, p_overall) + kl_term(1 - p_toxic, 1 - p_overall))
    )
    p_clean = (p_overall - prior * p_toxic) / (1 - prior)
    return (
        sample.mapInArrow(_count_terms, "term long, toxic long, unlabelled long")
        .groupBy("term")
        .agg(
            (F.sum("toxic") / n_toxic).alias("toxic"),
            F.sum("unlabelled").alias("unlabelled"),
        )
        .withColumn(
            "anywhere", F.greatest(F.col("unlabelled") / n_unlabelled, prior * p_toxic)
        )
        .filter(
            (p_toxic > MIN_ODDS_RATIO * p_clean) & (significance >= MIN_SIGNIFICANCE)
        )
        .select("term", significance.alias("significance"))
        .orderBy(F.desc("significance"), "term")
        .limit(MAX_FEATURES)
        .toArrow()
    )


def _sample_ids(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Deterministically sample up to ``size`` distinct document ids."""
    ids = df.select("doc_id").dropna()
    sample_key = seeded_uniform(seed, "doc_id")
    return (
        ids.filter(sample_key * ids.count() < 2 * size)
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Fit a model with the ids in ``confirmed_toxic`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Up to ``sample_size`` full texts are
    sampled from each set by hashing ``doc_id``, so runs are reproducible. Scores use only the text.

    Rows with a null id are not sampled, and duplicate ids are deduplicated to their minimum text.
    Null text is treated as empty. If there are no confirmed documents (e.g. the input is empty) or
    the prior is 0, every text scores 0. Other columns are ignored.
    """
    if not 0 <= prior < 1:
        raise ValueError("The toxic share must be at least 0 and below 1")
    sampled_ids = (
        _sample_ids(confirmed_toxic, sample_size, seed=1)
        .withColumn("toxic", F.lit(True))
        .union(_sample_ids(docs, sample_size, seed=2).withColumn("toxic", F.lit(False)))
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(
            F.min("text").alias("text"),
            F.some("toxic").alias("toxic"),
            F.some(~F.col("toxic")).alias("unlabelled"),
        )
    )
    n_toxic, n_unlabelled = sample.agg(
        F.count_if("toxic"), F.count_if("unlabelled")
    ).first()
    if not (n_toxic and n_unlabelled and prior):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    selected_terms = _select_terms(sample, n_toxic, n_unlabelled, prior)
    vocab, significance = (column.to_numpy() for column in selected_terms.columns)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, vocab)
        fields = [columns.astype(np.int32), values.astype(np.float32)]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return as_lists(offsets, pa.StructArray.from_arrays(fields, ["cue", "value"]))

    features_df = sample.withColumn(
        "text", batched_text_udf(vectorize, _FEATURES_TYPE)("text")
    )
    table = features_df.toArrow().sort_by("doc_id")
    feature_lists = table["text"].combine_chunks()
    coo_arrays = [
        feature_lists.value_parent_indices(),
        *feature_lists.flatten().flatten(),
    ]
    features = tuple(array.to_numpy() for array in coo_arrays)
    is_toxic = table["toxic"].to_numpy()
    is_unlabelled = table["unlabelled"].to_numpy()
    return ToxicityModel(
        vocab, *minimise_risk(features, significance, is_toxic, is_unlabelled, prior)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose full text scores below ``threshold``, unchanged and with no shuffle."""
    return docs.filter(model.score() < threshold)
