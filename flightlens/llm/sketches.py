"""Shingle sets, their MinHash samples, and the band keys and odd sketches made from those.

An odd sketch flips one bit for every sample. Samples that two texts share cancel in the XOR of
their sketches, so its population count tells how many differ, and most precisely when few do
(Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches",
2014). It takes 128 bytes, where the samples would take 2,048.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, exp, log, log1p, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.llm.tasks import lengths_to_offsets, concat_ranges, rows_as_lists
from flightlens.llm.words import WHITE_SPACE, mix64, split_words

SAMPLES = 512
SKETCH_BITS = 1024

# Bands are made as selective as this many allow, while missing at most this share of the pairs that
# lie exactly on the threshold. More similar pairs are missed far less often.
MAX_BANDS = 48
FALSE_NEGATIVE_RATE = 1e-5

# A sketch dismisses a pair only this many standard deviations short of the threshold.
SKETCH_MARGIN = 5

SKETCH_TYPE = "n_shingles long, fingerprint binary, odd array<long>, bands array<long>"


def _odd_constants(count: int) -> np.ndarray:
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        | 1
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct 64-bit shingle hashes of each text, and the bounds between the texts."""
    words = split_words(texts, WHITE_SPACE)
    # Zeros after each text complete the single shingle of one that has too few words.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    windows = sum(
        padded[k : k - width] * c for k, c in enumerate(_odd_constants(width))
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = windows[concat_ranges(starts[:-1], counts)]
    bounds = lengths_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], bounds - np.searchsorted(
        np.flatnonzero(~is_new), bounds
    )


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least shingle of each set in each of ``SAMPLES`` orders, hashed along with its order."""
    values = (mix64(shingles) >> 32).astype(np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    constants = _odd_constants(SAMPLES)
    starts = bounds[filled]
    least = np.empty((SAMPLES, len(filled)), np.uint32)
    permuted = np.empty_like(values)
    for row, factor in zip(least, constants.astype(np.uint32), strict=True):
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts, out=row)
    samples = np.zeros((len(bounds) - 1, SAMPLES), np.uint64)
    samples[filled] = least.T
    return mix64(samples + constants)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each row of samples folded into a parity bitmap, as 64-bit words."""
    bits = (samples % SKETCH_BITS).view(np.int64) + np.arange(len(samples))[
        :, None
    ] * SKETCH_BITS
    flips = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS)
    return (
        np.packbits(flips.astype(np.uint8) & 1).view(np.int64).reshape(len(samples), -1)
    )


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of bits in which odd sketches differ."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)


def sketch_distance_column(left: str, right: str) -> Column:
    """``sketch_distance`` between two columns."""
    differing = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differing, F.lit(0), lambda total, count: total + count)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``width``-word shingles reach a Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0.25 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be 0.25 to 1"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of bands, and of samples in each."""
        agreement = min(self.threshold, 0.99)
        options = [
            (ceil(log(FALSE_NEGATIVE_RATE) / log1p(-(agreement**r))), r)
            for r in range(32, 0, -1)
        ]
        return next((b, r) for b, r in options if b <= MAX_BANDS and b * r <= SAMPLES)

    @property
    def max_distance(self) -> int:
        """The largest distance of sketches at which two texts may still be similar."""
        load = 2 * SAMPLES * (1 - self.threshold) / SKETCH_BITS
        sampling = 4 * SAMPLES * self.threshold * (1 - self.threshold) * exp(-4 * load)
        folding = SKETCH_BITS / 4 * (1 - exp(-4 * load) * (1 + 4 * load))
        expected = SKETCH_BITS / 2 * (1 - exp(-2 * load))
        # The last term covers the long tail of small counts, at thresholds close to 1.
        return ceil(
            expected + SKETCH_MARGIN * sqrt(sampling + folding) + 8 * self.threshold**16
        )

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Whether sizes reach the threshold, in exact arithmetic."""
        share = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * share.denominator >= union * share.numerator

    def plausible(self, sizes: np.ndarray, odd: np.ndarray, left, right) -> np.ndarray:
        """The positions of the pairs that neither their sets' sizes nor their sketches rule out."""
        smaller, larger = (
            pick(sizes[left], sizes[right]) for pick in (np.minimum, np.maximum)
        )
        fitting = np.flatnonzero(self.holds(smaller, larger))
        distance = sketch_distance(odd[left[fitting]], odd[right[fitting]])
        return fitting[distance <= self.max_distance]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """The ``SKETCH_TYPE`` of each text. Equal sets have equal fingerprints."""
        shingles, bounds = shingle_sets(texts, self.width)
        samples, (bands, rows) = minhash(shingles, bounds), self.banding
        keys = (
            samples[:, : bands * rows]
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)
        ]
        fields = {
            "n_shingles": pa.array(np.diff(bounds)),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "odd": rows_as_lists(odd_sketches(samples)),
            "bands": rows_as_lists(keys),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)
