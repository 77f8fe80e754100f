"""Detect benchmark contamination in training documents, using one FM-index per shard.

Each task indexes its documents one shard at a time and searches the index for every benchmark
window (word n-gram), so the search needs no shuffle. The benchmark is broadcast in parts of bounded
size, with one pass over the documents per part. Only matches are materialized between passes,
never document text.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.llm.fm_index import TERMINATOR, FMIndex
from flightlens.llm.joins import find_skewed_keys, prefilter_by_key, unique_column_name
from flightlens.llm.tasks import (
    PerWorker,
    as_lists,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    batched_text_udf,
)
from flightlens.llm.words import NON_ALPHANUMERIC, Words, split_words
from flightlens.operators.skew import join_salted
from flightlens.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words matches the benchmark.
CONTAMINATION_RATIO_DENOMINATOR = 20

SHARD_BYTES = 2 << 20
BENCHMARK_PART_BYTES = 4 << 20

# Word ID for out-of-vocabulary words, also used as the document separator.
_OTHER = 1

_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_MATCHES_TYPE = f"struct<n_words: long, spans: {_SPANS_TYPE}, item_ids: array<string>>"

# Two 64-bit hashes of a text, used as the join key for its matches.
_DIGEST_COLUMNS = ["half_0", "half_1"]


class _BenchmarkIndex:
    """Distinct benchmark windows, encoded as rows of word IDs and mapped to their source items."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self.alphabet = len(self._vocabulary) + _OTHER + 1

        window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        item_indices = offsets_to_run_ids(lengths_to_offsets(window_counts))
        symbols = np.pad(encoded.indices.to_numpy() + _OTHER + 1, (0, window))
        windows = np.lib.stride_tricks.sliding_window_view(symbols, window)[starts]
        windows[np.arange(window) >= words.counts[item_indices, None]] = TERMINATOR
        self.windows, window_indices = np.unique(windows, axis=0, return_inverse=True)
        window_indices, self._items = np.unique([window_indices, item_indices], axis=1)
        self._item_bounds = np.searchsorted(
            window_indices, np.arange(len(self.windows) + 1)
        )

    def encode(self, words: Words) -> np.ndarray:
        """Encode a shard as word IDs, with a separator after each document."""
        vocab_indices = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        return np.insert(vocab_indices + _OTHER + 1, words.bounds[1:], _OTHER)

    def items_in(self, doc_indices: np.ndarray, window_indices: np.ndarray) -> pa.Table:
        """Map (document, window) matches to (document, benchmark item ID) rows."""
        doc_indices, window_indices = np.divmod(
            np.unique(doc_indices << 32 | window_indices), 1 << 32
        )
        starts = self._item_bounds[window_indices]
        counts = self._item_bounds[window_indices + 1] - starts
        item_ids = self._ids.take(self._items[concat_ranges(starts, counts)])
        return pa.table({"doc": np.repeat(doc_indices, counts), "item_id": item_ids})


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _to_document_spans(
    words: Words, doc_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert a shard's symbol ranges to per-document spans, in code points and in words."""
    span_offsets = np.searchsorted(starts, doc_starts)
    doc_indices = offsets_to_run_ids(span_offsets)
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    byte_offsets = np.stack(
        [
            words.text_starts[doc_indices],
            words.starts[starts - doc_indices],
            words.ends[ends - doc_indices - 1],
        ]
    )
    text_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        char_starts - text_starts,
        char_ends - text_starts,
        starts - doc_starts[doc_indices],
        ends - starts,
    ]
    return as_lists(span_offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS))


def _search_shard(
    part: PerWorker[_BenchmarkIndex], texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Search a shard for one benchmark part and merge in the matches from ``earlier`` parts."""
    benchmark = part.get()
    words = split_words(texts, NON_ALPHANUMERIC)
    index = FMIndex(benchmark.encode(words), benchmark.alphabet)
    window_indices, starts = index.find(benchmark.windows)
    lengths = np.count_nonzero(benchmark.windows[window_indices] != TERMINATOR, axis=1)
    doc_starts = words.bounds + np.arange(len(words.bounds))
    items = benchmark.items_in(
        np.searchsorted(doc_starts, starts, "right") - 1, window_indices
    )

    _, prev_spans, prev_items = earlier.flatten()
    *_, first_words, prev_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    starts = np.append(
        starts, doc_starts[prev_spans.value_parent_indices()] + first_words
    )
    spans = _to_document_spans(
        words,
        doc_starts,
        *_merge_intervals(starts, starts + np.append(lengths, prev_lengths)),
    )

    prev_items = pa.table(
        [prev_items.value_parent_indices(), prev_items.flatten()], items.schema
    )
    items = pa.concat_tables([items, prev_items]).group_by(
        ["doc", "item_id"], use_threads=False
    )
    items = items.aggregate([]).sort_by(
        [("doc", "ascending"), ("item_id", "ascending")]
    )
    item_offsets = np.searchsorted(items["doc"].to_numpy(), np.arange(len(texts) + 1))
    fields = [
        words.counts,
        spans,
        as_lists(item_offsets, items["item_id"].combine_chunks()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into parts of at most ``part_bytes``, excluding each longest item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes, n_parts = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), n_parts)
        part_sizes = (
            items.groupBy(part_id)
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("size"))
            .collect()
        )
        if all(row.size <= part_bytes for row in part_sizes):
            return [items.filter(part_id == i) for i in range(n_parts)]
        n_parts = max(
            n_parts + 1, 5 * sum(row.size for row in part_sizes) // (4 * part_bytes)
        )


def _digest_columns() -> list[Column]:
    return [
        seeded_hash(seed, "text").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]


def _unmerged_matches(spans: Column, item_ids: Column) -> Column:
    """Build the ``earlier`` struct for ``_search_shard``, which merges it and counts the words."""
    return F.struct(F.lit(0), spans, item_ids).cast(_MATCHES_TYPE)


def _materialize_hits(docs: DataFrame, matches: Column) -> DataFrame:
    """Materialize the matches and row count (``members``) of each distinct text with a match."""
    return materialize(
        docs.select(*_digest_columns(), matches.alias("matches"))
        .filter(F.size("matches.spans") > 0)
        .groupBy(_DIGEST_COLUMNS)
        .agg(F.count("*").alias("members"), F.first("matches").alias("matches"))
    )


def _join_hits(docs: DataFrame, hits: list[DataFrame], output_col: str) -> DataFrame:
    """Left join the matches from all passes. Only texts that pass the Bloom filter are shuffled."""
    match_arrays = (
        F.flatten(F.collect_list(f"matches.{field}")) for field in ("spans", "item_ids")
    )
    all_hits = materialize(
        reduce(DataFrame.union, hits)
        .groupBy(_DIGEST_COLUMNS)
        .agg(
            F.max("members").alias("members"),
            _unmerged_matches(*match_arrays).alias("matches"),
        )
    )
    candidates, unmatched = prefilter_by_key(
        docs.select(*_digest_columns(), F.struct("*").alias("row")),
        all_hits,
        _DIGEST_COLUMNS[0],
    )
    candidates = candidates.withColumn("lot", F.xxhash64(F.to_json("row")))
    skewed_keys = find_skewed_keys(all_hits, _DIGEST_COLUMNS)
    joined = join_salted(
        candidates, all_hits, _DIGEST_COLUMNS, "left", skewed_keys, "lot"
    )
    combined = joined.unionByName(unmatched, allowMissingColumns=True)
    return combined.select("row.*", F.col("matches").alias(output_col))


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int,
    shard_bytes: int,
    part_bytes: int,
) -> DataFrame:
    def search_part(items: DataFrame, earlier: Column) -> Column:
        part = PerWorker(docs.sparkSession, _BenchmarkIndex, items.toArrow(), window)
        search_udf = batched_text_udf(
            partial(_search_shard, part), _MATCHES_TYPE, shard_bytes
        )
        return search_udf("text", earlier)

    *first_parts, last_part = _parts(benchmark, part_bytes)
    empty_matches = _unmerged_matches(F.array(), F.array())
    if not first_parts:
        return docs.withColumn(output_col, search_part(last_part, empty_matches))
    hits = [
        _materialize_hits(docs, search_part(items, empty_matches))
        for items in first_parts
    ]
    matches = search_part(last_part, F.coalesce(output_col, empty_matches))
    return _join_hits(docs, hits, output_col).withColumn(output_col, matches)


def _contamination_columns(matches: Column) -> dict[str, Column]:
    n_hit = F.aggregate(
        matches["spans"], F.lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    return {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "spans": matches["spans"],
        "item_ids": matches["item_ids"],
        "contaminated": (n_hit > 0)
        & (CONTAMINATION_RATIO_DENOMINATOR * n_hit >= matches["n_words"]),
    }


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to each row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A word is
    a hit if it is part of a match of ``window`` consecutive words of a benchmark item, or of an
    entire shorter item. ``spans`` are the merged runs of hits, as end-exclusive code point offsets.
    ``item_ids`` are the distinct IDs of the matched items, sorted as strings with nulls last.

    Null and empty texts have no words, in both documents and items. An oversized text gets its own
    shard. Rows are processed independently, so duplicate rows and null IDs are preserved. Input
    columns named like the five outputs are overwritten. An empty benchmark matches nothing, and
    empty input returns an empty result.
    """
    matches_col = unique_column_name(docs, "matches")
    matched = _with_matches(
        docs, benchmark, matches_col, window, shard_bytes, part_bytes
    )
    return matched.withColumns(_contamination_columns(F.col(matches_col))).drop(
        matches_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that ``find_benchmark_passages`` flags as contaminated; keep the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    matched = _with_matches(
        docs, benchmark, matches_col, window, SHARD_BYTES, BENCHMARK_PART_BYTES
    )
    return matched.filter(
        ~_contamination_columns(F.col(matches_col))["contaminated"]
    ).drop(matches_col)


def remove_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Remove ``spans`` from ``text``, keeping the uncontaminated parts of the document."""

    def remove_from_text(text: str | None, spans: list[dict]) -> str | None:
        starts = [span["start"] for span in spans]
        ends = [span["end"] for span in spans]
        return text and "".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, None], strict=True)
        )

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_from_text, texts.to_pylist(), spans.to_pylist())),
            pa.string(),
        )

    return batched_text_udf(remove_from_batch, "string")(text, spans)
