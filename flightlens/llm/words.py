"""Vectorized word tokenization and hashing for text batches, with no Python object per word.

Separators are ASCII, so tokenization runs directly on the UTF-8 bytes. The only normalization is
lowercasing A-Z. A null text has no words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from flightlens.llm.tasks import lengths_to_offsets, batched_text_udf

WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bitmasks that keep the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this many bytes are hashed individually. The rest are hashed in vectorized
# passes, eight bytes at a time.
_LONG_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        lengths = self.ends - self.starts
        hashes = mix64(self._bytes_at(self.starts, lengths)) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            chunks = self._bytes_at(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def stems(self, prefix_length: int) -> np.ndarray:
        """Pack the first ``prefix_length`` bytes of each word (at most eight) into an integer."""
        return self._bytes_at(
            self.starts, np.minimum(self.ends - self.starts, prefix_length)
        )

    def _bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[offsets] & _FIRST_BYTES[np.minimum(lengths, 8)]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on runs of ``separators``, which must include the space character."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Pad with spaces so that an eight-byte read from any offset in a word stays in bounds.
    data = b" ".join([b"", *parts, b" " * 8]).lower()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets([len(part) + 1 for part in parts]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    count_udf = batched_text_udf(
        lambda texts: pa.array(split_words(texts, WHITE_SPACE).counts), "long"
    )
    return count_udf(text)
