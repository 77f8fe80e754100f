"""FM-index over a shard's sequence of word IDs, with vectorized multi-phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000, and Claude,
Navarro and Ordonez, "The wavelet matrix", 2015.
"""

import numpy as np

from flightlens.llm.tasks import concat_ranges

# End-of-text sentinel. Also pads short phrases, where the search skips it.
TERMINATOR = 0

SAMPLE_INTERVAL = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sentinel-terminated text by prefix doubling."""
    size = len(text)
    start_bits = size.bit_length()
    symbol_bits = max(int(text.max()).bit_length(), 1)
    # The initial sort uses packed integer keys: as many symbols as fit, then the suffix's offset.
    prefix_len = min((63 - start_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    positions = np.arange(size)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    keys = np.sort(keys << start_bits | positions)
    order = keys & (1 << start_bits) - 1
    keys = keys >> start_bits
    suffixes, rank = order, np.empty(size, np.int64)
    while True:
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(positions * is_group_start[:-1])
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(tied):
            return order
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] * size + rank[suffixes + prefix_len]
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        prefix_len = 2 * prefix_len
        order[positions] = suffixes


class BitVector:
    """Bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """Wavelet matrix with one bit vector per level, each stably partitioning zeros before ones."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        for bit in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & 1 << bit != 0
            self._levels.append(BitVector(bits))
            symbols = symbols.take(
                np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[positions] if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """FM-index of a text of symbols from 1 to ``alphabet_size - 1``. The text is not stored."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        sample_interval: int = SAMPLE_INTERVAL,
    ):
        text = np.append(text, np.int32(TERMINATOR))
        starts = suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[starts - 1], alphabet_size)
        is_sampled = starts % sample_interval == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = starts[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start offset of every occurrence of each row of ``phrases``."""
        phrase_indices = np.arange(len(phrases))
        intervals = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[phrase_indices, column]
            narrowed = self._preceding.sorted_rank(intervals, symbols)
            intervals = np.where(symbols == TERMINATOR, intervals, narrowed)
            has_match = intervals[0] < intervals[1]
            phrase_indices = phrase_indices[has_match]
            intervals = intervals[:, has_match]
        counts = intervals[1] - intervals[0]
        return np.repeat(phrase_indices, counts), self._locate(
            concat_ranges(intervals[0], counts)
        )

    def _locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Resolve suffix ranks to text offsets by following the LF mapping to a sampled suffix."""
        starts = np.empty(len(suffix_ranks), np.int64)
        pending = np.arange(len(suffix_ranks))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[suffix_ranks]
            starts[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffix_ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffix_ranks = self._preceding.sorted_rank(suffix_ranks[~is_sampled])
            steps += 1
        return starts
