"""Byte-pair encoding as a deterministic finite-state transducer that emits token counts.

BPE merges the best-ranked pair anywhere in a text, but it can still be evaluated left to right: a
sequence of pieces is the encoding of its text if and only if every adjacent pair re-encodes to the
same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A state
therefore holds the last piece of the current encoding, plus the partial matches of longer pieces
that may follow their preceding piece. Each character completes exactly one allowed piece. Its
transition emits the change in token count, which is negative when several pieces merge.

Texts visit only a few of the possible states, so transitions are compiled lazily on first use.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

START_STATE = 0

# Symbols 1 to 4 represent characters that never merge. The symbol value is their token count.
PADDING = 0
_FIRST_LETTER = 5

_NO_MERGE_RANK = 2**31 - 1

# A table entry packs the next state with a low byte of count plus this bias. 0 means not compiled.
_COUNT_BIAS = 128


def _merge_stages(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int, int]]:
    """Yield (first part, last part, max rank so far, next rank) for each BPE stage of one piece."""
    parts, max_rank = list(piece), -1
    while True:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        next_rank = min(pair_ranks, default=_NO_MERGE_RANK)
        yield parts[0], parts[-1], max_rank, next_rank
        if next_rank == _NO_MERGE_RANK:
            return
        i = pair_ranks.index(next_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        max_rank = max(max_rank, next_rank)


class MergeRules:
    """Adjacency rules for BPE pieces. Lower ``ranks`` merge first, and ties merge left to right.

    Piece ids are assigned in lexicographic order, so pieces with a common prefix form a contiguous
    id range, and any subset of them is a bitmask over that range.
    """

    def __init__(self, ranks: Mapping[str, int]):
        self.ranks = ranks
        self.letters = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        self.prefixes: dict[str, tuple[int, int]] = {}
        self._stages_by_first_part = defaultdict(list)
        self._partners = defaultdict(list)
        self._threats, self._followers = {}, {}
        self._reachable = np.zeros(len(ranks), bool)
        for piece_id, piece in enumerate(sorted(ranks)):
            for split in range(1, len(piece) + 1):
                first_id, count = self.prefixes.get(piece[:split], (piece_id, 0))
                self.prefixes[piece[:split]] = first_id, count + 1
                if piece[:split] in ranks and piece[split:] in ranks:
                    self._partners[piece[: split + 1]].append(piece[split:])
            for first_part, _, max_rank, next_rank in _merge_stages(piece, ranks):
                self._stages_by_first_part[first_part] += piece_id, max_rank, next_rank
            self._reachable[piece_id] = first_part == piece

    def followers(self, piece: str, char: str) -> int:
        """Return a bitmask of the pieces starting with ``char`` that may follow ``piece``, if any."""
        if piece + char not in self._followers:
            first_id, count = self.prefixes[char]
            allowed = self._reachable[first_id : first_id + count].copy()
            for _, last_part, max_rank, next_rank in (
                _merge_stages(piece, self.ranks) if piece else ()
            ):
                if last_part + char in self._partners:
                    right_ids, right_max, right_next, cross_rank = self._threats_to(
                        last_part, char
                    )
                    # Merges in two adjacent pieces interleave in order of their running max rank.
                    overlaps = (max_rank <= right_next) & (
                        right_max < max(max_rank, next_rank)
                    )
                    allowed[
                        right_ids[overlaps & (cross_rank < next_rank)] - first_id
                    ] = False
            mask = int.from_bytes(np.packbits(allowed, bitorder="little"), "little")
            self._followers[piece + char] = mask
        return self._followers[piece + char]

    def forget(self) -> None:
        """Clear the cached results."""
        self._threats, self._followers = {}, {}

    def _threats_to(self, part: str, char: str) -> np.ndarray:
        """Return the stages where merging with ``part`` preempts a following piece's next merge."""
        if part + char not in self._threats:
            conflicts = []
            for right_part in self._partners[part + char]:
                stages = np.array(self._stages_by_first_part[right_part], np.int32)
                piece_ids, max_rank, next_rank = stages.reshape(-1, 3).T
                cross_rank = np.full_like(piece_ids, self.ranks[part + right_part])
                columns = np.stack(
                    [piece_ids, max_rank, np.maximum(max_rank, next_rank), cross_rank]
                )
                conflicts.append(columns[:, cross_rank <= next_rank])
            self._threats[part + char] = np.concatenate(conflicts, axis=1)
        return self._threats[part + char]


class Transducer:
    """A token-counting transducer for a BPE vocabulary with byte fallback."""

    def __init__(self, ranks: Mapping[str, int]):
        self._rules = MergeRules(ranks)
        # An unknown character falls back to its UTF-8 bytes.
        self.symbol_of = np.ones(0x110000, np.uint16)
        for utf8_boundary in (0x80, 0x800, 0x10000):
            self.symbol_of[utf8_boundary:] += 1
        self.symbol_of[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self._width = _FIRST_LETTER + len(self._rules.letters)
        self.symbol_of[list(map(ord, self._rules.letters))] = range(
            _FIRST_LETTER, self._width
        )
        self._clear()

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from ``states`` and return the exit states and token counts."""
        counts = np.full(len(states), -_COUNT_BIAS * chunks.shape[1])
        for symbols in np.ascontiguousarray(chunks.T):
            table_indices = states * self._width + symbols
            entries = self._table.take(table_indices)
            if not entries.all():
                for table_index in set(table_indices[entries == 0].tolist()):
                    self._compile(table_index)
                entries = self._table.take(table_indices)
            states = entries >> 8
            counts += entries & 0xFF
        return states, counts

    def shrink(self, max_states: int, state_id: int) -> int:
        """Reset the state cache if it exceeds ``max_states``, and return the state's current id."""
        if len(self._states) <= max_states:
            return state_id
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def _clear(self) -> None:
        self._rules.forget()
        self._states, self._numbers, self._table = [], {}, np.zeros(0, np.int32)
        self._number(("", ()))

    def _number(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) * self._width > len(self._table):
                self._table.resize(
                    (len(self._states) + 4096) * self._width, refcheck=False
                )
        return self._numbers[state]

    def _compile(self, table_index: int) -> None:
        state_id, symbol = divmod(table_index, self._width)
        if symbol < _FIRST_LETTER:
            next_state_id, delta = START_STATE, symbol
        else:
            char = self._rules.letters[symbol - _FIRST_LETTER]
            next_state, delta = self._step(*self._states[state_id], char)
            next_state_id = self._number(next_state)
        self._table[table_index] = next_state_id << 8 | delta + _COUNT_BIAS

    def _step(
        self, last_piece: str, partial_matches: tuple, char: str
    ) -> tuple[tuple, int]:
        """Extend each partial match (prefix, allowed-piece bitmask, token offset) with ``char``."""
        prefixes, extended = self._rules.prefixes, []
        for prefix, allowed, offset in partial_matches:
            if id_range := prefixes.get(prefix + char):
                shift = id_range[0] - prefixes[prefix][0]
                size = id_range[1]
                extended.append(
                    (prefix + char, allowed >> shift & (1 << size) - 1, offset)
                )
        extended.append((char, self._rules.followers(last_piece, char), 0))
        remaining = []
        for prefix, allowed, offset in extended:
            if allowed & 1 and prefix in self._rules.ranks:
                last_piece, delta, allowed = prefix, offset + 1, allowed - 1
            if allowed:
                remaining.append((prefix, allowed, offset))
        rebased = tuple(
            (prefix, allowed, offset - delta) for prefix, allowed, offset in remaining
        )
        return (last_piece, rebased), delta
