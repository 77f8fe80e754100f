"""Count SentencePiece tokens with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-width chunks at arbitrary character positions. All chunks in a block run
through the transducer together, producing a per-chunk map from each possible entry state to an exit
state and token count. The maps compose associatively, so a prefix scan gives the cumulative counts.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flightlens.llm.tasks import PerWorker, lengths_to_offsets, batched_text_udf
from flightlens.llm.transducer import PADDING, START_STATE, Transducer

CHUNK_WIDTH = 128

# Bound worker memory by limiting the chunks per scan and the number of cached compiled states.
CHUNKS_PER_SCAN = 16_384
MAX_STATES = 100_000

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Inputs used to detect unsupported models: those that normalise text or are not plain BPE.
_PROBE_TEXTS = (
    "  Two  spaces, a\ttab and\na new line. ",
    "\N{LATIN SMALL LIGATURE FI}ne \N{FULLWIDTH LATIN CAPITAL LETTER A} \U000e0041",
    "Uncharacteristically antidisestablishmentarian Rindfleischetikettierung 1234567",
)


def state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each chunk's transition map over its possible entry states.

    Each chunk is run from the start state, then from every observed exit state of the previous
    chunk, until no new states appear. This converges in a few passes because the entry state
    quickly stops affecting the encoding. Returns three tables indexed by chunk and slot: the entry
    state (with an extra row after the last chunk), the next chunk's slot, and the token count.
    """
    entry_states = np.full((len(chunks) + 1, 1), START_STATE, np.int32)
    entry_states[0] = initial_state
    slot_counts = np.ones(len(entry_states), np.int64)
    chunk_ids = np.arange(len(chunks))
    slots = np.zeros(len(chunks), np.int64)
    passes = []
    while len(chunk_ids):
        exit_states, counts = transducer.run(
            chunks[chunk_ids], entry_states[chunk_ids, slots]
        )
        matches = entry_states[chunk_ids + 1] == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        target_slots = np.where(
            is_new, slot_counts[chunk_ids + 1], matches.argmax(axis=1)
        )
        passes.append((chunk_ids, slots, target_slots, counts))
        chunk_ids = chunk_ids[is_new] + 1
        slots = target_slots[is_new]
        slot_counts[chunk_ids] += 1
        extra_slots = slot_counts.max() - entry_states.shape[1]
        entry_states = np.pad(
            entry_states, ((0, 0), (0, extra_slots)), constant_values=-1
        )
        entry_states[chunk_ids, slots] = exit_states[is_new]
        chunk_ids, slots = (
            chunk_ids[chunk_ids < len(chunks)],
            slots[chunk_ids < len(chunks)],
        )
    next_slots, token_counts = np.zeros(
        (2, len(chunks), entry_states.shape[1]), np.int64
    )
    for chunk_ids, slots, target_slots, counts in passes:
        next_slots[chunk_ids, slots], token_counts[chunk_ids, slots] = (
            target_slots,
            counts,
        )
    return entry_states, next_slots, token_counts


def prefix_scan(
    next_slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each transition map with all preceding maps using a Hillis-Steele inclusive scan."""
    next_slots = next_slots.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(next_slots):
        slots = next_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(next_slots[stride:], slots, axis=1)
        stride *= 2
    return next_slots, counts


class TokenCounter:
    """Counts tokens like SentencePiece: spaces map to a marker, which also prefixes every text."""

    def __init__(self, ranks: dict[str, int], chunk_width: int = CHUNK_WIDTH):
        self._chunk_width = chunk_width
        self._transducer = Transducer(ranks)
        symbol_table = self._transducer.symbol_of
        symbol_table[ord(" ")] = symbol_table[ord(_SPACE_MARK)]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Return the number of tokens in each text."""
        width = self._chunk_width
        symbol_table = self._transducer.symbol_of
        # Every text ends with padding, which resets the transducer for the next text.
        offsets = lengths_to_offsets(
            [(len(text) + 1) // width + 1 if text else 0 for text in texts]
        )
        symbols = np.full(offsets[-1] * width, PADDING, symbol_table.dtype)
        for text, start in zip(texts, (offsets[:-1] * width).tolist(), strict=True):
            if text:
                code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
                symbols[start : start + len(code_points)] = symbol_table.take(
                    code_points
                )
        totals = np.concatenate(
            [[0], *self._running_totals(symbols.reshape(-1, width))]
        )
        return np.diff(totals[offsets])

    def _running_totals(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        state, total = START_STATE, 0
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            state = self._transducer.shrink(MAX_STATES, state)
            batch = chunks[start : start + CHUNKS_PER_SCAN]
            entry_states, *maps = state_maps(self._transducer, batch, state)
            next_slots, token_counts = prefix_scan(*maps)
            yield total + token_counts[:, 0]
            state = entry_states[-1, next_slots[-1, 0]]
            total = total + token_counts[-1, 0]


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def read_ranks(model_path: str) -> dict[str, int]:
    """Load each piece's merge rank from a SentencePiece BPE model that has no normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    _, dense_ranks = np.unique(np.negative(model.get_score(ids)), return_inverse=True)
    ranks = dict(zip(model.id_to_piece(ids), dense_ranks.tolist(), strict=True))
    if TokenCounter(ranks).count(_PROBE_TEXTS).tolist() != [
        len(model.encode(p)) for p in _PROBE_TEXTS
    ]:
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and no normalisation"
        )
    return ranks


def count_tokens(
    docs: DataFrame, model_path: str, chunk_width: int = CHUNK_WIDTH
) -> DataFrame:
    """Add ``n_tokens``, the token count of each ``text`` under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special-token strings are treated as plain text. Null
    and empty texts have 0 tokens; long texts are not truncated. Rows are processed independently
    with no shuffle, so duplicate rows and null ids are preserved. An existing ``n_tokens`` column
    is overwritten. The model file is only needed on the driver.
    """
    counter = PerWorker(
        docs.sparkSession, TokenCounter, read_ranks(model_path), chunk_width
    )
    count_udf = batched_text_udf(
        lambda texts: pa.array(counter.get().count(texts.to_pylist())), "long"
    )
    return docs.withColumn("n_tokens", count_udf("text"))
