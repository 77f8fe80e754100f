"""Chat template: encode turns as tokens and decode them back to text and turns.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token injection,
roles are percent-encoded and text is escaped by inserting a backslash between every ``<`` and ``|``
that are adjacent or separated only by backslashes.
"""

import base64
import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

LOSS_ROLE = "assistant"

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokenize longer texts in chunks; a huge word or whitespace run would exhaust the regex engine.
_SLICE_CHARS = 16_384


def escape(text: str) -> str:
    """Escape text so that it contains no special tokens."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    turns = formatted.split(f"{TURN_END}\n")[:-1]
    parts = (turn.removeprefix(TURN_START).partition("\n") for turn in turns)
    return [(unquote(role), unescape(text)) for role, _, text in parts]


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Read token ranks from a byte-level BPE file with one base64 token and rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class EncodedTurn(NamedTuple):
    """A turn, its tokens and the span of tokens that contributes to the training loss."""

    turn: tuple[str, str]
    tokens: list[int]
    learned: slice


class ChatTokenizer:
    """Byte-level BPE tokenizer with the two turn delimiters appended as special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._start = max(ranks.values()) + 1
        self._end = self._start + 1
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={TURN_START: self._start, TURN_END: self._end},
        )

    def encode(self, role: str, text: str) -> EncodedTurn:
        """Encode one turn.

        The text is tokenized separately from the template, so no token crosses the loss boundary.
        """
        tokenize = self._encoding.encode_ordinary
        escaped = escape(text)
        tokens = [self._start, *tokenize(f"{quote(role)}\n")]
        text_start = len(tokens)
        for start in range(0, len(escaped), _SLICE_CHARS):
            tokens += tokenize(escaped[start : start + _SLICE_CHARS])
        loss_span = slice(text_start, len(tokens) if role == LOSS_ROLE else text_start)
        return EncodedTurn(
            (role, text), [*tokens, self._end, *tokenize("\n")], loss_span
        )

    def decode(self, tokens: Sequence[int]) -> str:
        """Decode tokens to formatted text."""
        return self._encoding.decode(tokens, errors="strict")
