"""Pack conversations into prefix trees so that shared leading turns are stored only once.

Sorting conversations by their turn hashes gives a depth-first traversal of the full prefix tree.
The sort uses range partitioning, so conversations are distributed across many tasks even if most
share one system prompt. Each task streams its partition and holds only the current tree in memory.

A conversation whose first turn occurs nowhere else forms its own tree and skips the sort.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import chat_template
from flightlens.llm.chat_template import ChatTokenizer, EncodedTurn
from flightlens.llm.joins import prefilter_by_key
from flightlens.llm.tasks import PerWorker, arrow_schema, rows_to_batches, rows_of

MAX_TOKENS = 8192

TREE_TYPE = (
    "token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, last_node: int>>"
)
CONVERSATION_TYPE = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>, "
    "loss_text string"
)


@dataclass
class _Node:
    encoded: EncodedTurn
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.encoded.tokens)

    def child(self, encoded: EncodedTurn, start: int) -> "_Node":
        """Create a child that attends to this node and its ancestors, merging adjacent spans."""
        spans = [*self.ancestors, (self.start, self.end)]
        if len(spans) > 1 and spans[-2][1] == self.start:
            spans[-2:] = [(spans[-2][0], self.end)]
        return _Node(encoded, start, self.position + self.end - self.start, spans)


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_with(self, turns: list[tuple[str, str]]) -> list[EncodedTurn]:
        """Return the longest common prefix of ``turns`` and the last conversation added."""
        pairs = zip(
            (self.nodes[index].encoded for index in self.path), turns, strict=False
        )
        return [
            encoded
            for encoded, _ in takewhile(lambda pair: pair[0].turn == pair[1], pairs)
        ]

    def add(self, conv_id: int, prefix_len: int, suffix: list[EncodedTurn]) -> None:
        del self.path[prefix_len:]
        for encoded in suffix:
            parent = self.nodes[self.path[-1]] if self.path else None
            node = (
                parent.child(encoded, self.size) if parent else _Node(encoded, 0, 0, [])
            )
            self.path.append(len(self.nodes))
            self.nodes.append(node)
        for index in self.path:
            self.nodes[index].uses += 1
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> dict:
        tokens, positions, weights = np.zeros((3, self.size), np.int32)
        for node in self.nodes:
            span = slice(node.start, node.end)
            tokens[span] = node.encoded.tokens
            positions[span] = node.position + np.arange(node.end - node.start)
            weights[span][node.encoded.learned] = node.uses
        return {
            "token_ids": tokens,
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [(node.start, node.end, node.ancestors) for node in self.nodes],
            "conversations": self.conversations,
        }


def _build_tree_rows(
    conversations: Iterable[dict], tokenizer: ChatTokenizer, limit: int
) -> Iterator[dict]:
    tree = _Tree()
    for conversation in conversations:
        turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        prefix = tree.shared_with(turns)
        suffix = [tokenizer.encode(*turn) for turn in turns[len(prefix) :]]
        exceeds_limit = (
            suffix and tree.size + sum(len(turn.tokens) for turn in suffix) > limit
        )
        if tree.nodes and (
            not prefix or exceeds_limit or len(tree.conversations) >= limit
        ):
            yield tree.row()
            tree, prefix, suffix = _Tree(), [], prefix + suffix
        tree.add(conversation["conv_id"], len(prefix), suffix)
    if tree.nodes:
        yield tree.row()


def _tokenizer(df: DataFrame, path: str) -> PerWorker[ChatTokenizer]:
    return PerWorker(
        df.sparkSession, ChatTokenizer, chat_template.read_vocabulary(path)
    )


def build_chat_trees(
    turns: DataFrame, vocabulary_path: str, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Build one training example per tree of conversations with a common prefix.

    ``turns`` has one row per ``conv_id`` and ``turn``, with a ``role`` and ``text``. In the result,
    ``token_ids`` contains each of the tree's turns once, in depth-first order. ``position_ids``
    gives each token's position within its own conversation. A token may attend to earlier tokens in
    its ``nodes`` entry and to that entry's ``ancestors``. ``loss_weights`` is the number of
    conversations sharing the turn for assistant text, and 0 elsewhere. ``conversations`` maps each
    conversation to its last node.

    A tree that would exceed ``max_tokens`` tokens or conversations is split, and the new tree
    repeats the shared prefix. A conversation over the limit becomes one untruncated example.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows become repeated turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    turn_hashes = F.transform(
        "turns", lambda turn: F.xxhash64(turn["role"], turn["text"])
    )
    tokenizer = _tokenizer(turns, vocabulary_path)
    schema = arrow_schema(TREE_TYPE)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_rows = _build_tree_rows(rows_of(batches), tokenizer.get(), max_tokens)
        return rows_to_batches(
            tree_rows, schema, lambda tree: 12 * len(tree["token_ids"])
        )

    first_turn = F.col("turns")[0]
    conversations = (
        turns.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("opening", F.xxhash64(first_turn["role"], first_turn["text"]))
    )
    repeated = (
        turns.groupBy(F.xxhash64(role, text).alias("opening"))
        .count()
        .filter("count > 1")
    )
    candidates, singletons = prefilter_by_key(conversations, repeated, "opening")
    depth_first = (
        candidates.withColumn("path", turn_hashes)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    return depth_first.mapInArrow(pack, TREE_TYPE).union(
        singletons.mapInArrow(pack, TREE_TYPE)
    )


def _decode_tree_batch(
    batch: pa.RecordBatch, tokenizer: ChatTokenizer
) -> Iterator[dict]:
    for tokens, weights, nodes, conversations in zip(*batch.columns, strict=True):
        tokens = tokens.values.to_numpy()
        weights = weights.values.to_numpy()
        nodes = nodes.as_py()
        for conversation in conversations.as_py():
            last = nodes[conversation["last_node"]]
            indices = [
                np.arange(span["start"], span["end"])
                for span in [*last["ancestors"], last]
            ]
            indices = np.concatenate(indices)
            conv_tokens = tokens[indices].tolist()
            bounds = np.flatnonzero(
                np.diff(weights[indices] > 0, prepend=False, append=False)
            )
            loss_texts = (
                tokenizer.decode(conv_tokens[start:end])
                for start, end in bounds.reshape(-1, 2)
            )
            formatted = tokenizer.decode(conv_tokens)
            yield {
                "conv_id": conversation["conv_id"],
                "formatted": formatted,
                "turns": chat_template.parse_turns(formatted),
                "loss_text": "".join(map(chat_template.unescape, loss_texts)),
            }


def decode_chat_trees(trees: DataFrame, vocabulary_path: str) -> DataFrame:
    """Reconstruct each conversation from the attention spans of its last turn.

    ``formatted`` is the decoded text, ``turns`` is parsed from it, and ``loss_text`` is the
    unescaped text of all tokens that contribute to the loss.
    """
    tokenizer = _tokenizer(trees, vocabulary_path)
    schema = arrow_schema(CONVERSATION_TYPE)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            row
            for batch in batches
            for row in _decode_tree_batch(batch, tokenizer.get())
        )
        return rows_to_batches(decoded, schema, lambda row: 3 * len(row["formatted"]))

    projected = trees.select("token_ids", "loss_weights", "nodes", "conversations")
    return projected.mapInArrow(decode_batches, CONVERSATION_TYPE)
