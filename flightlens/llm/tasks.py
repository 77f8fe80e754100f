"""Helpers for Spark Python workers: size-bounded batching, grouping and ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in small blocks.
BLOCK_BYTES = 1 << 20


class PerWorker[T]:
    """A value built lazily from broadcast arguments and cached per Python worker across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant. Arrays must be non-empty."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each under ``block_bytes`` excluding its last text."""
    if len(texts):
        starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_offsets(starts // block_bytes)):
            yield slice(start, stop)


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in blocks to a text column and any other columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = text_blocks(columns[0], block_bytes)
        return pa.concat_arrays(
            [func(*(column[b] for column in columns)) for b in blocks]
        )

    # Marking the UDF nondeterministic stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(apply_in_blocks, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def rows_of(batches: Iterable[pa.RecordBatch], at_once: int = 64) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dictionaries, converting ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``BLOCK_BYTES``. ``size_fn`` returns a row's variable-length bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row) + 8 * len(schema)
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
