"""Cluster near-duplicate embeddings using lattice LSH and exact cosine similarity.

Identical vectors are deduplicated first. Only cell IDs are shuffled to find the candidate cells,
which one vector hashes to and another probes; embeddings are then shuffled to just those cells.
Large cells are split into tiles. Pairs are never shuffled: each task emits a link count per vector
and one edge that preserves connectivity, and counts a pair only at its first collision.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.llm.components import connected_components, local_connected_components
from flightlens.llm.joins import assign_tiles, find_skewed_keys, prefilter_by_key
from flightlens.llm.lattice import LatticeHash
from flightlens.llm.tasks import as_matrix, rows_as_lists, run_offsets, rebatch_by_key
from flightlens.operators.skew import join_salted
from flightlens.sources.scratch import materialize

BLOCK_VECTORS = 512

_HASH_BATCH_SIZE = 256

# Composite key that distinguishes different vectors sharing the same ID.
_VECTOR_KEYS = ["vec_id", "variant"]


def _rescale_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64, scaled by powers of two to avoid overflow when squared."""
    vectors = as_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cells_column(hashing: LatticeHash, threshold: float) -> Column:
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        cell_ids = np.empty((len(dims), hashing.tables, hashing.probes), np.int64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            for batch_indices in np.split(
                indices, range(_HASH_BATCH_SIZE, len(indices), _HASH_BATCH_SIZE)
            ):
                cell_ids[batch_indices] = hashing.cells(
                    _rescale_vectors(embeddings.take(batch_indices)), threshold
                )
        return rows_as_lists(cell_ids.reshape(len(cell_ids), -1))

    return F.arrow_udf(hash_embeddings, "array<long>")("embedding")


def _first_collision_mask(
    cells: np.ndarray, table: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Flag pairs that collide in no earlier table. Pairs that probe each other count only once."""

    def probes_home_cell(
        queries: np.ndarray, targets: np.ndarray, table: int
    ) -> np.ndarray:
        probed_cells = np.ascontiguousarray(cells[queries, table].T)
        return (probed_cells[:, :, None] == cells[targets, table, 0]).any(axis=0)

    is_first = (rows[:, None] < columns) | ~probes_home_cell(rows, columns, table)
    for prev_table in range(table):
        if is_first.any():
            is_first &= ~(
                probes_home_cell(rows, columns, prev_table)
                | probes_home_cell(columns, rows, prev_table).T
            )
    return is_first


def _cosine_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _compare_tiles(
    hashing: LatticeHash, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, spaces, tables, member_counts = (
            batch[name].to_numpy() for name in ("tile", "space", "table", "members")
        )
        as_row = np.asarray(batch["as_row"])
        as_column = np.asarray(batch["as_column"])
        cells = np.zeros((len(batch), hashing.tables, hashing.probes), np.int64)
        table_mask = np.arange(hashing.tables) <= tables[:, None]
        cells[table_mask] = (
            batch["cells"].flatten().to_numpy().reshape(-1, hashing.probes)
        )
        n_links = np.zeros(len(batch), np.int64)
        partner = np.arange(len(batch))
        for start, end in pairwise(run_offsets(tiles, spaces, tables)):
            rows = start + np.flatnonzero(as_row[start:end])
            columns = start + np.flatnonzero(as_column[start:end])
            is_linked = _first_collision_mask(cells, tables[start], rows, columns)
            if is_linked.any():
                is_linked &= (
                    _cosine_similarities(*map(batch["embedding"].take, (rows, columns)))
                    >= threshold
                )
                n_links[rows] += is_linked @ member_counts[columns]
                n_links[columns] += member_counts[rows] @ is_linked
                row_indices, column_indices = np.nonzero(is_linked)
                nodes, roots = local_connected_components(
                    rows[row_indices], columns[column_indices]
                )
                partner[nodes] = roots
        edges = batch.select(_VECTOR_KEYS).append_column(
            "partner", batch["vec_id"].take(partner)
        )
        yield edges.append_column("n_links", pa.array(n_links)).filter(n_links > 0)


def _links(
    distinct_vectors: DataFrame,
    hashing: LatticeHash,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Return partial ``n_links`` counts per vector, each with a ``partner`` in the same cluster."""
    probes = distinct_vectors.select(
        *_VECTOR_KEYS, "space", F.posexplode("cells")
    ).select(
        *_VECTOR_KEYS,
        F.xxhash64("space", "col").alias("cell"),
        F.expr(f"CAST(pos DIV {hashing.probes} AS INT)").alias("table"),
        (F.col("pos") % hashing.probes == 0).alias("is_row"),
    )
    candidate_cells = materialize(
        probes.groupBy("cell")
        .agg(F.count("*").alias("members"), F.count_if("is_row").alias("residents"))
        .filter("members > 1 AND residents > 0")
    )
    block_counts = candidate_cells.select(
        "cell",
        F.ceil(F.col("residents") / block_vectors).alias("row_blocks"),
        F.ceil(F.col("members") / block_vectors).alias("column_blocks"),
    )
    skewed_keys = find_skewed_keys(candidate_cells, ["cell"])
    probes, _ = prefilter_by_key(probes, candidate_cells, "cell")
    collisions = materialize(
        join_salted(probes, block_counts, ["cell"], "inner", skewed_keys, "vec_id")
    )
    candidate_vectors, _ = prefilter_by_key(
        distinct_vectors.drop("fingerprint"), collisions, "variant"
    )
    # The first-collision check never reads later tables, so drop their cells before the shuffle.
    cells_prefix = F.slice("cells", 1, (F.col("table") + 1) * hashing.probes)
    members = collisions.join(candidate_vectors, _VECTOR_KEYS).withColumn(
        "cells", cells_prefix
    )
    output_schema = "vec_id long, variant int, partner long, n_links long"
    return materialize(
        assign_tiles(members, "cell", "variant")
        .repartition("tile")
        .sortWithinPartitions("tile", "space", "table", *_VECTOR_KEYS)
        .mapInArrow(partial(_compare_tiles, hashing, threshold), output_schema)
    )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and ``embedding`` length, and a cosine
    similarity of at least ``threshold``. There are no false positives, and the default hashing
    misses fewer than one in 10,000 pairs exactly at the threshold. Identical vectors are always
    linked. A cluster is a connected component, identified by its minimum ID, which is the one kept.

    A row has no links if its ID, label or vector is null, or its vector is empty, zero or has a
    null or non-finite element. Rows with a duplicate ID count separately in ``n_links`` and share
    a cluster. Other columns are ignored, and empty input returns an empty result.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    is_linkable = F.coalesce(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid, F.lit(False)
    )
    hash_columns = [
        seeded_hash(seed, "label", "embedding").alias(f"half_{seed}") for seed in (0, 1)
    ]
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_vectors = vectors.filter(is_linkable).withColumn(
        "fingerprint", F.struct(*hash_columns)
    )
    distinct_vectors = materialize(
        valid_vectors.groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("members"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
            F.first("embedding").alias("embedding"),
        )
        .withColumns(
            {
                "variant": F.hash("fingerprint"),
                "cells": _cells_column(hashing, threshold),
            }
        )
    )
    links = _links(distinct_vectors, hashing, threshold, block_vectors)
    components = connected_components(links.select("vec_id", "partner"))
    summary = (
        distinct_vectors.join(
            links.groupBy(_VECTOR_KEYS).agg(F.sum("n_links").alias("n")),
            _VECTOR_KEYS,
            "left",
        )
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "fingerprint",
            (F.zeroifnull("n") + F.col("members") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    skewed_keys = find_skewed_keys(distinct_vectors, ["fingerprint"])
    clustered = join_salted(
        valid_vectors, summary, ["fingerprint"], "inner", skewed_keys, "vec_id"
    )
    singletons = vectors.filter(~is_linkable).select("vec_id", F.lit(0), "vec_id")
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return (
        clustered.select("vec_id", "n_links", "component_id")
        .union(singletons)
        .withColumn("kept", is_representative)
    )
