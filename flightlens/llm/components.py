"""Distributed connected components using iterative graph contraction.

Each task computes the components of its own partition of the edges. A node that appears in several
partitions is assigned to one of its local components at random, with edges added to the others.
Each iteration shrinks the graph by at least a constant factor, even along chains (Boegeholz, Brand
and Todor, "In-database connected component analysis", 2020). Every iteration is materialized, so
its result survives executor loss.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.operators.skew import find_hot_keys, join_salted
from flightlens.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node reachable from each."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        yield pa.record_batch(
            list(local_connected_components(*edges)), names=["node", "component"]
        )


def _relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each ``component`` that appears as a ``node`` in ``mapping``."""
    hot_keys = find_hot_keys(labels, ["component"], "node")
    joined = join_salted(
        labels,
        mapping.toDF("component", "name"),
        ["component"],
        "left",
        hot_keys,
        "node",
    )
    return joined.select("node", F.coalesce("name", "component").alias("component"))


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a materialized edge list with the lowest id in its ``component``.

    Ids must not be null. Nodes that have only self-loops are omitted.
    """
    edges = edges.toDF("node", "component").filter("node <> component")
    mappings = []
    while (num_tasks := ceil(edges.count() / edges_per_task)) > 1:
        local_labels = materialize(
            edges.repartition(num_tasks).mapInArrow(_contract, edges.schema)
        )
        random_label = F.min_by("component", seeded_hash(len(mappings), "component"))
        mappings.append(
            materialize(
                local_labels.groupBy("node").agg(random_label.alias("component"))
            )
        )
        cross_edges = local_labels.join(mappings[-1].toDF("node", "chosen"), "node")
        cross_edges = materialize(
            cross_edges.selectExpr("chosen AS node", "component").distinct()
        )
        edges = materialize(
            _relabel_components(cross_edges, mappings[-1])
            .filter("node <> component")
            .distinct()
        )
    labels = materialize(
        edges.coalesce(1).mapInArrow(_contract, "node long, component long")
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = materialize(_relabel_components(mapping, labels))
    return materialize(
        _relabel_components(labels, labels.groupBy("component").agg(F.min("node")))
    )
