"""Vectorized batch inference for fitted random forests, one tree at a time.

A forest is far larger than the CPU cache, so running each row through all trees is memory-bound.
A single tree fits in the cache and scores a whole batch before the next is loaded. The batch also
fits once its values are binned by the forest's split thresholds. Tree predictions are summed in
their original order, so results are bitwise identical to the model's ``transform``.
"""

import sys
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightlens.models.features import IMPUTATION_VALUES
from flightlens.sources.scratch import scratch_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A flattened tree: (depth, feature index per node, branch offset per node, child node per branch,
# prediction per node). A node has one branch per bin of its feature, so the same lookup handles
# numeric and categorical splits. Leaves point to themselves, so all rows take the same number of
# steps.
Tree = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_tree_broadcasts: WeakKeyDictionary[RandomForestRegressionModel, Broadcast] = (
    WeakKeyDictionary()
)


def _bin_features(
    columns: Sequence[pa.Array], bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return bin indices by feature and row. A value's index is the number of edges below it."""
    values = np.nan_to_num(np.array(columns, ndmin=2), **IMPUTATION_VALUES)
    bins = [
        np.searchsorted(edges, column)
        for edges, column in zip(bin_edges, values, strict=True)
    ]
    downcast_bins = np.array(bins, np.min_scalar_type(max(map(len, bin_edges))))
    # Append an all-zero dummy feature for leaf nodes to look up.
    return np.pad(downcast_bins, [(0, 1), (0, 0)])


def _predict(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return one tree's prediction for each row, given the output of ``_bin_features``."""
    depth, split_features, branch_offsets, children, predictions = tree
    row_indices = np.arange(bins.shape[1])
    feature_offsets = split_features * len(row_indices)
    nodes = children.take(bins[split_features[0]])
    for _ in range(depth - 1):
        nodes = nodes.astype(np.intp)
        flat_indices = feature_offsets.take(nodes)
        flat_indices += row_indices
        branches = branch_offsets.take(nodes)
        branches += bins.take(flat_indices)
        nodes = children.take(branches)
    return predictions.take(nodes)


def _bin_edges(nodes: pa.Table, feature_index: int) -> np.ndarray:
    """Return the upper edges of a feature's bins, except the last. No split falls inside a bin.

    Each category has its own bin. Unseen categories share the last bin, regardless of their index.
    """
    splits = nodes.filter(nodes["featureIndex"].to_numpy() == feature_index)
    if cardinality := splits["numCategories"].to_numpy().max(initial=0):
        return np.arange(float(cardinality))
    return np.unique(splits["leftCategoriesOrThreshold"].combine_chunks().flatten())


def _as_tree(nodes: pa.Table, bin_edges: Sequence[np.ndarray]) -> Tree:
    """Flatten one tree's saved nodes into a ``Tree``. The nodes must be sorted by id."""
    ids = np.arange(len(nodes))
    is_leaf = nodes["leftChild"].to_numpy() < 0
    left, right = (
        np.where(is_leaf, ids, nodes[side]) for side in ("leftChild", "rightChild")
    )
    split_features = np.where(is_leaf, len(bin_edges), nodes["featureIndex"]).astype(
        np.intp
    )
    num_bins = np.array([*map(len, bin_edges), 0])[split_features] + 1
    branch_offsets = np.cumsum(num_bins) - num_bins
    cardinalities = np.maximum(nodes["numCategories"].to_numpy(), 0)
    splits = nodes["leftCategoriesOrThreshold"].combine_chunks()
    split_nodes = splits.value_parent_indices().to_numpy()
    split_values = splits.flatten().to_numpy()
    is_categorical = cardinalities[split_nodes] > 0

    num_left_bins = np.zeros_like(num_bins)
    for feature_index, edges in enumerate(bin_edges):
        mask = ~is_categorical & (split_features[split_nodes] == feature_index)
        num_left_bins[split_nodes[mask]] = np.searchsorted(
            edges, split_values[mask], "right"
        )
    child_pairs = np.column_stack([left, right])
    repeats = np.column_stack([num_left_bins, num_bins - num_left_bins])
    children = np.repeat(
        child_pairs.astype(np.min_scalar_type(len(ids))), repeats.ravel()
    )
    categorical_nodes = split_nodes[is_categorical]
    children[
        branch_offsets[categorical_nodes] + split_values[is_categorical].astype(np.intp)
    ] = left[categorical_nodes]
    # MLlib routes unseen categories to the child with more categories.
    default_left = (cardinalities > 0) & (
        splits.value_lengths().to_numpy() > cardinalities // 2
    )
    children[(branch_offsets + cardinalities)[default_left]] = left[default_left]

    depth, frontier = 0, ids[:1]
    while len(frontier := frontier[~is_leaf[frontier]]):
        depth = depth + 1
        frontier = np.concatenate([left[frontier], right[frontier]])
    return (
        depth,
        split_features,
        branch_offsets,
        children,
        np.array(nodes["prediction"]),
    )


def _read_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, path: str | None = None
) -> tuple[list[Tree], list[np.ndarray]]:
    """Return the flattened trees and each feature's bin edges.

    Node data is only available from a saved model, so the forest is saved if no ``path`` is given.
    """
    if not path:
        path = f"{scratch_folder(spark)}/forest"
        forest.save(path)
    model_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = model_df.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.*"
    )
    nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    bin_edges = [
        _bin_edges(nodes, feature_index) for feature_index in range(forest.numFeatures)
    ]
    _, starts, lengths = np.unique(
        nodes["treeID"], return_index=True, return_counts=True
    )
    return [
        _as_tree(nodes.slice(*span), bin_edges)
        for span in zip(starts, lengths, strict=True)
    ], bin_edges


def broadcast_trees(
    spark: SparkSession, forest: RandomForestRegressionModel, path: str | None = None
) -> Broadcast:
    """Read and broadcast the trees, caching one broadcast per forest.

    Pass the ``path`` of an already saved forest to avoid writing it again.
    """
    if forest not in _tree_broadcasts:
        _tree_broadcasts[forest] = spark.sparkContext.broadcast(
            _read_forest(spark, forest, path)
        )
    return _tree_broadcasts[forest]


def forest_prediction(
    spark: SparkSession,
    forest: RandomForestRegressionModel,
    feature_columns: Sequence[str],
) -> Column:
    """Build the forest's prediction column from raw numeric and indexed categorical features."""
    forest_broadcast = broadcast_trees(spark, forest)

    @F.arrow_udf("double")
    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        trees, bin_edges = forest_broadcast.value
        for columns in batches:
            bins = _bin_features(columns, bin_edges)
            yield pa.array(sum(_predict(tree, bins) for tree in trees) / len(trees))

    return predict(*[F.col(name).cast("double") for name in feature_columns])
