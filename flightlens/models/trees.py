"""Train, score, save and load MLlib tree ensembles. Every model is a ``PipelineModel``."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.models.features import (
    FEATURES,
    FeatureSet,
    batch_inputs,
    build_encoder,
    category_counts,
    select_features,
)
from flightlens.models.forest_scores import forest_prediction, broadcast_trees
from flightlens.sources.scratch import cached, get_checkpoint_dir
from flightlens.sources.tables import CommitMarker, Versions

Ensemble = RandomForestRegressor | GBTRegressor | GBTClassifier

_MIN_TASK_ROWS = 2_000
_MAX_TASK_ROWS = 250_000

# Deeper trees have tens of thousands of nodes. At every level, each task receives the tree and
# sends a histogram per active node regardless of its row count, so tasks need more rows to
# amortize that overhead.
TYPICAL_DEPTH = 10
_DEEP_TASK_FACTOR = 8
_DEEP_MIN_TASKS = 4

# Checkpointing writes state for every row. Below this many steps, keeping the lineage is cheaper.
SHORT_FIT_STEPS = 25


def _task_count(row_count: int, min_tasks: int, depth: int) -> int:
    """Choose a low task count, since each task sends a histogram for every node of every tree."""
    lower_bound = min(min_tasks, math.ceil(row_count / _MIN_TASK_ROWS))
    num_tasks = max(1, lower_bound, math.ceil(row_count / _MAX_TASK_ROWS))
    if depth <= TYPICAL_DEPTH:
        return num_tasks
    return max(
        min(num_tasks, _DEEP_MIN_TASKS), math.ceil(num_tasks / _DEEP_TASK_FACTOR)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused across fits."""

    rows: DataFrame
    row_count: int
    features: FeatureSet
    categories: dict[str, dict[str | None, int]]

    def only(self, features: FeatureSet) -> "TrainingSet":
        """Return a training set restricted to ``features``, reusing the cached rows."""
        if features == self.features:
            return self
        indices = [self.features.names.index(name) for name in features.names]
        slicer = VectorSlicer(
            inputCol="_all_features", outputCol=FEATURES, indices=indices
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed(FEATURES, slicer.getInputCol())
        )
        return replace(
            self, rows=sliced_df.drop(slicer.getInputCol()), features=features
        )

    def fit(
        self, estimator: Ensemble, condition: Column | None = None
    ) -> PipelineModel:
        """Fit on all rows, or those matching ``condition``. The model includes this set's encoder.

        If the training set is empty, the model scores empty input and fails on any other input.
        """
        if not self.row_count:
            return self._unfitted(estimator)
        train_df = self.rows if condition is None else self.rows.filter(condition)
        cardinalities = [
            len(self.categories[name]) for name in self.features.categorical
        ]
        # MLlib rejects more categories than rows, so declare only the observed categories. At
        # inference, unseen categories go to the side of a split with more categories.
        num_numeric = len(self.features.numeric)
        attributes = {
            "numeric": [{"idx": i} for i in range(num_numeric)],
            "nominal": [
                {"idx": i, "num_vals": n}
                for i, n in enumerate(cardinalities, num_numeric)
            ],
        }
        attributes = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        metadata = {
            "ml_attr": {"attrs": attributes, "num_attrs": len(self.features.names)}
        }
        param_map = {estimator.maxBins: max([estimator.getMaxBins(), *cardinalities])}
        model = estimator.fit(train_df.withMetadata(FEATURES, metadata), param_map)
        return PipelineModel(
            [*build_encoder(self.features, self.categories).stages, model]
        )

    def _unfitted(self, estimator: Ensemble) -> PipelineModel:
        dummy_columns = {
            FEATURES: array_to_vector(F.lit([0.0] * len(self.features.names))),
            estimator.getLabelCol(): F.lit(0.0),
        }
        dummy_model = estimator.fit(
            self.rows.sparkSession.range(1, numPartitions=1).withColumns(dummy_columns)
        )
        encoder = build_encoder(
            self.features, self.categories, "There were no rows to train on"
        )
        return PipelineModel([*encoder.stages, dummy_model])


@contextmanager
def training_set(
    rows: DataFrame,
    features: FeatureSet,
    *others: str,
    min_tasks: int = 8,
    depth: int = TYPICAL_DEPTH,
) -> Iterator[TrainingSet]:
    """Encode and cache the features of ``rows``, keeping the ``others`` columns, such as the label.

    MLlib's bootstrap sampling depends on partition and row position. Rows are therefore partitioned
    by flight id and sorted, which makes training deterministic across clusters and task retries.
    ``min_tasks`` maintains parallelism on small datasets; it can be 1 when many fits run
    concurrently. Large datasets use fewer, larger tasks when ``depth`` exceeds ``TYPICAL_DEPTH``.
    """
    # MLlib truncates the lineage of long fits only if a checkpoint directory is set.
    get_checkpoint_dir(rows.sparkSession)
    rows = select_features(rows, features, *others)
    categories = category_counts(rows, features.categorical)
    row_count = (
        sum(categories[features.categorical[0]].values())
        if categories
        else rows.count()
    )
    encoder = build_encoder(features, categories)
    partitioned_df = rows.repartition(
        _task_count(row_count, min_tasks, depth), "flight_id"
    )
    # Similar rows reach the same tree nodes, so sorting by feature improves CPU cache locality.
    sorted_df = partitioned_df.sortWithinPartitions(
        *features.categorical, *features.numeric, "flight_id"
    )
    with cached(encoder.transform(sorted_df).select(FEATURES, *others)) as encoded_df:
        yield TrainingSet(encoded_df, row_count, features, categories)


def fit_trees(
    rows: DataFrame, features: FeatureSet, estimator: Ensemble
) -> PipelineModel:
    """Fit a tree ensemble using the estimator's label column."""
    with training_set(rows, features, estimator.getLabelCol()) as train_set:
        return train_set.fit(estimator)


def score(
    model: PipelineModel, rows: DataFrame, output_column: str = "prediction"
) -> DataFrame:
    """Add the model's prediction to every row. Also supports streaming DataFrames."""
    if isinstance(forest := model.stages[-1], RandomForestRegressionModel):
        encoded_df = PipelineModel(model.stages[:-2]).transform(rows)
        prediction = forest_prediction(rows.sparkSession, forest, batch_inputs(model))
        return encoded_df.select(*rows.columns, prediction.alias(output_column))
    return model.transform(rows).select(
        *rows.columns, F.col("prediction").alias(output_column)
    )


def _prepare_scoring(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Broadcast a random forest's trees from ``model_dir`` while that directory still exists."""
    if isinstance(forest := model.stages[-1], RandomForestRegressionModel):
        num_stages = len(model.stages)
        stages_dir = f"{model_dir}/stages"
        path = PipelineSharedReadWrite.getStagePath(
            forest.uid, num_stages - 1, num_stages, stages_dir
        )
        broadcast_trees(spark, forest, path)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    commit_marker: CommitMarker = None,
) -> None:
    """Save a model with its encoder. The previous version stays loadable until the write commits."""
    Versions(spark, path).publish(model.save, commit_marker)


def save_for_scoring(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    commit_marker: CommitMarker = None,
) -> None:
    """Save a model like ``save_model``, reusing the written files to prepare it for ``score``."""

    def save_and_prepare(model_dir: str) -> None:
        model.save(model_dir)
        _prepare_scoring(spark, model, model_dir)

    Versions(spark, path).publish(save_and_prepare, commit_marker)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version at ``path`` and prepare it for ``score``."""
    [model_dir] = Versions(spark, path).current_folders()
    model = PipelineModel.load(model_dir)
    _prepare_scoring(spark, model, model_dir)
    return model
