"""Feature sets for each model and their encoding as feature vectors."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.ordered import with_group_position
from flightlens.operators.skew import join_lookup
from flightlens.sources.frames import require_columns
from flightlens.sources.scratch import materialize

FEATURES = "features"

# MLlib accepts only finite values. Missing values get a sentinel below all other values, so a
# single split can isolate them. Infinities are clamped to large finite values of the same sign.
_UNKNOWN, _INFINITE = "-1e301", "1e300"
# The same sentinels as keyword arguments for ``numpy.nan_to_num``.
IMPUTATION_VALUES = {
    "nan": float(_UNKNOWN),
    "posinf": float(_INFINITE),
    "neginf": -float(_INFINITE),
}

_ENCODED = "_encoded_"


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns. Numeric features come first in the feature vector."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in vector order."""
        return self.numeric + self.categorical

    def only(self, names: Collection[str]) -> "FeatureSet":
        """Return a feature set restricted to ``names``."""
        return FeatureSet(
            tuple(name for name in self.numeric if name in names),
            tuple(name for name in self.categorical if name in names),
        )

    def without(self, *names: str) -> "FeatureSet":
        """Return a feature set that excludes ``names``."""
        return self.only(set(self.names) - set(names))

    def __or__(self, other: "FeatureSet") -> "FeatureSet":
        extra = other.without(*self.names)
        return FeatureSet(
            self.numeric + extra.numeric, self.categorical + extra.categorical
        )


# Features for the arrival random forest: departure delay, durations and schedule.
ARRIVAL_FEATURES = FeatureSet(
    (
        "dep_delay_minutes",
        "departure_delay_groups",
        "crs_elapsed_time",
        "actual_elapsed_time",
        "air_time",
        "taxi_out",
        "taxi_in",
        "crs_dep_time",
        "crs_arr_time",
        "distance_miles",
        "day_of_week",
        "flight_month",
        "flight_quarter",
        "day_of_month",
        "origin_airport_id",
        "dest_airport_id",
    ),
    ("marketing_airline_network", "dep_time_blk", "arr_time_blk"),
)

DEPARTURE_FEATURES = ARRIVAL_FEATURES.without(
    "dep_delay_minutes", "departure_delay_groups"
)

# Actual durations are known only after landing. They can explain a past departure delay, but
# using them in a forecast would be data leakage.
SCHEDULE_FEATURES = DEPARTURE_FEATURES.without(
    "actual_elapsed_time", "air_time", "taxi_out", "taxi_in"
)

# Features for the gradient-boosted models: airport traffic, previous leg and airline.
LEG_FEATURES = FeatureSet(
    (
        "rolling_day_flight_count",
        "origin_yearly_flight_count",
        "distance_miles_pre",
        "dep_delay_pre",
    ),
    ("airline",),
)


def select_features(
    df: DataFrame, features: FeatureSet, *extra_columns: str
) -> DataFrame:
    """Select the flight id, the features and any ``extra_columns``, such as the label."""
    columns = list(dict.fromkeys(["flight_id", *features.names, *extra_columns]))
    require_columns(df, columns)
    return df.select(columns)


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values. ``rarity`` is the negated count, so common values sort first."""
    unpivoted_df = df.unpivot([], list(columns), "column", "value")
    return unpivoted_df.groupBy("column", "value").agg((-F.count("*")).alias("rarity"))


def encode_categoricals(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index``, each value's zero-based frequency rank in ``train_df``.

    Ties are broken by value. Unseen values get an index equal to the number of known categories.
    Cardinality is not limited, because the index mapping stays in a DataFrame.
    """
    counts_df = materialize(
        _category_counts(train_df, columns).filter(F.isnotnull("value"))
    )
    ranked_df = materialize(
        with_group_position(counts_df, ["column"], ["rarity", "value"])
    )
    for name in columns:
        lookup_df = ranked_df.filter(F.col("column") == name).select(
            F.col("value").alias(name), F.col("position").alias(f"{name}_index")
        )
        index = F.coalesce(f"{name}_index", lookup_df.agg(F.count("*")).scalar()).cast(
            "int"
        )
        df = join_lookup(df, lookup_df, [name], "left").withColumn(
            f"{name}_index", index
        )
    return df


def assemble_features(features: FeatureSet) -> Column:
    """Assemble the output of ``encode_categoricals`` into a feature array for use outside MLlib."""
    columns = [*features.numeric, *(f"{name}_index" for name in features.categorical)]
    return F.array(*[F.col(name).cast("double") for name in columns]).alias(FEATURES)


def category_counts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Collect each column's value counts, in the index order of ``encode_categoricals``."""
    rows = _category_counts(df, columns).collect() if columns else []
    rows.sort(key=lambda row: (row.value is None, row.rarity, row.value))
    return {
        name: {r.value: -r.rarity for r in rows if r.column == name} for name in columns
    }


def _impute_non_finite_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} IS NULL OR isnan({name}) THEN {_UNKNOWN} "
        f"WHEN abs(double({name})) = double('inf') THEN sign({name}) * {_INFINITE} ELSE {name} END"
    )


def build_encoder(
    features: FeatureSet,
    categories: Mapping[str, Collection[str | None]],
    error_message: str = "",
) -> PipelineModel:
    """Build a pipeline that adds the ``features`` vector, handling missing and unseen values.

    Null and unseen categories share the index after the last known category. If ``error_message``
    is set, the pipeline fails with that message on the first row.
    """
    encode = (
        (lambda _: f"double(raise_error('{error_message}'))")
        if error_message
        else _impute_non_finite_sql
    )
    numeric_exprs = [f"{encode(name)} AS {_ENCODED}{name}" for name in features.numeric]
    stages = [
        SQLTransformer(
            statement=f"SELECT {', '.join(['*', *numeric_exprs])} FROM __THIS__"
        )
    ]
    if features.categorical:
        stages.append(
            StringIndexerModel.from_arrays_of_labels(
                [
                    [v for v in categories[name] if v is not None]
                    for name in features.categorical
                ],
                inputCols=list(features.categorical),
                outputCols=[_ENCODED + name for name in features.categorical],
                handleInvalid="keep",
            )
        )
    encoded_columns = [_ENCODED + name for name in features.names]
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=encoded_columns, outputCol=FEATURES)]
    )


def batch_inputs(model: PipelineModel) -> list[str]:
    """Return the assembler's input columns, with raw numeric columns in place of imputed ones.

    For wide rows, applying ``IMPUTATION_VALUES`` in SQL generates more code than the JVM will
    compile.
    """
    *encoders, assembler = model.stages[:-1]
    sql = " ".join(
        stage.getStatement() for stage in encoders if isinstance(stage, SQLTransformer)
    )
    columns = zip(feature_names(model), assembler.getInputCols(), strict=True)
    return [
        name if f"{_impute_non_finite_sql(name)} AS {column}" in sql else column
        for name, column in columns
    ]


def feature_names(model: PipelineModel) -> list[str]:
    """Return a fitted model's feature names, in vector order."""
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return [name.removeprefix(_ENCODED) for name in assembler.getInputCols()]
