"""DataFrame helpers for schema enforcement, literal data and temporary views."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing columns if ``df`` lacks any of ``names``."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in names if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"The table lacks declared columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``. NaN denotes a missing value and becomes null."""

    def build_cast_expr(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, DoubleType):
            expr = f"nanvl({expr}, NULL)"
        return f"{expr} AS `{field.name}`"

    require_columns(df, schema.names)
    return df.selectExpr([build_cast_expr(field) for field in schema])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model parameters) without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
