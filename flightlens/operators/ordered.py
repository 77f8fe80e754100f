"""Lags, ranks and running totals over skewed groups that may be too large for one task.

A window sends a whole group to one task, and adaptive query execution cannot split it. These
operators first run a job that deterministically samples rows as range boundaries. Each large group
is range-partitioned, the window runs per range, and only state that crosses a boundary is carried
over. Results are exact for any choice of boundaries. Without large groups, a plain window is used.

The input is scanned more than once, so it must be deterministic; materialize it if the columns
involved are expensive to compute. Nulls sort first, and ties in ``order_by`` are broken arbitrarily.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash, seeded_uniform
from flightlens.operators.joins import null_safe_join

ROWS_PER_RANGE = 10_000

# Groups with fewer sampled boundaries than this are small enough to leave unsplit.
_MIN_BOUNDARIES = 3

# Maximum number of boundaries regardless of input size; ranges grow instead. This bounds all data
# that this module collects or broadcasts.
MAX_BOUNDARIES = 65_535


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_range: int
) -> DataFrame:
    """Sample range boundaries for each large group into a sorted ``_cuts`` array."""
    row_hash = seeded_hash(1, *keys, *order_by)
    candidate = F.struct(row_hash, *keys, F.struct(*order_by).alias("_cut"))
    return (
        df.filter(seeded_uniform(0, *keys, *order_by) < 1 / rows_per_range)
        .groupBy(F.pmod(row_hash, MAX_BOUNDARIES))
        .agg(F.min(candidate).alias("chosen"))
        .select("chosen.*")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .filter(F.size("_cuts") >= _MIN_BOUNDARIES)
    )


def split_into_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame | None:
    """Add a zero-based ``_range`` index per group and two flags; return None if no group is large.

    ``_is_cut`` marks a range's upper boundary row, and ``_is_split`` marks rows of split groups.
    """
    sampled_boundaries = _compute_range_boundaries(df, keys, order_by, rows_per_range)
    boundary_table = sampled_boundaries.toArrow()
    if not boundary_table.num_rows:
        return None
    boundaries = df.sparkSession.createDataFrame(
        boundary_table, sampled_boundaries.schema
    )
    if keys:
        ranged = null_safe_join(df, F.broadcast(boundaries), keys, "left")
    else:
        ranged = df.withColumn("_cuts", boundaries.scalar())

    # Binary search for the number of boundaries before the row, unrolled to stay within codegen.
    sort_key = F.struct(*order_by)
    range_index = F.col("_range")
    ranged = ranged.withColumn("_range", F.lit(0))
    max_boundary_count = pc.max(pc.list_value_length(boundary_table["_cuts"])).as_py()
    for step in (2**bit for bit in reversed(range(max_boundary_count.bit_length()))):
        is_past_boundary = F.get("_cuts", range_index + step - 1) < sort_key
        ranged = ranged.withColumn(
            "_range", range_index + F.when(is_past_boundary, step).otherwise(0)
        )
    flags = {
        "_is_cut": F.get("_cuts", range_index).eqNullSafe(sort_key),
        "_is_split": F.isnotnull("_cuts"),
    }
    return ranged.withColumns(flags).drop("_cuts")


def lag_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``, null for each group's first row.

    ``order_by`` must be unique within a group.
    """
    ranged = split_into_ranges(df, keys, order_by, rows_per_range)
    if ranged is None:
        return df.withColumn(
            output_col, F.lag(value_col).over(_ordered_window(keys, order_by))
        )
    # Replicate each boundary row into the next range to supply the lag for that range's first row.
    range_index = F.col("_range")
    target_range = F.explode(
        F.sequence(range_index, range_index + F.col("_is_cut").cast("int"))
    )
    return (
        ranged.withColumn("_visited", target_range)
        .withColumn(
            output_col,
            F.lag(value_col).over(_ordered_window([*keys, "_visited"], order_by)),
        )
        .filter(F.col("_visited") == range_index)
        .select(*df.columns, output_col)
    )


def _ordered_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _running_total_columns(
    sum_columns: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in sum_columns:
        totals[f"{name}_before"] = F.zeroifnull(F.sum(name).over(preceding_window))
        totals[f"{name}_total"] = F.sum(name).over(full_window)
    return totals


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total``: sums over preceding rows and the whole group.

    If ``keys`` is empty, the whole table is one group.
    """
    ranged = split_into_ranges(df, keys, order_by, rows_per_range)
    if ranged is None:
        return df.withColumns(
            _running_total_columns(sum_columns, _ordered_window(keys, order_by))
        )
    range_keys = [*keys, "_range"]
    cross_range_totals = _running_total_columns(
        sum_columns, _ordered_window(keys, ["_range"])
    )
    range_offsets = (
        ranged.filter("_is_split")
        .groupBy(*range_keys)
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .withColumns(cross_range_totals)
        .select(*range_keys, F.struct(*cross_range_totals).alias("_carried"))
    )
    totals = {}
    for before_col, total_col in (
        (f"{name}_before", f"{name}_total") for name in sum_columns
    ):
        totals[before_col] = F.zeroifnull(f"_carried.{before_col}") + F.col(before_col)
        totals[total_col] = F.coalesce(f"_carried.{total_col}", total_col)
    partial_totals = ranged.withColumns(
        _running_total_columns(sum_columns, _ordered_window(range_keys, order_by))
    )
    joined = null_safe_join(
        partial_totals, F.broadcast(range_offsets), range_keys, "left"
    )
    return joined.withColumns(totals).select(*df.columns, *totals)


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``."""
    unit_counts = df.withColumn("_rows", F.lit(1))
    running_counts = with_running_totals(
        unit_counts, keys, order_by, ["_rows"], rows_per_range
    ).drop("_rows")
    return running_counts.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def with_quantile_bands(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    num_bands: int,
) -> DataFrame:
    """Add a quantile ``band`` (1 to ``num_bands``) to a histogram with one row per group and value.

    A value's band is determined by the fraction of strictly smaller values, so ties share a band.
    """
    running_totals = with_running_totals(histogram, keys, [value_col], [count_col])
    band = F.expr(
        f"CAST(1 + {num_bands} * `{count_col}_before` DIV `{count_col}_total` AS INT)"
    )
    return running_totals.select(*histogram.columns, band.alias("band"))
