"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's token target, entropy balancing picks those with
the minimum relative entropy from a uniform rate of 1 (Hainmueller, "Entropy balancing for causal
effects", 2012). The solution is an exponential tilt, ``min(cap, exp(multiplier * size))``, with one
multiplier per source. The multipliers minimise a convex dual whose gradient is the sampled token
count minus the target. Each Newton step computes the gradient and Hessian in one aggregation.

Rates are rounded to integer copy counts by Pareto sampling (Rosen, "On sampling with probability
proportional to size", 1997), with the cutoff set where a source meets its target. A document's copy
count depends only on its own row and two per-source values, so documents are never shuffled.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from math import copysign, log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_uniform
from flightlens.llm.joins import unique_column_name
from flightlens.sources.frames import create_literal_df
from flightlens.sources.scratch import materialize

logger = logging.getLogger(__name__)

Source = str | None

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# The priority cutoff is found by radix selection, using one histogram per digit.
_PRIORITY_BITS = 50
_DIGIT_BITS = 10


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping sources at ``max_copies`` and reallocating the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_copies * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


@dataclass
class _SourcePlan:
    """Sampling parameters for one source. ``low`` and ``high`` bracket the optimal multiplier."""

    source_size: int
    target: float
    multiplier: float = 0.0
    low: float = 0.0
    high: float = 0.0
    cut: int = 0

    def newton_step(self, gradient: float, hessian: float) -> None:
        """Update the multiplier within the bracket, since the cap makes the gradient non-smooth."""
        if abs(gradient) <= TOLERANCE * self.target:
            self.low = self.high = self.multiplier
            return
        if gradient > 0:
            self.high = self.multiplier
        else:
            self.low = self.multiplier
        if hessian:
            self.multiplier -= gradient / hessian
        if not self.low < self.multiplier < self.high:
            self.multiplier = copysign(sqrt(self.low * self.high), self.low)


@dataclass(frozen=True)
class Mixer:
    """Samples ``budget`` times the corpus's token count, with at most ``max_copies`` per document.

    With ``length_power`` 1, entropy is measured over documents, so resampling mostly affects long
    documents. With 0, it is measured over tokens, and all documents in a source get the same rate.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0

    def mix(
        self, docs: DataFrame, weights: Mapping[Source, float], size: str = "size"
    ) -> DataFrame:
        """Add the per-source ``source_size`` and ``target``, and per-row ``rate`` and ``copies``.

        ``size`` names the token count column; null and negative values count as 0. Each source
        misses its target by at most half of one document, or of one set of duplicate rows, which
        all get the same copy count. Results are deterministic regardless of partitioning.

        Null is treated as a regular source, and sources without a weight get no copies. An empty
        document is kept once if its source has a target. Rows with a null id are distinguished only
        by size. Existing columns with the four names are replaced. Empty input gives empty output.
        """
        plan_col = unique_column_name(docs, "plan")
        planned_df, sampling_cols = self._decide(docs, weights, size, plan_col)
        return planned_df.withColumns(sampling_cols).drop(plan_col)

    def take(
        self, docs: DataFrame, weights: Mapping[Source, float], size: Column
    ) -> DataFrame:
        """Repeat each row, unchanged, by the copy count ``mix`` computes for the given ``size``."""
        plan_col = unique_column_name(docs, "plan")
        size_col = unique_column_name(docs, "size")
        planned_df, sampling_cols = self._decide(
            docs.withColumn(size_col, size), weights, size_col, plan_col
        )
        repeats = F.explode(F.array_repeat(F.lit(0), sampling_cols["copies"]))
        return planned_df.withColumn(size_col, repeats).drop(plan_col, size_col)

    def _decide(
        self,
        docs: DataFrame,
        weights: Mapping[Source, float],
        size_col: str,
        plan_col: str,
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the rows with their source plan in ``plan_col``, and the sampling expressions."""
        token_count = F.greatest(F.col(size_col).cast("long"), F.lit(0))
        random_draw = seeded_uniform(self.seed, "doc_id", token_count)
        doc_sizes = materialize(
            docs.select("source", token_count.alias("size"), random_draw.alias("lot"))
        )
        histogram = materialize(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("rows"))
        )
        plans = self._first_guesses(histogram, weights)
        self._balance(histogram, plans)
        self._find_cuts(doc_sizes, plans)

        plan = F.col(plan_col)
        rate = self._rate(plan, token_count)
        round_up = F.coalesce(
            self._priority(rate, random_draw) < plan["cut"], F.lit(False)
        )
        return _join_source_plans(docs, plans, plan_col), {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "rate": rate,
            "copies": (F.floor(rate) + round_up.cast("int")).cast("int"),
        }

    def _rate(self, plan: Column, size: Column) -> Column:
        tilt = F.exp(plan["multiplier"] * F.pow(size, self.length_power))
        return F.when(
            plan["target"] > 0, F.least(tilt, F.lit(self.max_copies))
        ).otherwise(0.0)

    @staticmethod
    def _priority(rate: Column, random_draw: Column) -> Column:
        """Rank by the odds ratio of the draw to the rate's fraction; null for an integer rate."""
        fraction = rate - F.floor(rate)
        numerator = random_draw * (1 - fraction)
        score = numerator / (numerator + fraction * (1 - random_draw))
        return F.when(fraction > 0, F.floor(score * (2**_PRIORITY_BITS - 1)))

    def _first_guesses(
        self, histogram: DataFrame, weights: Mapping[Source, float]
    ) -> dict[Source, _SourcePlan]:
        token_count = F.col("size") * F.col("rows")
        length_factor = F.when(F.col("size") > 0, F.pow("size", self.length_power))
        source_stats = histogram.groupBy("source").agg(
            F.sum(token_count).alias("size"),
            _exact_sum(token_count * length_factor).alias("leverage"),
            F.min(length_factor).alias("shortest"),
            F.max(length_factor).alias("longest"),
        )
        rows = sorted(
            source_stats.collect(), key=lambda row: (row.source is None, row.source)
        )
        sizes = {row.source: row.size for row in rows}
        targets = allocate_capped_targets(
            sizes, weights, self.budget * sum(sizes.values()), self.max_copies
        )
        plans = {}
        for source, size, weighted_size, min_factor, max_factor in rows:
            plan = plans[source] = _SourcePlan(size, targets[source])
            if size and plan.target >= self.max_copies * size:
                plan.multiplier = 2 * log(self.max_copies) / min_factor
            elif plan.target > 0:
                log_ratio = log(plan.target / size)
                plan.low, plan.high = sorted(
                    [log_ratio / max_factor, log_ratio / min_factor]
                )
                plan.multiplier = log_ratio * size / weighted_size
        return plans

    def _balance(self, histogram: DataFrame, plans: dict[Source, _SourcePlan]) -> None:
        """Solve the dual by Newton's method. Sources are disjoint, so the Hessian is diagonal."""
        rate = self._rate(F.col("plan"), F.col("size"))
        sampled_tokens = F.col("rows") * F.col("size") * rate
        curvature = F.when(
            rate < self.max_copies, sampled_tokens * F.pow("size", self.length_power)
        )
        for step in range(MAX_NEWTON_STEPS):
            unconverged = {
                source: plan for source, plan in plans.items() if plan.low < plan.high
            }
            if not unconverged:
                logger.info("Balanced %d sources in %d Newton steps", len(plans), step)
                return
            sums = _join_source_plans(histogram, unconverged).groupBy("source")
            sums = sums.agg(_exact_sum(sampled_tokens), _exact_sum(curvature))
            for source, total, hessian in sums.collect():
                plans[source].newton_step(total - plans[source].target, hessian)
        logger.warning(
            "The rates of %d sources are not yet within the tolerance", len(unconverged)
        )

    def _find_cuts(
        self, doc_sizes: DataFrame, plans: dict[Source, _SourcePlan]
    ) -> None:
        """Find each source's priority cutoff, below which rates round up, by radix selection."""
        plan, size = F.col("plan"), F.col("size")
        rate = self._rate(plan, size)
        priority = self._priority(rate, F.col("lot"))
        window = Window.partitionBy("source")
        running_total = F.sum("whole").over(window) + F.sum("extra").over(
            window.orderBy("digit")
        )
        pending_plans = dict(plans)
        for shift in range(_PRIORITY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
            digit = F.shiftright(priority - plan["cut"], shift)
            digit = F.least(F.greatest(digit, F.lit(-1)), F.lit(2**_DIGIT_BITS))
            cutoff_bins_df = (
                _join_source_plans(doc_sizes, pending_plans)
                .groupBy("source", plan["target"].alias("target"), digit.alias("digit"))
                .agg(
                    F.sum(F.floor(rate) * size).alias("whole"),
                    F.sum(F.when(priority.isNotNull(), size).otherwise(0)).alias(
                        "extra"
                    ),
                    F.min(priority).alias("least"),
                    F.max(priority).alias("most"),
                )
                .withColumn("excess", running_total - F.col("target"))
                .filter("excess > 0 AND extra > 0")
                .groupBy("source")
                .agg(F.min(F.struct("least", "most", "extra", "excess")))
            )
            cutoff_bins = dict(cutoff_bins_df.collect())
            current_plans = pending_plans
            pending_plans = {}
            for source, source_plan in current_plans.items():
                if source not in cutoff_bins:
                    source_plan.cut = 2**_PRIORITY_BITS
                    continue
                bin_min, bin_max, bin_tokens, excess = cutoff_bins[source]
                source_plan.cut = bin_min + (
                    bin_min == bin_max and excess <= bin_tokens / 2
                )
                if bin_min < bin_max:
                    pending_plans[source] = source_plan
            if not pending_plans:
                return


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.zeroifnull(F.sum(value.cast("decimal(38,9)"))).cast("double")


def _join_source_plans(
    df: DataFrame, plans: Mapping[Source, _SourcePlan], plan_col: str = "plan"
) -> DataFrame:
    """Inner-join each row to its source's plan. The broadcast lookup has one row per source."""
    fields = "source: string, source_size: long, target: double, multiplier: double, cut: long"
    values = [
        [(key, p.source_size, p.target, p.multiplier, p.cut)]
        for key, p in plans.items()
    ]
    lookup = create_literal_df(df.sparkSession, values, f"{plan_col} struct<{fields}>")
    return df.join(
        F.broadcast(lookup), F.col("source").eqNullSafe(F.col(plan_col)["source"])
    )
