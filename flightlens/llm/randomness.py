"""Statistical randomness tests for encoded strings, implemented in pure Spark SQL.

The frequency, runs and serial correlation tests follow Knuth, "Seminumerical Algorithms", section
3.3.2, using the known mean and variance of a uniform alphabet. Small p-values are evidence against
randomness.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Regex and alphabet for each encoding; the first match wins. Single-case base32 and base36 strings
# must contain digits, since ordinary words would otherwise be hard to reject.
ENCODINGS = {
    "hex": ("[0-9a-f]+", string.digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", string.digits + "ABCDEF"),
    "base32": ("(?=.*[2-7][A-Z])[A-Z2-7]+", "234567" + string.ascii_uppercase),
    "base36": ("(?=.*[0-9][a-z])[0-9a-z]+", string.digits + string.ascii_lowercase),
    "upper_base36": (
        "(?=.*[0-9][A-Z])[0-9A-Z]+",
        string.digits + string.ascii_uppercase,
    ),
    "base62": ("[0-9A-Za-z]+", _BASE62),
    "base64": ("[0-9A-Za-z+/]+", _BASE62 + "+/"),
    "base64url": ("[0-9A-Za-z_-]+", _BASE62 + "-_"),
}

# For false discovery rate control, p-values are rounded up to this many steps per power of ten.
_STEPS_PER_DECADE = 20
_DECADES = 15


def infer_encoding(token: Column) -> Column:
    """Return the name of the first encoding that matches ``token``, or null if none does."""
    matches = [
        F.when(token.rlike(f"^{pattern}$"), name)
        for name, (pattern, _) in ENCODINGS.items()
    ]
    return F.coalesce(*matches)


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    coefficients = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)
    series = reduce(
        lambda acc, coefficient: (acc + coefficient) * t, coefficients, F.lit(0.0)
    )
    tail = 0.3989422804014327 * F.exp(-z * z / 2) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def with_randomness_p_value(df: DataFrame, token: Column) -> DataFrame:
    """Add ``encoding`` and the tests' combined ``p_value`` for tokens of two or more characters.

    Both are null if the token is null or matches no known encoding.
    """
    alphabets = F.create_map(
        *[F.lit(x) for name, e in ENCODINGS.items() for x in (name, e[1])]
    )
    symbols = F.col("_symbols")
    alphabet = F.col("_alphabet")
    centred = F.col("_centred")
    n, k = F.length(symbols), F.length(alphabet)

    def sum_adjacent_pairs(pair_fn) -> Column:
        return _total(
            F.zip_with(F.slice(centred, 1, n - 1), F.slice(centred, 2, n - 1), pair_fn)
        )

    def squared_count(symbol: Column) -> Column:
        return F.pow(
            F.octet_length(symbols) - F.octet_length(F.replace(symbols, symbol)), 2
        )

    chi_squared = _total(F.transform(F.split(alphabet, ""), squared_count)) * k / n - n
    # Wilson-Hilferty transform: the cube root of a chi-squared variable is approximately normal.
    variance = 2 / (9 * (k - 1))
    sign_changes = sum_adjacent_pairs(lambda a, b: (a * b < 0).cast("int"))
    z_scores = {
        "_uniformity": (F.cbrt(chi_squared / (k - 1)) - 1 + variance)
        / F.sqrt(variance),
        "_runs": F.greatest(F.abs(2 * sign_changes - (n - 1)) - 1, F.lit(0))
        / F.sqrt(n - 1),
        "_serial": F.abs(sum_adjacent_pairs(lambda a, b: a * b))
        * 12
        / (k * k - 1)
        / F.sqrt(n - 1),
    }
    p_uniformity, p_runs, p_serial = (normal_tail(F.col(name)) for name in z_scores)
    # Simes's method, unlike Fisher's, allows for dependence between the runs and serial tests.
    sorted_p = F.sort_array(F.array(p_uniformity, 2 * p_runs, 2 * p_serial))
    combined_p = F.array_min(
        F.transform(sorted_p, lambda p, i: p * len(z_scores) / (i + 1))
    )
    values = F.transform(
        F.split(symbols, ""), lambda c: F.position(c, alphabet) - (k + 1) / 2
    )
    return (
        df.withColumn("_symbols", token)
        .withColumn("encoding", infer_encoding(symbols))
        .withColumn("_alphabet", F.try_element_at(alphabets, "encoding"))
        .withColumn("_centred", values)
        .withColumns(z_scores)
        .withColumn(
            "p_value", F.when(alphabet.isNotNull(), F.least(combined_p, F.lit(1.0)))
        )
        .drop("_symbols", "_alphabet", "_centred", *z_scores)
    )


def with_randomness_flag(df: DataFrame, length: Column, alpha: float) -> DataFrame:
    """Add ``looks_random``, true if the Benjamini-Hochberg procedure does not reject ``p_value``.

    The procedure runs over all rows, separately for each encoding and log2 bucket of ``length``,
    because the tests gain power with length. In each group, the expected fraction of rejected
    strings that are truly random is at most ``alpha``, and no p-value above ``alpha`` is rejected.
    """
    steps = -_STEPS_PER_DECADE * F.log10(F.col("p_value") + 10.0**-_DECADES)
    bucket_cols = {"_length": F.floor(F.log2(length)), "_step": F.floor(steps)}
    df = df.withColumns(bucket_cols)
    keys = ["encoding", "_length"]
    window = Window.partitionBy(*keys)
    rank_fraction = F.sum("count").over(window.orderBy(F.desc("_step"))) / F.sum(
        "count"
    ).over(window)
    cutoffs = (
        df.filter(F.isnotnull("p_value"))
        .groupBy(*keys, "_step")
        .count()
        .withColumn("_limit", alpha * rank_fraction)
        .filter(F.pow(10, -F.col("_step") / _STEPS_PER_DECADE) <= F.col("_limit"))
        .groupBy(*keys)
        .agg(F.min("_step").alias("_cut"))
    )
    looks_random = F.isnotnull("p_value") & F.coalesce(
        F.col("_step") < F.col("_cut"), F.lit(True)
    )
    # Safe to broadcast: each encoding has at most one cutoff for each of 32 length buckets.
    flagged = df.join(F.broadcast(cutoffs), keys, "left").withColumn(
        "looks_random", looks_random
    )
    return flagged.drop(*bucket_cols, "_cut")
