"""Hot key detection and salted joins for skewed data.

Hot keys are estimated from a small sample. The estimate only controls partitioning, so it affects
a job's performance but never its result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash, seeded_uniform
from flightlens.operators.joins import null_safe_join
from flightlens.sources.frames import create_literal_df

HOT_KEY_ROWS = 25_000

# Caps the number of keys collected and broadcast. Any key beyond the limit accounts for less
# than 0.01% of all rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 50

MAX_BROADCAST_BYTES = 10 << 20


def find_hot_keys_per_key_set(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    row_id: str,
    min_rows: int = HOT_KEY_ROWS,
) -> list[list[Row]]:
    """Find hot keys for several sets of key columns in a single scan. See ``find_hot_keys``."""
    expected_hits = min(_HOT_KEY_SAMPLE_HITS, min_rows)
    set_names = [f"set_{i}" for i in range(len(key_sets))]
    hot_key_rows = (
        rows.filter(seeded_uniform(0, row_id) < expected_hits / min_rows)
        .select(
            [
                F.struct(*keys).alias(name)
                for name, keys in zip(set_names, key_sets, strict=True)
            ]
        )
        .groupingSets([[name] for name in set_names], *set_names)
        .agg(F.ceil(F.count("*") / expected_hits).alias("parts"))
        .filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"))
        .limit(MAX_HOT_KEYS * len(set_names))
        .collect()
    )
    return [
        [Row(**r[name].asDict(), parts=r.parts) for r in hot_key_rows if r[name]]
        for name in set_names
    ]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: str, min_rows: int = HOT_KEY_ROWS
) -> list[Row]:
    """Return the keys with approximately ``min_rows`` rows or more.

    The ``parts`` field is the key's estimated row count divided by ``min_rows``, rounded up.
    """
    return find_hot_keys_per_key_set(rows, [keys], row_id, min_rows)[0]


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: list[Row],
    row_id: str,
) -> DataFrame:
    """Run a salted inner or left ``null_safe_join`` on a lookup with many keys and few rows each.

    The lookup is never broadcast. Rows with a key in ``hot`` (see ``find_hot_keys``) are spread
    across salt buckets, and the matching lookup rows are replicated to each bucket.
    """
    if not hot:
        return null_safe_join(rows, lookup.hint("merge"), keys, how)
    schema = rows.select(*keys, F.lit(None).cast("long").alias("_parts")).schema
    buckets_by_key = F.broadcast(create_literal_df(rows.sparkSession, hot, schema))
    num_buckets = F.coalesce("_parts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = null_safe_join(df, buckets_by_key, keys, "left")
        return joined.withColumn("_salt", salt).drop("_parts")

    salted_rows = with_salt(rows, F.pmod(seeded_hash(1, row_id), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return null_safe_join(
        salted_rows, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a stored or cached table is small enough to broadcast."""
    size_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: str = "flight_id",
) -> DataFrame:
    """Broadcast join a materialized lookup if it is small enough; otherwise use ``join_salted``."""
    if is_broadcastable(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return join_salted(
        rows, lookup, keys, how, find_hot_keys(rows, keys, row_id, HOT_KEY_ROWS), row_id
    )
