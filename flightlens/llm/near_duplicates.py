"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they
share an LSH bucket, are filtered by odd sketch distance, and are linked only if their exact Jaccard
similarity meets the threshold. Verification runs on small candidate groups (the ``case`` column),
so candidate pairs are never shuffled.

Two passes keep large buckets cheap without missing a link. The first groups each document with the
leader (minimum id) of one of its buckets, which resolves groups of near-identical documents in
linear time. The second takes the buckets that still span several clusters, and compares documents
outside the largest cluster with the whole bucket, in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.llm import sketches
from flightlens.llm.components import connected_components, local_connected_components
from flightlens.llm.joins import assign_tiles, filter_by_id, find_skewed_keys
from flightlens.llm.sketches import Similarity
from flightlens.llm.tasks import (
    BLOCK_BYTES,
    as_matrix,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    batched_text_udf,
    rebatch_by_key,
)
from flightlens.llm.words import mix64
from flightlens.operators.skew import join_lookup, join_salted
from flightlens.sources.scratch import materialize

# Approximate number of documents per block of a candidate group or tile. Long documents count once
# per thousand shingles, which also bounds the amount of text in a block.
BLOCK_DOCUMENTS = 1000
_SHINGLES_PER_DOCUMENT = 1000

_PAIR_BATCH_SIZE = 50_000


def _link_candidate_group(
    similarity: Similarity,
    shingles: np.ndarray,
    offsets: np.ndarray,
    odd_sketches: np.ndarray,
    labels,
) -> Iterator[tuple[int, int]]:
    """Yield verified links that form a spanning forest over a candidate group's components."""
    sizes, labels = np.diff(offsets), labels.copy()
    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[
            similarity.plausible(
                sizes, odd_sketches, np.full_like(candidates, i), candidates
            )
        ]
        if not len(candidates):
            continue
        doc_shingles = shingles[offsets[i] : offsets[i + 1]]
        other_shingles = shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            doc_shingles.take(
                np.searchsorted(doc_shingles, other_shingles), mode="clip"
            )
            == other_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.holds(overlap, sizes[i] + sizes[candidates] - overlap)
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[i]
        yield from ((i, j) for j in matches[first_indices])


def _verify_candidate_batches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "case"):
        group_offsets = run_offsets(batch["case"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            group_offsets[:-1]
        ]
        for start, stop in pairwise(
            group_offsets[run_offsets(byte_offsets // BLOCK_BYTES)]
        ):
            block, links = batch[start:stop], []
            shingles, offsets = sketches.shingle_sets(block["text"], similarity.width)
            odd_sketches = sketches.odd_sketches(sketches.minhash(shingles, offsets))
            labels = block["component"].to_numpy()
            for a, b in pairwise(run_offsets(block["case"].to_numpy())):
                pairs = _link_candidate_group(
                    similarity,
                    shingles,
                    offsets[a : b + 1],
                    odd_sketches[a:b],
                    labels[a:b],
                )
                links += [(labels[a + i], labels[a + j]) for i, j in pairs]
            endpoints = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch(list(endpoints), names=["node", "component"])


def _build_verified_links(
    groups: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified links between ``component`` ids within each candidate group (``case``)."""
    members = groups.join(texts, "doc_id").select("case", "component", "text")
    partitioned = members.repartition("case").sortWithinPartitions("case", "component")
    links = partitioned.mapInArrow(
        partial(_verify_candidate_batches, similarity), "node long, component long"
    )
    return materialize(links)


def _find_candidate_pairs(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield each tile's unresolved (row, column) index pairs that pass size and sketch filters."""
    labels, group_ids, sizes = (
        batch[c].to_numpy() for c in ("component", "case", "n_shingles")
    )
    odd_sketches = as_matrix(batch["odd"])
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    rows, columns = (np.flatnonzero(batch[side]) for side in ("as_row", "as_column"))
    column_offsets = np.searchsorted(columns, tile_offsets)
    row_tiles = offsets_to_run_ids(tile_offsets)[rows]
    starts = column_offsets[row_tiles]
    counts = np.diff(column_offsets)[row_tiles]
    chunk_offsets = (
        run_offsets(lengths_to_offsets(counts)[:-1] // _PAIR_BATCH_SIZE)
        if len(rows)
        else ()
    )
    for a, b in pairwise(chunk_offsets):
        left = np.repeat(rows[a:b], counts[a:b])
        right = columns[concat_ranges(starts[a:b], counts[a:b])]
        is_unresolved = (labels[left] != labels[right]) & (
            group_ids[left] != group_ids[right]
        )
        pairs = np.stack([left[is_unresolved], right[is_unresolved]])
        yield pairs[:, similarity.plausible(sizes, odd_sketches, *pairs)]


def _build_candidate_groups(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each tile's candidate pairs by connected component, keyed by a hash of member ids."""
    for batch in rebatch_by_key(batches, "tile"):
        partial_components = [
            local_connected_components(*pairs)
            for pairs in _find_candidate_pairs(similarity, batch)
        ]
        if partial_components:
            members, roots = local_connected_components(
                *np.concatenate(partial_components, axis=1)
            )
            doc_ids = batch["doc_id"].to_numpy()[members]
            group_ids = np.zeros(len(batch), np.uint64)
            np.add.at(group_ids, roots, mix64(~doc_ids.view(np.uint64)))
            member_rows = batch.select(["doc_id", "component"]).take(members)
            yield member_rows.append_column(
                "case", pa.array(group_ids[roots].view(np.int64))
            )


def _block_count(block_share: Column) -> Column:
    return F.greatest(F.ceil(block_share).cast("long"), F.lit(1))


def _find_candidates(unique_sets: DataFrame, block_documents: int) -> DataFrame:
    """Return the shingle sets that share LSH ``buckets``, with those buckets' ``leaders``."""
    entries = unique_sets.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("leader")
    )
    shared_buckets = materialize(bucket_stats.filter("members > 1"))
    skewed_keys = find_skewed_keys(shared_buckets, ["bucket"])
    weight = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT, F.lit(1))
        / block_documents
    )
    block_share = F.least(weight, F.lit(0.5)).cast("decimal(8,8)").alias("block_share")
    return materialize(
        join_salted(entries, shared_buckets, ["bucket"], "inner", skewed_keys, "doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.collect_set("leader").alias("leaders"),
        )
        .join(unique_sets.select("doc_id", "n_shingles", "odd", block_share), "doc_id")
    )


def _leader_candidate_groups(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Group documents by their lowest-id leader with a close sketch, replicating it per block."""
    leaders = candidates.selectExpr("doc_id AS leader", "odd AS leader_odd")
    leader_pairs = candidates.selectExpr(
        "doc_id", "odd", "block_share", "explode(leaders) AS leader"
    )
    # The join key is skewed: all near-duplicates of a text share the same few leaders.
    assignments = materialize(
        join_lookup(
            leader_pairs.filter("leader <> doc_id"),
            leaders,
            ["leader"],
            "inner",
            "doc_id",
        )
        .filter(
            sketches.sketch_distance_column("odd", "leader_odd")
            <= similarity.max_distance
        )
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"), F.max("block_share").alias("block_share"))
    )
    size_aggs = [
        F.count("*").alias("members"),
        _block_count(F.sum("block_share")).alias("blocks"),
    ]
    groups = materialize(assignments.groupBy("leader").agg(*size_aggs))
    skewed_keys = find_skewed_keys(groups, ["leader"])
    member_blocks = join_salted(
        assignments, groups, ["leader"], "inner", skewed_keys, "doc_id"
    ).select(
        "doc_id", "leader", F.pmod(seeded_hash(0, "doc_id"), "blocks").alias("block")
    )
    leader_blocks = groups.select(
        "leader", "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return materialize(
        member_blocks.union(leader_blocks).withColumn(
            "case", F.xxhash64("leader", "block")
        )
    )


def _remaining_candidate_groups(
    candidates: DataFrame,
    components: DataFrame,
    leader_groups: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Build groups covering all candidate pairs not already in the same cluster or leader group."""
    default_group_id = F.xxhash64("doc_id", F.lit(0).cast("long"))
    labelled = materialize(
        candidates.drop("leaders")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(
            leader_groups.filter("doc_id <> leader").select("doc_id", "case"),
            "doc_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("case", F.coalesce("case", default_group_id))
    )
    entries = labelled.withColumn("bucket", F.explode("buckets")).drop("buckets")
    unresolved_buckets = materialize(
        entries.groupBy("bucket", "component")
        .agg(F.count("*").alias("members"), F.sum("block_share").alias("share"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.sum("members").alias("members"),
            F.max_by("component", "share").alias("largest"),
            _block_count(F.sum("share") - F.max("share")).alias("row_blocks"),
            _block_count(F.sum("share")).alias("column_blocks"),
        )
        .filter("classes > 1")
    )
    skewed_keys = find_skewed_keys(unresolved_buckets, ["bucket"])
    members = join_salted(
        entries, unresolved_buckets, ["bucket"], "inner", skewed_keys, "doc_id"
    )
    is_outside_largest = F.col("component") != F.col("largest")
    return (
        assign_tiles(
            members.withColumn("is_row", is_outside_largest), "bucket", "doc_id"
        )
        .select(
            "tile",
            "as_row",
            "as_column",
            "doc_id",
            "component",
            "case",
            "n_shingles",
            "odd",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_build_candidate_groups, similarity),
            "doc_id long, component long, case long",
        )
        .distinct()
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A cluster is a connected component of verified links. Its minimum id is the ``component_id`` and
    the document to keep. Texts are split on ASCII whitespace, with A to Z lower-cased. A text with
    fewer words than the shingle width forms a single shingle, and long texts are not truncated.

    A row with null or blank text is a singleton cluster. So is a row with a null id, whose
    ``component_id`` is null. Rows with the same id count as one document and share its cluster.
    Other columns are ignored. Empty input gives empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = batched_text_udf(similarity.sketch, sketches.SKETCH_TYPE)("text").alias(
        "sketch"
    )
    doc_sketches = materialize(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sets = materialize(
        doc_sketches.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("members"),
            *[F.first(name).alias(name) for name in ("n_shingles", "odd", "bands")],
        )
    )
    candidates = _find_candidates(unique_sets, block_documents)
    texts = materialize(filter_by_id(docs, candidates, "semi").distinct())

    leader_groups = _leader_candidate_groups(candidates, similarity)
    initial_groups = leader_groups.withColumn("component", F.col("doc_id"))
    components = connected_components(
        _build_verified_links(initial_groups, texts, similarity)
    )
    remaining_groups = _remaining_candidate_groups(
        candidates, components, leader_groups, similarity
    )
    components = connected_components(
        components.union(_build_verified_links(remaining_groups, texts, similarity))
    )

    set_components = unique_sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    skewed_keys = find_skewed_keys(unique_sets, ["fingerprint"])
    clustered = join_salted(
        doc_sketches.filter(is_linkable),
        set_components,
        ["fingerprint"],
        "inner",
        skewed_keys,
        "doc_id",
    )
    singletons = doc_sketches.filter(~is_linkable).withColumn(
        "component_id", F.col("doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered.unionByName(singletons).select(
        "doc_id", "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per cluster from ``cluster_near_duplicates``, with all its columns.

    If several rows share a retained id, keep the one whose text sorts first.
    """
    by_id = (
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))
    unaffected_docs = filter_by_id(docs, affected_ids, "anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("first")
    deduplicated = (
        filter_by_id(docs, repeated_ids, "semi").groupBy("doc_id").agg(first_row)
    )
    return unaffected_docs.union(deduplicated.select("first.*"))
