"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are deduplicated first. Two remaining documents are a candidate pair if they
share a band key, or *bucket*. Candidate pairs are never materialized. Instead, documents are assigned to *tiles* of
bounded size, and a task verifies the candidates in each tile that it has not already merged. This takes two passes:

1. Each document is compared with its *anchor* (the ``home`` column: the lowest ID across its buckets) and with other
   documents that share the anchor. This merges almost all of a duplicate group, however large, at linear cost.
2. Buckets that still span multiple groups are split into blocks. Each block with a member outside the bucket's largest
   group is compared with every block in the bucket, so every candidate pair is resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from neolake.llm.superminhash import compute_band_keys, build_shingle_sets
from neolake.llm.tasks import (
    Arrays,
    to_list_array,
    map_groups,
    text_struct_column,
    slice_by_bytes,
    workspace,
)
from neolake.llm.union_find import find_roots
from neolake.operators import first_per_key, lookup
from neolake.scratch import Workspace, materialize

_SET_KEY = ["set_sum", "set_check"]

# Fixed overhead added to each document's text size, which also bounds the number of documents per block.
_DOCUMENT_BYTES = 1024

_NUM_REPRESENTATIVES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    With 32 bands of 5 rows, the false negative rate at exactly 80% similarity is about three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. ``component_id`` is the lowest
    ID in the component, and that document is the one kept. Word matching is case-insensitive for ASCII letters only. A
    text shorter than a shingle counts as one shingle. A null or blank text has no shingles and never matches. Rows that
    share an ID are treated as one document that matches on any of their texts. Rows with a null ID never match and are
    always kept. Other columns are ignored.

    ``block_bytes`` is about half the text size of one tile. It does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles long, set_sum long, set_check long, buckets array<long>"
    signature = text_struct_column(
        "text", partial(_compute_lsh_keys, similarity), schema
    ).alias("signature")
    weight = (F.octet_length("text").cast("long") + _DOCUMENT_BYTES).alias("weight")
    with workspace(docs.sparkSession) as work:
        signatures = work.save(
            texts.select("doc_id", weight, signature).select(
                "doc_id", "weight", "signature.*"
            )
        )
        sets, exact_edges = _deduplicate_shingle_sets(
            signatures.filter("doc_id IS NOT NULL AND n_shingles > 0"), work
        )
        candidates = _find_candidates(sets, texts, work).withColumn(
            "group_id", F.col("doc_id")
        )

        anchor_edges = _find_verified_edges(
            _build_anchor_tiles(candidates, block_bytes, work), candidates, similarity
        )
        forest = find_roots(anchor_edges, work)
        candidates = work.save(_with_root(candidates, forest, "group_id"))
        other_edges = _find_verified_edges(
            _build_remaining_tiles(candidates, block_bytes, work),
            candidates,
            similarity,
        )
        forest = find_roots(forest.union(other_edges).union(exact_edges), work)

        components = _with_root(
            signatures.select("doc_id", "n_shingles"), forest, "component_id"
        )
        return materialize(
            components.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as ``kept``, preserving all columns.

    Rows with the same ID and text are also deduplicated.
    """
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    retained_with_id = rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicate = partial(
        first_per_key, key=["doc_id", "text_hash"], order=[F.xxhash64(F.to_json("row"))]
    )
    return (
        deduplicate(retained_with_id)
        .union(deduplicate(rows.filter("doc_id IS NULL")))
        .select("row.*")
    )


def _compute_lsh_keys(similarity: SimilarityConfig, texts: pa.Array) -> Arrays:
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    keys = compute_band_keys(shingles, offsets, similarity.bands, similarity.band_rows)
    return {
        "n_shingles": np.diff(offsets),
        "set_sum": segment_sums(shingles, offsets),
        "set_check": segment_sums(splitmix64(shingles), offsets),
        "buckets": to_list_array(
            keys.ravel(), np.arange(len(offsets)) * similarity.bands
        ),
    }


def _deduplicate_shingle_sets(
    signatures: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID document for each distinct shingle set, and the edges from its duplicates to it."""
    sets = work.save(
        signatures.groupBy(*_SET_KEY).agg(
            F.min("doc_id").alias("doc_id"),
            F.max("weight").alias("weight"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("count"),
        )
    )
    parents = sets.filter("count > 1").select(
        *_SET_KEY, F.col("doc_id").alias("parent"), "count"
    )
    edges = lookup(
        signatures.select(F.col("doc_id").alias("node"), *_SET_KEY),
        parents,
        _SET_KEY,
        "inner",
        parents,
    )
    return sets, edges.filter("node != parent").select("node", "parent")


def _find_candidates(sets: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Return documents that share a bucket, with their ``weight``, shared ``buckets``, ``home`` and ``text``."""
    members = sets.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first_id")
    )
    shared_buckets = work.save(bucket_sizes.filter("count > 1"))
    candidates = (
        lookup(members, shared_buckets, ["bucket"], "inner", shared_buckets)
        .groupBy("doc_id")
        .agg(
            F.max("weight").alias("weight"),
            F.collect_set("bucket").alias("buckets"),
            F.min("first_id").alias("home"),
        )
    )
    return work.save(
        candidates.join(texts, "doc_id").dropDuplicates(["doc_id", "text"])
    )


def _build_anchor_tiles(
    candidates: DataFrame, block_bytes: int, work: Workspace
) -> DataFrame:
    """Build one ``tile`` per block of documents that share an anchor.

    The anchor is replicated to all of its blocks to connect them. A few sampled representatives are replicated too, in
    case the anchor is not itself a near duplicate of the others.
    """
    blocks = _assign_blocks(
        candidates.selectExpr("doc_id", "weight", "home AS family"), block_bytes, work
    )
    is_representative = (
        F.pmod(F.xxhash64("family", "doc_id"), F.col("family_size"))
        < _NUM_REPRESENTATIVES
    )
    all_blocks = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda index: F.xxhash64("family", index),
    )
    assigned = blocks.withColumn(
        "tile",
        F.explode(F.when(is_representative, all_blocks).otherwise(F.array("block"))),
    )
    return assigned.selectExpr(
        "tile", "explode(array(doc_id, family)) AS doc_id"
    ).distinct()


def _build_remaining_tiles(
    candidates: DataFrame, block_bytes: int, work: Workspace
) -> DataFrame:
    """Build one ``tile`` per block pair that may hold cross-group candidates, containing only those candidates."""
    groups = work.save(
        candidates.groupBy("group_id").agg(
            F.sum("weight").alias("group_weight"), F.count("*").alias("count")
        )
    )
    # Give each large group dedicated blocks, which do not need to be compared with each other.
    blocking_key = F.when(
        F.col("group_weight") > block_bytes, F.xxhash64("group_id")
    ).otherwise(F.col("home"))
    with_group_weight = lookup(
        candidates.drop("text"), groups.drop("count"), ["group_id"], counts=groups
    )
    blocks = work.save(
        _assign_blocks(
            work.save(with_group_weight.withColumn("family", blocking_key)),
            block_bytes,
            work,
        )
    )

    members = blocks.select(
        "doc_id",
        "group_id",
        "group_weight",
        "block",
        F.explode("buckets").alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.expr("min(group_id) != max(group_id) AS undecided"),
        F.expr("max(struct(group_weight, group_id)).group_id AS largest_group"),
        F.count("*").alias("count"),
    )
    unresolved_buckets = work.save(buckets.filter("undecided"))
    bucket_blocks = work.save(
        lookup(members, unresolved_buckets, ["bucket"], "inner", unresolved_buckets)
        .groupBy("bucket", "block")
        .agg(
            F.collect_set("doc_id").alias("ids"),
            F.expr("bool_or(group_id != largest_group) AS has_outsider"),
        )
    )
    probe_blocks = bucket_blocks.filter("has_outsider").selectExpr(
        "bucket", "block AS other_block", "ids AS other_ids"
    )
    tile = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    doc_ids = F.array_distinct(F.flatten(F.collect_list(F.concat("ids", "other_ids"))))
    tiles = (
        bucket_blocks.join(probe_blocks, "bucket")
        .groupBy(tile.alias("tile"))
        .agg(doc_ids.alias("ids"))
    )
    return tiles.select("tile", F.explode("ids").alias("doc_id"))


def _assign_blocks(docs: DataFrame, block_bytes: int, work: Workspace) -> DataFrame:
    """Add a ``block`` column by hash-partitioning each ``family`` into ``n_blocks``, based on its total ``weight``."""
    n_blocks = F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    block_counts = work.save(
        docs.groupBy("family").agg(n_blocks, F.count("*").alias("count"))
    )
    with_counts = lookup(
        docs,
        block_counts.withColumnRenamed("count", "family_size"),
        ["family"],
        counts=block_counts,
    )
    return with_counts.withColumn(
        "block", F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    )


def _find_verified_edges(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles = assignments.join(candidates, "doc_id").select("tile", "group_id", "text")
    return map_groups(
        tiles, "tile", partial(_verify_tiles, similarity), "node long, parent long"
    )


def _verify_tiles(similarity: SimilarityConfig, visitors: pa.RecordBatch) -> Arrays:
    edges = []
    for chunk in slice_by_bytes(
        visitors["text"], borders=run_offsets(visitors["tile"].to_numpy())
    ):
        tile_ids = visitors["tile"][chunk].to_numpy()
        group_ids = visitors["group_id"][chunk].to_numpy()
        shingles, offsets = build_shingle_sets(
            visitors["text"][chunk], similarity.shingle_words
        )
        keys = compute_band_keys(
            shingles, offsets, similarity.bands, similarity.band_rows
        )
        sizes = np.diff(offsets)
        for start, end in pairwise(run_offsets(tile_ids).tolist()):
            tile_shingles = shingles[offsets[start] : offsets[end]]
            tile = slice(start, end)
            edges.extend(
                _find_spanning_edges(
                    tile_shingles,
                    sizes[tile],
                    keys[tile],
                    group_ids[tile],
                    similarity.percent,
                )
            )
    return {
        "node": [max(edge) for edge in edges],
        "parent": [min(edge) for edge in edges],
    }


def _find_spanning_edges(
    shingles: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    group_ids: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge the groups in a tile, comparing only sets that share a band and are not yet merged."""
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    offsets = sizes_to_offsets(sizes)
    roots = group_ids.copy()
    for i in range(len(roots) - 1):
        others = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
        others = others[(keys[others] == keys[i]).any(axis=1)]
        if not len(others):
            continue
        in_doc = np.zeros(len(unique_shingles), bool)
        in_doc[codes[offsets[i] : offsets[i + 1]]] = True
        overlap = segment_sums(
            in_doc[codes[concat_ranges(offsets[others], sizes[others])]],
            sizes_to_offsets(sizes[others]),
        )
        matches = others[
            100 * overlap >= threshold_pct * (sizes[i] + sizes[others] - overlap)
        ]
        for root in set(roots[matches].tolist()):
            yield int(roots[i]), root
            roots[roots == root] = roots[i]


def _with_root(docs: DataFrame, forest: DataFrame, output_col: str) -> DataFrame:
    joined = docs.join(forest.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn(output_col, F.coalesce("parent", "doc_id")).drop("parent")
