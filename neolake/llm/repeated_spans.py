"""Substring deduplication on a compacted de Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its last ``k - 1``, so a
document is a path in the graph. An edge is identified by its *origin*, the document and position where it first occurs.

1. Identical edges are grouped, first within a batch of documents and then across the corpus. A run of consecutive
   origin edges repeated in a later document forms one *walk*.
2. The graph branches where a walk enters or leaves an origin's path. Spark aggregates these nodes and compacts the
   edges between adjacent ones into a *unitig*, a repeated path with no branches.
3. Each unitig is joined to its origin's text and hashed once, then joined to the walks that cover it. A span is removed
   from a document only if the document's own words at that position have the same digest.

Each batch emits an edge only once, so a passage that appears in every document does not create a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import (
    HASH_MULTIPLIER,
    covered,
    is_in,
    is_duplicated,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from neolake.llm.parcels import PAYLOAD_SCHEMA, SENDER_BYTES, Shards, read_shard_records
from neolake.llm.tasks import Arrays, to_list_array, map_texts, workspace
from neolake.llm.words import Words, hash_slices, window_hashes
from neolake.scratch import materialize

# An edge record is (edge hash, doc_id, position). In a walk record, `place` is the word position in the document and
# `shift` is the position in the origin minus `place`.
_N_EDGE_FIELDS = 3
_WALK_FIELDS = ("doc_id", "place", "n_edges", "origin_id", "shift")

# Unitigs are also split at multiples of this many origin edges, which limits how many each walk is compared with.
_SECTION_SIZE = 256


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a run of ``window`` words that also occurs in a document with a smaller ID.

    For each row of ``docs`` (``doc_id``, ``text``), return ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` (zero-based word offset ``start`` and length ``n_words``) and the remaining ``text``. Each word is removed
    with its trailing whitespace; everything else is preserved. Words are compared exactly, and runs are matched against
    the original input. Repeats within one document, or among rows that share an ID, do not count. Null text is treated
    as empty. Rows with a null ID are excluded from matching and have nothing removed. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession):
        walks = _split_walks_by_section(materialize(_find_walks(texts_with_id, window)))

    unitigs = _add_unitig_digests(_build_unitigs(walks), texts_with_id, window)
    walk_unitigs = walks.join(unitigs, ["origin_id", "section"]).filter(
        "place >= enters AND place < leaves"
    )
    candidates = walk_unitigs.groupBy("doc_id").agg(
        F.expr(
            "collect_list(struct(place - shift AS place, n_edges, digest)) AS unitigs"
        )
    )
    joined = texts_with_id.join(candidates, "doc_id", "left").unionByName(
        texts.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, n_words: long>>, text string"
    return map_texts(joined, partial(_remove_spans_batch, window), schema)


def _find_walks(texts: DataFrame, window: int) -> DataFrame:
    shards = Shards.for_texts(texts)

    def match_edges(payloads: pa.Table) -> pa.Table:
        """Find the walks in one shard's edges, then repartition all walks by document ID."""
        new_walks, _ = _trace_walks(
            read_shard_records(payloads, "edges", _N_EDGE_FIELDS)
        )
        walks = np.hstack(
            [new_walks, read_shard_records(payloads, "walks", len(_WALK_FIELDS))]
        )
        return shards.send("walks", walks, splitmix64(walks[0]))

    def merge_walks(payloads: pa.Table) -> pa.Table:
        return pa.table(
            dict(
                zip(
                    _WALK_FIELDS,
                    _merge_adjacent_walks(
                        read_shard_records(payloads, "walks", len(_WALK_FIELDS))
                    ),
                )
            )
        )

    # Sorting makes the batches deterministic, so a retried task emits the same payloads.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    edges = map_texts(
        sorted_texts,
        partial(_partition_edges, window, shards),
        PAYLOAD_SCHEMA,
        SENDER_BYTES,
    )
    partial_walks = shards.gather(edges).applyInArrow(match_edges, PAYLOAD_SCHEMA)
    return shards.gather(partial_walks).applyInArrow(
        merge_walks, ", ".join(f"{name} long" for name in _WALK_FIELDS)
    )


def _partition_edges(window: int, shards: Shards, docs: pa.RecordBatch) -> Arrays:
    """Build payloads that partition a batch's distinct edges by source node and its local walks by document ID."""
    words = Words(docs["text"])
    rows, starts = words.windows(window)
    nodes = window_hashes(words.hashes(), range(window - 1))
    keys = nodes[starts] * HASH_MULTIPLIER + nodes[starts + 1]
    edges = np.stack(
        [keys, docs["doc_id"].to_numpy()[rows], starts - words.offsets[rows]]
    )
    walks, is_origin = _trace_walks(edges)
    edge_payloads = shards.send(
        "edges", edges.compress(is_origin, axis=1), nodes[starts[is_origin]]
    )
    return pa.concat_tables(
        [edge_payloads, shards.send("walks", walks, splitmix64(walks[0]))]
    ).to_pydict()


def _trace_walks(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the walks of later documents along these edges, and a mask of each edge's first occurrence."""
    keys, doc_ids, positions = edges
    duplicates = np.flatnonzero(is_duplicated(keys))
    duplicates = duplicates[
        np.lexsort((positions[duplicates], doc_ids[duplicates], keys[duplicates]))
    ]
    runs = run_offsets(keys[duplicates])
    origins = np.repeat(duplicates[runs[:-1]], np.diff(runs))
    is_origin = np.ones(len(keys), bool)
    is_origin[duplicates] = duplicates == origins

    is_later = doc_ids[duplicates] > doc_ids[origins]
    repeats = duplicates[is_later]
    origins = origins[is_later]
    walks = [
        doc_ids[repeats],
        positions[repeats],
        np.ones_like(repeats),
        doc_ids[origins],
        positions[origins] - positions[repeats],
    ]
    return _merge_adjacent_walks(np.stack(walks)), is_origin


def _merge_adjacent_walks(walks: np.ndarray) -> np.ndarray:
    """Merge walk records that are contiguous in both their document and their origin."""
    walks = walks.take(np.lexsort(walks[1::-1]), axis=1)
    doc_deltas, position_deltas, _, origin_deltas, shift_deltas = np.diff(walks, axis=1)
    is_start = np.ones(walks.shape[1], bool)
    is_start[1:] = (
        (doc_deltas != 0)
        | (origin_deltas != 0)
        | (shift_deltas != 0)
        | (position_deltas != walks[2, :-1])
    )
    merged = walks.compress(is_start, axis=1)
    merged[2] = np.add.reduceat(walks[2], np.flatnonzero(is_start))
    return merged


def _split_walks_by_section(walks: DataFrame) -> DataFrame:
    """Split each walk into one row per origin section, with its start (``enters``) and end (``leaves``) nodes."""
    start = "(place + shift)"
    end = "(place + shift + n_edges)"
    sections = F.expr(
        f"explode(sequence({start} DIV {_SECTION_SIZE}, ({end} - 1) DIV {_SECTION_SIZE}))"
    )
    return walks.withColumn("section", sections).selectExpr(
        "doc_id",
        "shift",
        "origin_id",
        "section",
        f"greatest({start}, section * {_SECTION_SIZE}) AS enters",
        f"least({end}, (section + 1) * {_SECTION_SIZE}) AS leaves",
    )


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Build the ``unitigs`` (paths between adjacent branch nodes) of each origin, keyed by ``doc_id``."""
    endpoints = walks.selectExpr(
        "origin_id AS doc_id", "section", "explode(array(enters, leaves)) AS node"
    )
    branch_nodes = endpoints.groupBy("doc_id", "section").agg(
        F.sort_array(F.collect_set("node")).alias("nodes")
    )
    unitig_expr = "struct(nodes[i] AS place, next_node - nodes[i] AS n_edges)"
    paths = F.expr(
        f"transform(slice(nodes, 2, size(nodes)), (next_node, i) -> {unitig_expr})"
    )
    return branch_nodes.groupBy("doc_id").agg(
        F.flatten(F.collect_list(paths)).alias("unitigs")
    )


def _add_unitig_digests(origins: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return one row per unitig, with the ``digest`` of its words in the origin document."""

    def compute_digests(docs: pa.RecordBatch) -> Arrays:
        rows, positions, n_edges, digests = _hash_unitigs(
            docs, Words(docs["text"]), window
        )
        return {
            "origin_id": docs["doc_id"].take(rows),
            "place": positions,
            "n_edges": n_edges,
            "digest": digests,
        }

    schema = "origin_id long, place long, n_edges long, digest long"
    hashed = map_texts(texts.join(origins, "doc_id"), compute_digests, schema)
    return hashed.withColumn("section", F.expr(f"place DIV {_SECTION_SIZE}")).distinct()


def _hash_unitigs(
    docs: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, ...]:
    """Return each unitig's row index, position, edge count and the digest of its whitespace-normalized text."""
    unitigs = docs["unitigs"].flatten()
    rows = np.repeat(
        np.arange(len(docs)), docs["unitigs"].value_lengths().fill_null(0).to_numpy()
    )
    positions = unitigs.field("place").to_numpy()
    n_edges = unitigs.field("n_edges").to_numpy()

    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    normalized_text = np.where(
        words.in_word, np.frombuffer(words.data, np.uint8), ord(" ")
    )[keep_mask].tobytes()
    word_starts = sizes_to_offsets(words.ends - words.starts + 1)
    start, end = words.offsets[rows] + np.minimum(
        [positions, positions + n_edges + window - 1], words.counts[rows]
    )
    return (
        rows,
        positions,
        n_edges,
        hash_slices(normalized_text, word_starts[start], word_starts[end]),
    )


def _remove_spans_batch(window: int, docs: pa.RecordBatch) -> Arrays:
    words = Words(docs["text"])
    rows, positions, n_edges, digests = _hash_unitigs(docs, words, window)
    is_match = digests == docs["unitigs"].flatten().field("digest").to_numpy()
    is_repeat_start = covered(
        (words.offsets[rows] + positions)[is_match], n_edges[is_match], len(words)
    )

    # A document may have emitted only its first occurrence of an edge, so match the other occurrences here.
    rows, starts = words.windows(window)
    edge_keys = (
        window_hashes(words.hashes(), range(window))[starts] + rows * HASH_MULTIPLIER
    )
    is_removed = covered(
        starts[is_in(edge_keys, edge_keys[is_repeat_start[starts]])], window, len(words)
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
        **_remove_words(words, np.flatnonzero(is_removed)),
    }


def _remove_words(words: Words, indices: np.ndarray) -> Arrays:
    """Remove the words at ``indices``, returning each document's removed ``spans`` and remaining ``text``."""
    rows = np.searchsorted(words.offsets, indices, side="right") - 1
    runs = run_offsets(indices - np.arange(len(indices)) + rows)
    rows = rows[runs[:-1]]
    span_starts = indices[runs[:-1]]
    sizes = np.diff(runs)
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[rows], sizes], ["start", "n_words"]
    )

    separators = words.byte_offsets[1:] - 1
    ends = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + sizes], separators[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(words.starts[span_starts], ends - words.starts[span_starts])
    ] = keep_mask[separators] = False
    offsets = sizes_to_offsets(segment_sums(keep_mask, words.byte_offsets)).astype(
        np.int32
    )
    remaining = np.frombuffer(words.data, np.uint8)[keep_mask]
    return {
        "spans": to_list_array(spans, np.searchsorted(rows, np.arange(len(offsets)))),
        "text": pa.StringArray.from_buffers(
            len(separators), pa.py_buffer(offsets), pa.py_buffer(remaining)
        ),
    }
