"""Benchmark decontamination by spaced-seed hashing, which finds passages even if some of their words were replaced.

A *seed* is a hash of the words that a fixed mask selects from a window. For any placement of the allowed
substitutions, at least one mask ignores them all. Benchmark and corpus windows are joined on their seeds, each
candidate pair is verified word by word, and the matching windows are merged into overlaps.

The benchmark is not broadcast. Tasks receive a fixed-size Bloom filter of its seeds and emit only seeds that pass it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neolake.llm.arrays import sizes_to_offsets, concat_ranges
from neolake.llm.tasks import (
    Arrays,
    to_list_array,
    map_texts,
    text_struct_column,
    workspace,
)
from neolake.llm.words import Words, window_hashes
from neolake.operators import join_on, lookup
from neolake.scratch import materialize

_ROW_KEY = ["doc_id", "text_hash"]
_HITS_PER_SALT = 1000

# The Bloom filter has 2^20 cells of 64 bits. A seed sets three bits in one cell, each indexed by six bits of the seed.
_BLOOM_FILTER_CELLS = 1 << 20
_BLOOM_FILTER_SHIFTS = (32, 40, 48)


@dataclass(frozen=True)
class SeedMask:
    """The word positions (``places``) to hash in a window of ``span`` consecutive words."""

    span: int
    places: tuple[int, ...]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive words must match with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must appear in full, with the allowed substitutions capped at one. Items
    with fewer than ``min_words`` words are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def shortened(self, n_words: int) -> Self:
        """Return the config for an item of ``n_words`` words that is shorter than the window."""
        return replace(
            self,
            window=n_words,
            substitutions=min(self.substitutions, 1, (n_words - 1) // 2),
        )

    def masks(self) -> list[SeedMask]:
        """Split positions round-robin into ``2 * substitutions`` groups and build every mask that omits half of them."""
        if not 0 <= 2 * self.substitutions < self.window:
            raise ValueError("Fewer than half of a window's words may be substituted")
        n_groups = max(1, 2 * self.substitutions)
        return [
            SeedMask(
                self.window,
                tuple(
                    pos
                    for pos in range(self.window)
                    if pos % n_groups not in ignored_groups
                ),
            )
            for ignored_groups in combinations(range(n_groups), self.substitutions)
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find overlaps between each row of ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps``, a sorted array of structs with ``start``,
    ``n_words``, ``item_id`` and ``item_start``. Words are runs of letters and digits, compared case-insensitively and
    indexed from 0. Null, empty and short texts have no overlaps, and an empty benchmark flags no rows. Each row is
    evaluated on its own text, even if its ID is null or duplicated. Duplicate items count once. Other columns are
    ignored.
    """
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = join_on(doc_keys, _find_overlaps(docs, benchmark, config), _ROW_KEY)
    overlaps = F.coalesce("overlaps", F.array())
    return joined.select(
        "doc_id",
        F.isnotnull("overlaps").alias("contaminated"),
        F.size(F.array_distinct(overlaps["item_id"])).cast("long").alias("n_items"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return join_on(
        rows,
        _find_overlaps(docs, benchmark, config).select(*_ROW_KEY),
        _ROW_KEY,
        "left_anti",
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``overlaps`` for each (``doc_id``, ``text_hash``) key that has at least one."""
    configs = [config, *_get_short_item_configs(benchmark, config)]
    masks = [mask for cfg in configs for mask in cfg.masks()]
    with workspace(docs.sparkSession) as scratch:
        benchmark_seeds = scratch.save(
            _extract_seeds(benchmark, "item_id", masks)
            .filter(F.size("words") == F.least("n_words", F.lit(config.window)))
            .selectExpr(
                "seed", "id AS item_id", "start AS item_start", "words AS item_words"
            )
            .distinct()
        )
        hits = scratch.save(
            _extract_seeds(
                docs, "doc_id", masks, _build_seed_filter(benchmark_seeds)
            ).withColumnRenamed("id", "doc_id")
        )

        n_substitutions = F.expr(
            "size(filter(zip_with(words, item_words, (a, b) -> a != b), differs -> differs))"
        )
        max_substitutions = F.coalesce(
            *[
                F.when(F.size("words") == cfg.window, cfg.substitutions)
                for cfg in configs
            ]
        )
        windows = _salted_join(hits, benchmark_seeds).filter(
            n_substitutions <= max_substitutions
        )
        return materialize(
            _merge_windows(windows.withColumn("end", F.col("start") + F.size("words")))
        )


def _get_short_item_configs(
    benchmark: DataFrame, config: OverlapConfig
) -> list[OverlapConfig]:
    stats = text_struct_column(
        F.make_valid_utf8("text"),
        lambda texts: {"n_words": Words.folded(texts).counts},
        "n_words long",
    )
    lengths = benchmark.select(stats["n_words"].alias("n_words"))
    short_lengths = lengths.filter(
        F.col("n_words").between(max(1, config.min_words), config.window - 1)
    ).distinct()
    return [config.shortened(n_words) for (n_words,) in sorted(short_lengths.collect())]


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    masks: Sequence[SeedMask],
    cells: np.ndarray | None = None,
) -> DataFrame:
    """Emit the ``seed`` and all hashed ``words`` per window and mask, applying the Bloom filter ``cells`` if given."""
    texts = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = (
        "id long, text_hash long, n_words long, start long, seed long, words array<int>"
    )
    return map_texts(texts, partial(_hash_windows, masks, cells), schema)


def _hash_windows(
    masks: Sequence[SeedMask], cells: np.ndarray | None, texts: pa.RecordBatch
) -> Arrays:
    words = Words.folded(texts["text"])
    hashes = words.hashes()
    windows = {span: words.windows(span) for span in {mask.span for mask in masks}}
    candidates = []
    for mask_index, mask in enumerate(masks):
        rows, starts = windows[mask.span]
        seeds = window_hashes(hashes, mask.places)[starts] + mask_index
        matches = (
            np.arange(len(seeds)) if cells is None else _probe_seed_filter(seeds, cells)
        )
        candidates.append(
            np.stack(
                [
                    rows[matches],
                    starts[matches],
                    seeds[matches],
                    np.full(len(matches), mask.span),
                ]
            )
        )
    rows, starts, seeds, spans = np.hstack(candidates)
    return {
        "id": texts["id"].take(rows),
        "text_hash": texts["text_hash"].take(rows),
        "n_words": words.counts[rows],
        "start": starts - words.offsets[rows],
        "seed": seeds,
        "words": to_list_array(
            hashes[concat_ranges(starts, spans)].astype(np.int32),
            sizes_to_offsets(spans),
        ),
    }


def _build_seed_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    nonzero_cells = benchmark_seeds.groupBy(
        F.expr(f"seed & {_BLOOM_FILTER_CELLS - 1} AS cell")
    ).agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
    table = nonzero_cells.toArrow()
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return cells


def _probe_seed_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    seed_cells = cells[seeds & (_BLOOM_FILTER_CELLS - 1)]
    matches = np.flatnonzero(seed_cells != 0)
    for shift in _BLOOM_FILTER_SHIFTS:
        matches = matches[
            seed_cells[matches] >> (seeds[matches] >> shift & 63) & 1 == 1
        ]
    return matches


def _salted_join(hits: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Join on ``seed``, salting each key in proportion to its hit count to avoid skew from widely quoted passages."""
    n_salts = F.ceil(F.count("*") / _HITS_PER_SALT).alias("n_salts")
    counts = hits.groupBy("seed").agg(n_salts, F.count("*").alias("count"))
    salt = F.pmod(F.xxhash64(*_ROW_KEY, "start"), "n_salts")
    salted = lookup(hits, counts, ["seed"], counts=counts).select(
        *hits.columns, salt.alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    return salted.join(
        benchmark_seeds.join(counts, "seed").select(
            *benchmark_seeds.columns, all_salts.alias("salt")
        ),
        ["seed", "salt"],
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows that share the same document, item and alignment offset."""
    aligned = windows.select(
        *_ROW_KEY, "item_id", F.expr("start - item_start AS shift"), "start", "end"
    ).distinct()
    alignment_key = [*_ROW_KEY, "item_id", "shift"]
    window_spec = Window.partitionBy(*alignment_key).orderBy("start")
    runs = aligned.withColumn(
        "run",
        F.count_if(F.col("start") > F.lag("end").over(window_spec)).over(window_spec),
    )
    merged = runs.groupBy(*alignment_key, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    overlap_struct = F.expr(
        "struct(start, `end` - start AS n_words, item_id, start - shift AS item_start)"
    )
    return merged.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_list(overlap_struct)).alias("overlaps")
    )
