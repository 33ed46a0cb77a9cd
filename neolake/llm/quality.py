"""Quality filtering with count-based heuristics followed by per-language perplexity bounds.

Each text is scored by a Kneser-Ney model trained on the corpus itself. Perplexity above the language's bounds indicates
gibberish, and perplexity below them indicates low-diversity text. Trigrams memorize heavily duplicated text regardless
of quality, so each text is also scored with unigrams alone. These count distinct contexts rather than occurrences, so
duplicates do not affect them. A text is rejected as surprising if either score is too high, and as predictable only if
both are too low.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.arrays import HASH_MULTIPLIER, covered, is_duplicated, segment_sums
from neolake.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from neolake.llm.numbering import text_key
from neolake.llm.tasks import Arrays, text_struct_column, workspace
from neolake.llm.words import WORD_PATTERN, Words, window_hashes
from neolake.operators import lookup
from neolake.scratch import materialize

_IS_SYMBOL_BYTE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))
_REPEAT_WINDOW = 3

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_repeat_words long"

# Both columns are log10 perplexities: `surprise` under the full model, `plain_surprise` under unigrams only.
_SURPRISAL_SCHEMA = "surprise double, plain_surprise double"

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams.

    A language's bounds lie ``below`` and ``above`` standard deviations from the median log10 perplexity of its texts
    that pass the base checks. The standard deviation is estimated from the IQR, so that outliers do not widen the
    bounds. It is at least ``min_deviation``, so that a language with few or uniform texts rejects only gross outliers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 6.0
    above: float = 4.0
    min_deviation: float = 0.15


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics and a filter decision for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``base_failed``: whether the text fails the count-based checks.
    - ``kept``: whether it passes those checks and the perplexity bounds. If not, ``reason`` says why.
    - ``perplexity``: perplexity under ``model``, which by default is trained on all of ``docs``.
    - ``min_perplexity``, ``max_perplexity``: the bounds for the text's language.

    Null text is treated as empty and therefore fails. A null language gets its own bounds, and the bounds are null for
    a language whose texts all fail the base checks. IDs do not affect the result: duplicate rows are all counted and
    get the same output. Other columns are ignored.
    """
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    n_dup_lines = (
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines")
    )
    return _apply_quality_rules(
        docs, F.struct("doc_id", n_dup_lines), rules, model
    ).selectExpr(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "row.n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "reason IS NULL AS kept",
        "reason",
        "pow(10, surprise) AS perplexity",
        "pow(10, band.low) AS min_perplexity",
        "pow(10, band.high) AS max_perplexity",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all input columns."""
    join_keys = ["text_key", "lang"]
    assessed = _apply_quality_rules(docs, F.struct("lang"), rules, model)
    verdicts = materialize(
        assessed.groupBy(*join_keys).agg(
            F.max("reason").alias("reason"), F.count("*").alias("count")
        )
    )
    keyed = docs.select(
        text_key().alias("text_key"), "lang", F.struct("*").alias("row")
    )
    rejected = verdicts.filter("reason IS NOT NULL")
    return lookup(keyed, rejected, join_keys, "left_anti", counts=verdicts).select(
        "row.*"
    )


def _apply_quality_rules(
    docs: DataFrame, row: Column, rules: QualityRules, model: KneserNeyModel | None
) -> DataFrame:
    """Compute each text's metrics and rejection ``reason``, passing the ``row`` struct through."""
    metrics = text_struct_column("text", _compute_text_metrics, _METRICS_SCHEMA).alias(
        "measures"
    )
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    with workspace(docs.sparkSession) as scratch:
        if model:
            surprisals = model.score(_compute_surprisals, _SURPRISAL_SCHEMA, docs)
        else:
            surprisals = train_kneser_ney(docs, save=scratch.save).score(
                _compute_surprisals, _SURPRISAL_SCHEMA
            )
        keyed = docs.select(
            row.alias("row"), "lang", text_key().alias("text_key"), metrics
        )
        scored = lookup(
            scratch.save(keyed.select("row", "lang", "text_key", "measures.*")),
            surprisals,
            ["text_key"],
        )
        scored = materialize(scored.withColumn("base_failed", is_short | is_repetitive))

    bounds = materialize(
        scored.groupBy("lang").agg(
            _surprisal_bounds("surprise", rules).alias("band"),
            _surprisal_bounds("plain_surprise", rules).alias("plain_band"),
            F.count("*").alias("count"),
        )
    )
    reason = (
        F.when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(
            F.expr("surprise > band.high OR plain_surprise > plain_band.high"),
            "surprising",
        )
        .when(
            F.expr("surprise < band.low AND plain_surprise < plain_band.low"),
            "predictable",
        )
    )
    return lookup(scored, bounds, ["lang"], counts=bounds).withColumn("reason", reason)


def _surprisal_bounds(surprisal_col: str, rules: QualityRules) -> Column:
    # Rounding leaves a few thousand distinct values, so exact quartiles need little memory at any corpus size.
    quartiles = F.percentile(
        F.when(~F.col("base_failed"), F.round(surprisal_col, 3)), [0.25, 0.5, 0.75]
    )
    stddev = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(rules.min_deviation)
    )
    low = quartiles[1] - rules.below * stddev
    high = quartiles[1] + rules.above * stddev
    return F.struct(low.alias("low"), high.alias("high"))


def _compute_surprisals(by_order: list[np.ndarray], offsets: np.ndarray) -> Arrays:
    unigram_probs, _, trigram_probs = by_order
    return {
        "surprise": -segment_sums(np.log10(trigram_probs), offsets) / np.diff(offsets),
        "plain_surprise": -segment_sums(np.log10(unigram_probs), offsets)
        / np.diff(offsets),
    }


def _compute_text_metrics(texts: pa.Array) -> Arrays:
    words = Words(texts)
    hashes = words.hashes()
    rows, starts = words.windows(_REPEAT_WINDOW)
    is_repeated = is_duplicated(
        window_hashes(hashes, range(_REPEAT_WINDOW))[starts] + rows * HASH_MULTIPLIER
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            words.classify_bytes(_IS_UTF8_START_BYTE) & words.in_word,
            words.byte_offsets,
        ),
        "n_symbols": segment_sums(
            words.classify_bytes(_IS_SYMBOL_BYTE), words.byte_offsets
        ),
        "n_repeat_words": segment_sums(
            covered(starts[is_repeated], _REPEAT_WINDOW, len(words)), words.offsets
        ),
    }
