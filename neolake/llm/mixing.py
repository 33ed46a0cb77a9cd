"""Resample sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's target word count, entropy balancing picks those that minimize the
relative entropy to sampling every document once. The dual problem is convex and has one variable per source, its
exponential *tilt*: a document's sampling rate is ``exp(tilt * size)``, capped at the maximum number of copies. Newton's
method solves for all tilts at once, with one aggregation per iteration. Rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.tasks import workspace
from neolake.llm.words import WORD_PATTERN
from neolake.operators import join_on, lookup, with_preceding
from neolake.scratch import Workspace, materialize, materialize_counting

_ROW_KEY = ["doc_id", "source", "text_hash"]
_MAX_SOLVER_ITERATIONS = 100


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_copies`` of each document.

    ``length_power`` is the power applied to document size in the sampling rate's exponent. At 1, as few documents as
    possible change their rate, so long documents are dropped or repeated first. At 0, all documents in a source have
    the same rate.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    ranked = with_preceding(sources, [], ["is_null", "source"], sums={"rank": F.lit(1)})
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute a copy count for each row of ``docs`` (``doc_id``, ``source``, ``text``), given a ``weight`` per source.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's word count in the
    mix), ``rate`` and ``copies``. If a source cannot fill its quota, the shortfall is redistributed among the others by
    weight. Sources without a positive weight get a target of zero. A text with no words does not count against the
    budget and is included once. Null sources and null IDs are treated as regular values. Rows with the same ID, source
    and text are all counted and get the same copy count. Ties are broken by hash, so the result is deterministic. Other
    columns are ignored.
    """
    exploded = _build_mix_plan(docs, weights, mixture).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    copy_counts = (
        _build_mix_plan(docs, weights, mixture)
        .filter("copies > 0")
        .select(*_ROW_KEY, "copies")
    )
    rows = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    sampled = join_on(rows, copy_counts, _ROW_KEY, "inner")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words.alias("size")
    )
    with workspace(docs.sparkSession) as work:
        rows = work.save(
            doc_sizes.groupBy(*_ROW_KEY, "size").agg(F.count("*").alias("n_rows"))
        )
        histogram = work.save(
            rows.groupBy("source", "size").agg(
                F.expr("sum(size * n_rows) AS words"), F.count("*").alias("count")
            )
        )
        sources = _solve_tilts(
            histogram, _targets(histogram, weights, mixture, work), mixture, work
        )
        tilts = sources.select("source", "source_no", "source_size", "target", "tilt")
        with_rates = lookup(rows, tilts, ["source"], counts=sources).withColumns(
            {
                "rate": _sampling_rate(mixture),
                "words": F.col("size") * F.col("n_rows"),
                "lot": F.xxhash64(*_ROW_KEY, F.lit(mixture.seed)),
            }
        )
        return materialize(
            _correct_rounding_error(
                _round_systematically(with_rates, work), sources, work
            )
        )


def _targets(
    histogram: DataFrame, weights: DataFrame, mixture: MixtureConfig, work: Workspace
) -> DataFrame:
    """Compute target word counts by water-filling: equal words per unit weight, capped at each source's capacity.

    Sources saturate in order of capacity per unit weight. Assuming that a prefix of this order is saturated gives a
    candidate water level for the remaining sources. The true level is the maximum over all prefixes.
    """
    length_factor = F.when(F.col("size") > 0, _length_factor(mixture))
    totals = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum("count").alias("count"),
        F.min(length_factor).alias("least_lever"),
        F.try_divide(F.sum(length_factor * F.col("words")), F.sum("words")).alias(
            "mean_lever"
        ),
        F.max(length_factor).alias("greatest_lever"),
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = F.when(
        F.isnotnull("weight"), F.col("source_size") * mixture.max_copies
    ).otherwise(0)
    sources = join_on(totals, positive_weights, ["source"]).withColumns(
        {"supply": cap, "lasts": cap / F.col("weight")}
    )
    sums = {
        "source_no": F.lit(1),
        "supply_before": F.col("supply"),
        "weight_before": F.col("weight"),
    }
    ranked = work.save(
        with_preceding(sources, [], ["lasts", "source"], sums=sums, save=work.save)
    )

    total_words, total_weight = ranked.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    levels = F.try_divide(
        total_words * mixture.share - F.col("supply_before"),
        total_weight - F.col("weight_before"),
    )
    water_level = ranked.agg(F.zeroifnull(F.max(levels))).first()[0]
    return ranked.withColumn(
        "target", F.least(F.col("supply").cast("double"), water_level * F.col("weight"))
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, mixture: MixtureConfig, work: Workspace
) -> DataFrame:
    """Add the ``tilt`` at which each source's dual gradient (expected word count minus target) is zero.

    Newton steps use the log of the expected word count, which is nearly linear in the tilt. The root stays bracketed:
    a step that would leave the bracket falls back to the geometric mean of its bounds.
    """
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = [log_ratio / F.col("least_lever"), log_ratio / F.col("greatest_lever")]
    initial_tilt = (
        F.when(F.col("target") <= 0, -math.inf)
        .when(F.col("target") >= F.col("supply"), math.inf)
        .otherwise(log_ratio / F.col("mean_lever"))
    )
    state = work.save(
        sources.withColumns(
            {"tilt": initial_tilt, "low": F.least(*bounds), "high": F.greatest(*bounds)}
        )
    )

    expected = F.col("words") * _sampling_rate(mixture)
    curvature = F.when(
        _sampling_rate(mixture) < mixture.max_copies, expected * _length_factor(mixture)
    )
    state_updates = {
        "solved": F.expr("abs(expected - target) <= greatest(0.5, 1e-9 * target)"),
        "low": F.expr("IF(expected < target, tilt, low)"),
        "high": F.expr("IF(expected > target, tilt, high)"),
        "newton": F.expr(
            "tilt - try_divide(ln(try_divide(expected, target)) * expected, curvature)"
        ),
    }
    next_tilt = F.expr(
        "CASE WHEN solved THEN tilt WHEN newton > low AND newton < high THEN newton"
        " ELSE sign(low) * sqrt(low * high) END"
    )
    for _ in range(_MAX_SOLVER_ITERATIONS):
        # The histogram has one row per source and size, so even the largest source is not a hot key.
        joined = join_on(histogram, state.select("source", "tilt"), ["source"])
        moments = joined.groupBy("source").agg(
            F.sum(expected).alias("expected"), F.sum(curvature).alias("curvature")
        )
        next_state = (
            join_on(state, moments, ["source"])
            .withColumns(state_updates)
            .withColumn("tilt", next_tilt)
        )
        state, n_unconverged = materialize_counting(
            next_state.drop("expected", "curvature"), "NOT solved", work.save
        )
        if not n_unconverged:
            return state
    raise ArithmeticError(
        f"The tilts of {n_unconverged} sources have not converged in {_MAX_SOLVER_ITERATIONS} steps"
    )


def _length_factor(mixture: MixtureConfig) -> Column:
    return F.pow("size", F.lit(mixture.length_power))


def _sampling_rate(mixture: MixtureConfig) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * _length_factor(mixture)), F.lit(float(mixture.max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(1.0)


def _round_systematically(with_rates: DataFrame, work: Workspace) -> DataFrame:
    """Apply systematic rounding: round up where a source's running sum of fractional parts crosses a half-integer.

    The sum is ordered by size, so rounding errors cancel out among documents of similar size. It uses decimal
    arithmetic so that the result does not depend on partitioning.
    """
    fractions = work.save(
        with_rates.withColumn(
            "fraction", F.expr("CAST(rate - floor(rate) AS decimal(10, 9))")
        )
    )
    sums = {"before": F.col("fraction")}
    cumulative = with_preceding(
        fractions, ["source_no"], ["size", "lot"], sums=sums, save=work.save
    )
    return work.save(
        cumulative.withColumn(
            "up", F.expr("round(before + fraction) > round(before)")
        ).drop("before")
    )


def _correct_rounding_error(
    rounded: DataFrame, sources: DataFrame, work: Workspace
) -> DataFrame:
    """Flip the most marginal rounding decisions while that moves a source closer to its target, then add ``copies``."""
    gap = F.expr("any_value(target) - sum(words * (floor(rate) + int(up))) AS gap")
    with_gap = lookup(
        rounded,
        work.save(rounded.groupBy("source_no").agg(gap)),
        ["source_no"],
        counts=sources,
    )
    reduces_gap = F.expr("fraction > 0 AND up = (gap < 0) AND words < 2 * abs(gap)")
    candidates = with_gap.filter(reduces_gap).withColumn(
        "certainty", F.expr("IF(up, fraction, 1 - fraction)")
    )
    sums = {"before": F.col("words")}
    cumulative = with_preceding(
        candidates, ["source_no"], ["certainty", "lot"], sums=sums, save=work.save
    )
    adjusted = cumulative.withColumn(
        "up", F.expr("up != (before + words / 2 < abs(gap))")
    )
    combined = with_gap.filter(~reduces_gap).unionByName(
        adjusted.drop("certainty", "before")
    )
    return combined.withColumn("copies", F.expr("int(floor(rate)) + int(up)"))
