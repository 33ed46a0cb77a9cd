"""URL allow and block rules, applied as a sort-merge range join using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, e.g. ``org.example.`` and ``org.example.www.``. Keys
that share a prefix form one interval in sort order, and any two such intervals are nested or disjoint. Rules and URLs
can therefore be sorted together and matched by a sweep that tracks the stack of open intervals. The first sweep finds
the rule hosts that match each URL, and the second finds the matching paths for each of those hosts. Neither side is
broadcast, and the sort spreads a hot host over many tasks to avoid skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.tasks import workspace
from neolake.operators import with_preceding
from neolake.scratch import Workspace, materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply ``rules`` (``host``, ``path``, ``verdict``) to each row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The host runs from the first ``://`` to the next
    ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule (host plus
    path) takes precedence; ties go to the longer host, then to block. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules with a null host or verdict are ignored, and a null path matches all paths. Duplicate
    rows and null ids are evaluated like any other row. Other columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    page = F.struct(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    ).alias("page")
    with workspace(pages.sparkSession) as scratch:
        ranked_rules = scratch.save(_rank_rules(rules))
        urls = scratch.save(
            pages.select(F.monotonically_increasing_id().alias("row_no"), page)
        )

        hosts = ranked_rules.selectExpr(
            "host_key AS prefix", "host_key AS value"
        ).distinct()
        host_matches = _match_prefixes(
            urls.withColumn("key", _host_key(F.col("page.host"))), hosts, scratch
        )
        probes = host_matches.select(
            "row_no", "page", F.explode_outer("stack").alias("host_key")
        )
        probes = probes.select("row_no", "page", _path_key("page.path").alias("key"))
        paths = ranked_rules.select(
            _path_key("path").alias("prefix"), F.col("rank").alias("value")
        )
        path_matches = _match_prefixes(probes, paths, scratch)

        best_matches = path_matches.groupBy("row_no", "page").agg(
            F.max(F.array_max("stack")).alias("best")
        )
        verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        return materialize(best_matches.select("page.*", "best.rule", verdict))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host_key`` and ``path``, adding a ``rank`` struct. Higher ranks take precedence."""
    valid_rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    rank = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
    )
    return valid_rules.groupBy(_host_key(F.col("host")).alias("host_key"), "path").agg(
        F.max(rank).alias("rank")
    )


def _match_prefixes(
    probes: DataFrame, prefixes: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return each probe with a ``stack`` of the ``value`` of every distinct ``prefix`` of its ``key``, shortest first.

    An interval's stack level is the number of intervals already open at its start. For each level, a running maximum
    finds the most recently opened interval, which matches the probe unless it has since closed.
    """
    low = F.col("prefix").cast("binary")
    interval = F.struct(
        low.alias("low"),
        F.concat(low, F.lit(_UPPER_BOUND_SENTINEL)).alias("high"),
        "value",
    )
    boundaries = prefixes.select(interval.alias("span")).selectExpr(
        "span", "stack(2, span.low, 1, span.high, -1) AS (key, step)"
    )
    with_levels = with_preceding(
        boundaries, [], ["key"], sums={"level": F.col("step")}, save=scratch.save
    )
    start_events = scratch.save(with_levels.filter("step = 1").drop("step"))
    n_levels = start_events.agg(F.zeroifnull(F.max("level"))).first()[0] + 1

    # Start events have a null row_no, so they sort before probes with the same key.
    events = start_events.unionByName(
        probes.withColumn("key", F.col("key").cast("binary")), allowMissingColumns=True
    )
    levels = {
        f"level_{level}": F.when(F.col("level") == level, F.col("span"))
        for level in range(n_levels)
    }
    with_spans = with_preceding(
        events, [], ["key", "row_no"], maxima=levels, save=scratch.save
    )
    open_spans = F.filter(F.array(*levels), lambda span: F.col("key") < span["high"])
    stack = F.transform(open_spans, lambda span: span["value"])
    return with_spans.filter("row_no IS NOT NULL").select(
        "row_no", "page", stack.alias("stack")
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path_col: str) -> Column:
    return F.concat("host_key", F.lit("/"), path_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
