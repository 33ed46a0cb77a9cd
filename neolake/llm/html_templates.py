"""Extract the main text of web pages using equivalence-class template inference (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a site's template occur equally often on each page of the host, so tokens with the
same occurrence vector form an *equivalence class*. A class is *valid* if its tokens always appear in the same order
and its occurrences nest properly with those of the other classes. The nested valid classes form the template. Its text
is boilerplate, and the text in its slots is content.

Each vector is stored as a sum of page hashes. This allows partial aggregation, so no task collects all pages of a host.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.llm.html_pages import read_page
from neolake.llm.html_slots import assign_blocks_to_slots, extract_article_text
from neolake.llm.tasks import Arrays, map_texts, workspace
from neolake.operators import lookup
from neolake.scratch import Workspace, materialize


@dataclass(frozen=True)
class SupportThresholds:
    """Thresholds for including an equivalence class in a template.

    A class must appear on at least ``min_pages`` distinct pages and ``min_share`` of its host's pages, and may be
    invalid on at most a fraction ``max_faults`` of its pages. This caps the template size at ``1 / min_share`` times
    the host's mean token count per page.
    """

    min_pages: int = 4
    min_share: float = 0.1
    max_faults: float = 0.1


class _TokenPosition(NamedTuple):
    """A token's position within its equivalence class."""

    n_pages: int
    size: int
    class_id: int
    index: int


def extract_main_text(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null pages and pages without an article produce an empty string. Pages with no host, or whose host has too few
    pages for a template, are processed using only their own markup. Pages are deduplicated for template inference.
    Null and duplicate ids do not affect the result. Other columns are ignored.
    """
    templates = infer_templates(pages, support)
    input_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        _url_host(),
        F.make_valid_utf8("html").alias("text"),
    )
    joined_df = lookup(
        input_df.filter("host != ''"),
        templates.drop("classes"),
        ["host"],
        counts=templates,
    )
    all_pages = joined_df.unionByName(
        input_df.filter("host = ''"), allowMissingColumns=True
    )
    return map_texts(
        all_pages, _extract_text_batch, "page_id long, url string, text string"
    )


def infer_templates(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Infer a template for each ``host`` and return it with the host's row ``count``.

    ``classes`` lists the valid classes, each with its ordered ``tokens`` and the ``parent_id`` of its enclosing
    class. ``fixed_text`` lists their text tokens. ``slots`` maps each of their containers to its mean length of
    non-template prose. All three are null for a host without a template.
    """
    host_pages = pages.select(
        _url_host(), F.make_valid_utf8("html").alias("text")
    ).filter("host != ''")
    with workspace(pages.sparkSession) as scratch:
        schema = "host string, tokens array<long>, slots array<long>, prose array<int>"
        tokenized = map_texts(host_pages, _tokenize_pages, schema).withColumn(
            "page", F.xxhash64("tokens")
        )
        tokenized = scratch.save(tokenized.dropDuplicates(["host", "page"]))
        hosts = scratch.save(tokenized.groupBy("host").count())
        tokens = scratch.save(_find_frequent_tokens(tokenized, hosts, support, scratch))
        classes = scratch.save(
            _filter_valid_classes(
                _build_equivalence_classes(tokens), tokenized, hosts, support, scratch
            )
        )

        class_structs = F.sort_array(
            F.collect_list(F.struct("class_id", "parent_id", "n_pages", "tokens"))
        )
        fixed_text = F.filter(F.flatten(F.collect_list("tokens")), _is_text_token)
        templates = classes.groupBy("host").agg(
            class_structs.alias("classes"), fixed_text.alias("fixed_text")
        )
        slots = _compute_slot_mean_prose(
            tokens.join(classes, ["host", "class_id"], "left_semi")
        )
        return materialize(
            host_pages.groupBy("host")
            .count()
            .join(templates, "host", "left")
            .join(slots, "host", "left")
        )


def _url_host() -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit("")
    ).alias("host")


def _is_text_token(token: Column) -> Column:
    return token % 2 == 1


def _tokenize_pages(pages: pa.RecordBatch) -> Arrays:
    """Tokenize each page. Text tokens carry their slot and prose length; slot tokens carry their own id and total."""
    tokenized = {"host": pages["host"], "tokens": [], "slots": [], "prose": []}
    for page in map(read_page, pages["text"].to_pylist()):
        slots, prose_lengths = {}, Counter()
        for block, slot in assign_blocks_to_slots(page):
            for token in (block.token, slot.role):
                slots[token] = slot.role
                prose_lengths[token] += block.prose
        tokenized["tokens"].append(page.tokens)
        tokenized["slots"].append([slots.get(token) for token in page.tokens])
        # Only a token's first occurrence is non-null, so counting non-null values gives its page count.
        pending_lengths = {token: prose_lengths[token] for token in page.tokens}
        tokenized["prose"].append(
            [pending_lengths.pop(token, None) for token in page.tokens]
        )
    return tokenized


def _find_frequent_tokens(
    tokenized: DataFrame,
    hosts: DataFrame,
    support: SupportThresholds,
    scratch: Workspace,
) -> DataFrame:
    """Return tokens that meet the support thresholds on their host. ``class_id`` is a hash of the occurrence vector."""
    occurrences = tokenized.selectExpr(
        "host", "page", "posexplode(arrays_zip(tokens, slots, prose)) AS (place, at)"
    )
    token_stats = occurrences.groupBy("host", F.col("at.tokens").alias("token")).agg(
        F.xxhash64(
            F.sum(F.shiftright("page", 36)),
            F.sum(F.col("page") % (1 << 27)),
            F.count("*"),
        ).alias("class_id"),
        F.count("at.prose").alias("n_pages"),
        F.count("*").alias("n_occurrences"),
        F.sum(F.when(F.isnotnull("at.prose"), F.col("place"))).alias("first_places"),
        F.max("at.slots").alias("slot"),
        F.sum("at.prose").alias("prose"),
    )
    candidates = scratch.save(token_stats.filter(F.col("n_pages") >= support.min_pages))
    is_frequent = F.col("n_pages") >= support.min_share * F.col("count")
    return lookup(candidates, hosts, ["host"], counts=hosts).filter(is_frequent)


def _build_equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Group tokens into ordered classes. Drop text-only classes, as text that recurs without its own tag is content."""
    ordered_tokens = F.sort_array(F.collect_list(F.struct("first_places", "token")))[
        "token"
    ]
    classes = tokens.groupBy("host", "class_id", "n_pages").agg(
        ordered_tokens.alias("tokens")
    )
    return classes.filter(~F.forall("tokens", _is_text_token))


def _filter_valid_classes(
    classes: DataFrame,
    tokenized: DataFrame,
    hosts: DataFrame,
    support: SupportThresholds,
    scratch: Workspace,
) -> DataFrame:
    """Keep classes that are ordered and nested on nearly all their pages, and add their most common ``parent_id``."""
    host_classes = scratch.save(
        classes.groupBy("host").agg(
            F.expr("collect_list(struct(class_id, n_pages, tokens)) classes")
        )
    )
    pages = lookup(
        tokenized.select("host", "tokens"), host_classes, ["host"], "inner", hosts
    )
    schema = "host string, class_id long, parent_id long, n_sound long, n_faults long"
    nesting_counts = (
        pages.mapInArrow(_check_nesting, schema)
        .groupBy("host", "class_id", "parent_id")
        .sum()
    )
    class_stats = nesting_counts.groupBy("host", "class_id").agg(
        F.max(F.struct("sum(n_sound)", "parent_id"))["parent_id"].alias("parent_id"),
        F.sum("sum(n_faults)").alias("n_faults"),
    )
    is_valid = F.col("n_faults") <= support.max_faults * F.col("n_pages")
    return classes.join(class_stats, ["host", "class_id"]).filter(is_valid)


def _check_nesting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages that pass and fail the order and nesting checks for each class and parent."""
    schema = pa.schema(
        {"host": pa.string()}
        | dict.fromkeys(["class_id", "parent_id", "n_sound", "n_faults"], "int64")
    )
    for pages in batches:
        positions, page_counts = {}, Counter()
        for host, tokens, classes in zip(
            pages["host"].to_pylist(), pages["tokens"], pages["classes"]
        ):
            if host not in positions:
                positions[host] = {
                    token: _TokenPosition(
                        entry["n_pages"], len(entry["tokens"]), entry["class_id"], index
                    )
                    for entry in classes.as_py()
                    for index, token in enumerate(entry["tokens"])
                }
            parents, invalid = _parse_class_nesting(
                filter(
                    None, map(positions[host].get, tokens.values.to_numpy().tolist())
                )
            )
            page_counts.update(
                (host, class_id, parents.get(class_id), class_id in invalid)
                for class_id in {*parents, *invalid}
            )
        rows = [
            (*key, 0 if is_invalid else n, n if is_invalid else 0)
            for (*key, is_invalid), n in page_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _parse_class_nesting(
    positions: Iterator[_TokenPosition],
) -> tuple[dict[int, int | None], set[int]]:
    """Parse one page with a stack of open classes, returning each class's parent and the invalid class ids.

    A class is invalid if its tokens are out of order, or if it overlaps a class with more pages or tokens.
    """
    stack, parents, invalid = [], {}, set()
    for position in positions:
        if position.class_id in invalid:
            continue
        if position.index:
            previous = (*position[:3], position.index - 1)
            depth = stack.index(previous) if previous in stack else None
            if depth is None or max(stack[depth:]) > position:
                invalid.add(position.class_id)
                stack = [
                    entry for entry in stack if entry.class_id != position.class_id
                ]
                continue
            invalid.update(entry.class_id for entry in stack[depth + 1 :])
            del stack[depth:]
        else:
            parents.setdefault(position.class_id, stack[-1].class_id if stack else None)
        if position.index + 1 < position.size:
            stack.append(position)
    return parents, invalid | {unclosed.class_id for unclosed in stack}


def _compute_slot_mean_prose(template_tokens: DataFrame) -> DataFrame:
    """Build a per-host map from template containers to their mean prose length, excluding fixed template text."""
    is_slot = F.col("token") == F.col("slot")
    content_length = F.sum(F.when(is_slot, F.col("prose")).otherwise(-F.col("prose")))
    mean_length = content_length / F.sum(F.when(is_slot, F.col("n_occurrences")))
    slots = (
        template_tokens.groupBy("host", "slot")
        .agg(mean_length.alias("prose"))
        .filter("prose > 0")
    )
    return slots.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "prose"))).alias("slots")
    )


def _extract_text_batch(pages: pa.RecordBatch) -> Arrays:
    templates, texts = {}, []
    for i, (host, markup) in enumerate(
        zip(pages["host"].to_pylist(), pages["text"].to_pylist())
    ):
        if host not in templates:
            templates[host] = set(pages["fixed_text"][i].as_py() or ()), dict(
                pages["slots"][i].as_py() or ()
            )
        texts.append(extract_article_text(read_page(markup), *templates[host]))
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}
