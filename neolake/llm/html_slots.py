"""Extract a page's article by scoring its slots. A slot is a container element together with the text it holds."""

from collections import Counter
from collections.abc import Collection, Container, Mapping
from itertools import accumulate

from neolake.llm.html_pages import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    ParsedPage,
)

_LANDMARK_TAGS = ("article", "main")

# Score multiplier, applied once if a slot is inside a landmark and once if it contains the page title.
_CUE_FACTOR = 4

# An element with at least this fraction of all prose may be a page wrapper, regardless of its class or id.
_WRAPPER_SHARE = 2 / 3

# Blocks with less than this fraction of their text outside links are treated as menus.
_MIN_PROSE_SHARE = 0.3


def assign_blocks_to_slots(page: ParsedPage) -> list[tuple[TextBlock, Element]]:
    """Return a (block, slot) pair for each non-boilerplate block."""
    slots = _map_elements_to_slots(page)
    return [
        (block, slots[block.element]) for block in page.blocks if block.element in slots
    ]


def extract_article_text(
    page: ParsedPage, template_tokens: Container[int], mean_prose: Mapping[int, float]
) -> str:
    """Return the page's article text, one block per line.

    ``template_tokens`` identifies the host template's fixed text, and ``mean_prose`` gives the mean length of the
    remaining prose in each slot. The article is built around the slot with the most prose, combining this page with
    the host mean. Without a template, only this page is considered.
    """
    slots = _map_elements_to_slots(page)
    candidate_blocks = [
        block
        for block in page.blocks
        if block.element in slots and block.token not in template_tokens
    ]
    prose_lengths = Counter()
    for block in candidate_blocks:
        prose_lengths[slots[block.element]] += block.prose
    title = next(
        (
            block.element
            for block in reversed(candidate_blocks)
            if block.element.tag == "h1"
        ),
        None,
    )
    landmarks = _find_nearest_landmarks(slots, title)

    def score_slot(slot: Element) -> tuple[float, bool]:
        n_cues = (landmarks[slot] is not None) + (slot is slots.get(title))
        return (
            prose_lengths[slot] + mean_prose.get(slot.role, 0)
        ) * _CUE_FACTOR**n_cues, slot.tag == "article"

    best_slot = max(slots, key=score_slot)
    in_article_tag = (
        landmarks[best_slot] is not None and landmarks[best_slot].tag == "article"
    )
    parts = (
        [landmarks[best_slot]]
        if in_article_tag
        else _find_article_parts(best_slot, slots)
    )
    article_span = page.blocks[
        min(part.first_block for part in parts) : max(part.end_block for part in parts)
    ]
    blocks = [block for block in article_span if block.element in slots]
    content_blocks = [block for block in blocks if block.token not in template_tokens]
    # An article repeated on every page of a host looks like template text, so fall back to the unfiltered blocks.
    return _join_content_blocks(
        blocks if in_article_tag and not content_blocks else content_blocks
    )


def _find_nearest_landmarks(
    elements: Collection[Element], title: Element | None
) -> dict[Element | None, Element | None]:
    """Map each element to its nearest <article> or <main>. If a tag repeats, skip those without the title as teasers."""
    tag_counts = Counter(element.tag for element in elements)
    title_ancestors = _get_ancestors(title)
    landmarks = {None: None}
    for element in elements:
        is_landmark = element.tag in _LANDMARK_TAGS and (
            tag_counts[element.tag] == 1 or element in title_ancestors
        )
        landmarks[element] = element if is_landmark else landmarks[element.parent]
    return landmarks


def _map_elements_to_slots(page: ParsedPage) -> dict[Element, Element]:
    """Map each non-boilerplate element to its slot, in document order."""
    boilerplate, slots = _find_boilerplate(page), {}
    for element in page.elements:
        if element not in boilerplate:
            is_slot = element.tag in CONTAINER_TAGS and not _is_paragraph(page, element)
            slots[element] = element if is_slot else slots[element.parent]
    return slots


def _is_paragraph(page: ParsedPage, container: Element) -> bool:
    """Return whether a container wraps a single block and either has no class or id, or holds the text directly."""
    if container.end_block - container.first_block != 1 or container.tag in (
        "body",
        *_LANDMARK_TAGS,
    ):
        return False
    return (
        not container.named or page.blocks[container.first_block].element is container
    )


def _find_boilerplate(page: ParsedPage) -> set[Element]:
    """Return definite and suspected boilerplate elements, including their descendants.

    If that excludes every landmark and title, a form or a class like "sidebar-layout" may be wrapping the whole page.
    In that case, keep the suspected elements that enclose the first landmark or title and hold most of the prose.
    """
    definite = _get_descendants(
        page, {element for element in page.elements if element.furniture}
    )
    suspected = {element for element in page.elements if element.suspect}
    excluded = _get_descendants(page, definite | suspected)
    cues = [
        element
        for element in page.elements
        if element.tag in ("h1", *_LANDMARK_TAGS) and element not in definite
    ]
    if not cues or not excluded.issuperset(cues):
        return excluded
    prose_cumsum = [
        0,
        *accumulate(
            0 if block.element in definite else block.prose for block in page.blocks
        ),
    ]
    wrappers = {
        element
        for element in _get_ancestors(min(cues, key=lambda cue: cue.tag == "h1"))
        if prose_cumsum[element.end_block] - prose_cumsum[element.first_block]
        >= _WRAPPER_SHARE * prose_cumsum[-1]
    }
    return _get_descendants(page, definite | (suspected - wrappers))


def _find_article_parts(slot: Element, elements: Collection[Element]) -> list[Element]:
    """Return the slot, any other parts of a multi-part article, and the title if it directly precedes them."""
    while slot.tag == "section" and slot.parent.tag == "section":
        slot = slot.parent
    parts = [
        element
        for element in elements
        if element.role == slot.role
        or (element.tag == slot.tag == "section" and element.parent is slot.parent)
    ]
    title_range = range((slot.parent or slot).first_block, parts[-1].end_block)
    return (
        parts
        + [
            element
            for element in elements
            if element.tag == "h1" and element.first_block in title_range
        ][-1:]
    )


def _join_content_blocks(blocks: list[TextBlock]) -> str:
    """Join the blocks' text with newlines, dropping menus: blocks and roles with high link density."""
    prose_margin = Counter()
    for block in blocks:
        prose_margin[block.element.role] += block.prose - _MIN_PROSE_SHARE * len(
            block.text
        )

    def is_menu(block: TextBlock) -> bool:
        if block.element.tag == "p" or block.element.tag in HEADING_TAGS:
            return block.n_links > 1 and block.prose < _MIN_PROSE_SHARE * len(
                block.text
            )
        return prose_margin[block.element.role] < 0

    return "\n".join(block.text for block in blocks if not is_menu(block))


def _get_descendants(page: ParsedPage, roots: set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _get_ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors
