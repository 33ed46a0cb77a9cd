"""Parse an HTML page into text blocks and the tokens used for template inference.

The parser runs in linear time and tolerates unclosed and unmatched tags, truncated pages and plain text.
A token is a hash of a tag or a whole text block together with its *role*, the element path from the root.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# HTML tag groups: containers that can hold an article, headings, other content blocks, and void elements.
CONTAINER_TAGS = frozenset("article body center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure form li ol p pre summary table th tr"
    " ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, ARIA roles and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _CONTENT_BLOCK_TAGS | _BOILERPLATE_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|category|tag)[-_]\S+|(?:article|entry|post)[-_]+header"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d{3,}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A structural element spanning the page's blocks from ``first_block`` to ``end_block`` (exclusive).

    ``furniture`` marks definite boilerplate, based on tag, ARIA role or visibility. ``suspect`` marks likely
    boilerplate: forms, and elements whose class or id contains a boilerplate keyword.
    """

    tag: str
    role: int
    parent: "Element | None" = None
    furniture: bool = False
    suspect: bool = False
    named: bool = False
    first_block: int = 0
    end_block: int = 0
    unnamed_children: int = 0


@dataclass(slots=True)
class TextBlock:
    """A block of text, such as a paragraph or heading. ``prose`` is the number of characters outside links."""

    text: str
    prose: int
    n_links: int
    element: Element
    token: int


@dataclass(slots=True)
class ParsedPage:
    """A page's elements (parents first), blocks and tokens in document order. Text tokens are odd, tag tokens even."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def read_page(markup: str | None) -> ParsedPage:
    """Parse an HTML page, treating null as empty."""
    markup = markup or ""
    parser, offset = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > offset:
            parser.add_text(markup[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(markup[offset:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._current = Element("body", 0)
        self._page = ParsedPage([self._current])
        self._open = Counter()
        self._pieces: list[str] = []
        self._interrupted: list[tuple[list[str], list[int]]] = []
        self._in_link = False
        self._link_lengths: list[int] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._in_link:
            self._link_lengths[-1] += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._link_lengths.append(0)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._push(self._element(tag, attributes))
        elif tag not in _VOID_TAGS and tag != "html" and not attributes.endswith("/"):
            # Other inline elements matter only if their text is excluded. In <pre>, classes are just syntax highlighting.
            element = self._element(tag, attributes)
            if (
                element.furniture
                or (element.suspect and not self._open["pre"])
                or self._open[tag]
            ):
                self._push(element)

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> ParsedPage:
        while self._current.parent:
            self._pop()
        self._end_block()
        self._current.end_block = len(self._page.blocks)
        return self._page

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._current
        is_article_header = tag == "header" and self._open["article"] > 0
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS and not is_article_header
        ) or tag in _WIDGET_TAGS
        is_suspect, name = tag == "form", ""
        if attributes and tag != "body":
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
            is_hidden = (
                "hidden" in attrs
                or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
            )
            is_boilerplate = (
                is_boilerplate or is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
            )
            name_words = _NAME_WORD_PATTERN.findall(
                _IGNORED_NAME_PATTERN.sub("", class_and_id)
            )
            is_suspect = is_suspect or not _BOILERPLATE_NAMES.isdisjoint(
                map(str.lower, name_words)
            )
            name = _SERIAL_NUMBER_PATTERN.sub("", "".join(class_and_id.split()[:1]))
        # Containers without a class or id get distinct roles from their position among siblings.
        is_unnamed_container = tag in CONTAINER_TAGS and not name
        parent.unnamed_children += is_unnamed_container
        role = _hash_token(
            f"{tag} {parent.unnamed_children if is_unnamed_container else name}",
            parent.role,
        )
        return Element(
            tag,
            role,
            parent,
            is_boilerplate,
            is_suspect,
            bool(name),
            len(self._page.blocks),
        )

    def _push(self, element: Element) -> None:
        if element.tag not in _BLOCK_TAGS:
            # Save the enclosing block's state so it can resume after the inline element.
            self._interrupted.append((self._pieces, self._link_lengths))
            self._pieces, self._link_lengths = [], [0]
        self._current = element
        self._open[element.tag] += 1
        self._page.elements.append(element)
        self._page.tokens.append(element.role)

    def _pop(self) -> Element:
        self._end_block()
        element, self._current = self._current, self._current.parent
        element.end_block = len(self._page.blocks)
        self._open[element.tag] -= 1
        self._page.tokens.append(element.role + 2)
        if element.tag not in _BLOCK_TAGS:
            self._pieces, self._link_lengths = self._interrupted.pop()
        return element

    def _end_block(self) -> None:
        if not self._pieces:
            return
        # Unlike str.split, bytes.split only splits on ASCII whitespace, as HTML does.
        text = b" ".join("".join(self._pieces).encode().split()).decode()
        if text.strip():
            token = _hash_token(text, self._current.role) + 1
            prose_length = max(len(text) - sum(self._link_lengths), 0)
            n_links = sum(map(bool, self._link_lengths))
            self._page.blocks.append(
                TextBlock(text, prose_length, n_links, self._current, token)
            )
            self._page.tokens.append(token)
        self._pieces, self._link_lengths = [], [0]


def _hash_token(text: str, role: int) -> int:
    """Return a positive 63-bit hash with the two low bits reserved to distinguish start tags, text and end tags."""
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 3 << 2
