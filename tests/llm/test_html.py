"""Test article text extraction from HTML pages. All sites and malformed markup are synthetic."""

import html

import pytest

from neolake.llm.html_pages import read_page
from neolake.llm.html_slots import extract_article_text
from neolake.llm.html_templates import infer_templates, extract_main_text
from tests.compare import values
from tests.llm.corpus import PAGES, prose, table

SINGLE_PAGES = {
    None: "",
    "just  text &amp; a < b": "just text & a < b",
    "<P>one\n\t<b>t</b>wo<br>three<p>&lt;p&gt; &#233;&euro;": "one two\nthree\n<p> é€",
    '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes': "yes",
    "<header>h</header><nav>n</nav><article></article><aside>a</aside><footer>f</footer>": "",
    '<article><h1>T</h1><p>a <button>b</button>c</p><div class="adBox">d</div><form>e</form><p>f': "T\na c\nf",
    '<main><p>a</p><p hidden>b</p><div id="comments"><article><p>a long reply</p></article></div></main>': "a",
    '<form><div class="has-sidebar"><article><p>a</p></article><div class="sidebar">b</div></div></form>': "a",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><blockquote>f</article>": "a\nb\nc\nd\ne\nf",
    '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul><p>a <a href="/b">b</a><p><a href="/c">c</a>': "a b\nc",
    "<div><h1>T</h1><section><p>a<p>b</section><section><p>longer<p>d</section></div>": "T\na\nb\nlonger\nd",
    '<div id="x"><div><p>a</p></div><div><p>longer</p></div></div><div id="y"><p>b</p></div>': "a\nlonger",
    '<div class="x"><p>first</p></div><h2>between</h2><div class="x"><p>the last</p></div>': "first\nbetween\nthe last",
    '<div class="sidebar-layout"><h1>Title</h1><p>text</p></div><div id="z"><p>c</p></div>': "Title\ntext",
    '<p>a <span class="ad"><span>b</span> c</span></p><pre>d <span class="comment"># e</span></pre>': "a\nd # e",
    '<div id="x"><h1>T</h1><p>text</p></div>'
    + "<article><p>a teaser</p></article>" * 2: "T\ntext",
    '<article><header><h1>T</h1></header><p>a<p><a href="/1">previous</a> | <a href="/3">next</a>': "T\na",
    '<div id="header"><h1>Site</h1></div><p>the text</p>': "the text",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<p class='cut": "deep",
}


def article(seed):
    """Generate a title and paragraphs. One paragraph is shared by a third of all articles."""
    shared_paragraphs = ["A sentence that authors like."] if seed % 3 == 0 else []
    paragraphs = [
        prose(100 * seed + n, 3 if seed == 5 else 40) for n in range(1 + seed % 4)
    ]
    return [f"Title {seed} <&>", *paragraphs, *shared_paragraphs]


def page_without_markup_hints(seed):
    """Build a page with no semantic markup and a boilerplate notice longer than many of the articles."""
    title, *paragraphs = map(html.escape, article(seed))
    replies = [
        f'<div class="r"><h4>Reader {n}</h4><p>{prose(-9 * seed - n, 25)}</p></div>'
        for n in range(seed % 5)
    ]
    return (
        f'<div class="k1"><p>{prose("notice", 90)}</p><p>All rights reserved.</p></div>'
        f'<div class="k2"><h1>{title}</h1><p>{"<p>".join(paragraphs)}</p><div>Tell your friends!</div></div>'
        f'<div class="k3">{"".join(replies)}</div><div class="k4"><p>Buy</p><p>{prose(seed, 8)}</p></div>'
    )


@pytest.mark.parametrize("markup", SINGLE_PAGES, ids=range(len(SINGLE_PAGES)))
def test_extracts_article_without_template(markup):
    assert extract_article_text(read_page(markup), set(), {}) == SINGLE_PAGES[markup]


def test_template_identifies_article_without_markup_hints(spark, spread_out):
    assert extract_article_text(
        read_page(page_without_markup_hints(5)), set(), {}
    ) != "\n".join(article(5))
    seeds = [*range(30), *[7] * 40]
    pages = [
        (seed, f"https://site.invalid/{seed}", page_without_markup_hints(seed))
        for seed in seeds
    ]
    mirrors = [
        (
            99,
            "https://mirror.invalid/",
            f"<nav>{n}</nav><article><p>the same</p></article>",
        )
        for n in range(5)
    ]
    edge_cases = [(None, None, "<p>no host"), (100, "https://site.invalid/", None)]
    expected = [(seed, "\n".join(article(seed))) for seed in sorted(seeds)]
    actual = values(
        extract_main_text(table(spark, PAGES, pages + mirrors + edge_cases)),
        "page_id",
        "text",
    )
    assert actual == [(None, "no host"), *expected, *[(99, "the same")] * 5, (100, "")]


def test_infers_nested_classes_and_excludes_inconsistently_ordered_class(spark):
    def make_page(seed):
        lists = "".join(
            f"<ul>{f'<li>{seed}</li>' * (1 + (seed + n) % 3)}</ul>"
            for n in range(1 + seed % 2)
        )
        headings = (
            ["<h2></h2>", "<h3></h3>"][:: 1 if seed % 2 else -1] if seed % 3 else []
        )
        return f"<main>{lists}{''.join(headings)}</main>"

    (template,) = infer_templates(
        table(spark, PAGES, [(n, "x://site.invalid", make_page(n)) for n in range(12)])
    ).collect()
    tags_by_role = {
        element.role: element.tag for element in read_page(make_page(1)).elements
    }
    class_tags = {
        token_class.class_id: tags_by_role[token_class.tokens[0]]
        for token_class in template.classes
    }
    parent_tags = {
        class_tags[token_class.class_id]: class_tags.get(token_class.parent_id)
        for token_class in template.classes
    }
    assert parent_tags == {"main": None, "ul": "main", "li": "ul"}
