"""Builders for small corpora with edge cases. All texts, including malformed and offensive ones, are synthetic."""

import random
import re
import string
from itertools import accumulate, product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_df, to_arrow

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
TABLES = {
    "documents": DOCUMENTS,
    "pages": PAGES,
    "benchmark": BENCHMARK,
    "labels": LABELS,
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count size weight group rank kept score reason rate copies host path rule seed start words tokens text_hash"
    " n_words component_id shard slot _range"
).split()

_VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go hu ké lo mü na pe ri so".split(), repeat=3)
]
_ZIPF = list(accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1)))
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words):
    """Generate text by sampling words independently from a Zipf distribution."""
    return " ".join(
        random.Random(seed).choices(_VOCABULARY, cum_weights=_ZIPF, k=n_words)
    )


def replace_words(text, *positions, mark="x"):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def table(spark, columns, rows):
    """Create a DataFrame from null-padded tuples, adding columns that collide with the operators' internal names."""
    df = make_df(spark, columns, [dict(zip(columns, row)) for row in rows])
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def documents(spark, rows):
    return table(spark, DOCUMENTS, rows)


def write_corpus(folder, **tables):
    """Write all corpus tables as Parquet from tuples. Tables that are not provided are written empty."""
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(to_arrow(columns, rows), f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb(folder, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def write_edge_case_corpus(folder):
    """Write a corpus of null, blank, tiny, huge, repetitive and duplicate texts with unusual whitespace and Unicode."""
    base = prose("base", 120)
    passage = prose("passage", 60)
    texts = [
        *[None, None, "", " \t\n\x0b\x0c\r ", "one", "ONE", "one two three"],
        *["Één\u00a0twee \U0001f6f0 \x00 \x1c", "ÉÉN"],
        *[
            base,
            base,
            base.upper(),
            replace_words(base, 60),
            replace_words(base, 60, 119),
            base.replace(" ", "\n\t"),
        ],
        *[f"{prose(n, 70)} {passage}\n{prose(-n, n)}" for n in range(1, 6)],
        *[
            f"{passage} {passage}",
            "same " * 200,
            "same " * 13,
            "a line\na line\n\n \n \na line \n#*$%&|<>!",
        ],
        *[prose("long", 30_000), "w" * 100_000, "w" * 100_000 + "!"],
        *[prose(100 + n, 50 + 7 * n) for n in range(30)],
    ]
    langs = ["en", "en", None, "de"]
    sources = ["a", "a", "B", None, "é", "", "a"]
    docs = [
        (7 * n % 61 - 5, text, langs[n % 4], sources[n % 7], None)
        for n, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "no scheme",
        "http://ORG/",
        "x://a.Example.org/es/?q#f",
        "http://a.org",
        "://com/de/\n",
        "h://",
    ]
    markup = [
        None,
        "",
        "plain <b>text",
        f"<article><p>{base}",
        "<",
        "<p>&#0;&#xD800;&#" + "9" * 5000,
        "<div>" * 5000,
    ]
    return write_corpus(
        folder,
        documents=docs,
        pages=[(n, url, html) for n, (url, html) in enumerate(product(urls, markup))],
        benchmark=[(1, passage), (1, passage), (2, None), (None, ""), (3, "one")],
        labels=[(doc[0], None, [0, 1, None][n % 3]) for n, doc in enumerate(docs[::2])],
    )
