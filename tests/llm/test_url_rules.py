"""Test sweep-line URL rule matching against brute force. All hosts are synthetic."""

import random

from neolake.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tests.builders import make_df
from tests.compare import values
from tests.llm.corpus import PAGES, table

RULE_COLUMNS = {"host": "string", "path": "string", "verdict": "string"}


def rule_table(spark, rules):
    return make_df(
        spark, RULE_COLUMNS, [dict(zip(RULE_COLUMNS, rule)) for rule in rules]
    )


def test_deeply_nested_rules_match_brute_force_across_many_ranges(spark, spread_out):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/"[: rng.randrange(9)] and "/" + "".join(
            rng.choices("x/\U0010ffff", k=rng.randrange(4))
        )

    def find_longest_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "neither")

    rules = [(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(80)]
    urls = [generate_host_and_path() for _ in range(400)] + [("a.a", "/x")] * 200
    pages = table(
        spark,
        PAGES,
        enumerate(f"http://{host.replace('b', 'B')}{path}?q=/x" for host, path in urls),
    )
    result_df = apply_url_rules(pages, rule_table(spark, rules), default="neither")
    assert values(result_df) == [
        (n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)
    ]


def test_handles_edge_case_rules_and_rows(spark):
    pages = table(
        spark,
        PAGES,
        [(None, "x://a.invalid"), (1, None), (1, None), (2, "x://notinvalid/")],
    )
    rules = [
        ("INVALID", None, BLOCK),
        ("invalid", "", ALLOW),
        (None, "/", BLOCK),
        ("notinvalid", "/", None),
    ]
    unmatched = [(1, None, ALLOW), (1, None, ALLOW), (2, None, ALLOW)]
    actual = values(
        apply_url_rules(pages, rule_table(spark, rules)), "page_id", "rule", "verdict"
    )
    assert actual == [(None, "invalid", BLOCK), *unmatched]


def test_applies_default_verdict_without_rules(spark):
    result_df = apply_url_rules(
        table(spark, PAGES, [(1, "x://a.invalid/b")]),
        rule_table(spark, []),
        default=BLOCK,
    )
    assert values(result_df) == [(1, "a.invalid", "/b", None, BLOCK)]
