"""Test SuperMinHash against its definition and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np

from neolake.llm.arrays import sizes_to_offsets, splitmix64
from neolake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from neolake.llm.superminhash import generate_random_draws, compute_signatures
from neolake.llm.union_find import find_roots
from neolake.scratch import Workspace
from tests.builders import make_df
from tests.compare import values
from tests.llm.corpus import documents, replace_words, prose, split_words


def brute_force_groups(texts):
    shingles = {
        doc_id: set(zip(*[split_words(text)[n:] for n in range(5)]))
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(group)) for doc_id, group in groups.items())


def test_early_termination_matches_full_permutation_signatures():
    size = 12
    offsets = sizes_to_offsets(np.array([1, 0, 2, 5, 60]))
    elements = splitmix64(np.arange(offsets[-1]))
    expected = np.full((5, size), size << 32)
    for index, set_id in enumerate(np.repeat(np.arange(5), np.diff(offsets))):
        permutation = list(range(size))
        for rank in range(size):
            (fraction,), (swap,) = generate_random_draws(
                elements[index : index + 1], rank, size
            )
            permutation[rank], permutation[swap] = permutation[swap], permutation[rank]
            expected[set_id, permutation[rank]] = min(
                expected[set_id, permutation[rank]], (rank << 32) + fraction
            )
    assert (compute_signatures(elements, offsets, size) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = splitmix64(np.arange(1000 * 40)).reshape(1000, 40)
    left, right = (
        compute_signatures(part.ravel(), np.arange(1001) * 30, 128)
        for part in (pairs[:, :30], pairs[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_groups_match_brute_force_across_many_blocks(spark, spread_out):
    rng = random.Random(1)
    base = prose("base", 150)
    chain = prose("chain", 400)
    passage = prose("passage", 100)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randrange(6)), mark=f"x{n}-")
        for n in range(150)
    ]
    texts += [replace_words(chain, *range(0, 60 * n, 10)) for n in range(7)]
    texts += [f"{passage} {prose(n, rng.randrange(5, 40))}" for n in range(60)]
    texts += [prose(1000 + n, 80) for n in range(30)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = group_near_duplicates(
        documents(spark, texts_by_id.items()), block_bytes=20_000
    )
    assert values(groups_df, "doc_id", "component_id") == brute_force_groups(
        texts_by_id
    )


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = [f"w{n}" for n in range(105)]
    similar_80 = " ".join(words[:84])
    base = " ".join(words[:104])
    similar_79 = " ".join(words[21:104])
    rows = [
        (1, base),
        (2, similar_80),
        (3, similar_79),
        (3, similar_79),
        (None, base),
        (4, None),
        (5, ""),
        (6, "Hi"),
        (7, "hi"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 4, 5, 6)
    ]


def test_union_find_resolves_shuffled_chain_and_star_graphs(spark, spread_out):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(900, 999)]]
    edges_df = make_df(
        spark,
        {"node": "bigint", "parent": "bigint"},
        [{"node": max(e), "parent": min(e)} for e in edges],
    )
    with Workspace(spark) as workspace:
        actual = values(find_roots(edges_df, workspace))
    assert actual == [(node, 0) for node in range(1, 300)] + [
        (node, 900) for node in range(901, 1000)
    ]
