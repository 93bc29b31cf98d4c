from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    reference_components,
    prose,
    collect_results,
)
from txnscore.llm import jaccard
from txnscore.llm.jaccard import near_duplicate_groups
from txnscore.llm.skip_index import SkipIndex

WORDS = prose(0, 400).split()
LONG_TEXT = prose(1, 50_000)
TEXTS = [
    *(replace_random_words(prose(2, 120), seed, seed % 4) for seed in range(120)),
    *(" ".join(WORDS[start : start + 100]) for start in range(0, 30, 6)),
    *(" ".join(WORDS[200 : 200 + size]) for size in (19, 20, 23, 24)),
    *(f"{prose(3, 60)} {prose(seed, seed % 12)}" for seed in range(200, 240)),
    *(prose(seed, 6 + seed % 5, "a") for seed in range(30)),
    LONG_TEXT,
    replace_random_words(LONG_TEXT, 0, 100),
    "One\tTwo",
    " one \x0btwo\n",
    "one\xa0two",
    "É",
    "é",
    "la la la la",
    "la " * 50,
    "",
    " ",
    None,
    None,
]


def brute_force_join(texts, shingle_words, threshold_pct):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_words + 1, 1))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts} - {()}
        )
    edges = []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            edges.append((i, j))
    components = reference_components(range(len(shingle_sets)), edges)
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(shingle_sets))
    return [
        (len(shingles), components[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def assert_matches_brute_force(spark, texts, shingle_words, threshold_pct):
    rows = collect_results(
        near_duplicate_groups(
            documents(spark, texts), shingle_words, threshold_pct / 100
        )
    )
    actual = [(row["n_shingles"], row["component_id"], row["n_links"]) for row in rows]
    assert actual == brute_force_join(texts, shingle_words, threshold_pct)


def test_groups_and_link_counts_match_brute_force(spark):
    assert_matches_brute_force(spark, TEXTS, 4, 85)


def test_splitting_large_group_into_packs_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TOKENS_PER_PACK", 700)
    assert_matches_brute_force(spark, TEXTS, 5, 80)


@pytest.mark.parametrize("crowded_visits", [0, 300, 10**9], ids=["all", "some", "none"])
def test_groups_without_link_counts_match_brute_force_at_any_hot_token_threshold(
    spark, monkeypatch, crowded_visits
):
    monkeypatch.setattr(jaccard, "TOKENS_PER_PACK", 700)
    monkeypatch.setattr(jaccard, "CROWDED_VISITS", crowded_visits)
    grouped = near_duplicate_groups(documents(spark, TEXTS), 4, 0.85, count_links=False)
    assert "n_links" not in grouped.columns
    actual = [
        (row["n_shingles"], row["component_id"]) for row in collect_results(grouped)
    ]
    assert actual == [expected[:2] for expected in brute_force_join(TEXTS, 4, 85)]


@pytest.mark.parametrize("texts", [[], [None, "nothing alike", "at all"]])
def test_tables_without_near_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts, 5, 80)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(17, 20), Fraction(1)])
def test_skip_index_matches_brute_force_in_any_probe_order(threshold):
    rng = np.random.default_rng(0)
    base_masks = rng.random((5, 60)) < 0.5
    token_sets = [
        np.flatnonzero(base_masks[n // 40] ^ (rng.random(60) < 0.03))
        for n in range(200)
    ]
    probes = [(len(tokens) + int(rng.integers(3)), tokens) for tokens in token_sets]
    members = sorted(probes[::2], key=lambda member: member[0])
    sizes, member_sets = zip(*members)
    index = SkipIndex(member_sets, np.array(sizes), threshold)
    for size, tokens in probes + [probes[n] for n in rng.permutation(200)]:
        overlaps = [len(np.intersect1d(tokens, other)) for _, other in members]
        similarities = [
            Fraction(o, size + n - o) for o, (n, _) in zip(overlaps, members)
        ]
        expected = [
            i for i, similarity in enumerate(similarities) if similarity >= threshold
        ]
        assert index.similar(tokens, size).tolist() == expected
