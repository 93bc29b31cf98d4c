import re

import pytest

from tests.llm.corpora import ASCII_LOWER, documents, prose, collect_results
from tests.support import physical_plan, rows_of, shuffled_columns, table
from txnscore.llm.decontamination import find_contamination
from txnscore.plans import skew

QUESTION = prose(1, 30)
WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, " ".join(WORDS[5:18])),
    (2, "Élan vital"),
    (3, "solo"),
    (4, "la " * 20),
    (5, "five words and no more"),
    (None, "an item without id"),
    (6, "?!"),
    (7, None),
]
TEXTS = [
    f"{prose(2, 40)} {QUESTION.upper()}, {prose(3, 40)}",
    " ".join(WORDS[:12]),
    "\n".join(WORDS[17:]),
    " ".join(reversed(WORDS)),
    " ".join(WORDS[:12] + ["gap"] + WORDS[9:21]),
    "Élan-VITAL but not élan vital",
    "solo " + prose(4, 19),
    "solo " + prose(4, 20),
    "la " * 12,
    "la " * 300,
    "words and no more; five words and no",
    "AN ITEM WITHOUT ID",
    f"{prose(5, 60_000)} five words and no more",
    "",
    "...",
    None,
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def searched_plainly(text):
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        size = min(13, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hits),
        sorted(matched_ids - {None}),
        0 < len(words) <= 20 * len(hits),
    )


def run_contamination_search(spark, texts, items):
    benchmark = table(spark, "item_id long, text string", *items)
    rows = collect_results(find_contamination(documents(spark, texts), benchmark))
    assert all(row["n_hit"] == len(row["hit_words"]) for row in rows)
    return [
        (row["n_words"], row["hit_words"], row["items"], row["contaminated"])
        for row in rows
    ]


def test_hits_match_brute_force(spark):
    assert run_contamination_search(spark, TEXTS, BENCHMARK_ITEMS) == list(
        map(searched_plainly, TEXTS)
    )


def test_hits_match_brute_force_without_broadcast(spark, large_table_routes):
    assert run_contamination_search(spark, TEXTS[:12], BENCHMARK_ITEMS) == list(
        map(searched_plainly, TEXTS[:12])
    )


def test_empty_tables(spark):
    assert run_contamination_search(spark, ["two words"], []) == [(2, [], [], False)]
    assert run_contamination_search(spark, [], BENCHMARK_ITEMS) == []


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 25, 0], ids=["all_small", "many_shingles", "many_windows"]
)
def test_edge_case_rows_with_each_join_strategy(
    spark, large_table_routes, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    valid_rows = [
        (1, "solo, then five words and no more", "a"),
        (2, f"solo {QUESTION}", "b"),
        (3, "la " * 12 + "x " + "la " * 14, None),
        (4, "five words and no less", "c"),
        (5, "", "d"),
        (6, None, "e"),
    ]
    dropped_rows = [
        (None, QUESTION, "f"),
        (1, "an item without id", "g"),
        (2, None, "h"),
        valid_rows[2],
    ]
    docs = table(
        spark, "doc_id long, text string, words string", *valid_rows, *dropped_rows
    )
    result = find_contamination(
        docs, table(spark, "item_id long, text string", *BENCHMARK_ITEMS)
    )
    columns = (*docs.columns, "n_words", "hit_words", "items", "contaminated")
    assert rows_of(result, *columns) == [
        (*row, *searched_plainly(row[1])) for row in valid_rows
    ]


def test_document_text_is_not_shuffled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    benchmark = table(spark, "item_id long, text string", *BENCHMARK_ITEMS)
    docs = table(spark, "doc_id long, text string", *enumerate(TEXTS[:3]))
    result = find_contamination(docs, benchmark).drop("text")
    shuffled = {name.removeprefix("_extract_") for name in shuffled_columns(result)}
    assert "doc" in shuffled and not shuffled & {"row", "text", "words", "passage"}
    # Without a single codegen stage, a document's words would be copied for every shingle.
    (stage,) = set(re.findall(r"(\S+) Generate", physical_plan(result)))
    assert stage.startswith("*")
