import numpy as np
import pytest

from tests.llm.corpora import documents, replace_random_words, prose, collect_results
from txnscore.llm import buckets, repeats
from txnscore.llm.repeats import remove_repeats
from txnscore.llm.suffix_sort import common_prefix_lengths, multikey_quicksort

PASSAGE = prose(0, 60)
TEXTS = [
    f"{prose(1, 30)} {PASSAGE} {prose(2, 30)}",
    *(
        f"{prose(n, n % 7)}|{PASSAGE[n % 50 :]}|{prose(-n, n % 5, 'xyz')}"
        for n in range(100, 250)
    ),
    *(replace_random_words(prose(3, 300), seed, 6) for seed in range(8)),
    f"#{PASSAGE[10:109]}#",
    f"#{PASSAGE[10:110]}!",
    prose(4, 40)[:70],
    prose(4, 40)[70:140],
    prose(4, 40)[:140],
    "a" * 100,
    "a" * 3000,
    "tick tock " * 200,
    "\0" * 150 + "x" + "\0" * 150,
    *(f"{affix}{prose(5, 40, 'éàü')}{affix}" for affix in "ñǱò"),
    prose(6, 400, "ab"),
    "",
    None,
]


def brute_force_remove_repeats(texts, length):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        results.append(
            (len(data), spans, np.frombuffer(data, np.uint8)[~removed].tobytes())
        )
    return results


def assert_matches_brute_force(spark, texts, length):
    rows = collect_results(remove_repeats(documents(spark, texts), length))
    actual = [(row["n_bytes"], row["removed_spans"], row["kept_bytes"]) for row in rows]
    assert actual == brute_force_remove_repeats(texts, length)
    for text, row in zip(texts, rows):
        assert row["n_removed"] == row["n_bytes"] - len(row["kept_bytes"])
        assert row["text"] == (
            None if text is None else row["kept_bytes"].decode(errors="replace")
        )


@pytest.mark.parametrize("length", [100, 16])
def test_removed_bytes_match_brute_force(spark, length):
    long_text = prose(7, 30_000)
    assert_matches_brute_force(
        spark, [*TEXTS, long_text + long_text[130_000:132_000] + PASSAGE], length
    )


def test_hot_anchors_are_compared_across_many_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_BUCKET", 25)
    monkeypatch.setattr(buckets, "FAN_OUT", 16)
    assert_matches_brute_force(spark, TEXTS, 100)


@pytest.mark.parametrize("texts", [[], ["short", None]])
def test_empty_input_and_texts_shorter_than_window(spark, texts):
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize("count, width", [(0, 9), (1, 9), (500, 3), (3000, 21)])
def test_multikey_quicksort_orders_rows_lexicographically(count, width):
    rows = (
        np.random.default_rng(0)
        .choice([0, 255], (count, width), p=[0.9, 0.1])
        .astype(np.uint8)
    )
    ordered = rows[multikey_quicksort(rows)]
    assert ordered.tolist() == sorted(rows.tolist())
    for prefix_len, row, prev_row in zip(
        common_prefix_lengths(ordered)[1:], ordered[1:], ordered
    ):
        assert (row[:prefix_len] == prev_row[:prefix_len]).all()
        assert prefix_len == width or row[prefix_len] != prev_row[prefix_len]
