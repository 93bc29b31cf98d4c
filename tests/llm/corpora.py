"""Small synthetic corpora and brute-force reference helpers."""

import random
import string

from tests.support import table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "salt",
    "count",
    "words",
    "size",
    "node",
    "key",
    "a.b",
)


def prose(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with up to ``n_edits`` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng.random(), 1)
    return " ".join(words)


def documents(spark, texts):
    """Build a DataFrame of the texts with ids 0, 1, ..., plus conflicting columns and invalid rows.

    The invalid rows are a duplicate of the first row, its id with null text, and a null-id row.
    """
    rows = list(enumerate(texts))
    if rows:
        rows += [rows[0], (0, None), (None, texts[0])]
    return with_conflicting_columns(spark, "doc_id long, text string", rows)


def with_conflicting_columns(spark, schema, rows):
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return table(
        spark,
        f"{schema}, {extra_fields}",
        *((*row, *CONFLICTING_COLUMNS) for row in rows),
    )


def collect_results(df, key="doc_id"):
    """Collect rows sorted by ``key``, asserting that the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(rows, key=lambda row: (row[key] is None, row[key]))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
