import numpy as np
import pytest

from tests.llm.corpora import (
    reference_components,
    collect_results,
    with_conflicting_columns,
)
from txnscore.llm.embeddings import NNDescentConfig, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def make_test_vectors():
    """Generate random vectors, 60 near-duplicates and two clusters that saturate a neighbour list."""
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 24))
    source_indices = np.r_[np.arange(60), np.full(150, 100), np.full(12, 101)]
    near_duplicates = vectors[source_indices] + 0.2 * rng.standard_normal(
        (len(source_indices), 24)
    )
    return rng.permutation(
        np.vstack([vectors, near_duplicates, vectors[[0, 0, 100, 200]]])
    )


def brute_force_links(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)


def run_vector_search(spark, labelled_vectors, descent):
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled_vectors)]
    rows += [*rows[:1], (None, [1.0, 2.0], 0)]
    vectors = with_conflicting_columns(spark, SCHEMA, rows)
    return collect_results(near_duplicate_vectors(vectors, descent=descent), "vec_id")


def test_links_have_high_recall_and_no_false_positives(spark):
    vectors = make_test_vectors()
    adjacency = brute_force_links(vectors)
    rows = run_vector_search(
        spark,
        [(v.tolist(), 0) for v in vectors],
        NNDescentConfig(block=16, projections=3),
    )
    link_counts = np.array([row["n_links"] for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all() and link_counts.max() > 100
    assert link_counts.sum() / adjacency.sum() >= rows[0]["audited_recall"] >= 0.98

    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert all(
        components[row["component_id"]] == components[row["vec_id"]] for row in rows
    )
    assert sum(row["kept"] for row in rows) == pytest.approx(
        len(set(components.values())), abs=3
    )


@pytest.mark.parametrize(
    "descent",
    [NNDescentConfig(), NNDescentConfig(block=8)],
    ids=["one tile", "many tiles"],
)
def test_single_link_merges_two_saturated_clusters(spark, descent):
    # Two tight clusters 50 degrees apart, connected only by the last two vectors, one from each.
    angles = np.radians(np.r_[np.linspace(0, 1, 50), np.linspace(50, 51, 50), 16, 35])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = run_vector_search(spark, [(v.tolist(), 0) for v in vectors], descent)
    assert [(row["component_id"], row["kept"]) for row in rows] == [
        (0, n == 0) for n in range(102)
    ]
    assert [row["n_links"] for row in rows] == brute_force_links(vectors).sum(
        axis=1
    ).tolist()


def test_invalid_vectors_and_different_labels_are_not_linked(spark):
    linked = [
        ([1.0, 2.0], 0),
        ([1.0, 2.0], 0),
        ([1e300, 2.1e300], 0),
        ([1e-300, 1.9e-300], 0),
    ]
    unlinked = [([1.0, 2.0], 1), ([-1.0, -2.0], 0), ([1.0, 2.0, 0.0], 0)]
    invalid = [
        (v, 0) for v in (None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INFINITY])
    ]
    rows = run_vector_search(
        spark,
        linked + unlinked + (invalid + [([1.0, 2.0], None)]) * 2,
        NNDescentConfig(),
    )
    expected = [(3, 0, n == 0) if n < 4 else (0, n, True) for n in range(21)]
    assert [
        (row["n_links"], row["component_id"], row["kept"]) for row in rows
    ] == expected


def test_empty_input_produces_no_groups(spark):
    assert run_vector_search(spark, [], NNDescentConfig()) == []
