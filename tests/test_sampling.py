"""Tests that splits and folds have exact sizes and depend only on customers, labels and seed."""

import math
from collections import Counter

import pytest

from tests.support import rows_of, table
from txnscore.operators import sampling


def labelled(spark, good, bad):
    rows = ((f"c{i:04d}", int(i >= good)) for i in range(good + bad))
    return table(spark, "customer_id string, is_high_risk int", *rows)


def held_out(split_df):
    return rows_of(split_df.filter("subset = 'test'"), "customer_id", "is_high_risk")


@pytest.mark.parametrize(
    ("good", "bad", "expected"),
    [
        (73, 28, {0: 15, 1: 6}),
        (2, 9, {0: 1, 1: 2}),
        (6, 0, {0: 2}),
        (0, 1, {1: 1}),
        (0, 0, {}),
    ],
)
def test_stratified_split_allocates_by_largest_remainder(spark, good, bad, expected):
    split_df = sampling.with_train_test_split(labelled(spark, good, bad))
    assert Counter(label for _, label in held_out(split_df)) == expected


def test_singleton_class_disables_stratification(spark):
    df = labelled(spark, 10, 1)
    assert len(held_out(sampling.with_train_test_split(df))) == 3
    weights = set(rows_of(sampling.with_class_weights(df).drop("customer_id")))
    assert weights == {(0, 10, 0.55, False), (1, 1, 5.5, False)}


def test_split_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    df = labelled(spark, 700, 300)
    test_rows = held_out(sampling.with_train_test_split(df))
    assert (
        len(set(test_rows) & set(held_out(sampling.with_train_test_split(df, seed=1))))
        < 70
    )
    assert min(Counter(customer_id[:3] for customer_id, _ in test_rows).values()) >= 10
    monkeypatch.setattr(sampling, "ROWS_PER_HASH_RANGE", 10)
    assert held_out(sampling.with_train_test_split(df.repartition(7))) == test_rows


@pytest.mark.parametrize(("good", "bad"), [(100, 31), (5, 5), (4, 1), (1, 1)])
def test_fold_sizes_differ_by_at_most_one(spark, good, bad):
    assignments = rows_of(
        sampling.with_folds(labelled(spark, good, bad)), "is_high_risk", "fold"
    )
    assert len(assignments) == good + bad
    for labels in ({0}, {1}, {0, 1}):
        folds = [fold for label, fold in assignments if label in labels]
        sizes = [folds.count(fold) for fold in range(3)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(folds)
