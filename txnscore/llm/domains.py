"""A naive Bayes classifier that gives each document a posterior over domains.

A text's features are its distinct words plus one bucketed repetition feature. Discriminative
features get their own weights; all others are pooled, so that their noise can't accumulate over
a long text. Fitting and scoring are DataFrame operations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    size,
    transform,
    xxhash64,
)

from txnscore.functions.values import total
from txnscore.llm.tables import stored
from txnscore.llm.text import split_words
from txnscore.plans.skew import repartition_small_scan

MAX_DOMAINS = 64

_MIN_CHI_SQUARE = 20.0
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors, and log-likelihoods for each selected ``feature`` and for the rest."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    listed: DataFrame
    unlisted: tuple[float, ...]


def fit_domains(
    texts: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 50_000,
) -> DomainModel:
    """Fit a model on ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``domain``).

    Samples at most ``max_examples`` labels by hash and selects at most ``max_features`` features.
    Both limits bound the size of a broadcast. Null labels and labels without a matching text are
    ignored, and duplicate labels count once. With no training examples, the model has no domains.
    """
    distinct_labels = (
        labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    sample = distinct_labels.orderBy(xxhash64("doc_id"), "doc_id", "domain").limit(
        max_examples
    )
    labelled = repartition_small_scan(texts.select("doc_id", "text")).join(
        broadcast(sample), "doc_id"
    )
    examples = stored(_with_features(labelled, "domain"))
    domain_stats = sorted(
        examples.groupBy("domain")
        .agg(F.count("*"), F.sum("n_features"))
        .take(MAX_DOMAINS + 1)
    )
    if len(domain_stats) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains")
    if not domain_stats:
        return DomainModel(
            (), (), examples.selectExpr("0L AS feature", "array(0D) AS weights"), ()
        )
    domains, doc_counts, feature_totals = zip(*domain_stats)

    counts = array(*(count_if(col("domain") == domain) for domain in domains))
    feature_counts = (
        examples.select("domain", explode("features").alias("word"))
        .groupBy(xxhash64("word").alias("feature"))
        .agg(counts.alias("counts"), F.count("*").alias("seen"))
    )
    domain_shares = [n_features / sum(feature_totals) for n_features in feature_totals]
    candidates = feature_counts.withColumn("evidence", _chi_square(domain_shares))
    candidates = candidates.filter(col("evidence") >= _MIN_CHI_SQUARE)
    selected_features = stored(
        candidates.orderBy(desc("evidence"), "feature").limit(max_features)
    )

    count_cols = [col("counts")[index] for index in range(len(domains))]
    weights = (
        log((count + _PSEUDO_COUNT * share) / n_features)
        for count, share, n_features in zip(count_cols, domain_shares, feature_totals)
    )
    selected_totals = selected_features.agg(*map(total, count_cols)).first()
    return DomainModel(
        domains,
        tuple(math.log(count / sum(doc_counts)) for count in doc_counts),
        selected_features.select("feature", array(*weights).alias("weights")),
        tuple(
            math.log((n - n_selected + 1) / (n + 1))
            for n, n_selected in zip(feature_totals, selected_totals)
        ),
    )


def domain_posteriors(texts: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_tokens`` and ``posteriors``, in ``model.domains`` order, per distinct ``doc_id``.

    Tokens are whitespace-separated words; a null text has none.
    """
    features = _with_features(repartition_small_scan(texts), "doc_id").select(
        "doc_id", "n_tokens", explode_outer("features").alias("word")
    )
    weighted = features.join(
        broadcast(model.listed), expr("xxhash64(word) = feature"), "left"
    )
    scores = (
        prior + F.sum(coalesce(col("weights")[index], lit(default_weight)))
        for index, (prior, default_weight) in enumerate(
            zip(model.priors, model.unlisted)
        )
    )
    scored = weighted.groupBy("doc_id", "n_tokens").agg(
        array(*scores).cast("array<double>").alias("scores")
    )
    odds = transform("scores", lambda score: exp(score - array_max("scores")))
    normalizer = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return scored.withColumn("odds", odds).select(
        "doc_id",
        "n_tokens",
        transform("odds", lambda x: x / normalizer).alias("posteriors"),
    )


def _with_features(texts: DataFrame, key: str) -> DataFrame:
    tokenized = texts.select(key, split_words(col("text"), r"\s+").alias("words"))
    word_sets = tokenized.select(
        key,
        size("words").cast("long").alias("n_tokens"),
        array_distinct("words").alias("set"),
    )
    repetition = floor(log2((col("n_tokens") + 1) / (size("set") + 1)))
    # The space prevents this feature from colliding with any word.
    repetition_feature = concat(
        lit("repetition "), least(repetition, lit(3)).cast("string")
    )
    featurized = word_sets.select(
        key, "n_tokens", array_append("set", repetition_feature).alias("features")
    )
    return featurized.withColumn("n_features", size("features"))


def _chi_square(domain_shares: list[float]) -> Column:
    """Compute chi-square for a feature's ``counts`` against each domain's share of all features."""
    expected_counts = [col("seen") * share for share in domain_shares]
    return sum(
        (col("counts")[i] - expected) ** 2 / expected
        for i, expected in enumerate(expected_counts)
    )
