"""Resample a corpus to target domain weights using soft domain assignments.

A document with t tokens and posteriors p, sampled at rate r, adds r * t * p[d] expected tokens to
domain d. Finding the rates that bring these totals closest to the targets is a least-squares
problem with one bounded variable per document. It is solved by distributed projected gradient
descent: each iteration is one aggregation, and only the domain totals are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    when,
    xxhash64,
)

from txnscore.functions.values import named, total
from txnscore.llm.domains import DomainModel, domain_posteriors
from txnscore.llm.tables import (
    pack_input_columns,
    deduplicate_by_id,
    unpack_input_columns,
    stored,
)
from txnscore.llm.text import index_range

_LOG = logging.getLogger(__name__)

# Each iteration evaluates all step sizes in one pass. The first can never increase the loss.
_STEP_SIZES = (1.0, 4.0, 32.0, 256.0)
_ITERATIONS_PER_CHECKPOINT = 8


def mix_to_targets(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``n_tokens``, ``posteriors``, sampling ``rate`` and sampled ``copies``.

    The target size is ``token_share`` times the corpus token count, split across domains by
    ``weights``. None makes it just large enough for all tokens of the highest-weighted domain.
    A domain without a weight has a target of 0. Weights for domains unknown to the model are
    ignored; if none remain, all documents get the same rate. If rates from 0 to ``max_rate``
    can't reach the targets, the error is minimised and a warning is logged.

    ``copies`` is the rate stochastically rounded by a hash of the id and ``seed``, so its mean
    equals the rate. Null and empty texts have no tokens and rate 0; others are not truncated. Ids
    are deduplicated by ``deduplicate_by_id``. Empty input returns an empty result.
    """
    base_rate = 1.0 if token_share is None else token_share
    if min([base_rate, max_rate, *weights.values()]) < 0:
        raise ValueError("Weights, token_share and max_rate can't be negative")
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    initial_rate = when(col("n_tokens") > 0, float(min(base_rate, max_rate))).otherwise(
        0.0
    )
    doc_rates = stored(
        domain_posteriors(texts, model).withColumn("rate", initial_rate), texts.count()
    )
    target_weights = [weights.get(domain, 0.0) for domain in model.domains]
    if any(target_weights):
        if token_share is None:
            (available_tokens,) = _expected_tokens(
                doc_rates, [lit(1.0)], len(target_weights)
            )
            top_domain_share = available_tokens[np.argmax(target_weights)] / max(
                available_tokens.sum(), 1
            )
            token_share = top_domain_share * sum(target_weights) / max(target_weights)
        doc_rates = fit_rates(
            doc_rates,
            [token_share * w / sum(target_weights) for w in target_weights],
            max_rate,
        )

    uniform_noise = (
        shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id"), 12) / 2**52
    )
    domains = lit(list(model.domains)).cast("array<string>")
    return unpack_input_columns(
        pack_input_columns(docs, doc_id=named(id_col)).join(doc_rates, "doc_id"),
        n_tokens=col("n_tokens"),
        posteriors=map_from_arrays(domains, "posteriors"),
        rate=col("rate"),
        copies=floor(col("rate") + uniform_noise),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of ``mix_to_targets`` ``copies`` times, adding a ``copy`` index."""
    return mixed.withColumn("copy", explode(index_range(col("copies"))))


def fit_rates(
    doc_rates: DataFrame,
    targets: Sequence[float],
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Optimise ``rate`` in a materialized table that also has ``n_tokens`` and ``posteriors``.

    ``targets`` are per-domain token totals as fractions of the corpus. Each squared error is
    divided by the domain's available tokens, and steps are taken per token, which makes a step
    size of 1 safe for any corpus. Stops when no step reduces the square root of that loss by
    ``tolerance``.
    """
    num_domains = len(targets)
    available_tokens, totals = _expected_tokens(
        doc_rates, [lit(1.0), col("rate")], num_domains
    )
    if not (corpus_tokens := available_tokens.sum()):
        return doc_rates
    target_tokens = corpus_tokens * np.asarray(targets)
    scale = 1 / np.maximum(available_tokens, tolerance * corpus_tokens)

    def compute_loss(token_totals: np.ndarray) -> np.ndarray:
        return np.sqrt((token_totals - target_tokens) ** 2 @ scale / corpus_tokens)

    for iteration in range(1, max_iterations + 1):
        residuals = (totals - target_tokens) * scale
        gradient = sum(
            col("posteriors")[d] * float(residual)
            for d, residual in enumerate(residuals)
        )
        trial_rates = [
            _clamp_rate(col("rate") - step * gradient, max_rate) for step in _STEP_SIZES
        ]
        trial_totals = _expected_tokens(doc_rates, trial_rates, num_domains)
        best = compute_loss(trial_totals).argmin()
        improvement = compute_loss(totals) - compute_loss(trial_totals[best])
        doc_rates = doc_rates.withColumn("rate", trial_rates[best])
        totals = trial_totals[best]
        if improvement < tolerance:
            break
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            doc_rates = stored(doc_rates)
    if abs(totals - target_tokens).max() > 0.01 * corpus_tokens:
        _LOG.warning(
            "The mix reaches %s tokens per domain, not %s",
            totals.round(),
            target_tokens.round(),
        )
    return doc_rates


def _clamp_rate(rate: Column, max_rate: float) -> Column:
    upper_bound = when(col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
    return least(greatest(rate, lit(0.0)), upper_bound)


def _expected_tokens(
    doc_rates: DataFrame, rates: Sequence[Column], num_domains: int
) -> np.ndarray:
    """Return expected token totals, with one row per rate expression and one column per domain."""
    weighted = doc_rates.select(
        "posteriors", array(*(rate * col("n_tokens") for rate in rates)).alias("tokens")
    )
    sums = (
        total(col("tokens")[trial] * col("posteriors")[domain])
        for trial in range(len(rates))
        for domain in range(num_domains)
    )
    return np.array(weighted.agg(*sums).first(), float).reshape(len(rates), num_domains)
