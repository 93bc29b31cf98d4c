"""Convert log-odds to probabilities, and probabilities to risk flags and credit scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    when,
)

MIN_SCORE = 300
MAX_SCORE = 850
RISK_THRESHOLD = 0.5


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def high_risk_flag(probability: Column) -> Column:
    """Return 1 if the probability is at least 0.5, otherwise 0. Null or NaN returns null."""
    return (nanvl(probability, lit(None)) >= RISK_THRESHOLD).cast("int")


def credit_score(
    probability: Column, min_score: int = MIN_SCORE, max_score: int = MAX_SCORE
) -> Column:
    """Map a risk probability linearly to a score, from ``max_score`` at 0 to ``min_score`` at 1.

    Probabilities are clamped to [0, 1] and scores are rounded half to even. Null or NaN returns
    null: ``greatest`` skips nulls, so without the check a missing value would get the best score.
    """
    clamped = least(greatest(probability, lit(0.0)), lit(1.0))
    score = rint(max_score - clamped * (max_score - min_score)).cast("int")
    return when(isnotnull(nanvl(probability, lit(None))), score)
