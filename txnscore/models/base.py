"""The model interface used by the scoring jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class ModelUnavailableError(RuntimeError):
    """Raised when a model cannot be found or loaded."""


class RiskModel(ABC):
    """Base class for models that predict each row's probability of being high risk."""

    version: int | None = None

    @property
    @abstractmethod
    def feature_types(self) -> dict[str, str]:
        """Required feature names mapped to their type, ``double`` or ``string``."""

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Append ``risk_probability``. Implementations must handle nulls and unseen categories."""
