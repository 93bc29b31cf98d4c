"""Training data preparation, and trained classifiers bundled with their preprocessing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, xxhash64

from txnscore.models.base import RiskModel
from txnscore.operators.preprocessing import (
    VECTOR_COLUMN,
    Preprocessor,
    PreprocessorModel,
)
from txnscore.operators.sampling import balanced_class_weight, class_sizes
from txnscore.plans.concurrency import MAX_CONCURRENT_JOBS
from txnscore.plans.scratch import materialize
from txnscore.schema import TARGET

# A fit runs hundreds of small Spark jobs, so partitions should be neither too small nor too large.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 500_000
# No new fit starts while the running fits have this many rows cached per core.
CACHED_ROWS_PER_CORE = 500_000

Classifier = ProbabilisticClassificationModel


class TrainingSet:
    """Labelled customers prepared for training. By default, the preprocessor is fitted on them.

    ``vectors`` holds the preprocessor's output, the ``label`` and a class-balancing ``weight``. It
    is partitioned and sorted by customer key, so a seeded fit is reproducible regardless of the
    input's physical layout.
    """

    def __init__(
        self,
        customers: DataFrame,
        features: Sequence[str],
        preprocessor: PreprocessorModel | None = None,
    ):
        self.class_sizes = class_sizes(customers)
        self.rows = sum(self.class_sizes.values())
        if not self.rows:
            raise ValueError("There are no labelled customers to train on")
        self.preprocessor = preprocessor or Preprocessor(features).fit(customers)
        non_finite = [
            n.feature for n in self.preprocessor.numbers if not math.isfinite(n.spread)
        ]
        if non_finite:
            raise ValueError(
                f"These features hold infinite or overflowing values: {non_finite}"
            )
        # Declaring the number of classes in the label metadata avoids a scan on every fit.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": int(max(self.class_sizes)) + 1}
        }
        # A tree fit sorts its input three times, which is cheap if the rows are presorted.
        self._stored = materialize(
            self.preprocessor.transform(customers.orderBy("customer_id")).select(
                "customer_id",
                VECTOR_COLUMN,
                col(TARGET).cast("double").alias("label", metadata=metadata),
                balanced_class_weight(self.class_sizes).alias("weight"),
            )
        )
        self.vectors = _partition_and_sort_by_key(self._stored, self.rows)

    @property
    def fits_at_once(self) -> int:
        """The maximum number of concurrent fits for a training set of this size.

        Each fit caches its own copy of the data and reads it on every iteration. Too many large
        fits evict each other's caches to disk, making them slower than running sequentially.
        """
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return min(
            MAX_CONCURRENT_JOBS, math.ceil(cores * CACHED_ROWS_PER_CORE / self.rows)
        )

    def on_cores(self, cores: float) -> DataFrame:
        """Return ``vectors`` in at most ``cores`` partitions, unless ``MAX_TASK_ROWS`` needs more."""
        return _partition_and_sort_by_key(self._stored, self.rows, cores)

    def sample(self, max_rows: int | None, cores: float = math.inf) -> DataFrame:
        """Sample up to ``max_rows`` rows of ``on_cores`` by customer ID hash; None returns all."""
        if max_rows is None or max_rows >= self.rows:
            return self.on_cores(cores)
        sampled = self._stored.orderBy(xxhash64("customer_id"), "customer_id").limit(
            max_rows
        )
        return _partition_and_sort_by_key(materialize(sampled), max_rows, cores)


class TrainedModel(RiskModel):
    """A fitted preprocessor and classifier, saved as a standard Spark ML ``PipelineModel``."""

    def __init__(
        self,
        preprocessor: PreprocessorModel,
        classifier: Classifier,
        version: int | None = None,
    ):
        self.preprocessor = preprocessor
        self.classifier = classifier
        self.version = version

    @property
    def feature_types(self) -> dict[str, str]:
        numeric_types = dict.fromkeys(self.preprocessor.numeric_inputs, "double")
        return numeric_types | dict.fromkeys(self.preprocessor.text_inputs, "string")

    def with_probability(self, df: DataFrame) -> DataFrame:
        vectors = self.preprocessor.transform(df)
        return with_risk_probability(vectors, self.classifier).drop(VECTOR_COLUMN)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        PipelineModel([self.preprocessor, self.classifier]).save(str(path))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> TrainedModel:
        """Load a saved model, which includes everything needed for scoring."""
        preprocessor, classifier = (
            PipelineModel.read().session(spark).load(str(path)).stages
        )
        return cls(preprocessor, classifier, version)


def with_risk_probability(vectors: DataFrame, classifier: Classifier) -> DataFrame:
    """Append ``risk_probability``, the classifier's probability of class 1."""
    predictions = classifier.transform(vectors)
    probability_col = classifier.getProbabilityCol()
    # A random forest trained only on class 0 outputs no probability for class 1.
    risk = coalesce(get(vector_to_array(probability_col), 1), lit(0.0))
    return predictions.withColumn("risk_probability", risk).drop(probability_col)


def _partition_and_sort_by_key(
    vectors: DataFrame, row_count: int, max_cores: float = math.inf
) -> DataFrame:
    cores = min(max_cores, vectors.sparkSession.sparkContext.defaultParallelism)
    num_partitions = max(
        min(cores, math.ceil(row_count / MIN_TASK_ROWS)),
        math.ceil(row_count / MAX_TASK_ROWS),
    )
    partitioned = (
        vectors.repartition(num_partitions, "customer_id")
        if num_partitions > 1
        else vectors.coalesce(1)
    )
    return partitioned.sortWithinPartitions("customer_id")
