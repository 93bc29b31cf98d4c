"""Transform feature columns into numeric model input.

Numeric and boolean features are median-imputed and standardized; text features are mode-imputed
and one-hot encoded. MLlib's built-in stages would approximate the median and scale by the sample
standard deviation, so the statistics are fitted here, in a single persistable Spark ML stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from txnscore.functions.values import (
    as_double,
    mean,
    most_frequent,
    named,
    quoted,
    clamp_to_finite,
    spread,
)
from txnscore.operators.profiling import value_counts
from txnscore.plans.codebook import CodeBook
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.quantiles import exact_quantiles
from txnscore.plans.ranking import with_exclusive_running_sum
from txnscore.plans.scratch import materialize
from txnscore.plans.shapes import create_local_table
from txnscore.schema import numeric_columns, require_columns, text_columns
from txnscore.sources.stages import TableModel

VECTOR_COLUMN = "features"

_HALF = Fraction(1, 2)


class NumericFeatureStats(NamedTuple):
    """Fitted statistics for a numeric feature; scaling statistics are computed after imputation."""

    feature: str
    fill: float
    center: float
    spread: float

    def filled(self) -> Column:
        return coalesce(as_double(self.feature), lit(self.fill))

    def scaled(self) -> Column:
        return (self.filled() - self.center) / self.spread


class TextFeatureStats(NamedTuple):
    """Fitted statistics for a text feature: its mode (``fill``) and cardinality (``width``)."""

    feature: str
    fill: str
    width: int

    def filled(self) -> Column:
        return coalesce(named(self.feature), lit(self.fill))


def fit_numbers(df: DataFrame, features: Sequence[str]) -> list[NumericFeatureStats]:
    """Fit exact medians, then means and standard deviations. Drop features with no values."""
    distributions = exact_quantiles(
        df, {name: as_double(name) for name in features}, [_HALF]
    )
    medians = {name: d.quantile(_HALF) for name, d in distributions.items() if d.count}
    if not medians:
        return []
    imputed = [
        coalesce(as_double(name), lit(median)) for name, median in medians.items()
    ]
    moments = df.agg(*(struct(mean(value), spread(value)) for value in imputed)).first()
    return [
        NumericFeatureStats(name, median, *m)
        for (name, median), m in zip(medians.items(), moments)
    ]


def fit_text_imputation(
    df: DataFrame, features: Sequence[str]
) -> list[TextFeatureStats]:
    """Fit each feature's mode, breaking ties by smallest value. Drop features with no values."""
    return _collect_text_stats(value_counts(df, features), features)


def fit_vocabulary(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[TextFeatureStats], DataFrame]:
    """Return ``fit_text_imputation`` stats and zero-based category indices in code point order."""
    counts = materialize(value_counts(df, features))
    indexed = with_exclusive_running_sum(
        counts, "slot", lit(1), ["column_name"], "value"
    )
    vocabulary = indexed.selectExpr(
        "column_name AS feature", "value AS category", "int(slot) AS code"
    )
    return _collect_text_stats(counts, features), vocabulary


class Preprocessor(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator for imputing, scaling and encoding input columns; unsupported types are dropped."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise RuntimeError(
            "The preprocessor is not fitted: use the model that fit() returns"
        )

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        input_cols = self.getInputCols()
        df = require_columns(dataset, input_cols).select(*map(named, input_cols))
        numeric_cols = numeric_columns(df, booleans=True)
        text_cols = text_columns(df)
        fit_jobs = [
            partial(fit_numbers, df, numeric_cols),
            partial(fit_vocabulary, df, text_cols),
        ]
        numeric_stats, (text_stats, vocabulary) = run_concurrently(
            df.sparkSession, fit_jobs
        )
        return PreprocessorModel(
            vocabulary, numeric_cols, text_cols, numeric_stats, text_stats
        )


class PreprocessorModel(TableModel):
    """A fitted preprocessor that stores its vocabulary in ``table``.

    Outputs are ``num__<feature>`` for numeric features, then ``cat__<feature>_<category>`` for
    every category seen during fitting. Unseen categories are encoded as all zeros. ``transform``
    appends the outputs as the sparse vector ``features``.
    """

    def __init__(
        self,
        table: DataFrame,
        numeric_inputs: Sequence[str],
        text_inputs: Sequence[str],
        numbers: Sequence[Sequence],
        texts: Sequence[Sequence],
    ):
        inputs = {"numeric_inputs": numeric_inputs, "text_inputs": text_inputs}
        super().__init__(table, **inputs, numbers=numbers, texts=texts)
        self.numeric_inputs = list(numeric_inputs)
        self.text_inputs = list(text_inputs)
        self.numbers = [NumericFeatureStats(*stats) for stats in numbers]
        self.texts = [TextFeatureStats(*stats) for stats in texts]
        self.width = len(self.numbers) + sum(stats.width for stats in self.texts)
        self._slots = CodeBook(table)

    @classmethod
    def pass_through(
        cls, spark: SparkSession, columns: Sequence[str]
    ) -> PreprocessorModel:
        """Create a model that passes numeric columns through unscaled, filling nulls with 0."""
        numeric_stats = [
            NumericFeatureStats(name, fill=0.0, center=0.0, spread=1.0)
            for name in columns
        ]
        empty_vocabulary = create_local_table(
            spark, [], "feature string, category string, code int"
        )
        return cls(empty_vocabulary, columns, [], numeric_stats, [])

    def output_columns(self) -> DataFrame:
        """Return one row per output column, with its vector position and fitted statistics."""
        spark = self.table.sparkSession
        numeric_outputs = create_local_table(
            spark,
            (
                (
                    position,
                    f"num__{n.feature}",
                    n.feature,
                    None,
                    n.fill,
                    None,
                    n.center,
                    n.spread,
                )
                for position, n in enumerate(self.numbers)
            ),
            "position int, output_name string, feature string, category string,"
            " fill_number double, fill_text string, center double, spread double",
        )
        feature_offsets = create_local_table(
            spark,
            (
                (
                    t.feature,
                    t.fill,
                    len(self.numbers) + sum(prev.width for prev in self.texts[:index]),
                )
                for index, t in enumerate(self.texts)
            ),
            "feature string, fill_text string, first_position int",
        )
        categorical_outputs = self.table.join(
            broadcast(feature_offsets), "feature"
        ).select(
            (col("first_position") + col("code")).alias("position"),
            _one_hot_output_name(col("feature"), col("category")).alias("output_name"),
            "feature",
            "category",
            "fill_text",
        )
        return numeric_outputs.unionByName(
            categorical_outputs, allowMissingColumns=True
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Append each text feature's category index as ``<feature>_slot``, null if unseen."""
        require_columns(df, self.numeric_inputs + self.text_inputs)
        return self._slots.attach(
            df, {_slot(t): (t.feature, t.filled()) for t in self.texts}
        )

    def long_matrix(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per ``key`` and output column, omitting zeros in one-hot columns."""
        entries = [struct(lit(f"num__{n.feature}"), n.scaled()) for n in self.numbers]
        for stats in self.texts:
            name = _one_hot_output_name(lit(stats.feature), stats.filled())
            entries.append(struct(name, when(isnotnull(named(_slot(stats))), 1.0)))
        entry_type = "struct<output_name: string, feature_value: double>"
        entry_array = array(*(entry.cast(entry_type) for entry in entries)).cast(
            f"array<{entry_type}>"
        )
        return (
            self.with_slots(df)
            .select(key, inline(entry_array))
            .filter(isnotnull("feature_value"))
        )

    def wide_matrix(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per ``key`` with a named column per output.

        If categories differ only in case, using the result requires a case-sensitive session.
        """
        names = (
            self.output_columns().orderBy("position").select("output_name").collect()
        )
        one_hot_exprs = (
            f"double({quoted(_slot(t))} <=> {k})"
            for t in self.texts
            for k in range(t.width)
        )
        scaled = {
            f"_scaled_{index}": n.scaled() for index, n in enumerate(self.numbers)
        }
        matrix = (
            self.with_slots(df)
            .withColumns(scaled)
            .selectExpr(quoted(key), *scaled, *one_hot_exprs)
        )
        return matrix.toDF(key, *(name for (name,) in names))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled, category_indices = self._vector_parts
        df = (
            self.with_slots(dataset)
            .withColumns(scaled)
            .select("*", *category_indices.values())
        )
        one_hot_cols = [f"_one_hot_{index}" for index in range(len(category_indices))]
        if category_indices:
            encoder = OneHotEncoder(
                inputCols=list(category_indices), outputCols=one_hot_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*scaled, *one_hot_cols], outputCol=VECTOR_COLUMN
        )
        return assembler.transform(df).select(
            *map(named, dataset.columns), VECTOR_COLUMN
        )

    @cached_property
    def _vector_parts(self) -> tuple[dict[str, Column], dict[str, Column]]:
        scaled = {
            f"_scaled_{index}": clamp_to_finite(n.scaled())
            for index, n in enumerate(self.numbers)
        }
        # Unseen categories get an extra index that the encoder drops. Size metadata avoids a scan.
        category_indices = {
            f"_slot_{index}": coalesce(named(_slot(t)), lit(t.width)).alias(
                f"_slot_{index}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": t.width + 1}},
            )
            for index, t in enumerate(self.texts)
        }
        return scaled, category_indices


def _collect_text_stats(
    counts: DataFrame, features: Sequence[str]
) -> list[TextFeatureStats]:
    summary = counts.groupBy("column_name").agg(
        most_frequent(col("value"), col("row_count")), count("*")
    )
    stats_by_feature = {
        row["column_name"]: TextFeatureStats(*row) for row in summary.collect()
    }
    return [stats_by_feature[name] for name in features if name in stats_by_feature]


def _slot(stats: TextFeatureStats) -> str:
    return f"{stats.feature}_slot"


def _one_hot_output_name(feature: Column, category: Column) -> Column:
    return concat(lit("cat__"), feature, lit("_"), category)
