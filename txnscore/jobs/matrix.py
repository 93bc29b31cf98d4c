"""Write the feature matrix with one named column per feature, for tools outside Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit

from txnscore.functions.values import constant, named, quoted
from txnscore.operators.preprocessing import PreprocessorModel
from txnscore.plans.scratch import materialize, scratch_scope
from txnscore.session import session_settings
from txnscore.sources.outputs import OutputFolder

# Categories that differ only in case map to separate columns. Readers need this setting too.
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


@scratch_scope()
def write_matrix(
    customers: DataFrame,
    model: PreprocessorModel,
    output: str,
    key: str = "customer_id",
) -> OutputFolder:
    """Overwrite the ``matrix`` table in ``output`` with the wide customer feature matrix."""
    if not isinstance(model, PreprocessorModel):
        raise TypeError(
            "The preprocessor is not fitted: use the model that fit() returns"
        )
    folder = OutputFolder(customers.sparkSession, output)
    with session_settings(customers.sparkSession, CASE_SENSITIVE_CONF):
        folder.replace({"matrix": model.wide_matrix(customers, key)})
    return folder


def describe_matrix(folder: OutputFolder) -> DataFrame:
    """Return the matrix with its one-hot columns collapsed, so any Spark session can read it.

    The key and numeric columns are unchanged. ``width`` is the number of features, ``one_hot``
    holds the one-hot values as a digit string, and ``hot_names`` is a pipe-delimited list of the
    one-hot columns set to 1.
    """
    with session_settings(folder.spark, CASE_SENSITIVE_CONF):
        matrix = folder.read("matrix")
        one_hot_cols = [name for name in matrix.columns if name.startswith("cat__")]
        passthrough_cols = [
            named(name) for name in matrix.columns if not name.startswith("cat__")
        ]
        one_hot_values = expr(
            f"CAST(array({', '.join(map(quoted, one_hot_cols))}) AS array<int>) AS cells"
        )
        active_names = F.filter(
            constant(one_hot_cols, "array<string>"), lambda _, i: col("cells")[i] == 1
        )
        collapsed_df = matrix.select(*passthrough_cols, one_hot_values).select(
            *passthrough_cols,
            lit(len(matrix.columns) - 1).alias("width"),
            array_join(col("cells").cast("array<string>"), "").alias("one_hot"),
            array_join(active_names, "|").alias("hot_names"),
        )
        return materialize(collapsed_df)
