"""Tests for fitting the preprocessor on training data and transforming new data."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.support import assert_same_rows, rows_of, table
from txnscore.jobs.matrix import describe_matrix, write_matrix
from txnscore.operators.preprocessing import Preprocessor
from txnscore.schema import MissingColumnsError

SCHEMA = (
    "id int, x double, flag boolean, same int, empty double, kind string, blank string"
)
INPUTS = ["x", "flag", "same", "empty", "kind", "blank"]
OUTPUTS = [
    "num__x",
    "num__flag",
    "num__same",
    "cat__kind_",
    "cat__kind_B.`",
    "cat__kind_a",
]
# After imputing the median (2.5), x has mean 3.7 and population variance 10.36.
EXPECTED = [
    (1, -1.2 / math.sqrt(10.36), -0.5, 0.0, 0.0, 1.0, 0.0),
    (2, 0.0, 2.0, 2.0, 0.0, 0.0, 0.0),
    (3, -1.2 / math.sqrt(10.36), -0.5, 0.0, 1.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def fitting_rows(spark):
    values = zip([1, 2, 3, 10, None], ["a", "B.`", "a", "B.`", ""])
    return table(
        spark, SCHEMA, *((0, x, x == 10, 7, None, kind, None) for x, kind in values)
    )


@pytest.fixture(scope="module")
def new_rows(spark):
    return table(
        spark,
        SCHEMA,
        (1, None, None, None, None, None, None),
        (2, 3.7, True, 9, 1.0, "unseen", "text"),
        (3, math.nan, False, 7, None, "", None),
    )


@pytest.fixture(scope="module")
def model(fitting_rows):
    return Preprocessor(INPUTS).fit(fitting_rows)


def vectors(df):
    return [(row["id"], *row["features"].toArray().tolist()) for row in df.collect()]


def test_output_columns_list_numeric_first_and_exclude_all_null_features(
    model, new_rows
):
    assert rows_of(model.output_columns(), "position", "output_name") == list(
        enumerate(OUTPUTS)
    )
    assert model.wide_matrix(new_rows, "id").columns == ["id", *OUTPUTS]


def test_wide_vector_and_long_formats_have_same_values(model, new_rows):
    assert_same_rows(model.wide_matrix(new_rows, "id"), EXPECTED)
    assert_same_rows(vectors(model.transform(new_rows)), EXPECTED)
    expected_long = [
        (key, name, value)
        for key, *values in EXPECTED
        for name, value in zip(OUTPUTS, values)
        if value or name.startswith("num__")
    ]
    assert_same_rows(model.long_matrix(new_rows, "id"), expected_long)


def test_write_matrix_supports_wide_schema_and_case_sensitive_names(spark, tmp_path):
    categories = ["a", "A", "a ", *(f"k{i:04}" for i in range(2100))]
    df = table(spark, "id int, kind string", *enumerate(categories))
    folder = write_matrix(
        df.filter("id < 2"), Preprocessor(["kind"]).fit(df), tmp_path, "id"
    )
    assert rows_of(describe_matrix(folder)) == [
        (0, 2103, "01".ljust(2103, "0"), "cat__kind_a"),
        (1, 2103, "10".ljust(2103, "0"), "cat__kind_A"),
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_pipeline_save_and_load_round_trip(fitting_rows, new_rows, tmp_path):
    Pipeline(stages=[Preprocessor(INPUTS)]).fit(fitting_rows).save(f"{tmp_path}/model")
    assert_same_rows(
        vectors(PipelineModel.load(f"{tmp_path}/model").transform(new_rows)), EXPECTED
    )


def test_large_vocabulary_falls_back_to_join(
    fitting_rows, new_rows, large_table_routes
):
    assert_same_rows(
        vectors(Preprocessor(INPUTS).fit(fitting_rows).transform(new_rows)), EXPECTED
    )


def test_transform_raises_when_unfitted_or_missing_input_columns(model, new_rows):
    with pytest.raises(RuntimeError, match="not fitted"):
        Preprocessor(INPUTS).transform(new_rows)
    with pytest.raises(MissingColumnsError, match="kind"):
        model.transform(new_rows.drop("kind"))
