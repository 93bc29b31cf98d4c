"""Scoring requests: JSON bodies of the form ``{"features": {"recency": 7, ...}}``.

Bodies are parsed as variants, which keep the JSON types. ``from_json`` would make an absent key,
a null and a mistyped value look alike, and would accept a number as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    map_keys,
    size,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from txnscore.functions.values import named, quoted
from txnscore.plans.shapes import evaluated_once
from txnscore.schema import FEATURES, TEXT_FEATURES, require_columns

STANDARD_FEATURE_TYPES = {
    n: "string" if n in TEXT_FEATURES else "double" for n in FEATURES
}

# Prefixes of the variant type names accepted for each column type: STRING for strings, and BIGINT,
# DECIMAL(p,s) or DOUBLE for numbers.
_TYPE_PREFIXES = {"string": "array('ST')", "double": "array('BI', 'DE', 'DO')"}


def with_parsed_fields(requests: DataFrame) -> DataFrame:
    """Add ``fields``, the body's features object as a map of variants; null if it is malformed.

    Duplicate keys resolve to the last value, which Spark supports only through the session setting
    ``spark.sql.variant.allowDuplicateKeys``. This function enables it and leaves it enabled because
    it is read at execution time. A body that exceeds the parser's limits (1,000 digits in a number
    or 1,000 levels of nesting) is treated as malformed.
    """
    require_columns(requests, ("body",))
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores anything after the first JSON value. To detect trailing text, wrap the
    # body in an array and verify that the second element is its checksum.
    checksum = xxhash64("body")
    wrapped_body = concat(lit("["), "body", lit(","), checksum.cast("string"), lit("]"))
    checksum_matches = try_variant_get("_framed", "$[1]", "bigint") == checksum
    fields = try_variant_get("_framed", "$[0].features", "map<string, variant>")
    parsed_df = requests.withColumn("_framed", try_parse_json(wrapped_body))
    return evaluated_once(
        parsed_df.withColumn("fields", when(checksum_matches, fields)).drop("_framed")
    )


def with_features(parsed_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Expand ``fields`` into a column per feature and sorted ``absent`` and ``mistyped`` arrays.

    ``types`` maps each feature to ``double`` or ``string``. Values are not coerced: a missing, null
    or mistyped feature is null and doesn't affect the others. ``absent`` is null if ``fields`` is.
    """
    variant_names = {
        name: f"_given_{index}" for index, name in enumerate(sorted(types))
    }
    variants = {
        column: try_element_at("fields", lit(name))
        for name, column in variant_names.items()
    }
    values = {
        name: _cast_variant(variant_names[name], dtype) for name, dtype in types.items()
    }
    typed_df = evaluated_once(
        evaluated_once(parsed_df.withColumns(variants)).withColumns(values)
    )
    mistyped = array(
        *(when(_is_mistyped(variant_names[name], name), name) for name in variant_names)
    )
    error_columns = {
        "absent": array_except(
            lit(list(variant_names)).cast("array<string>"), map_keys("fields")
        ),
        "mistyped": array_except(mistyped.cast("array<string>"), array(lit(None))),
    }
    return evaluated_once(
        typed_df.withColumns(error_columns).drop(*variant_names.values())
    )


def extract_request_features(
    requests: DataFrame, types: Mapping[str, str] = STANDARD_FEATURE_TYPES
) -> DataFrame:
    """Return distinct typed rows for well-formed requests, with absent/mistyped/extra counts."""
    parsed_df = with_parsed_fields(requests.select("request_id", "body")).drop("body")
    typed_df = with_features(parsed_df.filter(isnotnull("fields")), types)
    return typed_df.select(
        "request_id",
        *map(named, types),
        size("absent").alias("absent_count"),
        size("mistyped").alias("mistyped_count"),
        (size("fields") + size("absent") - len(types)).alias("extra_count"),
    ).distinct()


def extract_complete_requests(
    requests: DataFrame, types: Mapping[str, str] = STANDARD_FEATURE_TYPES
) -> DataFrame:
    """Return the ``extract_request_features`` rows with no missing or mistyped features.

    Explicit nulls are allowed.
    """
    error_count = col("absent_count") + col("mistyped_count")
    return (
        extract_request_features(requests, types)
        .filter(error_count == 0)
        .select("request_id", *types)
    )


def _cast_variant(variant: str, column_type: str) -> Column:
    type_matches = f"array_contains({_TYPE_PREFIXES[column_type]}, left(schema_of_variant({variant}), 2))"
    return expr(f"if({type_matches}, try_cast({variant} AS {column_type}), NULL)")


def _is_mistyped(variant: str, feature: str) -> Column:
    has_value = f"{variant} IS NOT NULL AND NOT is_variant_null({variant})"
    return expr(f"{quoted(feature)} IS NULL AND {has_value}")
