"""Dictionary encoding of frequent categorical strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    get,
    octet_length,
    row_number,
    when,
    zeroifnull,
)

from txnscore.functions.values import constant, named
from txnscore.plans.shapes import unpivot_columns

# The positive range of a tinyint.
CODES_PER_COLUMN = 127
# Dictionary values are embedded in the query plan, which must stay small.
_MAX_VALUE_BYTES = 256


class DictionaryEncoder:
    """Encoder for the most frequent strings in each column, fitted in one pass over ``df``.

    Values outside the dictionary stay in their column, so ``expand`` reverses ``shorten``
    losslessly at any cardinality. Columns that are not plain strings are left unchanged.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        string_columns = {
            name: named(name) for name in columns if (name, "string") in df.dtypes
        }
        long_df = unpivot_columns(df, string_columns, "name", "text", "string")
        frequency_window = Window.partitionBy("name").orderBy(desc("count"), "text")
        top_values_df = (
            long_df.filter(octet_length("text") <= _MAX_VALUE_BYTES)
            .groupBy("name", "text")
            .count()
            .select(row_number().over(frequency_window).alias("code"), "name", "text")
            .filter(col("code") <= CODES_PER_COLUMN)
        )
        entries: dict[str, list[str]] = {name: [] for name in string_columns}
        for _, name, value in sorted(top_values_df.collect()):
            entries[name].append(value)
        self._texts = {
            name: constant(values, "array<string>") for name, values in entries.items()
        }

    def shorten(self, df: DataFrame) -> DataFrame:
        """Add a ``_codes`` array and set the encoded values to null. Code 0 means not encoded."""
        positions = (
            array_position(values, named(name)) for name, values in self._texts.items()
        )
        # A shuffled row uses eight bytes per column of any type, but one per tinyint array element.
        codes = array(*map(zeroifnull, positions)).cast("array<tinyint>")
        unencoded = {
            name: when(col("_codes")[index] == 0, named(name))
            for index, name in enumerate(self._texts)
        }
        return df.select(codes.alias("_codes"), "*").withColumns(unencoded)

    def expand(self, df: DataFrame) -> DataFrame:
        """Decode the output of ``shorten`` back to the original strings."""
        decoded = {
            name: coalesce(get(values, col("_codes")[index] - 1), named(name))
            for index, (name, values) in enumerate(self._texts.items())
        }
        return df.withColumns(decoded).drop("_codes")
