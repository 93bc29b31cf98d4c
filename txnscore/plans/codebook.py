"""Category-to-code lookups for fitted models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_element_at

from txnscore.functions.values import constant
from txnscore.plans.skew import join_lookup

INLINE_CODES = 1000


class CodeBook:
    """A ``(feature, category, code)`` lookup table with one row per feature and category.

    A small table is inlined into the query as map literals to avoid a join. A larger one is
    joined, so there is no limit on the number of categories.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("feature", "category", "code")

    def attach(
        self, df: DataFrame, lookups: Mapping[str, tuple[str, Column]]
    ) -> DataFrame:
        """Add a code column for each ``name: (feature, category)`` lookup; null if unmatched."""
        if not lookups:
            return df
        if self._inline is not None:
            dtype = f"map<string, {self.table.schema['code'].dataType.simpleString()}>"
            return df.withColumns(
                {
                    name: try_element_at(
                        constant(self._inline.get(feature, {}), dtype), category
                    )
                    for name, (feature, category) in lookups.items()
                }
            )
        for name, (feature, category) in lookups.items():
            lookup_df = self.table.filter(col("feature") == feature).select(
                col("category").alias("_category"), col("code").alias(name)
            )
            keyed_df = df.withColumn("_category", category)
            df = join_lookup(keyed_df, lookup_df, "_category", "left").drop("_category")
        return df

    @cached_property
    def _inline(self) -> dict[str, dict] | None:
        rows = self.table.take(INLINE_CODES + 1)
        if len(rows) > INLINE_CODES:
            return None
        codes = defaultdict(dict)
        for feature, category, code in rows:
            codes[feature][category] = code
        return dict(codes)
