"""Column expressions for bucketing numeric values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txnscore.functions.values import to_sql_literal, quoted


def bucket_number(name: str, boundaries: Sequence[float]) -> Column:
    """Return the 1-based, right-closed bucket of column ``name`` for ascending ``boundaries``.

    Nulls are preserved. The expression is a binary search, so 20 buckets need five comparisons.
    """
    column = quoted(name)

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low + 1)
        mid = (low + high) // 2
        condition = f"{column} <= {to_sql_literal(boundaries[mid])}"
        return f"if({condition}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return expr(f"if({column} IS NULL, NULL, {build_search_expr(0, len(boundaries))})")


def equal_width_edges(low: float, high: float, bins: int) -> list[Fraction]:
    """Return exact equal-width bin edges, padding the range by 0.5 per side if ``low == high``."""
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    end = Fraction(high) + margin
    return [start + (end - start) * step / bins for step in range(bins + 1)]


def equal_width_bin_number(name: str, low: float, high: float, bins: int) -> Column:
    """Return the 1-based bin of a column with values from ``low`` to ``high``, preserving nulls.

    Bins are defined by ``equal_width_edges`` and are left-closed; the last includes both edges.
    Floating-point arithmetic is only used to find the nearest edge. An exact comparison with that
    edge then selects the bin, so rounding errors cannot put a value in an adjacent bin.
    """
    column = quoted(name)
    if low == high or bins == 1:
        return expr(f"if({column} IS NULL, NULL, {bins // 2 + 1})")
    round_up = math.ceil if isinstance(low, int) else _ceil_to_double
    inner_edges = ", ".join(
        to_sql_literal(round_up(edge))
        for edge in equal_width_edges(low, high, bins)[1:-1]
    )
    # Halve the operands to avoid overflow on very large ranges.
    scale = "" if high - low < 2**31 else " / 2"
    start = f"{to_sql_literal(low)}{scale}"
    end = f"{to_sql_literal(high)}{scale}"
    nearest_index = f"rint(({column}{scale} - {start}) / ({end} - {start}) * {bins})"
    edge_index = f"int(least(greatest({nearest_index}, 1), {bins - 1}))"
    return expr(
        f"{edge_index} + int({column} >= element_at(array({inner_edges}), {edge_index}))"
    )


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double greater than or equal to ``edge``."""
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
