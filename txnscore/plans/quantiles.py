"""Exact order statistics for very large columns, without sorting or collecting their values.

Spark's ``percentile`` holds every distinct value of a column in a single task. Instead, this module
builds a histogram of log-scale cells, then refines only the cells that contain a requested rank.
Each pass is a scan with map-side aggregation whose result size is bounded regardless of the
number of rows or ties. Two or three passes are typical.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from txnscore.functions.values import to_sql_literal

CELLS_PER_PASS = 50_000

# Monotonically non-decreasing, with fewer than 100,000 distinct results. Only zero maps to null.
_FIRST_CELL = (
    "signum(value) * (floor(32 * least(ln(abs(double(value))), 711)) + 32 * 746)"
)


class Cell(NamedTuple):
    """A histogram cell: the minimum, maximum and count of a contiguous range of values."""

    low: float
    high: float
    size: int

    @property
    def may_hide_values(self) -> bool:
        return self.size > 2 and self.low < self.high


class Distribution:
    """A column's histogram as sorted cells, refined enough to resolve the requested ranks."""

    def __init__(self, cells: Iterable[Cell]):
        self.cells = sorted(cells)
        self._starts = [0, *accumulate(cell.size for cell in self.cells)]
        self.count = self._starts[-1]

    def value_at(self, rank: int) -> float:
        """Return the value at the given 0-based rank in ascending order."""
        cell, value = self._locate(rank)
        if value is None:
            raise LookupError(f"Rank {rank} was not asked for; it lies inside {cell}")
        return value

    def quantile(self, level: Fraction) -> float | None:
        """Return the linearly interpolated quantile, or None if the distribution is empty."""
        if not self.count:
            return None
        position = (self.count - 1) * level
        low = float(self.value_at(math.floor(position)))
        high = float(self.value_at(math.ceil(position)))
        if low == high or math.isinf(low):
            return low
        if math.isinf(high):
            return high
        return float(Fraction(low) + (Fraction(high) - Fraction(low)) * (position % 1))

    def known_values(self) -> list[float]:
        """Return the distinct cell minimums and maximums in ascending order."""
        return sorted({bound for cell in self.cells for bound in (cell.low, cell.high)})

    def open_cells(self, ranks: Iterable[int], distinct_up_to: int) -> set[Cell]:
        """Return the cells to split to resolve ``ranks`` or enumerate a low-cardinality column."""
        if not self.count:
            return set()
        if len(self.known_values()) <= distinct_up_to:
            return {cell for cell in self.cells if cell.may_hide_values}
        return {cell for cell, value in map(self._locate, ranks) if value is None}

    def _locate(self, rank: int) -> tuple[Cell, float | None]:
        index = bisect_right(self._starts, rank) - 1
        cell = self.cells[index]
        offset = rank - self._starts[index]
        if offset == 0 or cell.low == cell.high:
            return cell, cell.low
        return cell, cell.high if offset == cell.size - 1 else None


def compute_order_statistics(
    df: DataFrame,
    columns: Mapping[str, Column],
    get_ranks: Callable[[int], Iterable[int]],
    value_type: str = "double",
    distinct_up_to: int = 0,
) -> dict[str, Distribution]:
    """Find the values at ``get_ranks(n)`` in each column, where n is its non-null count.

    The columns must not contain NaN. If a column has at most ``distinct_up_to`` distinct values,
    ``known_values`` returns all of them; otherwise it returns more than ``distinct_up_to`` values.
    """
    if not columns:
        return {}
    values_df = df.select(
        posexplode(array(*(c.cast(value_type) for c in columns.values()))).alias(
            "no", "value"
        )
    ).filter("value IS NOT NULL")
    cells = _count_cells(values_df.withColumn("cell", expr(_FIRST_CELL)))
    while True:
        distributions = [
            Distribution(cells[col_idx]) for col_idx in range(len(columns))
        ]
        unresolved = [
            d.open_cells(get_ranks(d.count), distinct_up_to) for d in distributions
        ]
        if not any(unresolved):
            return dict(zip(columns, distributions))
        refined_df = values_df.withColumn("cell", _refine_cells(unresolved)).filter(
            "cell IS NOT NULL"
        )
        subcells = _count_cells(refined_df)
        for col_idx, parents in enumerate(unresolved):
            if sum(cell.size for cell in parents) != sum(
                cell.size for cell in subcells[col_idx]
            ):
                raise RuntimeError(
                    "The input changed between two passes; materialize it first"
                )
            cells[col_idx] = (cells[col_idx] - parents) | subcells[col_idx]


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    levels: Sequence[Fraction],
    distinct_up_to: int = 0,
) -> dict[str, Distribution]:
    """Return a distribution per column that resolves ``quantile(level)`` for each of ``levels``."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * q)
            for q in levels
            for round_fn in (math.floor, math.ceil)
        ]

    return compute_order_statistics(
        df, columns, get_bounding_ranks, distinct_up_to=distinct_up_to
    )


def _count_cells(values_df: DataFrame) -> dict[int, set[Cell]]:
    stats_df = values_df.groupBy("no", "cell").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    cells = defaultdict(set)
    for col_idx, _, low, high, size in stats_df.collect():
        cells[col_idx].add(Cell(low, high, size))
    return cells


def _refine_cells(unresolved: Sequence[set[Cell]]) -> Column:
    """Split unresolved cells into equal-width subcells, or by value once few enough rows remain."""
    cells = [
        (col_idx, cell)
        for col_idx, parents in enumerate(unresolved)
        for cell in sorted(parents)
    ]
    split_by_value = sum(cell.size for _, cell in cells) <= CELLS_PER_PASS
    fanout = max(16, CELLS_PER_PASS // len(cells))
    branches = []
    for index, (col_idx, cell) in enumerate(cells):
        low = to_sql_literal(cell.low)
        high = to_sql_literal(cell.high)
        subcell = f"{index * fanout} + floor((value - {low}) / ({high} - {low}) * {fanout - 1})"
        condition = f"no = {col_idx} AND value >= {low} AND value <= {high}"
        branches.append(
            f"WHEN {condition} THEN {'value' if split_by_value else subcell}"
        )
    return expr(f"CASE {' '.join(branches)} END")
