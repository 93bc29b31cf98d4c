"""Connected components of an edge list, using iterative graph contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from txnscore.llm.tables import stored, with_group_totals

_LEVELS_IN_ID_ORDER = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with ``component``, its lowest reachable id.

    Each level merges every node into the lowest-ordered of itself and its neighbours. Early levels
    order nodes by id, which immediately collapses the stars and cliques formed by duplicates.
    Later levels each use a new hash order, under which any graph, even a long chain, loses a
    constant fraction of its nodes per level (Boegeholz, Brand and Todor, 2020).

    Each level is materialized, so losing an executor recomputes at most that level. High-degree
    nodes are pre-aggregated, and every join is between materialized tables, which lets Spark split
    skewed partitions.
    """
    edges = stored(edge_list.select("a", "b"))
    levels, n_edges = [], edges.count()
    n_remaining = n_edges
    while n_remaining:
        parents = stored(_select_parents(edges, len(levels)), 2 * n_remaining)
        edges = stored(_contract_edges(edges, parents), n_remaining)
        levels.append(parents)
        n_remaining = edges.count()
    if not levels:
        return edges.toDF("node", "component")

    roots = levels[-1]
    for parents in reversed(levels[:-1]):
        with_roots = parents.join(roots.toDF("head", "root"), "head", "left")
        roots = with_roots.select("node", coalesce("root", "head").alias("head"))
    if len(levels) > _LEVELS_IN_ID_ORDER:
        roots = with_group_totals(stored(roots), ["head"], "node", least=F.min("node"))
        roots = roots.select("node", "least")
    return stored(roots.toDF("node", "component"), 2 * n_edges)


def _select_parents(edges: DataFrame, level: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        use_id_order = level < _LEVELS_IN_ID_ORDER
        return col(node_col) if use_id_order else xxhash64(lit(level), node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("head")
    )
    return endpoints.groupBy("node").agg(min_by("head", sort_key("head")).alias("head"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(parents.toDF("a", "x"), "a")
        .join(parents.toDF("b", "y"), "b")
        .filter("x != y")
    )
    return relabelled.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
