"""Detect near-duplicate embeddings using a nearest-neighbour graph refined by NN-descent.

A link is an edge whose cosine similarity meets the threshold.

1. Identical vectors are collapsed into one node with a copy count.
2. Random hyperplane projections provide each node's initial neighbours.
3. Each iteration runs a local join over every node's forward and reverse neighbours, and each
   node keeps its best candidates so far (Dong, Charikar and Li, 2011).
4. A neighbour list containing only links is saturated, and its capacity doubles. Nodes saturated
   at the maximum capacity are then compared exhaustively within their label, in tiles that emit
   link counts and a spanning forest. A link is dropped from both its lists only if both are full,
   so the tiles recover it.
5. When an iteration finds no new links, recall is estimated against a brute-force search for a
   sample of nodes. If it is too low, the descent continues with new hyperplanes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from txnscore.functions.values import named, total
from txnscore.llm import vector_blocks as blocks
from txnscore.llm.components import connected_components
from txnscore.llm.tables import (
    pack_input_columns,
    deduplicate_by_id,
    unpack_input_columns,
    stored,
    with_group_totals,
)
from txnscore.llm.vector_blocks import NNDescentConfig
from txnscore.plans.shapes import evaluated_once

DEFAULT_DESCENT = NNDescentConfig()

_LOG = logging.getLogger(__name__)
_EDGE_SCHEMA = "node long, other long, cosine double"


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    descent: NNDescentConfig = DEFAULT_DESCENT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity at least ``threshold``.

    Adds ``n_links``; ``component_id``, the lowest integer id in the connected component; ``kept``,
    true for the vector with that id; and ``audited_recall``. Similarity uses double precision.
    Links can be missed, but there are no false positives. Logs a warning if recall stays below the
    target. If ``label_col`` is None, vectors are compared regardless of label.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a
    null or non-finite value. Identical vectors are always linked. Rows are deduplicated with
    ``deduplicate_by_id``. Empty input gives empty output.
    """
    df = deduplicate_by_id(df, id_col, vector_col)
    vec_id = named(id_col).cast("long")
    label = named(label_col) if label_col else lit(0)
    vectors = _unit_vectors(
        df.select(vec_id, named(vector_col), label).toDF("vec", "raw", "label")
    )
    aggs = {"node": F.min("vec"), "copies": F.count("*")}
    members = stored(
        with_group_totals(stored(vectors), ["space", "digest"], "vec", **aggs)
    )
    nodes = members.filter("vec = node").select("node", "space", "copies", "vector")

    search = _NeighbourSearch(nodes, nodes.count(), threshold, descent)
    graph = None
    ground_truth = search.brute_force_sample()
    for attempt in range(descent.attempts):
        graph = search.descend(search.merged(graph, search.seed_edges(attempt)))
        node_results = search.outcomes(graph)
        if (recall := _recall(ground_truth, node_results)) >= descent.recall:
            break
    else:
        _LOG.warning("The neighbour graph reached a recall of only %.3f", recall)

    component = coalesce("component", "node", "vec")
    results = members.select("vec", "node", "copies").join(node_results, "node", "left")
    return unpack_input_columns(
        pack_input_columns(df, vec=vec_id).join(results, "vec", "left"),
        n_links=coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1,
        component_id=component,
        kept=component == col("vec"),
        audited_recall=lit(recall),
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """NN-descent search steps over ``count`` materialized nodes."""

    nodes: DataFrame
    count: int
    threshold: float
    descent: NNDescentConfig

    def seed_edges(self, attempt: int) -> DataFrame:
        """Build initial edges between nodes whose hyperplane sign codes sort close together."""
        seed = (self.descent.seed, attempt)
        projections = self.descent.projections
        encoded = self.nodes.select("node", "space", "vector").mapInArrow(
            partial(blocks.sign_codes, seed=seed, projections=projections),
            "node long, space long, vector array<double>, codes array<long>",
        )
        tree_codes = posexplode("codes").alias("tree", "order")
        exploded = stored(encoded, self.count).select("*", tree_codes)
        candidates = exploded.withColumns(
            {"host": xxhash64("space", "tree"), "floor": lit(-2.0)}
        )
        return self._introduced(candidates)

    def descend(self, graph: DataFrame) -> DataFrame:
        """Join neighbours of neighbours until an iteration adds no links."""
        n_links = self._links(graph).count()
        prev_n_links = -1
        while n_links > prev_n_links:
            graph = self.merged(graph, self._introduced(self._neighbourhoods(graph)))
            n_links, prev_n_links = self._links(graph).count(), n_links
        return graph

    def merged(self, graph: DataFrame | None, edges: DataFrame) -> DataFrame:
        """Merge new edges into the neighbour lists and materialize them with a 1-based ``rank``.

        All links tie on score, so they are ordered by id. Saturated lists then converge on the
        same few hubs, which keeps a large cluster connected.
        """
        all_edges = (
            edges if graph is None else edges.unionByName(graph.select(*edges.columns))
        )
        node_window = Window.partitionBy("node")
        rank_window = node_window.orderBy(
            least("cosine", lit(self.threshold)).desc(), "other"
        )
        n_links = count_if(col("cosine") >= self.threshold).over(node_window)
        doublings = greatest(
            ceil(log2((n_links + 1) / self.descent.neighbours)), lit(0)
        )
        ranked_edges = (
            all_edges.groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= self.descent.longest)
            .withColumn("room", self.descent.neighbours * F.pow(2, doublings))
        )
        return stored(
            ranked_edges.filter("rank <= room").drop("room"),
            self.count * self.descent.longest,
        )

    def outcomes(self, graph: DataFrame) -> DataFrame:
        """Materialize each linked node's ``component`` and ``links`` to other nodes' vectors."""
        links = self._links(graph)
        saturated = links.filter(col("rank") == self.descent.longest).select("node")
        symmetric_links = links.select(inline(_symmetric_pairs("node", "other"))).toDF(
            "node", "other"
        )
        flagged = self.nodes.join(
            saturated.withColumn("is_full", lit(True)), "node", "left"
        )
        node_flags = stored(flagged.select("node", "copies", "is_full"), self.count)
        unsaturated_links = (
            symmetric_links.distinct()
            .join(node_flags.drop("copies"), "node")
            .join(node_flags.toDF("other", "links", "other_is_full"), "other")
            .filter("is_full IS NULL OR other_is_full IS NULL")
        )
        exact_links = stored(self._compared_exactly(self.nodes.join(saturated, "node")))
        edges = links.select("node", "other").union(
            exact_links.select("node", "head").distinct()
        )
        components = connected_components(edges.toDF("a", "b"))
        counts = unsaturated_links.select("node", "links").unionByName(
            exact_links.select("node", "links")
        )
        link_totals = counts.groupBy("node").agg(F.sum("links").alias("links"))
        return stored(link_totals.join(components, "node"), self.count)

    def brute_force_sample(self) -> DataFrame:
        """Compute true link counts (``due``) for sampled nodes by comparing them with all nodes."""
        sample = self.nodes.orderBy(xxhash64("node"), "node").limit(
            self.descent.audited
        )
        queries = self.nodes.sparkSession.sparkContext.broadcast(sample.toArrow())
        count_links = partial(
            blocks.sample_links, queries=queries, threshold=self.threshold
        )
        counts = self.nodes.mapInArrow(count_links, "node long, due long").filter(
            "due > 0"
        )
        return stored(
            counts.groupBy("node").agg(F.sum("due").alias("due")), self.descent.audited
        )

    def _links(self, graph: DataFrame) -> DataFrame:
        return graph.filter(col("cosine") >= self.threshold)

    def _neighbourhoods(self, graph: DataFrame) -> DataFrame:
        """Return each ``host``'s neighbours, each with a cosine ``floor`` new edges must beat."""
        nearest = graph.filter(col("rank") <= self.descent.neighbours)
        neighbours = nearest.select(inline(_symmetric_pairs("node", "other"))).toDF(
            "host", "node"
        )
        kth_nearest = nearest.filter(col("rank") == self.descent.neighbours).select(
            "node", "cosine"
        )
        min_cosine = least(coalesce("cosine", lit(-2.0)), lit(self.threshold))
        node_attrs = self.nodes.join(kth_nearest, "node", "left").withColumn(
            "floor", min_cosine
        )
        candidates = neighbours.distinct().join(stored(node_attrs, self.count), "node")
        return candidates.withColumn("order", xxhash64("host", "node"))

    def _introduced(self, candidates: DataFrame) -> DataFrame:
        """Find the best edges within each ``host``. Range partitioning splits hubs across tasks."""
        join_input = candidates.select("host", "order", "node", "floor", "vector")
        partitioned = join_input.repartitionByRange("host", "order", "node")
        return partitioned.sortWithinPartitions("host", "order", "node").mapInArrow(
            partial(blocks.local_joins, threshold=self.threshold, descent=self.descent),
            _EDGE_SCHEMA,
        )

    def _compared_exactly(self, saturated: DataFrame) -> DataFrame:
        """Compare saturated nodes pairwise, returning per-tile ``links`` and component ``head``."""
        saturated = stored(saturated, self.count)
        with_counts = with_group_totals(saturated, ["space"], "node", n=F.count("*"))
        n_buckets = ceil(col("n") / (4 * self.descent.block))
        replicated = with_counts.withColumns(
            {
                "own": pmod(xxhash64("node"), n_buckets),
                "across": explode(sequence(lit(0).cast("long"), n_buckets - 1)),
            }
        )
        sides = posexplode(_symmetric_pairs("own", "across")).alias("side", "tile")
        threshold = self.threshold
        tiles = replicated.select("space", "node", "copies", "vector", sides)
        return tiles.groupBy("space", "tile").applyInArrow(
            lambda tile: blocks.tile_links(tile, threshold),
            "node long, links long, head long",
        )


def _unit_vectors(df: DataFrame) -> DataFrame:
    """Return each valid row's L2-normalized ``vector``, blocking key ``space`` and ``digest``."""
    raw = col("raw").cast("array<double>")
    abs_values = transform(raw, lambda value: coalesce(F.abs(value), lit(float("nan"))))
    with_max = df.withColumn("largest", array_max(abs_values))
    valid_rows = with_max.filter(
        "label IS NOT NULL AND largest > 0 AND largest < double('inf')"
    )
    # Scale by the largest absolute value first so that the squares don't overflow or underflow.
    scaled = transform(raw, lambda value: value / col("largest"))
    normalized = aggregate(
        "scaled",
        lit(0.0),
        lambda sum_squares, value: sum_squares + value * value,
        lambda sum_squares: transform(
            "scaled", lambda value: value / sqrt(sum_squares)
        ),
    )
    return evaluated_once(
        evaluated_once(valid_rows).withColumn("scaled", scaled)
    ).select(
        "vec",
        xxhash64("label", size("scaled")).alias("space"),
        array(xxhash64("scaled"), xxhash64(lit(1), "scaled")).alias("digest"),
        normalized.alias("vector"),
    )


def _symmetric_pairs(a: str, b: str) -> Column:
    pairs = (struct(col(x).alias("x"), col(y).alias("y")) for x, y in [(a, b), (b, a)])
    return array(*pairs)


def _recall(ground_truth: DataFrame, node_results: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged link recall, or 1 if no links are expected."""
    n_found = coalesce("links", lit(0))
    joined = ground_truth.join(node_results, "node", "left")
    recalls = joined.agg(
        try_divide(total(n_found), F.sum("due")), avg(n_found / col("due"))
    )
    return min(1.0 if recall is None else recall for recall in recalls.first())
