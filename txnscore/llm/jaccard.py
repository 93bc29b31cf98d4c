"""Exact Jaccard self-join on word shingles, used to group near-duplicate documents.

1. ``shingle_sets`` ranks all shingles by rarity and prunes the documents that can't match.
2. Identical sets are deduplicated, keeping a count of the copies.
3. Sets with the same MinHash, which are likely to be similar, are grouped into buckets of bounded
   size (*packs*).
4. Each set is routed to the packs containing a smaller set that passes the prefix, length and
   position filters with it. Bucketing only decides where a set is indexed, so no links are lost.
5. The routed sets probe the pack's ``SkipIndex``, sorted so that similar sets are adjacent. A pack
   with many probes is replicated, so that each replica (*tile*) handles a bounded share of them.
   A tile emits link counts and a spanning forest, and never materializes the pairs.

Counting the links within a group of n distinct sets takes n * n / pack size probes. When only the
groups are needed, a large group is first connected through one of its packs, after which
comparisons between its members are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from txnscore.functions.values import named
from txnscore.llm.components import connected_components
from txnscore.llm.shingle_sets import build_ranked_sets
from txnscore.llm.skip_index import SkipIndex
from txnscore.llm.tables import (
    pack_input_columns,
    deduplicate_by_id,
    unpack_input_columns,
    stored,
    with_group_totals,
)
from txnscore.llm.text import utf8_bytes

TOKENS_PER_PACK = 500_000
# A token is hot if its set count times its pack count exceeds this.
# This affects only the execution strategy, not the result.
CROWDED_VISITS = 100_000

_FOUND = "node long, partner long, links long"
_OUTPUT_ROWS = 50_000


class _ShingleSet(NamedTuple):
    tile: int
    is_probe: bool
    doc: int
    size: int
    copies: int
    tokens: np.ndarray


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Adds ``n_shingles``; ``component_id``, the smallest integer id in the connected component; and
    with ``count_links``, ``n_links``, the number of other documents linked directly. Disabling
    ``count_links`` gives the same groups and is much cheaper for large ones. The threshold is
    inclusive and interpreted as its printed decimal value. Shingles are compared by 64-bit hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or one without
    words has no shingles and matches nothing. Long texts are not truncated. Input rows are
    deduplicated with ``deduplicate_by_id``. An empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    ratio = Fraction(threshold).limit_denominator(10**6)
    docs = deduplicate_by_id(docs, id_col, text_col)
    doc_id = named(id_col).cast("long")
    texts = docs.select(doc_id, utf8_bytes(named(text_col))).toDF("doc", "text")
    sets = build_ranked_sets(texts, shingle_words, ratio)

    candidates = sets.filter("digest IS NOT NULL")
    aggregations = {"node": F.min("doc"), "copies": count("*")}
    digests = candidates.select("doc", "digest")
    doc_to_node = stored(
        with_group_totals(digests, ["digest"], "doc", **aggregations).drop("digest")
    )
    distinct_sets = candidates.join(doc_to_node.filter("doc = node"), "doc").drop(
        "digest", "node"
    )
    matches = (_all_links if count_links else _spanning_links)(
        stored(_assign_packs(distinct_sets)), ratio
    )

    node_results = _find_components(matches)
    output_columns = {
        "n_shingles": coalesce("size", lit(0)),
        "component_id": coalesce("component", "node", "doc"),
    }
    if count_links:
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = stored(link_counts.join(node_results, "node"))
        output_columns["n_links"] = (
            coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        )
    return unpack_input_columns(
        pack_input_columns(docs, doc=doc_id)
        .join(sets.select("doc", "size"), "doc", "left")
        .join(doc_to_node.join(node_results, "node", "left"), "doc", "left"),
        **output_columns,
    )


def _assign_packs(sets: DataFrame) -> DataFrame:
    """Add each set's MinHash as ``family``, and its ``pack`` within that family."""
    hashed = sets.withColumn(
        "family", array_min(transform("tokens", lambda t: xxhash64(t)))
    )
    return _split_groups(stored(hashed), "family", "pack")


def _split_groups(sets: DataFrame, group_col: str, name: str) -> DataFrame:
    """Hash-partition each group into buckets of at most roughly ``TOKENS_PER_PACK`` tokens.

    Adds the bucket id as column ``name``. Expects ``sets`` to be materialized.
    """
    weighted = with_group_totals(sets, [group_col], "doc", weight=F.sum("size"))
    salt = pmod(xxhash64("doc"), ceil(col("weight") / TOKENS_PER_PACK))
    return weighted.withColumn(name, xxhash64(group_col, salt)).drop("weight")


def _all_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the full similarity join, counting every link exactly once."""
    postings = _prefix_postings(sets, threshold)
    return _similarity_join(
        sets, _find_candidate_packs(postings, postings, ["token"], threshold), threshold
    )


def _spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find enough links to produce the same connected components as the full join.

    Each set first probes one of the largest packs of each hot token in its prefix. The resulting
    components are repacked separately, and their members then probe only sets outside their own
    component. Only links within an already known component may be omitted.
    """
    postings = _prefix_postings(sets, threshold)
    # Round the counts so that the tokens of one group select the same pack.
    largest_pack = F.max(struct(floor(log2("count")), "pack"))["pack"].alias("pack")
    probe_count = (F.sum("count") * count("*")).alias("visits")
    token_stats = (
        postings.groupBy("token", "pack")
        .count()
        .groupBy("token")
        .agg(largest_pack, probe_count)
    )
    hot_tokens = stored(token_stats.filter(col("visits") > CROWDED_VISITS))
    if hot_tokens.isEmpty():
        return _all_links(sets, threshold)
    initial_links = _similarity_join(
        sets, postings.drop("pack").join(hot_tokens, "token"), threshold, both_ways=True
    )

    grouped = sets.join(
        _find_components(initial_links).toDF("doc", "own"), "doc", "left"
    )
    grouped = stored(grouped.withColumn("family", xxhash64("family", "own")))
    repacked = stored(_split_groups(grouped, "family", "pack"))
    postings = _prefix_postings(repacked, threshold)
    # Wrap the key in a struct to make the join null-safe for sets without a component.
    index_postings = postings.withColumn("other", struct("own"))
    probe_postings = postings.join(
        index_postings.select("token", "other").distinct(), "token"
    )
    cross_component = probe_postings.filter("coalesce(own != other.own, true)")
    remaining_links = _similarity_join(
        repacked,
        _find_candidate_packs(
            cross_component, index_postings, ["token", "other"], threshold
        ),
        threshold,
    )
    return initial_links.union(remaining_links)


def _find_components(found: DataFrame) -> DataFrame:
    forest = found.filter("partner != node").selectExpr("node AS a", "partner AS b")
    return connected_components(forest)


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row for each ``token`` in each set's prefix.

    If this is the first token that two sets share, the other set's size can't exceed ``reach``.
    """
    num, den = threshold.as_integer_ratio()
    prefix = F.slice(
        "tokens", 1, expr(f"int(size(tokens) - (size * {num} - 1) div {den})")
    )
    return (
        sets.withColumn("shared", F.size("tokens").cast("long"))
        .select("*", posexplode(prefix).alias("pos", "token"))
        .withColumn("reach", expr(f"(shared - pos) * {num + den} div {num} - size"))
        .drop("tokens")
    )


def _find_candidate_packs(
    probe_postings: DataFrame,
    index_postings: DataFrame,
    keys: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Join probes to each ``pack`` that may hold a similar set preceding them by size and id."""
    num, den = threshold.as_integer_ratio()
    pack_bounds = (
        index_postings.filter("reach >= size")
        .groupBy(*keys, "pack")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.min("doc").alias("first"),
            F.max("reach").alias("furthest"),
        )
    )
    return (
        probe_postings.drop("pack")
        .join(pack_bounds, keys)
        .filter(f"size <= furthest AND least <= reach AND most * {den} >= size * {num}")
        .filter("least < size OR least = size AND first < doc")
    )


def _similarity_join(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction, both_ways: bool = False
) -> DataFrame:
    """Probe the candidate packs and return the materialized matches.

    Each row holds a ``node``, a partial count of its ``links`` and a ``partner`` in its component.
    A probe matches only members that precede it by size and id, unless ``both_ways`` is set.
    """
    candidates = stored(candidates.select("doc", "size", "pack").distinct())
    tiled = stored(
        _split_groups(candidates, "pack", "tile").select("doc", "pack", "tile")
    )
    members = sets.join(tiled.select("pack", "tile").distinct(), "pack")
    probes = sets.join(tiled, "doc")
    columns = ["tile", "family", "doc", "size", "copies", "tokens"]
    return stored(
        members.select(*columns, lit(False).alias("is_probe"))
        .unionByName(probes.select(*columns, lit(True).alias("is_probe")))
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe", "family", "size", "doc")
        .mapInArrow(
            partial(_join_tiles, threshold=threshold, both_ways=both_ways), _FOUND
        )
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, both_ways: bool
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(_iter_sets(batches), key=attrgetter("tile"))
    rows = (row for _, tile in tiles for row in _join_tile(tile, threshold, both_ways))
    while chunk := list(islice(rows, _OUTPUT_ROWS)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["node", "partner", "links"]
        )


def _iter_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        scalar_columns = (batch[name].to_pylist() for name in _ShingleSet._fields[:-1])
        yield from map(
            _ShingleSet,
            *scalar_columns,
            (tokens.values.to_numpy() for tokens in batch["tokens"]),
        )


def _join_tile(
    tile: Iterator[_ShingleSet], threshold: Fraction, both_ways: bool
) -> Iterator[tuple[int, int, int]]:
    """Build an index of a tile's members and stream its probes against that index."""
    sides = (side for _, side in groupby(tile, key=attrgetter("is_probe")))
    members = sorted(next(sides), key=attrgetter("size", "doc"))
    probes = next(sides)
    doc_ids, sizes, copies = np.array(
        [(member.doc, member.size, member.copies) for member in members]
    ).T
    index = SkipIndex([member.tokens for member in members], sizes, threshold)
    components = doc_ids.copy()
    link_counts = np.zeros(len(doc_ids), np.int64)
    for probe in probes:
        matches = index.similar(probe.tokens, probe.size)
        if not both_ways:
            is_same_size = sizes[matches] == probe.size
            matches = matches[
                np.where(
                    is_same_size,
                    doc_ids[matches] < probe.doc,
                    sizes[matches] < probe.size,
                )
            ]
        if len(matches):
            matched_components = components[matches]
            if (min_component := matched_components.min()) != matched_components.max():
                components[np.isin(components, matched_components)] = min_component
            link_counts[matches] += probe.copies
            yield probe.doc, min_component, copies[matches].sum()
    is_linked = link_counts > 0
    yield from zip(doc_ids[is_linked], components[is_linked], link_counts[is_linked])
