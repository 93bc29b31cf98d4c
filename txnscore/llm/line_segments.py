"""Find all candidate line pairs for an edit similarity threshold without comparing all pairs.

The longer line is split into more segments than the allowed number of edits. Each edit affects at
most one segment, so the rest also occur in the shorter line near the same position (Li, Deng, Wang
and Feng, 2011).

The shorter line is probed at every character offset, which produces too many rows to shuffle.
Instead, whole lines are partitioned into tiles of similar line length, then split and joined within
each task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    encode,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    when,
)

from txnscore.llm.tables import stored
from txnscore.llm.text import index_range
from txnscore.session import session_settings

# Approximate limit on the characters segmented per task.
TILE_CHARACTERS = 12_000_000
# Approximate limit on segments per task. Their hash table can't spill and peaks at 256 MB.
TILE_SEGMENTS = 1_000_000

_BAND_RATIO = 1.12
# A component gets dedicated tiles once it exceeds this many internal pairs per line in its band.
_PAIRS_PER_LINE = 16
_SHARED_OWNER = -1
_TILES_SCHEMA = (
    "array<struct<tile int, band int, owner long, part int, parts int, width int, zone int,"
    " owners array<long>>>"
)
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def max_edit_distance(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance allowed between two lines, given the longer one's length."""
    return floor(length * (1 - similarity) + 1e-9).cast("int")


def candidate_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """Return node pairs (``a``, ``b``) that include all similar lines from different components.

    ``lines`` must have ``node``, ``component``, a non-empty ``line`` and ``length``. It is scanned
    multiple times.
    """
    spark, pair_dfs = lines.sparkSession, []
    for num_tasks, batch in _tile_batches(lines, similarity):
        tile_rows = inline(from_json(lit(json.dumps(batch)), _TILES_SCHEMA))
        tiles = broadcast(spark.range(1, numPartitions=1).select(tile_rows))
        with session_settings(spark, _COPARTITION_JOIN_CONF):
            segments = _segments(lines, tiles, num_tasks, similarity)
            windows = _probe_windows(lines, tiles, num_tasks, similarity)
            pair_dfs.append(stored(_match_segments(segments, windows, similarity)))
    empty_pairs = lines.selectExpr("node AS a", "node AS b").limit(0)
    return reduce(lambda acc, pairs: acc.union(pairs), pair_dfs, empty_pairs)


def _length_band(length: Column) -> Column:
    return floor(log(_BAND_RATIO, length)).cast("int")


def _band_stats(lines: DataFrame, similarity: float) -> DataFrame:
    """Compute the total size and a common segment ``width`` per length band and ``owner``."""
    max_edits = max_edit_distance(col("length"), similarity)
    # Use two extra segments so that a single accidental match doesn't produce a candidate.
    width = greatest(floor(col("length") / (max_edits + 2)), lit(1))
    banded = lines.withColumn("band", _length_band(col("length")))
    component_stats = banded.groupBy("band", "component").agg(
        count("*").alias("n"),
        F.sum("length").alias("size"),
        F.min(width).alias("width"),
        F.max(2 * max_edits + 1).alias("zone"),
    )
    is_large = F.pow("n", 2) > _PAIRS_PER_LINE * col("count")
    return (
        component_stats.join(broadcast(banded.groupBy("band").count()), "band")
        .groupBy(
            "band",
            when(is_large, col("component")).otherwise(_SHARED_OWNER).alias("owner"),
        )
        .agg(F.sum("size").alias("size"), F.min("width"), F.max("zone"))
    )


def _estimate_tiles(num_chars: int, width: int) -> float:
    """Estimate the tiles needed for ``num_chars`` characters. Narrower segments need more tiles."""
    return max(num_chars / TILE_CHARACTERS, num_chars / width / TILE_SEGMENTS)


def _tile_batches(
    lines: DataFrame, similarity: float
) -> Iterator[tuple[int, list[dict]]]:
    """Yield (tile count, tile rows) in batches, to limit how many shuffle files exist at once."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    band_stats = sorted(_band_stats(lines, similarity).collect())
    sizes = [
        _estimate_tiles(num_chars, width) for _, _, num_chars, width, _ in band_stats
    ]
    task_capacity = min(1, sum(sizes) / cores)
    batch, num_tasks, task_load = [], 0, math.inf
    for (band, owner, _, width, zone), size in zip(band_stats, sizes):
        num_parts = math.ceil(size)
        owners = [row["owner"] for row in band_stats if row["band"] == band]
        tile_spec = dict(
            band=band,
            owner=owner,
            parts=num_parts,
            width=width,
            zone=zone,
            owners=owners,
        )
        for part in range(num_parts):
            if task_load + size / num_parts > task_capacity:
                if num_tasks == 2 * cores:
                    yield num_tasks, batch
                    batch, num_tasks = [], 0
                num_tasks, task_load = num_tasks + 1, 0
            task_load += size / num_parts
            batch.append(tile_spec | {"tile": num_tasks - 1, "part": part})
    if batch:
        yield num_tasks, batch


def _partition_by_tile(lines: DataFrame, num_tasks: int) -> DataFrame:
    """Partition lines by tile and add fixed-width UTF-32 ``codes`` for slicing without a scan."""
    return lines.repartitionById(num_tasks, "tile").withColumn(
        "codes", encode("line", "UTF-32")
    )


def _segment_key(zone: Column) -> Column:
    segment = expr("substring(codes, 4 * start + 1, 4 * width)")
    return F.hash(segment, zone.cast("int"), "band", "owner", "part").alias("key")


def _segments(
    lines: DataFrame, tiles: DataFrame, num_tasks: int, similarity: float
) -> DataFrame:
    """Split lines into segments, with a join ``key`` per offset zone in which each may match."""
    is_assigned_tile = (_length_band(col("length")) == col("band")) & expr(
        f"owner = if(array_contains(owners, component), component, {_SHARED_OWNER})"
        " AND part = pmod(xxhash64(node), parts)"
    )
    segments = _partition_by_tile(
        lines.join(tiles, is_assigned_tile), num_tasks
    ).select(
        "*",
        max_edit_distance(col("length"), similarity).alias("edits"),
        explode(index_range(expr("int(length(codes) div (4 * width))"))).alias("rank"),
    )
    zones = expr(
        "sequence((start - least(rank, edits)) div zone,"
        " (start + least(rank, edits div 2)) div zone)"
    )
    with_zones = segments.withColumn("start", expr("rank * width")).withColumn(
        "near", explode(zones)
    )
    join_key = _segment_key(col("near"))
    return with_zones.select("tile", join_key, "node", "component", "length", "rank")


def _probe_windows(
    lines: DataFrame, tiles: DataFrame, num_tasks: int, similarity: float
) -> DataFrame:
    """Emit a join ``key`` per line offset for each tile that may hold a match at least as long."""
    max_length = least((col("length") + 1e-3) / similarity, lit(2.0**31))
    bands = explode(sequence(_length_band(col("length")), _length_band(max_length)))
    probes = (
        lines.withColumn("band", bands).join(tiles, "band").filter("component != owner")
    )
    offsets = explode(index_range(expr("int(length(codes) div 4) - width + 1")))
    windows = _partition_by_tile(probes, num_tasks).withColumn("start", offsets)
    join_key = _segment_key(expr("start div zone"))
    return windows.select(
        "tile", join_key, "node", "component", "length", "width", "start"
    )


def _match_segments(
    segments: DataFrame, windows: DataFrame, similarity: float
) -> DataFrame:
    """Return the pairs with at least (segment count - allowed edits) matching segments.

    It is enough to count matches with no more edits than segments before them, and likewise after.
    """
    left_shift = "abs(b.start - a.rank * b.width)"
    right_shift = "abs(b.start - a.rank * b.width + a.length - b.length)"
    num_segments = "a.length div b.width"
    max_edits = max_edit_distance(col("a.length"), similarity)
    join_condition = expr(
        "a.tile = b.tile AND a.key = b.key AND a.component != b.component"
        " AND (b.length < a.length OR b.length = a.length AND b.node < a.node)"
        f" AND {left_shift} <= a.rank AND {right_shift} < {num_segments} - a.rank"
    ) & (expr(f"{left_shift} + {right_shift}") <= max_edits)
    return (
        windows.alias("b")
        .join(segments.hint("shuffle_hash").alias("a"), join_condition)
        .select("b.tile", "a.node", "b.node", expr(num_segments) - max_edits)
        .toDF("tile", "a", "b", "due")
        .groupBy("tile", "a", "b", "due")
        .count()
        .filter("count >= due")
        .select("a", "b")
    )
