"""Exact substring deduplication using a distributed, sparse suffix array.

A *window* is ``min_bytes`` consecutive bytes of a document. A byte is removed if any window that
covers it also occurs earlier in the corpus. Sorting one suffix per byte would shuffle about 100
times the corpus size. Instead, each window selects an *anchor* (minimizer): its 16-byte substring
with the smallest hash. Identical windows select the same anchor at the same offset, and adjacent
windows usually share one. It is therefore enough to sort the suffixes that start at anchors, each
with the preceding bytes its windows cover, and no duplicate is missed.

1. Range-partition the suffixes by their first 16 bytes, using sampled range bounds.
2. Sort each bucket forwards and backwards with multikey quicksort. The longest common prefixes
   (LCPs) of adjacent rows identify the equal windows at each offset. Only raw bytes are compared.
3. Spread skewed anchors over multiple buckets, then compare the first occurrences from each of
   those buckets to find cross-bucket duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from txnscore.functions.values import named, total
from txnscore.llm.buckets import BLOCKS, Buckets, Records, run_starts, take_records
from txnscore.llm.suffix_sort import common_prefix_lengths, multikey_quicksort
from txnscore.llm.tables import (
    pack_input_columns,
    field,
    deduplicate_by_id,
    unpack_input_columns,
    stored,
)
from txnscore.llm.text import utf8_bytes
from txnscore.plans.skew import repartition_small_scan

ANCHOR_BYTES = 16
SUFFIXES_PER_BUCKET = 60_000
# Caps the size of the sample (16 MiB of anchors per 2**16 buckets) and the broadcast range bounds.
MAX_BUCKETS = 2**21

_SAMPLES_PER_BUCKET = 16
_PIECE_BYTES = 2**17
_RANGES = "doc long, start long, end long, window binary"
_CUT = pa.struct(
    [
        ("kept", pa.binary()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller integer id, or at a smaller
    offset in the same document. Matches may overlap, never span documents, and are computed on the
    original input. The output columns are:

    - ``n_bytes`` and ``n_removed``: the input size and the number of bytes removed;
    - ``removed_spans``: the merged removed ranges, as ``start`` and ``end`` byte offsets;
    - ``kept_bytes``: the exact remaining bytes, which may include incomplete UTF-8 sequences;
    - the text column: the remaining bytes, with incomplete sequences replaced by U+FFFD.

    Null text stays null and counts as empty. Short texts are unchanged, and long texts are
    processed in chunks without truncation. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Empty input produces empty output.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}")
    docs = deduplicate_by_id(docs, id_col, text_col)
    doc = named(id_col).cast("long")
    texts = docs.select(doc, utf8_bytes(named(text_col))).toDF("doc", "text")
    ranges = _repeated_ranges(texts, min_bytes)
    ranges_by_doc = ranges.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )

    text_bytes = utf8_bytes(field(text_col))
    has_duplicates = isnotnull("ranges")
    removal = arrow_udf(_remove_ranges, from_arrow_type(_CUT))(
        when(has_duplicates, text_bytes), "ranges"
    )
    kept_bytes = coalesce("cut.kept", text_bytes)
    kept_text = make_valid_utf8(kept_bytes.cast("string"))
    return unpack_input_columns(
        pack_input_columns(docs, doc=doc)
        .join(ranges_by_doc, "doc", "left")
        .withColumn("cut", removal),
        **{text_col: when(has_duplicates, kept_text).otherwise(field(text_col))},
        n_bytes=F.length(text_bytes).cast("long"),
        n_removed=(F.length(text_bytes) - F.length(kept_bytes)).cast("long"),
        removed_spans=col("cut.spans"),
        kept_bytes=kept_bytes,
    )


def _repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return byte ranges whose union covers exactly the windows with an earlier occurrence."""
    spark = texts.sparkSession
    texts = texts.where(F.length("text") >= length)
    num_windows = texts.agg(total(F.length("text") - length + 1)).first()[0]
    estimated_suffixes = min(
        2 * num_windows / (length - ANCHOR_BYTES + 2), MAX_BUCKETS * SUFFIXES_PER_BUCKET
    )
    buckets = Buckets.sized(spark, estimated_suffixes, SUFFIXES_PER_BUCKET)
    range_bounds = spark.sparkContext.broadcast(
        _sample_range_bounds(texts, length, num_windows, buckets.count)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffix_batches = (
            _build_suffix_records(*chunk, length)
            for chunk in _iter_chunks(batches, length)
        )
        return buckets.send(
            _assign_buckets(suffixes, range_bounds.value) for suffixes in suffix_batches
        )

    def find_duplicates(
        received_buckets: Iterator[Records],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in received_buckets:
            yield from _bucket_repeats(bucket, length)

    blocks = repartition_small_scan(texts).mapInArrow(partition_suffixes, BLOCKS)
    ranges = stored(buckets.receive(blocks, find_duplicates, _RANGES))
    # Each bucket emits a given window at most once, which bounds the size of these partitions.
    row_number = F.row_number().over(
        Window.partitionBy("window").orderBy("doc", "start")
    )
    cross_bucket_ranges = (
        ranges.where("window IS NOT NULL")
        .withColumn("place", row_number)
        .where("place > 1")
    )
    return ranges.where("window IS NULL").unionByName(cross_bucket_ranges.drop("place"))


def _sample_range_bounds(
    texts: DataFrame, length: int, num_windows: int, buckets: int
) -> np.ndarray:
    """Return the anchors used as bucket boundaries, from an evenly spaced sample of windows."""
    step = max(1, num_windows // (_SAMPLES_PER_BUCKET * buckets))
    first_start = pmod(xxhash64("doc"), lit(step))
    last_start = F.length("text") - length
    sampled_windows = transform(
        sequence(first_start, last_start.cast("long"), lit(step).cast("long")),
        lambda start: substr("text", (start + 1).cast("int"), lit(length)),
    )
    sample_df = texts.where(first_start <= last_start).select(
        explode(sampled_windows).alias("window")
    )
    anchors = sample_df.mapInArrow(
        partial(_sampled_anchors, length=length), "anchor binary"
    ).toArrow()
    fixed_width = anchors["anchor"].cast(pa.binary(ANCHOR_BYTES)).combine_chunks()
    ordered = np.sort(
        np.frombuffer(
            fixed_width.buffers()[1] or b"", f"S{ANCHOR_BYTES}", len(fixed_width)
        )
    )
    return (
        ordered[np.arange(1, buckets) * len(ordered) // buckets]
        if len(ordered)
        else ordered
    )


def _sampled_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        window_bytes = b"".join(batch["window"].to_pylist())
        positions = _anchor_positions(window_bytes, length)[::length]
        yield pa.record_batch(
            {"anchor": [window_bytes[pos : pos + ANCHOR_BYTES] for pos in positions]}
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (doc, offset, bytes) chunks that overlap so each window falls in exactly one."""
    for batch in batches:
        for doc, value in zip(batch["doc"].to_pylist(), batch["text"]):
            text = value.as_py()
            for offset in range(0, len(text) - length + 1, _PIECE_BYTES):
                yield doc, offset, text[offset : offset + _PIECE_BYTES + length - 1]


def _anchor_positions(text: bytes, length: int) -> np.ndarray:
    """Return the start position of each window's anchor, taking the leftmost on hash ties."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    ranks = (words[:-8] * 0x9E3779B97F4A7C15 ^ words[8:]) * 0xC2B2AE3D27D4EB4F
    ranks = ranks >> 32 << 32 | np.arange(len(ranks), dtype=np.uint64)
    num_covered = 1
    num_candidates = length - ANCHOR_BYTES + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        num_covered = num_covered + step
    return ranks.astype(np.int32)


def _build_suffix_records(doc: int, offset: int, text: bytes, length: int) -> Records:
    """Build one record per anchor, for the windows starting ``near`` to ``far`` bytes before it.

    ``context`` holds the bytes of those windows, zero-padded so the anchor is in a fixed column.
    A record identical to the previous one, as in periodic text, is a guaranteed duplicate. It is
    dropped before the shuffle, and its windows are counted in ``echo`` on the run's first record.
    """
    max_offset = length - ANCHOR_BYTES
    positions = _anchor_positions(text, length)
    starts = run_starts(positions)
    anchors = positions[starts]
    ends = np.append(starts[1:], len(positions))
    far = (anchors - starts).astype(np.int16)
    near = (anchors - ends + 1).astype(np.int16)

    padded = bytes(max_offset) + text + bytes(length)
    context = np.ndarray(
        (len(text), max_offset + length), np.uint8, padded, strides=(1, 1)
    )[anchors]
    column_offsets = np.arange(-max_offset, length, dtype=np.int16)
    context *= (column_offsets >= -far[:, None]) & (
        column_offsets < length - near[:, None]
    )

    is_new = np.ones(len(anchors), bool)
    is_new[1:] = (context[1:] != context[:-1]).any(axis=1) | (
        np.diff(far) | np.diff(near) != 0
    )
    new_indices = is_new.nonzero()[0]
    return {
        "doc": np.full(len(new_indices), doc),
        "anchor": anchors[new_indices] + offset,
        "near": near[new_indices],
        "far": far[new_indices],
        "echo": (
            np.append(starts[new_indices[1:]], len(positions)) - ends[new_indices]
        ).astype(np.int32),
        "context": context[new_indices],
    }


def _assign_buckets(suffixes: Records, range_bounds: np.ndarray) -> Records:
    """Add each suffix's ``bucket`` and an ``is_split`` flag for anchors spanning several buckets."""
    max_offset = (suffixes["context"].shape[1] - ANCHOR_BYTES) // 2
    anchor_keys = suffixes["context"][:, max_offset : max_offset + ANCHOR_BYTES].view(
        range_bounds.dtype
    )[:, 0]
    last_bucket = range_bounds.searchsorted(anchor_keys, "right")
    num_splits = np.maximum(
        last_bucket - range_bounds.searchsorted(anchor_keys, "left"), 1
    )
    salt = (suffixes["doc"] + suffixes["anchor"]) * 0x2545F4914F6CDD1D >> 32
    bucket = (last_bucket - salt % num_splits).astype(np.int32)
    return suffixes | {"bucket": bucket, "is_split": num_splits > 1}


def _bucket_repeats(bucket: Records, length: int) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate ranges and the windows that need a cross-bucket check."""
    periodic = take_records(bucket, bucket["echo"] > 0)
    repeat_start = periodic["anchor"] - periodic["near"] + 1
    yield _build_range_batch(
        periodic["doc"], repeat_start, repeat_start + periodic["echo"] - 1 + length
    )

    max_offset = length - ANCHOR_BYTES
    forward_order = multikey_quicksort(bucket["context"][:, max_offset:])
    forward_lcp = common_prefix_lengths(bucket["context"][forward_order, max_offset:])
    same_anchor = forward_lcp >= ANCHOR_BYTES
    is_candidate = (
        same_anchor | np.roll(same_anchor, -1) | bucket["is_split"][forward_order]
    )
    suffixes = take_records(bucket, forward_order[is_candidate])
    forward_lcp = forward_lcp[is_candidate]
    reversed_context = suffixes["context"][:, length - 1 :: -1]
    backward_order = multikey_quicksort(reversed_context)
    backward_lcp = common_prefix_lengths(reversed_context[backward_order])
    backward_rank = np.argsort(backward_order)

    doc, anchor = suffixes["doc"], suffixes["anchor"]
    corpus_order = np.lexsort((anchor, doc))
    near = suffixes["near"][corpus_order]
    far = suffixes["far"][corpus_order]
    min_dup_offset = np.full(len(doc), max_offset + 1)
    max_dup_offset = np.full(len(doc), -1)
    for offset in range(max_offset + 1):
        indices = corpus_order[(near <= offset) & (offset <= far)]
        right_class = np.cumsum(forward_lcp < length - offset)[indices]
        left_class = np.cumsum(backward_lcp < ANCHOR_BYTES + offset)[
            backward_rank[indices]
        ]
        is_duplicate = pd.Series(right_class << 32 | left_class).duplicated().to_numpy()
        duplicates = indices[is_duplicate]
        min_dup_offset[duplicates], max_dup_offset[duplicates] = (
            np.minimum(min_dup_offset[duplicates], offset),
            offset,
        )
        if len(unresolved := indices[~is_duplicate & suffixes["is_split"][indices]]):
            windows = suffixes["context"][unresolved, max_offset - offset :][:, :length]
            start = anchor[unresolved] - offset
            yield _build_range_batch(
                doc[unresolved],
                start,
                start + length,
                [row.tobytes() for row in windows],
            )
    # Every window of a suffix contains its anchor, so its duplicate windows merge into one range.
    hit = max_dup_offset >= 0
    yield _build_range_batch(
        doc[hit],
        anchor[hit] - max_dup_offset[hit],
        anchor[hit] - min_dup_offset[hit] + length,
    )


def _build_range_batch(
    doc: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    windows: list[bytes] | None = None,
) -> pa.RecordBatch:
    window = (
        pa.array(windows, pa.binary()) if windows else pa.nulls(len(doc), pa.binary())
    )
    return pa.record_batch(
        {
            "doc": doc,
            "start": start.astype(np.int64),
            "end": end.astype(np.int64),
            "window": window,
        }
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each document's ranges into maximal spans and return the remaining bytes and spans."""
    results = []
    for text, doc_ranges in zip(texts, ranges):
        if not doc_ranges.is_valid:
            results.append((None, []))
            continue
        starts, ends = (
            np.sort(doc_ranges.values.field(name)) for name in ("start", "end")
        )
        is_gap = starts[1:] > ends[:-1]
        starts, ends = starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]
        text_bytes = text.as_py()
        kept_bytes = b"".join(
            text_bytes[a:b] for a, b in zip([0, *ends], [*starts, len(text_bytes)])
        )
        results.append((kept_bytes, list(zip(starts.tolist(), ends.tolist()))))
    return pa.array(results, _CUT)
