"""Per-document word shingle sets, ranked by document frequency across the corpus.

A *singleton* shingle occurs in only one document and cannot contribute to any overlap, so it only
counts towards the set size. Most documents have too many singletons to reach the similarity
threshold and are pruned as candidates here.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from txnscore.functions.values import total
from txnscore.llm.buckets import BLOCKS, Buckets, Records, run_starts, take_records
from txnscore.llm.tables import stored
from txnscore.plans.skew import repartition_small_scan

SHINGLES_PER_BUCKET = 1_000_000
# Approximate sample size for detecting hot shingles. Also bounds the broadcast hot shingle list.
SAMPLE_SHINGLES = 2_000_000

_HOT_MIN_OCCURRENCES = 8
_BYTES_PER_WORD = 6
# A token is a long that packs, from high to low bits: frequency class, bucket, index in the bucket.
_CLASS_SHIFT = 57
_BUCKET_SHIFT = 30
_HOT_CLASS = 63
_SET_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
    }
)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. If there are fewer than
    ``width`` words, they form a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ shingles >> 29) * 0x9E3779B97F4A7C15 + word_hashes[
            offset : offset + num_shingles
        ]
    sorted_hashes = np.sort(shingles.view(np.int64))
    return sorted_hashes[run_starts(sorted_hashes)]


def build_ranked_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize one row per ``doc`` whose binary ``text`` contains at least one word.

    ``size`` is the number of shingles. ``tokens`` encodes the non-singleton shingles, rarest first,
    and is null if there are too few to reach ``threshold``. Equal sets have the same ``digest``.

    Shingles are hash-partitioned for counting, and the shared ones are then regrouped by document.
    Hot shingles would skew their buckets, so they bypass counting and rank last. The sample used
    to detect them affects only routing and token order, never the overlap between sets.
    """
    spark = texts.sparkSession
    estimated_shingles = texts.agg(total(length("text"))).first()[0] / _BYTES_PER_WORD
    hot_hashes = spark.sparkContext.broadcast(
        _hot_shingles(texts, width, estimated_shingles)
    )
    buckets = Buckets.sized(spark, estimated_shingles, SHINGLES_PER_BUCKET)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_hashes = _iter_shingle_hashes(batches, width)
        return buckets.send(
            _bucket_by_shingle(*pair, hot_hashes.value, buckets.count)
            for pair in doc_hashes
        )

    def count_shingles(received_buckets: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        return buckets.send(
            _shared_tokens(bucket, buckets.count) for bucket in received_buckets
        )

    def build_set_batches(
        received_buckets: Iterator[Records],
    ) -> Iterator[pa.RecordBatch]:
        return (_assemble_sets(bucket, threshold) for bucket in received_buckets)

    shared_df = buckets.receive(
        repartition_small_scan(texts).mapInArrow(partition_shingles, BLOCKS),
        count_shingles,
        BLOCKS,
    )
    return stored(
        buckets.receive(shared_df, build_set_batches, from_arrow_schema(_SET_SCHEMA))
    )


def _iter_shingle_hashes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            if len(hashes := shingle_hashes(text.as_py(), width)):
                yield doc, hashes


def _hot_shingles(
    texts: DataFrame, width: int, estimated_shingles: float
) -> np.ndarray:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"shingle": hashes})
            for _, hashes in _iter_shingle_hashes(batches, width)
        )

    sample_interval = int(estimated_shingles // SAMPLE_SHINGLES) + 1
    sample_df = texts.where(pmod(xxhash64("doc"), lit(sample_interval)) == 0)
    counts_df = (
        sample_df.mapInArrow(explode_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    hot_df = counts_df.where(col("count") >= _HOT_MIN_OCCURRENCES).orderBy(
        desc("count"), "shingle"
    )
    return np.sort(
        hot_df.limit(SAMPLE_SHINGLES // _HOT_MIN_OCCURRENCES)
        .toArrow()["shingle"]
        .to_numpy()
    )


def _doc_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((doc_ids * 0x2545F4914F6CDD1D >> 32) % num_buckets).astype(np.int32)


def _bucket_by_shingle(
    doc: int, hashes: np.ndarray, hot_hashes: np.ndarray, num_buckets: int
) -> Records:
    """Build a document's shuffle records: hashes to count, and ``final`` tokens that skip counting.

    One final token holds the negated set size, so the size is preserved even if every shingle is
    a singleton.
    """
    hot_indices = hot_hashes.searchsorted(hashes)
    is_hot = (
        hot_hashes.take(hot_indices, mode="clip") == hashes
        if len(hot_hashes)
        else np.zeros(len(hashes), bool)
    )
    tokens = np.append(
        np.where(is_hot, _HOT_CLASS << _CLASS_SHIFT | hot_indices, hashes), -len(hashes)
    )
    is_final = np.append(is_hot, True)
    doc_ids = np.full(len(tokens), doc)
    return {
        "bucket": np.where(
            is_final, _doc_bucket(doc_ids[:1], num_buckets), tokens % num_buckets
        ).astype(np.int32),
        "doc": doc_ids,
        "token": tokens,
        "final": is_final,
    }


def _shared_tokens(bucket: Records, num_buckets: int) -> Records:
    """Drop a bucket's singleton shingles and encode the rest as tokens that sort rarest first."""
    keep_mask = bucket.pop("final")
    indices = (~keep_mask).nonzero()[0]
    indices = indices[bucket["token"][indices].argsort()]
    frequency = np.diff(run_starts(bucket["token"][indices]), append=len(indices))
    is_shared = frequency > 1
    frequency_class = np.minimum(2 * np.log2(frequency), _HOT_CLASS - 1).astype(
        np.int64
    )
    tokens = (
        frequency_class << _CLASS_SHIFT
        | int(bucket["bucket"][0]) << _BUCKET_SHIFT
        | is_shared.cumsum()
    )
    bucket["token"][indices], keep_mask[indices] = tokens.repeat(
        frequency
    ), is_shared.repeat(frequency)
    shared_records = take_records(bucket, keep_mask)
    return shared_records | {"bucket": _doc_bucket(shared_records["doc"], num_buckets)}


def _assemble_sets(bucket: Records, threshold: Fraction) -> pa.RecordBatch:
    bucket = take_records(bucket, bucket["doc"].argsort())
    starts = run_starts(bucket["doc"])
    rows = []
    for start, doc_tokens in zip(starts, np.split(bucket["token"], starts[1:])):
        row = {"doc": int(bucket["doc"][start]), "size": -int(doc_tokens.min())}
        if (len(doc_tokens) - 1) * threshold.denominator >= row[
            "size"
        ] * threshold.numerator:
            tokens = np.sort(doc_tokens)[1:]
            singleton_marker = (
                b"" if len(tokens) == row["size"] else b"private to %d" % row["doc"]
            )
            row |= {
                "tokens": tokens,
                "digest": xxhash.xxh3_128_digest(tokens.tobytes() + singleton_marker),
            }
        rows.append(row)
    return pa.RecordBatch.from_pylist(rows, _SET_SCHEMA)
