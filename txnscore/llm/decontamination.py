"""Find benchmark passages in documents using a prefix-filtered containment join.

Each benchmark item is split into word windows, and each window is a set of shingles. A document
can only contain a window if it contains all of its shingles, so under any ordering a one-shingle
prefix is enough. Ordering by corpus frequency makes that prefix the rarest shingle. Each of its
occurrences gives a candidate start position; length and position filters drop candidates that
don't fit in the document, and the rest are verified word by word.

When the windows are small enough to broadcast, they are verified in the task that scans the text.
Joining the results back then shuffles only the columns that the caller uses downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from txnscore.functions.values import named
from txnscore.llm.tables import (
    pack_input_columns,
    field,
    deduplicate_by_id,
    unpack_input_columns,
    stored,
)
from txnscore.llm.text import ascii_lower, index_range, split_words
from txnscore.plans.shapes import evaluated_once
from txnscore.plans.skew import fits_broadcast, join_lookup, repartition_small_scan

# Runs of ASCII characters other than digits and lowercase letters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A to Z are lowercased, and non-alphanumeric ASCII characters separate words. Adds:

    - ``n_words``, and ``n_hit``, the number of words covered by any matching window;
    - ``hit_words``, their 0-based positions, and ``items``, the sorted ids of the matched items;
    - ``contaminated``: true if ``n_hit`` is nonzero and at least ``min_hit_percent`` of all words.

    Null and empty texts have no words and match nothing; long texts are never truncated. An item
    with a null id produces hits but isn't listed, and duplicate items count once. Documents are
    deduplicated with ``deduplicate_by_id``. An empty benchmark flags no documents.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(named(id_col).alias("doc"), named(text_col).alias("text"))
    windows = stored(_benchmark_windows(benchmark, window_words))
    packed_docs = pack_input_columns(docs, doc=named(id_col))
    docs_with_hits = _with_hits(
        packed_docs, field(text_col), repartition_small_scan(texts), windows
    )
    n_words = col("n_words").cast("long")
    n_hit = size("hit").cast("long")
    return unpack_input_columns(
        docs_with_hits,
        n_words=n_words,
        n_hit=n_hit,
        hit_words=col("hit"),
        items=col("items"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    )


def _tokenize(text: Column) -> Column:
    return split_words(ascii_lower(text), _SEPARATOR)


def _with_words(df: DataFrame, text: Column, keep_cols: list[str]) -> DataFrame:
    tokenized = evaluated_once(df.select(*keep_cols, _tokenize(text).alias("words")))
    return tokenized.withColumn("n_words", size("words"))


def _shingle_hash(words: Column, position: Column, width: Column) -> Column:
    """Hash the ``width`` words starting at ``position``."""
    shingle_words = (
        when(i < width, words[position + i]) for i in range(_SHINGLE_WORDS)
    )
    return xxhash64(*shingle_words)


def _with_shingles(
    df: DataFrame, widths: list[int], keep_cols: list[str | Column]
) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``width`` and ``position``.

    An array shorter than the width yields one row with a null position. Higher-order functions are
    avoided here and in the steps that keep ``words``: only codegen passes an array on without
    copying it.
    """
    width = col("width")
    position = col("position")
    return (
        df.withColumn("width", explode(lit(widths)))
        .withColumn("position", explode_outer(index_range(size("words") - width + 1)))
        .select(
            *keep_cols,
            width,
            position,
            _shingle_hash(col("words"), position, width).alias("shingle"),
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``words`` and the ``items`` that contain it."""
    items = benchmark.select("item_id", _tokenize(col("text")).alias("item"))
    n_words = size("item")
    n_windows = least(n_words, greatest(n_words - window_words + 1, lit(1)))
    windows = transform(
        index_range(n_windows), lambda start: F.slice("item", start + 1, window_words)
    )
    return (
        items.select("item_id", explode(windows).alias("words"))
        .groupBy("words")
        .agg(collect_set("item_id").alias("items"))
        .withColumn("window", unhex(md5(array_join("words", " "))))
    )


def _with_hits(
    packed_docs: DataFrame, text: Column, texts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each document's ``row`` with ``n_words``, ``hit`` positions and matched ``items``."""
    length = size("words").alias("length")
    shingle_width = least(size("words"), lit(_SHINGLE_WORDS)).alias("own_width")
    widths = sorted(windows.agg(collect_set(shingle_width)).first()[0]) or [
        _SHINGLE_WORDS
    ]
    window_shingles = _with_shingles(windows, widths, ["window", length, shingle_width])
    window_shingles = window_shingles.filter("width = own_width").withColumnRenamed(
        "position", "offset"
    )

    tokenized = _with_words(texts, col("text"), ["doc"])
    corpus = _with_shingles(tokenized, widths, ["doc", "words", "n_words"]).drop(
        "width"
    )
    vocabulary = stored(window_shingles.select("shingle").distinct())
    doc_shingles = corpus.drop("words").filter("position IS NOT NULL")
    occurrences = join_lookup(doc_shingles, vocabulary, "shingle")

    passages = windows.withColumnRenamed("words", "passage")
    if fits_broadcast(passages):
        hits = _find_hits_by_broadcast(
            corpus, _build_prefix_index(window_shingles, occurrences), passages
        )
        # Pin the partition count, or AQE would coalesce these narrow rows into very large sorts.
        n_partitions = int(
            packed_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return packed_docs.repartition(n_partitions, "doc").join(hits, "doc")
    occurrences = stored(occurrences)
    prefix_matches = join_lookup(
        occurrences, _build_prefix_index(window_shingles, occurrences), "shingle"
    )
    return _find_hits_by_shuffle(packed_docs, text, prefix_matches, passages)


def _build_prefix_index(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Index windows by their rarest ``shingle``, listing each shingle's windows in ``owners``."""
    frequencies = stored(occurrences.groupBy("shingle").count())
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
    return stored(
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .groupBy("rarest.shingle")
        .agg(collect_list(struct("window", "length", "rarest.offset")).alias("owners"))
    )


def _candidates(prefix_matches: DataFrame) -> DataFrame:
    """Explode ``owners`` into one row per ``window``, with a null ``start`` if out of bounds."""
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    return prefix_matches.select("*", inline_outer("owners")).withColumn(
        "start", when(in_bounds, start)
    )


def _find_hits_by_broadcast(
    corpus: DataFrame, prefix_index: DataFrame, passages: DataFrame
) -> DataFrame:
    """Match a small benchmark using broadcast joins, returning one narrow row per document."""
    # Keep each document's first row even without a hit, to preserve its word count.
    is_first = zeroifnull("position") == 0
    prefix_matches = corpus.join(broadcast(prefix_index), "shingle", "left")
    candidates = _candidates(prefix_matches.filter(isnotnull("owners") | is_first))
    hit_positions = _matched_positions(col("passage"), col("start")).alias("covered")
    verified = candidates.join(broadcast(passages), "window", "left").select(
        "doc", "n_words", "position", "items", hit_positions
    )
    is_hit = isnotnull("covered")
    hits = evaluated_once(verified).filter(is_hit | is_first)
    return hits.groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        _sorted_union(collect_list("covered")).alias("hit"),
        _sorted_union(collect_set(when(is_hit, col("items")))).alias("items"),
    )


def _find_hits_by_shuffle(
    packed_docs: DataFrame, text: Column, prefix_matches: DataFrame, passages: DataFrame
) -> DataFrame:
    """Match a large benchmark by shuffle-joining documents to candidates and verifying each."""
    window_starts = (
        _candidates(prefix_matches)
        .filter("start IS NOT NULL")
        .groupBy("doc", "window")
        .agg(collect_list("start").alias("starts"))
    )
    by_doc = join_lookup(window_starts, passages, "window").groupBy("doc")
    candidates = by_doc.agg(
        collect_list(struct("passage", "items", "starts")).alias("listed")
    )
    tokenized = _with_words(
        packed_docs.join(candidates, "doc", "left"), text, ["row", "listed"]
    )

    def verify_candidate(candidate: Column) -> Column:
        spans = transform(
            candidate["starts"],
            lambda start: _matched_positions(candidate["passage"], start),
        )
        hit_positions = flatten(array_compact(spans))
        return struct(candidate["items"].alias("items"), hit_positions.alias("covered"))

    matches = F.filter(
        transform("listed", verify_candidate), lambda m: size(m["covered"]) > 0
    )
    verified = tokenized.select(
        "row", "n_words", coalesce(matches, array()).alias("matches")
    )
    docs_with_hits = evaluated_once(verified).select(
        "row",
        "n_words",
        _sorted_union(col("matches.covered")).alias("hit"),
        _sorted_union(col("matches.items")).alias("items"),
    )
    return evaluated_once(docs_with_hits)


def _matched_positions(passage: Column, start: Column) -> Column:
    """Return the word positions a passage covers from ``start``, or null if it doesn't match."""
    length = size(passage)
    is_match = F.slice("words", start + 1, length) == passage
    return when(is_match, sequence(start, start + length - 1))


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
