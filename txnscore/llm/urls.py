"""URL matching against allowlist and blocklist rules.

A URL's lookup keys are its canonical form and each (parent domain, path prefix) pair that a rule
could match. A blocked Bloom filter built from the rules discards nearly all of these keys before
the shuffle. The remaining candidates go through an exact hash join, which removes false positives.
Pages with no candidate keys are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    flatten,
    get,
    isnotnull,
    left,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from txnscore.functions.values import named
from txnscore.llm.tables import pack_input_columns, unpack_input_columns, stored
from txnscore.llm.text import ascii_lower, null_to_empty
from txnscore.plans.shapes import create_literal_table
from txnscore.plans.skew import join_lookup

ALLOW, BLOCK = "allow", "block"
# Caps the Bloom filter at 64 MiB. Larger rule sets only send more false positives to the join.
MAX_FILTER_BLOCKS = 2**23

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)="
_BLOOM_HASH_COUNT = 5


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Strip the scheme, user info, default port, fragment and tracking parameters, and sort the query."""
    host = regexp_replace(url_host(url), r"^.*@|\.?(:80|:443)?$", "")
    parameters = F.filter(
        split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat_ws("?", concat(host, regexp_replace(url_path(url), "^$", "/")), query)


def site_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build (verdict, host, path) rules that match a path prefix on a host and its subdomains."""
    rules_df = create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )
    return rules_df.withColumn("exact", lit(False))


def page_rules(
    urls: DataFrame, verdict: str = BLOCK, url_col: str = "url"
) -> DataFrame:
    """Build single-page rules, each matching any URL with the same canonical form."""
    canonical = canonical_url(named(url_col))
    return urls.select(
        lit(verdict).alias("verdict"),
        substring_index(canonical, "/", 1).alias("host"),
        regexp_replace(canonical, "^[^/]*", "").alias("path"),
        lit(True).alias("exact"),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    bits_per_rule: float = 16,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, highest-precedence matching ``rule`` and ``verdict``.

    ``rules`` is any union of ``site_rules`` and ``page_rules`` outputs, of any size. Precedence
    goes to page rules over site rules, then to the longer rule, then to the blocking rule. Rules
    without a host or verdict are ignored.

    All rows are preserved, including duplicates and null ids; the id is only used to salt hot URLs.
    Unmatched URLs, such as those that are null or lack ``://``, get a null rule and
    ``default_verdict``. Empty input produces empty output.
    """
    rules_df = stored(_deduplicate_rules(rules))
    is_site_rule = ~col("exact")
    num_rules, domain_depths, path_lengths = rules_df.agg(
        count("*"),
        collect_set(when(is_site_rule, col("depth"))),
        collect_set(when(is_site_rule, col("path_length"))),
    ).first()

    blocks = min(MAX_FILTER_BLOCKS, int(num_rules * bits_per_rule / 64) + 1)
    url = null_to_empty(named(url_col))
    keys = _lookup_keys(url, domain_depths, path_lengths)
    keyed_df = pack_input_columns(
        pages, url=url, salt=xxhash64(named(id_col)), keys=keys
    )
    filtered_df = bloom_filter_keys(keyed_df, rules_df, blocks)
    unmatched_df = filtered_df.filter("size(keys) = 0")
    candidates_df = filtered_df.filter("size(keys) > 0")

    # With a plain explode, Spark would evaluate the keys twice more to check that they are non-empty.
    probes_df = filtered_df.select(
        "url", "salt", explode_outer("keys").alias("key")
    ).dropna()
    matches_df = join_lookup(probes_df, rules_df, "key")
    precedence = struct(
        "exact", F.length("rule"), col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = matches_df.groupBy("url", "salt").agg(
        F.max(precedence).alias("winner")
    )
    resolved_df = candidates_df.join(best_matches_df, ["url", "salt"], "left")
    return unpack_input_columns(
        resolved_df.unionByName(unmatched_df, allowMissingColumns=True),
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default_verdict)),
    )


def bloom_filter_keys(df: DataFrame, lookup_df: DataFrame, blocks: int) -> DataFrame:
    """Filter the ``keys`` array with a Bloom filter built from the ``key`` column of ``lookup_df``.

    All bits for a key fall in one 64-bit block, so each probe reads a single word.
    """

    def get_block_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 6 * _BLOOM_HASH_COUNT), lit(blocks)).cast(
            "int"
        )

    def build_mask(key_hash: Column) -> Column:
        word = lit(0).cast("long")
        for hash_index in range(_BLOOM_HASH_COUNT):
            bit = shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
            word = word.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
        return word

    def might_contain(key_hash: Column) -> Column:
        # Reference the filter only once so it is read in place rather than copied into every row.
        return (
            build_mask(key_hash).bitwiseAND(
                bitwise_not(get("bloom", get_block_index(key_hash)))
            )
            == 0
        )

    key_hash = xxhash64("key")
    zero_blocks_df = lookup_df.sparkSession.range(blocks).selectExpr(
        "int(id) AS block", "0L AS word"
    )
    masks_df = lookup_df.select(
        get_block_index(key_hash).alias("block"), build_mask(key_hash).alias("word")
    )
    blocks_df = (
        masks_df.unionByName(zero_blocks_df)
        .groupBy("block")
        .agg(bit_or("word").alias("word"))
    )
    bloom_df = blocks_df.agg(sort_array(collect_list(struct("block", "word")))["word"])
    candidate_keys = F.filter(
        "keys", lambda key: _evaluate_once(might_contain, xxhash64(key))
    )
    return (
        df.withColumn("bloom", bloom_df.scalar())
        .withColumn("keys", candidate_keys)
        .drop("bloom")
    )


def _evaluate_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), function)[0]


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = null_to_empty(col("path"))
    is_exact = coalesce("exact", lit(False))
    normalized_df = rules.filter((host != "") & isnotnull("verdict")).select(
        when(is_exact, concat(host, path))
        .otherwise(_site_key(host, path))
        .alias("key"),
        concat(host, path).alias("rule"),
        is_exact.alias("exact"),
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    strictest_verdict = F.max(struct(col("verdict") == BLOCK, "verdict"))["verdict"]
    return normalized_df.groupBy(*normalized_df.columns[:-1]).agg(
        strictest_verdict.alias("verdict")
    )


def _lookup_keys(
    url: Column, domain_depths: list[int], path_lengths: list[int]
) -> Column:
    """Return a site key for each domain depth and path prefix length, plus the canonical URL."""

    def build_site_keys(parts: Column) -> Column:
        domains = array(
            *(substring_index(parts["host"], ".", -depth) for depth in domain_depths)
        )
        lengths = lit(path_lengths).cast("array<int>")
        prefixes = array_distinct(
            transform(lengths, lambda length: left(parts["path"], length))
        )
        keys_by_domain = transform(
            array_distinct(domains.cast("array<string>")),
            lambda domain: transform(
                prefixes, lambda prefix: _site_key(domain, prefix)
            ),
        )
        return flatten(keys_by_domain)

    parts = struct(url_host(url).alias("host"), url_path(url).alias("path"))
    return array_append(_evaluate_once(build_site_keys, parts), canonical_url(url))


def _site_key(host: Column, path: Column) -> Column:
    # "#" is a safe separator because it never appears in a host, path or canonical URL.
    return concat(host, lit("#"), path)
