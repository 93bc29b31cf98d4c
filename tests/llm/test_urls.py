import re

import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id

from tests.llm.corpora import ASCII_LOWER, collect_results, with_conflicting_columns
from tests.support import evaluate_on, physical_plan, rows_of, table
from txnscore.llm.queries import URL_RULES
from txnscore.llm.urls import (
    canonical_url,
    apply_url_rules,
    bloom_filter_keys,
    page_rules,
    site_rules,
)

# Synthetic URLs.
HOSTS = "com EXAMPLE.com www.example.com a.www.example.com notexample.com x.net É.net".split()
PATHS = ("", "/", "/en", "/en/a?q#f", "/es/", "/FR/")
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://x.net?/es/",
    "a://x.net/es/b://com/",
]
URLS = [
    *(f"https://{host}{path}" for host in HOSTS for path in PATHS),
    *EDGE_CASE_URLS,
    "http://x.net/fr/" + "long/" * 50_000,
]


def pages(spark, urls):
    rows = list(enumerate(urls))
    return with_conflicting_columns(spark, "page_id long, url string", rows)


def judged_plainly(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(ASCII_LOWER)
    matches = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("bits_per_rule", [16, 0.01])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(spark, bits_per_rule):
    unrelated_df = spark.range(500).select(
        format_string("http://other.org/%d", "id").alias("url")
    )
    rules_df = site_rules(spark, URL_RULES).unionByName(page_rules(unrelated_df))
    rows = collect_results(
        apply_url_rules(pages(spark, URLS), rules_df, bits_per_rule=bits_per_rule),
        "page_id",
    )
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual == list(map(judged_plainly, URLS))


def test_blocklist_matches_equivalent_urls(spark, large_table_routes):
    blocklist_df = table(
        spark, "url string", ("http://a.com/x?a=1&b=2",), (None,), ("junk",)
    )
    tied_rules = [
        ("allow", "com", "/"),
        ("allow", "b.com", "/"),
        ("block", "b.com", "/"),
    ]
    tied_rules += [(None, "a.com", "")]
    rules_df = site_rules(spark, tied_rules).unionByName(page_rules(blocklist_df))
    urls = [
        "HTTPS://A.com:443/x?b=2&utm_source=z&a=1#top",
        "http://a.com/x?a=2",
        "http://b.com/",
    ]
    rows = [(page_id, url) for page_id in (None, 1, 1, *range(2, 30)) for url in urls]
    result_df = apply_url_rules(
        with_conflicting_columns(spark, "page_id long, url string", rows), rules_df
    )
    verdicts = [
        (row["url"], row["verdict"]) for row in collect_results(result_df, "page_id")
    ]
    assert len(verdicts) == len(rows)
    assert set(verdicts) == set(zip(urls, ["block", "allow", "block"]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id", "string(id) AS key", "array(string(id)) AS keys"
    )
    matched_df = bloom_filter_keys(
        keys_df, keys_df.filter("id < 4000"), blocks=1000
    ).filter("size(keys) > 0")
    assert "AS bloom" not in physical_plan(matched_df)
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 4000)", "count_if(id >= 4000)"
    ).first()
    assert true_positives == 4000 and 0 < false_positives < 360


def test_pages_without_bloom_filter_match_are_not_shuffled(spark, large_table_routes):
    url = format_string("http://a.org/%d", "id").alias("url")
    crawl_df = spark.range(3000, numPartitions=1).select(
        col("id").alias("page_id"), url
    )
    result_df = apply_url_rules(crawl_df, page_rules(crawl_df.filter("page_id < 100")))
    assert rows_of(result_df.filter("verdict = 'block'"), "page_id") == [
        (n,) for n in range(100)
    ]
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) > 2800


def test_canonicalizes_urls(spark):
    urls = [
        "http://me@A.com.:80",
        "http://a.com:8080/P?&b&a#x",
        "http://a.com/?gclid=1",
    ]
    actual = evaluate_on(spark, canonical_url(col("x")), urls, "string")
    assert actual == ["a.com/", "a.com:8080/P?a&b", "a.com/"]


def test_handles_empty_rules_and_empty_input(spark):
    (row,) = collect_results(
        apply_url_rules(pages(spark, URLS[:1]), site_rules(spark, []), "block"),
        "page_id",
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
    assert apply_url_rules(pages(spark, []), site_rules(spark, URL_RULES)).isEmpty()
