"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from txnscore.llm.decontamination import find_contamination
from txnscore.llm.domains import DomainModel, fit_domains
from txnscore.llm.embeddings import near_duplicate_vectors
from txnscore.llm.jaccard import near_duplicate_groups
from txnscore.llm.language import fit_languages, identify_languages
from txnscore.llm.mixing import mix_to_targets
from txnscore.llm.repeats import remove_repeats
from txnscore.llm.sharding import assign_shards, shard_of
from txnscore.llm.text import utf8_bytes
from txnscore.llm.urls import ALLOW, BLOCK, apply_url_rules, site_rules
from txnscore.sources.tables import load_table

DOMAIN_WEIGHTS = {"prose": 0.95, "junk": 0.05, "toxic": 0.0}
SHARD_WEIGHTS = (1.0,) * 24
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def fit_content_domains(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DomainModel:
    """Train a prose/junk/toxic classifier on the labelled subset of ``docs``."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "junk")
        .when((col("quality") == 1) & (col("toxic") == 0), "prose")
    )
    labels = load_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
    return fit_domains(docs, labels)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates for the target domain mix at the current token count."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    model = fit_content_domains(spark, docs, data_dir)
    mixed = mix_to_targets(docs, model, DOMAIN_WEIGHTS, max_rate=4)
    posteriors = (
        col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    )
    return mixed.select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its shard after adding a 25th."""
    text = utf8_bytes(col("text"))
    records = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_of(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    is_held_out = crc32(utf8_bytes(col("doc_id"))) % 3 == 1
    docs = load_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("lang_shares").alias("n_languages"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that already occurred earlier."""
    return remove_repeats(_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, site_rules(spark, URL_RULES)).drop("url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = _texts(spark, data_dir)
    return near_duplicate_groups(docs, shingle_words=4, threshold=0.85).drop("text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    embeddings = load_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return near_duplicate_vectors(embeddings, threshold=0.93).drop("embedding", "label")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by word 13-grams from the benchmark."""
    contamination = find_contamination(
        _texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
