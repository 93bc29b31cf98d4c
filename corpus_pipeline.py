"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables that
also holds ``benchmark`` and ``labels``. All but the last filter ``docs`` without modifying rows.

The first stage drops texts that are null, empty or have no letters; the second drops null ids and
deduplicates by id. Long texts are not truncated. Other columns may contain nulls, and extra columns
of any name except ``shard`` and ``slot`` are passed through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, map_values

from txnscore.functions.values import named
from txnscore.llm.decontamination import find_contamination
from txnscore.llm.jaccard import near_duplicate_groups
from txnscore.llm.language import fit_languages, identify_languages
from txnscore.llm.mixing import explode_copies, mix_to_targets
from txnscore.llm.queries import DOMAIN_WEIGHTS, SHARD_WEIGHTS, fit_content_domains
from txnscore.llm.sharding import assign_shards
from txnscore.plans.scratch import new_scratch_path, scratch_scope
from txnscore.sources.tables import load_table

MIN_KNOWN_LANGUAGE_SHARE = 0.5

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or with less than half of their text in labelled languages.

    A text may mix any number of labelled languages. If no document has a ``lang`` label, only
    documents with no letters are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_prefix_passthrough_columns(docs), model)
    known_share = aggregate(map_values("lang_shares"), lit(0.0), lambda acc, x: acc + x)
    return _restore_column_names(
        predictions.filter(known_share >= MIN_KNOWN_LANGUAGE_SHARE), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    grouped = near_duplicate_groups(
        _prefix_passthrough_columns(docs),
        shingle_words=5,
        threshold=0.8,
        count_links=False,
    )
    return _restore_column_names(grouped.filter("doc_id = component_id"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    flagged = find_contamination(
        _prefix_passthrough_columns(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged.filter("NOT contaminated"), docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep prose and downsample the other domains to the target mix, without replacement."""
    model = fit_content_domains(spark, docs, sf_dir)
    mixed = mix_to_targets(
        _prefix_passthrough_columns(docs),
        model,
        DOMAIN_WEIGHTS,
        token_share=None,
        max_rate=1,
    )
    return _restore_column_names(explode_copies(mixed), docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and ``slot``."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix the columns that operators don't read, so output columns cannot overwrite them."""
    return docs.toDF(*map(_prefixed_name, docs.columns))


def _restore_column_names(filtered: DataFrame, docs: DataFrame) -> DataFrame:
    return filtered.select(
        *(named(_prefixed_name(name)).alias(name) for name in docs.columns)
    )


def _prefixed_name(name: str) -> str:
    return name if name in _OPERATOR_INPUT_COLUMNS else f"input_{name}"
