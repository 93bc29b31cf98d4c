import zlib

import pytest

from tests.support import assert_matches_sql, collect_by_key
from txnscore.llm import queries, queries_sql
from txnscore.sources.tables import load_table


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_shard_manifest_covers_every_document(spark, tiny_dir):
    texts = collect_by_key(load_table(spark, tiny_dir, "documents"), "doc_id", "text")
    manifest = collect_by_key(queries.document_shards(spark, tiny_dir), "doc_id")
    assert manifest.keys() == texts.keys()
    for doc_id, row in manifest.items():
        data = texts[doc_id].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)
