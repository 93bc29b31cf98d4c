"""Tests that streaming jobs match batch results regardless of input batching or crashes."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from txnscore.models.trained import TrainingSet
from txnscore.queries import inputs, streams_sql
from txnscore.sources import outputs
from txnscore.sources.outputs import OutputFolder
from txnscore.streaming import requests, transactions
from txnscore.streaming.runner import current_rows, request_stream, transaction_stream

SOURCES = {"scoring_requests": request_stream, "raw_transactions": transaction_stream}


@pytest.fixture(params=["before", "after"])
def run_with_a_crash(request, spark, tiny_dir, tmp_path, stop_once, monkeypatch):
    """Stream a shuffled table in three micro-batches, injecting a crash at the second commit."""
    monkeypatch.setattr(outputs, "EDITIONS_BEFORE_REWRITE", 2)
    input_dir = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    input_dir.mkdir()

    def run(job, table_name, **options):
        def process_available_files():
            stream = SOURCES[table_name](spark, input_dir, files_per_batch=1)
            job(stream, output, **options).awaitTermination()

        source = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
        indices = np.random.default_rng(0).permutation(len(source))
        first, second, third = map(source.take, np.array_split(indices, 3))
        pq.write_table(first, input_dir / "1.parquet")
        process_available_files()
        pq.write_table(second, input_dir / "2.parquet")
        stop_once(request.param)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            process_available_files()
        pq.write_table(third, input_dir / "3.parquet")
        process_available_files()
        return output

    return run


def test_requests_are_scored_or_rejected_exactly_once(
    spark, tiny_dir, run_with_a_crash
):
    output = run_with_a_crash(
        requests.serve_requests, "scoring_requests", registry=tiny_dir
    )
    responses, rejects = map(OutputFolder(spark, output).read, ("responses", "rejects"))
    assert_matches_sql(responses, streams_sql.SCORE_REQUESTS_STREAM, tiny_dir)
    assert (
        responses.count() + rejects.count() == inputs.requests(spark, tiny_dir).count()
    )


def test_current_scores(spark, tiny_dir, run_with_a_crash):
    output = run_with_a_crash(
        requests.keep_current_scores, "scoring_requests", registry=tiny_dir
    )
    df = current_rows(spark, output, "customer_id")
    assert_matches_sql(df, streams_sql.STREAM_CURRENT_SCORES, tiny_dir)


def test_hourly_report(spark, tiny_dir, run_with_a_crash):
    output = run_with_a_crash(
        requests.keep_hourly_report, "scoring_requests", registry=tiny_dir
    )
    df = requests.read_hourly_report(spark, output)
    assert_matches_sql(df, streams_sql.STREAM_HOURLY_SCORING, tiny_dir)


def test_requests_are_deduplicated_across_batches(spark, tiny_dir, tmp_path):
    source = pq.read_table(f"{tiny_dir}/scoring_requests.parquet")
    for i, batch in enumerate([source[:50], source, source, source[:0]]):
        pq.write_table(batch, tmp_path / f"{i}.parquet")
    stream = request_stream(spark, f"{tmp_path}/*.parquet", files_per_batch=1)
    requests.keep_hourly_report(stream, f"{tmp_path}/out", tiny_dir).awaitTermination()
    report = requests.read_hourly_report(spark, f"{tmp_path}/out")
    assert_matches_sql(report, streams_sql.STREAM_HOURLY_SCORING, tiny_dir)


def test_customer_aggregates(spark, tiny_dir, run_with_a_crash):
    output = run_with_a_crash(transactions.keep_customer_aggregates, "raw_transactions")
    df = current_rows(spark, output, "customer_id")
    assert_matches_sql(df, streams_sql.STREAM_CUSTOMER_AGGREGATES, tiny_dir)


def test_daily_profile(spark, tiny_dir, run_with_a_crash):
    output = run_with_a_crash(transactions.keep_daily_profile, "raw_transactions")
    df = current_rows(spark, output, "txn_day")
    assert_matches_sql(df, streams_sql.STREAM_DAILY_PROFILE, tiny_dir)


def test_customer_scores(spark, tiny_dir, run_with_a_crash):
    job = transactions.keep_customer_scores
    output = run_with_a_crash(job, "raw_transactions", registry=tiny_dir)
    scores = OutputFolder(spark, output).read("scores").drop("model_version")
    assert_matches_sql(scores, streams_sql.STREAM_CUSTOMER_SCORES, tiny_dir)
