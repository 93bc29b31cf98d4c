"""Tests for request scoring, using a model small enough to verify by hand.

The malformed request bodies are synthetic test data.
"""

import math

import pytest

from tests.support import rows_of, table
from txnscore.jobs.scoring import score_requests
from txnscore.sources.requests import extract_request_features

CHANNEL = "most_common_channel_id"


def body(recency="10", channel='"app"', rest=""):
    return f'{{"features": {{"recency": {recency}, "{CHANNEL}": {channel}{rest}}}}}'


def requests(spark, bodies):
    return table(spark, "request_id bigint, body string", *enumerate(bodies))


def test_parsing_counts_missing_mistyped_and_extra_keys(spark):
    df = requests(
        spark, [body('"7"', rest=', "a": 1, "a": 2, "monetary": null'), "junk"]
    )
    columns = ("recency", CHANNEL, "absent_count", "mistyped_count", "extra_count")
    assert rows_of(extract_request_features(df.union(df)), *columns) == [
        (None, "app", 13, 1, 1)
    ]
