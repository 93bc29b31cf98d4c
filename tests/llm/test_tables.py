import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, greatest, lit

from tests.llm.corpora import reference_components
from tests.support import collect_by_key, physical_plan, rows_of, table
from txnscore.llm.buckets import BLOCKS, Buckets
from txnscore.llm.components import connected_components
from txnscore.llm.tables import (
    pack_input_columns,
    deduplicate_by_id,
    unpack_input_columns,
    with_group_totals,
)
from txnscore.plans import skew


def test_deduplication_keeps_max_value_and_drops_null_ids(spark):
    df = table(
        spark,
        "id long, v string",
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (None, "c"),
    )
    assert rows_of(deduplicate_by_id(df, "id", "v")) == [(1, "b"), (2, None)]


@pytest.mark.parametrize("broadcast_rows", [1, 0], ids=["few repeats", "many repeats"])
def test_deduplication_is_computed_once_and_order_independent(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = [*((1, "tie", i) for i in range(20)), (2, None, None)]
    forward, backward = (
        deduplicate_by_id(
            table(spark, "id long, v string, row int", *ordered), "id", "v"
        )
        for ordered in (rows, rows[::-1])
    )
    assert rows_of(forward, "id", "v") == [(1, "tie"), (2, None)]
    assert rows_of(forward) == rows_of(backward)
    assert "hashpartitioning" not in physical_plan(forward)


def test_output_column_overwrites_only_input_column_with_same_name(spark):
    df = table(spark, "row int, Score int, `a.b` int", (1, 2, 3))
    result = unpack_input_columns(
        pack_input_columns(df, twice=col("row") * 2), score=col("twice") + 5
    )
    assert result.toArrow().to_pylist() == [{"row": 1, "a.b": 3, "score": 7}]


def test_group_totals_are_added_once_per_row_with_hot_key(spark):
    df = spark.range(9000).withColumn("group", greatest(col("id"), lit(8990)))
    sizes = collect_by_key(
        with_group_totals(df, ["group"], "id", n=count("*")), "id", "n"
    )
    assert sizes == {row_id: 8991 if row_id <= 8990 else 1 for row_id in range(9000)}


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-10, 10)] + [
        (99, leaf) for leaf in range(50, 150)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    edges += [(400, 400), edges[0]]
    components = connected_components(table(spark, "a long, b long", *edges))
    nodes = {node for edge in edges for node in edge}
    assert collect_by_key(components, "node", "component") == reference_components(
        nodes, edges
    )


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    buckets = Buckets(count=50, fan_out=4)

    def send_to_buckets(batches):
        id_arrays = (batch["id"].to_numpy() for batch in batches)
        return buckets.send({"bucket": ids % 50, "id": ids} for ids in id_arrays)

    def sum_bucket_ids(received_buckets):
        for bucket in received_buckets:
            sums = {
                "bucket": np.unique(bucket["bucket"]),
                "total": [bucket["id"].sum()],
            }
            yield pa.record_batch(sums)

    blocks = spark.range(1000).mapInArrow(send_to_buckets, BLOCKS)
    totals = buckets.receive(blocks, sum_bucket_ids, "bucket long, total long")
    assert rows_of(totals) == [
        (bucket, sum(range(bucket, 1000, 50))) for bucket in range(50)
    ]
