from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpora import documents, collect_results
from tests.support import physical_plan, rows_of
from txnscore.llm.sharding import assign_shards, shard_of, write_shards


def shards(spark, *layouts):
    return rows_of(
        spark.range(20_000).select(
            *(
                shard_of(col("id"), weights).alias(f"s{n}")
                for n, weights in enumerate(layouts)
            )
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in shards(spark, [1, 0, 3, 4]))
    assert sizes == pytest.approx({0: 2500, 2: 7500, 3: 10_000}, rel=0.05)


def test_adding_or_removing_shard_moves_only_its_records(spark):
    rows = shards(spark, [1] * 9, [1] * 10, [0] + [1] * 8)
    assert Counter(new for old, new, _ in rows if new != old) == pytest.approx(
        {9: 2000}, rel=0.1
    )
    assert {old for old, _, after_removal in rows if after_removal != old} == {0}


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    sharded = assign_shards(
        documents(spark, [None, "", "x" * 500_000] + ["same"] * 200), [1] * 5
    )
    rows = collect_results(sharded)
    sizes = Counter(row["shard"] for row in rows)
    assert len(rows) == 206 and "Python" not in physical_plan(sharded)
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]


def test_assignments_are_independent_of_partitioning_and_key_type(
    spark, settings, tmp_path
):
    ids = spark.range(500).toDF("doc_id")
    write_shards(assign_shards(ids, [1, 2]), f"{tmp_path}/shards")
    written = rows_of(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard", "slot"
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    int_ids = ids.repartition(5).selectExpr("int(doc_id) AS doc_id")
    assert rows_of(assign_shards(int_ids, [1, 2])) == written


def test_hot_key_maps_to_one_shard_but_spans_multiple_partitions(
    spark, large_table_routes
):
    records = spark.range(4000).selectExpr("id AS doc_id", "'hot' AS source")
    sharded = assign_shards(records, [1, 1], key_col="source")
    shard_ids, slots, partition_ids = zip(
        *rows_of(sharded.select("shard", "slot", spark_partition_id()))
    )
    assert len(set(shard_ids)) == 1 and slots == tuple(range(4000))
    assert max(Counter(partition_ids).values()) < 1000


def test_empty_input_produces_no_assignments(spark):
    assert collect_results(assign_shards(documents(spark, []), [1])) == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(lit(1), weights)
