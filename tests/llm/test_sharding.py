from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from grandstand.llm.sharding import (
    assign_shards,
    equal_weights,
    find_reassigned_records,
    rendezvous_shard,
)
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def sharded(spark):
    keys = spark.range(20_000).toDF("doc_id")
    return keys.withColumn("shard", rendezvous_shard(F.col("doc_id"), equal_weights(9)))


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = rendezvous_shard(F.col("id"), {3: 1, 5: 2.0, 8: 5})
    sizes = Counter(row[0] for row in spark.range(24_000).select(shard).collect())
    assert sizes == pytest.approx({3: 3000, 5: 6000, 8: 15_000}, rel=0.06)


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(sharded):
    reassigned = find_reassigned_records(sharded, equal_weights(10)).collect()
    assert {row.new_shard for row in reassigned} == {9}
    assert len(reassigned) == pytest.approx(2000, rel=0.08)


def test_removing_shard_reassigns_only_its_records(sharded):
    remaining_weights = {shard: 1 for shard in range(9) if shard != 4}
    reassigned_df = find_reassigned_records(sharded, remaining_weights)
    assert_same_rows(reassigned_df.drop("new_shard"), sharded.filter("shard = 4"))


def test_slots_are_contiguous_regardless_of_partitioning(spark):
    rows = (
        make_document_rows(["text"] * 300)
        + make_edge_case_rows()
        + [(7, "hot", None)] * 200
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_df = (
        create_documents_df(session, rows)
        .withColumn("slot", F.lit("stale"))
        .repartition(5)
    )
    assigned_df = assign_shards(input_df, equal_weights(3))
    assert_same_rows(assigned_df.drop("shard", "slot"), input_df.drop("slot"))
    slots_by_shard = defaultdict(list)
    for row in assigned_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_same_rows(
        assign_shards(create_documents_df(spark, rows[::-1]), equal_weights(3)),
        assigned_df,
    )


def test_weights_must_be_positive(spark):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("doc_id"), {0: 1, 1: 0})
