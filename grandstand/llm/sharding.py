"""Weighted rendezvous hashing, which minimizes data movement when the shard count changes.

Each shard is scored against a record's key, and the best-scoring shard gets the record. Adding a
shard therefore only moves records into it, and removing one only moves its own records.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.llm.runtime import working_tables

RENDEZVOUS_HASH_BITS = 52


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for `key`. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so widening an integer type does not change assignments. All nulls
    are treated as the same key.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "Sharding needs at least one shard, and a positive weight for each"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - RENDEZVOUS_HASH_BITS
        )
        # Scores are exponentially distributed with rate `weight`; the lowest is selected.
        score = -F.log((hash_bits + 0.5) / float(1 << RENDEZVOUS_HASH_BITS)) / weight
        return F.struct(score.alias("wait"), shard.alias("shard"))

    shards = F.lit(list(weights))
    rates = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shards, rates, score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Assign each record a `shard` and a `slot`, its contiguous zero-based index in that shard.

    Slots are ordered by key hash, so the order is pseudorandom but deterministic. Rows with the
    same key, including null, share a shard and get consecutive slots ordered by content hash. The
    text has no other effect on the assignment. Existing `shard` or `slot` columns are replaced,
    and empty input produces empty output.

    To avoid processing a whole shard in one task, rows are range-partitioned and sorted, and only
    the per-partition row counts are combined.
    """
    records = records.drop("shard", "slot")
    sharded = records.select(
        F.struct("*").alias("record"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.xxhash64(F.col(key).cast("string")).alias("key_hash"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content_hash"),
        # Acts as a salt, so many identical rows can still spread over several range partitions.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["shard", "key_hash", "content_hash", "origin"]
    with working_tables(records.sparkSession) as materialize_result:
        partitioned = materialize_result(
            sharded.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                "record",
                "shard",
                F.spark_partition_id().alias("range"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
    running_count = F.sum("size").over(Window.partitionBy("shard").orderBy("range"))
    slot_offsets = (
        partitioned.groupBy("shard", "range")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            "shard",
            "range",
            (running_count - F.col("size") - F.col("first")).alias("shift"),
        )
    )
    slot = F.col("serial") + F.col("shift")
    return partitioned.join(slot_offsets, ["shard", "range"]).select(
        "record.*", "shard", slot.alias("slot")
    )


def find_reassigned_records(
    sharded: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Return the records whose `shard` changes under the new `weights`, with their `new_shard`."""
    with_new_shard = sharded.withColumn(
        "new_shard", rendezvous_shard(F.col(key), weights)
    )
    return with_new_shard.filter(F.col("new_shard") != F.col("shard"))
