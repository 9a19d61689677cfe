"""Tables bucketed by key, so that joining with a batch shuffles only the batch."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grandstand.functions.text import sql_literal

KEY_HASH = "key_hash"
# Resync catalog partitions to drop deleted writes once more than this many stale ones are listed.
MAX_OUTDATED_WRITES = 64


def get_bucket_count(spark: SparkSession) -> int:
    """Return the core count, capped at the shuffle partition count. One task reads each bucket."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias(KEY_HASH)


def join_by_key(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe `semi` or `anti` join to `stored_df`, which must have a `key_hash`."""
    batch_keys_df = (
        batch_df.select(*keys)
        .to(stored_df.select(*keys).schema.toNullable())
        .distinct()
    )
    batch_keys_df = batch_keys_df.select(key_hash(keys), F.struct(*keys)).toDF(
        "wanted_hash", "wanted_key"
    )
    # An equality predicate would add the keys to the equi-join keys and bypass the bucketing.
    keys_match = F.struct(*keys).between(F.col("wanted_key"), F.col("wanted_key"))
    return stored_df.join(
        batch_keys_df, (F.col(KEY_HASH) == F.col("wanted_hash")) & keys_match, how
    )


@dataclass(frozen=True)
class BucketedFolder:
    """The folder of a table whose writes are bucketed by a hash of `keys`.

    Spark reads bucketing metadata only from its catalog, so the folder is registered as an external
    table partitioned by write. The catalog entry holds no state and is recreated if missing.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None
    keys: Sequence[str]
    count: int

    def insert(self, df: DataFrame, write_id: str) -> None:
        """Write `df` to the new partition `write=<write_id>`."""
        table_name = self._catalog_entry()
        hashed_df = df.select("*", key_hash(self.keys), F.lit(write_id).alias("write"))
        aligned_df = hashed_df.select(*self.spark.table(table_name).columns)
        aligned_df.repartition(self.count, KEY_HASH).write.insertInto(table_name)

    def scan(self, writes: Mapping[str, Sequence[int | None]]) -> DataFrame:
        """Read the given partitions of each write, including the `key_hash` column."""
        table_name = self._catalog_entry()
        partitions = self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        catalog_writes = {
            row[0].partition("/")[0].removeprefix("write=") for row in partitions
        }
        if (
            writes.keys() - catalog_writes
            or len(catalog_writes - writes.keys()) > MAX_OUTDATED_WRITES
        ):
            self.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        predicates = [f"write = '{write_id}'" for write_id in writes]
        if self.partition_by:
            in_lists = (", ".join(map(str, values)) for values in writes.values())
            predicates = [
                f"{p} AND {self.partition_by} IN ({v})"
                for p, v in zip(predicates, in_lists)
            ]
        return (
            self.spark.table(table_name)
            .filter(" OR ".join(predicates))
            .select(*self.schema.names, KEY_HASH)
        )

    def _catalog_entry(self) -> str:
        layout = (
            self.path,
            self.schema.json(),
            self.partition_by,
            list(self.keys),
            self.count,
        )
        table_name = (
            f"grandstand_{hashlib.sha256(repr(layout).encode()).hexdigest()[:24]}"
        )
        if not self.spark.catalog.tableExists(table_name):
            columns_ddl = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
            )
            partition_columns = ", ".join(filter(None, ["write", self.partition_by]))
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, {KEY_HASH} bigint, write string)
                USING parquet PARTITIONED BY ({partition_columns})
                CLUSTERED BY ({KEY_HASH}) INTO {self.count} BUCKETS
                LOCATION {sql_literal(self.path)}
                COMMENT 'Storage only: holds superseded and uncommitted rows too.'""")
        return table_name
