"""Stored change histories that grow batch by batch.

A history holds the records of each key whose tracked values differ from the key's previous record in time
order. Records arrive in batches, some of them late. Three Parquet folders carry the state:

- the records themselves, typed, by key bucket and batch (written by the caller, once for all its histories);
- ``tips``: of each key the time and a hash of its newest record. A batch rewrites the buckets that
  it touches, each in turn in one of two slots, so the state before the batch stays readable;
- ``versions``: what each batch adds.

Records newer than their key's tip are compared with the tip alone, and their changes are appended. A key
with an older record is computed anew from its stored records and appended as a whole; the versions
that it had before no longer count. So a late record can add a version, and can take one away.

Every write replaces the batch's own partitions only. A batch that is run again after a stop therefore
finds the state that it found at first, and stores the same rows.

Tracked values are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .changes import content_hash, keep_changes
from .tables import table_exists

ORDER = ["fetched_at", "body"]


def bucket_of(key: Column | str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; the same write again gives the same files."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
       .partitionBy(*partition_by).parquet(path))


def touched_buckets(df: DataFrame, bucket_col: str = "bucket") -> list[int]:
    """The distinct bucket numbers of a batch (at most the bucket count)."""
    return [r[0] for r in df.select(bucket_col).distinct().collect()]


@dataclass(frozen=True)
class ChangeHistory:
    """``schema`` names and types the columns of a version: the key first, then ``fetched_at`` and others.

    ``fields`` gives these columns for rows with key, ``fetched_at`` and ``body``. With it, only those three are moved to
    find the changes, and the others are read from the bodies that stay; records then never lack a body.
    """

    path: str
    schema: str
    tracked: tuple[str, ...]
    fields: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return [c.split()[0] for c in self.schema.split(",")]

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Take in the records of one batch.

        ``records`` are all stored ones up to this batch, with their ``bucket`` and ``batch_id``, which must be
        partition columns: only the batch's own records and those of late keys' buckets are read.
        """
        spark, key = records.sparkSession, self.columns[0]
        records = records.withColumn("digest", content_hash(self.tracked))
        fresh = records.where(F.col("batch_id") == batch_id)
        buckets = touched_buckets(fresh)
        if not buckets:
            return
        marks = fresh.select("bucket", key, "fetched_at", "digest", F.xxhash64("body").alias("record"))
        tips, slots = self._tips(spark, marks, batch_id, buckets)

        at, record = F.col("tip.fetched_at"), F.col("tip.record")
        newer = (F.col("fetched_at") > at) | ((F.col("fetched_at") == at) & (F.col("record") == record))
        known = tips.select(key, F.struct("fetched_at", "record").alias("tip"))
        late = marks.join(known, key).where(record.isNull() | ~newer).select("bucket", key).distinct().persist()
        try:
            # A tip stands for all earlier records of its key; it is no record itself.
            timely = tips.select(key, "fetched_at", "digest").unionByName(fresh.join(late, key, "left_anti"), True)
            late_buckets = touched_buckets(late)
            again = (records.where(F.col("bucket").isin(late_buckets) & (F.col("batch_id") <= batch_id))
                     .join(late, key, "left_semi"))
            version = [*self.columns, F.lit(batch_id).cast("long").alias("batch_id")]
            added = self._changed(timely).select(*version, F.lit(False).alias("anew"))
            if late_buckets:
                added = added.unionByName(self._changed(again).select(*version, F.lit(True).alias("anew")))
            overwrite_partitions(added, f"{self.path}/versions", ["batch_id"])
        finally:
            late.unpersist()
        self._move_tips(marks, tips, slots, batch_id)

    def _changed(self, records: DataFrame) -> DataFrame:
        """The records that differ from their predecessors, without tips."""
        kept = keep_changes(records, [self.columns[0]], ORDER, ["digest"], bucket=F.to_date("fetched_at"))
        if self.fields is None:
            return kept.where(F.col("batch_id").isNotNull())
        return self.fields(kept.select(self.columns[0], *ORDER).where(F.col("body").isNotNull()))

    def _tips(self, spark: SparkSession, marks: DataFrame, batch_id: int,
              buckets: list[int]) -> tuple[DataFrame, dict[int, int]]:
        """The tips of some buckets before a batch, and the slot that each bucket's tips lie in."""
        path = f"{self.path}/tips"
        if not table_exists(spark, path):
            return marks.limit(0), {}
        stored = (spark.read.schema(f"{self.schema.split(',')[0]}, fetched_at timestamp_ntz, digest long, record long, "
                                    "batch_id long, bucket int, slot int").parquet(path)
                  .where(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id)))
        newest = stored.groupBy("bucket").agg(F.max(F.struct("batch_id", "slot"))["slot"]).collect()
        slots = {bucket: slot for bucket, slot in newest}
        return stored.where(self._slot(slots) == F.col("slot")).drop("batch_id", "slot"), slots

    @staticmethod
    def _slot(slots: dict[int, int]) -> Column:
        """The slot of each row's bucket; null for a bucket without tips."""
        pairs = F.map_from_arrays(F.lit(list(slots)).cast("array<int>"), F.lit(list(slots.values())).cast("array<int>"))
        return F.try_element_at(pairs, F.col("bucket"))

    def _move_tips(self, marks: DataFrame, tips: DataFrame, slots: dict[int, int], batch_id: int) -> None:
        key = self.columns[0]
        highest = F.max(F.struct("fetched_at", "digest", "record"))
        # The same with all bits turned: both agree only if a key has one newest record. Otherwise the
        # record stays null, and the key's next record makes it late.
        lowest = F.max(F.struct("fetched_at", F.bitwise_not("digest").alias("digest"), F.bitwise_not("record").alias("record")))
        moved = (tips.unionByName(marks).groupBy("bucket", key).agg(highest.alias("high"), lowest.alias("low"))
                 .select("bucket", key, "high.fetched_at", "high.digest",
                         F.when(F.col("high.record") == F.bitwise_not("low.record"), F.col("high.record")).alias("record"),
                         F.lit(batch_id).cast("long").alias("batch_id"),
                         (1 - F.coalesce(self._slot(slots), F.lit(1))).alias("slot")))
        overwrite_partitions(moved, f"{self.path}/tips", ["bucket", "slot"])

    def read(self, spark: SparkSession) -> DataFrame:
        """The versions that count, with ``fetched_at`` as ``update_ts``."""
        key, path = self.columns[0], f"{self.path}/versions"
        schema = f"{self.schema}, anew boolean, batch_id long"
        stored = spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
        anew = stored.where("anew").groupBy(key).agg(F.max("batch_id").alias("first_batch"))
        counts = F.col("first_batch").isNull() | (F.col("batch_id") >= F.col("first_batch"))
        return stored.join(anew, key, "left").where(counts).select(self.columns).withColumnRenamed("fetched_at", "update_ts")
