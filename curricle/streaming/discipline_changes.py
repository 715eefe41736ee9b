"""Discipline status and description changes from the streamed plan list.

State kept between micro-batches, all under the job's staging folder:

- ``records``: time and body of every plan list record, partitioned by plan bucket and
  micro-batch id (a replayed batch rewrites its own partitions);
- ``winners``: each plan's winning record per poll date, without bodies,
  partitioned by plan bucket.

A micro-batch stages its records, recomputes the winners of the plan buckets
it touched from their staged records only, and marks the discipline buckets
of its own records and of the old winners of the (plan, poll date) pairs it touched. The marks
are stored under the batch id before the winners change, so a batch that is
replayed after a stop still knows what the old winners held. The
history of those discipline buckets is rebuilt from the compact winners table
and replaces just those output partitions. Late rows are placed by fetch
time, and no version is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import responses as R
from ..operators.tables import table_exists
from ..plans.core import daily_winners, history_from_winners
from ..session import scratch_path
from ..sources.landing import landing_stream_path, stream_landing
from .common import DEFAULT_BUCKETS, bucket_of, overwrite_partitions, touched_buckets

HISTORY_COLUMNS = ["discipline_id", "direction_id", "update_ts", "direction_isu_id", "discipline_code", "title",
                   "status", "description"]


def _discipline_buckets(records: DataFrame, n_buckets: int) -> DataFrame:
    return (records.select(R.discipline_elements())
                   .select(bucket_of(F.try_variant_get("_e", "$.id", "bigint"), n_buckets).alias("bucket"))
                   .where(F.col("bucket").isNotNull()).distinct())


def discipline_changes_batch(spark: SparkSession, batch: DataFrame, batch_id: int, staged_path: str,
                             history_path: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Process one micro-batch of landed plan list rows."""
    records_path, winners_path = f"{staged_path}/records", f"{staged_path}/winners"
    overwrite_partitions(R.plan_records(batch).select("plan_id", "fetched_at", "body")
                         .withColumn("plan_bucket", bucket_of("plan_id", n_buckets))
                         .withColumn("batch_id", F.lit(batch_id)), records_path, ["plan_bucket", "batch_id"])
    if not table_exists(spark, records_path):
        return
    records = (spark.read.schema("plan_id long, fetched_at timestamp_ntz, body string, plan_bucket int, batch_id long")
               .parquet(records_path))
    own = records.where(F.col("batch_id") == batch_id)
    plan_buckets = touched_buckets(own, "plan_bucket")
    if not plan_buckets:
        return
    touched = own.select("plan_id", R.poll_date().alias("poll_date")).distinct()
    # What wins from now on is in this batch or has won before.
    marks = _discipline_buckets(R.with_plan_lists(own), n_buckets)
    if table_exists(spark, winners_path):
        old = (spark.read.parquet(winners_path).where(F.col("plan_bucket").isin(plan_buckets))
               .join(touched, ["plan_id", "poll_date"], "left_semi"))
        marks = marks.unionByName(_discipline_buckets(old, n_buckets))
    marks_path = f"{staged_path}/marks"
    if table_exists(spark, marks_path):
        before = spark.read.schema("bucket int, batch_id long").parquet(marks_path)
        marks = marks.unionByName(before.where(F.col("batch_id") == batch_id).select("bucket"))
    disc_buckets = touched_buckets(marks)
    if disc_buckets:
        stored = spark.range(1).select(F.explode(F.lit(disc_buckets).cast("array<int>")).alias("bucket"),
                                       F.lit(batch_id).cast("long").alias("batch_id"))
        overwrite_partitions(stored, marks_path, ["batch_id"])
    staged = records.where(F.col("plan_bucket").isin(plan_buckets))
    overwrite_partitions(daily_winners(staged).withColumn("plan_bucket", bucket_of("plan_id", n_buckets)),
                         winners_path, ["plan_bucket"])
    if not disc_buckets:
        return
    winners = spark.read.parquet(winners_path).drop("plan_bucket")
    history = (history_from_winners(winners)
               .withColumn("bucket", bucket_of("discipline_id", n_buckets))
               .where(F.col("bucket").isin(disc_buckets)))
    # A row without a discipline keeps each touched bucket's partition, also when nothing else is left in it.
    kept = spark.range(1).select(F.explode(F.lit(disc_buckets).cast("array<int>")).alias("bucket"))
    overwrite_partitions(history.unionByName(kept, allowMissingColumns=True), history_path, ["bucket"])


def start_discipline_changes(spark: SparkSession, source_path: str, history_path: str, checkpoint_path: str,
                             staged_path: str | None = None, n_buckets: int = DEFAULT_BUCKETS,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    staged_path = staged_path or history_path.rstrip("/") + "_staged"
    stream = stream_landing(spark, source_path, "plan_pages", max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, i: discipline_changes_batch(spark, df, i, staged_path, history_path,
                                                                   n_buckets))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).where("discipline_id is not null").select(*HISTORY_COLUMNS)


def stream_discipline_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the plan list feed to the end of the available data and return
    the discipline-in-direction change history it stored."""
    work = scratch_path(spark, "stream_discipline_changes")
    q = start_discipline_changes(spark, landing_stream_path(spark, landing_dir, "plan_pages"),
                                 f"{work}/history", f"{work}/checkpoint")
    q.awaitTermination()
    return read_history(spark, f"{work}/history")
