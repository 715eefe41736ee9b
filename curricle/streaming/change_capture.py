"""Change histories of plan lists, plan details and discipline markup, from newly landed rows only.

Each feed is read as a stream, and every landed row is parsed once. A micro-batch stores its usable
records in typed form, puts the others aside with the reason, and adds the records to the feed's
histories (see ``operators.histories``). Late rows are placed by fetch time, so the histories equal those of a full
reload, however the rows were split into batches.

Folders under the store: ``<feed>/records`` (also what later jobs read instead of parsing landed rows again),
``<feed>/<history>`` and ``<feed>/progress``, the stream's checkpoint. A landing table that
grows must be a folder that new files are added to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.histories import ChangeHistory, bucket_of, overwrite_partitions
from ..operators.tables import table_exists
from ..plans import responses as R
from ..schemas import KEYED_TABLES, LANDING_SCHEMAS
from ..session import scratch_path
from ..sources.landing import landing_stream_path, stream_landing
from .common import DEFAULT_BUCKETS

# Rows that can't be used lie in a bucket of their own.
UNUSABLE = -1


@dataclass(frozen=True)
class Feed:
    """A landing table with the typed fields of its records and the histories kept of them."""

    key: str
    fields: Callable[[], list[Column]]
    histories: dict[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)


PLAN_DETAILS = "plan_id long, fetched_at timestamp_ntz, isu_id long, status string, labor int"
FEEDS = {
    "plan_pages": Feed("plan_id", R.plan_list_fields, {
        "plan_disciplines": ("plan_id long, fetched_at timestamp_ntz, dir_list string, disc_list string",
                             ("dir_list", "disc_list"))}),
    "plan_details": Feed("plan_id", R.plan_detail_fields, {
        "plan_details": (f"{PLAN_DETAILS}, dir_list string", ("status", "labor", "dir_list")),
        "plan_history": (f"{PLAN_DETAILS}, year int, qualification string", ("status", "labor"))}),
    "discipline_details": Feed("discipline_id", R.discipline_detail_fields, {
        "discipline_markup": ("discipline_id long, fetched_at timestamp_ntz, discipline_code_text string, title string, "
                              "prerequisites string, outcomes string", ("prerequisites", "outcomes"))}),
}


def history(store: str, table: str, name: str) -> ChangeHistory:
    schema, tracked = FEEDS[table].histories[name]
    kept = ChangeHistory(f"{store}/{table}/{name}", schema, tracked)

    def fields(rows: DataFrame) -> DataFrame:
        found = R.parsed(rows).select(*rows.columns, F.struct(*FEEDS[table].fields()).alias("_record"))
        return found.select(*kept.columns[:2], *[F.col("_record")[c].alias(c) for c in kept.columns[2:]])

    return replace(kept, fields=fields)


def typed_rows(batch: DataFrame, table: str, n_buckets: int) -> DataFrame:
    """Landed rows with the fields of their records, what makes them unusable, and their bucket."""
    feed = FEEDS[table]
    ok = F.col("_obj") & (F.col("http_status") == R.OK if "http_status" in batch.columns else F.lit(True))
    return (R.parsed(batch).select(*batch.columns, *feed.fields(), ok.alias("_ok"), R.unusable_reason(table).alias("reason"))
            .withColumn("bucket", F.when(F.col("_ok") & F.col(feed.key).isNotNull(), bucket_of(feed.key, n_buckets))
                        .otherwise(UNUSABLE)).drop("_ok"))


def capture_batch(batch: DataFrame, batch_id: int, store: str, table: str, histories: Sequence[str],
                  n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Store one micro-batch of landed rows and add it to the feed's histories."""
    rows = typed_rows(batch, table, n_buckets).withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(rows, f"{store}/{table}/records", ["bucket", "batch_id"])
    records = read_records(batch.sparkSession, store, table)
    for name in histories:
        history(store, table, name).add(records, batch_id)


def read_captured(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All landed rows of a feed, typed."""
    path, none = f"{store}/{table}/records", spark.createDataFrame([], LANDING_SCHEMAS[table])
    schema = typed_rows(none, table, 1).withColumn("batch_id", F.lit(0).cast("long")).schema
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def read_records(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The usable records of a feed, typed, with their bucket and batch."""
    return read_captured(spark, store, table).where(F.col("bucket") != UNUSABLE).drop("reason")


def read_objects(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All landed rows of a feed that hold a JSON object, also those without an id."""
    return read_captured(spark, store, table).where("reason is null or reason = 'no_key'").drop("reason")


def captured_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows of all feeds that are no complete responses, with the reason."""
    found = []
    for table in FEEDS:
        keyed = table in KEYED_TABLES
        rows = read_captured(spark, store, table).where("reason is not null")
        found.append(rows.select(F.lit(table).alias("source"), "fetched_at", "landed_at",
                                 F.col(KEYED_TABLES[table]) if keyed else F.lit(None).cast("bigint").alias("key_id"),
                                 F.col("http_status") if keyed else F.lit(None).cast("int").alias("http_status"), "reason")
                     .toDF("source", "fetched_at", "landed_at", "key_id", "http_status", "reason"))
    return reduce(DataFrame.unionByName, found)


def captured_history(spark: SparkSession, store: str, table: str, name: str) -> DataFrame:
    """A captured history as the staging or core table of its name has it."""
    versions = history(store, table, name).read(spark)
    code = J.digits_to_long("discipline_code_text").alias("discipline_code")
    return versions.select([code if c == "discipline_code_text" else c for c in versions.columns])


def start_capture(spark: SparkSession, source_path: str, store: str, table: str, histories: Sequence[str] | None = None,
                  n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream of one feed; returns the StreamingQuery."""
    names = list(FEEDS[table].histories) if histories is None else histories
    writer = (stream_landing(spark, source_path, table, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, i: capture_batch(df, i, store, table, names, n_buckets))
              .option("checkpointLocation", f"{store}/{table}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def capture_landed(spark: SparkSession, landing_dir: str, store: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Take in what landed since the last call, for all feeds at the same time."""
    queries = [start_capture(spark, landing_stream_path(spark, landing_dir, t), store, t, n_buckets=n_buckets) for t in FEEDS]
    for query in queries:
        query.awaitTermination()


def incremental_change_capture(spark: SparkSession, landing_dir: str, store: str | None = None) -> DataFrame:
    """Load newly landed rows into the three staging histories and list all their versions."""
    store = store or scratch_path(spark, "change-capture")
    capture_landed(spark, landing_dir, store)
    found = [captured_history(spark, store, table, name)
             .select(F.lit(f"stg_{name}").alias("history"), F.col(FEEDS[table].key).alias("key_id"), "update_ts")
             for table, name in (("plan_pages", "plan_disciplines"), ("plan_details", "plan_details"),
                                 ("discipline_details", "discipline_markup"))]
    return reduce(DataFrame.unionByName, found)


def incremental_plan_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load newly landed plan details into their change history and return it."""
    store = scratch_path(spark, "plan-load")
    source = landing_stream_path(spark, landing_dir, "plan_details")
    start_capture(spark, source, store, "plan_details", ["plan_details"]).awaitTermination()
    return captured_history(spark, store, "plan_details", "plan_details")
