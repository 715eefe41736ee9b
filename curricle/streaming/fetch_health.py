"""Hourly request and failure counts of the keyed feeds, from streams.

The three keyed feeds are read as streams and unioned; counts are kept per
(source, hour of fetch) in windowed state with a 14-day watermark on the
fetch time, so rows landing up to 14 days late still count and older state is
dropped. The update-mode output of each micro-batch (the full current counts
of the windows it changed) is written under its batch id; the result is the
newest row per window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times as T
from ..operators.latest import latest_per_key
from ..session import scratch_path
from ..sources.landing import landing_stream_path, stream_landing
from .common import overwrite_partitions

KEYED_SOURCES = ("plan_details", "discipline_details", "plan_descriptions")
LATENESS = "14 days"


def health_counts(streams: dict[str, DataFrame], lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate of requests and failures per source and fetch hour."""
    rows = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(name).alias("source"), "fetched_at", "http_status") for name, df in streams.items()])
    # Watermarks and windows need TIMESTAMP: the UTC wall time becomes its
    # exact instant, so hour windows are UTC hours whatever the session zone.
    rows = rows.withColumn("_t", T.to_instant("fetched_at"))
    return (rows.withWatermark("_t", lateness)
                .groupBy("source", F.window("_t", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failures"))
                .select("source", T.from_instant(F.col("w.start")).alias("window_start"),
                        "requests", "failures"))


def _write_updates(batch: DataFrame, batch_id: int, updates_path: str) -> None:
    overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), updates_path, ["batch_id"])


def start_fetch_health(spark: SparkSession, source_paths: dict[str, str], updates_path: str, checkpoint_path: str,
                       available_now: bool = True):
    streams = {name: stream_landing(spark, path, name) for name, path in source_paths.items()}
    writer = (health_counts(streams).writeStream.outputMode("update")
              .foreachBatch(lambda df, i: _write_updates(df, i, updates_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_health(spark: SparkSession, updates_path: str) -> DataFrame:
    newest = latest_per_key(spark.read.parquet(updates_path), ["source", "window_start"], ["batch_id"],
                            ["requests", "failures"])
    return newest.select("source", "window_start", F.col("requests").cast("bigint"),
                         F.col("failures").cast("bigint"),
                         F.try_divide(F.col("failures").cast("double"), F.col("requests").cast("double"))
                         .alias("failure_ratio"))


def stream_fetch_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the keyed feeds to the end of the available data and return
    hourly requests, failures and failure ratio per source."""
    work = scratch_path(spark, "stream_fetch_health")
    paths = {t: landing_stream_path(spark, landing_dir, t) for t in KEYED_SOURCES}
    q = start_fetch_health(spark, paths, f"{work}/updates", f"{work}/checkpoint")
    q.awaitTermination()
    return read_health(spark, f"{work}/updates")
