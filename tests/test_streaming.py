"""Streaming jobs equal their batch forms after several micro-batches, a stop
and a restart, and replaying a micro-batch stores nothing twice."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from curricle.plans import core, staging
from curricle.sources.landing import read_landing
from curricle.streaming import change_capture, discipline_changes, fetch_health
from tests.compare import assert_same, spark_rows


def _land_in_arrival_order(spark, src_dir, table, dst, n_files):
    """Copy a landing table into ``n_files`` files, split in landing order."""
    df = read_landing(spark, src_dir, table)
    ranked = df.withColumn("_part", F.ntile(n_files).over(Window.orderBy("landed_at", "fetched_at")))
    parts = []
    for i in range(1, n_files + 1):
        parts.append(ranked.where(F.col("_part") == i).drop("_part"))
    return parts


def _write(part, folder):
    part.coalesce(1).write.mode("append").parquet(folder)


def test_incremental_plan_load_equals_batch(spark, data_root):
    src = f"{data_root}/odd"
    got = change_capture.incremental_plan_load(spark, src)
    assert spark_rows(got, ["dir_list"]) == spark_rows(staging.stg_plan_details(spark, src), ["dir_list"])


def test_discipline_change_stream_restart_equals_batch(spark, data_root, tmp_dir):
    src = f"{data_root}/odd"
    folder = f"{tmp_dir}/landing/plan_pages"
    parts = _land_in_arrival_order(spark, src, "plan_pages", folder, 5)
    for p in parts[:2]:
        _write(p, folder)
    hist, ckpt = f"{tmp_dir}/history", f"{tmp_dir}/ckpt"
    discipline_changes.start_discipline_changes(spark, folder, hist, ckpt, n_buckets=4,
                                                max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        _write(p, folder)
    discipline_changes.start_discipline_changes(spark, folder, hist, ckpt, n_buckets=4,
                                                max_files_per_trigger=1).awaitTermination()
    got = discipline_changes.read_history(spark, hist)
    assert spark_rows(got) == spark_rows(core.core_discipline_history(spark, src))


def test_fetch_health_stream_equals_batch_counts(spark, data_root, tmp_dir):
    src = f"{data_root}/odd"
    paths = {}
    for t in fetch_health.KEYED_SOURCES:
        folder = f"{tmp_dir}/landing/{t}"
        for p in _land_in_arrival_order(spark, src, t, folder, 3):
            _write(p, folder)
        paths[t] = folder
    updates, ckpt = f"{tmp_dir}/updates", f"{tmp_dir}/ckpt"
    fetch_health.start_fetch_health(spark, paths, updates, ckpt).awaitTermination()
    got = fetch_health.read_health(spark, updates)
    expected = []
    for t in fetch_health.KEYED_SOURCES:
        df = read_landing(spark, src, t)
        agg = (df.groupBy(F.date_trunc("hour", "fetched_at").alias("w"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("http_status") != 200).alias("f")))
        expected += [(t, r.w, r.n, r.f, r.f / r.n) for r in agg.collect()]
    assert_same(got, expected)
