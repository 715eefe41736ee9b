"""Stored change histories equal a full reload, however rows are split, ordered, stopped and replayed."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curricle.operators.histories import ChangeHistory, bucket_of, overwrite_partitions
from curricle.plans import staging
from curricle.schemas import LANDING_SCHEMAS
from curricle.sources.landing import read_landing
from curricle.streaming import change_capture as capture
from tests.compare import spark_rows

START = datetime(2024, 1, 1)
RECORDS = "key long, fetched_at timestamp_ntz, body string, value string, other int"


def record(key, hour, value, other=0):
    return key, START + timedelta(hours=hour), f"{value} {other}", value, other


def kept(records):
    """Versions by the rule: (key, time, value, other) of records that differ from the key's previous one."""
    found, last = [], {}
    for key, at, body, value, other in sorted(set(records), key=lambda r: (r[0], r[1], r[2])):
        if last.get(key, ()) != (value,):
            found.append((key, at, value, other))
        last[key] = (value,)
    return sorted(found, key=str)


def load(spark, folder, batches, again=()):
    """Add batches of records to a history; those named in ``again`` are added twice."""
    history = ChangeHistory(f"{folder}/history", "key long, fetched_at timestamp_ntz, value string, other int", ("value",))
    for number, batch in enumerate(batches):
        for _ in range(1 + (number in again)):
            rows = spark.createDataFrame(batch, RECORDS).coalesce(1)
            overwrite_partitions(rows.withColumn("bucket", bucket_of("key", 3)).withColumn("batch_id", F.lit(number)),
                                 f"{folder}/records", ["bucket", "batch_id"])
            history.add(spark.read.parquet(f"{folder}/records"), number)
    return sorted(map(tuple, history.read(spark).collect()), key=str)


def test_late_row_takes_a_version_away(spark, tmp_dir):
    """A, B is stored; a late B between them makes the stored B no change."""
    batches = [[record(1, 0, "A"), record(2, 0, None)], [record(1, 9, "B"), record(2, 5, None)], [record(1, 5, "B")]]
    assert load(spark, tmp_dir, batches) == [(1, START, "A", 0), (1, START + timedelta(hours=5), "B", 0), (2, START, None, 0)]


def test_late_row_brings_a_value_back(spark, tmp_dir):
    """A, A is one version; a late B between them makes the second A a version too."""
    batches = [[record(1, 0, "A"), record(1, 8, "A", 7)], [record(1, 5, "B")], [record(1, 9, "A")]]
    assert load(spark, tmp_dir, batches) == kept([r for b in batches for r in b])
    assert len(kept([r for b in batches for r in b])) == 3


@pytest.mark.parametrize("seed", [1, 2])
def test_histories_do_not_depend_on_batches(spark, tmp_dir, seed):
    """Random values with ties in time, exact repeats and late rows; two batches run twice."""
    rng = random.Random(seed)
    records = [record(rng.randrange(6), rng.randrange(40), rng.choice(["A", "B", None]), rng.randrange(2)) for _ in range(90)]
    records += records[:10]
    records.sort(key=lambda r: r[1] + timedelta(hours=rng.choice([0, 0, 0, 30])))
    cuts = sorted(rng.sample(range(1, 99), 5))
    batches = [records[a:b] for a, b in zip([0, *cuts], [*cuts, 100])]
    assert load(spark, tmp_dir, batches, again=(1, 4)) == kept(records)


FEEDS = [("plan_pages", "plan_disciplines", ["dir_list", "disc_list"]), ("plan_details", "plan_details", ["dir_list"]),
         ("discipline_details", "discipline_markup", ["prerequisites", "outcomes"])]


@pytest.mark.parametrize("table, name, texts", FEEDS)
def test_streamed_histories_equal_a_full_reload(spark, data_root, tmp_dir, table, name, texts):
    """Files land in several portions, the stream stops in between, and one portion lands again."""
    source, folder = f"{data_root}/odd", f"{tmp_dir}/landing/{table}"
    rows = read_landing(spark, source, table).withColumn("part", F.ntile(3).over(Window.orderBy("landed_at", "fetched_at")))
    rows.cache()
    for parts in ([1], [3], [2, 1]):
        for part in parts:
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        capture.start_capture(spark, folder, tmp_dir, table, n_buckets=3, max_files_per_trigger=1).awaitTermination()
    rows.unpersist()
    got = capture.captured_history(spark, tmp_dir, table, name)
    expected = getattr(staging, f"stg_{name}")(spark, source)
    assert got.columns == expected.columns
    assert spark_rows(got, texts) == spark_rows(expected, texts)


def test_unusable_rows_are_put_aside_and_empty_batches_change_nothing(spark, tmp_dir):
    """The bodies are made up for the test."""
    detail = lambda hour, plan, status, body: (START + timedelta(hours=hour),) * 2 + (plan, status, body)
    rows = [detail(0, 1, 200, json.dumps({"id": 1, "on_check": "verified"})), detail(1, 1, 500, None),
            detail(2, 2, 200, '{"id": 2'), detail(3, 3, 200, None)]
    for number, batch in enumerate([[], rows, []]):
        df = spark.createDataFrame(batch, LANDING_SCHEMAS["plan_details"])
        capture.capture_batch(df, number, tmp_dir, "plan_details", ["plan_details"], n_buckets=2)
    versions = capture.captured_history(spark, tmp_dir, "plan_details", "plan_details").collect()
    assert [(r["plan_id"], r["update_ts"], r["status"]) for r in versions] == [(1, START, "verified")]
    aside = spark.read.parquet(f"{tmp_dir}/plan_details/records").where("reason is not null")
    assert sorted(r["reason"] for r in aside.collect()) == ["bad_json", "http_error", "null_body"]
