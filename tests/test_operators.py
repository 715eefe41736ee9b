"""Operators on small hand-built rows, including odd cases."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curricle.functions import codes as C
from curricle.functions import json as J
from curricle.operators.changes import first_occurrences, keep_changes, new_rows, unseen_rows
from curricle.operators.intervals import as_of, daily_state_counts, validity_intervals
from curricle.operators.joins import join_spread
from curricle.operators.latest import latest_per_key, top_k
from curricle.operators.tables import conform, duplicate_keys, upsert, with_surrogate_ids

T0 = datetime(2024, 1, 1, 1, 0)


def ts(hours):
    return T0 + timedelta(hours=hours)


def seq_df(spark, values, key=1):
    rows = [(key, ts(i * 7), f"b{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k bigint, t timestamp_ntz, body string, v string")


@pytest.mark.parametrize("bucket", [None, "day"])
def test_repeat_and_revert_keeps_three(spark, bucket):
    df = seq_df(spark, ["A", "A", "B", "A"])
    b = F.to_date("t") if bucket else None
    kept = keep_changes(df, ["k"], ["t", "body"], ["v"], bucket=b).orderBy("t").collect()
    assert [r.v for r in kept] == ["A", "B", "A"]


@pytest.mark.parametrize("bucket", [None, "day"])
def test_null_changes_are_changes(spark, bucket):
    df = seq_df(spark, ["240", None, None, "240"])
    b = F.to_date("t") if bucket else None
    kept = keep_changes(df, ["k"], ["t", "body"], ["v"], bucket=b).orderBy("t").collect()
    assert [r.v for r in kept] == ["240", None, "240"]


def test_key_order_and_spacing_do_not_count(spark):
    df = spark.createDataFrame([(1, ts(0), '{"a":1,"b":2}'), (1, ts(1), '{"b": 2, "a": 1}'),
                                (1, ts(2), '{"a":1,"b":"2"}')], "k bigint, t timestamp_ntz, body string")
    df = df.withColumn("c", J.canonical_text("body"))
    kept = keep_changes(df, ["k"], ["t", "body"], ["c"]).orderBy("t").collect()
    assert [r.t for r in kept] == [ts(0), ts(2)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.sampled_from(["A", "B", None])),
                min_size=1, max_size=40))
def test_salted_change_capture_equals_plain_and_brute(spark, events):
    rows = [(k, T0 + timedelta(hours=h * 5), f"{i:03d}", v) for i, (k, h, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, body string, v string")
    plain = keep_changes(df, ["k"], ["t", "body"], ["v"])
    salted = keep_changes(df, ["k"], ["t", "body"], ["v"], bucket=F.to_date("t"))
    expected = []
    for k in {r[0] for r in rows}:
        prev = object()
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            if r[3] != prev:
                expected.append(r)
            prev = r[3]
    assert sorted(tuple(r) for r in plain.collect()) == sorted(expected)
    assert sorted(tuple(r) for r in salted.collect()) == sorted(expected)


def test_latest_per_key_ties_go_to_greatest_body(spark):
    df = spark.createDataFrame([(1, ts(0), "a", "x"), (1, ts(0), "b", "y"), (2, ts(1), None, "z")],
                               "k bigint, t timestamp_ntz, body string, p string")
    got = {r.k: r.p for r in latest_per_key(df, ["k"], ["t", "body"]).collect()}
    assert got == {1: "y", 2: "z"}


def test_first_occurrences_keep_a_and_b(spark):
    df = seq_df(spark, ["A", "A", "B", "A"])
    got = first_occurrences(df, ["k"], ["v"], "t").orderBy("first_seen").collect()
    assert [(r.v, r.first_seen) for r in got] == [("A", ts(0)), ("B", ts(14))]


def test_insert_only_and_unseen(spark):
    stored = spark.createDataFrame([(1, "A"), (2, None)], "k bigint, v string")
    cand = spark.createDataFrame([(1, "B"), (3, "C"), (2, None), (2, None)], "k bigint, v string")
    assert sorted(r.k for r in new_rows(cand, stored, ["k"]).collect()) == [3]
    assert sorted((r.k, r.v) for r in unseen_rows(cand, stored, ["k", "v"]).collect()) == [(1, "B"), (3, "C")]


def test_intervals_and_as_of_edges(spark):
    h = spark.createDataFrame([(1, ts(0), "A"), (1, ts(5), "B"), (2, ts(3), "C")],
                              "k bigint, update_ts timestamp_ntz, s string")
    iv = validity_intervals(h, ["k"], "update_ts")
    rows = {(r.k, r.valid_from): r for r in iv.collect()}
    assert rows[(1, ts(0))].valid_to == ts(5) and not rows[(1, ts(0))].is_current
    assert rows[(1, ts(5))].valid_to is None and rows[(1, ts(5))].is_current
    at5 = {r.k: r.s for r in as_of(iv, ts(5)).collect()}
    assert at5 == {1: "B", 2: "C"}
    at1 = {r.k: r.s for r in as_of(iv, ts(1)).collect()}
    assert at1 == {1: "A"}


def test_daily_state_counts_running_sums(spark):
    states = spark.createDataFrame([(1, "2024-01-01", 0), (1, "2024-01-03", 1), (2, "2024-01-02", 1)],
                                   "k bigint, day string, f int").withColumn("day", F.to_date("day"))
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-03",), ("2024-01-04",)],
                                 "report_date string").withColumn("report_date", F.to_date("report_date"))
    got = [(str(r.report_date), r.total, r.f) for r in
           daily_state_counts(states, ["k"], "day", ["f"], days).orderBy("report_date").collect()]
    assert got == [("2024-01-01", 1, 0), ("2024-01-02", 2, 1), ("2024-01-03", 2, 2), ("2024-01-04", 2, 2)]


def test_top_k_ranks_with_ties_by_id(spark):
    df = spark.createDataFrame([(5, 2), (3, 2), (9, 1), (1, 0)], "id bigint, n bigint")
    got = [(r["rank"], r.id) for r in top_k(df, 3, [F.col("n").desc(), F.col("id").asc()]).collect()]
    assert sorted(got) == [(1, 3), (2, 5), (3, 9)]


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "old", ts(0)), (2, "keep", ts(0))], "id bigint, v string, u timestamp_ntz")
    upd = spark.createDataFrame([(1, "new", ts(2)), (1, "older", ts(1)), (3, "add", ts(1))],
                                "id bigint, v string, u timestamp_ntz")
    got = sorted((r.id, r.v) for r in upsert(target, upd, ["id"], ["u"]).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "add")]


def test_surrogate_ids_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("x")).repartition(7)
    got = with_surrogate_ids(df, ["x"], start=1).orderBy("x").collect()
    assert [r.id for r in got] == list(range(1, 501))


def test_duplicate_keys_ignore_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k bigint")
    assert [(r.k, r.n_rows) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 2)]


def test_conform_splits_valid_and_rejected(spark):
    df = spark.createDataFrame([("1", "AC"), ("x", "AR"), ("3", "TOOLONG")], "id string, code string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType())])
    valid, rejected = conform(df, schema, {"code": 2})
    assert [tuple(r) for r in valid.collect()] == [(1, "AC")]
    assert sorted(r.reason for r in rejected.collect()) == ["cast:id", "length:code"]


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"c": "77", "l": "240", "m": 240.5, "e": [], "n": null}',),
                                ('{"c": 77, "l": 120, "m": 1.0, "e": [1, 2]}',), ("<html>",), (None,),
                                ('{"c": "1"} trailing',)], "b string")
    v = J.parse("b")
    got = df.select(J.digits_to_long(J.scalar_text(v, "$.c")).alias("c"),
                    J.integral_int(J.scalar_text(v, "$.l")).alias("l"),
                    J.integral_int(J.scalar_text(v, "$.m")).alias("m"),
                    J.array_size(v, "$.e").alias("e"), J.text_at(v, "$.n").alias("n"),
                    J.is_object(J.only_document(J.in_list("b"))).alias("o")).collect()
    assert [tuple(r) for r in got] == [(77, 240, None, 0, None, True), (77, 120, 1, 2, None, True),
                                       (None, None, None, None, None, False), (None, None, None, None, None, False),
                                       (1, None, None, None, None, False)]


@pytest.mark.parametrize("text, whole", [
    ('{"id":1}', True), (' {"id":1} \n', True), ('{"id":1}{"id":2}', False), ('{"id":1} junk}', False),
    ('{"id":1},{"id":2}', False), ('{"id":1}],[{"id":2}', False), ("[1]", False), ("", False), (None, False)])
def test_only_whole_objects_count_as_documents(spark, text, whole):
    df = spark.createDataFrame([(text,)], "b string")
    assert df.select(J.is_object(J.only_document(J.in_list("b")))).first()[0] is whole


def test_status_decoding(spark):
    df = spark.createDataFrame([("AC",), ("WK",), ("ZZ",), ("",), (None,), ("ac",)], "s string")
    got = [tuple(r) for r in df.select(C.decode_status("s"), C.status_label("s")).collect()]
    assert got == [("AC", "approved"), ("WK", "in progress"), ("WK", "in progress"), ("WK", "in progress"),
                   ("WK", "in progress"), ("WK", "in progress")]


def test_level_ids_and_workload_rule(spark):
    df = spark.createDataFrame([("bachelor", 240, 4), ("bachelor", 243, 4), ("master", 120, 2),
                                ("master", None, 2), ("specialist", 1, 5), (None, 5, 0)],
                               "q string, l int, p int")
    got = [tuple(r) for r in df.select(C.wrong_workload("q", "l"), C.level_id_for_period("p")).collect()]
    assert got == [(False, 2), (True, 2), (False, 1), (False, 1), (False, 3), (False, None)]


def test_conformance_report_flags_long_text(spark):
    from curricle.plans.refresh import conformance_report
    units = spark.createDataFrame([(1, "x" * 101), (2, "ok")], "faculty_id bigint, unit_title string")
    editors = spark.createDataFrame([(7, "u", "f", "l", "e", "1234567"), (8, "u", "f", "l", None, None)],
                                    "editor_id bigint, username string, first_name string, last_name string, "
                                    "email string, isu_number string")
    got = sorted(tuple(r) for r in conformance_report(units, editors).collect())
    assert got == [("editors", 7, "length:isu_number"), ("units", 1, "length:unit_title")]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 80), st.sampled_from(["A", "B", None])),
                min_size=1, max_size=40, unique_by=lambda e: (e[0], e[1])))
def test_salted_neighbours_equal_plain_windows(spark, events):
    from curricle.operators.sequence import with_next, with_previous
    rows = [(k, T0 + timedelta(hours=h * 7), v) for k, h, v in events]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, v string")
    for fn in (with_previous, with_next):
        plain = sorted(tuple(r) for r in fn(df, ["k"], ["t"], ["v", "t"]).collect())
        salted = sorted(tuple(r) for r in fn(df, ["k"], ["t"], ["v", "t"], bucket=F.to_date("t")).collect())
        assert plain == salted


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_part", [7, 1000])
def test_spread_join_equals_plain_join(spark, how, rows_per_part):
    left = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(60)] + [(None, 99)], "k long, a long")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "k long, b string")
    got = join_spread(left, right, "k", "a", how, rows_per_part)
    assert got.columns == ["k", "a", "b"]
    assert sorted(got.collect(), key=str) == sorted(left.join(right, "k", how).collect(), key=str)
