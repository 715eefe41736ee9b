"""Cases that once gave wrong or lost rows. All rows are made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from curricle.operators.intervals import as_of
from curricle.plans import core, staging
from curricle.plans import responses as R
from curricle.schemas import LANDING_SCHEMAS
from curricle.sources.api import fetch_listing
from curricle.streaming import discipline_changes as stream

START = datetime(2024, 1, 1, 10)


def plan_rows(spark, entries):
    """Plan list rows from (hours after START, plan id, discipline id)."""
    rows = [(START + timedelta(hours=h), START + timedelta(hours=h), 1, 1, json.dumps(
        {"id": plan, "academic_plan_in_field_of_study": [{"id": 1, "ap_isu_id": 5, "year": 2023, "title": "d"}],
         "wp_in_academic_plan": [{"id": disc, "discipline_code": "7", "title": "t", "description": None, "status": "AC"}]}))
        for h, plan, disc in entries]
    return spark.createDataFrame(rows, LANDING_SCHEMAS["plan_pages"])


def in_order(df):
    return sorted(map(str, df.collect()))


def test_failed_page_is_asked_for_again_then_raises():
    answers = [(500, None), (200, '{"count": 1}')]
    assert fetch_listing(lambda url, headers: answers.pop(0), "u", {}, wait=0) == {"count": 1}
    with pytest.raises(RuntimeError, match="status 502"):
        fetch_listing(lambda url, headers: (502, "<html>"), "u", {}, wait=0)


def test_stream_drops_a_replaced_daily_winner(spark, tmp_dir):
    first, second = plan_rows(spark, [(0, 1, 100)]), plan_rows(spark, [(2, 1, 200)])
    for i, batch in enumerate((first, second)):
        stream.discipline_changes_batch(spark, batch, i, f"{tmp_dir}/staged", f"{tmp_dir}/history")
    want = core.build_discipline_history(first.union(second)).select(*stream.HISTORY_COLUMNS)
    assert in_order(stream.read_history(spark, f"{tmp_dir}/history")) == in_order(want)


def test_stream_survives_a_stop_between_its_writes(spark, tmp_dir, monkeypatch):
    first, second = plan_rows(spark, [(0, 1, 100), (0, 2, 300)]), plan_rows(spark, [(2, 1, 200)])
    paths = f"{tmp_dir}/staged", f"{tmp_dir}/history"
    stream.discipline_changes_batch(spark, first, 0, *paths)
    write = stream.overwrite_partitions

    def stop_at_history(df, path, by):
        if path == paths[1]:
            raise InterruptedError
        write(df, path, by)

    monkeypatch.setattr(stream, "overwrite_partitions", stop_at_history)
    with pytest.raises(InterruptedError):
        stream.discipline_changes_batch(spark, second, 1, *paths)
    monkeypatch.undo()
    stream.discipline_changes_batch(spark, second, 1, *paths)
    want = core.build_discipline_history(first.union(second)).select(*stream.HISTORY_COLUMNS)
    assert in_order(stream.read_history(spark, paths[1])) == in_order(want)


def test_faculty_snapshot_is_that_of_the_last_poll_even_if_unusable(spark):
    rows = [(START, START, 1, "A", '{"id": 7, "title": "t", "discipline_code": "1", "editors": null}'),
            (START + timedelta(days=9), START + timedelta(days=9), 1, "A", "broken")]
    assert staging.build_unit_disciplines(spark.createDataFrame(rows, LANDING_SCHEMAS["unit_programs"])).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_point_in_time_does_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("select timestamp_ntz'2024-01-01 10:00:00' valid_from, timestamp_ntz'2024-01-01 11:00:00' valid_to")
        at = START + timedelta(minutes=30)
        assert as_of(df, at).count() == as_of(df, at.replace(tzinfo=timezone.utc)).count() == as_of(df, str(at)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_after_a_document_makes_it_unusable(spark):
    rows = [(START, START, 1, 1, b) for b in ('{"id":1}', '{"id":2}{"id":3}', '{"id":4} x}', '{"id":5},{"id":6}')]
    df = spark.createDataFrame(rows, LANDING_SCHEMAS["plan_pages"])
    assert [r["plan_id"] for r in R.plan_records(df).collect()] == [1]
