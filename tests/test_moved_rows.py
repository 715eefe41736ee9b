"""Long texts are moved, held and stored no more often than a job needs."""

import datetime as dt
import json
import os
import re

import pyarrow as pa
import pytest

from curricle.plans import analysis, core, sharing, staging
from curricle.plans import responses as R
from curricle.plans.refresh import Warehouse
from curricle.schemas import LANDING_SCHEMAS
from curricle.session import checkpoint_root
from curricle.streaming import change_capture


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up plan list records: the list of plan 1 changes on the second of three days."""
    body = lambda *ids: json.dumps({"id": 1, "academic_plan_in_field_of_study": None, "wp_in_academic_plan": [{"id": i} for i in ids]})
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(d, d, 1, 1, body(*ids)) for d, ids in zip(days, [(7,), (7, 8), (7, 8)])]
    names = ["fetched_at", "landed_at", "page_no", "reported_count", "body"]
    assert LANDING_SCHEMAS["plan_pages"].names == names
    return spark.createDataFrame(rows, LANDING_SCHEMAS["plan_pages"])


def moved(df):
    """Names of the columns that each shuffle of the plan moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    found = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)
    assert found
    return [set(re.findall(r"(\w+)#", columns)) for columns in found]


def test_plan_list_history_moves_each_record_once(pages):
    history = staging.build_plan_list_history(pages)
    assert not any({"dir_list", "disc_list", "_t"} & columns for columns in moved(history))
    assert [r["update_ts"].day for r in history.orderBy("update_ts").collect()] == [1, 2]


def test_discipline_changes_of_plans_move_no_lists(pages):
    changes = analysis.build_plan_discipline_changes(pages)
    assert not any({"dir_list", "disc_list", "_t"} & columns for columns in moved(changes))
    assert [(r["discipline_id"], r["change"]) for r in changes.collect()] == [(8, "added")]


def test_daily_winners_move_no_lists(pages):
    winners = core.daily_winners(R.plan_records(pages))
    assert not any({"dir_list", "disc_list"} & columns for columns in moved(winners))
    assert winners.where("disc_list is not null").count() == 3


def test_captured_changes_move_no_lists(spark, pages, tmp_dir):
    change_capture.capture_batch(pages, 0, tmp_dir, "plan_pages", ["plan_disciplines"], 2)
    kept = change_capture.history(tmp_dir, "plan_pages", "plan_disciplines")
    records = change_capture.read_records(spark, tmp_dir, "plan_pages").selectExpr("*", "xxhash64(disc_list) as digest")
    assert not any({"dir_list", "disc_list"} & columns for columns in moved(kept._changed(records)))
    assert [r["update_ts"].day for r in kept.read(spark).orderBy("update_ts").collect()] == [1, 2]


def test_people_are_replaced_in_few_rows_at_a_time():
    # Made-up people.
    texts = [json.dumps({"editors": [{"id": i, "email": "a@b.c"}]}) for i in range(250)]
    batches = list(sharing.replace_people(iter([pa.RecordBatch.from_pydict({"body": texts})]), "body", "s"))
    assert [b.num_rows for b in batches] == [100, 100, 50]
    assert "a@b.c" not in str([b.to_pylist() for b in batches])


def test_checked_tables_leave_no_second_copy(spark, tmp_dir):
    stored = Warehouse(spark, tmp_dir).replace("dds", "checked-once", spark.range(5), ["id"])
    assert stored.count() == 5
    assert not [f for f in os.listdir(checkpoint_root(spark).removeprefix("file:")) if f.startswith("checked-once")]
