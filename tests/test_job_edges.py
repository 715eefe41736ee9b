"""Jobs on tiny landing tables written by the test. All payloads are made up
for the test."""

import json
from datetime import datetime, timedelta

import pytest

from curricle.plans import core, kpis, marts, staging
from curricle.schemas import LANDING_SCHEMAS

T0 = datetime(2024, 1, 1, 1, 0)


def at(days, minutes=0):
    return T0 + timedelta(days=days, minutes=minutes)


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, LANDING_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{table}.parquet")


def plan_detail(pid, status, labor, year=2023, qual="bachelor", title="P", unit="U1"):
    return json.dumps({"id": pid, "ap_isu_id": pid + 1000, "on_check": status, "laboriousness": labor,
                       "academic_plan_in_field_of_study": [{"id": pid, "year": year, "qualification": qual,
                                                            "title": title, "training_period": 4,
                                                            "structural_unit": unit}]})


def detail_row(day, pid, body, status=200):
    return (at(day), at(day, 1), pid, status, body)


@pytest.fixture
def land(spark, tmp_dir):
    def _land(**tables):
        for t, rows in tables.items():
            write(spark, tmp_dir, t, rows)
        return tmp_dir
    return _land


def test_workload_kpi_example(spark, land):
    rows = [detail_row(0, 1, plan_detail(1, "in_work", 240)), detail_row(0, 2, plan_detail(2, "in_work", 243)),
            detail_row(0, 3, plan_detail(3, "in_work", 120, qual="master")),
            detail_row(0, 4, plan_detail(4, "in_work", None, qual="master")),
            detail_row(0, 5, plan_detail(5, "in_work", 1, qual="specialist"))]
    d = land(plan_details=rows)
    assert [tuple(r) for r in kpis.kpi_wrong_workload(spark, d).collect()] == [(5, 1, 0.2)]


def test_changed_plan_counts_once_with_current_status(spark, land):
    d = land(plan_details=[detail_row(0, 1, plan_detail(1, "on_check", 240)),
                           detail_row(14, 1, plan_detail(1, "verified", 240))])
    assert [tuple(r) for r in kpis.kpi_approved_plans(spark, d).collect()] == [(1, 1, 1.0)]


def test_empty_year_gives_zero_counts_and_null_ratio(spark, land):
    d = land(plan_details=[detail_row(0, 1, plan_detail(1, "verified", 240, year=2021))])
    assert [tuple(r) for r in kpis.kpi_approved_plans(spark, d).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in kpis.kpi_wrong_workload(spark, d).collect()] == [(0, 0, None)]


def test_untracked_change_adds_no_version_and_quoted_workload_is_integer(spark, land):
    d = land(plan_details=[detail_row(0, 1, plan_detail(1, "in_work", 240, year=2022)),
                           detail_row(14, 1, plan_detail(1, "in_work", "240", year=2023)),
                           detail_row(28, 1, "<html>bad gateway</html>", status=502),
                           detail_row(42, 1, '{"id": 1, "on_check": "in_work"')])
    hist = core.core_plan_history(spark, d).collect()
    assert [(r.update_ts, r.labor) for r in hist] == [(at(0), 240)]


def test_vanished_plan_stays_current(spark, land):
    d = land(plan_details=[detail_row(0, 1, plan_detail(1, "in_work", 240)),
                           detail_row(0, 2, plan_detail(2, "in_work", 240)),
                           detail_row(14, 2, plan_detail(2, "verified", 240))])
    cur = {r.plan_id: r.is_current for r in core.plan_version_intervals(spark, d).collect() if r.is_current}
    assert cur == {1: True, 2: True}


def page_row(day, body, page=1, count=1):
    return (at(day), at(day, 1), page, count, body)


def listing(pid, discs, dirs):
    return json.dumps({"id": pid, "academic_plan_in_field_of_study": dirs, "wp_in_academic_plan": discs})


def disc(did, status="WK", code="77", desc=None):
    return {"id": did, "discipline_code": code, "title": f"D{did}", "description": desc, "status": status}


def test_unequal_lists_pair_and_zip(spark, land):
    dirs = [{"id": 500, "ap_isu_id": 900, "year": 2023, "title": "Dir"}]
    d = land(plan_pages=[page_row(0, listing(1, [disc(10), disc(11), disc(12, code=None)], dirs))])
    hist = core.core_discipline_history(spark, d).collect()
    assert sorted((r.discipline_id, r.direction_id, r.discipline_code) for r in hist) == [
        (10, 500, 77), (11, 500, 77), (12, 500, None)]
    zipped = sorted(tuple(r) for r in core.discipline_direction_zip(spark, d).collect())
    assert zipped == [(1, 1, 10, 500), (1, 2, 11, None), (1, 3, 12, None)]


def test_status_change_and_rerun_of_discipline_history(spark, land):
    dirs = [{"id": 500, "ap_isu_id": 900, "year": 2023, "title": "Dir"}]
    d = land(plan_pages=[page_row(0, listing(1, [disc(10, "WK")], dirs)),
                         page_row(14, listing(1, [disc(10, "AC")], dirs)),
                         page_row(28, listing(1, [disc(10, "AC")], dirs))])
    hist = core.core_discipline_history(spark, d).orderBy("update_ts").collect()
    assert [(r.status, r.update_ts) for r in hist] == [("WK", at(0)), ("AC", at(14))]
    first = core.scd0_discipline_first_seen(spark, d).collect()
    assert [(r.status, r.first_seen) for r in first] == [("WK", at(0))]


def test_key_order_change_is_not_a_new_plan_list_version(spark, land):
    a = '{"id": 1, "academic_plan_in_field_of_study": [], "wp_in_academic_plan": [{"id": 5, "title": "\\u0416"}]}'
    b = '{"wp_in_academic_plan":[{"title":"Ж","id":5}],"academic_plan_in_field_of_study":[],"id":1}'
    d = land(plan_pages=[page_row(0, a), page_row(14, b)])
    assert staging.stg_plan_disciplines(spark, d).count() == 1


def test_empty_and_null_lists(spark, land):
    d = land(plan_pages=[page_row(0, listing(1, [], [])), page_row(0, listing(2, None, None)),
                         page_row(0, listing(3, [{"id": None}], []))])
    assert core.core_plan_discipline_links(spark, d).count() == 0
    states = {r.plan_id: r.list_state for r in marts.plans_without_disciplines(spark, d).collect()}
    assert states == {1: "empty", 2: "null", 3: "no_ids"}


def discipline_body(did, editors, status="ZZ", unit=None, desc=None, pre=None, out=None):
    return json.dumps({"id": did, "discipline_code": "77", "title": f"D{did}", "description": desc,
                       "expertise_status": status, "structural_unit": unit, "editors": editors,
                       "prerequisites": pre, "outcomes": out, "discipline_sections": [],
                       "bibliographic_reference": [], "certification_evaluation_tools": []})


def editor(eid, email=None):
    return {"id": eid, "username": f"u{eid}", "first_name": "F", "last_name": f"L{eid}", "email": email,
            "isu_number": None}


def test_fan_out_is_not_multiplied(spark, land):
    d = land(
        plan_details=[detail_row(0, 1, plan_detail(1, "verified", 240, year=2022))],
        plan_pages=[page_row(0, listing(1, [disc(10)], [{"id": 1, "year": 2022, "title": "P"}]))],
        discipline_details=[detail_row(0, 10, discipline_body(10, [editor(1), editor(2)], pre=[], out=None))],
        tool_pages=[(at(0), at(0, 1), 1, 3, json.dumps({"id": 100 + i, "type": "exam", "name": "t", "wp_id": 10,
                                                         "min": 0, "max": 10, "semester": 1})) for i in range(3)],
        unit_programs=[(at(0), at(0, 1), 7, "Fac", json.dumps({"id": 10, "title": "D10", "discipline_code": "77",
                                                               "editors": [editor(1)]}))],
    )
    ds = marts.mart_discipline_statuses(spark, d).collect()
    assert [(r.wp_id, r.state_name, r.number_of_editors, r.description_flag) for r in ds] == [
        (10, "in progress", 2, 0)]
    ev = marts.mart_evaluation_tools(spark, d).collect()
    assert sorted(r.tool_id for r in ev) == [100, 101, 102]
    markup = kpis.kpi_missing_markup(spark, d, year=2022).collect()
    assert [tuple(r) for r in markup] == [(1,)]


def test_plan_without_disciplines_in_office_report(spark, land):
    d = land(
        plan_details=[detail_row(0, 1, plan_detail(1, "verified", 240, year=2022))],
        plan_pages=[page_row(0, listing(1, [], [{"id": 1, "year": 2022, "title": "P"}]))],
        discipline_details=[detail_row(0, 99, discipline_body(99, None))],
        unit_programs=[(at(0), at(0, 1), 7, "Fac", json.dumps({"id": 99, "title": "D", "editors": None}))],
    )
    rows = marts.mart_office_report(spark, d, year=2022).collect()
    assert [(r.up_id, r.discipline_id, r.number_of_editors, r.link) for r in rows] == [(1, None, 0, None)]


def test_quarantine_reasons_in_order(spark, land):
    from curricle.plans import monitoring
    d = land(plan_details=[detail_row(0, 1, plan_detail(1, "in_work", 240)),
                           detail_row(0, 2, '{"detail":"Not found."}', status=404),
                           detail_row(0, 3, None, status=500),
                           detail_row(0, 4, None, status=200),
                           detail_row(0, 5, '{"id": 5, "on_check": "in_wo'),
                           detail_row(0, 6, '["not", "an", "object"]'),
                           detail_row(0, 7, '{"on_check": "in_work"}')],
             plan_pages=[page_row(0, "<html>bad gateway</html>")],
             discipline_details=[detail_row(0, 9, discipline_body(9, None))],
             tool_pages=[(at(0), at(0, 1), 1, 1, json.dumps({"id": 1, "type": "exam", "wp_id": 9}))],
             plan_descriptions=[(at(0), at(0, 1), 11, 200, '{"result": []}'),
                                (at(0), at(0, 1), 12, 401, '{"detail": "expired"}')])
    got = sorted((r.source, r.key_id, r.reason) for r in monitoring.response_quarantine(spark, d).collect())
    assert got == [("plan_descriptions", 11, "no_key"), ("plan_descriptions", 12, "http_error"),
                   ("plan_details", 2, "http_error"), ("plan_details", 3, "http_error"),
                   ("plan_details", 4, "null_body"), ("plan_details", 5, "bad_json"),
                   ("plan_details", 6, "bad_json"), ("plan_details", 7, "no_key"),
                   ("plan_pages", None, "bad_json")]


def test_duplicate_contents_compare_parsed_json_and_status(spark, land):
    from curricle.plans import monitoring
    a = '{"id": 1, "on_check": "in_work", "laboriousness": 240}'
    b = '{"laboriousness":240,"on_check":"in_work","id":1}'
    d = land(plan_details=[detail_row(0, 1, a), detail_row(0, 1, a), detail_row(0, 1, b),
                           detail_row(0, 2, a), detail_row(0, 2, a, status=502),
                           detail_row(0, 3, a), detail_row(0, 3, "<html>")],
             plan_pages=[page_row(0, listing(5, [], [])), page_row(0, listing(5, [], []))],
             discipline_details=[detail_row(0, 9, discipline_body(9, None))],
             tool_pages=[(at(0), at(0, 1), 1, 1, json.dumps({"id": 1}))])
    got = sorted((r.source, r.key_id, r.n_rows, r.n_variants)
                 for r in monitoring.duplicate_key_report(spark, d).collect())
    assert got == [("plan_details", 1, 3, 1), ("plan_details", 2, 2, 2), ("plan_pages", 5, 2, 1)]
