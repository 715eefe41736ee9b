"""Polls land one answer for each key that the plan lists name. All API answers are made up for the tests."""

import json
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from curricle.schemas import KEYED_TABLES
from curricle.sources import api, polling
from curricle.sources.landing import read_landing
from tests.compare import assert_same


def expected_requests(folder):
    """The rule, row by row: (source, key_id, academic_year, landed_rows)."""
    def rows(table):
        found = {json.dumps({k: str(v) for k, v in r.items() if k != "landed_at"}): r
                 for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}
        return list(found.values())

    def bodies():
        for r in rows("plan_pages"):
            try:
                body = json.loads(r["body"] or "")
            except ValueError:
                continue
            if isinstance(body, dict):
                yield body

    out = []
    for table in ("plan_pages", "tool_pages"):
        found = rows(table)
        last = max(r["fetched_at"].date() for r in found)
        found = [r for r in found if r["fetched_at"].date() == last]
        pages = Counter(r["page_no"] for r in found)
        out += [(table, p, None, pages[p]) for p in range(1, -(-max(r["reported_count"] for r in found) // 10) + 1)]
    units = rows("unit_programs")
    last = max(r["fetched_at"].date() for r in units)
    out.append(("unit_programs", None, None, sum(r["fetched_at"].date() == last for r in units)))
    ids = {"plan_details": {b.get("id") for b in bodies()},
           "discipline_details": {d.get("id") for b in bodies() for d in b.get("wp_in_academic_plan") or []},
           "plan_descriptions": {d.get("ap_isu_id") for b in bodies() for d in b.get("academic_plan_in_field_of_study") or []}}
    for table, keys in ids.items():
        known = {r[KEYED_TABLES[table]] for r in rows(table)}
        out += [(table, k, None, int(k in known)) for k in keys - {None}]
    years = rows("year_programs")
    newest = {}
    for r in years:
        key = r["plan_id"], r["academic_year"]
        newest[key] = max(newest.get(key, r["fetched_at"]), r["fetched_at"])
    counts = Counter((r["plan_id"], r["academic_year"]) for r in years if r["fetched_at"] == newest[r["plan_id"], r["academic_year"]])
    out += [("year_programs", k, y, counts[k, y]) for k in ids["plan_details"] - {None} for y in {r["academic_year"] for r in years}]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recorded_poll_equals_the_rule(spark, data_root, tmp_dir, folder):
    report = polling.land_poll(spark, f"{data_root}/{folder}", tmp_dir)
    expected = expected_requests(f"{data_root}/{folder}")
    assert_same(report, expected)
    for table in {r[0] for r in expected}:
        landed = read_landing(spark, tmp_dir, table)
        assert landed.count() == sum(r[3] for r in expected if r[0] == table)
        assert landed.where("landed_at is null or landed_at < fetched_at").count() == 0


class Systems:
    """Answers of both systems by address; counts requests in a file, for tasks run in other processes."""

    def __init__(self, log):
        self.log = log

    def __call__(self, url, headers):
        with open(self.log, "a", encoding="utf-8") as f:
            f.write(f"{url} {headers.get('Authorization', '')}\n")
        kind, _, key = url.removeprefix("https://api.test/").partition("/")
        plan = {"id": 1, "wp_in_academic_plan": [{"id": 5}, {"id": 6}, {"id": 5}],
                "academic_plan_in_field_of_study": [{"ap_isu_id": k} for k in range(100, 350)]}
        answers = {"plans?page=1": {"count": 1, "results": [plan]}, "tools?page=1": {"count": 0, "results": []},
                   "units": [{"id": 9, "title": "F", "work_programs": [{"id": 5}, {"id": 6}]}, {"id": 8, "work_programs": None}]}
        if kind == "years":
            if key.endswith("2022"):
                return 404, None
            return 200, json.dumps({"id": 1, "ap_isu_id": 100, "title": "P", "work_programs": [{"id": 5, "credits": 3}, {"id": 6}]})
        return (200, json.dumps(answers[kind])) if kind in answers else (200, json.dumps({"id": int(key)}))


def test_http_poll_requests_each_key_once_and_renews_tokens(spark, tmp_dir):
    log = f"{tmp_dir}/requests"
    urls = {"plan_pages": "https://api.test/plans", "tool_pages": "https://api.test/tools", "unit_programs": "https://api.test/units",
            "plan_details": "https://api.test/plan/{key}", "discipline_details": "https://api.test/discipline/{key}",
            "plan_descriptions": "https://api.test/second/{key}", "year_programs": "https://api.test/years/{key}/{year}"}
    systems = polling.HttpApi(spark, urls, ["2022", "2023"], lambda: uuid.uuid4().hex, Systems(log))
    report = {tuple(r)[:3]: r["landed_rows"] for r in polling.poll(spark, systems, f"{tmp_dir}/landing").collect()}
    assert report[("plan_pages", 1, None)] == 1 and ("tool_pages", 1, None) not in report
    assert report[("unit_programs", None, None)] == 2
    assert report[("year_programs", 1, "2023")] == 2 and report[("year_programs", 1, "2022")] == 0
    assert sum(k[0] == "plan_descriptions" for k in report) == 250
    with open(log, encoding="utf-8") as f:
        asked = [line.split() for line in f]
    keyed = Counter(a[0] for a in asked if "page=" not in a[0])
    assert set(keyed.values()) == {1}, "each key is requested once"
    assert max(Counter(tuple(a[1:]) for a in asked if "/second/" in a[0]).values()) <= 100
    listed = read_landing(spark, f"{tmp_dir}/landing", "year_programs").orderBy("program_id").collect()
    assert [(r.plan_id, r.isu_plan_id, r.plan_title, r.program_id) for r in listed] == [(1, 100, "P", 5), (1, 100, "P", 6)]


def test_array_elements_come_one_by_one_from_any_pieces():
    array = [{"id": i, "text": "x]{,\"" * i} for i in range(40)]
    text = " \n" + json.dumps(array, indent=1) + "\n "
    for size in (1, 7, 100, 10**6):
        pieces = (text[i:i + size] for i in range(0, len(text), size))
        assert list(api.array_elements(pieces)) == array
    assert list(api.array_elements(["[]"])) == []
    for broken in ('[{"id": 1}', '{"id": 1}', "", '[{"id": 1}, {"id"'):
        with pytest.raises(ValueError):
            list(api.array_elements([broken]))
