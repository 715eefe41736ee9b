"""Handbooks, structure reports and copies without personal data, against plain-Python versions. Made-up rows are marked."""

import json
from collections import Counter
from datetime import datetime

import pytest

from curricle.plans import handbook, sharing
from curricle.schemas import DOCUMENT_COLUMN
from curricle.sources.landing import read_landing
from tests import brute
from tests.compare import assert_same


def handbooks(d):
    newest, progs = brute.latest_listings(d, "study_year_programs")
    tools = {}
    for row in sorted(brute.stg_evaluation_tools(d)):
        tools.setdefault(row[3], []).append(dict(zip(("type", "name", "min", "max", "semester"), (row[1], row[2], *row[4:7]))))
    known = {k: r["o"] for k, r in brute.latest_disciplines(d).items()}

    def discipline(key, text):
        o, detail = brute.obj(text) or {}, known.get(key, {})
        outcomes = detail.get("outcomes")
        return {"id": key, "title": o.get("title"), "semesters": o.get("semesters"), "credits": o.get("credits"),
                "description": detail.get("description"), "outcomes": outcomes and [x.get("name") for x in outcomes] if outcomes != [] else [],
                "tools": tools.get(key, [])}

    for plan, r in brute.current_plans(d).items():
        first = (r["o"].get("academic_plan_in_field_of_study") or [{}])[0]
        years = [{"academic_year": y, "disciplines": [discipline(k[2], progs[k]) for k in sorted(progs) if k[:2] == (plan, y)]}
                 for p, y in sorted(newest) if p == plan]
        yield plan, {k: first.get(k) for k in ("title", "year", "qualification")} | {"years": years}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_handbooks_equal_the_rule(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["plan_id"]: json.loads(r["document"]) for r in handbook.programme_handbook(spark, d).collect()}
    assert got == dict(handbooks(d))


def paths(value, path=""):
    for key, v in value.items() if isinstance(value, dict) else [("[]", v) for v in value]:
        own = path + key if isinstance(value, list) else f"{path}.{key}".lstrip(".")
        if v is not None:
            yield own, {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(v), "number")
            if isinstance(v, (dict, list)):
                yield from paths(v, own)


def structure_changes(d):
    for table in [*DOCUMENT_COLUMN, "study_year_programs"]:
        days = {}
        for r in brute.load(d, table):
            document = brute.obj(r[DOCUMENT_COLUMN.get(table, "program")])
            if document is not None and r.get("http_status", 200) == 200:
                days.setdefault(r["fetched_at"].date(), Counter()).update(paths(document))
        for before, day in zip(sorted(days), sorted(days)[1:]):
            for key in days[before].keys() ^ days[day].keys():
                yield table, day, *key, "appeared" if key in days[day] else "disappeared", days[day][key] or days[before][key]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_structure_changes_equal_the_rule(spark, data_root, folder):
    got = sharing.feed_schema_drift(spark, f"{data_root}/{folder}").select(
        "source", "poll_date", "path", "json_type", "change", "n_values")
    assert_same(got, structure_changes(f"{data_root}/{folder}"))


def test_structure_of_odd_documents(spark):
    # Made up: nested arrays, a changed type, a day whose object is empty, and texts that are no objects.
    days = [['{"a": [[1, null], []], "B": {"b": true}}', "[1]", None, "{"], ["{}"], ['{"a": "x", "b": 1.5}', '{"a": "y"}']]
    rows = [(datetime(2024, 1, k + 1), t) for k, texts in enumerate(days) for t in texts]
    counts = sharing.structure_counts(spark.createDataFrame(rows, "fetched_at timestamp_ntz, body string"), "body").selectExpr("'s' as source", "*")
    got = {(r["poll_date"].day, r["path"], r["json_type"], r["change"], r["n_values"]) for r in sharing.structure_changes(counts).collect()}
    gone = [("a", "array", 1), ("a[]", "array", 2), ("a[][]", "number", 1), ("B", "object", 1), ("B.b", "boolean", 1)]
    assert got == {(2, p, t, "disappeared", n) for p, t, n in gone} | {(3, "a", "string", "appeared", 2), (3, "b", "number", "appeared", 1)}


def test_pseudonyms_are_stable_and_reversible_only_with_the_secret():
    names, same, other = sharing.Pseudonyms("one"), sharing.Pseudonyms("one"), sharing.Pseudonyms("two")
    ids = [0, 1, 2, -1, 2**40, 2**63 - 1, -(2**63), *range(1000, 3000)]
    found = [names.of(i) for i in ids]
    assert found == [same.of(i) for i in ids] and len(set(found)) == len(ids)
    assert all(-(2**63) <= x < 2**63 for x in found)
    assert not set(found) & {other.of(i) for i in ids} and found != sorted(found)


def test_people_are_replaced_at_any_depth(spark):
    # Made-up people.
    body = ('{"id": 12345678901234567890.10, "editors": [{"id": 7, "email": "a@b.c"}, "Ann", {"login": "x"}, {"id": null}], '
            '"x": [{"editors": [{"id": 7, "name": {"first": "A"}}]}, {"editors": {"id": 7}}], "t": "\\ud800 é"}')
    rows = [(1, body), (2, '{"editors": [{"id": 7}'), (3, None), (4, '"text"')]
    got = {r["k"]: r["body"] for r in sharing.without_people(spark.createDataFrame(rows, "k int, body string"), "body", "s").collect()}
    own = sharing.Pseudonyms("s").of(7)
    assert json.loads(got[1], parse_float=str) == {
        "id": "12345678901234567890.10", "editors": [{"id": own, "email": None}, None, {"login": None}, {"id": None}],
        "x": [{"editors": [{"id": own, "name": None}]}, {"editors": {"id": 7}}], "t": "\ud800 é"}
    assert got[2] is None and got[3] is None and json.loads(got[4]) == "text"


def test_copies_keep_all_rows_and_everything_else(spark, data_root, tmp_dir):
    d = f"{data_root}/odd"
    found = sharing.pseudonymise_staff(spark, d, tmp_dir)
    for table, key in sharing.STAFF_TABLES.items():
        column = DOCUMENT_COLUMN[table]
        want = Counter((r[key], r["fetched_at"], r["landed_at"], r.get("http_status")) for r in brute.load(d, table))
        rows = found.where(found.source == table).collect()
        assert Counter(tuple(r)[1:5] for r in rows) == want
        assert read_landing(spark, tmp_dir, table).columns == read_landing(spark, d, table).columns
        assert not any('"email": "' in (r["body"] or "") or '"email":"' in (r["body"] or "") for r in rows)
