"""Plain-Python versions of the jobs, written straight from their definitions
with the json module and loops, used to check the Spark plans on small data."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

TABLES = ("plan_pages", "plan_details", "discipline_details", "unit_programs", "year_programs", "tool_pages",
          "plan_descriptions")
STATUS_LABELS = {"AC": "approved", "AR": "archived", "EX": "under review", "RE": "in rework", "WK": "in progress"}


def load(landing_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{landing_dir}/{table}.parquet").to_pylist()


def parse(text):
    """Parsed JSON, or None when null or malformed."""
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def obj(text):
    v = parse(text)
    return v if isinstance(v, dict) else None


def digits(v):
    """Integer of a code that is a number or a string of digits, else None."""
    if isinstance(v, bool) or v is None:
        return None
    s = str(v)
    return int(s) if re.fullmatch(r"[0-9]+", s) else None


def integral(v):
    """Integer of an integral number or quoted number, else None."""
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(str(v).strip())
    except ValueError:
        return None
    if not math.isfinite(f) or f != int(f):
        return None
    return int(f)


def as_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    try:
        return int(str(v))
    except ValueError:
        return None


def text(v):
    """A scalar as text: strings as they are, numbers as digits."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def jtext(v):
    return None if v is None else json.dumps(v, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def nkey(*vals):
    """Sort key with nulls lowest."""
    return tuple((0, "") if v is None else (1, v) for v in vals)


def changes(rows, key, order, tracked):
    """Rows first for their key or whose tracked tuple differs from the previous row."""
    out = []
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for rs in groups.values():
        rs.sort(key=order)
        prev = object()
        for r in rs:
            t = tracked(r)
            if t != prev:
                out.append(r)
            prev = t
    return out


def latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


# ------------------------------------------------------------------ parsed views

def plan_records(d):
    out = []
    for r in load(d, "plan_pages"):
        o = obj(r["body"])
        if o is None or as_int(o.get("id")) is None:
            continue
        out.append(dict(r, plan_id=as_int(o.get("id")), o=o))
    return out


def usable_details(d):
    out = []
    for r in load(d, "plan_details"):
        o = obj(r["body"]) if r["http_status"] == 200 else None
        if o is None:
            continue
        dirs = o.get("academic_plan_in_field_of_study")
        first = dirs[0] if isinstance(dirs, list) and dirs and isinstance(dirs[0], dict) else {}
        out.append(dict(r, o=o, isu_id=as_int(o.get("ap_isu_id")), status=text(o.get("on_check")),
                        labor=integral(o.get("laboriousness")), dirs=dirs, year=as_int(first.get("year")),
                        qualification=first.get("qualification"), title=first.get("title"),
                        period=as_int(first.get("training_period")), unit=first.get("structural_unit")))
    return out


def current_plans(d):
    return latest(usable_details(d), lambda r: r["plan_id"], lambda r: (r["fetched_at"], r["body"]))


def usable_disciplines(d):
    out = []
    for r in load(d, "discipline_details"):
        o = obj(r["body"]) if r["http_status"] == 200 else None
        if o is not None:
            out.append(dict(r, o=o))
    return out


def latest_disciplines(d):
    return latest(usable_disciplines(d), lambda r: r["discipline_id"], lambda r: (r["fetched_at"], r["body"]))


# ------------------------------------------------------------------ jobs

def stg_plan_disciplines(d):
    kept = changes(plan_records(d), lambda r: r["plan_id"], lambda r: (r["fetched_at"], r["body"]),
                   lambda r: (jtext(r["o"].get("academic_plan_in_field_of_study")),
                              jtext(r["o"].get("wp_in_academic_plan"))))
    return [(r["plan_id"], r["fetched_at"], J(r["o"].get("academic_plan_in_field_of_study")),
             J(r["o"].get("wp_in_academic_plan"))) for r in kept]


class J:
    """JSON value compared by content."""

    def __init__(self, v):
        self.t = jtext(v)

    def __eq__(self, other):
        return isinstance(other, J) and self.t == other.t

    def __hash__(self):
        return hash(self.t)

    def __repr__(self):
        return f"J({self.t[:60] if self.t else None})"


def stg_plan_details(d):
    kept = changes(usable_details(d), lambda r: r["plan_id"], lambda r: (r["fetched_at"], r["body"]),
                   lambda r: (r["status"], r["labor"], jtext(r["dirs"])))
    return [(r["plan_id"], r["fetched_at"], r["isu_id"], r["status"], r["labor"], J(r["dirs"])) for r in kept]


def core_plan_history(d):
    kept = changes(usable_details(d), lambda r: r["plan_id"], lambda r: (r["fetched_at"], r["body"]),
                   lambda r: (r["status"], r["labor"]))
    return [(r["plan_id"], r["fetched_at"], r["isu_id"], r["status"], r["labor"], r["year"], r["qualification"])
            for r in kept]


def plan_version_intervals(d):
    h = defaultdict(list)
    for r in core_plan_history(d):
        h[r[0]].append(r)
    out = []
    for pid, rs in h.items():
        rs.sort(key=lambda r: r[1])
        for i, r in enumerate(rs):
            nxt = rs[i + 1][1] if i + 1 < len(rs) else None
            out.append((pid, r[1], nxt, nxt is None, r[3], r[4]))
    return out


def stg_discipline_markup(d):
    kept = changes(usable_disciplines(d), lambda r: r["discipline_id"], lambda r: (r["fetched_at"], r["body"]),
                   lambda r: (jtext(r["o"].get("prerequisites")), jtext(r["o"].get("outcomes"))))
    return [(r["discipline_id"], r["fetched_at"], digits(r["o"].get("discipline_code")), r["o"].get("title"),
             J(r["o"].get("prerequisites")), J(r["o"].get("outcomes"))) for r in kept]


def _elements(v):
    return [e for e in v if isinstance(e, dict)] if isinstance(v, list) else []


def discipline_entries(d):
    daily = latest(plan_records(d), lambda r: (r["plan_id"], r["fetched_at"].date()),
                   lambda r: (r["fetched_at"], r["body"]))
    out = []
    for r in daily.values():
        for e in _elements(r["o"].get("wp_in_academic_plan")):
            for dr in _elements(r["o"].get("academic_plan_in_field_of_study")):
                if as_int(e.get("id")) is None or as_int(dr.get("id")) is None:
                    continue
                out.append(dict(discipline_id=as_int(e.get("id")), direction_id=as_int(dr.get("id")),
                                day=r["fetched_at"].date(), ts=r["fetched_at"], isu=as_int(dr.get("ap_isu_id")),
                                code=digits(e.get("discipline_code")), title=text(e.get("title")),
                                status=text(e.get("status")), description=text(e.get("description"))))
    return out


def core_discipline_history(d):
    per_day = latest(discipline_entries(d), lambda e: (e["discipline_id"], e["direction_id"], e["day"]),
                     lambda e: nkey(e["status"], e["description"], e["ts"], e["title"], e["code"], e["isu"]))
    kept = changes(per_day.values(), lambda e: (e["discipline_id"], e["direction_id"]), lambda e: e["day"],
                   lambda e: (e["status"], e["description"]))
    return [(e["discipline_id"], e["direction_id"], e["ts"], e["isu"], e["code"], e["title"], e["status"],
             e["description"]) for e in kept]


def discipline_direction_current(d):
    newest = latest(core_discipline_history(d), lambda v: v[:2], lambda v: v[2])
    return [k + (v[6], v[7], v[2]) for k, v in newest.items()]


def scd0_discipline_first_seen(d):
    first = {}
    for e in discipline_entries(d):
        k = (e["discipline_id"], e["direction_id"])
        rank = (-e["ts"].timestamp(),) + nkey(e["status"], e["title"])
        if k not in first or rank > first[k][0]:
            first[k] = (rank, e)
    return [(k[0], k[1], e["ts"], e["status"], e["title"]) for k, (_, e) in first.items()]


def current_records(d):
    return latest(plan_records(d), lambda r: r["plan_id"], lambda r: (r["fetched_at"], r["body"]))


def core_plan_discipline_links(d):
    out = set()
    for pid, r in current_records(d).items():
        for e in _elements(r["o"].get("wp_in_academic_plan")):
            if as_int(e.get("id")) is not None:
                out.add((pid, as_int(e.get("id"))))
    return list(out)


def discipline_direction_zip(d):
    out = []
    for pid, r in current_records(d).items():
        ds = r["o"].get("wp_in_academic_plan") or []
        rs = r["o"].get("academic_plan_in_field_of_study") or []
        for i in range(max(len(ds), len(rs))):
            di = as_int(ds[i].get("id")) if i < len(ds) and isinstance(ds[i], dict) else None
            ri = as_int(rs[i].get("id")) if i < len(rs) and isinstance(rs[i], dict) else None
            out.append((pid, i + 1, di, ri))
    return out


def core_current_disciplines(d):
    out = []
    for did, r in latest_disciplines(d).items():
        o = r["o"]
        st = o.get("expertise_status")
        su = o.get("structural_unit")
        out.append((did, digits(o.get("discipline_code")), text(o.get("title")), text(o.get("description")),
                    st if st in STATUS_LABELS else "WK", as_int(su.get("id")) if isinstance(su, dict) else None))
    return out


def core_markup(d):
    out = []
    for did, r in latest_disciplines(d).items():
        o = r["o"]
        p, q = o.get("prerequisites"), o.get("outcomes")
        out.append((did, digits(o.get("discipline_code")), J(p), J(q),
                    len(p) if isinstance(p, list) else None, len(q) if isinstance(q, list) else None))
    return out


def core_discipline_editor_links(d):
    out = set()
    for did, r in latest_disciplines(d).items():
        for e in _elements(r["o"].get("editors")):
            if as_int(e.get("id")) is not None:
                out.add((did, as_int(e.get("id"))))
    return list(out)


def dim_units(d):
    c = Counter((r["faculty_id"], r["faculty_title"]) for r in load(d, "unit_programs"))
    best = {}
    for (fid, title), n in c.items():
        if fid not in best or (-n, title) < best[fid]:
            best[fid] = (-n, title)
    return [(fid, t) for fid, (_, t) in best.items()]


EDITOR_FIELDS = ("username", "first_name", "last_name", "email", "isu_number")


def dim_editors(d):
    best = {}
    for r in load(d, "unit_programs"):
        o = obj(r["program"])
        if o is None:
            continue
        for e in _elements(o.get("editors")):
            eid = as_int(e.get("id"))
            if eid is None:
                continue
            t = tuple(text(e.get(f)) for f in EDITOR_FIELDS)
            if eid not in best or nkey(*t) > nkey(*best[eid]):
                best[eid] = t
    return [(k,) + v for k, v in best.items()]


def dim_directions(d):
    best = {}
    for r in load(d, "plan_pages"):
        o = obj(r["body"])
        if o is None:
            continue
        for e in _elements(o.get("academic_plan_in_field_of_study")):
            k = (as_int(e.get("id")), as_int(e.get("year")))
            if None in k:
                continue
            cand = (r["fetched_at"],) + nkey(text(e.get("title")), as_int(e.get("ap_isu_id")))
            if k not in best or cand > best[k][0]:
                best[k] = (cand, (as_int(e.get("ap_isu_id")), text(e.get("title"))))
    return [k + v for k, (_, v) in best.items()]


def kpi_approved_plans(d, year=2023):
    plans = [r for r in current_plans(d).values() if r["year"] == year]
    n = len(plans)
    a = sum(1 for r in plans if r["status"] == "verified")
    return [(n, a, a / n if n else None)]


def _wrong(r):
    lab, q = r["labor"], r["qualification"]
    return lab is not None and ((q == "bachelor" and lab != 240) or (q == "master" and lab != 120))


def kpi_wrong_workload(d, year=2023):
    plans = [r for r in current_plans(d).values() if r["year"] == year]
    n = len(plans)
    w = sum(1 for r in plans if _wrong(r))
    return [(n, w, w / n if n else None)]


def _trend(d, field, flag):
    dates = sorted({r["fetched_at"].date() for r in load(d, "plan_pages")})
    entries = []
    for r in load(d, "plan_pages"):
        o = obj(r["body"])
        if o is None:
            continue
        for e in _elements(o.get("wp_in_academic_plan")):
            if as_int(e.get("id")) is not None:
                entries.append((as_int(e.get("id")), r["fetched_at"], text(e.get(field))))
    out = []
    for day in dates:
        end = datetime.combine(day, datetime.min.time()) + timedelta(days=1)
        state = {}
        for did, ts, val in entries:
            if ts < end and (did not in state or (ts,) + nkey(val) > (state[did][0],) + nkey(state[did][1])):
                state[did] = (ts, val)
        n = len(state)
        m = sum(1 for _, v in state.values() if flag(v))
        out.append((day, n, m, m / n if n else None))
    return out


def kpi_annotation_trend(d):
    return _trend(d, "description", lambda v: v is not None)


def kpi_approval_trend(d):
    return _trend(d, "status", lambda v: v == "AC")


def stg_evaluation_tools(d):
    rows = load(d, "tool_pages")
    last = max(r["fetched_at"].date() for r in rows)
    recs = []
    for r in rows:
        o = obj(r["body"])
        if r["fetched_at"].date() == last and o is not None and as_int(o.get("id")) is not None:
            recs.append(dict(r, o=o))
    best = latest(recs, lambda r: as_int(r["o"]["id"]), lambda r: (r["fetched_at"], r["body"]))
    return [(k, text(r["o"].get("type")), text(r["o"].get("name")), as_int(r["o"].get("wp_id")),
             integral(r["o"].get("min")), integral(r["o"].get("max")), integral(r["o"].get("semester")))
            for k, r in best.items()]


def plan_description_elements(d):
    out = []
    for r in load(d, "plan_descriptions"):
        o = obj(r["body"]) if r["http_status"] == 200 else None
        res = o.get("result") if o else None
        if not isinstance(res, list) or not res:
            continue
        for e in _elements(res):
            if as_int(e.get("id")) is not None:
                out.append(dict(r, e=e))
    return latest(out, lambda r: as_int(r["e"]["id"]), lambda r: (r["fetched_at"], r["body"]))


def stg_plan_descriptions(d):
    return [(k, text(r["e"].get("direction_code")), as_int(r["e"].get("edu_program_id")),
             text(r["e"].get("edu_program_name")), text(r["e"].get("faculty_name")),
             integral(r["e"].get("training_period")), digits(r["e"].get("selection_year")), r["fetched_at"])
            for k, r in plan_description_elements(d).items()]


def stg_plan_blocks(d):
    out = []
    for k, r in plan_description_elements(d).items():
        for bi, b in enumerate(r["e"].get("disciplines_blocks") or []):
            for mi, m in enumerate(b.get("modules") or []):
                for e in m.get("disciplines") or []:
                    out.append((k, bi + 1, mi + 1, text(b.get("name")), text(m.get("name")), as_int(e.get("id")),
                                text(e.get("title")), integral(e.get("credits"))))
    return out


def feed_freshness(d):
    out = []
    for t in TABLES:
        rows = load(d, t)
        lf = max(r["fetched_at"] for r in rows)
        ll = max(r["landed_at"] for r in rows)
        last = [r for r in rows if r["fetched_at"].date() == lf.date()]
        failed = sum(1 for r in last if "http_status" in r and r["http_status"] != 200)
        out.append((t, lf, ll, lf.date(), len(last), failed))
    return out


def late_arrivals(d):
    out = []
    for t in TABLES:
        g = defaultdict(list)
        for r in load(d, t):
            g[r["fetched_at"].date()].append((r["landed_at"] - r["fetched_at"]))
        for day, ds in g.items():
            out.append((t, day, len(ds), sum(1 for x in ds if x > timedelta(hours=1)),
                        max(x.total_seconds() for x in ds) / 3600.0))
    return out


def latest_listings(d, table="year_programs"):
    """The latest fetch time of each (plan, academic year), and its listed programs' documents."""
    rows = load(d, table)
    newest = {}
    for r in rows:
        k = (r["plan_id"], r["academic_year"])
        newest[k] = max(newest.get(k, r["fetched_at"]), r["fetched_at"])
    progs = {}
    for r in rows:
        k = (r["plan_id"], r["academic_year"])
        if r["fetched_at"] != newest[k] or r["program_id"] is None:
            continue
        pk = k + (r["program_id"],)
        if pk not in progs or nkey(r["program"]) > nkey(progs[pk]):
            progs[pk] = r["program"]
    return newest, progs


def academic_year_load(d, table="year_programs"):
    newest, progs = latest_listings(d, table)
    out = {k: [0, 0] for k in newest}
    for pk, prog in progs.items():
        o = obj(prog) or {}
        out[pk[:2]][0] += 1
        c = integral(o.get("credits"))
        out[pk[:2]][1] += c or 0
    return [k + tuple(v) for k, v in out.items()]


def stg_year_disciplines_history(d, year="2023/2024"):
    listings = defaultdict(lambda: dict(isu=None, title=None, ids=set()))
    for r in load(d, "year_programs"):
        if r["academic_year"] != year:
            continue
        lst = listings[(r["plan_id"], r["fetched_at"])]
        if r["isu_plan_id"] is not None:
            lst["isu"] = max(lst["isu"], r["isu_plan_id"]) if lst["isu"] is not None else r["isu_plan_id"]
        if r["plan_title"] is not None:
            lst["title"] = max(lst["title"], r["plan_title"]) if lst["title"] is not None else r["plan_title"]
        if r["program_id"] is not None:
            lst["ids"].add(r["program_id"])
    first = {}
    for (pid, ts), lst in listings.items():
        k = (pid, lst["isu"], lst["title"], tuple(sorted(lst["ids"])))
        if k not in first or ts < first[k]:
            first[k] = ts
    return [(k[0], year, ts, k[1], k[2], list(k[3])) for k, ts in first.items()]


def response_quarantine(d):
    out = []
    keyed = {"plan_details": "plan_id", "discipline_details": "discipline_id", "plan_descriptions": "isu_plan_id"}
    for t in ("plan_pages", "plan_details", "discipline_details", "tool_pages", "plan_descriptions"):
        for r in load(d, t):
            o = obj(r["body"])
            if t in keyed and r["http_status"] != 200:
                reason = "http_error"
            elif r["body"] is None:
                reason = "null_body"
            elif o is None:
                reason = "bad_json"
            elif t == "plan_descriptions":
                res = o.get("result")
                reason = "no_key" if not isinstance(res, list) or not res else None
            else:
                reason = "no_key" if as_int(o.get("id")) is None else None
            if reason:
                out.append((t, r["fetched_at"], r["landed_at"], r[keyed[t]] if t in keyed else None,
                            r["http_status"] if t in keyed else None, reason))
    return out


def page_completeness(d):
    out = []
    for t in ("plan_pages", "tool_pages"):
        g = defaultdict(list)
        for r in load(d, t):
            g[r["fetched_at"].date()].append(r)
        for day, rs in g.items():
            reported = max(r["reported_count"] for r in rs)
            exp = math.ceil(reported / 10) if reported > 0 else 0
            pages = len({r["page_no"] for r in rs})
            ids = Counter()
            for r in rs:
                o = obj(r["body"])
                if o is not None and as_int(o.get("id")) is not None:
                    ids[as_int(o.get("id"))] += 1
            di = len(ids)
            rep = sum(1 for n in ids.values() if n > 1)
            out.append((t, day, reported, exp, pages, len(rs), di, rep, max(reported - di, 0),
                        pages == exp and di == reported))
    return out


def prerequisite_chain_depth(d):
    items_out, items_pre = defaultdict(set), defaultdict(set)
    nodes = set()
    for did, r in latest_disciplines(d).items():
        nodes.add(did)
        for e in _elements(r["o"].get("outcomes")):
            if as_int(e.get("id")) is not None:
                items_out[as_int(e.get("id"))].add(did)
        for e in _elements(r["o"].get("prerequisites")):
            if as_int(e.get("id")) is not None:
                items_pre[as_int(e.get("id"))].add(did)
    preds = defaultdict(set)
    for item, srcs in items_out.items():
        for b in items_pre.get(item, ()):
            for a in srcs:
                if a != b:
                    preds[b].add(a)
    memo, state = {}, {}

    def depth(v):
        if v in memo:
            return memo[v]
        if state.get(v) == "visiting":
            return None
        state[v] = "visiting"
        best = 0
        for u in preds[v]:
            du = depth(u)
            if du is None:
                best = None
                break
            best = max(best, du + 1)
        state[v] = "done"
        memo[v] = best
        return best

    out = []
    for v in nodes:
        out.append((v, depth(v), len(preds[v])))
    return out


def plan_discipline_credit_check(d):
    years, credits = Counter(), Counter()
    for plan, _, n, c in academic_year_load(d, "study_year_programs"):
        years[plan] += n > 0
        credits[plan] += c
    return [(k, p["labor"], years[k], credits[k], None if p["labor"] is None else credits[k] != p["labor"])
            for k, p in current_plans(d).items()]


def plan_prerequisite_check(d):
    semesters = defaultdict(list)
    for (plan, _, disc), prog in latest_listings(d, "study_year_programs")[1].items():
        semesters[plan, disc] += [as_int(s) for s in (obj(prog) or {}).get("semesters") or [] if as_int(s) is not None]
    ids = lambda o, field: {as_int(e.get("id")) for e in _elements(o.get(field))} - {None}
    needs = {k: ids(r["o"], "prerequisites") for k, r in latest_disciplines(d).items()}
    gives = {k: ids(r["o"], "outcomes") for k, r in latest_disciplines(d).items()}
    out = []
    for (plan, disc), own in semesters.items():
        for item in needs.get(disc, ()):
            teaching = {x for x, items in gives.items() if item in items and x != disc}
            providers = [x for x in teaching if (plan, x) in semesters]
            ends = [max(semesters[plan, x]) for x in providers if semesters[plan, x]]
            starts, provided = min(own, default=None), min(ends, default=None)
            in_order = None
            if teaching and not providers:
                in_order = False
            elif teaching and starts is not None and provided is not None:
                in_order = provided < starts
            out.append((plan, disc, item, starts, len(teaching), len(providers), provided, in_order))
    return out


def programme_intake_changes(d):
    taught, of_plan = defaultdict(set), defaultdict(set)
    for row in stg_plan_blocks(d):
        of_plan[row[0]].add(row[5])
    for plan, _, programme, _, _, _, year, _ in stg_plan_descriptions(d):
        if programme is not None and year is not None:
            taught[programme, year] |= of_plan[plan] - {None}
    out = []
    for programme, year in taught:
        before = max((y for p, y in taught if p == programme and y < year), default=None)
        if before is not None:
            now, then = taught[programme, year], taught[programme, before]
            out += [(programme, year, x, before, "kept" if x in now & then else "added" if x in now else "removed") for x in now | then]
    return out


def faculty_teaching_exchange(d):
    newest, progs = latest_listings(d)
    teaching = {r[0]: r[5] for r in core_current_disciplines(d)}
    programme = {r[0]: r[5] for r in dim_plans(d)}
    isu = defaultdict(int)
    for r in load(d, "year_programs"):
        k = r["plan_id"], r["academic_year"]
        if r["fetched_at"] == newest[k]:
            isu[k] = max(isu[k], r["isu_plan_id"])
    groups = defaultdict(lambda: [set(), 0, 0])
    for (plan, year, disc), prog in progs.items():
        g = groups[year, teaching.get(disc), programme.get(isu[plan, year])]
        g[0].add(plan)
        g[1] += 1
        g[2] += integral((obj(prog) or {}).get("credits")) or 0
    return [k + (len(plans), n, credits) for k, (plans, n, credits) in groups.items()]


# ------------------------------------------------------------------ more staging and dimensions

def stg_unit_disciplines(d):
    rows = load(d, "unit_programs")
    last = max(r["fetched_at"].date() for r in rows)
    recs = []
    for r in rows:
        o = obj(r["program"])
        if r["fetched_at"].date() == last and o is not None and as_int(o.get("id")) is not None:
            recs.append(dict(r, o=o))
    best = latest(recs, lambda r: (r["faculty_id"], as_int(r["o"]["id"])), lambda r: (r["fetched_at"], r["program"]))
    out = []
    for (fid, did), r in best.items():
        eds = r["o"].get("editors")
        out.append((fid, r["faculty_title"], did, text(r["o"].get("discipline_code")), text(r["o"].get("title")),
                    len(eds) if isinstance(eds, list) else None))
    return out


def stg_year_disciplines(d, year="2022/2023"):
    out = []
    for r in load(d, "year_programs"):
        if r["academic_year"] != year:
            continue
        o = obj(r["program"]) or {}
        has = r["program_id"] is not None
        out.append((r["plan_id"], r["isu_plan_id"], r["plan_title"], year, r["program_id"],
                    digits(o.get("discipline_code")) if has else None, integral(o.get("credits")) if has else None,
                    r["fetched_at"]))
    return out


NESTED = ("prerequisites", "outcomes", "discipline_sections", "bibliographic_reference",
          "certification_evaluation_tools")


def stg_discipline_details(d):
    out = []
    for did, r in latest_disciplines(d).items():
        o = r["o"]
        su = o.get("structural_unit") if isinstance(o.get("structural_unit"), dict) else {}
        out.append((did, text(o.get("discipline_code")), text(o.get("title")), text(o.get("description")),
                    text(o.get("expertise_status")), as_int(su.get("id")), text(su.get("title")))
                   + tuple(J(o.get(k)) for k in NESTED) + (r["fetched_at"],))
    return out


def dim_plans(d):
    units = dim_units(d)
    by_title = {}
    for fid, t in units:
        by_title[t] = min(by_title.get(t, fid), fid)
    out = []
    for k, r in plan_description_elements(d).items():
        e = r["e"]
        period = integral(e.get("training_period"))
        out.append((k, text(e.get("direction_code")), as_int(e.get("edu_program_id")), text(e.get("edu_program_name")),
                    digits(e.get("selection_year")), by_title.get(e.get("faculty_name")),
                    {2: 1, 4: 2, 5: 3}.get(period)))
    return out


def discipline_status_intervals(d):
    h = defaultdict(list)
    for r in core_discipline_history(d):
        h[(r[0], r[1])].append(r)
    out = []
    for k, rs in h.items():
        rs.sort(key=lambda r: r[2])
        for i, r in enumerate(rs):
            nxt = rs[i + 1][2] if i + 1 < len(rs) else None
            out.append((k[0], k[1], r[2], nxt, nxt is None, r[6]))
    return out


def plans_as_of(d, at=datetime(2024, 1, 1)):
    return [(r[0], r[4], r[5], r[1]) for r in plan_version_intervals(d)
            if r[1] <= at and (r[2] is None or at < r[2])]


# ------------------------------------------------------------------ marts

def _cur_discs(d):
    return {r[0]: r for r in core_current_disciplines(d)}


def _unit_title(d):
    return dict(dim_units(d))


def _editor_counts(d):
    c = Counter(did for did, _ in core_discipline_editor_links(d))
    return c


def mart_plan_statuses(d):
    plans = current_plans(d)
    discs = _cur_discs(d)
    groups = defaultdict(lambda: (set(), set()))
    for pid, did in core_plan_discipline_links(d):
        if pid not in plans or did not in discs:
            continue
        p, c = plans[pid], discs[did]
        k = (p["title"], p["year"], p["unit"], p["qualification"], pid, STATUS_LABELS[c[4]])
        codes, ann = groups[k]
        if c[1] is not None:
            codes.add(c[1])
        if c[3] is not None:
            ann.add(did)
    return [k + (len(v[0]), len(v[1])) for k, v in groups.items()]


def mart_discipline_statuses(d):
    units, eds = _unit_title(d), _editor_counts(d)
    return [(c[0], c[1], c[2], STATUS_LABELS[c[4]], units.get(c[5]) if c[5] is not None else None,
             1 if c[3] is not None else 0, eds.get(c[0], 0)) for c in core_current_disciplines(d)]


def mart_office_report(d, year=2022, prefix="/work-program/"):
    plans = {k: r for k, r in current_plans(d).items() if r["year"] == year}
    discs, units, eds = _cur_discs(d), _unit_title(d), _editor_counts(d)
    markup = {m[0]: m for m in core_markup(d)}
    links = defaultdict(list)
    for pid, did in core_plan_discipline_links(d):
        links[pid].append(did)
    out = []
    for pid, p in plans.items():
        if not links.get(pid):
            out.append((pid, p["title"], None, None, None, None, None, 0, None, None, 0, None))
            continue
        for did in links[pid]:
            c = discs.get(did)
            m = markup.get(did)
            out.append((pid, p["title"], did, c[1] if c else None, c[2] if c else None,
                        units.get(c[5]) if c and c[5] is not None else None,
                        STATUS_LABELS[c[4]] if c else None, 1 if c and c[3] is not None else 0,
                        m[4] if m else None, m[5] if m else None, eds.get(did, 0), prefix + str(did)))
    return out


def mart_evaluation_tools(d):
    def ok(p):
        q, y = p["qualification"], p["year"]
        return (q == "bachelor" and y is not None and y > 2018) or (q == "master" and y is not None and y > 2020) \
            or q == "specialist"
    plans = {k: r for k, r in current_plans(d).items() if ok(r)}
    discs, units = _cur_discs(d), _unit_title(d)
    tools = defaultdict(list)
    for t in stg_evaluation_tools(d):
        tools[t[3]].append(t)
    out = []
    for pid, did in core_plan_discipline_links(d):
        if pid not in plans:
            continue
        p, c = plans[pid], discs.get(did)
        for t in tools.get(did, []):
            out.append((pid, p["title"], p["qualification"], p["year"], p["unit"], did, c[1] if c else None,
                        c[2] if c else None, units.get(c[5]) if c and c[5] is not None else None,
                        STATUS_LABELS[c[4]] if c else None, t[1], t[0]))
    return out


def mart_disciplines_by_year(d, year="2022/2023"):
    rows = [r for r in load(d, "year_programs") if r["academic_year"] == year]
    newest = {}
    for r in rows:
        newest[r["plan_id"]] = max(newest.get(r["plan_id"], r["fetched_at"]), r["fetched_at"])
    listing = [r for r in rows if r["fetched_at"] == newest[r["plan_id"]]]
    head = {}
    for r in listing:
        isu, title = head.get(r["plan_id"], (None, None))
        if r["isu_plan_id"] is not None:
            isu = r["isu_plan_id"] if isu is None else max(isu, r["isu_plan_id"])
        if r["plan_title"] is not None:
            title = r["plan_title"] if title is None else max(title, r["plan_title"])
        head[r["plan_id"]] = (isu, title)
    detail = {r[0]: r for r in stg_discipline_details(d)}
    pairs = {(r["plan_id"], r["program_id"]) for r in listing if r["program_id"] is not None}
    out = []
    for pid, did in pairs:
        if did not in detail:
            continue
        x = detail[did]
        st = x[4] if x[4] in STATUS_LABELS else "WK"
        out.append((head[pid][0], head[pid][1], did, x[1], x[2], x[3], x[6], x[7], x[9], x[10], x[8], x[11],
                    STATUS_LABELS[st]))
    return out


def evaluation_tool_coverage(d):
    tools = Counter()
    for t in stg_evaluation_tools(d):
        tools[(t[3], t[1])] += 1
    out = []
    for did in _cur_discs(d):
        mine = [(k[1], n) for k, n in tools.items() if k[0] == did]
        out.extend((did, tt, n) for tt, n in mine) if mine else out.append((did, None, 0))
    return out


def editor_workload(d):
    discs = _cur_discs(d)
    eds = {e[0]: e for e in dim_editors(d)}
    per = defaultdict(set)
    for did, eid in core_discipline_editor_links(d):
        per[eid].add(did)
    return [(eid, eds[eid][3] if eid in eds else None, len(ds), sum(1 for x in ds if discs[x][4] == "AC"))
            for eid, ds in per.items()]


def faculty_status_counts(d):
    units = _unit_title(d)
    g = defaultdict(lambda: [0, 0])
    for c in core_current_disciplines(d):
        k = (c[5], c[4])
        g[k][0] += 1
        g[k][1] += c[3] is not None
    return [(k[0], k[1], units.get(k[0]) if k[0] is not None else None, v[0], v[1]) for k, v in g.items()]


def plans_without_disciplines(d):
    out = []
    for pid, r in current_records(d).items():
        lst = r["o"].get("wp_in_academic_plan")
        if not isinstance(lst, list):
            out.append((pid, "null", r["fetched_at"]))
        elif not lst:
            out.append((pid, "empty", r["fetched_at"]))
        elif not any(isinstance(e, dict) and as_int(e.get("id")) is not None for e in lst):
            out.append((pid, "no_ids", r["fetched_at"]))
    return out


def disciplines_without_markup(d):
    out = []
    for m in core_markup(d):
        mp, mo = not m[4], not m[5]
        if mp or mo:
            out.append((m[0], m[1], mp, mo))
    return out


def top_shared_disciplines(d, k=20):
    c = Counter(did for _, did in core_plan_discipline_links(d))
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, did, n) for i, (did, n) in enumerate(ranked)]


def kpi_plan_changes(d):
    h = defaultdict(list)
    for r in core_plan_history(d):
        h[r[0]].append(r)
    out = []
    for pid, rs in h.items():
        rs.sort(key=lambda r: r[1])
        for a, b in zip(rs, rs[1:]):
            out.append((pid, b[1], a[3], b[3], a[4], b[4]))
    return out


def plan_status_transitions(d):
    c = Counter()
    for pid, ts, old, new, _, _ in kpi_plan_changes(d):
        if old != new:
            c[(ts.date().replace(day=1), old, new)] += 1
    return [k + (n,) for k, n in c.items()]


def wrong_workload_plans(d):
    return [(k, r["year"], r["qualification"], r["labor"], 240 if r["qualification"] == "bachelor" else 120)
            for k, r in current_plans(d).items() if _wrong(r)]


def markup_completeness_trend(d):
    dates = sorted({r["fetched_at"].date() for r in load(d, "discipline_details")})
    usable = usable_disciplines(d)
    out = []
    for day in dates:
        end = datetime.combine(day, datetime.min.time()) + timedelta(days=1)
        state = latest([r for r in usable if r["fetched_at"] < end], lambda r: r["discipline_id"],
                       lambda r: (r["fetched_at"], r["body"]))
        n = len(state)
        full = sum(1 for r in state.values()
                   if isinstance(r["o"].get("prerequisites"), list) and r["o"]["prerequisites"]
                   and isinstance(r["o"].get("outcomes"), list) and r["o"]["outcomes"])
        out.append((day, n, full, full / n if n else None))
    return out


def kpi_missing_markup(d, year=2023):
    plans = {k for k, r in current_plans(d).items() if r["year"] == year}
    markup = {m[0]: m for m in core_markup(d)}
    codes = set()
    for pid, did in core_plan_discipline_links(d):
        m = markup.get(did)
        if pid in plans and m and m[1] is not None and (m[2] == J([]) or m[3] == J([])):
            codes.add(m[1])
    return [(len(codes),)]


# ------------------------------------------------------------------ quality reports

def duplicate_key_report(d):
    g = defaultdict(list)
    keyed = {"plan_details": "plan_id", "discipline_details": "discipline_id"}
    for t in ("plan_pages", "plan_details", "discipline_details", "tool_pages"):
        for r in load(d, t):
            v = parse(r["body"])
            if t in keyed:
                if v is None and (r["body"] is None or r["body"].strip() != "null"):
                    continue
                k, content = r[keyed[t]], (r["http_status"], jtext(v))
            else:
                if not isinstance(v, dict):
                    continue
                k, content = as_int(v.get("id")), jtext(v)
            if k is not None:
                g[(t, r["fetched_at"].date(), k)].append(content)
    return [k + (len(v), len(set(v))) for k, v in g.items() if len(v) > 1]


def orphan_references(d):
    known = {r["discipline_id"] for r in usable_disciplines(d)}
    c = Counter()
    for r in load(d, "plan_pages"):
        o = obj(r["body"])
        if o is None:
            continue
        for did in {as_int(e.get("id")) for e in _elements(o.get("wp_in_academic_plan"))} - {None}:
            c[("plan_pages", did)] += 1
    for r in load(d, "year_programs"):
        if r["program_id"] is not None:
            c[("year_programs", r["program_id"])] += 1
    for r in load(d, "tool_pages"):
        o = obj(r["body"])
        if o is not None and as_int(o.get("wp_id")) is not None:
            c[("tool_pages", as_int(o.get("wp_id")))] += 1
    return [k + (n,) for k, n in c.items() if k[1] not in known]


def editor_conflicts(d):
    tuples = defaultdict(set)
    docs = [obj(r["program"]) for r in load(d, "unit_programs")]
    docs += [r["o"] for r in usable_disciplines(d)]
    for o in docs:
        if o is None:
            continue
        for e in _elements(o.get("editors")):
            eid = as_int(e.get("id"))
            if eid is not None:
                tuples[eid].add(tuple(text(e.get(f)) for f in EDITOR_FIELDS))
    return [(eid, len(ts), sorted({t[3] for t in ts if t[3] is not None})) for eid, ts in tuples.items()
            if len(ts) > 1]


def discipline_code_conflicts(d):
    g = defaultdict(set)
    for c in core_current_disciplines(d):
        if c[1] is not None:
            g[c[1]].add(c[0])
    return [(k, len(v), sorted(v)) for k, v in g.items() if len(v) > 1]


def direction_title_changes(d):
    g = defaultdict(list)
    for r in load(d, "plan_pages"):
        o = obj(r["body"])
        if o is None:
            continue
        for e in _elements(o.get("academic_plan_in_field_of_study")):
            k = (as_int(e.get("id")), as_int(e.get("year")))
            if None not in k:
                g[k].append((r["fetched_at"], text(e.get("title"))))
    out = []
    for k, occ in g.items():
        titles = {t for _, t in occ}
        if len(titles) > 1:
            first = max(occ, key=lambda x: (-x[0].timestamp(),) + nkey(x[1]))
            last = max(occ, key=lambda x: (x[0],) + nkey(x[1]))
            out.append(k + (len(titles), first[1], last[1]))
    return out


def plan_cross_system_check(d):
    descs = {r[0]: r for r in stg_plan_descriptions(d)}
    out = []
    for pid, p in current_plans(d).items():
        if p["isu_id"] is None:
            continue
        x = descs.get(p["isu_id"])

        def eq(a, b):
            return None if x is None or a is None or b is None else a == b
        out.append((pid, p["isu_id"], x is not None, eq(p["year"], x[6] if x else None),
                    eq(p["period"], x[5] if x else None), eq(p["title"], x[3] if x else None)))
    return out


def discipline_status_durations(d):
    end = max(r["fetched_at"] for r in load(d, "plan_pages"))
    g = defaultdict(float)
    for did, _, vf, vt, _, status in discipline_status_intervals(d):
        g[(did, status)] += ((vt or end) - vf).total_seconds() / 86400.0
    return [k + (v,) for k, v in g.items()]


def plan_discipline_changes(d):
    h = defaultdict(list)
    for pid, ts, _, disc in stg_plan_disciplines(d):
        ids = {as_int(e.get("id")) for e in _elements(json.loads(disc.t) if disc.t else None)} - {None}
        h[pid].append((ts, ids))
    out = []
    for pid, vs in h.items():
        vs.sort(key=lambda v: v[0])
        for (_, old), (ts, new) in zip(vs, vs[1:]):
            out += [(pid, ts, x, "added") for x in new - old] + [(pid, ts, x, "removed") for x in old - new]
    return out


def stg_evaluation_tool_history(d):
    recs = []
    for r in load(d, "tool_pages"):
        o = obj(r["body"])
        if o is not None and as_int(o.get("id")) is not None:
            recs.append(dict(r, o=o, k=as_int(o["id"]),
                             t=(text(o.get("type")), text(o.get("name")), as_int(o.get("wp_id")),
                                integral(o.get("min")), integral(o.get("max")), integral(o.get("semester")))))
    kept = changes(recs, lambda r: r["k"], lambda r: (r["fetched_at"], r["body"]), lambda r: r["t"])
    return [(r["k"], r["fetched_at"]) + r["t"] for r in kept]


def _item_set(j):
    return {as_int(e.get("id")) for e in _elements(json.loads(j.t) if j.t else None)} - {None}


def markup_item_changes(d):
    h = defaultdict(list)
    for did, ts, _, _, pre, out in stg_discipline_markup(d):
        h[did].append((ts, _item_set(pre), _item_set(out)))
    rows = []
    for did, vs in h.items():
        vs.sort(key=lambda v: v[0])
        for (_, op, oo), (ts, np_, no) in zip(vs, vs[1:]):
            for name, new, old in (("prerequisites", np_, op), ("outcomes", no, oo)):
                rows += [(did, ts, name, x, "added") for x in new - old]
                rows += [(did, ts, name, x, "removed") for x in old - new]
    return rows


def faculty_title_variants(d):
    c = Counter((r["faculty_id"], r["faculty_title"]) for r in load(d, "unit_programs"))
    total = Counter()
    for (fid, _), n in c.items():
        total[fid] += n
    chosen = dict(dim_units(d))
    return [(fid, t, n, n / total[fid], t == chosen[fid]) for (fid, t), n in c.items()]


def discipline_cross_check(d):
    plans = {k: r["isu_id"] for k, r in current_plans(d).items() if r["isu_id"] is not None}
    listed = defaultdict(set)
    for pid, did in core_plan_discipline_links(d):
        listed[pid].add(did)
    blocks = defaultdict(set)
    for isu, *_rest in stg_plan_blocks(d):
        if _rest[4] is not None:
            blocks[isu].add(_rest[4])
    out = []
    for pid, isu in plans.items():
        a, b = listed.get(pid, set()), blocks.get(isu, set())
        u = len(a | b)
        out.append((pid, isu, len(a), len(b), len(a & b), len(a & b) / u if u else None))
    return out
