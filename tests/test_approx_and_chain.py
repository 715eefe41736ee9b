"""Approximate answers against exact ones, the sliced KPIs against direct
counts, and the daily chain's rerun behaviour."""

from collections import defaultdict

from pyspark.sql import functions as F

from curricle.plans import analysis, core, kpis, refresh
from tests import brute


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    approx = {(r.faculty_id, r.poll_date): r.approx_disciplines
              for r in analysis.approx_distinct_disciplines(spark, d).collect()}
    fac = defaultdict(set)
    for r in brute.load(d, "unit_programs"):
        o = brute.obj(r["program"])
        if o is not None and brute.as_int(o.get("id")) is not None:
            fac[brute.as_int(o.get("id"))].add(r["faculty_id"])
    exact = defaultdict(set)
    for r in brute.load(d, "year_programs"):
        if r["program_id"] is None:
            continue
        for f in fac.get(r["program_id"], {None}):
            exact[(f, r["fetched_at"].date())].add(r["program_id"])
    assert set(approx) == set(exact)
    within = sum(1 for k, ids in exact.items() if abs(approx[k] - len(ids)) <= 0.05 * len(ids))
    assert within >= 0.95 * len(exact)


def test_description_quantiles_rank_within_one_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {r.unit_id: r for r in analysis.description_length_quantiles(spark, d).collect()}
    lengths = defaultdict(list)
    for c in brute.core_current_disciplines(d):
        if c[3] is not None:
            lengths[c[5]].append(len(c[3]))
    assert set(got) == set(lengths)
    for unit, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert got[unit].n == n
        for q, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = getattr(got[unit], field)
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks, (unit, field, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_sliced_level_kpis_match_direct_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    sliced = kpis.kpi_sliced(spark, d).where(F.col("slice") == "level").collect()
    got = {(r.slice_value, r.kpi): (r.total, r.matching) for r in sliced}
    plans = brute.current_plans(d).values()
    by_level = defaultdict(lambda: [0, 0, 0])
    for p in plans:
        c = by_level[p["qualification"]]
        c[0] += 1
        c[1] += p["status"] == "verified"
        c[2] += brute._wrong(p)
    for level, (n, a, w) in by_level.items():
        assert got[(level, "approved_plans")] == (n, a)
        assert got[(level, "wrong_workload")] == (n, w)


def test_daily_refresh_rerun_appends_nothing(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.001"
    first = {(r.layer, r.table_name): r.rows for r in refresh.run_daily_refresh(spark, d, tmp_dir).collect()}
    second = {(r.layer, r.table_name): r for r in refresh.run_daily_refresh(spark, d, tmp_dir).collect()}
    for key, row in second.items():
        if row.mode == "append_new":
            assert row.rows == 0, key
        if row.mode == "replace":
            assert row.rows == first[key], key
    stored = spark.read.parquet(f"{tmp_dir}/dds/plan_history")
    assert stored.count() == core.core_plan_history(spark, d).count()
    assert first[("landing", "quarantine")] == len(brute.response_quarantine(d))


def test_sliced_discipline_faculty_kpis_match_direct_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    sliced = kpis.kpi_sliced(spark, d).where(F.col("slice") == "discipline_faculty").collect()
    got = {(r.slice_value, r.kpi): (r.total, r.matching) for r in sliced}
    titles = dict(brute.dim_units(d))
    by_unit = defaultdict(lambda: [0, 0, 0])
    for c in brute.core_current_disciplines(d):
        k = titles.get(c[5]) if c[5] is not None else None
        by_unit[k][0] += 1
        by_unit[k][1] += c[3] is not None
        by_unit[k][2] += c[4] == "AC"
    plans, unit_of = brute.current_plans(d), {c[0]: titles.get(c[5]) for c in brute.core_current_disciplines(d)}
    listed = defaultdict(set)
    for plan, discipline in brute.core_plan_discipline_links(d):
        if plan in plans and discipline in unit_of:
            listed[unit_of[discipline]].add(plan)
    assert len(got) == 2 * len(by_unit) + 2 * len(listed)
    for unit, ids in listed.items():
        assert got[(unit, "approved_plans")] == (len(ids), sum(plans[i]["status"] == "verified" for i in ids))
        assert got[(unit, "wrong_workload")] == (len(ids), sum(brute._wrong(plans[i]) for i in ids))
    for unit, (n, ann, appr) in by_unit.items():
        assert got[(unit, "annotated_disciplines")] == (n, ann)
        assert got[(unit, "approved_disciplines")] == (n, appr)
