"""Curriculum analyses on random small curricula, against their plain-Python versions. All rows are made up for the tests."""

import json
import random
from datetime import datetime, timedelta

import pytest

from curricle.plans import analysis, curriculum
from curricle.schemas import LANDING_SCHEMAS
from tests import brute
from tests.compare import assert_same

T0 = datetime(2024, 1, 1)


def land(spark, folder, **tables):
    for table, rows in tables.items():
        df = spark.createDataFrame(rows, LANDING_SCHEMAS[table])
        df.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def discipline(key, needs, gives, unit=None):
    items = lambda ids: [{"id": i, "name": f"item {i}"} for i in ids]
    body = {"id": key, "structural_unit": unit and {"id": unit, "title": f"unit {unit}"},
            "prerequisites": items(needs), "outcomes": items(gives)}
    return T0, T0, key, 200, json.dumps(body)


def listed(plan, year, program, semesters, credits=3, isu=None):
    body = json.dumps({"id": program, "semesters": semesters, "credits": credits}) if program else None
    return T0, T0, plan, isu or plan + 100, "P", year, program, body


def random_markup(rng, n, ordered):
    """Disciplines that share items; one item is delivered by most of them. In order, items only lead onwards."""
    rows = []
    for k in range(n):
        needs = [i for i in (rng.randrange(2 * n) for _ in range(rng.randint(0, 3))) if not ordered or i < 2 * k]
        gives = rng.sample(range(2 * k if ordered else 0, 2 * n), k=min(2, 2 * n)) + [999] * (rng.random() < 0.6)
        rows.append(discipline(k + 1, needs + [999] * (rng.random() < 0.2), gives))
    return rows


@pytest.mark.parametrize("seed, ordered", [(1, True), (2, True), (3, False)])
def test_chain_depth_on_random_graphs(spark, tmp_dir, seed, ordered):
    d = land(spark, tmp_dir, discipline_details=random_markup(random.Random(seed), 14, ordered))
    assert_same(curriculum.prerequisite_chain_depth(spark, d), brute_depths(d))


def brute_depths(folder):
    """Settle disciplines whose predecessors are all settled; the rest hangs on a cycle."""
    ids = {k: ({e["id"] for e in r["o"]["prerequisites"]}, {e["id"] for e in r["o"]["outcomes"]})
           for k, r in brute.latest_disciplines(folder).items()}
    before = {b: {a for a in ids if a != b and ids[a][1] & ids[b][0]} for b in ids}
    depth = {}
    while ready := [b for b in ids if b not in depth and before[b] <= depth.keys()]:
        depth.update({b: max((depth[a] + 1 for a in before[b]), default=0) for b in ready})
    return [(b, depth.get(b), len(before[b])) for b in ids]


def test_chain_ignores_own_items_and_stops_at_cycles(spark, tmp_dir):
    rows = [discipline(1, [10], [10]), discipline(2, [10], [11]), discipline(3, [11, 12], [13]), discipline(4, [13], [12]),
            discipline(5, [13], []), discipline(6, [77], [])]
    d = land(spark, tmp_dir, discipline_details=rows)
    assert_same(curriculum.prerequisite_chain_depth(spark, d),
                [(1, 0, 0), (2, 1, 1), (3, None, 2), (4, None, 1), (5, None, 1), (6, 0, 0)])


def test_prerequisite_check_with_an_item_shared_by_most_disciplines(spark, tmp_dir):
    rng = random.Random(4)
    years = [listed(plan, f"{2020 + y}/{2021 + y}", rng.randint(1, 14), rng.choice([[], None, [y + 1], [y + 1, y + 2]]))
             for plan in range(1, 6) for y in range(3) for _ in range(4)] + [listed(9, "2020/2021", None, None)]
    d = land(spark, tmp_dir, study_year_programs=years, discipline_details=random_markup(rng, 14, False))
    assert_same(curriculum.plan_prerequisite_check(spark, d), brute.plan_prerequisite_check(d))


def description(isu, programme, year, disciplines):
    blocks = [{"name": "B", "modules": [{"name": "M", "disciplines": [{"id": i, "title": "t", "credits": 3} for i in disciplines]}]}]
    plan = {"id": isu, "edu_program_id": programme, "selection_year": year, "faculty_name": f"unit {isu % 2}", "disciplines_blocks": blocks}
    return T0, T0, isu, 200, json.dumps({"result": [plan]})


def test_intake_changes_skip_years_and_keep_empty_intakes(spark, tmp_dir):
    rows = [description(1, 7, 2019, [1, 2]), description(2, 7, 2022, [2, 3]), description(3, 7, 2022, [None, 4]),
            description(4, 7, 2023, []), description(5, 8, 2022, [1]), description(6, None, 2022, [1]), description(7, 7, None, [9])]
    got = curriculum.programme_intake_changes(spark, land(spark, tmp_dir, plan_descriptions=rows))
    assert_same(got, [(7, 2022, 1, 2019, "removed"), (7, 2022, 2, 2019, "kept"), (7, 2022, 3, 2019, "added"), (7, 2022, 4, 2019, "added"),
                      (7, 2023, 2, 2022, "removed"), (7, 2023, 3, 2022, "removed"), (7, 2023, 4, 2022, "removed")])


def test_teaching_exchange_adds_up_to_the_yearly_load(spark, tmp_dir):
    """Unknown faculties are a group of their own, so nothing is lost."""
    rng = random.Random(6)
    years = [listed(plan, year, rng.randint(1, 8), [1], rng.choice([None, 2, 5])) for plan in range(1, 9)
             for year in ("2022/2023", "2023/2024") for _ in range(3)]
    units = [(T0, T0, u, f"unit {u}", json.dumps({"id": 1})) for u in (0, 1)]
    d = land(spark, tmp_dir, year_programs=years, unit_programs=units,
             discipline_details=[discipline(k, [], [], k % 3 or None) for k in range(1, 7)],
             plan_descriptions=[description(k + 100, 1, 2022, []) for k in range(1, 6)])
    got = curriculum.faculty_teaching_exchange(spark, d)
    assert_same(got, brute.faculty_teaching_exchange(d))
    load = analysis.academic_year_load(spark, d).groupBy("academic_year").sum("n_disciplines", "credits")
    assert sorted(got.groupBy("academic_year").sum("n_listed", "credits").collect()) == sorted(load.collect())


def test_credit_check_counts_all_years_of_study(spark, tmp_dir):
    """Workload 6: two years of 3 credits match; an empty year doesn't count as one; without a workload nothing is said."""
    detail = lambda plan, labor: (T0, T0 + timedelta(hours=1), plan, 200, json.dumps({"id": plan, "laboriousness": labor}))
    years = [listed(1, "2022/2023", 5, [1]), listed(1, "2025/2026", 5, [7]), listed(1, "2023/2024", None, None),
             listed(2, "2022/2023", 5, [1]), listed(4, "2022/2023", 5, [1])]
    d = land(spark, tmp_dir, study_year_programs=years, plan_details=[detail(1, 6), detail(2, "9"), detail(3, None)])
    assert_same(analysis.plan_discipline_credit_check(spark, d), [(1, 6, 2, 6, False), (2, 9, 1, 3, True), (3, None, 0, 0, None)])
