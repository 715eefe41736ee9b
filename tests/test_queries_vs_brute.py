"""Each job compared with its plain-Python version on the sf0.01 tables and on
the small odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from curricle.plans import analysis, core, curriculum, kpis, marts, monitoring, staging
from tests import brute
from tests.compare import assert_same

CASES = [
    ("stg_plan_disciplines", staging.stg_plan_disciplines, ("dir_list", "disc_list")),
    ("stg_plan_details", staging.stg_plan_details, ("dir_list",)),
    ("core_plan_history", core.core_plan_history, ()),
    ("plan_version_intervals", core.plan_version_intervals, ()),
    ("stg_discipline_markup", staging.stg_discipline_markup, ("prerequisites", "outcomes")),
    ("core_discipline_history", core.core_discipline_history, ()),
    ("scd0_discipline_first_seen", core.scd0_discipline_first_seen, ()),
    ("core_plan_discipline_links", core.core_plan_discipline_links, ()),
    ("discipline_direction_zip", core.discipline_direction_zip, ()),
    ("core_current_disciplines", core.core_current_disciplines, ()),
    ("core_markup", core.core_markup, ("prerequisites", "outcomes")),
    ("core_discipline_editor_links", core.core_discipline_editor_links, ()),
    ("dim_units", core.dim_units, ()),
    ("dim_editors", core.dim_editors, ()),
    ("dim_directions", core.dim_directions, ()),
    ("kpi_approved_plans", kpis.kpi_approved_plans, ()),
    ("kpi_wrong_workload", kpis.kpi_wrong_workload, ()),
    ("kpi_annotation_trend", kpis.kpi_annotation_trend, ()),
    ("kpi_approval_trend", kpis.kpi_approval_trend, ()),
    ("stg_evaluation_tools", staging.stg_evaluation_tools, ()),
    ("stg_plan_descriptions", staging.stg_plan_descriptions, ()),
    ("stg_plan_blocks", staging.stg_plan_blocks, ()),
    ("feed_freshness", monitoring.feed_freshness, ()),
    ("late_arrivals", monitoring.late_arrivals, ()),
    ("academic_year_load", analysis.academic_year_load, ()),
    ("stg_year_disciplines_history", staging.stg_year_disciplines_history, ()),
    ("response_quarantine", monitoring.response_quarantine, ()),
    ("page_completeness", monitoring.page_completeness, ()),
    ("prerequisite_chain_depth", curriculum.prerequisite_chain_depth, ()),
    ("plan_prerequisite_check", curriculum.plan_prerequisite_check, ()),
    ("programme_intake_changes", curriculum.programme_intake_changes, ()),
    ("faculty_teaching_exchange", curriculum.faculty_teaching_exchange, ()),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_brute_force(spark, data_root, dataset, name, job, json_cols):
    d = f"{data_root}/{dataset}"
    assert_same(job(spark, d), getattr(brute, name)(d), json_cols)


MORE = [
    ("stg_unit_disciplines", staging.stg_unit_disciplines, ()),
    ("stg_year_disciplines", staging.stg_year_disciplines, ()),
    ("stg_discipline_details", staging.stg_discipline_details,
     ("prerequisites", "outcomes", "discipline_sections", "bibliographic_reference",
      "certification_evaluation_tools")),
    ("dim_plans", core.dim_plans, ()),
    ("discipline_status_intervals", core.discipline_status_intervals, ()),
    ("plans_as_of", core.plans_as_of, ()),
    ("mart_plan_statuses", marts.mart_plan_statuses, ()),
    ("mart_discipline_statuses", marts.mart_discipline_statuses, ()),
    ("mart_office_report", marts.mart_office_report, ()),
    ("mart_evaluation_tools", marts.mart_evaluation_tools, ()),
    ("mart_disciplines_by_year", marts.mart_disciplines_by_year,
     ("prerequisites", "discipline_sections", "bibliographic_reference", "outcomes",
      "certification_evaluation_tools")),
    ("evaluation_tool_coverage", marts.evaluation_tool_coverage, ()),
    ("editor_workload", marts.editor_workload, ()),
    ("faculty_status_counts", marts.faculty_status_counts, ()),
    ("plans_without_disciplines", marts.plans_without_disciplines, ()),
    ("disciplines_without_markup", marts.disciplines_without_markup, ()),
    ("top_shared_disciplines", marts.top_shared_disciplines, ()),
    ("kpi_plan_changes", kpis.kpi_plan_changes, ()),
    ("plan_status_transitions", kpis.plan_status_transitions, ()),
    ("wrong_workload_plans", kpis.wrong_workload_plans, ()),
    ("markup_completeness_trend", kpis.markup_completeness_trend, ()),
    ("kpi_missing_markup", kpis.kpi_missing_markup, ()),
    ("duplicate_key_report", monitoring.duplicate_key_report, ()),
    ("orphan_references", monitoring.orphan_references, ()),
    ("editor_conflicts", monitoring.editor_conflicts, ()),
    ("discipline_code_conflicts", monitoring.discipline_code_conflicts, ()),
    ("direction_title_changes", monitoring.direction_title_changes, ()),
    ("plan_cross_system_check", monitoring.plan_cross_system_check, ()),
    ("discipline_status_durations", analysis.discipline_status_durations, ()),
    ("plan_discipline_changes", analysis.plan_discipline_changes, ()),
    ("stg_evaluation_tool_history", staging.stg_evaluation_tool_history, ()),
    ("markup_item_changes", analysis.markup_item_changes, ()),
    ("faculty_title_variants", monitoring.faculty_title_variants, ()),
    ("discipline_cross_check", monitoring.discipline_cross_check, ()),
    ("plan_discipline_credit_check", analysis.plan_discipline_credit_check, ()),
    ("discipline_direction_current", core.discipline_direction_current, ()),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,json_cols", MORE, ids=[c[0] for c in MORE])
def test_reports_match_brute_force(spark, data_root, dataset, name, job, json_cols):
    d = f"{data_root}/{dataset}"
    assert_same(job(spark, d), getattr(brute, name)(d), json_cols)
