"""Dashboard KPIs: plan approval and workload shares, discipline trends,
plan change lists and the sliced KPI table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions import json as J
from ..operators.intervals import daily_state_counts
from ..operators.latest import latest_per_key
from ..operators.sequence import with_previous
from . import core as K
from . import responses as R


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is 0 (or the input is empty)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


# ------------------------------------------------------------------ plan KPIs

def build_approved_plans(details: DataFrame, year: int) -> DataFrame:
    return approved_plans_from(R.current_plans(details), year)


def approved_plans_from(current_plans: DataFrame, year: int) -> DataFrame:
    plans = current_plans.where(F.col("year") == F.lit(year))
    agg = plans.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("status") == F.lit(C.APPROVED_PLAN_STATUS)).alias("approved"))
    return agg.select(F.col("total").cast("bigint"), F.col("approved").cast("bigint"),
                      ratio("approved", "total").alias("ratio"))


def kpi_approved_plans(spark: SparkSession, landing_dir: str, year: int = 2023) -> DataFrame:
    """Share of current plans of an intake year whose status is verified."""
    return build_approved_plans(R.landing(spark, landing_dir, "plan_details"), year)


def build_wrong_workload(details: DataFrame, year: int) -> DataFrame:
    return wrong_workload_from(R.current_plans(details), year)


def wrong_workload_from(current_plans: DataFrame, year: int) -> DataFrame:
    plans = current_plans.where(F.col("year") == F.lit(year))
    agg = plans.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(C.wrong_workload("qualification", "labor")).alias("incorrect"))
    return agg.select(F.col("total").cast("bigint"), F.col("incorrect").cast("bigint"),
                      ratio("incorrect", "total").alias("ratio"))


def kpi_wrong_workload(spark: SparkSession, landing_dir: str, year: int = 2023) -> DataFrame:
    """Count and share of current plans of an intake year whose workload is
    wrong for their level (bachelor 240, master 120)."""
    return build_wrong_workload(R.landing(spark, landing_dir, "plan_details"), year)


def build_wrong_workload_plans(details: DataFrame) -> DataFrame:
    return wrong_workload_plans_from(R.current_plans(details))


def wrong_workload_plans_from(current_plans: DataFrame) -> DataFrame:
    plans = current_plans.where(C.wrong_workload("qualification", "labor"))
    return plans.select("plan_id", "year", "qualification", "labor",
                        C.expected_workload("qualification").alias("expected"))


def wrong_workload_plans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current plans whose workload misses their level's norm."""
    return build_wrong_workload_plans(R.landing(spark, landing_dir, "plan_details"))


def build_plan_changes(details: DataFrame) -> DataFrame:
    return plan_changes_from(K.build_plan_history(details))


def plan_changes_from(history: DataFrame) -> DataFrame:
    """Consecutive version pairs of a stored plan history."""
    h = history.select("plan_id", "update_ts", "status", "labor")
    x = with_previous(h, ["plan_id"], ["update_ts"], ["status", "labor"], bucket=F.to_date("update_ts"),
                      prefix="old_")
    return x.where(F.col("old_exists")).select(
        "plan_id", F.col("update_ts").alias("changed_at"), "old_status", F.col("status").alias("new_status"),
        "old_labor", F.col("labor").alias("new_labor"))


def kpi_plan_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each plan's status and workload changed between stored versions."""
    return build_plan_changes(R.landing(spark, landing_dir, "plan_details"))


def build_status_transitions(details: DataFrame) -> DataFrame:
    ch = build_plan_changes(details).where(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return (ch.groupBy(F.trunc(F.to_date("changed_at"), "month").alias("month"), "old_status", "new_status")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def plan_status_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plan status transitions per month, old status to new status."""
    return build_status_transitions(R.landing(spark, landing_dir, "plan_details"))


# ------------------------------------------------------------------ discipline trends

def _listed_disciplines(parsed: DataFrame) -> DataFrame:
    return (parsed.select("fetched_at", R.discipline_elements())
                  .select("fetched_at", *R.discipline_fields())
                  .where(F.col("discipline_id").isNotNull())
                  .withColumn("day", R.poll_date()))


def _report_days(df: DataFrame) -> DataFrame:
    return df.select(R.poll_date().alias("report_date")).distinct()


def build_annotation_trend(pages: DataFrame) -> DataFrame:
    return annotation_trend_from(R.plan_pages_parsed(pages), pages)


def annotation_trend_from(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """From parsed plan list records; report dates are the poll dates of ``pages``."""
    e = _listed_disciplines(parsed)
    daily = latest_per_key(e, ["discipline_id", "day"], ["fetched_at", "description"], [])
    states = daily.select("discipline_id", "day",
                          F.col("description").isNotNull().cast("int").alias("filled"))
    out = daily_state_counts(states, ["discipline_id"], "day", ["filled"], _report_days(pages))
    return out.select("report_date", "total", "filled", ratio("filled", "total").alias("ratio"))


def kpi_annotation_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of disciplines with a filled description on each reporting date,
    from the state in force on that date."""
    return build_annotation_trend(R.landing(spark, landing_dir, "plan_pages"))


def build_approval_trend(pages: DataFrame) -> DataFrame:
    return approval_trend_from(R.plan_pages_parsed(pages), pages)


def approval_trend_from(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    e = _listed_disciplines(parsed)
    daily = latest_per_key(e, ["discipline_id", "day"], ["fetched_at", "status"], [])
    states = daily.select("discipline_id", "day",
                          F.coalesce(F.col("status") == F.lit(C.APPROVED_DISCIPLINE_STATUS), F.lit(False))
                          .cast("int").alias("approved"))
    out = daily_state_counts(states, ["discipline_id"], "day", ["approved"], _report_days(pages))
    return out.select("report_date", "total", "approved", ratio("approved", "total").alias("ratio"))


def kpi_approval_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of disciplines in approved status on each reporting date."""
    return build_approval_trend(R.landing(spark, landing_dir, "plan_pages"))


def build_markup_completeness_trend(details: DataFrame) -> DataFrame:
    u = R.discipline_details_usable(details, with_nested=False).withColumn("day", R.poll_date())
    daily = latest_per_key(u.select("discipline_id", "day", "fetched_at", "body", "prerequisites", "outcomes"),
                           ["discipline_id", "day"], ["fetched_at", "body"], ["prerequisites", "outcomes"])
    full = ((F.coalesce(J.array_size(J.parse("prerequisites"), "$"), F.lit(0)) > 0)
            & (F.coalesce(J.array_size(J.parse("outcomes"), "$"), F.lit(0)) > 0))
    states = daily.select("discipline_id", "day", full.cast("int").alias("complete"))
    out = daily_state_counts(states, ["discipline_id"], "day", ["complete"], _report_days(details))
    return out.select("report_date", "total", "complete", ratio("complete", "total").alias("ratio"))


def markup_completeness_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of disciplines whose latest usable detail on each poll date has
    both prerequisites and outcomes filled."""
    return build_markup_completeness_trend(R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ markup KPI

def build_missing_markup(details: DataFrame, pages: DataFrame, disc_details: DataFrame, year: int) -> DataFrame:
    return missing_markup_from(R.current_plans(details), K.build_plan_discipline_links(pages),
                               K.build_markup(disc_details), year)


def missing_markup_from(current_plans: DataFrame, links: DataFrame, markup: DataFrame, year: int) -> DataFrame:
    plans = current_plans.where(F.col("year") == F.lit(year)).select("plan_id")
    links = links.join(plans, "plan_id", "left_semi")
    hit = (links.join(markup, "discipline_id")
                .where((F.col("prerequisites") == F.lit("[]")) | (F.col("outcomes") == F.lit("[]"))))
    return hit.agg(F.count_distinct("discipline_code").cast("bigint").alias("n_codes"))


def kpi_missing_markup(spark: SparkSession, landing_dir: str, year: int = 2023) -> DataFrame:
    """Distinct discipline codes in current plans of an intake year whose
    markup has an empty prerequisites or outcomes list."""
    return build_missing_markup(R.landing(spark, landing_dir, "plan_details"),
                                R.landing(spark, landing_dir, "plan_pages"),
                                R.landing(spark, landing_dir, "discipline_details"), year)


# ------------------------------------------------------------------ sliced KPIs

def build_sliced(details: DataFrame, pages: DataFrame, disc_details: DataFrame, years: DataFrame,
                 units: DataFrame) -> DataFrame:
    """The four dashboard KPIs per slice value, in one long table.

    KPIs: approved_plans and wrong_workload (over current plans),
    annotated_disciplines and approved_disciplines (over current disciplines).
    Slices: programme_year, discipline_faculty, level, programme_faculty,
    academic_year. Each entity counts once per slice value; a plan belongs to the
    faculties of all disciplines that it lists.
    """
    return sliced_from(R.current_plans(details), K.build_current_disciplines(disc_details),
                       K.build_dim_units(units), K.build_plan_discipline_links(pages), years)


def sliced_from(current_plans: DataFrame, current_discs: DataFrame, units_dim: DataFrame, links: DataFrame,
                years: DataFrame) -> DataFrame:
    """``build_sliced`` over core tables and the landed by-year rows."""
    plans = current_plans.select(
        "plan_id", "year", "qualification", "title", "structural_unit",
        (F.col("status") == F.lit(C.APPROVED_PLAN_STATUS)).alias("approved"),
        C.wrong_workload("qualification", "labor").alias("wrong"))
    discs = current_discs.select(
        F.col("wp_id").alias("discipline_id"), "unit_id",
        F.col("wp_description").isNotNull().alias("annotated"),
        (F.col("wp_status") == F.lit(C.APPROVED_DISCIPLINE_STATUS)).alias("approved_d"))
    year_links = (years.where(F.col("program_id").isNotNull())
                       .select("plan_id", "academic_year", F.col("program_id").alias("discipline_id"))
                       .distinct())

    prog_year = F.concat_ws(" / ", F.coalesce(F.col("title"), F.lit("")), F.col("year").cast("string"))
    plan_slices = plans.select(
        "plan_id", "approved", "wrong",
        F.explode(F.array(
            F.struct(F.lit("programme_year").alias("slice"), prog_year.alias("slice_value")),
            F.struct(F.lit("level").alias("slice"), F.col("qualification").alias("slice_value")),
            F.struct(F.lit("programme_faculty").alias("slice"), F.col("structural_unit").alias("slice_value")),
        )).alias("_s")).select("plan_id", "approved", "wrong", "_s.*")
    plan_years = (year_links.select("plan_id", "academic_year").distinct()
                  .join(plans, "plan_id")
                  .select("plan_id", "approved", "wrong", F.lit("academic_year").alias("slice"),
                          F.col("academic_year").alias("slice_value")))
    disc_faculty = (discs.join(units_dim, discs.unit_id == units_dim.faculty_id, "left")
                         .select("discipline_id", "annotated", "approved_d", F.lit("discipline_faculty").alias("slice"),
                                 F.col("unit_title").alias("slice_value")))
    plan_faculties = (links.join(disc_faculty.select("discipline_id", "slice", "slice_value"), "discipline_id")
                           .select("plan_id", "slice", "slice_value").distinct()
                           .join(plans, "plan_id").select("plan_id", "approved", "wrong", "slice", "slice_value"))
    plan_rows = plan_slices.unionByName(plan_years).unionByName(plan_faculties)
    plan_kpis = plan_rows.groupBy("slice", "slice_value").agg(
        F.count_distinct("plan_id").alias("total"),
        F.count_distinct(F.when(F.col("approved"), F.col("plan_id"))).alias("m_approved"),
        F.count_distinct(F.when(F.col("wrong"), F.col("plan_id"))).alias("m_wrong"))
    plan_long = plan_kpis.select("slice", "slice_value", F.explode(F.array(
        F.struct(F.lit("approved_plans").alias("kpi"), F.col("total"), F.col("m_approved").alias("matching")),
        F.struct(F.lit("wrong_workload").alias("kpi"), F.col("total"), F.col("m_wrong").alias("matching")),
    )).alias("_k")).select("slice", "slice_value", "_k.*")

    via_plan = (links.join(plan_slices.select("plan_id", "slice", "slice_value"), "plan_id")
                     .join(discs, "discipline_id")
                     .select("discipline_id", "annotated", "approved_d", "slice", "slice_value"))
    via_year = (year_links.join(discs, "discipline_id")
                          .select("discipline_id", "annotated", "approved_d", F.lit("academic_year").alias("slice"),
                                  F.col("academic_year").alias("slice_value")))
    disc_rows = disc_faculty.unionByName(via_plan).unionByName(via_year)
    disc_kpis = disc_rows.groupBy("slice", "slice_value").agg(
        F.count_distinct("discipline_id").alias("total"),
        F.count_distinct(F.when(F.col("annotated"), F.col("discipline_id"))).alias("m_annotated"),
        F.count_distinct(F.when(F.col("approved_d"), F.col("discipline_id"))).alias("m_approved"))
    disc_long = disc_kpis.select("slice", "slice_value", F.explode(F.array(
        F.struct(F.lit("annotated_disciplines").alias("kpi"), F.col("total"), F.col("m_annotated").alias("matching")),
        F.struct(F.lit("approved_disciplines").alias("kpi"), F.col("total"), F.col("m_approved").alias("matching")),
    )).alias("_k")).select("slice", "slice_value", "_k.*")

    return plan_long.unionByName(disc_long).select(
        "slice", "slice_value", "kpi", F.col("total").cast("bigint"), F.col("matching").cast("bigint"),
        ratio("matching", "total").alias("ratio"))


def kpi_sliced(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All four dashboard KPIs by programme and year, discipline's faculty,
    level, programme's faculty and academic year, with a slice marker."""
    tables = [R.landing(spark, landing_dir, t) for t in
              ("plan_details", "plan_pages", "discipline_details", "year_programs", "unit_programs")]
    return build_sliced(*tables)
