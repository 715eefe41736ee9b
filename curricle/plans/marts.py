"""Reporting marts over current plans, disciplines, bridges and dimensions.

Dimensions (faculties, statuses) are small and grow slowly; joins to them are
plain equi-joins that adaptive execution turns into broadcast joins once the
measured side is under the broadcast threshold. The five-row status table is
fixed and always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes as C
from ..operators.joins import join_spread
from ..operators.latest import rows_at_latest, top_k
from . import core as K
from . import responses as R
from . import staging as S

DEFAULT_LINK_PREFIX = "/work-program/"


def _editor_counts(editor_links: DataFrame) -> DataFrame:
    return (editor_links.groupBy("discipline_id")
             .agg(F.count_distinct("editor_id").alias("number_of_editors")))


def _titles(units_dim: DataFrame) -> DataFrame:
    return units_dim.select(F.col("faculty_id").alias("_unit_id"), "unit_title")


def _plan_heads(current_plans: DataFrame) -> DataFrame:
    return current_plans.select(
        F.col("plan_id").alias("up_id"), F.col("title").alias("edu_program_name"),
        F.col("year").alias("selection_year"), F.col("qualification").alias("level_name"),
        F.col("structural_unit"))


# ------------------------------------------------------------------ plan statuses

def build_plan_statuses(details: DataFrame, pages: DataFrame, disc_details: DataFrame) -> DataFrame:
    return plan_statuses_from(R.current_plans(details), K.build_plan_discipline_links(pages),
                              K.build_current_disciplines(disc_details))


def plan_statuses_from(current_plans: DataFrame, links: DataFrame, current_discs: DataFrame) -> DataFrame:
    discs = current_discs.select(F.col("wp_id").alias("discipline_id"), "discipline_code",
                                 F.col("wp_description").isNotNull().alias("described"),
                                 C.status_label("wp_status").alias("state_name"))
    # A plan lists a discipline once, so described ones are counted without a distinct.
    counts = (links.join(discs, "discipline_id").groupBy(F.col("plan_id").alias("up_id"), "state_name")
                   .agg(F.count_distinct("discipline_code").alias("state_count"),
                        F.count_if("described").alias("annotated")))
    return counts.join(_plan_heads(current_plans), "up_id").select(
        "edu_program_name", "selection_year", F.col("structural_unit").alias("unit_title"), "level_name", "up_id",
        "state_name", "state_count", "annotated")


def mart_plan_statuses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per programme, intake year, faculty, level, plan and discipline status:
    distinct discipline codes and disciplines with a description."""
    return build_plan_statuses(R.landing(spark, landing_dir, "plan_details"),
                               R.landing(spark, landing_dir, "plan_pages"),
                               R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ discipline statuses

def build_discipline_statuses(disc_details: DataFrame, units: DataFrame) -> DataFrame:
    latest = R.latest_disciplines(disc_details)
    return discipline_statuses_from(K.current_disciplines_from(latest), K.build_dim_units(units),
                                    K.editor_links_from(latest))


def discipline_statuses_from(discs: DataFrame, units_dim: DataFrame, editor_links: DataFrame) -> DataFrame:
    titles = _titles(units_dim)
    eds = _editor_counts(editor_links)
    out = (discs.join(titles, discs.unit_id == titles._unit_id, "left")
                .join(eds, discs.wp_id == eds.discipline_id, "left"))
    return out.select(
        "wp_id", "discipline_code", "wp_title", C.status_label("wp_status").alias("state_name"), "unit_title",
        F.when(F.col("wp_description").isNotNull(), 1).otherwise(0).cast("smallint").alias("description_flag"),
        F.coalesce(F.col("number_of_editors"), F.lit(0)).cast("bigint").alias("number_of_editors"))


def mart_discipline_statuses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per discipline: decoded status, faculty, description flag, editor count."""
    return build_discipline_statuses(R.landing(spark, landing_dir, "discipline_details"),
                                     R.landing(spark, landing_dir, "unit_programs"))


# ------------------------------------------------------------------ office report

def build_office_report(details: DataFrame, pages: DataFrame, disc_details: DataFrame, units: DataFrame,
                        year: int, link_prefix: str) -> DataFrame:
    latest = R.latest_disciplines(disc_details)
    return office_report_from(R.current_plans(details), K.build_plan_discipline_links(pages),
                              K.current_disciplines_from(latest), K.markup_from(latest),
                              K.build_dim_units(units), K.editor_links_from(latest), year, link_prefix)


def office_report_from(current_plans: DataFrame, links: DataFrame, discs: DataFrame, markup: DataFrame,
                       units_dim: DataFrame, editor_links: DataFrame, year: int, link_prefix: str) -> DataFrame:
    plans = (_plan_heads(current_plans).where(F.col("selection_year") == F.lit(year))
             .select("up_id", "edu_program_name"))
    links = links.withColumnRenamed("plan_id", "up_id")
    markup = markup.select(F.col("discipline_id").alias("_m_id"), "prerequisites_cnt", "outcomes_cnt")
    titles = _titles(units_dim)
    eds = _editor_counts(editor_links).withColumnRenamed("discipline_id", "_e_id")
    known = (discs.join(titles, discs.unit_id == titles._unit_id, "left")
                  .join(markup, discs.wp_id == markup._m_id, "left")
                  .join(eds, discs.wp_id == eds._e_id, "left")
                  .withColumn("discipline_id", F.col("wp_id")))
    rows = join_spread(plans.join(links, "up_id", "left"), known, "discipline_id", "up_id", "left")
    has_detail = F.col("wp_id").isNotNull()
    return rows.select(
        "up_id", "edu_program_name", "discipline_id", "discipline_code", "wp_title", "unit_title",
        F.when(has_detail, C.status_label("wp_status")).alias("state_name"),
        F.when(F.col("wp_description").isNotNull(), 1).otherwise(0).cast("smallint").alias("description_flag"),
        "prerequisites_cnt", "outcomes_cnt",
        F.coalesce(F.col("number_of_editors"), F.lit(0)).cast("bigint").alias("number_of_editors"),
        F.concat(F.lit(link_prefix), F.col("discipline_id").cast("string")).alias("link"))


def mart_office_report(spark: SparkSession, landing_dir: str, year: int = 2022,
                       link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Per plan of an intake year and each of its disciplines: faculty, status,
    description flag, markup counts, editor count and a link."""
    return build_office_report(R.landing(spark, landing_dir, "plan_details"),
                               R.landing(spark, landing_dir, "plan_pages"),
                               R.landing(spark, landing_dir, "discipline_details"),
                               R.landing(spark, landing_dir, "unit_programs"), year, link_prefix)


# ------------------------------------------------------------------ evaluation tools

def eligible_plan(level: str = "level_name", year: str = "selection_year"):
    lv, yr = F.col(level), F.col(year)
    return (((lv == "bachelor") & (yr > 2018)) | ((lv == "master") & (yr > 2020)) | (lv == "specialist"))


def build_evaluation_tools_mart(details: DataFrame, pages: DataFrame, disc_details: DataFrame,
                                tools: DataFrame, units: DataFrame) -> DataFrame:
    return evaluation_tools_mart_from(R.current_plans(details), K.build_plan_discipline_links(pages),
                                      S.build_evaluation_tools(tools), K.build_current_disciplines(disc_details),
                                      K.build_dim_units(units))


def evaluation_tools_mart_from(current_plans: DataFrame, links: DataFrame, tools: DataFrame, discs: DataFrame,
                               units_dim: DataFrame) -> DataFrame:
    plans = _plan_heads(current_plans).where(eligible_plan())
    links = links.withColumnRenamed("plan_id", "up_id")
    tl = tools.select("tool_id", "tool_type", "discipline_id")
    titles = _titles(units_dim)
    known = (tl.join(discs, F.col("discipline_id") == discs.wp_id, "left")
               .join(titles, discs.unit_id == titles._unit_id, "left"))
    rows = join_spread(plans.join(links, "up_id"), known, "discipline_id", "up_id")
    return rows.select(
        "up_id", "edu_program_name", "level_name", "selection_year", F.col("structural_unit").alias("up_unit"),
        "discipline_id", "discipline_code", "wp_title", F.col("unit_title").alias("disc_unit"),
        F.when(F.col("wp_id").isNotNull(), C.status_label("wp_status")).alias("state_name"),
        "tool_type", "tool_id")


def mart_evaluation_tools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every evaluation tool of every discipline of eligible plans: bachelor
    after 2018, master after 2020, all specialist plans."""
    tables = [R.landing(spark, landing_dir, t) for t in
              ("plan_details", "plan_pages", "discipline_details", "tool_pages", "unit_programs")]
    return build_evaluation_tools_mart(*tables)


# ------------------------------------------------------------------ disciplines by year

def build_disciplines_by_year(years: DataFrame, disc_details: DataFrame, academic_year: str) -> DataFrame:
    return disciplines_by_year_from(years, S.build_discipline_details(disc_details), academic_year)


def disciplines_by_year_from(years: DataFrame, detail: DataFrame, academic_year: str) -> DataFrame:
    """The by-year mart from landed by-year rows and the staging discipline table."""
    rows = years.where(F.col("academic_year") == F.lit(academic_year))
    listing = rows_at_latest(rows, ["plan_id"], "fetched_at")
    pairs = (listing.groupBy("plan_id").agg(F.max("isu_plan_id").alias("isu_plan_id"),
                                            F.max("plan_title").alias("op_title"))
                    .join(listing.where(F.col("program_id").isNotNull())
                                 .select("plan_id", "program_id").distinct(), "plan_id"))
    out = pairs.join(detail, pairs.program_id == detail.discipline_id)
    return out.select(
        "isu_plan_id", "op_title", "discipline_id", "discipline_code", F.col("title").alias("disc_title"),
        "description", F.col("unit_title").alias("su_title"), "prerequisites", "discipline_sections",
        "bibliographic_reference", "outcomes", "certification_evaluation_tools",
        C.status_label("expertise_status").alias("state_name"),
    ).orderBy("isu_plan_id", "discipline_id")


def mart_disciplines_by_year(spark: SparkSession, landing_dir: str, academic_year: str = "2022/2023") -> DataFrame:
    """Each plan's disciplines of one academic year with full detail, faculty
    title and decoded status, ordered by plan."""
    return build_disciplines_by_year(R.landing(spark, landing_dir, "year_programs"),
                                     R.landing(spark, landing_dir, "discipline_details"), academic_year)


# ------------------------------------------------------------------ smaller reports

def build_tool_coverage(tools: DataFrame, disc_details: DataFrame) -> DataFrame:
    return tool_coverage_from(S.build_evaluation_tools(tools), K.build_current_disciplines(disc_details))


def tool_coverage_from(tools: DataFrame, current_discs: DataFrame) -> DataFrame:
    discs = current_discs.select(F.col("wp_id").alias("discipline_id"))
    tl = tools.select("discipline_id", "tool_type", "tool_id")
    return (discs.join(tl, "discipline_id", "left").groupBy("discipline_id", "tool_type")
                 .agg(F.count("tool_id").cast("bigint").alias("n_tools")))


def evaluation_tool_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current discipline: evaluation tools by type (0 rows become one row with n_tools 0)."""
    return build_tool_coverage(R.landing(spark, landing_dir, "tool_pages"),
                               R.landing(spark, landing_dir, "discipline_details"))


def build_editor_workload(disc_details: DataFrame, units: DataFrame) -> DataFrame:
    latest = R.latest_disciplines(disc_details)
    return editor_workload_from(K.editor_links_from(latest), K.current_disciplines_from(latest),
                                K.build_dim_editors(units))


def editor_workload_from(links: DataFrame, current_discs: DataFrame, editors_dim: DataFrame) -> DataFrame:
    discs = current_discs.select(F.col("wp_id").alias("discipline_id"), "wp_status")
    eds = editors_dim.select("editor_id", "last_name")
    per = (links.join(discs, "discipline_id", "left").groupBy("editor_id")
                .agg(F.count_distinct("discipline_id").alias("n_disciplines"),
                     F.count_distinct(F.when(F.col("wp_status") == F.lit(C.APPROVED_DISCIPLINE_STATUS),
                                             F.col("discipline_id"))).alias("n_approved")))
    return per.join(eds, "editor_id", "left").select(
        "editor_id", "last_name", F.col("n_disciplines").cast("bigint"), F.col("n_approved").cast("bigint"))


def editor_workload(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per editor: current disciplines edited and how many are approved."""
    return build_editor_workload(R.landing(spark, landing_dir, "discipline_details"),
                                 R.landing(spark, landing_dir, "unit_programs"))


def build_faculty_status_counts(disc_details: DataFrame, units: DataFrame) -> DataFrame:
    return faculty_status_counts_from(K.build_current_disciplines(disc_details), K.build_dim_units(units))


def faculty_status_counts_from(discs: DataFrame, units_dim: DataFrame) -> DataFrame:
    titles = _titles(units_dim)
    return (discs.join(titles, discs.unit_id == titles._unit_id, "left")
                 .groupBy("unit_id", "wp_status", "unit_title")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                      F.count("wp_description").cast("bigint").alias("n_described")))


def faculty_status_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current disciplines per faculty and decoded status."""
    return build_faculty_status_counts(R.landing(spark, landing_dir, "discipline_details"),
                                       R.landing(spark, landing_dir, "unit_programs"))


def build_plans_without_disciplines(pages: DataFrame) -> DataFrame:
    cur = K.current_plan_records(pages)
    from ..functions import json as J
    arr = J.elements(J.parse("disc_list"), "$")
    n_ids = F.size(F.filter(F.transform(arr, lambda e: F.try_variant_get(e, "$.id", "bigint")),
                            lambda x: x.isNotNull()))
    state = (F.when(arr.isNull(), F.lit("null")).when(F.size(arr) == 0, F.lit("empty"))
              .when(n_ids == 0, F.lit("no_ids")))
    return (cur.select("plan_id", state.alias("list_state"), F.col("fetched_at").alias("last_seen"))
               .where(F.col("list_state").isNotNull()))


def plans_without_disciplines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plans whose current listing has no discipline (null, empty or no ids)."""
    return build_plans_without_disciplines(R.landing(spark, landing_dir, "plan_pages"))


def build_disciplines_without_markup(disc_details: DataFrame) -> DataFrame:
    m = K.build_markup(disc_details)
    mp = F.coalesce(F.col("prerequisites_cnt"), F.lit(0)) == 0
    mo = F.coalesce(F.col("outcomes_cnt"), F.lit(0)) == 0
    return m.where(mp | mo).select("discipline_id", "discipline_code", mp.alias("missing_prerequisites"),
                                   mo.alias("missing_outcomes"))


def disciplines_without_markup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Disciplines whose current markup lacks prerequisites or outcomes."""
    return build_disciplines_without_markup(R.landing(spark, landing_dir, "discipline_details"))


def build_top_shared(pages: DataFrame, k: int) -> DataFrame:
    per = (K.build_plan_discipline_links(pages).groupBy("discipline_id")
            .agg(F.count_distinct("plan_id").cast("bigint").alias("n_plans")))
    ranked = top_k(per, k, [F.col("n_plans").desc(), F.col("discipline_id").asc()])
    return ranked.select("rank", "discipline_id", "n_plans")


def top_shared_disciplines(spark: SparkSession, landing_dir: str, k: int = 20) -> DataFrame:
    """The k disciplines listed in the most current plans."""
    return build_top_shared(R.landing(spark, landing_dir, "plan_pages"), k)
