"""Staging: landed responses to validated, change-captured staging tables.

Histories store a response only when its tracked content changed since the
key's previous response (compared as parsed JSON); snapshot tables are
rebuilt from the latest poll. All functions take the landing folder and
return lazy DataFrames; the daily refresh writes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.changes import first_occurrences, keep_changes
from ..operators.latest import latest_per_key
from . import responses as R


def _latest_poll_rows(df: DataFrame) -> DataFrame:
    """Rows whose poll date (date of fetched_at) is the table's latest poll date."""
    last = df.agg(F.max(R.poll_date())).scalar()
    return df.where(R.poll_date() == last)


# ------------------------------------------------------------------ plan list

def build_plan_list_history(pages: DataFrame) -> DataFrame:
    return plan_list_history_from(R.plan_records(pages))


def plan_list_history_from(records: DataFrame) -> DataFrame:
    """Plan list history from parsed plan list records (``responses.plan_records``)."""
    kept = keep_changes(records, ["plan_id"], ["fetched_at", "body"], ["dir_list", "disc_list"],
                        bucket=R.poll_date())
    # The lists are read again from the kept bodies, so that each record travels once and not three times.
    return (R.with_plan_lists(kept.select("plan_id", "fetched_at", "body"))
            .select("plan_id", F.col("fetched_at").alias("update_ts"), "dir_list", "disc_list"))


def stg_plan_disciplines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change history of the paged plan list: a record is stored when its
    directions or disciplines differ from the plan's previous record."""
    return build_plan_list_history(R.landing(spark, landing_dir, "plan_pages"))


# ------------------------------------------------------------------ faculties

def build_unit_disciplines(units: DataFrame) -> DataFrame:
    snap = R.unit_programs_parsed(_latest_poll_rows(units))
    latest = latest_per_key(snap, ["faculty_id", "discipline_id"], ["fetched_at", "program"],
                            ["faculty_title", "discipline_code_text", "title", "editors"])
    return latest.select(
        "faculty_id", "faculty_title", "discipline_id",
        F.col("discipline_code_text").alias("discipline_code"), "title",
        F.size(J.elements(J.parse("editors"), "$")).cast("int").alias("n_editors"),
    ).withColumn("n_editors", F.when(F.col("n_editors") >= 0, F.col("n_editors")))


def stg_unit_disciplines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest faculty snapshot, one row per faculty and discipline document."""
    return build_unit_disciplines(R.landing(spark, landing_dir, "unit_programs"))


# ------------------------------------------------------------------ plan detail

def build_plan_detail_history(details: DataFrame) -> DataFrame:
    return plan_detail_history_from(R.plan_details_usable(details))


def plan_detail_history_from(usable: DataFrame) -> DataFrame:
    """Plan detail history from typed usable responses (``responses.plan_details_usable``)."""
    kept = keep_changes(usable, ["plan_id"], ["fetched_at", "body"], ["status", "labor", "dir_list"],
                        bucket=R.poll_date())
    return kept.select("plan_id", F.col("fetched_at").alias("update_ts"), "isu_id", "status", "labor",
                       "dir_list")


def stg_plan_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change history of plan details: a response is stored when status,
    workload or the direction list changed since the plan's previous one."""
    return build_plan_detail_history(R.landing(spark, landing_dir, "plan_details"))


# ------------------------------------------------------------------ markup

def build_markup_history(details: DataFrame) -> DataFrame:
    return markup_history_from(R.discipline_details_usable(details, with_nested=False))


def markup_history_from(usable: DataFrame) -> DataFrame:
    """Markup history from typed usable discipline responses."""
    kept = keep_changes(usable, ["discipline_id"], ["fetched_at", "body"], ["prerequisites", "outcomes"],
                        bucket=R.poll_date())
    return kept.select("discipline_id", F.col("fetched_at").alias("update_ts"),
                       J.digits_to_long("discipline_code_text").alias("discipline_code"),
                       "title", "prerequisites", "outcomes")


def stg_discipline_markup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change history of each discipline's prerequisites and outcomes."""
    return build_markup_history(R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ by-year listings

def _of_year(years: DataFrame, academic_year: str | None) -> DataFrame:
    """Rows of one academic year, or all."""
    return years if academic_year is None else years.where(F.col("academic_year") == F.lit(academic_year))


def build_year_disciplines(years: DataFrame, academic_year: str | None = None) -> DataFrame:
    t = R.year_programs_typed(_of_year(years, academic_year))
    has = F.col("program_id").isNotNull()
    return t.select(
        "plan_id", "isu_plan_id", "plan_title", "academic_year",
        F.col("program_id").alias("discipline_id"),
        F.when(has, F.col("discipline_code")).alias("discipline_code"),
        F.when(has, F.col("credits")).alias("credits"),
        F.col("fetched_at").alias("update_ts"),
    )


def stg_year_disciplines(spark: SparkSession, landing_dir: str, academic_year: str = "2022/2023") -> DataFrame:
    """Every landed by-year listing row of one academic year, flattened (blind append)."""
    return build_year_disciplines(R.landing(spark, landing_dir, "year_programs"), academic_year)


def build_year_listing_history(years: DataFrame, academic_year: str | None = None,
                               plan_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    rows = _of_year(years, academic_year)
    if isinstance(plan_ids, DataFrame):
        rows = rows.join(plan_ids.select(F.col(plan_ids.columns[0]).alias("plan_id")).distinct(),
                         "plan_id", "left_semi")
    elif plan_ids is not None:
        rows = rows.where(F.col("plan_id").isin(list(plan_ids)))
    listings = (rows.groupBy("plan_id", "academic_year", "fetched_at")
                    .agg(F.max("isu_plan_id").alias("isu_plan_id"),
                         F.max("plan_title").alias("plan_title"),
                         F.array_sort(F.collect_set("program_id")).alias("program_ids")))
    firsts = first_occurrences(listings, ["plan_id", "academic_year"],
                               ["isu_plan_id", "plan_title", "program_ids"], "fetched_at")
    return firsts.select("plan_id", "academic_year", "first_seen", "isu_plan_id", "plan_title", "program_ids")


def stg_year_disciplines_history(spark: SparkSession, landing_dir: str, academic_year: str = "2023/2024",
                                 plan_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Each plan's by-year discipline list, stored only when that exact list
    (with the plan's ids and title) was never stored before for the plan and year."""
    return build_year_listing_history(R.landing(spark, landing_dir, "year_programs"), academic_year, plan_ids)


# ------------------------------------------------------------------ discipline detail

def build_discipline_details(details: DataFrame) -> DataFrame:
    return discipline_details_from(R.latest_disciplines(details, with_nested=True))


def discipline_details_from(latest: DataFrame) -> DataFrame:
    """The staging discipline table from each discipline's latest typed response."""
    return latest.select(
        "discipline_id", F.col("discipline_code_text").alias("discipline_code"), "title", "description",
        "expertise_status", "unit_id", "unit_title", "prerequisites", "outcomes", "discipline_sections",
        "bibliographic_reference", "certification_evaluation_tools", F.col("fetched_at").alias("update_ts"),
    )


def stg_discipline_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full reload of discipline detail: the latest usable response of every
    discipline, nested parts kept as JSON text."""
    return build_discipline_details(R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ tools

def build_evaluation_tools(tools: DataFrame) -> DataFrame:
    latest_poll = R.tool_records(_latest_poll_rows(tools))
    latest = latest_per_key(latest_poll, ["tool_id"], ["fetched_at", "body"],
                            ["tool_type", "name", "discipline_id", "min_points", "max_points", "semester"])
    return latest.select("tool_id", "tool_type", "name", "discipline_id", "min_points", "max_points",
                         "semester")


TOOL_FIELDS = ["tool_type", "name", "discipline_id", "min_points", "max_points", "semester"]


def tool_history_from(records: DataFrame) -> DataFrame:
    """Tool change history from parsed tool records (``responses.tool_records``)."""
    kept = keep_changes(records, ["tool_id"], ["fetched_at", "body"], TOOL_FIELDS, bucket=R.poll_date())
    return kept.select("tool_id", F.col("fetched_at").alias("update_ts"), *TOOL_FIELDS)


def stg_evaluation_tool_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change history of evaluation tools across listings: a tool's row is
    stored when its type, name, discipline, points or semester changed since
    its previous listing. Repeated listings in one poll add nothing; a tool
    missing from a poll keeps its last version."""
    return tool_history_from(R.tool_records(R.landing(spark, landing_dir, "tool_pages")))


def stg_evaluation_tools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Evaluation tools of the latest paged listing, one row per tool id."""
    return build_evaluation_tools(R.landing(spark, landing_dir, "tool_pages"))


# ------------------------------------------------------------------ second system

def latest_plan_descriptions(descs: DataFrame) -> DataFrame:
    return latest_descriptions_from(R.plan_description_elements(descs))


def latest_descriptions_from(elements: DataFrame) -> DataFrame:
    """Latest usable element per second-system plan id, from typed elements."""
    return latest_per_key(elements, ["isu_plan_id"], ["fetched_at", "body"]).drop("body")


def build_plan_descriptions(descs: DataFrame) -> DataFrame:
    return plan_descriptions_from(latest_plan_descriptions(descs))


def plan_descriptions_from(latest: DataFrame) -> DataFrame:
    return latest.select(
        "isu_plan_id", "direction_code", "edu_program_id", "edu_program_name", "faculty_name",
        "training_period", "selection_year", F.col("fetched_at").alias("update_ts"))


def stg_plan_descriptions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Second-system plans upserted on their id (latest usable element wins),
    without the discipline blocks."""
    return build_plan_descriptions(R.landing(spark, landing_dir, "plan_descriptions"))


def build_plan_blocks(descs: DataFrame) -> DataFrame:
    return plan_blocks_from(latest_plan_descriptions(descs))


def plan_blocks_from(latest: DataFrame) -> DataFrame:
    latest = latest.select("isu_plan_id", "disciplines_blocks")
    blocks = latest.select("isu_plan_id", F.posexplode(J.elements(J.parse("disciplines_blocks"), "$"))
                           .alias("_bpos", "_b"))
    modules = blocks.select("isu_plan_id", (F.col("_bpos") + 1).alias("block_no"),
                            J.get("_b", "$.name", "string").alias("block_name"),
                            F.posexplode(J.elements("_b", "$.modules")).alias("_mpos", "_m"))
    discs = modules.select("isu_plan_id", "block_no", (F.col("_mpos") + 1).alias("module_no"), "block_name",
                           J.get("_m", "$.name", "string").alias("module_name"),
                           F.explode(J.elements("_m", "$.disciplines")).alias("_e"))
    return discs.select(
        "isu_plan_id", F.col("block_no").cast("int"), F.col("module_no").cast("int"), "block_name",
        "module_name", J.get("_e", "$.id", "bigint").alias("discipline_id"),
        J.get("_e", "$.title", "string").alias("title"),
        J.integral_int(J.scalar_text("_e", "$.credits")).alias("credits"))


def stg_plan_blocks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each second-system plan's latest discipline blocks, one row per block,
    module and discipline entry."""
    return build_plan_blocks(R.landing(spark, landing_dir, "plan_descriptions"))
