"""Analyses: workload per academic year, approximate monitoring counts,
description length quantiles, status durations and plan list diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import times as T
from ..operators.latest import latest_per_key, rows_at_latest
from ..operators.sequence import with_previous
from . import core as K
from . import responses as R
from . import staging as S


def latest_listings(years: DataFrame) -> DataFrame:
    """The rows of each plan's and academic year's latest listing."""
    return rows_at_latest(years, ["plan_id", "academic_year"], "fetched_at")


def listed_disciplines(latest: DataFrame) -> DataFrame:
    """The disciplines of latest listings, each once, with their document and credits."""
    progs = R.year_programs_typed(latest.where(F.col("program_id").isNotNull()))
    return latest_per_key(progs.select("plan_id", "academic_year", "program_id", "program", "credits"),
                          ["plan_id", "academic_year", "program_id"], ["program"], ["credits"])


def build_academic_year_load(years: DataFrame) -> DataFrame:
    latest = latest_listings(years)
    one = listed_disciplines(latest)
    per = one.groupBy("plan_id", "academic_year").agg(
        F.count(F.lit(1)).alias("n_disciplines"), F.sum("credits").alias("credits"))
    keys = latest.select("plan_id", "academic_year").distinct()
    return keys.join(per, ["plan_id", "academic_year"], "left").select(
        "plan_id", "academic_year", F.coalesce("n_disciplines", F.lit(0)).cast("bigint").alias("n_disciplines"),
        F.coalesce("credits", F.lit(0)).cast("bigint").alias("credits"))


def academic_year_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per plan and academic year: disciplines and total credits of the latest listing."""
    return build_academic_year_load(R.landing(spark, landing_dir, "year_programs"))


def build_credit_check(details: DataFrame, years: DataFrame) -> DataFrame:
    plans = R.current_plans(details).select("plan_id", "labor")
    listed = (build_academic_year_load(years).groupBy("plan_id")
              .agg(F.count_if(F.col("n_disciplines") > 0).alias("n_years"), F.sum("credits").alias("listed_credits")))
    none = F.lit(0).cast("bigint")
    credits = F.coalesce("listed_credits", none)
    return plans.join(listed, "plan_id", "left").select(
        "plan_id", "labor", F.coalesce("n_years", none).alias("n_years"), credits.alias("listed_credits"),
        (F.col("labor") != credits).alias("mismatch"))


def plan_discipline_credit_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current plan: the credits of its latest listings over all years of study against the
    plan's workload. ``mismatch`` is null where the workload is unknown."""
    return build_credit_check(R.landing(spark, landing_dir, "plan_details"),
                              R.landing(spark, landing_dir, "study_year_programs"))


def build_approx_distinct(years: DataFrame, units: DataFrame, rsd: float = 0.01) -> DataFrame:
    # Distinct (discipline, poll date) first: the hot university-wide
    # discipline collapses to one row per date before any join.
    listed = (years.where(F.col("program_id").isNotNull())
                   .select(F.col("program_id").alias("discipline_id"), R.poll_date().alias("poll_date"))
                   .distinct())
    faculty = K.faculty_of_discipline(units)
    j = listed.join(faculty, "discipline_id", "left")
    return (j.groupBy("faculty_id", "poll_date")
             .agg(F.approx_count_distinct("discipline_id", rsd).cast("bigint").alias("approx_disciplines")))


def approx_distinct_disciplines(spark: SparkSession, landing_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct disciplines listed per faculty and by-year poll
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return build_approx_distinct(R.landing(spark, landing_dir, "year_programs"),
                                 R.landing(spark, landing_dir, "unit_programs"), rsd)


def build_description_quantiles(disc_details: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = K.build_current_disciplines(disc_details).where(F.col("wp_description").isNotNull())
    q = F.percentile_approx(F.length("wp_description"), [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = d.groupBy("unit_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("unit_id", "n", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def description_length_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of current description
    length (characters) per faculty."""
    return build_description_quantiles(R.landing(spark, landing_dir, "discipline_details"))


def build_status_durations(pages: DataFrame) -> DataFrame:
    iv = K.build_discipline_intervals(pages)
    last_poll = pages.agg(F.max("fetched_at")).scalar()
    j = iv.withColumn("_end", last_poll)
    days = T.micros_between("valid_from", F.coalesce(F.col("valid_to"), F.col("_end"))) / F.lit(
        float(T.MICROS_PER_DAY))
    return j.groupBy("discipline_id", "status").agg(F.sum(days).alias("days"))


def discipline_status_durations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total days each discipline spent in each status across its directions,
    open intervals ending at the last poll."""
    return build_status_durations(R.landing(spark, landing_dir, "plan_pages"))


def build_plan_discipline_changes(pages: DataFrame) -> DataFrame:
    h = S.build_plan_list_history(pages)

    def id_set(text: str):
        arr = F.transform(J.elements(J.parse(text), "$"), lambda e: F.try_variant_get(e, "$.id", "bigint"))
        return F.coalesce(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())), F.array().cast("array<bigint>"))

    x = with_previous(h.withColumn("_new", id_set("disc_list")), ["plan_id"], ["update_ts"], ["_new"],
                      bucket=F.to_date("update_ts"), prefix="_prev")
    x = x.where(F.col("_prevexists")).withColumnRenamed("_prev_new", "_old")
    added = x.select("plan_id", F.col("update_ts").alias("changed_at"),
                     F.explode(F.array_except("_new", "_old")).alias("discipline_id"), F.lit("added").alias("change"))
    removed = x.select("plan_id", F.col("update_ts").alias("changed_at"),
                       F.explode(F.array_except("_old", "_new")).alias("discipline_id"),
                       F.lit("removed").alias("change"))
    return added.unionByName(removed)


def plan_discipline_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Disciplines added to or removed from each plan between consecutive
    stored plan list versions."""
    return build_plan_discipline_changes(R.landing(spark, landing_dir, "plan_pages"))


def _item_ids(text_col: str):
    arr = F.transform(J.elements(J.parse(text_col), "$"), lambda e: F.try_variant_get(e, "$.id", "bigint"))
    return F.coalesce(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())), F.array().cast("array<bigint>"))


def build_markup_item_changes(details: DataFrame) -> DataFrame:
    h = S.build_markup_history(details).select("discipline_id", "update_ts", "prerequisites", "outcomes")
    x = with_previous(h.select("discipline_id", "update_ts", _item_ids("prerequisites").alias("_p"),
                               _item_ids("outcomes").alias("_o")),
                      ["discipline_id"], ["update_ts"], ["_p", "_o"], bucket=F.to_date("update_ts"), prefix="_prev")
    x = (x.where(F.col("_prevexists")).withColumnRenamed("_prev_p", "_pp").withColumnRenamed("_prev_o", "_po"))
    parts = []
    for name, new, old in (("prerequisites", "_p", "_pp"), ("outcomes", "_o", "_po")):
        for change, a, b in (("added", new, old), ("removed", old, new)):
            parts.append(x.select("discipline_id", F.col("update_ts").alias("changed_at"), F.lit(name).alias("list"),
                                  F.explode(F.array_except(a, b)).alias("item_id"), F.lit(change).alias("change")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def markup_item_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Prerequisite and outcome items added to or removed from each
    discipline's markup between consecutive stored markup versions."""
    return build_markup_item_changes(R.landing(spark, landing_dir, "discipline_details"))
