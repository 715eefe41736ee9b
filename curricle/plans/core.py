"""Core tables: slowly changing histories, current tables, bridges and dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions import json as J
from ..functions import times as T
from ..operators.changes import keep_changes
from ..operators.intervals import as_of as in_force_at
from ..operators.intervals import validity_intervals
from ..operators.latest import latest_per_key
from . import responses as R
from . import staging as S


# ------------------------------------------------------------------ plans

def build_plan_history(details: DataFrame) -> DataFrame:
    return plan_history_from(R.plan_details_usable(details))


def plan_history_from(usable: DataFrame) -> DataFrame:
    """Plan history from typed usable plan detail responses."""
    kept = keep_changes(usable, ["plan_id"], ["fetched_at", "body"], ["status", "labor"], bucket=R.poll_date())
    return kept.select("plan_id", F.col("fetched_at").alias("update_ts"), "isu_id", "status", "labor",
                       "year", "qualification")


def core_plan_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Slowly changing plan history: a version is recorded only when status or
    workload changed (null-safe) since the plan's previous usable response."""
    return build_plan_history(R.landing(spark, landing_dir, "plan_details"))


def build_plan_intervals(details: DataFrame) -> DataFrame:
    h = build_plan_history(details).select("plan_id", "update_ts", "status", "labor")
    return validity_intervals(h, ["plan_id"], "update_ts", bucket=F.to_date("update_ts")).select(
        "plan_id", "valid_from", "valid_to", "is_current", "status", "labor")


def plan_version_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stored plan version with [valid_from, valid_to) and a current flag."""
    return build_plan_intervals(R.landing(spark, landing_dir, "plan_details"))


def plans_as_of(spark: SparkSession, landing_dir: str,
                as_of: str | datetime = "2024-01-01 00:00:00") -> DataFrame:
    """The version of every plan in force at time ``as_of`` (UTC)."""
    iv = build_plan_intervals(R.landing(spark, landing_dir, "plan_details"))
    return in_force_at(iv, as_of).select("plan_id", "status", "labor", "valid_from")


# ------------------------------------------------------------------ disciplines per direction

def discipline_entries(pages: DataFrame) -> DataFrame:
    """Discipline-in-direction entries: each plan's latest record per poll date,
    every discipline paired with every direction of that record."""
    return entries_from(R.plan_records(pages))


def entries_from(records: DataFrame) -> DataFrame:
    """``discipline_entries`` from parsed plan list records."""
    return pairs_from_winners(daily_winners(records))


def daily_winners(records: DataFrame) -> DataFrame:
    """Each plan's winning record per poll date (greatest fetched_at, then body):
    plan_id, poll_date, fetched_at and the two list texts, which are taken from the winners only."""
    ids = records.select("plan_id", R.poll_date().alias("poll_date"), "fetched_at", "body")
    return R.with_plan_lists(latest_per_key(ids, ["plan_id", "poll_date"], ["fetched_at", "body"], [])).drop("body")


def pairs_from_winners(daily: DataFrame) -> DataFrame:
    """Every discipline of a winning record paired with every direction of it."""
    discs = daily.select("plan_id", "poll_date", "fetched_at", "dir_list", R.discipline_elements())
    pairs = discs.select("plan_id", "poll_date", "fetched_at", *R.discipline_fields(), R.direction_elements())
    return (pairs.select("plan_id", "poll_date", "fetched_at", "discipline_id", "discipline_code_text", "title",
                         "description", "status", *R.direction_fields())
                 .where(F.col("discipline_id").isNotNull() & F.col("direction_id").isNotNull()))


def build_discipline_history(pages: DataFrame) -> DataFrame:
    return discipline_history_from(R.plan_records(pages))


def discipline_history_from(records: DataFrame) -> DataFrame:
    """Discipline-in-direction history from parsed plan list records."""
    return history_from_winners(daily_winners(records))


def history_from_winners(daily: DataFrame) -> DataFrame:
    """Discipline-in-direction history from each plan's winning record per poll date."""
    entries = pairs_from_winners(daily)
    keys = ["discipline_id", "direction_id"]
    # One entry per key and poll date: greatest (status, description), nulls lowest.
    per_day = latest_per_key(entries, keys + ["poll_date"], ["status", "description"],
                             ["fetched_at", "title", "discipline_code_text", "direction_isu_id"])
    # At most one row per key and day remains, so the per-key window below is
    # bounded by the number of polls, whatever a key's share of the raw rows.
    kept = keep_changes(per_day, keys, ["poll_date"], ["status", "description"])
    return kept.select(
        "discipline_id", "direction_id", F.col("fetched_at").alias("update_ts"), "direction_isu_id",
        J.digits_to_long("discipline_code_text").alias("discipline_code"), "title", "status", "description")


def core_discipline_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """History of each discipline within each direction: a version is recorded
    when its status or description changed."""
    return build_discipline_history(R.landing(spark, landing_dir, "plan_pages"))


def build_discipline_directions(pages: DataFrame) -> DataFrame:
    latest = latest_per_key(build_discipline_history(pages), ["discipline_id", "direction_id"], ["update_ts"])
    return latest.select("discipline_id", "direction_id", "status", "description", F.col("update_ts").alias("since"))


def discipline_direction_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each discipline within each direction as of the last poll: the newest version
    of its history, and since when it holds."""
    return build_discipline_directions(R.landing(spark, landing_dir, "plan_pages"))


def build_discipline_intervals(pages: DataFrame) -> DataFrame:
    h = build_discipline_history(pages).select("discipline_id", "direction_id", "update_ts", "status")
    return validity_intervals(h, ["discipline_id", "direction_id"], "update_ts").select(
        "discipline_id", "direction_id", "valid_from", "valid_to", "is_current", "status")


def discipline_status_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every discipline-in-direction version with its validity interval."""
    return build_discipline_intervals(R.landing(spark, landing_dir, "plan_pages"))


def build_scd0_disciplines(pages: DataFrame) -> DataFrame:
    return scd0_from(R.plan_records(pages))


def scd0_from(records: DataFrame) -> DataFrame:
    e = entries_from(records).withColumn("_neg_ts", -T.micros_since_epoch("fetched_at"))
    first = latest_per_key(e, ["discipline_id", "direction_id"], ["_neg_ts", "status", "title"], ["fetched_at"])
    return first.select("discipline_id", "direction_id", F.col("fetched_at").alias("first_seen"),
                        "status", "title")


def scd0_discipline_first_seen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Insert-only discipline table: each discipline and direction keeps the
    values of its first listing."""
    return build_scd0_disciplines(R.landing(spark, landing_dir, "plan_pages"))


# ------------------------------------------------------------------ current plan listings

def current_plan_records(pages: DataFrame) -> DataFrame:
    """Each plan's current plan list record (greatest fetched_at, ties by body).

    The winner is chosen on (plan, fetch time, body); list texts are then
    taken from the winners only.
    """
    return current_records_from(R.plan_records(pages))


def current_records_from(records: DataFrame) -> DataFrame:
    ids = records.select("plan_id", "fetched_at", "body")
    return R.with_plan_lists(latest_per_key(ids, ["plan_id"], ["fetched_at", "body"], []))


def build_plan_discipline_links(pages: DataFrame) -> DataFrame:
    return _links(current_plan_records(pages))


def links_from(records: DataFrame) -> DataFrame:
    """Current plan-discipline bridge from parsed plan list records."""
    return _links(current_records_from(records))


def _links(cur: DataFrame) -> DataFrame:
    return (cur.select("plan_id", R.discipline_elements())
               .select("plan_id", J.get("_e", "$.id", "bigint").alias("discipline_id"))
               .where(F.col("discipline_id").isNotNull()).distinct())


def core_plan_discipline_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current plan-discipline bridge from each plan's latest listing."""
    return build_plan_discipline_links(R.landing(spark, landing_dir, "plan_pages"))


def build_discipline_direction_zip(pages: DataFrame) -> DataFrame:
    cur = current_plan_records(pages)

    def ids(text: str):
        arr = F.transform(J.elements(J.parse(text), "$"), lambda e: F.try_variant_get(e, "$.id", "bigint"))
        return F.coalesce(arr, F.array().cast("array<bigint>"))

    zipped = cur.select("plan_id", F.posexplode(F.arrays_zip(ids("disc_list").alias("d"),
                                                             ids("dir_list").alias("r"))).alias("_pos", "_z"))
    return zipped.select("plan_id", (F.col("_pos") + 1).cast("int").alias("pos"),
                         F.col("_z.d").alias("discipline_id"), F.col("_z.r").alias("direction_id"))


def discipline_direction_zip(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each plan's current discipline and direction lists unnested in lockstep,
    the shorter padded with nulls."""
    return build_discipline_direction_zip(R.landing(spark, landing_dir, "plan_pages"))


# ------------------------------------------------------------------ current disciplines

def build_current_disciplines(details: DataFrame) -> DataFrame:
    return current_disciplines_from(R.latest_disciplines(details))


def current_disciplines_from(latest: DataFrame) -> DataFrame:
    """Current discipline table from each discipline's latest typed response."""
    return latest.select(
        F.col("discipline_id").alias("wp_id"),
        J.digits_to_long("discipline_code_text").alias("discipline_code"),
        F.col("title").alias("wp_title"), F.col("description").alias("wp_description"),
        C.decode_status("expertise_status").alias("wp_status"), "unit_id")


def core_current_disciplines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current discipline table: latest usable detail per discipline, status
    decoded to the five known codes."""
    return build_current_disciplines(R.landing(spark, landing_dir, "discipline_details"))


def build_discipline_editor_links(details: DataFrame) -> DataFrame:
    return editor_links_from(R.latest_disciplines(details))


def editor_links_from(latest: DataFrame) -> DataFrame:
    latest = latest.select("discipline_id", "editors")
    return (latest.select("discipline_id", F.explode(J.elements(J.parse("editors"), "$")).alias("_ed"))
                  .select("discipline_id", J.get("_ed", "$.id", "bigint").alias("editor_id"))
                  .where(F.col("editor_id").isNotNull()).distinct())


def core_discipline_editor_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current discipline-editor bridge from each discipline's latest detail."""
    return build_discipline_editor_links(R.landing(spark, landing_dir, "discipline_details"))


def build_markup(details: DataFrame) -> DataFrame:
    return markup_from(R.latest_disciplines(details))


def markup_from(latest: DataFrame) -> DataFrame:
    return latest.select(
        "discipline_id", J.digits_to_long("discipline_code_text").alias("discipline_code"),
        "prerequisites", "outcomes",
        J.array_size(J.parse("prerequisites"), "$").alias("prerequisites_cnt"),
        J.array_size(J.parse("outcomes"), "$").alias("outcomes_cnt"))


def core_markup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current markup table: latest prerequisites and outcomes with counts."""
    return build_markup(R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ dimensions

def build_dim_units(units: DataFrame) -> DataFrame:
    counts = units.groupBy("faculty_id", "faculty_title").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("faculty_id").agg(F.min(F.struct((-F.col("_n")).alias("_neg"),
                                                            F.col("faculty_title"))).alias("_b"))
    return best.select("faculty_id", F.col("_b.faculty_title").alias("unit_title"))


def dim_units(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Faculty dimension: each faculty's most frequent title as landed."""
    return build_dim_units(R.landing(spark, landing_dir, "unit_programs"))


def build_dim_editors(units: DataFrame) -> DataFrame:
    eds = R.unit_program_editors(units).where(F.col("editor_id").isNotNull())
    best = eds.groupBy("editor_id").agg(
        F.max(F.struct("username", "first_name", "last_name", "email", "isu_number")).alias("_b"))
    return best.select("editor_id", "_b.*")


def dim_editors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Editor dimension from editors nested in faculty discipline documents."""
    return build_dim_editors(R.landing(spark, landing_dir, "unit_programs"))


def direction_occurrences(pages: DataFrame) -> DataFrame:
    """Every direction element of every plan list record that parses."""
    return direction_occurrences_from(R.plan_pages_parsed(pages))


def direction_occurrences_from(parsed: DataFrame) -> DataFrame:
    return (parsed.select("fetched_at", R.direction_elements())
                  .select("fetched_at", *R.direction_fields()))


def build_dim_directions(pages: DataFrame) -> DataFrame:
    return dim_directions_from(R.plan_pages_parsed(pages))


def dim_directions_from(parsed: DataFrame) -> DataFrame:
    occ = direction_occurrences_from(parsed).where(F.col("direction_id").isNotNull()
                                             & F.col("selection_year").isNotNull())
    best = latest_per_key(occ, ["direction_id", "selection_year"], ["fetched_at", "direction_title",
                                                                    "direction_isu_id"], [])
    return best.select("direction_id", "selection_year", F.col("direction_isu_id").alias("isu_id"),
                       F.col("direction_title").alias("title"))


def dim_directions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Direction dimension from every stored plan list version: one row per
    direction and intake year, newest title winning."""
    return build_dim_directions(R.landing(spark, landing_dir, "plan_pages"))


def build_dim_plans(descs: DataFrame, units: DataFrame) -> DataFrame:
    return dim_plans_from(S.latest_plan_descriptions(descs), build_dim_units(units))


def dim_plans_from(plans: DataFrame, units_dim: DataFrame) -> DataFrame:
    """Plan dimension from the latest second-system elements and the faculty dimension."""
    titles = units_dim.groupBy("unit_title").agg(F.min("faculty_id").alias("unit_id"))
    return (plans.join(titles, plans.faculty_name == titles.unit_title, "left")
                 .select("isu_plan_id", "direction_code", "edu_program_id", "edu_program_name",
                         "selection_year", "unit_id",
                         C.level_id_for_period("training_period").alias("level_id")))


def dim_plans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plan dimension from second-system descriptions, faculty and level
    resolved to dimension ids."""
    return build_dim_plans(R.landing(spark, landing_dir, "plan_descriptions"),
                           R.landing(spark, landing_dir, "unit_programs"))


def faculty_of_discipline(units: DataFrame) -> DataFrame:
    """Distinct (discipline_id, faculty_id) pairs from faculty documents."""
    return R.unit_programs_parsed(units).select("discipline_id", "faculty_id").distinct()
