"""Curriculum analyses: teaching order of prerequisites, prerequisite chains, changes between
intakes, and teaching across faculties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.joins import join_spread
from ..session import scratch_path
from . import analysis as A
from . import core as K
from . import responses as R
from . import staging as S


def markup_items(markup: DataFrame, column: str) -> DataFrame:
    """Distinct (discipline_id, item_id) of the ``prerequisites`` or ``outcomes``."""
    return (markup.select("discipline_id", F.explode(J.elements(J.parse(column), "$")).alias("_i"))
            .select("discipline_id", J.get("_i", "$.id", "bigint").alias("item_id"))
            .where(F.col("item_id").isNotNull()).distinct())


def needed_items(markup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prerequisites and outcomes by discipline.

    Prerequisites tell whether the discipline delivers the item itself (``own``, 1 or 0) and how many others do
    (``n_teaching``).
    """
    taught = markup_items(markup, "outcomes")
    own = taught.withColumn("own", F.lit(1))
    needed = (markup_items(markup, "prerequisites").join(own, ["discipline_id", "item_id"], "left")
              .join(taught.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")), "item_id", "left")
              .select("discipline_id", "item_id", F.coalesce("own", F.lit(0)).alias("own"), "_n"))
    return needed.select("discipline_id", "item_id", "own",
                         (F.coalesce("_n", F.lit(0)) - F.col("own")).alias("n_teaching")), taught


# ------------------------------------------------------------------ teaching order

def build_prerequisite_check(study_years: DataFrame, disc_details: DataFrame) -> DataFrame:
    """A plan's disciplines meet their items in one join. Providers are then summed up by plan and
    item, with the two that end first, so no two disciplines are paired."""
    listed = A.listed_disciplines(A.latest_listings(study_years))
    semesters = F.transform(J.elements("_v", "$.semesters"), lambda e: J.get(e, "$", "int"))
    plans = (R.parsed(listed, "program").select("plan_id", F.col("program_id").alias("discipline_id"), semesters.alias("_s"))
             .groupBy("plan_id", "discipline_id")
             .agg(F.min(F.array_min("_s")).alias("starts"), F.max(F.array_max("_s")).alias("ends")))
    needed, taught = needed_items(K.build_markup(disc_details))
    none = F.lit(None)
    items = needed.withColumn("teaches", F.lit(False)).unionByName(
        taught.select("*", none.cast("int").alias("own"), none.cast("bigint").alias("n_teaching"), F.lit(True).alias("teaches")))
    rows = join_spread(plans, items, "discipline_id", "plan_id")
    ends = F.when(F.col("ends").isNotNull(), F.struct("ends", "discipline_id"))
    providers = (rows.where("teaches").groupBy("plan_id", "item_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.slice(F.sort_array(F.collect_list(ends)), 1, 2).alias("_first")))
    others = F.filter("_first", lambda p: p["discipline_id"] != F.col("discipline_id"))
    found = rows.where("not teaches").join(providers, ["plan_id", "item_id"], "left").select(
        "plan_id", "discipline_id", "item_id", "starts", F.col("n_teaching").cast("bigint").alias("n_teaching"),
        (F.coalesce("_n", F.lit(0)) - F.col("own")).cast("bigint").alias("n_providers"),
        F.get(others, F.lit(0))["ends"].alias("provided"))
    in_order = (F.when(F.col("n_teaching") == 0, none).when(F.col("n_providers") == 0, F.lit(False))
                .otherwise(F.col("provided") < F.col("starts")))
    return found.withColumn("in_order", in_order.cast("boolean"))


def plan_prerequisite_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per plan, discipline and prerequisite item: do other disciplines of the plan deliver the item
    before the discipline starts?"""
    return build_prerequisite_check(R.landing(spark, landing_dir, "study_year_programs"),
                                    R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ prerequisite chains

def direct_predecessors(needed: DataFrame, taught: DataFrame) -> DataFrame:
    """Number of distinct other disciplines that deliver a discipline's prerequisites.

    Disciplines that need the same items share one count.
    """
    sets = needed.groupBy("discipline_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"), F.max("own").alias("own"))
    counts = (sets.select("items").distinct().select("items", F.explode("items").alias("item_id"))
              .join(taught.withColumnRenamed("discipline_id", "_provider"), "item_id")
              .groupBy("items").agg(F.count_distinct("_provider").alias("n")))
    return sets.join(counts, "items").select("discipline_id", (F.col("n") - F.col("own")).cast("bigint").alias("n_direct"))


def build_chain_depth(spark: SparkSession, disc_details: DataFrame) -> DataFrame:
    """Longest prerequisite chain ending at each discipline.

    Disciplines are linked through their items, never in pairs. A discipline is settled once all its prerequisites
    are free, and an item is free for it once all its other providers are settled. Each round takes the
    disciplines settled last and lowers two counts: an item's open providers and a discipline's
    closed prerequisites. What a round finds is written to the shared scratch folder, so lineage stays short. Rounds equal
    the longest chain. Disciplines on or after a cycle are never settled; their depth is null.
    """
    path = scratch_path(spark, "chain-depth")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    markup = stored(K.build_markup(disc_details).select("discipline_id", "prerequisites", "outcomes"), "markup")
    needed, taught = needed_items(markup)
    needed, taught = stored(needed.where("n_teaching > 0"), "needed"), stored(taught, "taught")
    open_ = taught.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    closed = needed.groupBy("discipline_id").agg(F.count(F.lit(1)).alias("n"))
    settled = stored(markup.select("discipline_id").join(closed, "discipline_id", "left_anti"), "depth=0")
    depth = 0
    while not settled.isEmpty():
        depth += 1
        fewer = taught.join(settled, "discipline_id", "left_semi").groupBy("item_id").agg(F.count(F.lit(1)).alias("less"))
        lowered = open_.join(fewer, "item_id", "left")
        open_ = stored(lowered.select("item_id", (F.col("n") - F.coalesce("less", F.lit(0))).alias("n"),
                                      F.col("less").isNotNull().alias("changed")), f"open-{depth}")
        # A discipline that delivers the item itself waits for all providers but one.
        free = needed.join(open_.where("changed"), "item_id").where("n = own").groupBy("discipline_id").agg(
            F.count(F.lit(1)).alias("less"))
        closed = stored(closed.join(free, "discipline_id", "left").select(
            "discipline_id", (F.col("n") - F.coalesce("less", F.lit(0))).alias("n"), F.col("less").isNotNull().alias("changed"))
            .where("n > 0 or changed"), f"closed-{depth}")
        settled = stored(closed.where("n = 0 and changed").select("discipline_id"), f"depth={depth}")
        closed, open_ = closed.where("n > 0").select("discipline_id", "n"), open_.where("n > 0").select("item_id", "n")
    depths = spark.read.schema("discipline_id long, depth int").option("basePath", path).parquet(
        *[f"{path}/depth={d}" for d in range(depth + 1)])
    return (markup.select("discipline_id").join(depths, "discipline_id", "left")
            .join(direct_predecessors(needed, taught), "discipline_id", "left")
            .select("discipline_id", "depth", F.coalesce("n_direct", F.lit(0).cast("bigint")).alias("n_direct")))


def prerequisite_chain_depth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per discipline: the longest chain of disciplines leading to it through
    prerequisite items that are other disciplines' outcomes (null on or after
    a cycle), and the number of direct predecessors."""
    return build_chain_depth(spark, R.landing(spark, landing_dir, "discipline_details"))


# ------------------------------------------------------------------ intakes

def build_intake_changes(descs: DataFrame) -> DataFrame:
    """Each intake's disciplines are counted for its own year and for the next one that exists; what the
    counts hold tells the change, so no two intakes are joined."""
    latest = S.latest_plan_descriptions(descs)
    plans = latest.select("isu_plan_id", "edu_program_id", "selection_year").dropna()
    years = plans.select("edu_program_id", "selection_year").distinct()
    by_year = Window.partitionBy("edu_program_id").orderBy("selection_year")
    years = (years.withColumn("previous_year", F.lag("selection_year").over(by_year))
             .withColumn("next_year", F.lead("selection_year").over(by_year)))
    disciplines = S.plan_blocks_from(latest).select("isu_plan_id", "discipline_id").dropna().distinct()
    taught = (plans.join(disciplines, "isu_plan_id").select("edu_program_id", "selection_year", "discipline_id").distinct()
              .join(years, ["edu_program_id", "selection_year"]))
    later = taught.where("previous_year is not null").select(
        "edu_program_id", "selection_year", "discipline_id", "previous_year", F.lit(True).alias("later"))
    earlier = taught.where("next_year is not null").select(
        "edu_program_id", F.col("next_year").alias("selection_year"), "discipline_id",
        F.col("selection_year").alias("previous_year"), F.lit(False).alias("later"))
    change = F.when(~F.bool_or("later"), "removed").when(F.bool_and("later"), "added").otherwise("kept")
    return (later.unionByName(earlier).groupBy("edu_program_id", "selection_year", "discipline_id", "previous_year")
            .agg(change.alias("change")))


def programme_intake_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per programme and intake year: disciplines kept, added and removed since the programme's previous intake."""
    return build_intake_changes(R.landing(spark, landing_dir, "plan_descriptions"))


# ------------------------------------------------------------------ faculties

def build_teaching_exchange(years: DataFrame, disc_details: DataFrame, descs: DataFrame, units: DataFrame) -> DataFrame:
    """Faculties enter twice: as the discipline's and as the programme's."""
    latest = A.latest_listings(years)
    programme = (latest.groupBy("plan_id", "academic_year").agg(F.max("isu_plan_id").alias("isu_plan_id"))
                 .join(K.build_dim_plans(descs, units).select("isu_plan_id", F.col("unit_id").alias("plan_unit_id")),
                       "isu_plan_id", "left").drop("isu_plan_id"))
    teaching = K.build_current_disciplines(disc_details).select(
        F.col("wp_id").alias("program_id"), F.col("unit_id").alias("teaching_unit_id"))
    listed = A.listed_disciplines(latest).select("plan_id", "academic_year", "program_id", "credits")
    rows = join_spread(listed, teaching, "program_id", "plan_id", "left").join(programme, ["plan_id", "academic_year"])
    # First by plan: each plan is then one row of its group and needs no distinct count.
    group = ["academic_year", "teaching_unit_id", "plan_unit_id"]
    by_plan = rows.groupBy("plan_id", *group).agg(F.count(F.lit(1)).alias("n"), F.sum("credits").alias("credits"))
    return by_plan.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_plans"), F.sum("n").alias("n_listed"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("credits"))


def faculty_teaching_exchange(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per academic year, teaching faculty and programme faculty: plans, listed disciplines and credits."""
    return build_teaching_exchange(*(R.landing(spark, landing_dir, t) for t in
                                     ("year_programs", "discipline_details", "plan_descriptions", "unit_programs")))
