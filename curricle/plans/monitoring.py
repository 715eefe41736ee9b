"""Feed monitoring and data-quality reports over the landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import times as T
from ..schemas import KEYED_TABLES, LANDING_TABLES, PAGED_TABLES
from . import core as K
from . import responses as R
from . import staging as S



def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _times(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    df = R.landing(spark, landing_dir, table)
    failed = (F.col("http_status") != 200) if "http_status" in df.columns else F.lit(False)
    return df.select(F.lit(table).alias("source"), "fetched_at", "landed_at",
                     F.coalesce(failed, F.lit(True)).alias("failed"))


def feed_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table: latest fetch and landing, rows of the latest poll
    and how many of them failed."""
    rows = _union([_times(spark, landing_dir, t) for t in LANDING_TABLES])
    per_day = (rows.groupBy("source", R.poll_date().alias("poll_date"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed"),
                        F.max("fetched_at").alias("mf"), F.max("landed_at").alias("ml")))
    per_src = per_day.groupBy("source").agg(
        F.max("mf").alias("last_fetched"), F.max("ml").alias("last_landed"),
        F.max(F.struct("poll_date", "n", "n_failed")).alias("_last"))
    return per_src.select("source", "last_fetched", "last_landed", F.col("_last.poll_date").alias("last_poll"),
                          F.col("_last.n").cast("bigint").alias("rows_last_poll"),
                          F.col("_last.n_failed").cast("bigint").alias("failed_last_poll"))


def late_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table and poll date: rows, rows landing more than an hour
    after their fetch, and the largest delay in hours."""
    rows = _union([_times(spark, landing_dir, t) for t in LANDING_TABLES])
    delay = T.micros_between("fetched_at", "landed_at")
    return (rows.groupBy("source", R.poll_date().alias("poll_date"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.count_if(delay > F.lit(T.MICROS_PER_HOUR)).cast("bigint").alias("late"),
                     (F.max(delay) / F.lit(float(T.MICROS_PER_HOUR))).alias("max_delay_hours")))


def _paged_ids(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    df = R.parsed(R.landing(spark, landing_dir, table))
    return df.select(F.lit(table).alias("source"), R.poll_date().alias("poll_date"), "page_no",
                     "reported_count",
                     F.when(F.col("_obj"), J.get("_v", "$.id", "bigint")).alias("_id"))


def page_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per paged feed and poll: reported count against pages seen, rows,
    distinct and repeated ids, missing records and a completeness flag."""
    rows = _union([_paged_ids(spark, landing_dir, t) for t in PAGED_TABLES])
    head = rows.groupBy("source", "poll_date").agg(
        F.max("reported_count").alias("reported"), F.count_distinct("page_no").alias("pages_seen"),
        F.count(F.lit(1)).alias("rows"))
    ids = (rows.where(F.col("_id").isNotNull()).groupBy("source", "poll_date", "_id")
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("source", "poll_date")
               .agg(F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("_n") > 1).alias("repeated_ids")))
    out = head.join(ids, ["source", "poll_date"], "left").fillna(0, ["distinct_ids", "repeated_ids"])
    expected = F.when(F.col("reported") > 0, F.ceil(F.col("reported") / F.lit(10))).otherwise(F.lit(0))
    missing = F.greatest(F.col("reported") - F.col("distinct_ids"), F.lit(0))
    return out.select(
        "source", "poll_date", F.col("reported").cast("int"), expected.cast("int").alias("expected_pages"),
        F.col("pages_seen").cast("bigint"), F.col("rows").cast("bigint"), F.col("distinct_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"), missing.cast("bigint").alias("missing"),
        ((F.col("pages_seen") == expected) & (F.col("distinct_ids") == F.col("reported"))).alias("complete"))


def _repeated_key_rows(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """(source, poll_date, key_id, content) for rows whose key repeats on a
    poll date. Keys are counted first -- keyed feeds need no JSON for that --
    and only rows of repeated keys are canonicalised for comparison."""
    df = R.landing(spark, landing_dir, table)
    if table in KEYED_TABLES:
        keyed = df.select(R.poll_date().alias("poll_date"), F.col(KEYED_TABLES[table]).alias("key_id"),
                          "http_status", "body")
    else:
        keyed = (R.parsed(df.select(R.poll_date().alias("poll_date"), "body"))
                   .where("_obj")
                   .select("poll_date", J.get("_v", "$.id", "bigint").alias("key_id"),
                           F.lit(None).cast("int").alias("http_status"), "body"))
    keyed = keyed.where(F.col("key_id").isNotNull())
    repeated = (keyed.groupBy("poll_date", "key_id").agg(F.count(F.lit(1)).alias("_n"))
                     .where(F.col("_n") > 1).select("poll_date", "key_id"))
    rows = keyed.join(repeated, ["poll_date", "key_id"], "left_semi")
    rows = R.parsed(rows)
    if table in KEYED_TABLES:
        rows = rows.where(F.col("_v").isNotNull())
    content = F.to_json(F.struct(F.col("http_status").alias("s"), J.canonical("_v").alias("b")))
    return rows.select(F.lit(table).alias("source"), "poll_date", "key_id", F.sha2(content, 256).alias("_c"))


def duplicate_key_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys seen on more than one row of a feed on one poll date, with the
    number of distinct contents (parsed JSON, plus status for keyed feeds)."""
    rows = _union([_repeated_key_rows(spark, landing_dir, t) for t in
                   ("plan_pages", "plan_details", "discipline_details", "tool_pages")])
    per_content = rows.groupBy("source", "poll_date", "key_id", "_c").agg(F.count(F.lit(1)).alias("_n"))
    return (per_content.groupBy("source", "poll_date", "key_id")
                       .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                            F.count(F.lit(1)).cast("bigint").alias("n_variants"))
                       .where(F.col("n_rows") > 1))


def _quarantine_rows(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    df = R.parsed(R.landing(spark, landing_dir, table))
    keyed = table in KEYED_TABLES
    return df.select(
        F.lit(table).alias("source"), "fetched_at", "landed_at",
        (F.col(KEYED_TABLES[table]) if keyed else F.lit(None).cast("bigint")).alias("key_id"),
        (F.col("http_status") if keyed else F.lit(None).cast("int")).alias("http_status"),
        R.unusable_reason(table).alias("reason")).where(F.col("reason").isNotNull())


DOCUMENT_TABLES = ("plan_pages", "plan_details", "discipline_details", "tool_pages", "plan_descriptions")


def response_quarantine(spark: SparkSession, landing_dir: str, tables: tuple[str, ...] = DOCUMENT_TABLES) -> DataFrame:
    """Unusable landed responses with the first reason that applies:
    http_error, null_body, bad_json or no_key. Usable rows are the others."""
    return _union([_quarantine_rows(spark, landing_dir, t) for t in tables])


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Discipline ids referenced by plans, by-year lists or tools that have no
    usable detail response, with the number of referencing rows."""
    pages = R.plan_pages_parsed(R.landing(spark, landing_dir, "plan_pages"))
    ids = F.array_distinct(F.filter(F.transform(J.elements(J.parse("disc_list"), "$"),
                                                lambda e: F.try_variant_get(e, "$.id", "bigint")),
                                    lambda x: x.isNotNull()))
    from_pages = pages.select(F.explode(ids).alias("discipline_id")).select(
        F.lit("plan_pages").alias("source"), "discipline_id")
    years = R.landing(spark, landing_dir, "year_programs")
    from_years = years.where(F.col("program_id").isNotNull()).select(
        F.lit("year_programs").alias("source"), F.col("program_id").alias("discipline_id"))
    # A tool without an id of its own still refers to its discipline.
    tools = R.parsed(R.landing(spark, landing_dir, "tool_pages")).where("_obj")
    from_tools = tools.select(F.lit("tool_pages").alias("source"),
                              J.get("_v", "$.wp_id", "bigint").alias("discipline_id")).where("discipline_id is not null")
    # Counting per id before the anti-join collapses hot ids map-side.
    refs = (from_pages.unionByName(from_years).unionByName(from_tools)
            .groupBy("source", "discipline_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_refs")))
    known = R.discipline_details_usable(R.landing(spark, landing_dir, "discipline_details"),
                                        with_nested=False).select("discipline_id").distinct()
    return refs.join(known, "discipline_id", "left_anti").select("source", "discipline_id", "n_refs")


def editor_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Editor ids whose personal fields differ between documents."""
    a = R.unit_program_editors(R.landing(spark, landing_dir, "unit_programs"))
    usable = R.discipline_details_usable(R.landing(spark, landing_dir, "discipline_details"), with_nested=False)
    b = (usable.select(F.explode(J.elements(J.parse("editors"), "$")).alias("_ed"))
               .select(*R.editor_fields()))
    tuples = a.unionByName(b).where(F.col("editor_id").isNotNull()).distinct()
    return (tuples.groupBy("editor_id")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n_variants"),
                       F.array_sort(F.collect_set("email")).alias("emails"))
                  .where(F.col("n_variants") > 1))


def discipline_code_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Discipline codes held by more than one current discipline."""
    d = K.build_current_disciplines(R.landing(spark, landing_dir, "discipline_details"))
    return (d.where(F.col("discipline_code").isNotNull()).groupBy("discipline_code")
             .agg(F.count_distinct("wp_id").cast("bigint").alias("n_ids"),
                  F.array_sort(F.collect_set("wp_id")).alias("ids"))
             .where(F.col("n_ids") > 1))


def direction_title_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Directions whose title changed for the same intake year."""
    occ = (K.direction_occurrences(R.landing(spark, landing_dir, "plan_pages"))
            .where(F.col("direction_id").isNotNull() & F.col("selection_year").isNotNull()))
    neg = -T.micros_since_epoch("fetched_at")
    agg = occ.groupBy("direction_id", "selection_year").agg(
        (F.count_distinct("direction_title") + F.max(F.col("direction_title").isNull().cast("int")))
        .cast("bigint").alias("n_titles"),
        F.max(F.struct(neg.alias("_t"), F.col("direction_title"))).alias("_first"),
        F.max(F.struct(F.col("fetched_at"), F.col("direction_title"))).alias("_last"))
    return agg.where(F.col("n_titles") > 1).select(
        "direction_id", "selection_year", "n_titles", F.col("_first.direction_title").alias("first_title"),
        F.col("_last.direction_title").alias("last_title"))


def plan_cross_system_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each current plan compared with its second-system description: intake
    year, training period and programme title."""
    plans = R.current_plans(R.landing(spark, landing_dir, "plan_details")).where(F.col("isu_id").isNotNull())
    descs = S.build_plan_descriptions(R.landing(spark, landing_dir, "plan_descriptions")).select(
        F.col("isu_plan_id").alias("_isu"), F.col("selection_year").alias("_year"),
        F.col("training_period").alias("_period"), F.col("edu_program_name").alias("_title"))
    j = plans.join(descs, plans.isu_id == descs._isu, "left")
    return j.select("plan_id", F.col("isu_id").alias("isu_plan_id"), F.col("_isu").isNotNull().alias("matched"),
                    (F.col("year") == F.col("_year")).alias("year_equal"),
                    (F.col("training_period") == F.col("_period")).alias("period_equal"),
                    (F.col("title") == F.col("_title")).alias("title_equal"))


def faculty_title_variants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed spelling of each faculty's title with its row count and
    share, and whether the faculty dimension chose it (the most frequent
    spelling, ties to the smallest)."""
    units = R.landing(spark, landing_dir, "unit_programs")
    counts = units.groupBy("faculty_id", "faculty_title").agg(F.count(F.lit(1)).alias("n_rows"))
    chosen = K.build_dim_units(units)
    w_total = counts.groupBy("faculty_id").agg(F.sum("n_rows").alias("_total"))
    return (counts.join(w_total, "faculty_id").join(chosen, "faculty_id")
                  .select("faculty_id", "faculty_title", F.col("n_rows").cast("bigint"),
                          (F.col("n_rows") / F.col("_total")).cast("double").alias("share"),
                          (F.col("faculty_title") == F.col("unit_title")).alias("chosen")))


def build_discipline_cross_check(pages: DataFrame, details: DataFrame, descs: DataFrame) -> DataFrame:
    plans = R.current_plans(details).where(F.col("isu_id").isNotNull()).select("plan_id", "isu_id")
    listed = K.build_plan_discipline_links(pages).withColumn("_in_list", F.lit(True))
    blocks = (S.build_plan_blocks(descs).where(F.col("discipline_id").isNotNull())
              .select(F.col("isu_plan_id").alias("isu_id"), "discipline_id").distinct()
              .join(plans, "isu_id").select("plan_id", "discipline_id").withColumn("_in_blocks", F.lit(True)))
    both = listed.join(blocks, ["plan_id", "discipline_id"], "full_outer")
    per = both.groupBy("plan_id").agg(
        F.count_if(F.col("_in_list")).alias("n_listed"), F.count_if(F.col("_in_blocks")).alias("n_in_blocks"),
        F.count_if(F.col("_in_list") & F.col("_in_blocks")).alias("n_both"))
    out = plans.join(per, "plan_id", "left").fillna(0, ["n_listed", "n_in_blocks", "n_both"])
    union = F.col("n_listed") + F.col("n_in_blocks") - F.col("n_both")
    return out.select("plan_id", F.col("isu_id").alias("isu_plan_id"),
                      F.col("n_listed").cast("bigint"), F.col("n_in_blocks").cast("bigint"),
                      F.col("n_both").cast("bigint"),
                      F.try_divide(F.col("n_both").cast("double"), union.cast("double")).alias("jaccard"))


def discipline_cross_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current plan with a second-system id: disciplines in its current plan
    list, in its second-system discipline blocks, in both, and their Jaccard
    similarity (null when both are empty)."""
    return build_discipline_cross_check(R.landing(spark, landing_dir, "plan_pages"),
                                        R.landing(spark, landing_dir, "plan_details"),
                                        R.landing(spark, landing_dir, "plan_descriptions"))
