"""One document per plan for students and staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.joins import join_spread
from ..operators.latest import latest_per_key
from . import analysis as A
from . import responses as R
from . import staging as S


def json_object(**fields: Column) -> Column:
    """JSON text of an object from its fields' JSON texts; a missing one is null."""
    parts = [F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null"))) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def json_list(texts: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))


def json_value(column: str) -> Column:
    """JSON text of a plain column."""
    return J.canonical(F.col(column).cast("variant"))


def in_order(key: str, text: Column) -> Column:
    """Collects texts ascending by a key."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), text.alias("t")))), lambda x: x["t"])


def build_handbook(details: DataFrame, study_years: DataFrame, disc_details: DataFrame, tools: DataFrame) -> DataFrame:
    """Texts are put together from the inside out: tools, disciplines, years, plans. A
    discipline's part that is the same in all plans is made once."""
    first = "$.academic_plan_in_field_of_study[0]"
    plans = (R.parsed(details).where((F.col("http_status") == R.OK) & F.col("_obj"))
             .select("plan_id", "fetched_at", "body", *[J.text_at("_v", f"{first}.{k}").alias(k) for k in ("title", "year", "qualification")]))
    plans = latest_per_key(plans, ["plan_id"], ["fetched_at", "body"])

    tool = json_object(type=json_value("tool_type"), name=json_value("name"), min=json_value("min_points"),
                       max=json_value("max_points"), semester=json_value("semester"))
    tools = S.build_evaluation_tools(tools).groupBy("discipline_id").agg(json_list(in_order("tool_id", tool)).alias("tools"))
    outcomes = F.transform(J.elements(J.parse("outcomes"), "$"), lambda e: F.coalesce(J.text_at(e, "$.name"), F.lit("null")))
    known = (R.latest_disciplines(disc_details)
             .select("discipline_id", json_value("description").alias("description"), json_list(outcomes).alias("outcomes"))
             .join(tools, "discipline_id", "full"))

    latest = A.latest_listings(study_years)
    listed = R.parsed(A.listed_disciplines(latest), "program").select(
        "plan_id", "academic_year", F.col("program_id").alias("discipline_id"),
        *[J.text_at("_v", f"$.{k}").alias(k) for k in ("title", "semesters", "credits")])
    discipline = json_object(id=json_value("discipline_id"), title=F.col("title"), semesters=F.col("semesters"),
                             credits=F.col("credits"), description=F.col("description"), outcomes=F.col("outcomes"),
                             tools=F.coalesce("tools", F.lit("[]")))
    full = (join_spread(listed, known, "discipline_id", "plan_id", "left").groupBy("plan_id", "academic_year")
            .agg(json_list(in_order("discipline_id", discipline)).alias("disciplines")))
    year = json_object(academic_year=json_value("academic_year"), disciplines=F.coalesce("disciplines", F.lit("[]")))
    years = (latest.select("plan_id", "academic_year").distinct().join(full, ["plan_id", "academic_year"], "left")
             .groupBy("plan_id").agg(json_list(in_order("academic_year", year)).alias("years")))
    document = json_object(title=F.col("title"), year=F.col("year"), qualification=F.col("qualification"),
                           years=F.coalesce("years", F.lit("[]")))
    return plans.join(years, "plan_id", "left").select("plan_id", document.alias("document"))


def programme_handbook(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current plan a JSON document: its study years with their disciplines, credits, semesters,
    descriptions, outcomes and evaluation tools."""
    return build_handbook(*(R.landing(spark, landing_dir, t) for t in
                            ("plan_details", "study_year_programs", "discipline_details", "tool_pages")))
