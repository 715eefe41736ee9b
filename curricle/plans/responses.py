"""Typed views of landed responses.

Each landing row's JSON is parsed once (VARIANT); the fields jobs need are read
with typed, per-field casts, and nested lists are kept as canonical JSON text so
they can be compared, grouped and shuffled (VARIANT itself is not orderable).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..schemas import KEYED_TABLES
from ..sources.landing import read_landing

OK = 200


def landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    return read_landing(spark, landing_dir, table)


def parsed(df: DataFrame, text: str = "body") -> DataFrame:
    """Adds the parsed document ``_v`` and the object flag ``_obj``.

    A text counts only if it parses completely. The document is produced by
    one-row generators: predicates on generator output are not pushed below it,
    so each text is parsed exactly once even when later filters and projections
    read the parsed value many times.
    """
    listed = df.select("*", F.inline(F.array(F.struct(J.in_list(text).alias("_listed")))))
    once = listed.select(*df.columns, F.inline(F.array(F.struct(J.only_document("_listed").alias("_v")))))
    return once.withColumn("_obj", J.is_object("_v"))


def poll_date(col: str = "fetched_at") -> Column:
    return F.to_date(F.col(col))


def unusable_reason(table: str) -> Column:
    """Why a parsed landing row can't be used: http_error, null_body, bad_json or no_key; null if it can."""
    if table == "plan_descriptions":
        no_key = F.coalesce(F.size(J.elements("_v", "$.result")), F.lit(0)) <= 0
    else:
        key = J.sub("_v", "$.id")
        no_key = key.isNull() | F.is_variant_null(key)
    reason = F.when(F.col("body").isNull(), F.lit("null_body"))
    if table in KEYED_TABLES:
        reason = F.when(F.col("http_status") != OK, F.lit("http_error")).when(F.col("body").isNull(), F.lit("null_body"))
    return reason.when(~F.col("_obj"), F.lit("bad_json")).when(no_key, F.lit("no_key"))


# ---------------------------------------------------------------- plan list

def plan_list_fields() -> list[Column]:
    return [
        J.get("_v", "$.id", "bigint").alias("plan_id"),
        J.text_at("_v", "$.academic_plan_in_field_of_study").alias("dir_list"),
        J.text_at("_v", "$.wp_in_academic_plan").alias("disc_list"),
    ]


def plan_pages_parsed(pages: DataFrame) -> DataFrame:
    """plan_pages rows whose body parses as a JSON object (id may be null)."""
    p = parsed(pages).where("_obj")
    return p.select("fetched_at", "landed_at", "page_no", "reported_count", "body", *plan_list_fields())


def with_plan_lists(df: DataFrame) -> DataFrame:
    """Adds the direction and discipline lists of a plan list ``body`` as canonical JSON text."""
    return (parsed(df)
            .withColumn("dir_list", J.text_at("_v", "$.academic_plan_in_field_of_study"))
            .withColumn("disc_list", J.text_at("_v", "$.wp_in_academic_plan"))
            .drop("_v", "_obj"))


def plan_records(pages: DataFrame) -> DataFrame:
    """Parsed plan list records with a non-null plan id."""
    return plan_pages_parsed(pages).where(F.col("plan_id").isNotNull())


def discipline_elements(list_text: str = "disc_list", outer: bool = False) -> Column:
    """posexplode of a discipline list held as canonical JSON text."""
    arr = J.elements(J.parse(list_text), "$")
    return (F.posexplode_outer(arr) if outer else F.posexplode(arr)).alias("_pos", "_e")


def discipline_fields(prefix: str = "") -> list[Column]:
    e = "_e"
    return [
        J.get(e, "$.id", "bigint").alias(prefix + "discipline_id"),
        J.scalar_text(e, "$.discipline_code").alias(prefix + "discipline_code_text"),
        J.get(e, "$.title", "string").alias(prefix + "title"),
        J.get(e, "$.description", "string").alias(prefix + "description"),
        J.get(e, "$.status", "string").alias(prefix + "status"),
    ]


def direction_fields() -> list[Column]:
    e = "_d"
    return [
        J.get(e, "$.id", "bigint").alias("direction_id"),
        J.get(e, "$.ap_isu_id", "bigint").alias("direction_isu_id"),
        J.get(e, "$.year", "int").alias("selection_year"),
        J.get(e, "$.title", "string").alias("direction_title"),
    ]


def direction_elements(list_text: str = "dir_list") -> Column:
    return F.posexplode(J.elements(J.parse(list_text), "$")).alias("_dpos", "_d")


# ---------------------------------------------------------------- plan detail

def plan_detail_fields() -> list[Column]:
    first = "$.academic_plan_in_field_of_study[0]"
    return [
        J.get("_v", "$.ap_isu_id", "bigint").alias("isu_id"),
        J.get("_v", "$.on_check", "string").alias("status"),
        J.integral_int(J.scalar_text("_v", "$.laboriousness")).alias("labor"),
        J.text_at("_v", "$.academic_plan_in_field_of_study").alias("dir_list"),
        J.get("_v", first + ".year", "int").alias("year"),
        J.get("_v", first + ".qualification", "string").alias("qualification"),
        J.get("_v", first + ".title", "string").alias("title"),
        J.get("_v", first + ".training_period", "int").alias("training_period"),
        J.get("_v", first + ".structural_unit", "string").alias("structural_unit"),
    ]


def plan_details_usable(details: DataFrame) -> DataFrame:
    """plan_details responses with status 200 and an object body, typed."""
    p = parsed(details).where((F.col("http_status") == OK) & F.col("_obj"))
    return p.select("plan_id", "fetched_at", "landed_at", "body", *plan_detail_fields())


def current_plans(details: DataFrame) -> DataFrame:
    """Per requested plan_id, the usable response with the greatest fetched_at
    (ties: greatest body text)."""
    return current_plans_from(plan_details_usable(details))


def current_plans_from(usable: DataFrame) -> DataFrame:
    """``current_plans`` over already typed usable plan detail responses."""
    from ..operators.latest import latest_per_key
    return latest_per_key(usable.drop("landed_at"), ["plan_id"], ["fetched_at", "body"]).drop("body")


# ---------------------------------------------------------------- discipline detail

def discipline_details_usable(details: DataFrame, with_nested: bool = True) -> DataFrame:
    """discipline_details responses with status 200 and an object body, typed."""
    p = parsed(details).where((F.col("http_status") == OK) & F.col("_obj"))
    return _discipline_typed(p, with_nested)


def discipline_detail_fields(with_nested: bool = True) -> list[Column]:
    cols = [
        J.scalar_text("_v", "$.discipline_code").alias("discipline_code_text"),
        J.get("_v", "$.title", "string").alias("title"),
        J.get("_v", "$.description", "string").alias("description"),
        J.get("_v", "$.expertise_status", "string").alias("expertise_status"),
        J.get("_v", "$.structural_unit.id", "bigint").alias("unit_id"),
        J.get("_v", "$.structural_unit.title", "string").alias("unit_title"),
        J.text_at("_v", "$.prerequisites").alias("prerequisites"),
        J.text_at("_v", "$.outcomes").alias("outcomes"),
        J.text_at("_v", "$.editors").alias("editors"),
    ]
    if with_nested:
        cols += [
            J.text_at("_v", "$.discipline_sections").alias("discipline_sections"),
            J.text_at("_v", "$.bibliographic_reference").alias("bibliographic_reference"),
            J.text_at("_v", "$.certification_evaluation_tools").alias("certification_evaluation_tools"),
        ]
    return cols


def _discipline_typed(p: DataFrame, with_nested: bool) -> DataFrame:
    return p.select("discipline_id", "fetched_at", "body", *discipline_detail_fields(with_nested))


def latest_disciplines(details: DataFrame, with_nested: bool = False) -> DataFrame:
    """Per requested discipline_id, its latest usable response (ties: body text).

    The winner is chosen on (fetch time, body) alone; typed fields and nested
    JSON texts are then extracted from the winners only.
    """
    from ..operators.latest import latest_per_key
    ok = (parsed(details).where((F.col("http_status") == OK) & F.col("_obj"))
          .select("discipline_id", "fetched_at", "body"))
    winners = latest_per_key(ok, ["discipline_id"], ["fetched_at", "body"], [])
    return _discipline_typed(parsed(winners), with_nested).drop("body")


def latest_disciplines_from(usable: DataFrame) -> DataFrame:
    """``latest_disciplines`` over already typed usable discipline responses."""
    from ..operators.latest import latest_per_key
    return latest_per_key(usable, ["discipline_id"], ["fetched_at", "body"]).drop("body")


def editor_fields(e: str = "_ed") -> list[Column]:
    return [
        J.get(e, "$.id", "bigint").alias("editor_id"),
        J.get(e, "$.username", "string").alias("username"),
        J.get(e, "$.first_name", "string").alias("first_name"),
        J.get(e, "$.last_name", "string").alias("last_name"),
        J.get(e, "$.email", "string").alias("email"),
        J.get(e, "$.isu_number", "string").alias("isu_number"),
    ]


# ---------------------------------------------------------------- faculties

def unit_programs_parsed(units: DataFrame) -> DataFrame:
    """unit_programs rows whose program is an object with a non-null id."""
    p = parsed(units, "program").where("_obj")
    return (p.select(
        "fetched_at", "landed_at", "faculty_id", "faculty_title", "program",
        J.get("_v", "$.id", "bigint").alias("discipline_id"),
        J.scalar_text("_v", "$.discipline_code").alias("discipline_code_text"),
        J.get("_v", "$.title", "string").alias("title"),
        J.text_at("_v", "$.editors").alias("editors"),
    ).where(F.col("discipline_id").isNotNull()))


def unit_program_editors(units: DataFrame) -> DataFrame:
    """Every editor element of every parsed faculty program document."""
    p = parsed(units, "program").where("_obj")
    return (p.select(F.explode(J.elements("_v", "$.editors")).alias("_ed"))
             .select(*editor_fields()))


# ---------------------------------------------------------------- by-year listings

def year_programs_typed(years: DataFrame) -> DataFrame:
    p = parsed(years, "program")
    return p.select(
        "fetched_at", "landed_at", "plan_id", "isu_plan_id", "plan_title", "academic_year",
        "program_id", "program",
        J.digits_to_long(J.scalar_text("_v", "$.discipline_code")).alias("discipline_code"),
        J.integral_int(J.scalar_text("_v", "$.credits")).alias("credits"),
    )


# ---------------------------------------------------------------- tools

def tool_records(tools: DataFrame) -> DataFrame:
    """tool_pages rows whose body is an object with a non-null id, typed."""
    p = parsed(tools).where("_obj")
    return (p.select(
        "fetched_at", "landed_at", "page_no", "reported_count", "body",
        J.get("_v", "$.id", "bigint").alias("tool_id"),
        J.get("_v", "$.type", "string").alias("tool_type"),
        J.get("_v", "$.name", "string").alias("name"),
        J.get("_v", "$.wp_id", "bigint").alias("discipline_id"),
        J.integral_int(J.scalar_text("_v", "$.min")).alias("min_points"),
        J.integral_int(J.scalar_text("_v", "$.max")).alias("max_points"),
        J.integral_int(J.scalar_text("_v", "$.semester")).alias("semester"),
    ).where(F.col("tool_id").isNotNull()))


# ---------------------------------------------------------------- second system

def plan_description_elements(descs: DataFrame) -> DataFrame:
    """Plan elements of usable plan_descriptions responses (status 200, object
    body with a non-empty result array), one row per element."""
    p = parsed(descs).where((F.col("http_status") == OK) & F.col("_obj"))
    p = p.withColumn("_res", J.elements("_v", "$.result")).where(F.size("_res") > 0)
    e = p.select("fetched_at", "body", F.explode("_res").alias("_p"))
    return e.select(
        "fetched_at", "body",
        J.get("_p", "$.id", "bigint").alias("isu_plan_id"),
        J.get("_p", "$.direction_code", "string").alias("direction_code"),
        J.get("_p", "$.edu_program_id", "bigint").alias("edu_program_id"),
        J.get("_p", "$.edu_program_name", "string").alias("edu_program_name"),
        J.get("_p", "$.faculty_name", "string").alias("faculty_name"),
        J.integral_int(J.scalar_text("_p", "$.training_period")).alias("training_period"),
        J.digits_to_int(J.scalar_text("_p", "$.selection_year")).alias("selection_year"),
        J.text_at("_p", "$.disciplines_blocks").alias("disciplines_blocks"),
    ).where(F.col("isu_plan_id").isNotNull())
