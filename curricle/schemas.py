"""Declared schemas of the landing tables.

Every landing row is one API response (keyed feeds) or one listed record
(paged feeds). Nested content stays JSON text until it is parsed once with
``try_parse_json``; nothing is inferred from the data.
"""

from pyspark.sql import types as T

_TIMES = [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]

LANDING_SCHEMAS: dict[str, T.StructType] = {
    # paged list of plans, one row per listed record
    "plan_pages": T.StructType(_TIMES + [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("reported_count", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # keyed plan detail, one row per request
    "plan_details": T.StructType(_TIMES + [
        T.StructField("plan_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # keyed discipline detail with markup, one row per request
    "discipline_details": T.StructType(_TIMES + [
        T.StructField("discipline_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # faculty snapshot, one row per faculty and discipline document
    "unit_programs": T.StructType(_TIMES + [
        T.StructField("faculty_id", T.LongType()),
        T.StructField("faculty_title", T.StringType()),
        T.StructField("program", T.StringType()),
    ]),
    # disciplines of a plan in one academic year, one row per listed discipline
    "year_programs": T.StructType(_TIMES + [
        T.StructField("plan_id", T.LongType()),
        T.StructField("isu_plan_id", T.LongType()),
        T.StructField("plan_title", T.StringType()),
        T.StructField("academic_year", T.StringType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("program", T.StringType()),
    ]),
    # paged list of evaluation tools
    "tool_pages": T.StructType(_TIMES + [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("reported_count", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # plans of the second planning system, keyed by its id
    "plan_descriptions": T.StructType(_TIMES + [
        T.StructField("isu_plan_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
}

LANDING_TABLES = list(LANDING_SCHEMAS)

# disciplines of a plan in every academic year of its study; landed apart from the regular polls
LANDING_SCHEMAS["study_year_programs"] = LANDING_SCHEMAS["year_programs"]

# Keyed feeds: the requested key column of each.
KEYED_TABLES = {
    "plan_details": "plan_id",
    "discipline_details": "discipline_id",
    "plan_descriptions": "isu_plan_id",
}

# Paged feeds: listed records, no request key.
PAGED_TABLES = ("plan_pages", "tool_pages")

# Column holding the JSON document of each landing table.
DOCUMENT_COLUMN = {
    "plan_pages": "body",
    "plan_details": "body",
    "discipline_details": "body",
    "tool_pages": "body",
    "plan_descriptions": "body",
    "unit_programs": "program",
    "year_programs": "program",
}
