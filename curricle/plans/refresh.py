"""One day's chain, in dependency order, written to a warehouse folder.

1. land: a poll, if asked for. Then plan lists, plan details and discipline details are captured: only rows that landed since the
   last run are read and parsed, and their change histories grow by them. Unusable responses go to the
   quarantine table.
2. stage: captured histories are published; snapshot tables are replaced as a
   whole; second-system plans are upserted.
3. core and dimensions: tables are replaced. Those with a key are written, checked for duplicate
   keys, and only then take the old one's place.
4. marts and KPIs are computed from the stored core tables and replaced.

The result lists every table written with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import dim_levels, dim_states
from ..operators.tables import append, append_new, duplicate_keys, refresh, table_exists, upsert
from ..session import scratch_path, stored_meanwhile
from ..sources import polling
from ..streaming import change_capture as C
from . import analysis as A
from . import core as K
from . import kpis as P
from . import marts as M
from . import monitoring as Q
from . import responses as R
from . import staging as S

LANDING = ("plan_pages", "plan_details", "discipline_details", "unit_programs", "year_programs", "tool_pages",
           "plan_descriptions")


class DuplicateKeyError(ValueError):
    pass


def _checked(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Fail when a table that must be unique on ``keys`` is not."""
    dups = duplicate_keys(df, keys)
    if not dups.isEmpty():
        raise DuplicateKeyError(f"{name}: duplicate keys {keys}, e.g. {dups.limit(5).collect()}")
    return df


# Declared text limits of the dimensions (characters): faculty titles 100;
# editor names, login and email 50; staff number 6.
DIMENSION_LIMITS = {
    "units": {"unit_title": 100},
    "editors": {"username": 50, "first_name": 50, "last_name": 50, "email": 50, "isu_number": 6},
}


def conformance_report(units: DataFrame, editors: DataFrame) -> DataFrame:
    """Dimension rows breaking a declared type or text limit, with the reason.

    Rows are reported, not dropped, so downstream counts do not change.
    """
    from pyspark.sql import types as T
    from ..operators.tables import conform
    checks = [
        ("units", units, "faculty_id", T.StructType([T.StructField("faculty_id", T.LongType()),
                                                     T.StructField("unit_title", T.StringType())])),
        ("editors", editors, "editor_id", T.StructType([T.StructField(c, T.LongType() if c == "editor_id"
                                                                      else T.StringType())
                                                        for c in ["editor_id", "username", "first_name",
                                                                  "last_name", "email", "isu_number"]])),
    ]
    frames = []
    for name, df, key, schema in checks:
        _, rejected = conform(df, schema, DIMENSION_LIMITS[name])
        frames.append(rejected.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_id"),
                                      "reason"))
    return frames[0].unionByName(frames[1])


class Warehouse:
    """Writes tables under ``root/<layer>/<name>`` and logs what was written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log: list[tuple[str, str, str, int]] = []

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(self, layer: str, name: str, df: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """Replace a table and return it read back from storage."""
        if keys:
            # Computed once, into a new folder; the old table stays until the new one is checked.
            with stored_meanwhile(df, name) as written:
                refresh(_checked(written, keys, name), self.path(layer, name))
        else:
            refresh(df, self.path(layer, name))
        stored = self.spark.read.parquet(self.path(layer, name))
        self.log.append((layer, name, "replace", stored.count()))
        return stored

    def add_new(self, layer: str, name: str, df: DataFrame, keys: list[str]) -> None:
        self.log.append((layer, name, "append_new", append_new(self.spark, df, self.path(layer, name), keys)))


def run_daily_refresh(spark: SparkSession, landing_dir: str, warehouse: str,
                      academic_year: str | None = None, api: polling.Api | None = None) -> DataFrame:
    """Run the chain and return (layer, table_name, mode, rows) for every table written.

    With an ``api``, a poll is landed first; else the chain takes what has landed by other means.

    By-year listings are staged for every year; reports of one year cover
    ``academic_year`` and its intake, by default the latest year landed.
    """
    if api:
        polling.poll(spark, api, landing_dir)
    W = Warehouse(spark, warehouse)
    L = {t: R.landing(spark, landing_dir, t) for t in LANDING}

    academic_year = academic_year or L["year_programs"].agg(F.max("academic_year")).first()[0] or "2023/2024"
    intake = int(academic_year[:4])

    # 1. land: take in what is new
    store = f"{W.root}/captured"
    C.capture_landed(spark, landing_dir, store)
    W.replace("landing", "quarantine", Q.response_quarantine(spark, landing_dir, ("tool_pages", "plan_descriptions"))
              .unionByName(C.captured_quarantine(spark, store)))
    details = C.read_records(spark, store, "plan_details")
    disc_usable = C.read_records(spark, store, "discipline_details")
    pages = C.read_objects(spark, store, "plan_pages")
    records = C.read_records(spark, store, "plan_pages")
    elements = W.replace("typed", "plan_descriptions", R.plan_description_elements(L["plan_descriptions"]))

    # 2. stage
    for table, name, key in (("plan_pages", "plan_disciplines", "plan_id"), ("plan_details", "plan_details", "plan_id"),
                             ("discipline_details", "discipline_markup", "discipline_id")):
        W.replace("stg", name, C.captured_history(spark, store, table, name), [key, "update_ts"])
    W.add_new("stg", "year_disciplines_history", S.build_year_listing_history(L["year_programs"]),
              ["plan_id", "academic_year", "first_seen"])
    W.replace("stg", "year_disciplines", S.build_year_disciplines(L["year_programs"]))
    W.replace("stg", "unit_disciplines", S.build_unit_disciplines(L["unit_programs"]),
              ["faculty_id", "discipline_id"])
    latest_disc = W.replace("typed", "latest_disciplines", R.latest_disciplines_from(disc_usable))
    disc_detail = W.replace("stg", "discipline_details", S.discipline_details_from(latest_disc), ["discipline_id"])
    tools = W.replace("stg", "evaluation_tools", S.build_evaluation_tools(L["tool_pages"]), ["tool_id"])
    descs = S.plan_descriptions_from(S.latest_descriptions_from(elements))
    desc_path = W.path("stg", "plan_descriptions")
    if table_exists(spark, desc_path):
        # Parquet can't be rewritten while it is read; tables with keys are computed into a new folder first.
        descs = upsert(spark.read.parquet(desc_path), descs, ["isu_plan_id"], ["update_ts"])
    W.replace("stg", "plan_descriptions", descs, ["isu_plan_id"])
    W.replace("stg", "plan_blocks", S.plan_blocks_from(S.latest_descriptions_from(elements)))

    # 3. core and dimensions
    W.replace("dds", "plan_history", C.captured_history(spark, store, "plan_details", "plan_history"), ["plan_id", "update_ts"])
    # A late row can take a version away, so the whole history takes the old one's place.
    W.replace("dds", "discipline_history", K.discipline_history_from(records), ["discipline_id", "direction_id", "update_ts"])
    W.add_new("dds", "discipline_first_seen", K.scd0_from(records), ["discipline_id", "direction_id"])
    units = W.replace("dds", "units", K.build_dim_units(L["unit_programs"]), ["faculty_id"])
    editors = W.replace("dds", "editors", K.build_dim_editors(L["unit_programs"]), ["editor_id"])
    W.replace("dds", "conformance", conformance_report(units, editors))
    W.replace("dds", "directions", K.dim_directions_from(pages), ["direction_id", "selection_year"])
    W.replace("dds", "plans", K.dim_plans_from(S.latest_descriptions_from(elements), units), ["isu_plan_id"])
    W.replace("dds", "states", dim_states(spark), ["code"])
    W.replace("dds", "levels", dim_levels(spark), ["level_id"])
    plans = W.replace("dds", "current_plans", R.current_plans_from(details), ["plan_id"])
    discs = W.replace("dds", "current_disciplines", K.current_disciplines_from(latest_disc), ["wp_id"])
    markup = W.replace("dds", "markup", K.markup_from(latest_disc), ["discipline_id"])
    links = W.replace("dds", "plan_discipline_links", K.links_from(records), ["plan_id", "discipline_id"])
    ed_links = W.replace("dds", "discipline_editor_links", K.editor_links_from(latest_disc),
                         ["discipline_id", "editor_id"])

    # 4. marts and KPIs, from stored core tables
    W.replace("cdm", "plan_statuses", M.plan_statuses_from(plans, links, discs))
    W.replace("cdm", "discipline_statuses", M.discipline_statuses_from(discs, units, ed_links))
    W.replace("cdm", "office_report", M.office_report_from(plans, links, discs, markup, units, ed_links, intake - 1,
                                                           M.DEFAULT_LINK_PREFIX))
    W.replace("cdm", "evaluation_tools", M.evaluation_tools_mart_from(plans, links, tools, discs, units))
    W.replace("cdm", "disciplines_by_year", M.disciplines_by_year_from(L["year_programs"], disc_detail,
                                                                       academic_year))
    W.replace("cdm", "editor_workload", M.editor_workload_from(ed_links, discs, editors))
    W.replace("cdm", "faculty_status_counts", M.faculty_status_counts_from(discs, units))
    W.replace("cdm", "tool_coverage", M.tool_coverage_from(tools, discs))
    W.replace("cdm", "kpi_approved_plans", P.approved_plans_from(plans, intake))
    W.replace("cdm", "kpi_wrong_workload", P.wrong_workload_from(plans, intake))
    W.replace("cdm", "kpi_missing_markup", P.missing_markup_from(plans, links, markup, intake))
    W.replace("cdm", "kpi_annotation_trend", P.annotation_trend_from(pages, L["plan_pages"]))
    W.replace("cdm", "kpi_approval_trend", P.approval_trend_from(pages, L["plan_pages"]))
    W.replace("cdm", "kpi_sliced", P.sliced_from(plans, discs, units, links, L["year_programs"]))
    W.replace("cdm", "academic_year_load", A.build_academic_year_load(L["year_programs"]))

    return spark.createDataFrame(W.log, "layer string, table_name string, mode string, rows bigint")


def daily_refresh(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run one day's chain from a landing folder into ``warehouse`` (a new
    folder under the shared checkpoint folder when not given)."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    return run_daily_refresh(spark, landing_dir, warehouse).withColumn("warehouse", F.lit(warehouse))
