"""One poll of both planning systems, from the list of plans to seven landing tables.

The plan list names everything else: its plans, their disciplines and their ids in the second system. Each of
these keys is requested once. Answers are first stored aside as a whole, then appended to
their landing table with the time of loading, so a poll that fails midway lands no half table.

Answers come from an API object: ``HttpApi`` asks the systems; ``RecordedApi`` gives the answers that
landing tables recorded, to rehearse a poll or to fill a new landing folder without the systems.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.latest import latest_per_key, rows_at_latest
from ..plans import responses as R
from ..schemas import KEYED_TABLES, LANDING_SCHEMAS, PAGED_TABLES
from ..session import scratch_path
from . import api as fetch
from .landing import read_landing

PAGE_SIZE = 10


class Api(Protocol):
    """Where answers come from; all of them have the columns of their landing table."""

    def pages(self, table: str) -> DataFrame: ...

    def snapshot(self) -> DataFrame: ...

    def by_key(self, table: str, keys: DataFrame) -> DataFrame: ...

    def academic_years(self) -> Sequence[str]: ...

    def by_year(self, keys: DataFrame) -> DataFrame: ...


class HttpApi:
    """Asks the planning systems. ``urls`` has an address or template for each landing table.

    The second system wants a new token for every hundred keys.
    """

    def __init__(self, spark: SparkSession, urls: dict[str, str], years: Sequence[str], token_provider: Callable[[], str],
                 transport: fetch.Transport | None = None, headers: dict | None = None):
        self.spark, self.urls, self.years = spark, urls, years
        self.token_provider, self.transport, self.headers = token_provider, transport, headers

    def pages(self, table: str) -> DataFrame:
        return fetch.fetch_pages(self.spark, self.urls[table], self.transport, PAGE_SIZE, headers=self.headers)

    def snapshot(self) -> DataFrame:
        return fetch.fetch_snapshot(self.spark, self.urls["unit_programs"], self.transport, self.headers)

    def by_key(self, table: str, keys: DataFrame) -> DataFrame:
        if table == "plan_descriptions":
            return fetch.fetch_by_key_batched(keys, KEYED_TABLES[table], self.urls[table], table, self.token_provider,
                                              self.transport)
        return fetch.fetch_by_key(keys, KEYED_TABLES[table], self.urls[table], table, self.transport, headers=self.headers)

    def academic_years(self) -> Sequence[str]:
        return self.years

    def by_year(self, keys: DataFrame) -> DataFrame:
        return fetch.fetch_by_year(keys, self.urls["year_programs"], self.transport, headers=self.headers)


class RecordedApi:
    """Gives the newest answers that a landing folder recorded; rows that differ in landing time only are one."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark, self.landing_dir = spark, landing_dir

    def _rows(self, table: str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, table)

    def _latest_day(self, table: str) -> DataFrame:
        rows = self._rows(table)
        last = rows.agg(F.max(F.to_date("fetched_at"))).first()[0]
        return self._once(rows.where(F.to_date("fetched_at") == F.lit(last)))

    @staticmethod
    def _once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates([c for c in rows.columns if c != "landed_at"])

    def pages(self, table: str) -> DataFrame:
        rows = self._latest_day(table)
        reported = rows.agg(F.max("reported_count")).first()[0] or 0
        return rows.where(F.col("page_no").between(1, fetch.page_count(reported, PAGE_SIZE)))

    def snapshot(self) -> DataFrame:
        return self._latest_day("unit_programs")

    def by_key(self, table: str, keys: DataFrame) -> DataFrame:
        key = KEYED_TABLES[table]
        asked = self._rows(table).join(keys, key, "left_semi")
        return latest_per_key(asked, [key], ["fetched_at"]).select(LANDING_SCHEMAS[table].fieldNames())

    def academic_years(self) -> Sequence[str]:
        return [r[0] for r in self._rows("year_programs").select("academic_year").dropna().distinct().collect()]

    def by_year(self, keys: DataFrame) -> DataFrame:
        asked = self._rows("year_programs").join(keys, ["plan_id", "academic_year"], "left_semi")
        return self._once(rows_at_latest(asked, ["plan_id", "academic_year"], "fetched_at"))


def listed_ids(pages: DataFrame) -> dict[str, DataFrame]:
    """The distinct keys that plan lists name, by the keyed landing table that they are requested for."""
    lists = R.parsed(pages).where("_obj").select(
        J.get("_v", "$.id", "bigint").alias("plan_id"),
        F.transform(J.elements("_v", "$.wp_in_academic_plan"), lambda e: J.get(e, "$.id", "bigint")).alias("disciplines"),
        F.transform(J.elements("_v", "$.academic_plan_in_field_of_study"),
                    lambda e: J.get(e, "$.ap_isu_id", "bigint")).alias("isu_plans"))
    distinct = lambda ids, name: lists.select(ids.alias(name)).dropna().distinct()
    return {"plan_details": distinct(F.col("plan_id"), "plan_id"),
            "discipline_details": distinct(F.explode("disciplines"), "discipline_id"),
            "plan_descriptions": distinct(F.explode("isu_plans"), "isu_plan_id")}


def poll(spark: SparkSession, api: Api, landing_dir: str, earlier_pages: DataFrame | None = None) -> DataFrame:
    """Land one poll and return a row for each request: source, key_id, academic_year and landed_rows.

    Plans of ``earlier_pages`` (plan lists of former polls) are requested too, also when they are no longer listed.
    """
    aside = scratch_path(spark, "poll")
    year, none = F.lit(None).cast("string").alias("academic_year"), F.lit(None).cast("bigint")
    report = []

    def landed(answers: DataFrame, table: str) -> DataFrame:
        """Store the answers aside, then land them."""
        path = f"{aside}/{table}"
        answers.write.parquet(path)
        stored = spark.read.schema(LANDING_SCHEMAS[table]).parquet(path)
        fetch.land(stored.withColumn("landed_at", F.lit(fetch.utc_now()).cast("timestamp_ntz")), landing_dir, table)
        return stored

    def answered(table: str, requests: DataFrame, rows: DataFrame, keys: list[str]) -> None:
        """Report how many rows each request got."""
        found = requests.join(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("landed_rows")), keys, "left")
        report.append(found.select(F.lit(table).alias("source"), F.col(keys[0]).cast("bigint").alias("key_id"),
                                   "academic_year" if len(keys) > 1 else year,
                                   F.coalesce("landed_rows", F.lit(0).cast("bigint")).alias("landed_rows")))

    for table in PAGED_TABLES:
        rows = landed(api.pages(table), table)
        last = fetch.page_count(rows.agg(F.max("reported_count")).first()[0] or 0, PAGE_SIZE)
        answered(table, spark.range(1, last + 1).select(F.col("id").cast("int").alias("page_no")), rows, ["page_no"])
    units = landed(api.snapshot(), "unit_programs")
    report.append(units.agg(F.count(F.lit(1)).alias("landed_rows")).select(
        F.lit("unit_programs").alias("source"), none.alias("key_id"), year, "landed_rows"))

    pages = spark.read.schema(LANDING_SCHEMAS["plan_pages"]).parquet(f"{aside}/plan_pages")
    ids = listed_ids(pages if earlier_pages is None else pages.unionByName(earlier_pages))
    for table, keys in ids.items():
        # Stored, so that what is asked for is exactly what the report lists.
        keys.write.parquet(f"{aside}/{table}-keys")
        ids[table] = keys = spark.read.schema(keys.schema).parquet(f"{aside}/{table}-keys")
        answered(table, keys, landed(api.by_key(table, keys), table), keys.columns)
    years = F.lit(list(api.academic_years())).cast("array<string>")
    plan_years = ids["plan_details"].select("plan_id", F.explode(years).alias("academic_year"))
    answered("year_programs", plan_years, landed(api.by_year(plan_years), "year_programs"), ["plan_id", "academic_year"])
    return reduce(DataFrame.unionByName, report)


def land_poll(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """Rehearse a poll: land the newest recorded answers in ``target`` (a new folder by default) and report the requests."""
    target = target or scratch_path(spark, "landing")
    return poll(spark, RecordedApi(spark, landing_dir), target, read_landing(spark, landing_dir, "plan_pages"))
