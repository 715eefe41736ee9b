"""Landed responses as a whole: how their structure changes, and copies without personal data.

JSON of any depth is walked in Python, one document at a time; Spark parses, deals and counts.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..schemas import DOCUMENT_COLUMN, KEYED_TABLES
from ..session import scratch_path
from . import responses as R

# ------------------------------------------------------------------ structure

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def json_paths(document: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value inside an object that is not null."""
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        inner = value.items() if isinstance(value, dict) else (("[]", v) for v in value)
        for name, v in inner:
            if v is None:
                continue
            own = path + name if name == "[]" and isinstance(value, list) else f"{path}.{name}" if path else name
            yield own, TYPES[type(v)]
            if isinstance(v, (dict, list)):
                todo.append((own, v))


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each day's paths and types. A row without a path tells that the day has input."""
    counts: Counter = Counter()
    for batch in batches:
        for day, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[day, None, None] += 1
            counts.update((day, *found) for found in json_paths(json.loads(text.as_py())))
    days, paths, types = zip(*counts) if counts else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(days, pa.date32()), pa.array([p and encodable(p) for p in paths], pa.string()), pa.array(types, pa.string()),
                                      pa.array(list(counts.values()), pa.int64())], names=["poll_date", "path", "json_type", "n_values"])


def structure_counts(landed: DataFrame, column: str) -> DataFrame:
    """Numbers of values per poll date, path and type in the complete JSON objects of a table."""
    ok = F.col("_obj") & (F.col("http_status") == R.OK if "http_status" in landed.columns else F.lit(True))
    found = R.parsed(landed, column).where(ok).select(R.poll_date().alias("poll_date"), column)
    return (found.mapInArrow(count_paths, "poll_date date, path string, json_type string, n_values long")
            .groupBy("poll_date", "path", "json_type").agg(F.sum("n_values").alias("n_values")))


def structure_changes(counts: DataFrame) -> DataFrame:
    """What stands on only one of two consecutive poll dates of a source."""
    by_date = Window.partitionBy("source").orderBy("poll_date")
    days = (counts.select("source", "poll_date").distinct().withColumn("previous", F.lag("poll_date").over(by_date))
            .withColumn("next", F.lead("poll_date").over(by_date)))
    seen = counts.where("path is not null").join(days, ["source", "poll_date"])
    columns = ["path", "json_type", "n_values"]
    now = seen.where("previous is not null").select("source", "poll_date", *columns, F.lit("appeared").alias("change"))
    before = seen.where("next is not null").select("source", F.col("next").alias("poll_date"), *columns,
                                                   F.lit("disappeared").alias("change"))
    return (now.unionByName(before).groupBy("source", "poll_date", "path", "json_type")
            .agg(F.count(F.lit(1)).alias("_dates"), F.max("change").alias("change"), F.max("n_values").alias("n_values"))
            .where("_dates = 1").select("source", "poll_date", "path", "json_type", "change", "n_values"))


def feed_schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fields of the landed JSON that appeared, vanished or changed their type from one poll to the next."""
    tables = [*DOCUMENT_COLUMN, "study_year_programs"]
    counts = [structure_counts(R.landing(spark, landing_dir, t), DOCUMENT_COLUMN.get(t, "program")).withColumn("source", F.lit(t))
              for t in tables]
    # Stored, for the dates and their neighbours are read from the same counts.
    path = scratch_path(spark, "structure")
    reduce(DataFrame.unionByName, counts).write.parquet(path)
    return structure_changes(spark.read.parquet(path))


# ------------------------------------------------------------------ personal data

PEOPLE = "editors"
STAFF_TABLES = {"plan_details": "plan_id", "discipline_details": "discipline_id", "unit_programs": "faculty_id"}
# Documents can be long, so few of them are held as Python text at a time.
ROWS_AT_ONCE = 100


class Number(str):
    """A JSON number with all its digits."""


def encodable(text: str) -> str:
    """JSON text or a field name with halves of character pairs, which UTF-8 lacks, as escapes."""
    return text if text.isascii() else text.encode("utf-8", "backslashreplace").decode()


def written(value: object) -> str:
    """JSON text of a parsed value."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


class Pseudonyms:
    """A secret permutation of all 64-bit numbers: four rounds that mix one half into the other."""

    def __init__(self, secret: str):
        self.secret = secret.encode()
        self.of = lru_cache(50_000)(self.permuted)

    def permuted(self, number: int) -> int:
        left, right = number >> 32 & 0xFFFFFFFF, number & 0xFFFFFFFF
        for turn in range(4):
            digest = hmac.digest(self.secret, bytes([turn]) + right.to_bytes(4, "big"), hashlib.sha256)
            left, right = right, left ^ int.from_bytes(digest[:4], "big")
        both = left << 32 | right
        return both - (1 << 64) if both >> 63 else both

    def person(self, fields: object) -> dict | None:
        """The pseudonym of a person and their other fields, emptied."""
        if not isinstance(fields, dict):
            return None
        own = fields.get("id")
        if own is not None:
            own = Number(self.of(int(own)) if isinstance(own, Number) and own.removeprefix("-").isdigit() else self.of_text(written(own)))
        return {k: own if k == "id" else None for k in fields}

    def of_text(self, text: str) -> int:
        """For ids that are no whole numbers."""
        return int.from_bytes(hmac.digest(self.secret, b"text" + text.encode("utf-8", "backslashreplace"), hashlib.sha256)[:8], "big", signed=True)

    def replace(self, value: object) -> object:
        """The value with all people in it replaced."""
        if isinstance(value, dict):
            return {k: [self.person(p) for p in v] if k == PEOPLE and isinstance(v, list) else self.replace(v)
                    for k, v in value.items()}
        return [self.replace(v) for v in value] if isinstance(value, list) else value


def replace_people(batches: Iterator[pa.RecordBatch], column: str, secret: str) -> Iterator[pa.RecordBatch]:
    """The rows with people in the JSON ``column`` replaced, a few at a time."""
    names = Pseudonyms(secret)
    for part in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
        texts = [None if t is None else encodable(written(names.replace(json.loads(t, parse_int=Number, parse_float=Number))))
                 for t in part.column(column).to_pylist()]
        columns = [pa.array(texts, pa.string()) if c == column else part.column(c) for c in part.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)


def without_people(landed: DataFrame, column: str, secret: str) -> DataFrame:
    """The table with people in the JSON ``column`` replaced; text that is no complete JSON becomes null."""
    complete = F.when(J.only_document(J.in_list(column)).isNotNull(), F.col(column))
    return landed.withColumn(column, complete).mapInArrow(lambda rows: replace_people(rows, column, secret), landed.schema)


def pseudonymise_staff(spark: SparkSession, landing_dir: str, target: str | None = None, secret: str | None = None) -> DataFrame:
    """Write copies of the tables that name staff to ``target``, with pseudonyms for people, and return all their rows.

    One secret gives the same pseudonyms in every run; without one, each run draws its own.
    """
    secret = secret or secrets.token_hex(32)
    target = target or scratch_path(spark, "without-people")
    rows = []
    for table, key in STAFF_TABLES.items():
        column = DOCUMENT_COLUMN[table]
        without_people(R.landing(spark, landing_dir, table), column, secret).write.parquet(f"{target}/{table}.parquet")
        status = F.col("http_status") if table in KEYED_TABLES else F.lit(None).cast("int")
        rows.append(R.landing(spark, target, table).select(
            F.lit(table).alias("source"), F.col(key).alias("key_id"), "fetched_at", "landed_at", status.alias("http_status"),
            F.col(column).alias("body")))
    return reduce(DataFrame.unionByName, rows)
