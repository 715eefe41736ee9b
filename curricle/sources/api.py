"""Fetch API responses on executors and land them in the landing schemas.

Paged lists: one small request reads the reported ``count``; the
``ceil(count / page_size)`` page numbers become a distributed range and each
task fetches its pages, one landing row per listed record. Keyed details: the
distinct keys are spread over partitions and each task fetches its keys, one
landing row per request (status and body as returned). The batched form
renews a token for every batch of keys and unwraps nothing: bodies land as
returned, so parsing and validation stay in staging.

The transport is any picklable callable ``(url, headers) -> (status, body)``;
``HttpTransport`` uses the standard library. Concurrency is bounded by the
number of partitions. Because Spark may retry a task, land the responses
first and transform the landed table, never the fetching DataFrame itself.
"""

from __future__ import annotations

import codecs
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LANDING_SCHEMAS
from .landing import landing_path

BODIES_HELD = 100
CHUNK_BYTES = 1 << 20
# Bytes of a Parquet row group; bodies are parsed by as many tasks as there are groups.
ROW_GROUP_BYTES = 16 << 20

Transport = Callable[[str, dict], "tuple[int, str | None]"]


def utc_now() -> datetime:
    """Current UTC wall time without zone (the landing tables' convention)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class HttpTransport:
    """GET with the standard library; returns (status, body text)."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def __call__(self, url: str, headers: dict) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body


    def chunks(self, url: str, headers: dict) -> Iterator[str]:
        """The body of a successful answer in pieces, for answers too large to hold."""
        decoder = codecs.getincrementaldecoder("utf-8")()
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers or {}), timeout=self.timeout) as resp:
            while data := resp.read(CHUNK_BYTES):
                yield decoder.decode(data)


def array_elements(chunks: Iterable[str]) -> Iterator[dict]:
    """The elements of a JSON array of objects that arrives in pieces; only an unfinished element is held."""
    decoder, rest, tried, opened = json.JSONDecoder(), "", 0, False
    for chunk in chunks:
        rest += chunk
        if not opened:
            rest = rest.lstrip()
            if not rest:
                continue
            if rest[0] != "[":
                raise ValueError("the answer is no JSON array")
            rest, opened = rest[1:], True
        # An element that spans many pieces is only tried again when twice as much has come.
        while len(rest) >= 2 * tried:
            rest = rest.lstrip(" \t\r\n,")
            try:
                element, end = decoder.raw_decode(rest)
            except ValueError:
                tried = len(rest)
                break
            yield element
            rest, tried = rest[end:], 0
    while (rest := rest.lstrip(" \t\r\n,")) and rest[0] != "]":
        element, end = decoder.raw_decode(rest)
        yield element
        rest = rest[end:]
    if rest.rstrip() != "]":
        raise ValueError("the JSON array is incomplete")


def fetch_listing(transport: Transport, url: str, headers: dict, attempts: int = 3, wait: float = 1.0,
                  missing_ok: bool = False) -> dict | None:
    """One page of a paged list, asked for again if it fails.

    A page that still fails raises an error: its records would be missing unseen. With ``missing_ok``,
    status 404 is an answer too: None.
    """
    status, reason = None, ""
    for attempt in range(attempts):
        if attempt:
            time.sleep(wait * attempt)
        try:
            status, text = transport(url, headers)
            if status == 404 and missing_ok:
                return None
            if status == 200 and text:
                page = json.loads(text)
                if isinstance(page, dict):
                    return page
                reason = "no JSON object"
        except (OSError, ValueError) as e:
            reason = str(e)
    raise RuntimeError(f"listing {url} failed with status {status} {reason}".rstrip())


def page_count(reported: int, page_size: int) -> int:
    """Data pages for a reported record count: 0 -> 0, 10 -> 1, 11 -> 2 (size 10)."""
    return max(0, math.ceil(reported / page_size))


def _page_url(endpoint: str, page: int) -> str:
    sep = "&" if "?" in endpoint else "?"
    return f"{endpoint}{sep}page={page}"


def fetch_pages(spark: SparkSession, endpoint: str, transport: Transport | None = None, page_size: int = 10,
                n_partitions: int | None = None, headers: dict | None = None,
                results_field: str = "results", count_field: str = "count") -> DataFrame:
    """Read every page of a paged list; one row per listed record with the
    schema of the paged landing tables (fetched_at, landed_at, page_no,
    reported_count, body)."""
    transport = transport or HttpTransport()
    headers = dict(headers or {})
    reported = int(fetch_listing(transport, _page_url(endpoint, 1), headers).get(count_field) or 0)
    n_pages = page_count(reported, page_size)
    schema = LANDING_SCHEMAS["plan_pages"]
    if n_pages == 0:
        return spark.createDataFrame([], schema)
    parts = n_partitions or min(n_pages, spark.sparkContext.defaultParallelism)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page in pdf["id"].tolist():
                fetched = utc_now()
                doc = fetch_listing(transport, _page_url(endpoint, int(page)), headers)
                landed = utc_now()
                count = doc.get(count_field, reported)
                for rec in doc.get(results_field) or []:
                    rows.append((fetched, landed, int(page), int(count), json.dumps(rec, ensure_ascii=False)))
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    pages = spark.range(1, n_pages + 1, numPartitions=parts)
    return pages.mapInPandas(fetch, schema)


def _keyed_schema(table: str, key_col: str):
    schema = LANDING_SCHEMAS[table]
    assert key_col in schema.fieldNames()
    return schema


def fetch_by_key(keys: DataFrame, key_col: str, url_template: str, table: str,
                 transport: Transport | None = None, n_partitions: int | None = None,
                 headers: dict | None = None) -> DataFrame:
    """Fetch one document per distinct non-null key (``url_template`` has a
    ``{key}`` field); one landing row per request, whatever its status."""
    transport = transport or HttpTransport()
    headers = dict(headers or {})
    schema = _keyed_schema(table, key_col)
    distinct = keys.select(F.col(key_col).cast("bigint").alias(key_col)).where(F.col(key_col).isNotNull()).distinct()
    if n_partitions:
        distinct = distinct.repartition(n_partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys_here = pdf[key_col].tolist()
            # Bodies can be long, so only a hundred are held at a time.
            for start in range(0, len(keys_here), BODIES_HELD):
                rows = []
                for key in keys_here[start:start + BODIES_HELD]:
                    fetched = utc_now()
                    st, text = transport(url_template.format(key=int(key)), headers)
                    rows.append((fetched, utc_now(), int(key), int(st), text))
                yield pd.DataFrame(rows, columns=["fetched_at", "landed_at", key_col, "http_status", "body"])

    return distinct.mapInPandas(fetch, schema).select(*schema.fieldNames())


def fetch_by_key_batched(keys: DataFrame, key_col: str, url_template: str, table: str,
                         token_provider: Callable[[], str], transport: Transport | None = None,
                         batch_size: int = 100, n_partitions: int | None = None) -> DataFrame:
    """Like ``fetch_by_key``, renewing the bearer token for every batch of
    ``batch_size`` keys within each task (tokens expire during long runs)."""
    transport = transport or HttpTransport()
    schema = _keyed_schema(table, key_col)
    distinct = keys.select(F.col(key_col).cast("bigint").alias(key_col)).where(F.col(key_col).isNotNull()).distinct()
    if n_partitions:
        distinct = distinct.repartition(n_partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys_here = pdf[key_col].tolist()
            for start in range(0, len(keys_here), batch_size):
                rows = []
                headers = {"Authorization": f"Bearer {token_provider()}"}
                for key in keys_here[start:start + batch_size]:
                    fetched = utc_now()
                    st, text = transport(url_template.format(key=int(key)), headers)
                    rows.append((fetched, utc_now(), int(key), int(st), text))
                yield pd.DataFrame(rows, columns=["fetched_at", "landed_at", key_col, "http_status", "body"])

    return distinct.mapInPandas(fetch, schema).select(*schema.fieldNames())


def fetch_snapshot(spark: SparkSession, url: str, transport: Transport | None = None,
                   headers: dict | None = None) -> DataFrame:
    """Read the faculty snapshot, one large array of faculties with their programs, element by element.

    One landing row per faculty and program. The answer is one request, so one task reads it.
    """
    transport = transport or HttpTransport()
    headers = dict(headers or {})
    schema = LANDING_SCHEMAS["unit_programs"]

    def body() -> Iterator[str]:
        if hasattr(transport, "chunks"):
            return transport.chunks(url, headers)
        status, text = transport(url, headers)
        if status != 200 or not text:
            raise RuntimeError(f"snapshot {url} failed with status {status}")
        return iter([text])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            fetched = utc_now()
            for faculty in array_elements(body()):
                programs = faculty.get("work_programs") or []
                for start in range(0, len(programs), BODIES_HELD):
                    rows = [(fetched, utc_now(), faculty.get("id"), faculty.get("title"), json.dumps(p, ensure_ascii=False))
                            for p in programs[start:start + BODIES_HELD]]
                    yield pd.DataFrame(rows, columns=schema.fieldNames())

    return spark.range(1, numPartitions=1).mapInPandas(fetch, schema)


def fetch_by_year(keys: DataFrame, url_template: str, transport: Transport | None = None,
                  n_partitions: int | None = None, headers: dict | None = None) -> DataFrame:
    """Fetch the discipline listing of every distinct (plan_id, academic_year).

    ``url_template`` has the fields ``{key}`` and ``{year}``. One landing row per listed discipline; an
    empty listing is one row without a discipline, and an unknown plan or year (status 404) gives no row.
    """
    transport = transport or HttpTransport()
    headers = dict(headers or {})
    schema = LANDING_SCHEMAS["year_programs"]
    distinct = keys.select(F.col("plan_id").cast("bigint"), "academic_year").dropna().distinct()
    if n_partitions:
        distinct = distinct.repartition(n_partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for plan, year in pdf.itertuples(index=False):
                fetched = utc_now()
                listing = fetch_listing(transport, url_template.format(key=int(plan), year=year), headers, missing_ok=True)
                if listing is None:
                    continue
                common = (fetched, utc_now(), int(plan), listing.get("ap_isu_id"), listing.get("title"), year)
                rows = [(*common, p.get("id"), json.dumps(p, ensure_ascii=False)) for p in listing.get("work_programs") or []]
                yield pd.DataFrame(rows or [(*common, None, None)], columns=schema.fieldNames()).astype(
                    {"isu_plan_id": "Int64", "program_id": "Int64"})

    return distinct.mapInPandas(fetch, schema)


def land(df: DataFrame, landing_dir: str, table: str) -> None:
    """Append fetched rows to a landing table folder."""
    (df.select(*LANDING_SCHEMAS[table].fieldNames()).write.mode("append")
       .option("parquet.block.size", ROW_GROUP_BYTES).parquet(landing_path(landing_dir, table)))
