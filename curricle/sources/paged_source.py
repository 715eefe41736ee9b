"""The paged API list as a Spark data source.

    spark.dataSource.register(PagedApiDataSource)
    spark.read.format("paged_api").option("endpoint", url).load()

The reader asks page 1 for the reported ``count`` while planning, then splits
the ``ceil(count / page_size)`` pages into input partitions of
``pages_per_partition`` pages; executors fetch their pages and emit one row
per listed record in the paged landing schema.

Options: ``endpoint`` (required), ``page_size`` (10), ``pages_per_partition``
(10), ``transport`` (``module:factory``; the factory receives the options and
returns a ``(url, headers) -> (status, body)`` callable; default HTTP).
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..schemas import LANDING_SCHEMAS
from .api import HttpTransport, _page_url, fetch_listing, page_count, utc_now


def http_transport(options: dict) -> HttpTransport:
    return HttpTransport(float(options.get("timeout", 60)))


def _transport(options: dict):
    spec = options.get("transport", f"{__name__}:http_transport")
    module, attr = spec.split(":")
    return getattr(importlib.import_module(module), attr)(options)


class PageRange(InputPartition):
    def __init__(self, first: int, last: int, reported: int):
        super().__init__((first, last))
        self.first, self.last, self.reported = first, last, reported


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.endpoint = self.options["endpoint"]
        self.page_size = int(self.options.get("page_size", 10))
        self.per_partition = int(self.options.get("pages_per_partition", 10))

    def partitions(self) -> list[PageRange]:
        first = fetch_listing(_transport(self.options), _page_url(self.endpoint, 1), {})
        reported = int(first.get("count") or 0)
        n = page_count(reported, self.page_size)
        return [PageRange(p, min(n, p + self.per_partition - 1), reported)
                for p in range(1, n + 1, self.per_partition)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        transport = _transport(self.options)
        for page in range(partition.first, partition.last + 1):
            fetched = utc_now()
            doc = fetch_listing(transport, _page_url(self.endpoint, page), {})
            landed = utc_now()
            count = int(doc.get("count", partition.reported))
            for rec in doc.get("results") or []:
                yield (fetched, landed, page, count, json.dumps(rec, ensure_ascii=False))


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return LANDING_SCHEMAS["plan_pages"]

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)
