"""Shared pieces of the streaming jobs: key buckets and idempotent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.histories import bucket_of, overwrite_partitions, touched_buckets

__all__ = ["DEFAULT_BUCKETS", "bucket_of", "overwrite_partitions", "read_if_exists", "touched_buckets"]

DEFAULT_BUCKETS = 64


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    from ..operators.tables import table_exists
    return spark.read.parquet(path) if table_exists(spark, path) else None
