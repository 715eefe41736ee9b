"""Readers of landed API responses with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LANDING_SCHEMAS


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read one landing table with its declared schema (no inference)."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(landing_path(landing_dir, table))


def stream_landing(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder as a stream of newly arriving Parquet files."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def landing_stream_path(spark: SparkSession, landing_dir: str, table: str) -> str:
    """Stream path of a landing table: its folder, or a glob naming the single
    file when the table is one Parquet file (a file stream needs a folder or glob)."""
    path = landing_path(landing_dir, table)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"
