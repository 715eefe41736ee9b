"""Table-level operators: sinks, upsert, surrogate keys, key and type checks.

Stored tables are Parquet folders. A refresh writes a complete new version;
an append adds only rows whose key is not stored yet, so reruns add nothing.
They hold much repeated text, which zstd packs far tighter than the default codec.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read chosen columns of a stored table (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Append rows by column name."""
    w = df.write.mode("append").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def refresh(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a table as a whole with ``df``."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_new(spark: SparkSession, candidates: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] | None = None) -> int:
    """Append candidates whose key is not stored yet; returns rows appended.

    Never deletes or rewrites stored rows, and a rerun appends nothing.
    """
    keys = list(keys)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        fresh = candidates.join(stored, keys, "left_anti")
    else:
        fresh = candidates
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            append(fresh, path, partition_by)
    finally:
        fresh.unpersist()
    return n


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert new keys and replace existing ones (one row per key).

    Within ``updates`` the greatest ``order`` wins. The merged frame is
    returned; write it to a new location, since Parquet cannot be rewritten
    while it is read.
    """
    from .latest import latest_per_key
    keys = list(keys)
    newest = latest_per_key(updates, keys, order).select(*target.columns)
    return target.join(newest.select(*keys), keys, "left_anti").unionByName(newest)


def with_surrogate_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Dense increasing ids in ``order`` without a single-partition window.

    Rows are range-partitioned on ``order``; each partition numbers its rows,
    and a per-partition offset (one small row per partition) is added.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
                    .withColumn(id_col, (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
                    .drop("_pid", "_rn", "_off"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys present on more than one row; null keys never clash."""
    keys = list(keys)
    return (df.dropna(subset=keys).groupBy(*keys).count().where(F.col("count") > 1)
              .withColumnRenamed("count", "n_rows"))


def conform(df: DataFrame, schema: T.StructType, max_lengths: dict[str, int] | None = None):
    """Cast to declared types and check text lengths.

    Returns (valid, rejected): a value that does not cast, or text longer than
    its limit, sends the row to ``rejected`` with a ``reason``.
    """
    max_lengths = max_lengths or {}
    casted = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    checks = []
    for f in schema.fields:
        bad_cast = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        checks.append(F.when(bad_cast, F.lit(f"cast:{f.name}")))
        if f.name in max_lengths:
            checks.append(F.when(F.length(F.col(f.name).cast("string")) > max_lengths[f.name],
                                 F.lit(f"length:{f.name}")))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    marked = df.withColumn("_reason", reason)
    valid = marked.where(F.col("_reason").isNull()).select(*casted)
    rejected = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, rejected
