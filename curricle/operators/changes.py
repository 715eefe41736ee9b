"""Change capture: keep rows that differ from their predecessor, first
occurrences of content, and insert-only / append-only loads into stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def content_hash(columns: Sequence[str]) -> Column:
    """A hash that tells nulls from values in every column (plain hashes skip nulls)."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def keep_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 tracked: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Rows that are the first of their key or whose tracked values differ,
    null-safely, from the key's previous row in ``order``.

    A, B, A keeps three rows; exact repeats keep one; a change in an untracked
    column keeps none. Rerunning over the same input gives the same rows, and
    loading the input in several batches in order gives the same rows as one.
    Tracked values are compared by 64-bit hashes, so that long texts are moved
    only if the caller reads them from the result.

    ``bucket`` (for example the poll date) splits a key's sequence so that a
    key holding a large share of all rows is compared in many tasks. Every row
    is compared with its predecessor in (key, bucket), and the first one with
    the last hash of the key's previous bucket. Only these hashes, one per key
    and bucket, are put in line per key; the rows themselves are dealt once.
    A caller that reads no more than keys and ``order`` has them sent once.
    """
    keys, order, columns = list(keys), list(order), df.columns
    x = df.withColumn("_digest", content_hash(tracked))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return x.withColumn("_prev", F.lag("_digest").over(w)).where(~F.col("_digest").eqNullSafe(F.col("_prev"))).select(columns)

    # As fields of a struct, null keys equal each other in the join too.
    x = x.withColumn("_part", F.struct(F.struct(*keys).alias("key"), bucket.alias("bucket")))
    w = Window.partitionBy("_part").orderBy(*order)
    lasts = x.withColumn("_next", F.lead("_digest").over(w)).where(F.col("_next").isNull()).select("_part", "_digest")
    carried = lasts.select("_part", F.lag("_digest").over(Window.partitionBy("_part.key").orderBy("_part.bucket")).alias("_carry"))
    before = F.coalesce("_prev", "_carry")
    return (x.withColumn("_prev", F.lag("_digest").over(w)).join(carried, "_part", "left")
             .where(~F.col("_digest").eqNullSafe(before))
             .select([F.col("_part.key")[c].alias(c) if c in keys else F.col(c) for c in columns]))


def first_occurrences(df: DataFrame, keys: Sequence[str], content: Sequence[str], ts: str,
                      ts_alias: str = "first_seen") -> DataFrame:
    """One row per distinct (key, content): the earliest ``ts`` it was seen.

    A, B, A keeps A and B. Nulls in content compare equal. This is a plain
    aggregation, combined map-side.
    """
    return (df.groupBy(*keys, *content).agg(F.min(ts).alias(ts_alias)))


def new_rows(candidates: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidates whose key is not yet stored (insert-only load, a rerun adds nothing)."""
    return candidates.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def unseen_rows(candidates: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Candidates equal to no stored row on ``cols``, nulls comparing equal."""
    cols = list(cols)
    cond = [candidates[c].eqNullSafe(stored[c]) for c in cols]
    return candidates.dropDuplicates(cols).join(stored.select(*cols), cond, "left_anti")
