"""Previous and next rows within a key's ordered sequence, split by bucket.

A plain ``lag``/``lead`` window puts a key's whole sequence in one task. With
a bucket (for example the day of the ordering time), neighbours are found
inside (key, bucket) first; only the first or last row of each bucket -- one
row per key and bucket -- goes through a second window over the key, so a key
holding a large share of all rows is still spread over many tasks. Both
windows read one shuffle of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
               bucket: Column | None, prefix: str, forward: bool) -> DataFrame:
    keys, order, cols = list(keys), list(order), list(cols)
    base = df.columns
    v = F.struct(*[F.col(c) for c in cols])
    step = F.lead if forward else F.lag
    if bucket is None:
        x = df.withColumn("_nb", step(v).over(Window.partitionBy(*keys).orderBy(*order)))
    else:
        w_in = Window.partitionBy(*keys, "_b").orderBy(*order)
        w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        edge = F.first("_v").over(w_all) if forward else F.last("_v").over(w_all)
        x = (df.withColumn("_b", bucket).withColumn("_v", v)
               .withColumn("_nb", step("_v").over(w_in))
               .withColumn("_edge", edge))
        inner = x.where(F.col("_nb").isNotNull())
        ends = x.where(F.col("_nb").isNull()).withColumn(
            "_nb", step("_edge").over(Window.partitionBy(*keys).orderBy("_b")))
        x = inner.unionByName(ends)
    return x.select(*base, *[F.col("_nb")[c].alias(prefix + c) for c in cols],
                    F.col("_nb").isNotNull().alias(prefix + "exists"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<col>`` (the key's previous row in ``order``) and ``prev_exists``."""
    return _neighbour(df, keys, order, cols, bucket, prefix, forward=False)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
              bucket: Column | None = None, prefix: str = "next_") -> DataFrame:
    """Adds ``next_<col>`` (the key's next row in ``order``) and ``next_exists``."""
    return _neighbour(df, keys, order, cols, bucket, prefix, forward=True)
