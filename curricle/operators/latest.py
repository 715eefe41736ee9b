"""Latest row per key and top-k, written as aggregations.

``max(struct(order..., payload...))`` picks the newest row per key in one
aggregation. Spark combines it map-side (partial aggregation), so each task
ships at most one row per key to the shuffle: a key holding a third of all
rows costs no more than any other key, unlike a ``row_number`` window that
sorts the whole group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` go to the greatest payload values; nulls sort lowest.
    Columns must be orderable (no VARIANT).
    """
    keys, order = list(keys), list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    fields = order + [c for c in payload if c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
              .select(*keys, *[F.col("_latest")[c].alias(c) for c in fields]))


def rows_at_latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """All rows of each key that carry the key's greatest ``ts``.

    The per-key maximum is a partially aggregated group-by; the join back is
    an equi-join that adaptive execution broadcasts when small and splits when
    one key is skewed.
    """
    keys = list(keys)
    newest = df.groupBy(*keys).agg(F.max(ts).alias("_newest"))
    return (df.join(newest, keys, "inner")
              .where(F.col(ts) == F.col("_newest"))
              .drop("_newest"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only
    its own first k rows, so the final merge sees at most k rows per task. The
    rank is then numbered over those k rows.
    """
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
