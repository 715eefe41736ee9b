"""Equi-join for a side in which few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000


def join_spread(left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner",
                rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Join on ``key`` where the left rows of a heavy key are dealt to several tasks by ``spread_by``.

    Left rows are counted by key. A key with more than ``rows_per_part`` rows gets as many parts as it needs, and
    only its right rows are copied to all of them. The table of heavy keys is broadcast: it has at most one
    row for every ``rows_per_part`` left rows. Adaptive execution splits a hot key only where both sides are
    shuffled for that very join; this holds in chains of joins too. ``how`` is inner or left.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a spread join is inner or left, not {how}")
    parts = F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias("_parts")
    heavy = F.broadcast(left.where(F.col(key).isNotNull()).groupBy(key).agg(parts).where("_parts > 1"))
    # Rows without a key match nothing, so any part will do.
    part = (F.when(F.col(key).isNull(), F.hash(spread_by))
            .otherwise(F.coalesce(F.pmod(F.hash(spread_by), F.col("_parts")), F.lit(0))))
    dealt = left.join(heavy, key, "left").withColumn("_part", part).drop("_parts")
    all_parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    copies = right.join(heavy, key, "left").withColumn("_part", all_parts).drop("_parts")
    return dealt.join(copies, [key, "_part"], how).drop("_part")
