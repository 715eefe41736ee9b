"""Validity intervals of versioned rows and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import with_next


def validity_intervals(history: DataFrame, keys: Sequence[str], ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       current: str = "is_current", bucket: Column | None = None) -> DataFrame:
    """Each version gets [valid_from, valid_to) with valid_to = the next version's
    time (null for the last) and a current flag. Intervals of a key never overlap
    and leave no gap; each key has exactly one current row.

    With ``bucket`` (for example the day of ``ts``) a key with very many
    versions is spread over many tasks (see ``operators.sequence``).
    """
    nxt = with_next(history, keys, [ts], [ts], bucket, prefix="_next_")
    return (nxt.withColumn(valid_to, F.col("_next_" + ts))
               .drop("_next_" + ts, "_next_exists")
               .withColumnRenamed(ts, valid_from)
               .withColumn(current, F.col(valid_to).isNull()))


def as_of(intervals: DataFrame, at, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions in force at ``at``: valid_from <= at < valid_to (open end allowed).

    A single point in time is a filter, not a join; it is pushed into the scan
    of a stored interval table.
    """
    if isinstance(at, datetime):
        # As text, for a literal datetime is read in the session's time zone.
        at = (at.astimezone(timezone.utc).replace(tzinfo=None) if at.tzinfo else at).isoformat(" ")
    t = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return intervals.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to))))


def daily_state_counts(states: DataFrame, keys: Sequence[str], day: str, flags: Sequence[str],
                       report_days: DataFrame, day_alias: str = "report_date") -> DataFrame:
    """Counts of keys in force on each report day, by running sums of changes.

    ``states`` holds at most one row per (key, day): the state that took effect
    that day, with 0/1 ``flags``. A key counts from its first day on, and keeps
    its last state after it stops changing. Instead of joining every key to
    every report day (keys x days rows), each state change emits +1/-1 deltas
    on its own day; deltas are summed per day (map-side combined) and a running
    sum over the few report days rebuilds the totals. Work grows with the
    number of changes, not with keys x days.
    """
    keys, flags = list(keys), list(flags)
    w = Window.partitionBy(*keys).orderBy(day)
    deltas = states.select(
        *keys, F.col(day).alias("_d"),
        F.when(F.lag(F.lit(1)).over(w).isNull(), 1).otherwise(0).alias("_total"),
        *[(F.col(f) - F.coalesce(F.lag(f).over(w), F.lit(0))).alias("_" + f) for f in flags],
    )
    per_day = deltas.groupBy("_d").agg(F.sum("_total").alias("_total"),
                                       *[F.sum("_" + f).alias("_" + f) for f in flags])
    days = report_days.select(F.col(day_alias).alias("_d")).distinct()
    running = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = days.join(per_day, "_d", "left").select(
        F.col("_d").alias(day_alias),
        F.coalesce(F.sum(F.coalesce("_total", F.lit(0))).over(running), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.sum(F.coalesce("_" + f, F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(f)
          for f in flags],
    )
    return out
