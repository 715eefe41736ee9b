"""Code lists shared by dimensions, marts and KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Discipline review status codes and their labels, in code order.
# Any other code (null, empty, unknown, other case) means "in progress" (WK).
STATUS_LABELS = {
    "AC": "approved",
    "AR": "archived",
    "EX": "under review",
    "RE": "in rework",
    "WK": "in progress",
}
STATUS_CODES = tuple(STATUS_LABELS)
DEFAULT_STATUS = "WK"

# Education levels: (level id, qualification, training period in years).
LEVELS = [
    (1, "master", 2),
    (2, "bachelor", 4),
    (3, "specialist", 5),
]

# Correct total workload (credits) per qualification.
WORKLOAD_NORMS = {"bachelor": 240, "master": 120}

# The plan status that means the plan is approved.
APPROVED_PLAN_STATUS = "verified"
APPROVED_DISCIPLINE_STATUS = "AC"


def decode_status(code: Column | str) -> Column:
    """Keep one of the five known codes exactly; anything else becomes WK."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.isin(*STATUS_CODES), c).otherwise(F.lit(DEFAULT_STATUS))


def status_label(code: Column | str) -> Column:
    """Label of a status code; unknown and null codes are 'in progress'."""
    c = decode_status(code)
    expr = F.lit(STATUS_LABELS[DEFAULT_STATUS])
    for k, label in STATUS_LABELS.items():
        expr = F.when(c == F.lit(k), F.lit(label)).otherwise(expr)
    return expr


def level_id_for_period(period: Column | str) -> Column:
    """Level id from a training period in years; null for other periods."""
    p = F.col(period) if isinstance(period, str) else period
    expr = F.lit(None).cast("bigint")
    for level_id, _, years in reversed(LEVELS):
        expr = F.when(p == F.lit(years), F.lit(level_id).cast("bigint")).otherwise(expr)
    return expr


def expected_workload(qualification: Column | str) -> Column:
    q = F.col(qualification) if isinstance(qualification, str) else qualification
    expr = F.lit(None).cast("int")
    for level, norm in WORKLOAD_NORMS.items():
        expr = F.when(q == F.lit(level), F.lit(norm)).otherwise(expr)
    return expr


def wrong_workload(qualification: Column | str, labor: Column | str) -> Column:
    """True when a bachelor/master plan's workload misses its norm (null workload never counts)."""
    l = F.col(labor) if isinstance(labor, str) else labor
    exp = expected_workload(qualification)
    return F.coalesce(exp.isNotNull() & l.isNotNull() & (l != exp), F.lit(False))


def dim_states(spark: SparkSession) -> DataFrame:
    """The status dimension: five codes with labels (a fixed, five-row table)."""
    return spark.createDataFrame(list(STATUS_LABELS.items()), "code string, state_name string")


def dim_levels(spark: SparkSession) -> DataFrame:
    """The level dimension: id, qualification and training period (fixed rows)."""
    return spark.createDataFrame(LEVELS, "level_id bigint, level_name string, training_period int")
