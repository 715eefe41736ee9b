"""Plan shape of every batch job: no Python evaluation on the data path, no
cartesian or nested-loop join, and windows over the whole data set only where
their input is one row per report day or the k rows of a top-k."""

import re

import pytest

from curricle.__main__ import jobs

STREAMING_OR_CHAINED = {"incremental_change_capture", "incremental_plan_load", "stream_discipline_changes", "stream_fetch_health",
                        "daily_refresh", "prerequisite_chain_depth", "land_poll",
                        "pseudonymise_staff", "feed_schema_drift"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")
# Jobs whose plans hold a window without partitioning: running sums over the
# report days, and the rank of the k rows a top-k keeps.
UNPARTITIONED_WINDOW_OK = {"kpi_annotation_trend", "kpi_approval_trend", "markup_completeness_trend",
                           "top_shared_disciplines"}

BATCH_JOBS = sorted(n for n in jobs() if n not in STREAMING_OR_CHAINED)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, data_root, name):
    df = jobs()[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"
    unpartitioned = re.findall(r"windowspecdefinition\((?:specifiedwindowframe|[A-Za-z_]+#\d+L? (?:ASC|DESC))", plan)
    if name not in UNPARTITIONED_WINDOW_OK:
        assert not unpartitioned, f"{name}: window without partitioning"
