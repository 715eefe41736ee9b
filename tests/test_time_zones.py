"""Time arithmetic does not depend on the session time zone."""

import pytest

from curricle.plans import analysis, core, monitoring
from curricle.sources.landing import read_landing
from curricle.streaming import fetch_health
from tests import brute
from tests.compare import assert_same


@pytest.fixture
def zoned(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name,job", [
    ("late_arrivals", monitoring.late_arrivals),
    ("discipline_status_durations", analysis.discipline_status_durations),
    ("scd0_discipline_first_seen", core.scd0_discipline_first_seen),
    ("direction_title_changes", monitoring.direction_title_changes),
    ("feed_freshness", monitoring.feed_freshness),
])
def test_jobs_in_another_zone(zoned, data_root, name, job):
    d = f"{data_root}/odd"
    assert_same(job(zoned, d), getattr(brute, name)(d))


def test_hour_windows_are_utc_hours_in_another_zone(zoned, data_root, tmp_dir):
    d = f"{data_root}/odd"
    paths = {}
    for t in fetch_health.KEYED_SOURCES:
        read_landing(zoned, d, t).write.parquet(f"{tmp_dir}/{t}")
        paths[t] = f"{tmp_dir}/{t}"
    fetch_health.start_fetch_health(zoned, paths, f"{tmp_dir}/u", f"{tmp_dir}/c").awaitTermination()
    got = fetch_health.read_health(zoned, f"{tmp_dir}/u").collect()
    assert got and all(r.window_start.minute == 0 and r.window_start.second == 0 for r in got)
    expected = 0
    for t in fetch_health.KEYED_SOURCES:
        expected += len(brute.load(d, t))
    assert sum(r.requests for r in got) == expected
