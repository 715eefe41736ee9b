"""API fetchers with a recorded transport: no network, no server."""

import json

from curricle.sources import api
from curricle.sources.landing import read_landing


class Recorded:
    """Serves recorded responses by URL. The responses are made up for the test."""

    def __init__(self, responses):
        self.responses = responses

    def __call__(self, url, headers):
        return self.responses.get(url, (404, '{"detail":"Not found."}'))


def _paged(records, page_size=10):
    out = {}
    n = len(records)
    pages = max(1, -(-n // page_size))
    for p in range(1, pages + 1):
        chunk = records[(p - 1) * page_size:p * page_size]
        out[f"https://api.test/plans?page={p}"] = (200, json.dumps({"count": n, "results": chunk}))
    return out


def test_page_count_edges():
    assert [api.page_count(n, 10) for n in (0, 10, 11)] == [0, 1, 2]


def test_fetch_pages_reads_every_page(spark):
    records = [{"id": i, "wp_in_academic_plan": []} for i in range(1, 24)]
    df = api.fetch_pages(spark, "https://api.test/plans", Recorded(_paged(records)), page_size=10)
    rows = df.collect()
    assert sorted(json.loads(r.body)["id"] for r in rows) == list(range(1, 24))
    assert {r.page_no for r in rows} == {1, 2, 3}
    assert all(r.reported_count == 23 for r in rows)


def test_fetch_pages_empty_listing(spark):
    df = api.fetch_pages(spark, "https://api.test/plans", Recorded(_paged([])), page_size=10)
    assert df.count() == 0


def test_fetch_by_key_distinct_keys_and_statuses(spark):
    responses = {"https://api.test/plan/1": (200, '{"id": 1}'), "https://api.test/plan/2": (500, None)}
    keys = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "plan_id bigint")
    df = api.fetch_by_key(keys, "plan_id", "https://api.test/plan/{key}", "plan_details", Recorded(responses))
    got = sorted((r.plan_id, r.http_status, r.body) for r in df.collect())
    assert got == [(1, 200, '{"id": 1}'), (2, 500, None), (3, 404, '{"detail":"Not found."}')]


def test_batched_fetch_renews_token_per_batch(spark):
    class Tokened:
        def __call__(self, url, headers):
            return 200, json.dumps({"result": [], "auth": headers["Authorization"]})

    counter = {"n": 0}

    def token():
        counter["n"] += 1
        return f"t{counter['n']}"

    keys = spark.range(1, 251).withColumnRenamed("id", "isu_plan_id").coalesce(1)
    df = api.fetch_by_key_batched(keys, "isu_plan_id", "https://api.test/up/{key}", "plan_descriptions",
                                  token, Tokened(), batch_size=100, n_partitions=1)
    auths = {json.loads(r.body)["auth"] for r in df.collect()}
    assert df.count() == 250
    assert len(auths) == 3


def test_landed_rows_read_back_with_declared_schema(spark, tmp_dir):
    responses = {"https://api.test/plan/7": (200, '{"id": 7, "on_check": "verified"}')}
    keys = spark.createDataFrame([(7,)], "plan_id bigint")
    api.land(api.fetch_by_key(keys, "plan_id", "https://api.test/plan/{key}", "plan_details",
                              Recorded(responses)), tmp_dir, "plan_details")
    back = read_landing(spark, tmp_dir, "plan_details").collect()
    assert [(r.plan_id, r.http_status) for r in back] == [(7, 200)]


def test_paged_data_source_reads_every_page(spark, tmp_dir):
    from curricle.sources.paged_source import PagedApiDataSource
    records = [{"id": i, "wp_in_academic_plan": []} for i in range(1, 36)]
    path = f"{tmp_dir}/responses.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump({url: list(v) for url, v in _paged(records).items()}, f)
    spark.dataSource.register(PagedApiDataSource)
    df = (spark.read.format("paged_api").option("endpoint", "https://api.test/plans")
          .option("pages_per_partition", "2").option("transport", "tests.recorded_api:recorded_transport")
          .option("recorded_file", path).load())
    rows = df.collect()
    assert df.rdd.getNumPartitions() == 2
    assert sorted(json.loads(r.body)["id"] for r in rows) == list(range(1, 36))
    assert {r.page_no for r in rows} == {1, 2, 3, 4}
