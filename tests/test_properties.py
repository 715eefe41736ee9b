"""Properties: poll-by-poll loading equals one load, reruns add nothing, and
canonical JSON ignores key order, spacing and escaping."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curricle.functions import json as J
from curricle.operators.tables import append_new
from curricle.plans import responses as R
from curricle.plans import staging


def test_poll_by_poll_equals_one_load_and_reruns_add_nothing(spark, data_root, tmp_dir):
    d = f"{data_root}/odd"
    pages = R.landing(spark, d, "plan_pages").cache()
    days = sorted(r[0] for r in pages.select(R.poll_date()).distinct().collect())
    store = f"{tmp_dir}/history"
    for day in days:
        seen = pages.where(R.poll_date() <= day)
        append_new(spark, staging.build_plan_list_history(seen), store, ["plan_id", "update_ts"])
    added_again = append_new(spark, staging.build_plan_list_history(pages), store, ["plan_id", "update_ts"])
    stored = sorted(tuple(r) for r in spark.read.parquet(store).collect())
    once = sorted(tuple(r) for r in staging.build_plan_list_history(pages).collect())
    assert added_again == 0
    assert stored == once
    pages.unpersist()


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=5), children, max_size=4),
    max_leaves=12)


def _reordered(v, rnd):
    if isinstance(v, dict):
        items = list(v.items())
        rnd.shuffle(items)
        return {k: _reordered(x, rnd) for k, x in items}
    if isinstance(v, list):
        return [_reordered(x, rnd) for x in v]
    return v


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.text(max_size=5), json_values, max_size=5), st.integers(0, 10**6))
def test_canonical_text_ignores_order_spacing_and_escapes(spark, doc, seed):
    rnd = random.Random(seed)
    a = json.dumps(doc, ensure_ascii=False, separators=(",", ":"))
    b = json.dumps(_reordered(doc, rnd), ensure_ascii=True, indent=1)
    got = spark.createDataFrame([(a,), (b,)], "t string").select(J.canonical_text("t").alias("c")).collect()
    assert got[0].c == got[1].c
    assert json.loads(got[0].c) == doc
