"""Row-set comparison of Spark results with plain-Python results."""

from __future__ import annotations

import json
from collections import Counter

from tests.brute import J


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, json_cols=()):
    idx = [df.columns.index(c) for c in json_cols]
    out = []
    for r in df.collect():
        vals = list(r)
        for i in idx:
            vals[i] = J(None if vals[i] is None else json.loads(vals[i]))
        out.append(tuple(_norm(v) for v in vals))
    return Counter(out)


def brute_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, expected, json_cols=()):
    got = spark_rows(df, json_cols)
    exp = brute_rows(expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}")
