"""Line dedup, periodic runs and vector codes against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
import pytest

from curricle.llm import line_dedup, periodic, vector_codes

# Columns that the operators don't read, two of them named like columns they make themselves.
SCHEMA = "doc_id long, text string, line int, keep string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def as_docs(spark, texts, parts=3):
    return spark.createDataFrame([(i, t, 1, None) for i, t in texts], SCHEMA).repartition(parts)


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


# Lines

def kept_texts(texts):
    """The rule, line by line: (doc_id, n_lines, n_dropped, kept_sha256)."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    least = -(1 << 63)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(least if i is None else i)
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (least if i is None else i)]
        yield i, len(lines), len(lines) - len(kept), sha("\n".join(kept))


def made_up_lines(seed, n_docs, common):
    rng = random.Random(seed)
    lines = ["x" * 19, "é" * 19, "é" * 20, "É" * 20, "Shared line of twenty", "  shared LINE of twenty\t", "", " \r"]
    lines += [f"line number {k} of the common ones" for k in range(30)]
    texts = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)) + [common] * rng.randint(0, 3))) for i in range(n_docs)]
    return texts + [texts[3], (texts[4][0], "one more text of this id\n" + common), (n_docs, None), (None, common), (n_docs + 1, "")]


@pytest.mark.parametrize("partitions, rows", [(1, 10_000), (7, 10_000), (40, 3)])
def test_line_dedup_equals_brute_force(spark, partitions, rows):
    """One line stands in most documents, so it spans partitions and batches."""
    texts = made_up_lines(partitions, 150, "this line stands in nearly every document")
    names = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false",
             "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows)}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        got = in_order(line_dedup.line_digests(as_docs(spark, texts)).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == in_order(kept_texts(texts))


def test_line_dedup_without_rows_or_repeats(spark):
    assert line_dedup.line_digests(as_docs(spark, [])).collect() == []
    texts = [(1, "a line that stands in two documents"), (2, "a line that stands in two documents")]
    assert in_order(line_dedup.line_digests(as_docs(spark, texts)).collect()) == in_order(kept_texts(texts))


def test_line_dedup_returns_bitmaps_of_losing_documents_only(spark):
    texts = [(i, f"own line of document {i} here\nthe line that all documents share") for i in range(4)]
    assert in_order(line_dedup.keep_bitmaps(as_docs(spark, texts)).select("doc").collect()) == [(0,), (1,), (2,)]


# Runs

def all_runs(words):
    """(start, length, period) by a search through all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """Random letters as words, with stretches that repeat themselves up to five times."""
    words = [chr(97 + rng.randrange(k)) for k in [rng.choice([1, 2, 3, 40])] for _ in range(rng.choice([3, 12, 40, 250]))]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        for i in range(start + period, min(len(words), start + int(period * rng.uniform(1.8, 5)))):
            words[i] = words[i - period]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_periodic_runs_equal_search_through_all_periods(spark):
    rng = random.Random(8)
    texts = [(i, looping_text(rng)) for i in range(250)] + [(900, None), (901, ""), (902, " \n"), (None, "a " * 12), (903, "a " * 11)]
    # The square of "a b a b a" has no second break to line up with; no-break spaces are no white space.
    texts += [(904, "x " + "a b a b a a b a b a " * 2 + "y"), (905, "a b " * 12), (905, "a b " * 12)]
    got = {(r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"])
           for r in periodic.periodic_runs(as_docs(spark, texts)).collect()}
    want = set()
    for i, text in texts:
        words = (text or "").encode().split()
        runs = all_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.add((i, len(words), tuple(runs), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert got == want


def test_run_digests_name_the_longest_run(spark):
    text = "a " * 12 + "b c d e f g " * 2 + "x " * 12
    row = periodic.run_digests(as_docs(spark, [(1, text), (2, "no runs")])).orderBy("doc_id").collect()
    runs = "0,12,1\n12,12,6\n24,12,1\n"
    assert tuple(row[0]) == (1, 3, 0, 12, 1, 12_000, sha(runs), sha("a b c d e f g x"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, sha(""), sha("no runs"))
    assert periodic.run_digests(as_docs(spark, [])).collect() == []


def test_a_long_looping_text_is_one_run():
    own, runs = periodic.runs_of_texts([[b"x"], [b"a", b"b", b"a"] * 30_000])
    assert own.tolist() == [1] and runs.tolist() == [[0, 90_000, 3]]


# Vector codes

def brute_codes(rows, n_parts=8, n_entries=16, rounds=6):
    """Plain search through all entries with Python's integers."""
    whole = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(whole[0][1]) // n_parts
    part = lambda v, j: v[j * size: (j + 1) * size]
    first = sorted(whole, key=lambda r: (r[0], r[1]))[:n_entries]
    books = [[part(v, j) for _, v, _ in first] for j in range(n_parts)]
    near = lambda p, book: min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for j, book in enumerate(books):
            groups = collections.defaultdict(list)
            for _, v, _ in whole:
                groups[near(part(v, j), book)[1]].append(part(v, j))
            books[j] = [[sum(c) // len(c) for c in zip(*groups[k])] if groups[k] else e for k, e in enumerate(book)]
    found = [(i, [near(part(v, j), books[j]) for j in range(n_parts)], label) for i, v, label in whole]
    of_label = collections.Counter()
    for _, best, label in found:
        of_label[label] += sum(d for d, _ in best)
    digest = sha(",".join(str(c) for book in books for e in book for c in e))
    return [(i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), of_label[label], digest)
            for i, best, label in found]


VECTORS = "vec_id long, embedding array<float>, label int, code string"


@pytest.mark.parametrize("n, size, spread", [(300, 16, 1.0), (300, 8, 0.002), (9, 16, 1.0)])
def test_vector_codes_equal_plain_search(spark, n, size, spread):
    """The small spread gives many equal distances; nine vectors give fewer entries than asked for."""
    rng = random.Random(n + size)
    rows = [(rng.randrange(10**6), [rng.gauss(0, spread) for _ in range(size)], rng.choice([None, 1, 2])) for _ in range(n)]
    rows += [rows[0], (1, None, 1), (2, [None] + [0.5] * (size - 1), 1), (3, [math.nan] * size, 2), (4, [math.inf] * size, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], VECTORS).repartition(3)
    assert in_order(vector_codes.code_report(table).collect()) == in_order(brute_codes(rows))


def test_vector_codes_of_odd_tables(spark):
    none = vector_codes.code_report(spark.createDataFrame([], VECTORS)).collect()
    assert none == []
    rows = [(1, [0.5] * 8, 1, None), (2, [0.5] * 5, 1, None), (3, [], 2, None)]
    got = vector_codes.code_report(spark.createDataFrame(rows, VECTORS)).select("vec_id", "code", "error", "label_error")
    assert in_order(got.collect()) == [(1, "00" * 8, 0, 0), (2, None, None, 0), (3, None, None, None)]
    with pytest.raises(Exception, match="scaled vector components"):
        vector_codes.code_report(spark.createDataFrame([(1, [1e30] * 8, 1, None)], VECTORS)).collect()
