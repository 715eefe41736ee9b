"""Removal of repeated passages with a distributed suffix array.

A byte goes when a string of ``WIDTH`` bytes that covers it also starts anywhere else.
Sorting every suffix of a corpus would move each text ``WIDTH`` times, so the array is
built in three steps, and all work alike: entries are range-partitioned by their leading
bytes with splitters that Spark samples, each bucket is sorted by multikey quicksort,
and equal neighbours are repeats. Ties are dealt out too, so a string that stands in
a third of all documents fills many buckets; each bucket's edges are therefore
compared with the other buckets' edges.

1. Every window of ``WIDTH`` bytes is represented by one suffix: of the places in its first
   ``SPAN`` bytes, the one with the least hash. Neighbouring windows mostly share it, and
   equal windows have it at the same place, so their suffixes agree in at least
   ``WIDTH - SPAN + 1`` bytes. Suffixes whose whole stretch of windows stands
   elsewhere too are decided here, as are those that nothing else begins like.
2. The rest, at the edges of repeats, enter with a suffix for every ``FINER[0]`` windows.
3. What is still open enters the array with every window.

Beyond the first eight bytes suffixes are compared by 64-bit fingerprints of
their remaining bytes.

Defined cases: a null text is empty; texts under ``WIDTH`` bytes lose nothing; repeated
rows repeat each other's text, so they lose all of it from ``WIDTH`` bytes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curricle.llm.byte_hashes import byte_blocks, eight_bytes, joined, mixed, signed
from curricle.llm.tables import apart, discard, store, together

WIDTH, SPAN = 200, 128
FINER = (8, 1)
BLOCK = 400_000
KEYS = ("lead", "rest", "whole")
KEY = ["doc_id", "text_hash"]


class Hashes:
    """Hashes of the strings of 8, 64 and 128 bytes from each place of some bytes on."""

    def __init__(self, data: np.ndarray):
        self.bytes8 = eight_bytes(np.concatenate([data, np.zeros(WIDTH + SPAN, np.uint8)]))
        self.of8 = h = mixed(self.bytes8)
        for n in (8, 16, 32):
            h = joined(h[:-n], h[n:])
        self.of64 = h
        self.of128 = joined(h[:-64], h[64:])

    def window(self, at: np.ndarray) -> np.ndarray:
        """Of ``WIDTH`` = 128 + 64 + 8 bytes."""
        return joined(joined(self.of128[at], self.of64[at + 128]), self.of8[at + 192])


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The representative suffixes of all windows of some texts, laid end to end.

    ``doc`` is the text's number, ``start`` the first window's place in it, ``n`` the
    number of windows, ``at`` the suffix's distance from the start, ``lead`` the suffix's first bytes, ``rest`` the hash of what all
    windows share from there on, and ``whole`` that of all bytes of the windows.
    """
    h = Hashes(data)
    # The place fills the low bits: equal hashes are then ranked from left to right.
    place = np.arange(len(data), dtype=np.uint64)
    least = (h.of8[: len(data)] & np.uint64(0xFFFFFF << 40)) | place
    for n in (1, 2, 4, 8, 16, 32, 64):
        least = np.minimum(least[:-n], least[n:])
    chosen = (least & np.uint64((1 << 40) - 1)).astype(np.int64)
    long = np.flatnonzero(np.diff(offsets) >= WIDTH)
    begin, end = offsets[long], offsets[long + 1] - WIDTH + 1
    change = np.zeros(len(data) + 1, bool)
    change[1: len(chosen)] = chosen[1:] != chosen[:-1]
    change[begin] = change[end] = True
    cuts = np.flatnonzero(change)
    text = np.searchsorted(begin, cuts, "right") - 1
    inside = (text >= 0) & (cuts < end[text])
    first, n = cuts[inside], np.append(cuts[1:], len(data))[inside] - cuts[inside]
    text, at = text[inside], chosen[first]
    last = first + n - 1 + WIDTH - 128
    whole = joined(joined(joined(h.of128[first], h.of128[(first + last) // 2]), h.of128[last]), n.astype(np.uint64))
    return {"doc": long[text], "start": first - begin[text], "n": n, "at": at - first,
            "lead": signed(h.bytes8[at]),
            "rest": signed(joined(h.of64[at], h.of8[at + 64])), "whole": signed(whole)}


def suffix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1: a row for each representative suffix of (doc_id, text_hash, bytes)."""
    names = [*KEY, "start", "n", "at", *KEYS]
    for batch in batches:
        ids = batch.select(KEY)
        for first, data, offsets in byte_blocks(batch.column("bytes"), BLOCK):
            # A long text is taken in parts that overlap, so that each window is in one part.
            for at in range(0, max(len(data) - WIDTH + 1, 1), 4 * BLOCK):
                part = data[at: at + 4 * BLOCK + WIDTH - 1]
                bounds = offsets if len(data) <= 4 * BLOCK else np.array([0, len(part)])
                if len(part) < WIDTH:
                    continue
                found = stretches(part, bounds)
                own = ids.take(pa.array(found["doc"] + first))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(found["start"] + at), pa.array(found["n"], pa.int32()), pa.array(found["at"], pa.int32()),
                     *[pa.array(found[k]) for k in KEYS]], names=names)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by several keys: quicksort by the first, then only ties by the next."""
    order = np.argsort(keys[0], kind="quicksort")
    group = np.zeros(len(order), np.int64)
    for last, key in zip(keys, keys[1:]):
        ranked = last[order]
        group = np.cumsum(np.append(0, (ranked[1:] != ranked[:-1]) | (np.diff(group) != 0))) if len(order) else group
        same = np.append(False, group[1:] == group[:-1])
        tied = np.flatnonzero(same | np.append(same[1:], False))
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
    return order


def sorted_buckets(entries: DataFrame, keys: tuple[str, ...], judge: Callable, schema: str) -> DataFrame:
    """Range-partition entries by their keys, sort each bucket, and keep what ``judge`` returns.

    The rows' own places are the last keys, so that equal strings can be dealt to
    several buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            bucket = pa.Table.from_batches(held)
            order = multikey_order([bucket[k].to_numpy() for k in keys])
            kept = judge(bucket, order, [bucket[k].to_numpy()[order] for k in keys])
            yield from kept.combine_chunks().to_batches()

    return entries.repartitionByRange(*keys, *KEY, "start").mapInArrow(run, schema)


def neighbours(same: np.ndarray) -> np.ndarray:
    """From "equals the one before" to "equals the one before or after"."""
    return same | np.append(same[1:], False)


def judge_stretches(bucket: pa.Table, order: np.ndarray, keys: list[np.ndarray]) -> pa.Table:
    """Keep suffixes that repeat as a whole or begin like a different one, and the bucket's edges."""
    alike = np.append(False, (keys[0][1:] == keys[0][:-1]) & (keys[1][1:] == keys[1][:-1]))
    equal = alike & np.append(False, keys[2][1:] == keys[2][:-1])
    repeated, open_ = neighbours(equal), neighbours(alike & ~equal)
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    keep = repeated | open_ | edge
    return (bucket.take(pa.array(order[keep])).append_column("repeated", pa.array(repeated[keep]))
            .append_column("open", pa.array(open_[keep])).append_column("edge", pa.array(edge[keep])))


def edges_compared(marks: DataFrame) -> DataFrame:
    """Compare the edge rows of all buckets, two for each bucket, with each other."""
    edges, others = marks.where("edge"), marks.where("not edge")
    alike, equal = Window.partitionBy("lead", "rest"), Window.partitionBy(*KEYS)
    edges = (edges.withColumn("open", F.col("open") | (F.min("whole").over(alike) != F.max("whole").over(alike)))
             .withColumn("repeated", F.col("repeated") | (F.count("*").over(equal) > 1)))
    return others.unionByName(edges).where("repeated or open")


def finer_entries(step: int) -> Callable:
    """Steps 2 and 3: a row for every ``step`` windows of the open stretches.

    They are counted off from the stretch's suffix, so equal windows are counted alike.
    """
    names = [*KEY, "start", "n", "at", *KEYS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.select(KEY)
            for i, (text, spans) in enumerate(zip(batch.column("bytes"), batch.column("open"))):
                data, runs = np.frombuffer(text.as_buffer(), np.uint8), spans.values
                fields = [runs.field(k).to_numpy().astype(np.int64) for k in ("start", "n", "at")]
                for k in range(0, len(runs), 2_000):
                    found = finer(data, *(f[k: k + 2_000] for f in fields), step)
                    own = ids.take(pa.array(np.full(len(found[0]), i)))
                    types = (pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 3)
                    yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found, types)], names=names)

    return run


def finer(data: np.ndarray, start: np.ndarray, n: np.ndarray, at: np.ndarray, step: int) -> list[np.ndarray]:
    """Columns start, n, at, lead, rest and whole of the parts of some stretches."""
    # The stretches' bytes are laid end to end; no hash that is used crosses their ends.
    sizes = n + WIDTH - 1
    count = at // step - (at - n + 1) // step + 1
    within = lambda c: np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
    h = Hashes(data[np.repeat(start, sizes) + within(sizes)])
    offset, start, n, at = (np.repeat(x, count) for x in (np.cumsum(sizes) - sizes, start, n, at))
    shared = at - step * ((at - n + 1) // step + within(count))
    first, last = np.maximum(shared - step + 1, 0), np.minimum(shared, n - 1)
    a, b, c = offset + first, offset + last, offset + shared
    whole = joined(joined(h.window(a), h.window(b)), (last - first).astype(np.uint64))
    return [start + first, last - first + 1, shared - first, signed(h.bytes8[c]),
            signed(joined(h.of128[c], h.of64[c + 128])), signed(whole)]


def merged_spans(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the bytes of runs of repeated windows: starts and ends of maximal spans."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + n + WIDTH - 1)[order]) if len(start) else start
    new = np.append(True, start[1:] > end[:-1]) if len(start) else np.zeros(0, bool)
    return start[new], end[np.append(new[1:], True)] if len(start) else start


RUNS = "array<struct<start:bigint,n:int,at:int>>"
RESULT = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def cut_texts(with_bytes: bool, put_off: bool) -> Callable:
    """Take the repeated bytes out of rows of (doc_id, text_hash, bytes, repeated, open).

    With ``put_off``, rows that still have open stretches pass unchanged, without a result;
    finished rows leave their text behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, open_ in zip(*(batch.column(c) for c in ("bytes", "repeated", "open"))):
                if put_off and len(open_.values):
                    rows.append((None,) * len(RESULT))
                    continue
                data, kept, at = memoryview(text.as_buffer()), [], 0
                runs = spans.values
                starts, ends = merged_spans(runs.field("start").to_numpy().astype(np.int64),
                                            runs.field("n").to_numpy().astype(np.int64))
                for a, b in zip(starts.tolist(), ends.tolist()):
                    kept.append(data[at:a])
                    at = b
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(rest), len(starts), hashlib.sha256(rest).hexdigest(),
                             rest if with_bytes else None))
            if rows:
                result = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.string(), pa.binary()))]
                columns = batch.select(KEY).columns
                if put_off:
                    done = pa.array([r[0] is not None for r in rows])
                    columns += [pc.if_else(done, pa.scalar(None, batch.column(c).type), batch.column(c))
                                for c in ("bytes", "repeated", "open")]
                names = [*KEY, *["bytes", "repeated", "open"] * put_off, *RESULT]
                yield pa.RecordBatch.from_arrays([*columns, *result], names=names)

    return run


def with_runs(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Adds each text's repeated and open stretches; repeated ones found before stay."""
    run = F.struct("start", "n", "at")
    grouped = (marks.groupBy(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"))
               .agg(F.collect_list(F.when(F.col("repeated"), run)).alias("more"),
                    F.collect_list(F.when(F.col("open"), run)).alias("open")))
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash"))
    none = F.array().cast(RUNS)
    before = [F.col("repeated")] * ("repeated" in texts.columns)
    return (texts.drop("open").join(grouped, same, "left")
            .select(*KEY, "bytes", F.concat(*before, F.coalesce("more", none)).alias("repeated"),
                    F.coalesce("open", none).alias("open")))


def remove_repeats(docs: DataFrame, with_bytes: bool = False) -> DataFrame:
    """What is left of every text without the bytes that repeated strings cover.

    Columns: doc_id, text_hash, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, if asked for, kept (the remaining bytes).
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, "
    entry = key + "start long, n int, at int, lead long, rest long, whole long"
    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    text = F.coalesce("text", F.lit(""))
    left = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))
    enter, source = suffix_entries, left.where(F.octet_length("bytes") >= WIDTH)
    done = []
    for step in (*FINER, None):
        entries = store(source.mapInArrow(enter, entry), "suffixes")
        marks = store(sorted_buckets(entries, KEYS, judge_stretches,
                                     entry + ", repeated boolean, open boolean, edge boolean"), "stretches")
        discard(entries)
        marked = with_runs(left, edges_compared(marks))
        if step:
            marked = store(marked.mapInArrow(cut_texts(with_bytes, True),
                                             f"{key}bytes binary, repeated {RUNS}, open {RUNS}, {result}"), "marked")
            done.append(marked.where("bytes is null").drop("bytes", "repeated", "open"))
            source = left = marked.where("bytes is not null").select(*KEY, "bytes", "repeated", "open")
            enter = finer_entries(step)
        else:
            done.append(marked.mapInArrow(cut_texts(with_bytes, False), key + result))
    whole = reduce(DataFrame.unionByName, done)
    return whole if with_bytes else whole.drop("kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, less their repeated passages; those that nothing is left of go.

    Characters that are cut in two at a passage's edge go as a whole. ``n_chars``, if there is
    such a column, is counted anew.
    """
    left = (remove_repeats(docs.select("doc_id", "text"), with_bytes=True).where("n_removed > 0")
            .select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "kept").distinct())
    same = F.col("row_id").eqNullSafe(F.col("own_id")) & (F.col("row_hash") == F.col("own_hash"))
    uncut = F.col("kept").isNull()
    joined = (apart(docs).join(left, same, "left")
              .withColumn("text", F.when(uncut, F.col("text")).otherwise(whole_characters(F.col("kept"))))
              .where(uncut | (F.trim("text") != "")))
    if "n_chars" not in docs.columns:
        return together(joined, docs.columns)
    n_chars = F.when(uncut, F.col("rest.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return together(joined, docs.columns, n_chars=n_chars)


def whole_characters(data: Column) -> Column:
    """Bytes as text, without the broken characters."""
    return F.replace(F.make_valid_utf8(data.cast("string")), F.lit("\ufffd"), F.lit(""))
