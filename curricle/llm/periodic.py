"""Periodic runs: stretches of words that repeat themselves over and over.

A run is a longest stretch whose words ``period`` apart are the same, with at least
``MIN_WORDS`` words and two periods. Runs are found by internal pattern matching:

1. Prefix doubling sorts all suffixes of a text. On its way it gives every block of 2, 4, 8 ...
   words a class that equal blocks share: a stretch of the suffix array.
2. A run of period p holds a block whose copy follows p words later. For each length 2**k,
   blocks that half overlap look for their next occurrences at the distances that this
   length serves. A wavelet tree over the suffix array answers this: how many of the
   class's places lie in the window, and which come first.
3. Occurrences this near to each other form an arithmetic progression. Its first two members and
   its size give all candidate periods.
4. Each candidate is extended to both sides by comparing blocks of falling length.

Texts are worked on together, some hundred thousand bytes at a time; a block that crosses two
texts equals no other. Memory is some 200 bytes for each word of the longest text with repeats.

Defined cases: a null or empty text has no words and no runs; repeated rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricle.llm.wavelet import WaveletTree

MIN_WORDS = 12
# A run of 12 words or more has 6 or more whose copy follows one period later. They hold a whole
# one of the half overlapping blocks of 2**SHORTEST words.
SHORTEST = 2
BLOCK, SLICE = 400_000, 200_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key how many are smaller, and the order of the keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return rank, order


def doubled(rank: np.ndarray, width: int) -> np.ndarray:
    """Sort keys for twice as many words, from the ranks of ``width`` words."""
    return rank * (len(rank) + 1) + np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))


def block_classes(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The classes of all blocks of 1, 2, 4 ... words, until none repeats, and the suffix array."""
    rank, order = ranks(words)
    classes = [rank]
    while (rank[order] != np.arange(len(rank))).any():
        rank, order = ranks(doubled(rank, 1 << len(classes) - 1))
        classes.append(rank)
    return classes, order


def agreement(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` > ``a`` on, or before them."""
    n, length = len(classes[0]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(classes))):
        shift = -length - (1 << k) if back else length
        x, y = a + shift, b + shift
        inside = (x >= 0) & (y < n)
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        length += (inside & (classes[k][x] == classes[k][y])).astype(np.int64) << k
    return length


def candidates(classes: list[np.ndarray], places: WaveletTree, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks of 2**k words, with the distances at which they occur again."""
    size, n = 1 << k, len(classes[0])
    members = np.bincount(classes[k], minlength=n)
    blocks = np.arange(0, n - size + 1, size // 2)
    blocks = blocks[members[classes[k][blocks]] > 1]
    nearest = 1 if k == SHORTEST else 3 * size // 2 - 1
    # Only among ``size`` + 1 neighbouring places are occurrences sure to be a progression.
    windows = [(nearest, nearest + size), (nearest + size + 1, 3 * size - 2)]
    for at in (blocks[i: i + SLICE] for i in range(0, len(blocks), SLICE)):
        for low, high in windows:
            first = classes[k][at]
            last = first + members[first]
            before = places.count_less(first, last, np.minimum(at + low, n))
            count = places.count_less(first, last, np.minimum(at + high + 1, n)) - before
            some = count > 0
            start, first, last, before, count = (x[some] for x in (at, first, last, before, count))
            distance = places.successor(first, last, before) - start
            more = count > 1
            step = np.zeros(len(start), np.int64)
            step[more] = (places.successor(first[more], last[more], before[more] + 1) - start[more]) - distance[more]
            # Where all words up to an occurrence have the block's own short period, only that period counts.
            skipped, long = np.zeros(len(start), np.int64), np.flatnonzero((count > 2) & (distance > step))
            alike = step[long] + agreement(classes, start[long], start[long] + step[long])
            skipped[long] = np.clip((alike - size - distance[long]) // step[long] + 1, 0, count[long])
            left = count - skipped
            nth = np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left) + np.repeat(skipped, left)
            yield np.repeat(start, left), np.repeat(distance, left) + nth * np.repeat(step, left)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period; equal numbers are equal words."""
    classes, suffixes = block_classes(words)
    places, found = WaveletTree(suffixes), [np.zeros((0, 3), np.int64)]
    for k in range(SHORTEST, len(classes) - 1):
        for at, period in candidates(classes, places, k):
            start = at - agreement(classes, at, at + period, back=True)
            length = at + period + agreement(classes, at, at + period) - start
            run = length >= np.maximum(MIN_WORDS, 2 * period)
            found.append(np.unique(np.stack([start[run], length[run], period[run]], 1), axis=0))
    # Multiples of a run's period give the same stretch again; the least one is its period.
    runs = np.unique(np.concatenate(found), axis=0)
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    return runs[new][np.lexsort((runs[new][:, 2], runs[new][:, 0]))]


def with_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words of texts in which some block of the shortest length repeats."""
    rank = words
    for k in range(SHORTEST + 1):
        rank, order = ranks(doubled(rank, 1 << k - 1) if k else rank)
    repeated = np.bincount(rank, minlength=len(rank))[rank] > 1
    return np.bincount(text, repeated)[text] > 0


def runs_of_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts, given as words: text numbers, and rows (start, length, period)."""
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    if not len(text):
        return text, np.zeros((0, 3), np.int64)
    ids = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
    words = ids.indices.to_numpy().astype(np.int64) + text * len(ids.dictionary)
    some = np.flatnonzero(with_repeats(words, text))
    runs = find_runs(words[some]) if len(some) else np.zeros((0, 3), np.int64)
    runs[:, 0] = some[runs[:, 0]]
    own = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(sizes) - sizes)[own]
    return own, runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, with one period left of each run, joined by blanks."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change)[:-1] == 0))


def grouped_by_size(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, up to about ``BLOCK`` bytes at a time."""
    held, size = [], 0
    for text in texts:
        data = text.as_py() or b""
        held.append(data.split())
        size += len(data)
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in grouped_by_size(batch.column("bytes")):
            own, runs = runs_of_texts(texts)
            bounds = np.searchsorted(own, np.arange(len(texts) + 1))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))
            collapsed = [collapse(t, runs[a:b]) for t, a, b in zip(texts, bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(texts)), pa.array([len(t) for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), pa.array(collapsed, pa.binary())],
                names=["doc_id", "n_words", "runs", "collapsed"])
            done += len(texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, runs (start, length, period) and the collapsed text.

    Of every run only the first period stays in ``collapsed``; its words are joined by blanks.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("bytes")).mapInArrow(
        batch_runs, f"doc_id {key}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    rank = lambda r: F.struct(-r["length"], r["start"], r["period"])
    longest = F.array_min(F.transform("runs", rank))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
                              r["period"].cast("string"), F.lit("\n"))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
