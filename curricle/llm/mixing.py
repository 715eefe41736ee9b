"""Mixing sources to target weights, in blocks of words.

The documents of a source are laid end to end in pseudorandom order and cut into
blocks of ``BLOCK`` words; the last may be shorter. A source's target decides how many
block slots it fills, and its last slot takes only the words still missing, so that small
sources meet their targets too. The slots are dealt to output shards by multinomial
draws, and slot j of a source takes the block that a pseudorandom permutation puts at
place j, the last block behind all others, starting over with another permutation when
all blocks are used. Slots and documents meet by block
number. All draws depend on the seed and the sizes only, so reruns agree.

Defined cases: null and empty texts have no words and are never taken; null is a
source of its own, the last one; repeated rows are documents of their own, and each
gives its words; without any words the mix is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curricle.llm.tables import apart, store, together, words

WEIGHTS = (3, 1, 2)
TOTAL_SHARE, MOST_REPEATS = 1.5, 2.0
BLOCK = 128
# Words to a run within which documents are put in line by one task, and to an output shard.
RUN_WORDS, SHARD_WORDS = 4_000_000, 32_000_000


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a size is shared among the others."""
    result, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            result[i] = most * sizes[i] if full else unit * weights[i]
            total -= result[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return result


def slots_for(target: int, size: int) -> tuple[int, int]:
    """How many slots hold ``target`` words of a source, and how many words the last of them takes."""
    if not target:
        return 0, 0
    passes, rest = divmod(target - 1, size)
    full, last = divmod(rest, BLOCK)
    return passes * -(-size // BLOCK) + full + 1, last + 1


def permuted(places: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places under a pseudorandom permutation of 0..n-1: a Feistel network, walked until inside."""
    half = ((np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, todo = places.astype(np.uint64), np.arange(len(places))
    while len(todo):
        h, m, left, right = half[todo], mask[todo], x[todo] >> half[todo], x[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        x[todo] = (left << h) | right
        todo = todo[x[todo] >= n[todo].astype(np.uint64)]
    return x.astype(np.int64)


def in_line(sized: DataFrame, total: int) -> DataFrame:
    """Adds ``first``: words of the same source that stand before the document.

    Documents are dealt to runs by hash; sums of runs and sums within a run add up, so
    that no task sees a whole source.
    """
    runs = max(1, -(-total // RUN_WORDS))
    order = F.xxhash64(F.lit(7), "doc_id", "text_hash")
    dealt = sized.withColumn("order", order).withColumn("run", F.pmod(F.xxhash64("order"), F.lit(runs)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
              .withColumn("run_first", F.coalesce(F.sum("run_size").over(
                  before(Window.partitionBy("source").orderBy("run"))), F.lit(0)))
              .select(F.col("source").alias("run_source"), F.col("run").alias("run_no"), "run_first"))
    own = F.coalesce(F.sum("size").over(before(Window.partitionBy("source", "run").orderBy("order", "doc_id"))), F.lit(0))
    return (dealt.withColumn("own_first", own)
            .join(starts, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_no")))
            .select(*sized.columns, (F.col("run_first") + F.col("own_first")).alias("first")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """All documents with sizes and targets, and the mix.

    The mix has one row for each piece of a document in a slot: ``shard``, ``slot``,
    ``source``, ``pass`` (how often the block was used before), ``doc_id``,
    ``text_hash``, ``from_word`` and ``to_word``. Sources are few enough for the driver, which gets
    one number for each.
    """
    spark = docs.sparkSession
    sized = store(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                              F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    names, sizes = [r["source"] for r in by_source], [r["size"] for r in by_source]
    total = sum(sizes)
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], TOTAL_SHARE * total)
    blocks = [-(-n // BLOCK) for n in sizes]
    slots = [slots_for(round(t), n) for t, n in zip(goal, sizes)]
    shards = max(1, -(-int(sum(goal)) // SHARD_WORDS))
    random = np.random.default_rng(seed)
    dealt = []
    for i, (n, last) in enumerate(slots):
        counts = random.multinomial(n, np.full(shards, 1 / shards))
        dealt += [(i, shard, int(end - c), int(end), blocks[i], n, last) for shard, (c, end)
                  in enumerate(zip(counts, np.cumsum(counts))) if c]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, shard, start, end, n, slots, last = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for i in range(batch.num_rows):
                for at in range(start[i], end[i], 100_000):
                    slot = np.arange(at, min(at + 100_000, end[i]))
                    again = slot // n[i]
                    key = ((again + seed) * 1_000_003 + source[i]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
                    place, whole = slot % n[i], max(n[i] - 1, 1)
                    block = np.where(place == n[i] - 1, place,
                                     permuted(np.minimum(place, whole - 1), np.full(len(slot), whole), key))
                    take = np.where(slot == slots[i] - 1, last[i], BLOCK)
                    same = lambda x: np.full(len(slot), x)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.astype(np.int64)) for x in (same(source[i]), same(shard[i]), slot, again, block, take)],
                        names=["source_no", "shard", "slot", "pass", "block", "take"])

    slot_rows = (spark.createDataFrame(dealt or [(0, 0, 0, 0, 1, 0, 0)],
                                       "source_no long, shard long, start long, stop long, n long, slots long, last long")
                 .repartition(max(1, min(len(dealt), shards * 4)))
                 .mapInArrow(choose, "source_no long, shard long, slot long, pass long, block long, take long"))
    sources = spark.createDataFrame([(s, i, n, t) for i, (s, n, t) in enumerate(zip(names, sizes, goal))],
                                    "own_source string, source_no long, source_size long, target double")
    sized = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source"))
    pieces = (in_line(sized.where(F.col("size") > 0), total)
              .select("doc_id", "text_hash", "source", "source_no", "size", "first", F.explode(F.sequence(
                  F.floor(F.col("first") / BLOCK), F.floor((F.col("first") + F.col("size") - 1) / BLOCK))).alias("block")))
    # Slots grow with the corpus, but Spark takes what a few generating rows give for small and would broadcast it.
    mixed = (slot_rows.hint("merge").join(pieces, ["source_no", "block"])
             .select("shard", "slot", "source", "pass", "doc_id", "text_hash",
                     F.greatest(F.col("block") * BLOCK - F.col("first"), F.lit(0)).alias("from_word"),
                     F.least(F.col("block") * BLOCK + F.col("take") - F.col("first"), F.col("size")).alias("to_word"))
             .where(F.col("from_word") < F.col("to_word")))
    return sized, mixed


def taken_words(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    sized, mixed = mix(docs)
    taken = (mixed.groupBy(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"))
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    # Rows that are repeated share what was taken of them.
    copies = Window.partitionBy("doc_id", "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("text_hash").eqNullSafe(F.col("taken_hash"))
    return (sized.withColumn("copies", F.count("*").over(copies)).join(taken, same, "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.floor(F.col("taken") / F.col("copies")), F.lit(0)).alias("taken")))


WORD = re.compile(r"[^ \t-\r]+")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    A row is what one pass took of a document, in the document's order; parts that did
    not stand next to each other are joined by a line break. Other columns than the text and
    its length stay as they were.
    """
    _, mixed = mix(docs)
    spans = (mixed.groupBy("doc_id", "text_hash", "pass")
             .agg(F.array_sort(F.collect_set(F.struct("from_word", "to_word"))).alias("spans"))
             .select(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"), "spans"))
    # Texts in the mix are never null, so both kinds of hashes agree.
    same = F.col("row_id").eqNullSafe(F.col("taken_id")) & (F.col("row_hash") == F.col("taken_hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                places = [m.span() for m in WORD.finditer(text)]
                runs: list[list[int]] = []
                for s in spans:
                    if runs and s["from_word"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s["to_word"])
                    else:
                        runs.append([s["from_word"], s["to_word"]])
                texts.append(text if runs == [[0, len(places)]] else
                             "\n".join(text[places[a][0]: places[b - 1][1]] for a, b in runs))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("rest")], names=["text", "rest"])

    whole = apart(docs).join(spans, same).select("text", "rest", "spans")
    cut_docs = whole.mapInArrow(cut, whole.select("text", "rest").schema)
    n_chars = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return together(cut_docs, docs.columns, **n_chars)
