"""Removal of lines that stand in many documents.

A line's key is the line without white space at its ends and with A-Z lower-cased. Keys of at least
``MIN_CHARS`` characters found in at least ``MIN_DOCS`` documents stay only in the
largest document id that holds them.

Keys enter as 128-bit hashes. They are range-partitioned together with the documents' ids and sorted
by hash, document (largest first) and position, so a line that a third of all documents
share is dealt to many tasks. Each task streams over its rows and remembers, of the
current key, the rows of fewer than ``MIN_DOCS`` documents: one more document settles them. A key at a
partition's edge may go on in the next one; the rows that this leaves open, as few for each edge, are
compared at the end.

What is found is kept as one small bitmap for each document that loses lines, not as text.

Defined cases: a null or empty text is one empty line; rows with the same id count as one document, and
a null id as the smallest; repeated rows get the same result; a table without rows gives none.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curricle.llm.tables import discard, store

MIN_CHARS, MIN_DOCS = 20, 3
NO_ID = -(1 << 63)
ENTRY = ("high", "low", "doc", "text_hash", "line")
ENTRY_TYPES = ", ".join(f"{c} long" for c in ENTRY)


def document_key() -> list[Column]:
    """What tells a row of documents from others: its id and its text's hash."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")]


def line_entries(min_chars: int) -> Callable:
    """A row for each line whose key is long enough: the key's hash and where the line stands."""

    def long_enough(key: bytes) -> bool:
        return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, texts, places = [], [], []
            for i, text in enumerate(batch.column("bytes")):
                for place, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    if long_enough(key := line.strip()):
                        hashes.append(hashlib.blake2b(key, digest_size=16).digest())
                        texts.append(i)
                        places.append(place)
            parts = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            own = batch.select(["doc", "text_hash"]).take(pa.array(texts, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(parts[:, 0]), pa.array(parts[:, 1]), *own.columns,
                                              pa.array(places, pa.int64())], names=list(ENTRY))

    return run


def document_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted rows: the key's number, the document's number within the key, and the key's documents."""
    changes = rows[1:] != rows[:-1]
    new_key = np.append(True, changes[:, :2].any(1))
    starts, key = np.flatnonzero(new_key), np.cumsum(new_key) - 1
    nth = np.cumsum(new_key | np.append(True, changes[:, 2]))
    nth = nth - nth[starts][key] + 1
    return key, nth, nth[np.append(starts[1:], len(rows)) - 1][key]


def marked(rows: np.ndarray, docs: int | None = None) -> pa.RecordBatch:
    """Rows with the number of their one key's documents on the first, or none for lines that go."""
    counts = pa.nulls(len(rows), pa.int64()) if docs is None else pa.array([docs, *[0] * (len(rows) - 1)], pa.int64())
    return pa.RecordBatch.from_arrays([*map(pa.array, rows.T), counts], names=[*ENTRY, "docs"])


def repeated_lines(min_docs: int) -> Callable:
    """Of a sorted partition, the lines that go (``docs`` is null) and those that other partitions decide."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, settled, first_key = np.zeros((0, len(ENTRY)), np.int64), np.zeros(0, bool), None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
            settled = np.append(settled, np.zeros(batch.num_rows, bool))
            first_key = rows[0, :2] if first_key is None else first_key
            key, nth, total = document_counts(rows)
            last, first = key == key[-1], (rows[:, :2] == first_key).all(1)
            sure = np.where(last | first, nth >= min_docs, (nth > 1) & (total >= min_docs))
            yield marked(rows[sure & ~settled])
            open_ = first & ~last & (nth < min_docs)
            if open_.any():
                yield marked(rows[open_], int(total[0]))
            # The last key may go on: its open rows wait, with one settled row for all further documents.
            waits = last & (nth < min_docs)
            waits[np.flatnonzero(last & (nth >= min_docs))[:1]] = True
            held, settled = rows[waits], (nth >= min_docs)[waits]
        if len(held):
            yield marked(held[~settled], int(document_counts(held)[2][0]))

    return run


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of dropped lines as compressed bitmaps of kept ones, up to the last dropped line."""
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            gone = lines.values.to_numpy()
            keep = np.ones((gone.max() // 8 + 1) * 8, bool)
            keep[gone] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())], names=["doc", "text_hash", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, text_hash, keep) of each document that loses lines; ``min_docs`` is 2 or more.

    ``keep`` is a zlib-compressed bitmap with a bit for each line, highest bit first; lines after its end stay.
    """
    texts = docs.select(*document_key(), F.col("text").cast("binary").alias("bytes"))
    entries = store(texts.mapInArrow(line_entries(min_chars), ENTRY_TYPES), "lines")
    order = ["high", "low", F.desc("doc")]
    marks = store(entries.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "line")
                  .mapInArrow(repeated_lines(min_docs), ENTRY_TYPES + ", docs long"), "repeated-lines")
    discard(entries)
    key = Window.partitionBy("high", "low")
    edges = (marks.where("docs is not null").withColumn("largest", F.max("doc").over(key))
             .withColumn("docs", F.sum("docs").over(key)).where((F.col("doc") < F.col("largest")) & (F.col("docs") >= min_docs)))
    gone = marks.where("docs is null").select("doc", "text_hash", "line").unionByName(edges.select("doc", "text_hash", "line"))
    return (gone.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(packed, "doc long, text_hash long, keep binary"))


def kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the bitmaps to the texts."""
    for batch in batches:
        sizes, dropped, kept = [], [], []
        for text, keep in zip(batch.column("bytes"), batch.column("keep")):
            lines = (text.as_py() or b"").split(b"\n")
            rest = lines
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[: len(lines)]
                rest = list(compress(lines, np.append(bits, np.ones(len(lines) - len(bits), np.uint8))))
            sizes.append(len(lines))
            dropped.append(len(lines) - len(rest))
            kept.append(b"\n".join(rest))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()),
                                          pa.array(kept, pa.binary())], names=["doc_id", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines before dropping, n_dropped, and the kept text."""
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", *document_key(), F.col("text").cast("binary").alias("bytes"))
    found = (texts.join(keep_bitmaps(docs, min_chars, min_docs), ["doc", "text_hash"], "left").select("doc_id", "bytes", "keep")
             .mapInArrow(kept_lines, f"doc_id {key}, n_lines long, n_dropped long, kept binary"))
    return found.withColumn("kept", F.col("kept").cast("string"))


def line_digests(docs: DataFrame) -> DataFrame:
    """Numbers of lines, and a digest of what is kept, for each document."""
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
