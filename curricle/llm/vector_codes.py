"""Compression of vectors to short codes by a product quantizer with exact integer arithmetic.

Vectors are scaled to integers and cut into ``PARTS`` equal parts. Each part position has a codebook,
which ``ROUNDS`` rounds refine: every part is assigned to its nearest entry, then entries become their
parts' floored means.

Distances are pruned with fixed pivots (LAESA): the first codebooks' entries at ``PIVOTS`` places are the pivots,
and every part's distances to them are computed once and stored. In each round only the entries'
distances to the pivots are new. By the triangle inequality, the difference of both distances is a
lower bound for the distance between part and entry. Entries are tried in the order of their bounds, with exact integers,
until the next bound is over the best distance found.

A round reads the stored parts and returns one row of sums for each entry; only these sums, at most
``PARTS * ENTRIES`` rows, reach the driver. Codebooks are small and travel with the tasks.

Defined cases: vectors that are null or hold null or non-finite components are dropped. Fewer vectors than
``ENTRIES`` give fewer entries. Ties go to the smaller entry, and among equal ids to the smaller vector. Vectors
that are not as long as the one with the smallest id, and all where that length can't be cut into equal parts, keep their row with a
null code and error. Repeated rows count as often as they stand. A component so large that squared
distances could leave 64 bits (some 40,000 for 64 components) is an error.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricle.llm.tables import store

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
PIVOTS = (0, 5, 10, 15)


def squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares over the last axis."""
    return np.einsum("...i,...i->...", x, x)


def integer_vectors(vectors: DataFrame, columns: list[str], scale: int) -> DataFrame:
    """``columns`` and the scaled vector of each row whose components are all finite."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return (vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select(*columns, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def part_arrays(batch: pa.RecordBatch, n_parts: int) -> np.ndarray:
    """Vectors of one length as (part, row, component)."""
    flat = batch.column("vector").flatten().to_numpy()
    return np.ascontiguousarray(flat.reshape(batch.num_rows, n_parts, -1).swapaxes(0, 1))


def pivot_distances(pivots: np.ndarray) -> Callable:
    """Adds every part's distances to the pivots of its position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = part_arrays(batch, len(pivots))
            limit = math.isqrt((1 << 61) // (len(parts) * parts.shape[2]))
            if parts.max(initial=0) > limit or parts.min(initial=0) < -limit:
                raise ValueError(f"scaled vector components must lie between -{limit} and {limit}")
            far = np.stack([np.sqrt(squares(parts - pivots[:, None, p])) for p in range(pivots.shape[1])], 2)
            flat = pa.array(far.swapaxes(0, 1).reshape(-1))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (far.shape[0] * far.shape[2]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)],
                                             names=[*batch.schema.names, "pivots"])

    return run


def nearest(parts: np.ndarray, far: np.ndarray, book: np.ndarray, book_far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry of one codebook for each part.

    ``far`` and ``book_far`` hold distances to the pivots, of the parts and of the entries.
    """
    bounds = np.abs(far[:, None, 0] - book_far[None, :, 0])
    for p in range(1, far.shape[1]):
        np.maximum(bounds, np.abs(far[:, None, p] - book_far[None, :, p]), out=bounds)
    order = np.argsort(bounds, axis=1)
    # A little under the bound, for the distances are rounded; equal distances are then never pruned.
    bounds = np.maximum(np.take_along_axis(bounds, order, 1) * (1 - 1e-9) - 1e-3, 0) ** 2
    index = order[:, 0]
    best = squares(parts - book[index])
    for k in range(1, len(book)):
        rows = np.flatnonzero(bounds[:, k] <= best)
        if not len(rows):
            break
        entry = order[rows, k]
        found = squares(parts[rows] - book[entry])
        better = (found < best[rows]) | ((found == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = found[better], entry[better]
    return index, best


def assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """For each part position: the parts, their entries and squared distances."""
    parts = part_arrays(batch, len(books))
    far = batch.column("pivots").flatten().to_numpy().reshape(batch.num_rows, len(books), -1)
    for j, book in enumerate(books):
        book_far = np.sqrt(squares(book[:, None] - pivots[j][None]))
        yield parts[j], *nearest(parts[j], far[:, j], book, book_far)


def entry_sums(books: np.ndarray, pivots: np.ndarray) -> Callable:
    """Sums and numbers of the parts that each entry gets from one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for j, (parts, index, _) in enumerate(assigned(batch, books, pivots)):
                np.add.at(sums[j], index, parts)
                counts[j] += np.bincount(index, minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "sums"])

    return run


def refined(rows: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(books.shape[2])]
    found = (rows.mapInArrow(entry_sums(books, pivots), "part long, entry long, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect())
    books = books.copy()
    for part, entry, n, *sums in found:
        books[part, entry] = [int(s) // n for s in sums]
    return books


def codes(books: np.ndarray, pivots: np.ndarray, columns: list[str]) -> Callable:
    """The code and the summed squared distances of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(index, best) for _, index, best in assigned(batch, books, pivots)]
            digits = np.stack([index for index, _ in found], 1).astype(np.uint8)
            code = [row.tobytes().hex() for row in digits]
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(code, pa.string()),
                                              pa.array(sum(best for _, best in found), pa.int64())],
                                             names=[*columns, "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, columns: list[str], n_parts: int = PARTS, n_entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``columns`` (vec_id among them), code and error of each vector, and the codebooks (part, entry, component)."""
    whole = integer_vectors(vectors, columns, scale)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.select(columns).schema)
    first = [r["vector"] for r in whole.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).collect()]
    size = len(first[0]) if first else 0
    none = whole.select(*columns, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not size or size % n_parts:
        return none, np.zeros((n_parts, 0, 0), np.int64)
    start = np.array([v for v in first if len(v) == size], np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), n_parts, -1).swapaxes(0, 1))
    pivots = books[:, [p for p in PIVOTS if p < len(start)]]
    same = F.size("vector") == size
    rows = store(whole.where(same).mapInArrow(pivot_distances(pivots), f"{types}, vector array<long>, pivots array<double>"),
                 "vector-parts")
    for _ in range(rounds):
        books = refined(rows, books, pivots)
    found = rows.mapInArrow(codes(books, pivots, columns), f"{types}, code string, error long")
    return found.unionByName(none.where(~same)), books


def code_report(embeddings: DataFrame) -> DataFrame:
    """Code and error of each vector, the errors of its label, and a digest of the codebooks."""
    found, books = compress_vectors(embeddings, ["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    of_label = found.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(of_label, F.col("label").eqNullSafe(F.col("own_label")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
