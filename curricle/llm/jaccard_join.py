"""Near-duplicate groups: an exact Jaccard join of word n-gram sets by parity sketches.

Two sets with a Jaccard similarity of ``t`` or more differ in few elements: at most D,
which follows from their sizes. Documents of similar size form a band with one D. Each
set is dealt by hash into more than D slices, and the elements of a slice are
XOR-ed together. Two linked sets have more slices than differences, so they agree in
at least one slice and its XOR; documents meet there. Whatever meets is compared:
sketches with one parity bit per element differ in at most as many bits as the sets
differ in elements, so most pairs end there, and the rest are compared in full.

Documents with equal sets are one entry all the way. Those that share slices are
grouped around the smallest of each slice; a large group is cut into blocks, and every
two blocks meet. Pairs that are already connected are skipped, so groups of copies
give few edges.

Defined cases: texts without words are linked with nothing and are their own component;
a null id can only be a component's id if no other document belongs to it; repeated rows
are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curricle.llm.byte_hashes import U, byte_blocks, mixed, signed
from curricle.llm.components import connected_components
from curricle.llm.shingles import shingle_sets
from curricle.llm.tables import apart, store, together

BLOCK_BYTES = 400_000
# Documents of a group that are compared in one piece.
GROUP_BLOCK = 2_000
BAND_RATIO = 1.5


@dataclass(frozen=True)
class Similarity:
    """Links need ``100 * intersection >= percent * union`` on sets of ``words``-word shingles."""

    words: int
    percent: int

    def bands(self) -> np.ndarray:
        """Lower limits of the bands: the smaller set of a pair decides on the band.

        Bands are so wide that linked sets are in the same band or in neighbouring ones.
        """
        limits = [1]
        while limits[-1] < 1 << 40:
            limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_RATIO), 100 * limits[-1] // self.percent))
        return np.array(limits)

    def differences(self, smaller: np.ndarray) -> np.ndarray:
        """Most elements in which sets can differ; their intersection has ``smaller`` at most."""
        return (100 - self.percent) * smaller // self.percent

    def linked(self, shared, a, b):
        return 100 * shared >= self.percent * (a + b - shared)


def set_hash(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set of hashes, whatever their order."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return signed(mixed(np.add.reduceat(hashes, starts) ^ mixed(np.bitwise_xor.reduceat(hashes, starts))))


def sets_of(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a binary column: numbers of non-empty texts, starts of their sets, hashes."""
    for first, data, offsets in byte_blocks(column, BLOCK_BYTES):
        text, hashes = shingle_sets(data, offsets, words)
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else text
        yield text[starts] + first, starts, hashes


def slices(hashes: np.ndarray, starts: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Set numbers and keys of all slices in which linked sets can meet."""
    limits = like.bands()
    most = like.differences(limits[1:] - 1)
    size = np.diff(np.append(starts, len(hashes)))
    band = np.searchsorted(limits, size, "right") - 1
    # As the larger set of a pair, a set can also belong to the band below.
    below = (band > 0) & (like.percent * size <= 100 * (limits[band] - 1))
    sets = np.append(np.arange(len(size)), np.flatnonzero(below))
    band = np.append(band, band[below] - 1)
    order = np.argsort(sets, kind="stable")
    found = []
    for own in (order[np.append(True, np.diff(sets[order]) > 0)], np.flatnonzero(np.arange(len(sets)) >= len(size))):
        # Once for all sets in their own band, once for those that are in the band below as well.
        if not len(own):
            continue
        number, b = sets[own], band[own]
        count = most[b] + most[b] // 3 + 1
        each = size[number]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        h = hashes[np.repeat(starts[number], each) + within]
        who = np.repeat(np.arange(len(own)), each)
        # Hashes ascend within a set, so slices of the number range are runs.
        piece = ((h >> U(32)) * count[who].astype(np.uint64) >> U(32)).astype(np.int64)
        run = np.flatnonzero(np.append(True, (who[1:] != who[:-1]) | (piece[1:] != piece[:-1])))
        key = mixed(np.bitwise_xor.reduceat(h, run) + mixed((b[who[run]] << 40 | piece[run]).astype(np.uint64)))
        found.append((number[who[run]], key))
        # Two sets with many empty slices could agree in these only. Of such sets the smallest elements are keys too:
        # two linked ones share one, for they have so many in common.
        empty = count - np.bincount(who[run], minlength=len(own))
        bare = np.flatnonzero(empty >= count - most[b])
        leading = size[number[bare]] - -(-like.percent * size[number[bare]] // 100) + 1
        within = np.arange(leading.sum()) - np.repeat(np.cumsum(leading) - leading, leading)
        first = hashes[np.repeat(starts[number[bare]], leading) + within]
        found.append((np.repeat(number[bare], leading), mixed(first + mixed(np.repeat(b[bare], leading).astype(np.uint64)))))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def sketch(members: np.ndarray, hashes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Parity sketches: each element flips one of ``bits`` bits of its set's row."""
    place = members * bits + (hashes % U(bits)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=n * bits) & 1).astype(np.uint8).reshape(n, bits), axis=1).view(np.uint64)


def group_links(names: np.ndarray, starts: np.ndarray, hashes: np.ndarray, block: np.ndarray,
                like: Similarity) -> list[tuple[int, int]]:
    """Edges that connect exactly what the links between some sets connect.

    Sets of two blocks are only compared across: each block is compared with itself apart.
    """
    n, size = len(names), np.diff(np.append(starts, len(hashes)))
    member = np.repeat(np.arange(n), size)
    _, element = np.unique(hashes, return_inverse=True)
    bits = 64 * int(np.clip(like.differences(size.max()) // 8, 4, 64))
    rows = sketch(member, hashes, n, bits)
    component, edges = np.arange(n), []
    present = np.zeros(element.max() + 1, bool)
    one_block = bool((block == block[0]).all())
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero((component[i + 1:] != component[i]) & (one_block | (block[i + 1:] != block[i])))
        small, large = np.minimum(size[i], size[others]), np.maximum(size[i], size[others])
        others = others[100 * small >= like.percent * large]
        differ = np.bitwise_count(rows[others] ^ rows[i]).sum(1)
        others = others[differ <= like.differences(np.minimum(size[i], size[others]))]
        if not len(others):
            continue
        own = element[starts[i]: starts[i] + size[i]]
        present[own] = True
        for j in others:
            if component[j] != component[i]:
                shared = int(present[element[starts[j]: starts[j] + size[j]]].sum())
                if like.linked(shared, int(size[i]), int(size[j])):
                    edges.append((int(names[i]), int(names[j])))
                    component[component == component[j]] = component[i]
        present[own] = False
    return edges


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, component_id) for every document.

    ``set_id`` is equal for equal sets. ``component_id`` is the smallest doc_id that can be
    reached over links.
    """
    like = Similarity(words, percent)
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, name = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for number, starts, hashes in sets_of(batch.column("bytes"), words):
                size[number] = np.diff(np.append(starts, len(hashes)))
                name[number] = set_hash(hashes, starts)
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "text_hash"]).columns, pa.array(size),
                                              pa.array(name, mask=size == 0)],
                                             names=["doc_id", "text_hash", "n_shingles", "set_id"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, starts, hashes in sets_of(batch.column("bytes"), words):
                if len(starts):
                    number, key = slices(hashes, starts, like)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(set_hash(hashes, starts)[number])],
                                                     names=["slice", "set_id"])

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        edges: list[tuple[int, int]] = []
        names, blocks, starts, hashes, at = [], [], [], [], 0
        for chunk in table.to_batches():
            ids = chunk.column("set_id").to_numpy()
            for number, start, h in sets_of(chunk.column("bytes"), words):
                names.append(ids[number])
                blocks.append(chunk.column("block").to_numpy()[number])
                starts.append(start + at)
                hashes.append(h)
                at += len(h)
        names, blocks, starts, hashes = (np.concatenate(x) for x in (names, blocks, starts, hashes))
        names, first = np.unique(names, return_index=True)
        if len(names) > 1:
            size = np.diff(np.append(starts, len(hashes)))[first]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            hashes = hashes[np.repeat(starts[first], size) + within]
            edges = group_links(names, np.cumsum(size) - size, hashes, blocks[first], like)
        a, b = zip(*edges) if edges else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    measured = store(texts.mapInArrow(measure, f"doc_id {kind}, text_hash long, n_shingles long, set_id long"), "sets")
    # A slice holds different sets only, for equal ones have one name.
    meeting = Window.partitionBy("slice")
    near = (texts.mapInArrow(deal, "slice long, set_id long")
            .select("set_id", F.min("set_id").over(meeting).alias("center"), F.max("set_id").over(meeting).alias("other"))
            .where("center != other").select("set_id", "center").distinct())
    near = store(near, "near")
    blocks = (near.groupBy("center").count()
              .select("center", F.ceil(F.col("count") / GROUP_BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    near = (near.join(blocks, "center").withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "center", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    # Texts are fetched once for each set, from its first document.
    wanted = (measured.join(near.select("set_id").distinct(), "set_id")
              .groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
              .select("set_id", F.col("first.doc_id").alias("own_id"), F.col("first.text_hash").alias("own_hash")))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    edges = (texts.join(wanted, same).select("set_id", "bytes").join(near, "set_id")
             .groupBy("center", "i", "j").applyInArrow(verify, "a long, b long"))
    joined = connected_components(edges)
    placed = (measured.join(joined, F.col("set_id") == F.col("node"), "left")
              .withColumn("group", F.coalesce("component", "set_id")).drop("node", "component"))
    least = placed.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return (placed.join(least, F.col("group") == F.col("of"), "left")
            .select("doc_id", "text_hash", "n_shingles", "set_id",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def first_of_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: the one that has the smallest id.

    Of a repeated row one stays. Texts without words are in no group and all stay.
    """
    groups = store(near_duplicates(docs.select("doc_id", "text"), words, percent), "groups")
    keys = groups.groupBy("doc_id", "text_hash", "n_shingles", "component_id", "set_id").agg(F.count("*").alias("rows"))
    first = (keys.where("n_shingles > 0")
             .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("set_id")))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "rows")).alias("first"))
             .select("first.doc_id", "first.text_hash", "first.rows"))
    kept = first.union(keys.where("n_shingles = 0").select("doc_id", "text_hash", F.lit(1))).toDF("own_id", "own_hash", "rows")
    same = F.col("row_id").eqNullSafe(F.col("own_id")) & (F.col("row_hash") == F.col("own_hash"))
    rows = apart(docs)
    # Only repeated rows, rare ones, are compared as rows; both joins read the same shuffle.
    once = together(rows.join(kept.where("rows = 1"), same), docs.columns)
    more = together(rows.join(kept.where("rows > 1"), same), docs.columns).dropDuplicates(["doc_id", "text"])
    return once.unionByName(more)
