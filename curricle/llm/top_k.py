"""Exact search for the largest inner products, by columnar branch and bound.

Vectors are dealt into blocks, and every block of queries meets every block of
candidates. There, candidates lie dimension by dimension. Scores are summed over a
few dimensions at a time; what the rest can still add or take away is bounded by the
lengths of both vectors' rests. A candidate whose upper bound is under the k-th best
lower bound leaves, and the arrays are compacted. The best of each block are merged.

Defined cases: vectors that are null or hold null or non-finite components take no
part; vectors of different lengths are never compared; rows with the query's own id
are no candidates; rows without an id are none either; repeated ids are repeated
candidates, and repeated rows are one query; fewer candidates than k give fewer rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK, CANDIDATE_BLOCK = 4_096, 16_384
DIMS = 16


def best_in_block(query: np.ndarray, query_id: int, vectors: np.ndarray, ids: np.ndarray,
                  rests: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates; ties go to smaller ids.

    ``vectors`` is (dimensions, candidates); ``rests[j]`` holds the candidates' lengths
    from dimension ``j * DIMS`` on.
    """
    alive = np.flatnonzero(ids != query_id)
    scores = np.zeros(len(alive), np.int64)
    whole = len(alive) == len(ids)
    for j, start in enumerate(range(0, len(query), DIMS)):
        part = vectors[start: start + DIMS]
        scores = scores + query[start: start + DIMS] @ (part if whole else part[:, alive])
        if len(alive) <= k or start + DIMS >= len(query):
            continue
        # Widened a little, for the lengths are rounded.
        slack = rests[j + 1][alive] * (np.linalg.norm(query[start + DIMS:].astype(np.float64)) * (1 + 1e-9)) + 1
        worst = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
        stay = scores + slack >= worst
        alive, scores, whole = alive[stay], scores[stay], whole and bool(stay.all())
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK,
          candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) from two tables of (vec_id, vector array<long>)."""
    n_queries = -(-max(queries.count(), 1) // query_block)
    n_candidates = -(-max(vectors.count(), 1) // candidate_block)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    left = queries.select("vec_id", "vector", size, block(n_queries).alias("q"), all_blocks(n_candidates).alias("c"))
    right = vectors.select("vec_id", "vector", size, all_blocks(n_queries).alias("q"), block(n_candidates).alias("c"))

    def arrays(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = t["vector"].combine_chunks()
        values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
        return t["vec_id"].to_numpy(), values.flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and held.num_rows:
            (query_ids, wanted), (ids, rows) = arrays(asked), arrays(held)
            columns = np.ascontiguousarray(rows.T)
            squares = rows.astype(np.float64) ** 2
            rests = [np.sqrt(squares[:, s:].sum(1)) for s in range(0, rows.shape[1], DIMS)]
            for query_id, query in zip(query_ids, wanted):
                own, scores = best_in_block(query, query_id, columns, ids, rests, k)
                found.append((np.full(len(own), query_id), own, scores))
        merged = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in merged))))

    parts = (left.groupBy("q", "c", "size").cogroup(right.groupBy("q", "c", "size"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(embeddings: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """Each ``every``-th vector's k largest inner products after scaling components to 1/256."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.forall("embedding", lambda x: F.coalesce(usable(x), F.lit(False))))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")))
    return top_k(rows, rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]), k)
