"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into chunks that overlap; a short text is one chunk and stays in its task. Each chunk is split into pre-tokens and
encoded on its own, wherever Spark deals it. A chunk's first pre-tokens can be wrong, as
it starts anywhere; but the split depends only on what follows, so from the first
boundary that it shares with the chunk before it on, both agree. There they are
stitched. If a chunk shares no boundary in the overlap (one endless word), the text is
encoded in one go from the last boundary known to be right. Decoding joins the tokens' bytes.

Defined cases: a null text is empty and has no tokens; repeated rows give repeated
results; special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters.
CHUNK, OVERLAP = 200_000, 2_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from a rank file of two columns, the first in base64."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(pattern)
        self.encode_piece = lru_cache(50_000)(self.encoding.encode_ordinary)
        self.written = [str(i) for i in range(max(ranks.values(), default=-1) + 1)]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)

    def digests(self, ids: list[int]) -> tuple[int, str, str]:
        """Number of tokens, hash of the written ids, hash of the decoded bytes."""
        written = " ".join(map(self.written.__getitem__, ids))
        return (len(ids), hashlib.sha256(written.encode()).hexdigest(),
                hashlib.sha256(self.encoding.decode_bytes(ids)).hexdigest())

    def pieces(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Starts of the pre-tokens, places of their first tokens, and all tokens."""
        starts, firsts, ids = [], [], []
        for m in self.split.finditer(text):
            starts.append(m.start())
            firsts.append(len(ids))
            ids += self.encode_piece(m[0])
        return starts, firsts, ids

    def stitch(self, chunks: list[dict], size: int) -> list[int]:
        """Tokens of a text from its chunks' texts and pieces, in order."""
        ids: list[int] = []
        begin = 0  # where the present chunk's right part starts
        for k, now in enumerate(chunks):
            first = now["firsts"][np.searchsorted(now["starts"], begin)] if len(now["starts"]) else 0
            if k + 1 == len(chunks):
                return ids + list(now["ids"][first:])
            # The last pre-token may be cut short, so its end is no boundary.
            after = now["starts"][now["starts"] >= size] - size
            shared = np.intersect1d(after, chunks[k + 1]["starts"])
            if not len(shared):
                rest = now["text"][begin: size] + "".join(c["text"][:size] for c in chunks[k + 1: -1]) + chunks[-1]["text"]
                return ids + self.encode(rest)
            last = now["firsts"][np.searchsorted(now["starts"], shared[0] + size)]
            ids += list(now["ids"][first:last])
            begin = int(shared[0])
        return ids


class Vocabulary(dict):
    """Ranks by token, with the codec that each Python process makes of them once."""

    @cached_property
    def codec(self) -> Codec:
        return Codec(self)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = False, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), and the tokens themselves if asked for."""
    known = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))  # one vocabulary, a few MB
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = known.value.codec
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                starts, firsts, ids = codec.pieces(text.as_py())
                ids = codec.stitch([{"starts": starts, "firsts": firsts, "ids": ids}], chunk)
                rows.append((*codec.digests(ids), *[ids] * with_ids))
            columns = [pa.array(list(c)) for c in zip(*rows)] if rows else [[] for _ in names[1:]]
            if rows and with_ids:
                columns[-1] = columns[-1].cast(pa.list_(pa.int32()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(*batch.columns):
                text = text.as_py()
                for k in range(-(-len(text) // chunk)):
                    part = text[k * chunk: (k + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], doc_id.type), pa.array([text_hash.as_py()]),
                                                      pa.array([k], pa.int32()), pa.array([part])],
                                                     names=["doc_id", "text_hash", "k", "text"])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = known.value.codec
        for batch in batches:
            found = pd.DataFrame([codec.pieces(t) for t in batch["text"]], columns=["starts", "firsts", "ids"])
            yield pd.concat([batch.reset_index(drop=True), found], axis=1)

    def stitch(rows: pd.DataFrame) -> pd.DataFrame:
        codec = known.value.codec
        copies = int((rows["k"] == 0).sum())
        chunks = rows.sort_values("k").drop_duplicates("k").to_dict("records")
        ids = codec.stitch(chunks, chunk)
        return pd.DataFrame([(chunks[0]["doc_id"], *codec.digests(ids), *[ids] * with_ids)] * copies, columns=names)

    long = F.length("text") > chunk
    cut_schema = f"doc_id {kind}, text_hash long, k int, text string"
    stitched = (texts.where(long).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                .mapInArrow(cut, cut_schema).repartition("doc_id", "text_hash", "k")
                .mapInPandas(split, cut_schema + ", starts array<int>, firsts array<int>, ids array<int>")
                .groupBy("doc_id", "text_hash").applyInPandas(stitch, schema))
    return texts.where(~long).mapInArrow(whole, schema).unionByName(stitched)


def decode(ids: list[int], ranks: dict[bytes, int]) -> bytes:
    """The bytes of a list of tokens."""
    return Codec(ranks).encoding.decode_bytes(ids)
