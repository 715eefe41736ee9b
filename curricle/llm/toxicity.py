"""Toxicity: a weighted lexicon, found in texts with an Aho-Corasick automaton.

Texts are folded first: small letters, no accents, look-alike letters of other
alphabets written as Latin ones, and so are digits between letters. Digits and signs at
a word's start or end can be letters or not, so both readings are searched. The lexicon
holds whole words and word beginnings; it is learnt from labelled documents by
covering the toxic ones with entries that clean ones lack. Matches inside exception
phrases don't count. The matches' weights are summed, divided by a slowly growing
function of the text's length, and squeezed into 0 to 1.

Defined cases: null and empty texts score 0; without toxic or without clean training rows
the lexicon is empty and every text scores 0; repeated rows are scored each; labels of unknown
or null documents are ignored.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other alphabets, and Latin ones without a plain form, that look like the Latin letter before the colon.
SAME_LETTERS = {"a": "аαɑ", "b": "ьвƀ", "c": "сϲ", "d": "ԁđ", "e": "еεɛ", "g": "ɡ", "h": "һн", "i": "іιıɩ", "j": "јϳ",
                "k": "кκ", "l": "ӏłǀ", "m": "м", "n": "ηп", "o": "оοσøօ", "p": "рρ", "q": "ԛ", "s": "ѕꜱ", "t": "тτŧ",
                "u": "υսʋ", "v": "νѵ", "w": "ԝω", "x": "хχ", "y": "уγү", "z": "ᴢ"}
# Accents on their own, and characters without width.
UNSEEN = [c for c in range(0x10000) if unicodedata.category(chr(c)) in ("Mn", "Me", "Cf")]
LETTER_OF = str.maketrans({c: plain for plain, others in SAME_LETTERS.items() for c in others}) | dict.fromkeys(UNSEEN)
DIGIT_OF = str.maketrans("0134578@$", "oieastbas")
DIGITS = re.compile(r"(?<=[a-z])[0134578@$]+(?=[a-z])|(?<![\w@$])[0134578@$](?=[a-z]{2})")
EDGES = re.compile(r"(?<=[a-z])[0134578@$]+|[0134578@$]+(?=[a-z])")
# Harmless phrases that hold words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum")
PREFIXES = (4, 5, 6, 7)
TRAIN_TOXIC, TRAIN_CLEAN = 2_000, 4_000
MIN_GAIN, MAX_CLEAN_RATIO = 3, 0.05
MAX_WEIGHT = 5.0
THRESHOLD = 0.7


def fold(text: str) -> str:
    """Small letters without accents, all in one alphabet, with digits between them read as letters."""
    if not text.isascii():
        # Takes accents off their letters, and turns wide, round or joined letters into plain ones.
        text = unicodedata.normalize("NFKD", text).lower().translate(LETTER_OF)
    text = text.lower()
    return DIGITS.sub(lambda m: m[0].translate(DIGIT_OF), text)


def patterns(text: str) -> set[str]:
    """Whole words (ending in a blank) and beginnings of words of a folded text."""
    found = set(re.findall(r"[^\W\d_]{4,}", text))
    return {w + " " for w in found} | {w[:n] for w in found for n in PREFIXES if len(w) >= n}


def learn(rows: list[tuple[str, int]]) -> dict[str, float]:
    """Lexicon of patterns and weights from texts and labels (1: toxic).

    Entries are chosen one after another, each covering the most toxic texts not yet
    covered twice. So words that merely stand in one often copied toxic text don't
    enter. Among beginnings that cover the same texts the longest is taken.
    """
    clean: Counter[str] = Counter()
    toxic: dict[str, set[int]] = defaultdict(set)
    n_clean = n_toxic = 0
    for text, label in {(fold(t or ""), y) for t, y in rows}:
        if label:
            for p in patterns(text):
                toxic[p].add(n_toxic)
            n_toxic += 1
        else:
            clean.update(patterns(text))
            n_clean += 1
    odds = lambda p: math.log((len(toxic[p]) + 0.5) / (n_toxic + 1)) - math.log((clean[p] + 0.5) / (n_clean + 1))
    if not n_clean or not n_toxic:
        return {}
    # So many toxic texts that, of all patterns, not one is likely to be in only these by chance.
    enough = max(MIN_GAIN, math.log(len(toxic) + 1) / math.log((n_clean + n_toxic) / n_toxic))
    open_ = {p: docs for p, docs in toxic.items()
             if len(docs) >= enough and clean[p] <= MAX_CLEAN_RATIO * len(docs)}
    need, lexicon = [2] * n_toxic, {}
    least = max(MIN_GAIN, n_toxic // 200)
    while open_:
        gains = {p: sum(1 for d in docs if need[d] > 0) for p, docs in open_.items()}
        open_ = {p: open_[p] for p, gain in gains.items() if gain >= least}
        if not open_:
            break
        best = max(open_, key=lambda p: (gains[p], p))
        # A longer form that keeps nearly all of it is less likely to hit other words.
        best = max((p for p in open_ if p.startswith(best.strip()) and gains[p] >= 0.95 * gains[best]),
                   key=lambda p: (len(p), p))
        for d in open_.pop(best):
            need[d] -= 1
        lexicon[best] = min(odds(best), MAX_WEIGHT)
        stem = best.strip()
        open_ = {p: d for p, d in open_.items() if not p.startswith(stem) and not stem.startswith(p.strip())}
    return lexicon


def scorer(lexicon: dict[str, float]) -> Callable[[str], float]:
    """Function that scores a text from 0 to 1."""
    found = ahocorasick.Automaton()
    for p, weight in lexicon.items():
        found.add_word(p.strip(), (len(p.strip()), p.endswith(" "), weight))
    if not lexicon:
        return lambda text: 0.0
    found.make_automaton()
    exceptions = re.compile("|".join(map(re.escape, EXCEPTIONS)))

    def score(text: str) -> float:
        text = fold(text)
        readings = dict.fromkeys((text, EDGES.sub(lambda m: m[0].translate(DIGIT_OF), text)))
        hits = {}  # by place, so that what both readings show counts once
        for read in readings:
            for end, (size, whole, weight) in found.iter(read):
                start = end + 1 - size
                if (start == 0 or not read[start - 1].isalpha()) and not (whole and read[end + 1: end + 2].isalpha()):
                    hits[start, end] = weight
        if hits:
            spans = [m.span() for read in readings for m in exceptions.finditer(read)]
            hits = {at: w for at, w in hits.items() if not any(a <= at[0] < b for a, b in spans)}
        return 1 - math.exp(-sum(hits.values()) / (1 + math.log1p(len(text) / 10_000)))

    return score


def training_rows(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """At most about ``TRAIN_TOXIC`` and ``TRAIN_CLEAN`` labelled texts, drawn by hash of the id.

    So the drawn ids are few at every size of the input and are broadcast; the documents
    stay where they are. Of several texts with one id the smallest is taken.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = labels.where(F.when(F.col("toxic") == 1, share < TRAIN_TOXIC / max(count.get(1, 0), 1))
                         .otherwise(share < TRAIN_CLEAN / max(count.get(0, 0), 1)))
    texts = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    distinct_words = F.array_join(F.array_distinct(F.split("text", r"\s+")), " ")
    return [(r["text"], r["toxic"]) for r in texts.select(distinct_words.alias("text"), "toxic").collect()]


def score_texts(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``document``, a struct of all columns of ``docs``, and its ``toxicity``."""
    whole = docs.select("text", F.struct("*").alias("document"))
    schema = whole.select("document").schema.add("toxicity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(lexicon)
        for batch in batches:
            scores = pa.array([score(t.as_py() or "") for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), scores], names=["document", "toxicity"])

    return whole.mapInArrow(run, schema)


def harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity stays under the threshold, learnt from the labels that are not held out."""
    lexicon = learn(training_rows(docs, labels.where(~held_out())))
    return score_texts(docs, lexicon).where(F.col("toxicity") < THRESHOLD).select("document.*")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learnt from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    lexicon = learn(training_rows(docs, labels.where(~held_out())))
    return (score_texts(docs.select("doc_id", "text"), lexicon).select("document.doc_id", "toxicity")
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")))
