"""License scan: every stretch of text that holds most of a known license notice.

Texts and notices are compared as sets of word pairs (two words in a row), so scattered words make no notice. A
document's pairs are cut into blocks of twice the longest notice's length, each starting one such length
after the last, so that any notice lies whole in a block. Blocks are joined with notices as sets: pairs are ordered
from rare to frequent by the number of documents that hold their rarer word; a block can hold the share ``MIN_SHARE`` of
a notice only if it has one of the notice's rarest pairs (prefix filter), enough
pairs at all (length filter), and enough pairs left after the first one found
(positional filter). What passes is compared in full, and must hold all of the notice's core: the words that
tell it from similar ones. Only the notices, a parameter, are broadcast.

Some exact phrases are looked up besides, with their places.

Defined cases: a null text is empty and has no words, places or labels;
repeated rows are scanned each; where a document has no notice, ``labels`` is
empty and ``score`` 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact phrases and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WARRANTY = ("the software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or "
            "copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
            "otherwise arising from out of or in connection with the software or the use or other dealings in the software")
# License notices in small letters without punctuation: label, text, and the core that must stand word for word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files to deal in the software without restriction", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the rights "
            "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom "
            "the software is furnished to do so subject to the following conditions the above copyright notice and this permission "
            "notice shall be included in all copies or substantial portions of the software " + WARRANTY, ""),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies", ""),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in "
                 "compliance with the license", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", ""),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation", "gnu general"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution 4"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "attribution noncommercial 4"),
]
MIN_SHARE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of all non-ASCII characters, A-Z in small letters."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(words: list[str]) -> list[str]:
    """Distinct pairs of neighbouring words."""
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def holders(texts: DataFrame, notices: list[tuple[str, str, str]]) -> dict[str, int]:
    """How many documents hold each word of the notices.

    Counts cover all documents; the driver gets one number for each word of a notice.
    """
    vocabulary = sorted({w for _, n, _ in notices for w in n.split()})
    held = texts.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def find_notices(texts: DataFrame, notices: list[tuple[str, str, str]], min_share: float) -> DataFrame:
    """(doc_id, text_hash, labels, score) of the documents that hold a notice."""
    spark = texts.sparkSession
    count = holders(texts, notices)
    rarest = lambda words: sorted(set(words), key=lambda w: (count[w], w))
    vocabulary = {p for _, n, _ in notices for p in word_pairs(n.split())}
    order = sorted(vocabulary, key=lambda p: (min(count[w] for w in p.split()), p))
    ranked, place = F.array(*map(F.lit, order)), {p: i for i, p in enumerate(order)}
    step = max(len(notice.split()) for _, notice, _ in notices)
    # One row per rare pair of a notice: its place, the notice's pairs, how many are needed, and the core's.
    array = lambda items: f"cast(array({', '.join(repr(x) for x in items)}) as array<string>)"
    rows, prefixes, words = [], set(), set()
    for label, notice, core in notices:
        own = sorted(word_pairs(notice.split()), key=place.get)
        need = math.ceil(min_share * len(own) - 1e-9)
        prefixes.update(own[: len(own) - need + 1])
        # A word that is missing takes at least one pair with it.
        words.update(rarest(notice.split())[: len(own) - need + 1])
        rows += [f"('{p}', {i}, '{label}', {need}, {array(own)}, {array(word_pairs(core.split()))})"
                 for i, p in enumerate(own[: len(own) - need + 1])]
    index = spark.sql(f"select * from values {', '.join(rows)} as t(pair, place, label, need, notice, core)")
    # Pairs of neighbouring words; the last word has no partner. They are made by a generator, so that Spark
    # makes them once and not again wherever they are used.
    pairs = F.filter(F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                                lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    texts = (texts.where((F.size("words") > 1) & F.arrays_overlap("words", F.array(*map(F.lit, sorted(words)))))
             .select("doc_id", "text_hash", F.inline(F.array(F.struct(pairs.alias("pairs"))))))
    rare = F.array(*map(F.lit, sorted(prefixes)))
    cut = F.transform(F.sequence(F.lit(1), F.size("pairs"), F.lit(step)), lambda i: F.slice("pairs", i, 2 * step))
    blocks = (texts.where(F.arrays_overlap("pairs", rare))
              .select("doc_id", "text_hash", F.posexplode(cut).alias("block", "pairs"))
              .where(F.arrays_overlap("pairs", rare))
              .select("doc_id", "text_hash", "block", F.array_intersect(ranked, "pairs").alias("held")))
    left = lambda size, place: F.size(size) - F.col(place)
    share = F.size(F.array_intersect("notice", "held")) / F.size("notice")
    return (blocks.select("*", F.posexplode("held").alias("at", "pair"))
            .join(F.broadcast(index), "pair")
            .where((F.size("held") >= F.col("need"))
                   & (F.least(left("notice", "place"), left("held", "at")) >= F.col("need"))
                   & (F.size(F.array_intersect("notice", "held")) >= F.col("need"))
                   & (F.size(F.array_except("core", "held")) == 0))
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set("label").alias("labels"), F.max(share).alias("score")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """Phrases, notices and labels of every document."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                        license_words(F.col("text")).alias("words"))
    separator = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    maybe = F.coalesce(F.col("text").rlike("(?i)" + "|".join(p.replace(" ", separator) for p in PHRASES)), F.lit(False))

    def places(phrase: str) -> Column:
        def stands(w: Column, i: Column) -> Column:
            first, *rest = phrase.split()
            same = w == first
            for k, other in enumerate(rest, 1):
                same = same & F.coalesce(F.get("words", i + k) == other, F.lit(False))
            return F.when(same, i)
        none = F.array().cast("array<int>")
        return F.when(maybe, F.filter(F.transform("words", stands), lambda i: i.isNotNull())).otherwise(none)

    found = (texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                          *[places(p).alias(f"places_{k}") for k, p in enumerate(PHRASES)]))
    lists = [F.col(f"places_{k}") for k in range(len(PHRASES))]
    base = F.array_compact(F.array(*[F.when(F.size(x) > 0, F.lit(label))
                                     for x, label in zip(lists, PHRASES.values())]))
    found = found.select("doc_id", "text_hash", "n_words", F.concat(*lists).alias("places"), base.alias("base"))
    notes = find_notices(texts, notices, min_share).select(
        F.col("doc_id").alias("noted_id"), F.col("text_hash").alias("noted_hash"), "labels", "score")
    same = F.col("doc_id").eqNullSafe(F.col("noted_id")) & (F.col("text_hash") == F.col("noted_hash"))
    empty = F.array().cast("array<string>")
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return (found.join(notes, same, "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"),
                    F.array_max("places").cast("long").alias("last_word"),
                    joined(F.col("base")).alias("base_labels"),
                    joined(F.concat("base", F.coalesce("labels", empty))).alias("labels"),
                    F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score")))
