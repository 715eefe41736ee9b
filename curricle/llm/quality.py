"""Quality rules: how far a document's histograms lie from those of real languages.

Two histograms describe a document: its characters by class, and its common
function words. Each language's reference is the mean histogram over all documents
marked with that language. A document is as divergent as its Jensen-Shannon
distance (0 to 1) from the closest language, the mean of both histograms'
distances. Documents under ``MIN_WORDS`` words are too short for histograms
and are not judged by them.

Defined cases: a null or empty text has no words and fails the base rules; where
no document is marked with a known language, divergence is null and only the base
rules decide; repeated rows are judged each on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curricle.llm.tables import spaced, store, words

# Frequent function words of the languages that have a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
# Character classes, as regular expressions; small letters are the rest.
CLASSES = {"upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "stop": r"[.,;:'\"()-]+", "mark": r"[!?]+",
           "symbol": r"[#*$%&|<>]+"}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DIVERGENCE = 0.23


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes, sorted with their places, so that equal
    ones are neighbours.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def places(s: Column) -> Column:
        hash_at = lambda k: F.get(s, k)["hash"]
        return F.filter(s, lambda x, k: (x["hash"] == hash_at(k - 1)) | (x["hash"] == hash_at(k + 1)))["at"]

    def covered(at: Column) -> Column:
        return F.size(F.array_distinct(F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))

    def count(h: Column) -> Column:
        with_places = F.arrays_zip(h, F.sequence(F.lit(1), F.size(h))).cast("array<struct<hash:bigint,at:int>>")
        return (F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                .otherwise(bound(bound(F.sort_array(with_places), places), covered)))

    return bound(hashes, count)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Counts and histograms (relative frequencies) of every whole text."""
    common_words = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    common = F.array(*[F.lit(w) for w in common_words])
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(spaced(line)) != "")
    found = F.filter(F.transform("words", F.lower), lambda w: w.isin(common_words))
    counted = (docs.select(id_col, F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
               .select("*", words(F.col("text")).alias("words"),
                       F.regexp_replace("text", r"[\p{Ll} ]+", "").alias("others"))
               .select(id_col, "lang", F.size("words").alias("n_words"),
                       F.length(F.array_join("words", "")).alias("word_chars"),
                       bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
                       repeated_words(F.col("words")).alias("n_repeat_words"),
                       F.array(*[F.length("others") - F.length(F.regexp_replace("others", c, ""))
                                 for c in CLASSES.values()]).alias("classes"),
                       bound(found, lambda ws: F.transform(
                           common, lambda c: F.size(ws) - F.size(F.array_remove(ws, c)))).alias("common"))
               .withColumn("n_symbols", F.col("classes")[list(CLASSES).index("symbol")]))

    def shares(counts: Column, total: Column) -> Column:
        """Relative frequencies; the last is that of everything not counted."""
        total = F.greatest(total, F.lit(1))
        own = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
        return F.transform(F.concat(counts, F.array(F.greatest(total - own, F.lit(0)))), lambda x: x / total)

    return (counted.withColumn("classes", shares(F.col("classes"), F.col("word_chars")))
            .withColumn("common", shares(F.col("common"), F.col("n_words"))))


def references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms by language; as many rows as ``COMMON_WORDS`` has languages."""
    n_common = len({w for ws in COMMON_WORDS.values() for w in ws}) + 1
    means = (measured.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= MIN_WORDS))
             .groupBy("lang")
             .agg(F.array(*[F.avg(F.col("classes")[i]) for i in range(len(CLASSES) + 1)]).alias("classes"),
                  F.array(*[F.avg(F.col("common")[i]) for i in range(n_common)]).alias("common")))
    return {r["lang"]: (list(r["classes"]), list(r["common"])) for r in means.collect()}


def js_distance(p: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, base 2."""
    q = F.array(*[F.lit(float(x)) for x in reference])

    def part(x: Column, y: Column) -> Column:
        mean = (x + y) / 2
        term = lambda a: F.when(a > 0, a * F.log2(a / mean)).otherwise(0.0)
        return (term(x) + term(y)) / 2

    terms = F.zip_with(p, q, part)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def quality_verdicts(docs: DataFrame, max_divergence: float = MAX_DIVERGENCE) -> DataFrame:
    """Counts, ``base_failed``, ``divergence`` and ``kept`` for every document."""
    measured = store(measure(docs), "quality")
    known = references(measured)
    far = [(js_distance(F.col("classes"), a) + js_distance(F.col("common"), b)) / 2 for a, b in known.values()]
    divergence = F.array_min(F.array(*far)) if far else F.lit(None).cast("double")
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words").cast("long") > MAX_REPEAT_PERCENT * F.col("n_words").cast("long")))
    return (measured.withColumn("divergence", divergence).withColumn("base_failed", base)
            .select("doc_id", *[F.col(c).cast("long").alias(c) for c in
                                ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    "base_failed",
                    (~F.col("base_failed") & F.coalesce(F.col("divergence") <= max_divergence, F.lit(True))).alias("kept"),
                    "divergence", "lang"))
