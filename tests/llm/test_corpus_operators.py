"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from curricle.llm import byte_bpe, chat, html_text, jaccard_join, licenses, mixing, quality, suffix_dedup, top_k, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


def word_list(text) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, null and empty texts, a null id, a repeated row."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 60)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(20)]
    texts += [base, base, base.upper(), base + " tail", "head " + base, base.replace(base[200:206], "xyz", 1)]
    texts += [t + "\n" + passage + "\n" + t[:40] for t in texts[:6]]
    texts += [None, "", " \n\t ", "z" * 900, "one two\n" * 80, "The the of and " * 300]
    found = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "x") for i, t in enumerate(texts)]
    return [*found, found[3], (None, base + " other", None, "a", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def in_order(found):
    return sorted(found, key=str)


def test_suffix_dedup_equals_brute_force(docs, rows):
    width = suffix_dedup.WIDTH
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = collections.Counter(b[p: p + width] for _, b in data for p in range(len(b) - width + 1))
    want = []
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - width + 1):
            if count[b[p: p + width]] > 1:
                gone[p: p + width] = b"\1" * width
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((i, len(b), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), sha(kept)))
    got = [tuple(r) for r in suffix_dedup.remove_repeats(docs).drop("text_hash").collect()]
    assert in_order(got) == in_order(want)


def test_suffix_dedup_keeps_document_columns(docs):
    kept = suffix_dedup.without_repeats(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert None in texts and all(t is None or t == "" or "�" not in t for t in texts)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_jaccard_groups_equal_brute_force(docs, rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        w = word_list(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k: k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for g, (i, *_) in zip(group, rows):
        ids[g] += [i] * (i is not None)
    want = [(r[0], len(s), min(ids[g], default=None)) for g, r, s in zip(group, rows, sets)]
    got = jaccard_join.near_duplicates(docs, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert in_order(map(tuple, got)) == in_order(want)


def test_unrelated_sets_rarely_meet():
    """Sets of all sizes share no key but by chance, also the many with empty slices."""
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        like = jaccard_join.Similarity(5, percent)
        for size in (1, 3, 5, 8, 20, 60, 150, 400):
            hashes = np.sort(rng.integers(0, 1 << 64, (500, size), dtype=np.uint64), axis=1)
            number, key = jaccard_join.slices(hashes.reshape(-1), np.arange(500) * size, like)
            assert len(np.unique(key)) == len(key) and len(np.unique(number)) == 500
            assert len(key) <= 500 * (0.8 * size + 2)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    """A chain of near copies, each with one more word changed, dealt to several blocks."""
    monkeypatch.setattr(jaccard_join, "GROUP_BLOCK", 4)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join([f"x{j}" for j in range(i)] + base[i:]) for i in range(20)] + ["other words " + " ".join(base[::-1])]
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(21)}


@pytest.mark.parametrize("percent, small, large", [(60, 8, 13), (50, 2, 4), (20, 3, 15)])
def test_sets_of_very_different_sizes_are_linked(spark, percent, small, large):
    texts = [" ".join(f"w{k}" for k in range(n)) for n in (small, large)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["component_id"] for r in jaccard_join.near_duplicates(docs, 1, percent).collect()] == [0, 0]


def test_one_document_of_each_group_stays(docs, rows):
    kept = jaccard_join.first_of_groups(docs)
    assert kept.columns == docs.columns
    found = [r["doc_id"] for r in kept.collect()]
    assert 20 in found and not {21, 23, 24, None} & set(found)
    assert found.count(3) == 1 and {32, 33, 34} <= set(found)


def test_bpe_round_trip_whole_and_in_chunks(spark, docs):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec = byte_bpe.Codec(ranks)
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    want = in_order((i, *codec.digests(codec.encode(t))) for i, t in texts)
    assert {sha(t) for _, t in texts} == {x[3] for x in want}
    for chunk, overlap in ((byte_bpe.CHUNK, byte_bpe.OVERLAP), (300, 40)):
        got = byte_bpe.encode_texts(docs, ranks, chunk=chunk, overlap=overlap).collect()
        assert in_order(map(tuple, got)) == want


def test_bpe_splits_and_stitches_short_texts_too(spark, monkeypatch):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    # Without the encoder of whole texts, results can only come from chunks.
    monkeypatch.setattr(byte_bpe.Codec, "encode", None)
    docs = spark.createDataFrame([(1, "ab cab"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_texts(docs, ranks, with_ids=True).collect()}
    assert got == {1: [256, 32, 99, 256], 2: []}


def test_quality_counts(docs, rows):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for i, text, *_ in rows:
        w = word_list(text)
        lines = [x for x in (text or "").split("\n") if word_list(x)]
        windows = collections.defaultdict(list)
        for k in range(len(w) - 2):
            windows[tuple(w[k: k + 3])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
        assert tuple(got[i][:6]) == (i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                     len(lines) - len(set(lines)), len(repeated))
        assert got[i]["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_license_phrases_and_notices(spark):
    gpl = next(text for label, text, _ in licenses.NOTICES if label == "gpl").replace("gnu", "GNU").replace(" it ", " it,\n")
    # Made-up documents around real license phrases.
    texts = ["x Released under the MIT License. under the mit-license", "A " * 500 + gpl, "CC BY-NC 4.0", None, "",
             "the license version of this software", "K " * 70 + "apache license, version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(docs).collect()}
    assert got[0] == (10, 2, 2, 6, "mit", "mit")
    assert got[1][1:] == (0, None, None, "", "gpl")
    assert got[2] == (5, 1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert got[3] == got[4] == (0, 0, None, None, "", "")
    assert got[5][5] == "" and got[6] == (75, 1, 70, 70, "apache-2", "apache-2")


def test_notices_equal_brute_force(spark):
    """Whole, edited, cut and mixed notices at all places of long texts."""
    rng = random.Random(9)
    step = max(len(n.split()) for _, n, _ in licenses.NOTICES)
    pairs = lambda w: [" ".join(p) for p in zip(w, w[1:])]
    texts = []
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 3)):
            notice = rng.choice(licenses.NOTICES)[1].split()
            for _ in range(rng.choice([0, 0, 1, 3, 12])):
                notice[rng.randrange(len(notice))] = "word"
            parts += prose(rng, rng.randint(0, 300)).split() + notice[: rng.choice([len(notice), len(notice), 9])]
        texts.append(" ".join(parts))
    want = {}
    for i, text in enumerate(texts):
        own = pairs(re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", text))
        blocks = [set(own[k: k + 2 * step]) for k in range(0, len(own), step)]
        want[i] = {label for label, notice, core in licenses.NOTICES for b in blocks
                   if len(b & set(pairs(notice.split()))) >= 0.8 * len(set(pairs(notice.split()))) and b >= set(pairs(core.split()))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: set(filter(None, r["labels"].split(","))) - set(filter(None, r["base_labels"].split(",")))
           for r in licenses.scan_licenses(docs).collect()}
    base = {r["doc_id"]: set(r["base_labels"].split(",")) for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: labels - base[i] for i, labels in want.items()}
    assert sum(map(len, want.values())) > 30


def test_similar_and_long_notices(spark):
    long_notice = " ".join(f"term{k}" for k in range(400))
    texts = ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
             "This work is licensed under a Creative Commons Attribution 4.0 International License.",
             "Licensed taxis under the new version of the rules serve the general public; a license costs 5 euro",
             "word " * 333 + long_notice, "Licensed under the GNU Lesser General Public License version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs, [*licenses.NOTICES, ("long", long_notice, "")]).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["cc-by-nc", "cc-by", "", "long", ""]


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, in shuffled order, with neighbours of one role.
    texts = ["a <+> b", "</>", None, "&lt;|user>", "\\### </turn>", "<|assistant>&amp;&"]
    turns = [("user", texts[0]), ("assistant", texts[1]), ("assistant", texts[2]), ("assistant", texts[3]),
             (None, texts[4]), ("assistant", texts[5])]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(turns)][::-1] + [(None, 0, "user", "alone")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert got[1]["turns_sha256"] == sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)) and got[1]["n_turns"] == 6
    assert got[1]["loss_sha256"] == sha("".join(t or "" for r, t in turns if r == "assistant"))
    assert got[None]["n_turns"] == 1 and got[None]["loss_chars"] == 0
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_loss_spans_tell_equal_texts_apart(spark):
    # Made-up turns that all say the same.
    turns = [(1, k, role, "é <ok>") for k, role in enumerate(["user", "assistant", "assistant", "user", "assistant"])]
    row = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    text, told = row["formatted"], "é &lt;ok&gt;"
    first = text.index("<|assistant>") + len("<|assistant>")
    want = [first, first + len(told + "<+>"), text.rindex(told)]
    assert [tuple(s) for s in row["loss_spans"]] == [(at, len(told)) for at in want]
    assert all(text[at: at + len(told)] == told for at in want)


@pytest.mark.parametrize("spelling", ["GÁRBÄGE", "ga\u0301rba\u0304ge", "ｇａｒｂａｇｅ", "gar\u200bbage", "gar\u00adbage", "gаrbаge", "g4rb4ge"])
def test_toxicity_sees_through_spellings(spelling):
    """Accents, combining marks, wide letters, characters without width, Cyrillic letters and digits."""
    assert toxicity.fold(f"x {spelling}!") == "x garbage!"


def test_toxicity_learns_and_folds(spark):
    rng = random.Random(3)
    # "blarg" stands for a word of abuse; the texts are made up.
    rows = [(i, prose(rng, 60) + (" blarg " + prose(rng, 20) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs.drop("toxic"), docs.drop("text")).collect()}
    assert all(got[i]["predicted"] == y for i, _, y in rows)
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, *_ in rows)
    score = toxicity.scorer({"blarg ": 5.0, "clown ": 5.0})
    assert score("so bl4rg, hm") > 0.7 and score("BLАRG") > 0.7  # a digit, and a Cyrillic letter
    assert score("") == score("blargo xblarg") == score("a clown fish") == 0


@pytest.mark.parametrize("text", ["5tarbage", "57arbage", "starbag3", "st4rbage", "starb4g3", "starbage$$$", "starbage5 5"])
def test_toxicity_reads_digits_anywhere_in_a_word(text):
    # "starbage" stands for a word of abuse.
    score = toxicity.scorer({"starbage ": 5.0})
    assert score(f"so {text}, hm") == pytest.approx(score("so starbage, hm"), rel=1e-3)
    assert score("so starbage, hm") > 0.7
    assert score("57 arbage") == score("5 tarbage") == 0


def test_training_rows_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "b b c"), (1, "a"), (1, "a"), (2, None), (None, "x"), (3, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (3, None), (9, 1)], "doc_id long, toxic int")
    assert in_order(toxicity.training_rows(docs, labels)) == [("a", 1), (None, 0)]


@pytest.mark.parametrize("sizes, want", [([100, 100, 100], [200, 200 / 3, 400 / 3 + 50]), ([10, 1000], [20, 1495]), ([0, 5], [0, 7.5])])
def test_targets_reshare_what_exceeds_the_limit(sizes, want):
    got = mixing.targets(sizes, [3, 1, 2][: len(sizes)], 1.5 * sum(sizes))
    assert sum(got) == pytest.approx(1.5 * sum(sizes)) and all(g <= 2 * n for g, n in zip(got, sizes))
    assert got[0] == pytest.approx(want[0])


def test_mix_comes_near_its_targets(docs):
    sums = collections.defaultdict(lambda: [0, 0.0])
    rows = mixing.taken_words(docs).collect()
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sums[r["source_size"]][0] += r["taken"]
        sums[r["source_size"]][1] = r["target"]
    assert all(abs(taken - target) <= 3 * mixing.BLOCK for taken, target in sums.values())
    assert in_order(map(tuple, rows)) == in_order(map(tuple, mixing.taken_words(docs).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.parametrize("job", [mixing.mixed_documents, mixing.taken_words])
def test_slots_of_a_mix_are_not_broadcast(docs, job):
    # There are as many slots as the corpus has blocks.
    plan = job(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[source_no", plan) and not re.search(r"BroadcastHashJoin \[source_no#\d+L?, block", plan)


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(8)
    # Made-up sources of one document each, beside a large one.
    sizes = {"a": 20, "b": 50, "c": 140, "d": 300, "e": 20_000}
    docs = spark.createDataFrame([(i, prose(rng, n), s) for i, (s, n) in enumerate(sizes.items())],
                                 "doc_id long, text string, source string")
    got = {r["size"]: r for r in mixing.taken_words(docs).collect()}
    assert set(got) == set(sizes.values()) and got[20]["target"] == 40
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.02) for r in got.values())
    assert {r["source"] for r in mixing.mixed_documents(docs).collect()} == set(sizes)


@pytest.mark.parametrize("size", [1, 100, 128, 129, 256, 300])
def test_slots_hold_the_target(size):
    pass_of = [min(mixing.BLOCK, size - at) for at in range(0, size, mixing.BLOCK)]
    for target in range(1, 2 * size + 1):
        slots, last = mixing.slots_for(target, size)
        held = (pass_of * 2)[:slots]
        assert last <= held[-1] and sum(held[:-1]) + last == target


def test_permutation_covers_every_place():
    n = 77
    got = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))
    assert sorted(got) == list(range(n)) and list(got) != list(range(n))


def test_top_k_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 1.5)) for _ in range(40)]) for i in range(300)]
    rows += [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (None, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in top_k.nearest_embeddings(df).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:300]}
    assert set(got) == set(range(0, 300, 50))
    for q, found in got.items():
        assert found == sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]


def test_html_text():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav><div class='cookie notice'>"
            "We use cookies on this site, please agree</div><article><h1>Head&amp;line</h1><p>First <b>bold</b>\n text of it."
            "<p>Second one<br>here.</article><div id=comments><p>Great post, I liked it a lot</div><footer>(c)</footer>")
    assert html_text.main_text(page) == "Head&line\nFirst bold text of it.\nSecond one here."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p><script>var a='<p>x</p>'") == ""
    assert html_text.main_text("just &lt;text&gt;") == "just <text>"


@pytest.mark.parametrize("page, want", [
    ("<article><h1>Title</h1><div><p>{0}<p>{1}</div></article>", "Title {0} {1}"),
    ("<article><section><div><p>{0}<p>{0}<p>{0}</div></section><section><div><p>{1}</div></section></article>", "{0} {0} {0} {1}"),
    ("<main><h1>Title</h1><article><div><p>{0}<p>{1}</div></article></main>", "Title {0} {1}"),
    ("<div><section><div><p>{0}<p>{0}<p>{0}</div></section><section><div><p>{1}</div></section></div>", "{0} {0} {0} {1}"),
    ("<ul><li><a href=/>Home</a></ul><div><div><h1>Title</h1></div><div><div><p>{0}<p>{1}</div></div></div>", "Title {0} {1}"),
    ("<div>Direct text <div><p>{0}<p>{1}</div> and more</div>", "Direct text {0} {1} and more")])
def test_html_text_takes_the_whole_article(page, want):
    texts = "A long first paragraph, " * 9 + "end.", "Another one that is long, " * 9 + "end."
    menu = "<body><nav><a href=/>Menu</a></nav>"
    assert html_text.main_text(menu + page.format(*texts)).split() == want.format(*texts).split()
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("side", ["div id=comments", "footer", "div class=advert"])
def test_html_text_takes_nothing_from_inside_side_parts(side):
    # Made-up comments, longer than the article.
    inner = "<div><article>" + "<p>I liked this post a lot, thank you for writing it. " * 9 + "</article></div>"
    for article in ("<article><p>A short article.</article>", "<div><p>A short article.</div>"):
        assert html_text.main_text(f"<body>{article}<{side}>{inner}</{side.split()[0]}>") == "A short article."


@pytest.mark.parametrize("page, want", [
    ("<article><p>{0}<h2 id=related-work>Related</h2><p>{0}</article>", "{0} Related {0}"),
    ("<article><p>{0}<section id=social-impact><p>{0}</section></article>", "{0} {0}"),
    ("<div><p>{0}<section id=social-impact><h2 id=search>Search</h2><p>{0}</section></div>", "{0} Search {0}"),
    ("<div class='content has-sidebar'><p>{0}<p>{0}</div><div class='theme-sidebar'><p>{0}</div>", "{0} {0}"),
    ("<article><div class=widget><p>{0}</div><div class='share-buttons left'>Share</div></article>", "{0}"),
    ("<form id=page><div class=nav-container><h1>Title</h1><p>{0}<p>{0}</div></form>", "Title {0} {0}"),
    ("<article><p>{0}<div class=ad-box>Buy</div><div data-id=menu>{0}</div></article>", "{0} {0}"),
    ("<article><p>{0}<figure><img><figcaption>A caption</figcaption></figure></article>", "{0} A caption"),
    ("<article><p>{0} <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math></article>", "{0} x=1")])
def test_html_text_drops_no_article_text_by_name(page, want):
    text = "A paragraph of the article, " * 5 + "end."
    assert html_text.main_text("<body>" + page.format(text)).split() == want.format(text).split()


@pytest.mark.parametrize("page, want", [
    ("<article><p title=don't>{0}<p class=\"a\"\">{0}</article>", "{0} {0}"),
    ("<article><p>{0}<section id=cookies><h2>Cookies</h2><p>{0}</section></article>", "{0} Cookies {0}"),
    ("<article><p>{0}<div class=newsletter-signup>Get our letter</div><div hidden>Later</div></article>", "{0}"),
    ("<article><p>{0}<p style='color:red; display: none'>Hidden</p><p hidden=until-found>{0}</article>", "{0} {0}"),
    ("<article><p>1 < 2 and {0}</ ><a href='x>y'>link</a><script data-a='>'>var x='</p>'</script > end</article>", "1 < 2 and {0}link end"),
    ("<article><p>{0}</b></div></i> goes on</article><a href='", "{0} goes on")])
def test_html_text_reads_tags_like_browsers(page, want):
    text = "A paragraph of the article, " * 5 + "end."
    assert html_text.main_text("<body>" + page.format(text)).split() == want.format(text).split()


@pytest.mark.parametrize("tag", ["<script", "<div ", "<a href='", "<!--", '<p x="', "</script", "< "])
def test_html_text_takes_linear_time_for_unclosed_tags(tag):
    start = time.process_time()
    html_text.main_text(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 3


def test_page_texts_equal_those_of_single_pages(spark):
    pages = [(1, "u", "<article><p>One</article>", "x"), (2, None, None, "y"), (3, "u", "", None), (1, "u", "<article><p>One</article>", "x")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"), ["page_id", "url"])
    assert in_order(map(tuple, found.collect())) == in_order([(1, "u", "One", 3), (2, None, "", 0), (3, "u", "", 0), (1, "u", "One", 3)])


def test_any_extra_column_passes_through(spark):
    """The extra columns have the names of columns that the operators add themselves."""
    names = ("kept own_id own_hash toxicity scored_text document spans taken_id taken_hash row_id row_hash rest rows size bytes "
             "component_id set_id").split()
    rng = random.Random(2)
    rows = [(i, prose(rng, 40), "a", *range(len(names))) for i in range(6)]
    rows.append((6, rows[0][1], "a", *range(len(names))))
    own = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    labels = own.selectExpr("doc_id", "0 as toxic")
    for stage in (lambda d: toxicity.harmless(d, labels), jaccard_join.first_of_groups, suffix_dedup.without_repeats, mixing.mixed_documents):
        found = stage(own)
        assert found.columns == own.columns
        assert all(tuple(r)[3:] == rows[0][3:] for r in found.collect())


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (suffix_dedup.remove_repeats(none), jaccard_join.near_duplicates(none), quality.quality_verdicts(none),
                   licenses.scan_licenses(none), mixing.taken_words(none), mixing.mixed_documents(none),
                   toxicity.toxicity_scores(none, none.selectExpr("doc_id", "1 as toxic")),
                   byte_bpe.encode_texts(none, {bytes([i]): i for i in range(256)})):
        assert result.count() == 0
