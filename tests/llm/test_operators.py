"""Text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import collections
import os
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import bpe, jaccard, language, mixing, pii, quality, search, shingles, substrings, toxicity, wrappers
from tarmac.llm.common import ship_package

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, and odd rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage, texts = text(30), [text(r.randint(1, 120)) for _ in range(60)]
    for base in texts[:12]:
        words = base.split(" ")
        for _ in range(3):
            words[r.randrange(len(words))] = r.choice(vocabulary)
            texts.append(" ".join(words).replace("a", "A", 2))
    texts += [f"{text(20)}\n{passage}\t{text(9)}" for _ in range(8)] + [texts[3]] * 4
    texts += [None, "", " \n ", "x", "one two three four", "One two  three FOUR", "a b c " * 2000]
    data = [(i, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, 1.0) for i, t in enumerate(texts)]
    return data + [data[2], data[2], (None, texts[1], None, None, None), (7, "another text with an old key", "en", "s1", 0.0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    ship_package(spark)
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, rows, none):
    least = {}
    for key, text, *_ in rows:
        words = WORDS.findall(text or "")
        for i in range(len(words) - 12 if key is not None else 0):
            window = tuple(words[i:i + 13])
            least[window] = min(key, least.get(window, key))
    want = []
    for key, text, *_ in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 12 if key is not None else 0):
            if least[tuple(words[i:i + 13])] < key:
                gone.update(range(i, i + 13))
        want.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(substrings.remove_repeats(docs).collect()) == order(want)
    assert substrings.remove_repeats(none).count() == 0


def test_near_duplicates_match_brute_force(docs, rows, none):
    def shingle_set(text):
        words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [shingle_set(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str) == want
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.length(F.trim("text")) > 1).count() == len({g for g, s in zip(group, sets) if len(s) and g is not None}) - 1
    assert jaccard.near_duplicates(none).count() == 0


def test_large_tiles_and_long_sets_lose_no_link():
    r = np.random.default_rng(2)
    base = np.unique(r.integers(0, 1 << 62, 4000, dtype=np.uint64))
    near = np.unique(np.r_[base[:3500], r.integers(0, 1 << 62, 300, dtype=np.uint64)])
    assert jaccard.links([base, near, base[:2000]]).tolist() == [0, 0, 2] or jaccard.links([base, near, base[:2000]]).tolist() == [1, 1, 2]


def test_mix_meets_targets_and_limits(docs, rows, none):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    assert mixing.mix(docs).orderBy("doc_id", "size", "taken").collect() == sorted(
        found, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.size, r.taken))
    assert sorted(r.size for r in found) == sorted(len(WORDS.findall(t or "")) for _, t, *_ in rows)
    assert all(r.taken <= 3 * r.size for r in found)
    assert mixing.fill([100, 10, 0], [1, 5, 1], 3) == [80.0, 30.0, 0.0]
    assert sorted(mixing.permute(np.arange(1000), 1000, 4)) == list(range(1000))
    assert mixing.mix(none).count() == 0


def test_mixed_blocks_hold_the_words_of_the_mix(spark, none):
    # Invented texts: long and short ones, in sources of very different weight.
    texts = [(i, " ".join(f"{i}.{j}" for j in range(3000 if i % 8 == 0 else 40)) + " \n", "en", f"s{i % 3}", 0.5)
             for i in range(240)] + [(900, None, "en", "s1", 0.5), (901, " ", "en", None, 0.5)]
    docs = spark.createDataFrame(texts, SCHEMA)
    found = mixing.mixed_blocks(docs, shards=4).collect()
    sizes, taken, slots = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for _, text, _, source, _ in texts:
        sizes[source] += len(WORDS.findall(text or ""))
    for r in found:
        assert r.text in texts[r.doc_id][1] and (r.lang, r.source, r.score) == ("en", f"s{r.doc_id % 3}", 0.5)
        taken[r.source] += len(WORDS.findall(r.text))
        slots[r.shard, r.slot].append((r.place, len(WORDS.findall(r.text)), r.source))
    targets = mixing.fill([sizes[f"s{i}"] for i in range(3)], [5, 2, 1], 3)
    assert [taken[f"s{i}"] for i in range(3)] == pytest.approx(targets, rel=0.02)
    for pieces in slots.values():
        places, counts, sources = zip(*sorted(pieces))
        assert list(places) == [sum(counts[:i]) for i in range(len(counts))] and sum(counts) <= 128 and len(set(sources)) == 1
    for shard in range(4):
        numbers = sorted(n for s, n in slots if s == shard)
        assert numbers == list(range(len(numbers))) and numbers
    assert max(collections.Counter(w for r in found for w in WORDS.findall(r.text)).values()) <= 3
    assert len({r.doc_id for r in found if r.source == "s2" and r.doc_id % 8 == 0}) >= 8
    assert "".join(p for *_, p in mixing.cut(" a b\tc  d \n", 4, 3, 2)) == " a b\tc  d \n"
    assert mixing.mixed_blocks(none).count() == 0


def test_small_sources_meet_their_targets(spark):
    # Invented texts: three sources with one text each, and one word alone beside a large source.
    even = spark.createDataFrame([(i, "word " * 100, "en", f"s{i}", 0.5) for i in range(3)], SCHEMA)
    assert [r.taken for r in mixing.mix(even).orderBy("doc_id").collect()] == pytest.approx([187.5, 75, 37.5], abs=1)
    uneven = spark.createDataFrame([(i, "a b c d e " * 900, "en", "s0", 0.5) for i in range(20)] + [(99, "x", "en", "s1", 0.5)], SCHEMA)
    found = mixing.mix(uneven).collect()
    assert sum(r.taken for r in found if r.doc_id < 99) == pytest.approx(89_998, rel=0.01)
    assert [r.taken for r in found if r.doc_id == 99] == [3]


def test_mix_counts_the_words_of_its_blocks(docs):
    held = collections.Counter()
    for r in mixing.mixed_blocks(docs).collect():
        held[r.doc_id] += len(WORDS.findall(r.text))
    taken = collections.Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id] += r.taken
    assert +taken == held and sum(held.values()) > 0


def test_pipeline_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "word " * 1000, "en", f"s{i % 3}", 5000) for i in range(60)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    words = {r.source: r.words for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    assert [words[f"s{i}"] for i in range(3)] == pytest.approx([37500, 15000, 7500], rel=0.03)


def test_pipeline_sends_texts_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "'a b' text", "'en' lang", "'s' source", "3L n_chars")
    try:
        corpus_pipeline.mix_sources(spark, docs, "")
        sizes = docs.mapInPandas(lambda frames: (f.head(1).assign(n=len(f))[["n"]] for f in frames), "n long").collect()
        assert max(r.n for r in sizes) <= 1000 and sum(r.n for r in sizes) == 3000
        spark.conf.set(setting, 10)
        corpus_pipeline.mix_sources(spark, docs, "")
        assert spark.conf.get(setting) == "10"
    finally:
        spark.conf.set(setting, before)


def test_quality_measures_match_brute_force(docs, rows):
    def measure(text):
        words = WORDS.findall(text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)

    measured = quality.text_measures(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, measured.select(names).collect())) == sorted(measure(t) for _, t, *_ in rows)
    rules = quality.standard_rules()
    ordered = quality.order_rules(measured, rules, 50)
    assert {r.name for r in ordered} == {r.name for r in rules}
    assert measured.where(quality.passes(rules)).count() == measured.where(quality.passes(ordered)).count()


def test_tokens_round_trip(spark, docs, rows):
    model = bpe.load_tokenizer(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = bpe.decode(bpe.encode(docs, model), model)
    assert back.where("coalesce(text, '') != decoded").count() == 0
    codec = bpe.Codec(model)
    for text in ("it's ½ of Ⅷ \x1c　 <|endoftext|>", "😀 naïve\n\n x", "٣٤ 中文"):
        ids = codec.encode(text)
        assert codec.decode(ids) == text
        assert all(0 <= s < len(text) for s in codec.offsets(ids))


def test_ids_equal_a_plain_encoder(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}
    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def plain(text):
        """Merge the neighbours of lowest rank until none are left to merge."""
        for piece in pieces.findall(text):
            parts = [bytes([b]) for b in piece.encode()]
            while True:
                pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
                if not pairs or min(pairs) == len(ranks):
                    break
                i = pairs.index(min(pairs))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            yield from (ranks[p] for p in parts)

    codec = bpe.Codec(bpe.load_tokenizer(docs, path))
    odd = ["it's we'll I'D", "  two  spaces \n\n\t x ", "½ Ⅷ ٣٤ 12,345.67", "naïve 中文 😀👍🏽 <|endoftext|>", "\x1c\x85\u3000_a_b", "x" * 300]
    for text in [*(t or "" for _, t, *_ in rows), *odd]:
        assert list(codec.encode(text)) == list(plain(text)), text[:50]


def test_personal_data(spark, docs, none):
    model = pii.fit_spans(spark)
    text = "mail a.b@c.example.org or joe (at) site (dot) com, call +1 (212) 555-0100, card 4111 1111 1111 1111, host 10.0.0.1"
    kinds = [s[0] for s in pii.extend(text, pii.fixed_formats(text), model)]
    assert kinds == ["email", "email", "ip", "card", "phone"]
    assert pii.redact("at 10.0.0.1.", [("ip", 3, 11)]) == "at <ip>."
    # Invented numbers: each is written loosely, and only the words around it tell some from serial numbers.
    for loose in ("01 23 45 67 89", "030 1234567", "0049 30 1234567", "2125550100", "10 . 0 . 0 . 1"):
        assert [(text[a:b]) for text in [f"please call {loose} today"] for _, a, b in pii.extend(text, [], model)] == [loose]
    for clean in ("order 2125550100 sent", "on 2024-03-15 we met", "on 15.03.2024 we met", "version 10 . 300 . 0 . 1 is out", "invoice 0301234567"):
        assert pii.extend(clean, pii.fixed_formats(clean), model) == []
    assert pii.add_spans(docs, model).count() == docs.count() and pii.add_spans(none, model).count() == 0
    assert pii.redact_column(docs, model).columns == docs.columns


def test_toxic_words_are_learned(docs):
    r = random.Random(1)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    # Invented insults stand for toxic words.
    make = lambda bad: " ".join(r.choice(["zorp", "glimf", "vrex"]) if bad and r.random() < 0.1 else word() for _ in range(60))
    model = toxicity.train([(make(i % 3 == 0), int(i % 3 == 0)) for i in range(400)])
    scorer = model.scorer()
    right = sum((scorer.score(make(i % 2)) >= 0.7) == bool(i % 2) for i in range(100))
    assert right >= 90 and 0 <= scorer.score(None) <= 1
    assert toxicity.score_toxicity(docs, toxicity.train([])).where("score != 0").count() == 0


def test_languages_are_told_apart(spark, docs, none):
    r = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "que", "oi"]}
    rows = [(i, "".join(r.choice(parts[c]) + r.choice(["", " "]) for _ in range(40)), c) for i, c in enumerate(list(parts) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(known, language.fit_language(known))
    assert found.where("lang = lang_pred").count() >= 0.95 * len(rows)
    assert {x.lang_pred for x in language.identify_language(docs, language.fit_language(none)).collect()} == {"und"}


def test_no_task_counts_the_shingles_of_the_whole_sample(spark):
    texts = [f"{i} " + " ".join(f"w{k}" for k in range(60)) for i in range(8)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row long, text string")
    found = jaccard._frequent_shingles(rows, len(texts))
    sets = [set(x.tolist()) for x in jaccard.shingle_sets(texts)]
    assert found.tolist() == sorted(set.intersection(*sets)) and len(found) == 56
    dealt = jaccard._dealt(found, (found % np.uint64(jaccard.SAMPLE_PARTS)).astype(int))
    assert len(dealt) > 8 and max(map(len, dealt["rows"])) < 8 * len(found) / 3


def test_search_prunes_blocks_and_merges_shards(spark, none, monkeypatch):
    # Invented texts: rare and common words, so that bounds differ from block to block, and copies that tie.
    r = np.random.default_rng(3)
    texts = [" ".join(f"w{int(w)}" for w in r.zipf(1.3, int(r.integers(1, 60))) % 3000) for _ in range(3000)]
    texts[2000:2040] = texts[:40]
    counts = [collections.Counter(t.split()) for t in texts]
    size = np.array([sum(c.values()) for c in counts])
    having = collections.defaultdict(list)
    for i, c in enumerate(counts):
        for w, times in c.items():
            having[w].append((i, times))
    want = {}
    for q in range(0, 3000, 100):
        score = np.zeros(len(texts))
        for w, times in counts[q].items():
            i, n = np.array(having[w]).T
            score[i] += times * np.log(1 + (len(texts) - len(i) + 0.5) / (len(i) + 0.5)) * n * 2.2 / (
                n + 1.2 * (0.25 + 0.75 * size[i] / size.mean()))
        want[q] = sorted(score[score > 0], reverse=True)[:10]
    monkeypatch.setattr(search, "SHARD_CHARACTERS", sum(map(len, texts)) // 4)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 200)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collections.defaultdict(list)
    for x in search.top_k(docs, docs.where("doc_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[x.query_id].append((x.doc_id, x.score))
    assert set(found) == set(want)
    for q, best in found.items():
        assert [s for _, s in best] == pytest.approx(want[q])
        assert best == sorted(best, key=lambda x: (-x[1], x[0]))
    assert search.top_k(none, docs).count() == 0 and search.top_k(docs, none).count() == 0


def test_search_visits_few_blocks():
    # Invented texts: one word marks a few texts, all texts share the others.
    texts = ["common words here" + (" rare" * 3 if i in (5, 700, 701) else "") for i in range(2000)]
    index = search.build_index(np.arange(2000), texts)
    _, terms, _, _ = search.term_counts(["common rare"])
    rare = search.term_counts(["rare"])[1][0]
    weights = np.where(terms == rare, 5.0, 0.01)
    touched = []
    class Watched(dict):
        def __getitem__(self, name):
            touched.append(name)
            return super().__getitem__(name)
    keys, _ = search.search(Watched(index), terms, weights, 3.0, 3)
    assert sorted(keys) == [5, 700, 701] and touched.count("times") == 1


def test_no_batch_holds_two_shards_of_an_index(spark):
    rows = spark.createDataFrame([(i, f"w{i} w{i % 7}") for i in range(200)], "key long, text string")
    index = search._index(rows, 6)
    held = index.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("rows").alias("rows")).collect()
    assert len(held) == 6 and {r.n for r in held} == {1} and sum(r.rows for r in held) == 200


def test_search_is_exact(docs, rows):
    keyed = [r for r in rows if r[0] is not None]
    counts = [collections.Counter((t or "").lower().split()) for _, t, *_ in keyed]
    size = [sum(c.values()) for c in counts]
    mean = sum(size) / len(size)

    def score(query, i):
        total = 0.0
        for w, times in query.items():
            n = sum(w in c for c in counts)
            if counts[i][w]:
                total += times * np.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * counts[i][w] * 2.2 / (
                    counts[i][w] + 1.2 * (0.25 + 0.75 * size[i] / mean))
        return total

    found = collections.defaultdict(list)
    for r in search.top_k(docs, docs.where("doc_id in (0, 20, 40)"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.score)
    for q in (0, 20, 40):
        assert found[q] == pytest.approx(sorted((score(counts[q], i) for i in range(len(keyed))), reverse=True)[:5])


def test_main_text_of_pages(spark):
    page = ("<body><div class='top'>Site</div><div><p>News %d<br>today &amp; here</p><ul><li>x%d<li>y</ul></div>"
            "<div id=comments>me too</div><script>'</p>'</script><footer>end")
    rows = [(i, f"http://a.example/{i}", page % (i, i)) for i in range(5)] + [(9, None, None), (10, "", "<p>cut <b>off")]
    found = {r.page_id: r.text for r in wrappers.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "News 3 today & here\nx3\ny" and found[9] == "" and found[10] == "cut off"


def test_names_do_not_hide_articles():
    article = "<article><p>one<section id=related-work><p>two</section><div class='search methods'>three</div></article>"
    for around in ("<html class=has-banner><body class='single-post no-sidebar'>%s", "<body class=search>%s",
                   "<body><div class='social'><div id=banner>menu</div>%s</div>"):
        assert wrappers.extract(around % article).endswith("one\ntwo\nthree")
    assert wrappers.extract("<body class=search><div class=with-sidebar><p>text</p><div class=sidebar>x</div></div>") == "text"


def test_notices_repeated_inside_articles_are_template():
    def page(i: int, parts: int) -> str:
        body = "".join(f"<h2>part {i} {j}</h2><p>text {i} {j} of some length</p>" for j in range(parts))
        return f"<body><ul><li>News</ul><article><h1>News</h1>{body}<p>Read our <b>terms</b></p></article>"

    pages = [page(i, 2 + i % 3) for i in range(6)]
    pages = [p.replace("<h1>News", f"<h1>News {i}" if i else "<h1>News") for i, p in enumerate(pages)]
    template = frozenset(wrappers.induce(pages))
    assert wrappers.extract(pages[0], template).split("\n") == [
        "News", "part 0 0", "text 0 0 of some length", "part 0 1", "text 0 1 of some length"]
    versions = [f"<article><p>one long text that stays<p>version {i}</article>" for i in range(4)]
    assert wrappers.extract(versions[1], frozenset(wrappers.induce(versions))) == "one long text that stays\nversion 1"


def test_word_hashes_follow_words():
    words, ends = shingles.word_hashes(["a  b\ta", "", "b" * 200 + " a"])
    assert ends.tolist() == [3, 3, 5] and words[0] == words[2] == words[4] != words[1]
