"""Comparisons of sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm import divergence
from tarmac.llm.common import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, value double, term string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(rows):
    docs, counts, langs = Counter(), {}, {}
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        docs.update((lang, w) for w in set(words(text)))
        counts.setdefault((lang, source), Counter()).update(words(text))
        langs.setdefault(lang, Counter()).update(words(text))
    found = []
    for lang in langs:
        kept = sorted(w for (where, w), n in docs.items() if where == lang and n >= 30)

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10 ** 9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole, sources = shares(langs[lang]), sorted(s for x, s in counts if x == lang)
        for s in sources:
            p = shares(counts[lang, s])
            pairs = [(o, sum(abs(p[w] - q) for w, q in shares(counts[lang, o]).items())) for o in sources if o != s]
            terms = [(w, p[w] - whole[w]) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 50)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, i, v, rank) for rank, (i, v) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("source_block, term_block", [(64, 4096), (2, 7)])
def test_comparisons_match_brute_force(spark, monkeypatch, source_block, term_block):
    r = random.Random(3)
    vocabulary = ["".join(r.choice("abcDEFéß") for _ in range(r.randint(1, 3))) for _ in range(250)]
    # Invented texts: one source has most of them, one has no frequent word, one language has none at all.
    rows = [(i, " 1-".join(r.choice(vocabulary[i % 40:]) for _ in range(r.randint(0, 40))), r.choice(["en", "fr", None]),
             "big" if i % 2 else f"s{i % 14}", 1.0, "x") for i in range(900)]
    rows += [(901, "unheard", "en", "odd", 1.0, "x"), (902, None, "xx", "a", 1.0, "x"), (903, "une", "xx", "b", 1.0, "x"),
             (904, "", "xx", None, 1.0, "x"), rows[5], rows[5]]
    monkeypatch.setattr(divergence, "HELD_TERMS", 500)
    ship_package(spark)
    found = divergence.compare_sources(spark.createDataFrame(rows, SCHEMA), source_block=source_block, term_block=term_block)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    ship_package(spark)
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts(spark):
    cases = [(0, 0, 1), (10 ** 12 + 7, 3 * 10 ** 13 + 1, 10 ** 8), (123456789012, 123456789012, 3)]
    got = spark.createDataFrame(cases, "n long, total long, kinds long").select(
        divergence.share(F.col("n"), F.col("total"), F.col("kinds"))).collect()
    assert [g[0] for g in got] == [1 + 10 ** 9 * (n + 5) // (total + 5 * kinds) for n, total, kinds in cases]
