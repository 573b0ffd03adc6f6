"""Quality rules as a short-circuit cascade.

A text is kept if it passes every rule.  The order of the rules doesn't change
that, but it changes the cost: each rule is timed and counted on a sample, and
the rules that reject most per second go first, so that later ones see few rows.
Everything is a Spark expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import WORD


@dataclass(frozen=True)
class Rule:
    """A text fails where `fails` is true; NULL counts as passed."""

    name: str
    fails: Column


#: Low bits of a long that hold a word's position, below a hash of the window that starts there.
PLACE = (1 << 24) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value made once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of `size` words that the array holds twice or more.

    Windows are sorted by hash, so that equal ones become neighbours.  The
    positions of the repeated ones, in order, each cover `size` words, less where
    the next one starts sooner.  If neighbours with equal hashes turn out to
    differ, or positions don't fit, windows are sorted by their words instead.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))

    def window(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(size)]

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))),
                          lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def twice(rows: Column, key: Callable[[Column], Column]) -> Column:
        def same(row: Column, other: Column) -> Column:
            return F.coalesce(key(row) == key(other), F.lit(False))

        return F.filter(rows, lambda r, i: same(r, F.get(rows, i - 1)) | same(r, F.get(rows, i + 1)))

    def place(row: Column) -> Column:
        return row.bitwiseAND(F.lit(PLACE)).cast("int")

    def hashed(row: Column) -> Column:
        return F.shiftright(row, 24)

    def by_words() -> Column:
        rows = F.sort_array(F.transform(starts, lambda w, i: F.struct(F.array(*window(i)).alias("w"), i.alias("at"))))
        return _let(rows, lambda r: _let(F.array_sort(F.transform(twice(r, lambda x: x["w"]), lambda x: x["at"])), covered))

    def collide(rows: Column) -> Column:
        def differ(a: Column, b: Column) -> Column:
            return (hashed(a) == hashed(b)) & (F.array(*window(place(a))) != F.array(*window(place(b))))

        return F.exists(F.transform(rows, lambda r, i: F.coalesce(differ(r, F.get(rows, i + 1)), F.lit(False))), lambda x: x)

    def packed(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, 24).bitwiseOR(i.cast("long"))))

    def some(hashes: Column) -> Column:
        return _let(packed(hashes), lambda p: _let(twice(p, hashed), lambda t: F.when(collide(t), by_words()).otherwise(
            _let(F.array_sort(F.transform(t, place)), covered))))

    by_hash = _let(F.transform(starts, lambda w, i: F.xxhash64(*window(i))), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(some(h)))
    return F.when(F.size(words) > PLACE, by_words()).otherwise(by_hash).cast("long")


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules read; a NULL text counts as empty.

    `n_words`, `word_chars` (characters in words), `n_symbols` (of `#*$%&|<>`),
    `n_dup_lines` (lines with a word that equal an earlier one) and
    `n_repeat_words` (words in three-word windows that the text has twice or more).
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    spaced = F.trim(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", " "))
    return (df.withColumn("__spaced", spaced)
            .withColumn("__words", F.when(F.col("__spaced") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("__spaced", " ")))
            .withColumn("n_words", F.size("__words").cast("long"))
            .withColumn("word_chars", (F.length("__spaced") - F.greatest(F.size("__words") - 1, F.lit(0))).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
            .withColumn("n_repeat_words", _repeated(F.col("__words"))).drop("__words", "__spaced"))


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules on the measures, and two on the text itself that only texts which pass so far should pay for."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    signs = F.length(F.regexp_replace(whole, r"[\p{L}\x20\x09-\x0D]+", ""))
    capitals = F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.2 * n),
        Rule("word_length", ~(F.col("word_chars") / n).between(2, 15)),
        Rule("duplicate_lines", F.col("n_dup_lines") > 0.03 * n),
        Rule("few_letters", signs > 0.4 * F.col("word_chars")),
        Rule("shouting", capitals > 0.5 * F.col("word_chars")),
    ]


def order_rules(df: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """Most rejections per second first, as measured on `sample_rows` rows.

    The sample decides the order alone, never which rows are kept; ties keep
    the given order, and an empty sample leaves it as it is.
    """
    sample = df.limit(sample_rows).persist()
    try:
        rows = sample.count()
        if not rows:
            return rules
        gain = []
        for rule in rules:
            start = time.perf_counter()
            failed = sample.where(F.coalesce(rule.fails, F.lit(False))).count()
            gain.append((failed / rows) / max(1e-6, time.perf_counter() - start))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(zip(gain, rules), key=lambda x: -x[0])]


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the row; a rule is evaluated only where all before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.fails, F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict
