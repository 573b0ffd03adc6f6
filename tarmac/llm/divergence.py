"""How far the sources of each language differ in the words they use, and by which words.

Every two sources of a language are compared over all its frequent words.  The
work is a cube: two axes are blocks of sources, the third is blocks of words.  A
task owns one cell.  It gets the word counts of both its blocks of sources in its
block of words, and sums the differences there; adding up the cells along the
words gives the whole divergence.  No task holds a source's whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

#: A word counts in a language if so many of its documents have it.
DOCUMENTS = 30
#: Occurrences that every word is given on top of its own.
SMOOTHING = 5
SOURCE_BLOCK, TERM_BLOCK = 64, 4096
TOP_TERMS = 50
#: Distinct words that a task counts before it passes its counts on.
HELD_TERMS = 200_000
#: A to Z in lower case, other letters as they are, and a space for what is not a letter.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters, in lower case, and of characters beyond ASCII."""
    return text.encode().translate(LETTERS).split()


def count_terms(df: DataFrame) -> DataFrame:
    """Occurrences `n` and documents `docs` by lang, source and term, in one or more rows each, from (lang, source, text)."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                words = list(n)
                same = [pa.array([x] * len(words), pa.string()) for x in (lang, source)]
                yield pa.record_batch([*same, pa.array(words, pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                                       pa.array([docs[w] for w in words], pa.int64())], ["lang", "source", "term", "n", "docs"])
            held.clear()

        new = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                before, words = len(n), terms(text.as_py())
                n.update(words)
                docs.update(set(words))
                new += len(n) - before
                if new > HELD_TERMS:
                    yield from passed_on()
                    new = 0
        yield from passed_on()

    return df.mapInArrow(tally, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * kinds)), divided in two steps that 64 bits hold exactly."""
    whole = total + SMOOTHING * kinds
    first = (count + SMOOTHING) * 100_000
    return 1 + F.call_function("div", first, whole) * 10_000 + F.call_function("div", first % whole * 10_000, whole)


def compare_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """What sets each source of a language apart.

    Returns lang, source, part, item, value and rank (from 1, largest value first, then by item):

    - part `pair`: the language's other sources, with the sum of the differences of all words' shares
    - part `term`: the 50 words whose share is most above that in the whole language, with the difference

    Shares are in billionths, smoothed, and exact.  NULL texts, languages and
    sources are read as empty.  A source without frequent words is compared like
    any other; a language without them has divergences of 0.
    """
    rows = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n)
                       for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    word = Window.partitionBy("lang", "term")
    kept = (count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("in_docs", F.sum("docs").over(word)).where(F.col("in_docs") >= DOCUMENTS)
            .withColumn("lang_n", F.sum("n").over(word)).withColumn("first", F.col("source") == F.min("source").over(word)))
    kept = cut_lineage(kept.select("lang", "source", "term", "n", "lang_n", "first"))

    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("new"))
    same = Window.partitionBy("lang")
    groups = (rows.select("lang", "source").distinct().join(own, ["lang", "source"], "left").fillna(0, ["total", "new"])
              .withColumn("kinds", F.sum("new").over(same)).withColumn("lang_total", F.sum("total").over(same))
              .withColumn("number", F.row_number().over(same.orderBy("source")) - 1).withColumn("sources", F.count(F.lit(1)).over(same))
              .withColumn("slices", F.greatest(F.lit(1), F.ceil(F.col("kinds") / term_block))))
    groups = cut_lineage(groups.drop("new"))
    counts = kept.join(groups, ["lang", "source"]).withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))

    # Each source's share of a word that it lacks goes to every slice, with the number of words there.
    widths = counts.where("first").groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("width"))
    absent = groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).join(widths, ["lang", "slice"], "left")
    nothing = F.lit(0).cast("long")
    sides = absent.select("lang", "slice", "number", "sources", "source", F.lit(None).cast("string").alias("term"), F.coalesce("width", nothing).alias("width"),
                          F.when(F.col("kinds") > 0, share(nothing, F.col("total"), F.col("kinds"))).otherwise(0).alias("share"))
    sides = sides.union(counts.select("lang", "slice", "number", "sources", "source", "term", nothing.alias("width"),
                                      share(F.col("n"), F.col("total"), F.col("kinds")).alias("share")))
    block = F.floor(F.col("number") / source_block)
    blocks = F.ceil(F.col("sources") / source_block)
    cells = (sides.withColumn("block", block).withColumn("other", F.explode(F.sequence(nothing, blocks - 1)))
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))

    def differ(cell: pa.Table) -> pa.Table:
        numbers, shares = cell["number"].to_numpy(), cell["share"].to_numpy()
        words = cell["term"].combine_chunks().dictionary_encode()
        missing = words.indices.is_null().to_numpy(zero_copy_only=False)
        codes = words.indices.fill_null(0).to_numpy()
        names, at = np.unique(numbers[missing], return_index=True)
        base, source = shares[missing][at], cell["source"].filter(pa.array(missing)).take(pa.array(at)).to_pylist()
        table = np.repeat(base[:, None], len(words.dictionary), 1)
        table[np.searchsorted(names, numbers[~missing]), codes[~missing]] = shares[~missing]
        unseen = max(cell["width"].to_numpy()) - len(words.dictionary)
        a, b = cell["a"][0].as_py(), cell["b"][0].as_py()
        found = []
        for i in np.flatnonzero(names // source_block == a):
            for j in np.flatnonzero((names // source_block == b) & (names > names[i])):
                found.append((source[i], source[j], int(np.abs(table[i] - table[j]).sum() + unseen * abs(base[i] - base[j]))))
        columns = list(zip(*found)) if found else [[]] * 3
        return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(found), pa.string()), "source": pa.array(columns[0], pa.string()),
                         "item": pa.array(columns[1], pa.string()), "value": pa.array(columns[2], pa.int64())})

    half = cells.select("lang", "a", "b", "slice", "number", "source", "term", "width", "share").groupBy("lang", "a", "b", "slice").applyInArrow(
        differ, "lang string, source string, item string, value long")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = half.select("lang", ends.alias("ends"), "value").select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    above = share(F.col("n"), F.col("total"), F.col("kinds")) - share(F.col("lang_n"), F.col("lang_total"), F.col("kinds"))
    marks = counts.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", rank).union(marks.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
