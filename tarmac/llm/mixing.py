"""Mixing sources to target weights.

The words of each source are packed into blocks of one length, a small source's
into shorter ones so that whole blocks can meet its target.  A mix is a list
of slots in output shards; how many slots of a shard each source gets is drawn
at random so that every source comes out at its target.  A source's slots run
through its blocks in a pseudorandom order, and through all of them before any
comes again.  The slots that take a block follow from its number, so texts are
cut and put in their slots where they are packed; no task holds a source, and
every draw depends on a seed alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tarmac.llm.common import WORD
from tarmac.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]*"
BLOCK_WORDS = 128
#: A source's blocks are shortened, down to one word, until it has about this many.
FEWEST_BLOCKS = 256
SHARDS = 64
#: Documents of a source are packed in groups of about this many rows, each by one task.
GROUP_ROWS = 20_000
#: Texts are cut this many at a time, and their pieces sent on in lots of PIECES_AT_ONCE.
ROWS_AT_ONCE = 500
PIECES_AT_ONCE = 5_000
#: Up to this many groups are broadcast with their first block; more are joined by group.
BROADCAST_GROUPS = 500_000


@dataclass(frozen=True)
class Share:
    """What the mix takes from one source: `slots` of its `blocks` of `length` words, for `target` of its `size` words."""

    source: str | None
    size: int
    target: float
    blocks: int
    slots: int
    length: int


def fill(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share out the sum of all sizes by weight; none gets over `most` times its size, the excess goes to the rest."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * each
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def word_count(text: Column) -> Column:
    """Number of words in a text column; 0 where NULL."""
    return F.when(text.rlike(WORD), F.length(F.regexp_replace(text, SPACE + WORD + SPACE, "x"))).otherwise(0).cast("long")


def in_blocks(groups: DataFrame, block_words: int) -> DataFrame:
    """`groups` (source, group, words) with the `length` of their source's blocks and how many `blocks` each fills."""
    size = F.sum("words").over(Window.partitionBy("source"))
    return (groups.withColumn("length", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(size / FEWEST_BLOCKS))))
            .withColumn("blocks", F.ceil(F.col("words") / F.col("length"))))


def shares(blocks: DataFrame, weights, most: float) -> tuple[list[Share], DataFrame]:
    """One Share for each source, and the first block number of each of its groups."""
    totals = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.sum("blocks").alias("blocks"),
                                          F.max("length").alias("length")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = fill([r.words for r in totals], weights(len(totals)), most)
    order = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    found = [Share(r.source, r.words, t, r.blocks, min(int(most * r.blocks), round(t * r.blocks / r.words)) if r.words else 0,
                   r.length)
             for r, t in zip(totals, targets)]
    return found, blocks.withColumn("first", F.coalesce(F.sum("blocks").over(order), F.lit(0)))


def draw(found: list[Share], shards: int, seed: int) -> np.ndarray:
    """Slots by shard and source: multinomial draws, given that each source's add up to its share."""
    rng = np.random.default_rng(seed)
    left = np.array([s.slots for s in found], np.int64)
    rows = []
    for shard in range(shards, 0, -1):
        p = left / max(1, left.sum())
        want = rng.multinomial(int(left.sum()) // shard, p) if left.sum() else left
        row = np.minimum(want, left) if shard > 1 else left.copy()
        rows.append(row)
        left = left - row
    return np.array(rows)


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of range(size) at `index`: four Feistel rounds, walked until inside the range."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        a, b = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            a, b = b, a ^ ((((b + k) * k) ^ ((b + k) * k >> np.uint64(29))) * k >> np.uint64(33) & mask)
        out[todo] = a << np.uint64(half) | b
        todo[todo] = out[todo] >= size
    return out.astype(np.int64)


class Slots:
    """Which slots take a block.  A source's slots go through its blocks once a turn, each turn in another order."""

    def __init__(self, found: list[Share], counts: np.ndarray, seed: int):
        self.blocks, self.slots, self.seed = [s.blocks for s in found], [s.slots for s in found], seed
        self.ends = np.cumsum(counts, 0)
        #: What to add to a slot's number in its source for its number in the shard, before shuffling.
        self.shift = np.cumsum(counts, 1) - counts - (self.ends - counts)
        self.sizes = counts.sum(1)

    def taking(self, number: int, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in `block`, shard, slot in the shard) for each slot that takes one of these blocks of a source."""
        blocks, slots = self.blocks[number], self.slots[number]
        turns = [np.empty((2, 0), np.int64)]
        for turn in range(-(-slots // blocks) if blocks else 0):
            nth = turn * blocks + permute(block, blocks, hash((self.seed, number, turn)) & 0xFFFFFFFF)
            taken = np.flatnonzero(nth < slots)
            turns.append(np.array([taken, nth[taken]]))
        at, nth = np.concatenate(turns, 1)
        shard = np.searchsorted(self.ends[:, number], nth, "right")
        slot = nth + self.shift[shard, number]
        for s in np.unique(shard):
            here = shard == s
            slot[here] = permute(slot[here], int(self.sizes[s]), hash((self.seed, -2, int(s))) & 0xFFFFFFFF)
        return at, shard, slot


def cut(text: str, size: int, start: int, block_words: int) -> list[tuple[int, int, str]]:
    """(block, first word's place in it, piece) for a text of `size` words that begins at word `start`.

    The pieces together are the text; space between words goes with the word after it.
    """
    pieces, at, end = [], 0, start + size
    while start < end:
        n = min(end - start, block_words - start % block_words)
        to = len(text) if start + n == end else re.compile(rf"(?:{SPACE}{WORD}){{{n}}}+").match(text, at).end()
        pieces.append((start // block_words, start % block_words, text[at:to]))
        at, start = to, start + n
    return pieces


def lay_out(df: DataFrame, key: str, text: str, source: str, weights, most: float, shards: int, block_words: int,
            seed: int) -> tuple[DataFrame, list[Share]]:
    """Every row of `df` once for each slot and piece of its text that the slot takes, and what each source gives.

    `text` is the piece; rows that no slot takes come once, with a NULL text and
    shard.  `__number` is the source's place among the shares, `__group` and
    `__row` tell rows apart, and `__size` is the whole text's number of words.
    Each group of a source's rows is read in order by one task, so a text moves once.
    """
    rows = df.drop("shard", "slot", "place")
    groups = max(1, rows.count() // GROUP_ROWS)
    rows = rows.withColumn(text, F.col(text).cast("string")).withColumn("__size", word_count(F.col(text)))
    rows = rows.withColumn("__group", F.pmod(F.xxhash64(F.col(key), F.col("__size")), F.lit(groups)))
    totals = cut_lineage(in_blocks(rows.groupBy(F.col(source).alias("source"), F.col("__group").alias("group"))
                                   .agg(F.sum("__size").alias("words")), block_words))
    found, first = shares(totals, weights, most)
    plan, lengths = Slots(found, draw(found, shards, seed), seed), [s.length for s in found]
    names = df.sparkSession.createDataFrame([(i, s.source) for i, s in enumerate(found)], "number int, name string")
    first = (first.join(F.broadcast(names), first["source"].eqNullSafe(names["name"]))
             .select(F.col("source").alias("__source"), F.col("group").alias("__in"), F.col("number").alias("__number"),
                     F.col("first").cast("long").alias("__first")))
    placed = (rows.join(F.broadcast(first) if totals.count() <= BROADCAST_GROUPS else first,
                        F.col(source).eqNullSafe(F.col("__source")) & (F.col("__group") == F.col("__in")))
              .drop("__source", "__in").repartition("__number", "__group")
              .sortWithinPartitions("__number", "__group", key, "__size", text))
    schema = StructType([*[StructField(f.name, f.dataType) for f in placed.schema], StructField("__row", LongType()),
                         StructField("shard", IntegerType()), StructField("slot", LongType()),
                         StructField("place", IntegerType())])
    text_at = placed.columns.index(text)

    def fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, row, start = None, 0, 0
        for batch in batches:
            for some in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                numbers, parts, order = some.column("__number").to_numpy(), [], []
                for i, (number, g, first, size, t) in enumerate(zip(
                        numbers.tolist(), *(some.column(c).to_pylist() for c in ("__group", "__first", "__size")),
                        some.column(text_at).to_pylist())):
                    if (number, g) != group:
                        group, row, start = (number, g), 0, 0
                    parts += [(i, first + block, place, piece) for block, place, piece in cut(t or "", size, start, lengths[number])]
                    order.append(row)
                    row, start = row + 1, start + size
                owner, block, place = np.array([p[:3] for p in parts], np.int64).reshape(-1, 3).T
                taken = [np.empty((3, 0), np.int64)]
                for number in np.unique(numbers[owner]):
                    here = np.flatnonzero(numbers[owner] == number)
                    at, shard, slot = plan.taking(int(number), block[here])
                    taken.append(np.array([here[at], shard, slot]))
                piece, shard, slot = np.concatenate(taken, 1)
                left = np.setdiff1d(np.arange(some.num_rows), owner[piece])
                for i in range(0, len(piece), PIECES_AT_ONCE):
                    lot = slice(i, i + PIECES_AT_ONCE)
                    yield filled(some, order, owner[piece[lot]], [parts[p][3] for p in piece[lot]], shard[lot], slot[lot],
                                 place[piece[lot]])
                if len(left):
                    yield filled(some, order, left, *[[None] * len(left)] * 4)

    def filled(some: pa.RecordBatch, order: list[int], at: np.ndarray, texts, *where) -> pa.RecordBatch:
        columns = [pa.array(texts, pa.string()) if i == text_at else c.take(pa.array(at)) for i, c in enumerate(some.columns)]
        columns += [pa.array(np.array(order)[at], pa.int64())]
        columns += [pa.array(w, t) for w, t in zip(where, (pa.int32(), pa.int64(), pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    return placed.mapInArrow(fill_slots, schema), found


def cycle_weights(n: int) -> list[float]:
    """5, 2, 1 and again, for sources in order of their names' bytes."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(n)]


def mixed_blocks(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=cycle_weights,
                 most: float = 3, shards: int = SHARDS, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mix: one row for each piece of a text in each slot that takes it, with all columns of `df`.

    `text` is the piece, `shard` and `slot` say where it stands, and `place` is its
    first word's place in the slot's block; a shard in order of slot and place
    reads as the mix.  Targets and limits are those of `mix`.
    """
    laid, _ = lay_out(df, key, text, source, weights, most, shards, block_words, seed)
    return laid.where(F.col("shard").isNotNull()).drop("__size", "__group", "__number", "__first", "__row")


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=cycle_weights,
        most: float = 3, shards: int = SHARDS, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """For each row: key, `size`, `source_size`, `target` and `taken`, the words of it that the mix holds.

    Sources are ordered by name, NULL last, and `weights` gives their weights.
    The mix is as long as all texts together; no source, and no row, comes more
    than `most` times.  Texts without words are never taken.  Repeated rows stay
    apart.  The driver holds one row for each source and shard.
    """
    laid, found = lay_out(df.select(key, text, source), key, text, source, weights, most, shards, block_words, seed)
    about = df.sparkSession.createDataFrame([(i, s.size, s.target) for i, s in enumerate(found)],
                                            "__number int, source_size long, target double")
    rows = (laid.groupBy(key, "__size", "__number", "__group", "__row")
            .agg(F.sum(word_count(F.col(text))).alias("taken")))
    return (rows.join(F.broadcast(about), "__number")
            .select(key, F.col("__size").alias("size"), "source_size", "target", "taken"))
