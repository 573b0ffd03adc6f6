"""Documents whose word sequences overlap by at least three quarters, and the groups they form.

Sets of five-word shingles are compared.  Two sets as alike as that share several
of their few rarest shingles, which is how they meet; sets that share too few of
theirs with anyone are out.  A family of near copies would meet once for every pair
of members; instead each set goes to the tiles of a few leaders, those it shares
most rare shingles with.  A tile is ordered by size, so that only sets within the
size band of each other are compared, and large tiles are split.  Bitmaps of hashed
shingles come first: the bits in which two differ bound their overlap from above,
and only pairs that could still link have their sorted arrays intersected.  At last
all sets that share a rare shingle but aren't yet in one group have their bitmaps
compared, again in tiles, and what could still link is intersected, so no link is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shingles import batches, mix, windows, word_hashes
from tarmac.session import cut_lineage

SHINGLE = 5
#: Two sets link if 100 times their intersection is at least LINK times their union.
LINK = 75
#: Linked sets share so many hundredths of their shingles among their rarest.  The more, the fewer sets are compared and the more shingles are sent.
COMMON = 12
#: How many leaders a set is compared with before all that is left is compared.
LEADERS = 4
BITS = 2048
#: A bitmap fills up: sets of over LONG shingles have a second one, of so many bits.
LONG, LONG_BITS = 1200, 32768
TILE_ROWS = 1000
GROUP_CHARACTERS = 5_000_000
#: Three longs a row: 12 MB.
BROADCAST_ROWS = 500_000
#: Shingles that this many of SAMPLE_ROWS rows have count as frequent, and come last among a set's rarest.
SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 16
FREQUENT = 5
TOP_BIT = np.uint64(1 << 63)


def shingle_sets(texts: Sequence[str], frequent: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit numbers, frequent ones last.

    A to Z are lower-cased.  Fewer than five words make one shingle, none an empty set.
    """
    for some in batches(texts):
        words, ends = word_hashes(texts[some], lower=True)
        shingles = windows(words, SHINGLE) >> np.uint64(1)
        if frequent is not None and len(frequent) and len(shingles):
            at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
            shingles = np.where(frequent[at] == shingles, shingles | TOP_BIT, shingles)
        for start, end in zip(np.append(0, ends), ends):
            if end - start >= SHINGLE:
                yield np.unique(shingles[start:end - SHINGLE + 1])
            else:
                yield windows(words[start:end], end - start)[:int(end > start)] >> np.uint64(1)


def _digest(items: np.ndarray) -> int:
    """One number for a set, whatever the order of its shingles."""
    return int(mix(np.array([mix(items & ~TOP_BIT).sum(dtype=np.uint64) + np.uint64(len(items))])).view(np.int64)[0])


def _common(n):
    """How many of their rarest shingles two linked sets share at least, if the smaller has `n` shingles."""
    return n * COMMON // 100 + 1 if isinstance(n, int) else F.floor(n * COMMON / 100) + 1


def _rarest(items: np.ndarray) -> np.ndarray:
    """So many of a set's first shingles that every set it links with has `_common` of them among its own."""
    return items[:len(items) - -(-LINK * len(items) // 100) + _common(len(items))]


def _bitmap(items: np.ndarray, size: int = BITS) -> np.ndarray:
    """`size` bits, each set if an odd number of shingles falls on it.

    Two bitmaps differ in no more bits than their sets have shingles of their own.
    """
    odd = np.bincount((items & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def links(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one of its group, where groups are joined by links between distinct sets."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    bits = np.array([_bitmap(sets[i]) for i in order]).view(np.uint64)
    group = np.arange(len(order))
    for i in range(len(order)):
        end = np.searchsorted(size, 100 * size[i] // LINK, "right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(1).astype(np.int64)
        both = size[others] + size[i]
        most = (both - differ) // 2
        for j in others[100 * most >= LINK * (both - most)]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * common >= LINK * (size[i] + size[j] - common):
                    group[group == max(group[i], group[j])] = min(group[i], group[j])
    result = np.empty(len(order), np.int64)
    result[order] = np.array(order)[group]
    return result


def _dealt(items: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """(part, rows): the bytes of the items of each part."""
    order = np.argsort(part, kind="stable")
    used, begins = np.unique(part[order], return_index=True)
    return pd.DataFrame({"part": used.astype(np.int32), "rows": [x.tobytes() for x in np.split(items[order], begins[1:])][:len(used)]})


def _frequent_shingles(rows: DataFrame, count: int) -> np.ndarray:
    """Shingles that many of a bounded sample of rows share, ascending; they decide how fast groups are found, not which."""
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(frame["text"].tolist())])
            yield _dealt(found, (found % np.uint64(SAMPLE_PARTS)).astype(np.int64))

    def tally(frame: pd.DataFrame) -> pd.DataFrame:
        values, times = np.unique(np.frombuffer(b"".join(frame["rows"]), np.uint64), return_counts=True)
        return pd.DataFrame({"shingles": [values[times >= FREQUENT].tobytes()]})

    share = min(1.0, SAMPLE_ROWS / max(1, count))
    some = rows.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    found = some.mapInPandas(deal, "part int, rows binary").groupBy("part").applyInPandas(tally, "shingles binary").collect()
    return np.sort(np.frombuffer(b"".join(r[0] for r in found), np.uint64))


def _shared_shingles(rows: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """(shingle, set, n) for each rare shingle that two or more distinct sets have among their rarest."""
    kind = np.dtype([("shingle", "<u8"), ("set", "<i8"), ("n", "<i4")])

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for some in batches(texts):
                seen, found = set(), []
                for items in shingle_sets(texts[some], frequent):
                    name = _digest(items)
                    if len(items) and name not in seen:
                        seen.add(name)
                        first = np.empty(len(_rarest(items)), kind)
                        first["shingle"], first["set"], first["n"] = _rarest(items), name, len(items)
                        found.append(first)
                if found:
                    all_ = np.concatenate(found)
                    part = (mix(all_["shingle"]) % np.uint64(parts)).astype(np.int64)
                    yield _dealt(all_, part)

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(frame["rows"]), kind)
        found = found[np.lexsort((found["set"], found["shingle"]))]
        same = found["shingle"][1:] == found["shingle"][:-1]
        found = found[np.append(True, ~(same & (found["set"][1:] == found["set"][:-1])))]
        same = found["shingle"][1:] == found["shingle"][:-1]
        found = found[np.append(False, same) | np.append(same, False)]
        return pd.DataFrame({"shingle": found["shingle"].astype(np.int64),
                             "set": found["set"], "n": found["n"]})

    return (rows.select("text").mapInPandas(send, "part int, rows binary")
            .groupBy("part").applyInPandas(meet, "shingle long, set long, n int"))


def _compare(rows: DataFrame, tiles: DataFrame, parts: int) -> DataFrame:
    """Links (a, b) between sets that `tiles` (tile, row, set) puts into one tile."""
    def join(frame: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(frame["text"].tolist()))
        a, b = [], []
        names = frame["set"].to_numpy()
        for at in frame.groupby("tile").indices.values():
            at = at[np.unique(names[at], return_index=True)[1]]
            first = links([sets[i] for i in at])
            linked = first != np.arange(len(at))
            a += names[at[linked]].tolist()
            b += names[at[first[linked]]].tolist()
        return pd.DataFrame({"a": a, "b": b}, dtype=np.int64)

    # Few documents are in a tile: their names are sent to the texts while they fit, else both sides are shuffled.
    tiles = cut_lineage(tiles.select("tile", "row", "set"))
    placed = rows.select("row", "text").join(_small(tiles), "row").withColumn("part", F.pmod(F.xxhash64("tile"), F.lit(parts)))
    return placed.select("part", "tile", "set", "text").groupBy("part").applyInPandas(join, "a long, b long")


def _small(df: DataFrame) -> DataFrame:
    """`df`, whose rows are three longs at most, to be sent to every task while it fits."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _may_link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that sizes and bitmaps don't rule out."""
    pairs = cut_lineage(pairs)
    # Most sets are in no pair: their bitmaps need not travel.
    sets = sets.join(_small(pairs.select("a").union(pairs.select("b")).distinct().toDF("set")), "set", "left_semi")

    def side(x: str, bits: str) -> DataFrame:
        return sets.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col(bits).alias(f"bits_{x}"))

    both = F.col("n_a") + F.col("n_b")
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    most = F.floor((both - differ) / 2)
    bound = 100 * most >= LINK * (both - most)
    left = (pairs.join(side("a", "bits"), "a").join(side("b", "bits"), "b")
            .where((100 * F.least("n_a", "n_b") >= LINK * F.greatest("n_a", "n_b")) & bound)
            .withColumn("long", F.least("n_a", "n_b") > LONG).select(*pairs.columns, "long"))
    left = cut_lineage(left)
    long = left.where("long").join(side("a", "long_bits"), "a").join(side("b", "long_bits"), "b").where(bound)
    return left.where("not long").select(pairs.columns).union(long.select(pairs.columns))


def _with_partners(shared: DataFrame) -> DataFrame:
    """`shared` without the sets that share too few of their rarest shingles to link with any other."""
    for _ in range(2):
        shared = (shared.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("set")))
                  .where(F.col("times") >= _common(F.ceil(LINK * F.col("n") / 100)))
                  .withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("times > 1").drop("times"))
    return shared


def _leader_tiles(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, tile): each set meets a few leaders.

    A shingle has LEADERS leaders, the first of its sets in as many random orders.
    Of each order a set meets the leader that it shares most shingles with.
    """
    firsts = [F.struct(F.lit(i).alias("order"), F.min_by("set", F.xxhash64("set", F.lit(i))).alias("leader")) for i in range(LEADERS)]
    leaders = shared.groupBy("shingle").agg(F.array(*firsts).alias("leaders"))
    together = (shared.join(leaders, "shingle").select("set", F.explode("leaders").alias("first")).where("set != first.leader")
                .groupBy("set", "first.leader", "first.order").agg(F.count(F.lit(1)).alias("times")))
    together = _may_link(together.toDF("a", "b", "order", "times"), sets).toDF("set", "leader", "order", "times")
    chosen = together.groupBy("set", "order").agg(F.max(F.struct("times", "leader")).alias("best")).select("set", "best.leader").distinct()
    chosen = cut_lineage(chosen)
    splits = chosen.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("splits"))
    members = chosen.join(splits, "leader").select("set", "leader", F.pmod("set", "splits").alias("split"))
    leaders = splits.select(F.col("leader").alias("set"), "leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)).alias("split"))
    return members.union(leaders).select("set", F.xxhash64("leader", "split").alias("tile"))


def _pairs_apart(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets in different components that share a rare shingle and that sizes and bitmaps don't rule out.

    All sets of a shingle gather round the smallest of them, once for all the
    shingles it is the smallest of.  They meet in tiles, two blocks of them at a
    time, so that only pairs worth comparing leave a task.
    """
    meetings = placed.groupBy("shingle").agg(F.min("set").alias("host"), F.min("component").alias("x"), F.max("component").alias("y"))
    guests = cut_lineage(placed.join(meetings.where("x != y").select("shingle", "host"), "shingle").select("host", "set", "component").distinct())
    splits = guests.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("splits"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1))
    tiles = (guests.join(splits, "host").select("host", "set", "component", F.pmod("set", "splits").alias("split"), other.alias("other"))
             .select("set", "component", "split", F.xxhash64("host", F.least("split", "other"), F.greatest("split", "other")).alias("tile")))

    def meet(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n")
        names, size, group, split = (tile[c].to_numpy() for c in ("set", "n", "component", "split"))
        two = len(np.unique(split)) > 1  # each block also has a tile of its own
        bits = tile["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(names), -1)
        a, b = [], []
        for i, end in enumerate(np.searchsorted(size, 100 * size // LINK, "right")):
            others = i + 1 + np.flatnonzero((group[i + 1:end] != group[i]) & ((split[i + 1:end] != split[i]) | (not two)))
            both = size[others] + size[i]
            most = (both - np.bitwise_count(bits[others] ^ bits[i]).sum(1).astype(np.int64)) // 2
            found = names[others[100 * most >= LINK * (both - most)]]
            a.append(np.minimum(found, names[i]))
            b.append(np.maximum(found, names[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    tiles = tiles.join(sets.select("set", F.col("n").cast("long").alias("n"), "bits"), "set")
    pairs = tiles.select("tile", "set", "component", "split", "n", "bits").groupBy("tile").applyInArrow(meet, "a long, b long").distinct()
    return _may_link(pairs, sets)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, `n_shingles` and `component_id`, the smallest key that links lead to.

    Rows with equal sets link too.  NULL and empty texts link with nothing and are
    their own component; a row with a NULL key counts for others, but never names
    a component.  Repeated rows stay.
    """
    known = _grouped(df, key, text)
    least = known.where("n > 0").groupBy("component").agg(F.min("key").alias("component_id"))
    return known.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `df`, with only the one with the smallest key left of each group of near copies.

    Rows without words all stay, except for repeats of the same key and text.
    """
    known = _grouped(df, key, text)
    first = F.min_by("row", F.struct(F.col("key").isNull(), "key", "row")).alias("__row")
    kept = known.where("n > 0").groupBy("component").agg(first).select("__row")
    kept = kept.union(known.where("n = 0").select("row").distinct())
    named = df.withColumn("__row", F.xxhash64(F.col(key).cast("long"), F.coalesce(F.col(text).cast("string"), F.lit(""))))
    return named.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(df.columns)


def _grouped(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each row: key, `row` (a hash of key and text), `n` shingles, and `component`, a number for its group."""
    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(len(s), _digest(s), _bitmap(s), _bitmap(s, LONG_BITS) if len(s) > LONG else None)
                     for s in shingle_sets(frame["text"].tolist())]
            yield pd.DataFrame({"key": frame["key"].astype("Int64"), "row": frame["row"], "n": [f[0] for f in found],
                                "set": [f[1] for f in found], "bits": [f[2] for f in found],
                                "long_bits": [f[3] for f in found], "chars": frame["text"].str.len()})

    known = cut_lineage(rows.mapInPandas(describe, "key long, row long, n int, set long, bits array<long>, long_bits array<long>, chars long"))
    count, characters = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("chars"), F.lit(0))).first()
    parts = max(8, characters // GROUP_CHARACTERS)
    shared = cut_lineage(_with_partners(_shared_shingles(rows, _frequent_shingles(rows, count), parts)))
    sets = cut_lineage(known.groupBy("set").agg(F.min("row").alias("row"), F.first("n").alias("n"), F.first("bits").alias("bits"),
                                                  F.first("long_bits").alias("long_bits")))
    one_row = sets.select("set", "row")

    edges = cut_lineage(_compare(rows, _leader_tiles(shared, sets).join(one_row, "set"), parts))
    groups = connected_components(edges)

    placed = shared.join(_small(groups), shared["set"] == groups["node"], "left").select(
        "shingle", "set", F.coalesce("component", "set").alias("component"))
    pairs = cut_lineage(_pairs_apart(placed, sets))
    if not pairs.isEmpty():
        tiles = pairs.select("a", F.col("a").alias("tile")).distinct().union(pairs.select("b", "a")).toDF("set", "tile")
        more = _compare(rows, tiles.join(one_row, "set"), parts)
        groups = connected_components(edges.union(more))

    return known.join(groups, known["set"] == groups["node"], "left").select(
        "key", "row", "n", F.coalesce("component", "set").alias("component"))
