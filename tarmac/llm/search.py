"""Exact BM25 search over an inverted index in shards, by block-max WAND.

A shard's postings are cut at every 128 documents, and each piece knows its
largest term frequency and shortest document, hence a bound on what a term can
add there.  A query visits the blocks of documents from the highest summed bound
down and stops at the first that can't reach the score of its k-th best document
so far.  Within a block, only documents with a term from the pivot on are scored:
the terms before it can't reach that score together.  The threshold rises with
every visit.  A few shards are searched first, and what they find is where the
threshold starts in all others.

Document frequencies and the mean length are those of the whole collection, so
the best of all shards' results are the exact best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shingles import batches, word_hashes
from tarmac.session import cut_lineage

K1, B = 1.2, 0.75
BLOCK = 128
SHARD_CHARACTERS = 12_000_000
#: Queries are sent to the shards in blocks of about so many different words.
TERMS_AT_ONCE = 1_000_000
FIRST_BLOCKS = 4
#: One shard of so many is searched first.
FIRST_SHARDS = 16
#: Bounds and scores add the same numbers in another order, so they are compared with this much room.
ROOM = 1 - 1e-9

#: What is stored of a shard; pieces and bounds are found anew when it is read, as they take more room than the postings.
PARTS = {"keys": "<i8", "lengths": "<i4", "terms": "<u8", "term_docs": "<i4", "docs": "<i4", "times": "<i4"}


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    n = ends - starts
    return np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())


def term_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times) for each distinct term of each text, by text; and the texts' numbers of words."""
    found, lengths, before = [], [], 0
    for some in batches(texts):
        words, ends = word_hashes([t.lower() for t in texts[some]])
        size = np.diff(np.append(0, ends))
        text = np.repeat(np.arange(len(ends)), size)
        order = np.lexsort((words, text))
        words, text = words[order], text[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[:len(words)])
        found.append((text[first] + before, words[first], np.diff(np.append(first, len(words)))))
        lengths.append(size)
        before += len(ends)
    if not found:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    return *(np.concatenate(x) for x in zip(*found)), np.concatenate(lengths)


def postings(keys: np.ndarray, texts: list[str]) -> dict[str, np.ndarray]:
    """Postings by term and document, and in how many documents each term is."""
    doc, term, times, lengths = term_counts(texts)
    order = np.lexsort((doc, term))
    doc, term, times = doc[order], term[order], times[order]
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[:len(term)])
    return {"keys": keys, "lengths": lengths, "terms": term[first], "term_docs": np.diff(np.append(first, len(term))),
            "docs": doc, "times": times}


def with_pieces(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Postings cut into pieces, with what bounds every piece."""
    doc, times, lengths = found["docs"], found["times"], found["lengths"]
    block, firsts = doc // BLOCK, np.cumsum(found["term_docs"]) - found["term_docs"]
    new = np.append(True, block[1:] != block[:-1])[:len(doc)]
    new[firsts] = True
    starts = np.flatnonzero(new)
    none = not len(starts)
    return found | {"term_starts": np.append(np.searchsorted(starts, firsts), len(starts)), "blocks": block[starts],
                    "starts": np.append(starts, len(doc)), "most": times if none else np.maximum.reduceat(times, starts),
                    "least": times if none else np.minimum.reduceat(lengths[doc], starts)}


def build_index(keys: np.ndarray, texts: list[str]) -> dict[str, np.ndarray]:
    """Postings by term and document, with bounds for every term and block of documents."""
    return with_pieces(postings(keys, texts))


def impact(times: np.ndarray, lengths: np.ndarray, mean: float) -> np.ndarray:
    return times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / mean))


def with_gains(index: dict[str, np.ndarray], mean: float) -> dict[str, np.ndarray]:
    """An index that knows what each posting and piece is worth, for many searches."""
    return index | {"docs": index["docs"].astype(np.int64),
                    "gains": impact(index["times"], index["lengths"][index["docs"]], mean),
                    "bounds": impact(index["most"], index["least"], mean)}


def from_pivot(bound: np.ndarray, least: float) -> np.ndarray:
    """Which terms lie at or after the pivot: together with all weaker ones they can reach `least`."""
    order = np.argsort(bound)
    reach = np.empty(len(bound), bool)
    reach[order] = np.cumsum(bound[order]) >= least * ROOM
    return reach


def search(index: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, mean: float, k: int,
           least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the shard's k best documents that score at least `least`.

    Equal scores go by key; documents without a term are left out.
    """
    if not len(index["terms"]):
        return index["keys"][:0], np.zeros(0)
    at = np.searchsorted(index["terms"], terms)
    known = np.flatnonzero(index["terms"][np.minimum(at, len(index["terms"]) - 1)] == terms)
    start, end = index["term_starts"][at[known]], index["term_starts"][at[known] + 1]
    if not len(known):
        return index["keys"][:0], np.zeros(0)
    pieces, term, weight = ranges(start, end), np.repeat(np.arange(len(known)), end - start), weights[known]
    block = index["blocks"][pieces]
    ready = "gains" in index
    bound = weight[term] * (index["bounds"][pieces] if ready else impact(index["most"][pieces], index["least"][pieces], mean))
    blocks, bounds = np.bincount(block, bound), np.maximum.reduceat(bound, np.cumsum(end - start) - end + start)
    order = np.argsort(-blocks, kind="stable")
    order = order[blocks[order] > 0]
    found, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    step = len(order) if least > 0 else FIRST_BLOCKS
    best = np.zeros(0)
    while len(order) and blocks[order[0]] >= least * ROOM:
        todo, order = order[:step], order[step:]
        chosen = np.zeros(len(blocks), bool)
        chosen[todo[blocks[todo] >= least * ROOM]] = True
        use = np.flatnonzero(chosen[block])
        if len(use) == len(pieces):
            # The pieces of a term lie side by side.
            a, b, owner = index["starts"][start], index["starts"][end], np.arange(len(known))
        else:
            a, b, owner = index["starts"][pieces[use]], index["starts"][pieces[use] + 1], term[use]
        post, worth = ranges(a, b), np.repeat(weight[owner], b - a)
        doc = index["docs"].take(post, mode="clip")
        if least > 0:
            reach = from_pivot(bounds, least)[owner]
            # With more postings from the pivot on than documents, hardly any document is without one.
            if (b - a)[reach].sum() < BLOCK * len(todo):
                wanted = np.zeros(len(index["keys"]), bool)
                wanted[doc[np.repeat(reach, b - a)]] = True
                some = np.flatnonzero(wanted[doc])
                post, doc, worth = post[some], doc[some], worth[some]
        worth *= (index["gains"].take(post, mode="clip") if ready else
                  impact(index["times"][post], index["lengths"][doc], mean))
        total = np.bincount(doc, worth)
        hit = np.flatnonzero(total >= least * ROOM if least > 0 else total > 0)
        found.append(hit)
        scores.append(total[hit])
        best = np.append(best, total[hit])
        if len(best) >= k:
            best = np.partition(best, -k)[-k:]
            least = max(least, best[0])
        step *= 4
    doc, score = np.concatenate(found), np.concatenate(scores)
    top = np.lexsort((index["keys"][doc], -score))[:k]
    return index["keys"][doc[top]], score[top]


def _index(rows: DataFrame, shards: int) -> DataFrame:
    """One row for each shard.  A task builds one, so no batch that Python is sent holds more."""
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"key": [], "text": []}, dtype=object), *frames])
        if len(frame):
            found = postings(frame["key"].to_numpy(np.int64), frame["text"].tolist())
            yield pd.DataFrame({"rows": [len(frame)], "words": [int(found["lengths"].sum())],
                                **{n: [found[n].astype(kind).tobytes()] for n, kind in PARTS.items()}})

    built = rows.repartition(shards, "key", "text").mapInPandas(
        build, "rows long, words long, " + ", ".join(f"{n} binary" for n in PARTS))
    return built.withColumn("shard", F.spark_partition_id())


def _stored(frames: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    for frame in frames:
        for i in range(len(frame)):
            yield {n: np.frombuffer(frame[n].iat[i], kind) for n, kind in PARTS.items() if n in frame}


def _frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of a shard each of its terms is."""
    for shard in _stored(frames):
        yield pd.DataFrame({"term": shard["terms"].view(np.int64), "n": shard["term_docs"]})


def _query_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        text, term, times, _ = term_counts(frame["text"].tolist())
        yield pd.DataFrame({"query_id": frame["key"].to_numpy()[text], "term": term.view(np.int64), "times": times})


def _weighted(queries: DataFrame, index: DataFrame, docs: int) -> DataFrame:
    """(query_id, terms, weights): the terms of each query that the index has, with their weights."""
    known = index.select("terms", "term_docs").mapInPandas(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    asked = (queries.mapInPandas(_query_terms, "query_id long, term long, times long")
             .groupBy("query_id", "term").agg(F.sum("times").alias("times")))
    weight = F.col("times") * F.log(1 + (docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    each = F.array_sort(F.collect_list(F.struct("term", weight.alias("weight"))))
    return (asked.join(known, "term").groupBy("query_id").agg(each.alias("each"))
            .select("query_id", F.col("each.term").alias("terms"), F.col("each.weight").alias("weights")))


def _answers(queries: list[tuple[int, np.ndarray, np.ndarray]], mean: float, k: int, least: dict[int, float]):
    """A function that finds each shard's k best documents for each query, but none below the query's `least` score."""
    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _stored(frames):
            index, found = with_gains(with_pieces(shard), mean), []
            for name, terms, weights in queries:
                keys, scores = search(index, terms, weights, mean, k, least.get(name, 0.0))
                found.append((np.full(len(keys), name), keys, scores))
            yield pd.DataFrame(dict(zip(("query_id", "key", "score"), map(np.concatenate, zip(*found)))))
    return answer


def _search_all(index: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], mean: float, k: int) -> DataFrame:
    """(query_id, key, score): the k best documents of every shard, without those that some shards searched first rule out."""
    parts, schema = PARTS.keys(), "query_id long, key long, score double"
    some = F.col("shard") % FIRST_SHARDS == 0
    first = cut_lineage(index.where(some).select(*parts).mapInPandas(_answers(queries, mean, k, {}), schema))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    least = {r.query_id: r.score for r in first.withColumn("place", place).where(F.col("place") == k).collect()}
    return first.unionByName(index.where(~some).select(*parts).mapInPandas(_answers(queries, mean, k, least), schema))


def top_k(df: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", k: int = 10) -> DataFrame:
    """(query_id, rank, key, score): the k rows that match each query best.

    Words are compared in lower case.  `queries` has the same columns as `df`; a
    row that is in both finds itself, and different texts with one key are asked
    as one.  Queries are weighted in a distributed table and sent to the shards in
    blocks of about TERMS_AT_ONCE words.  Rows with a NULL key are left out on
    either side; a query without words, or with words that no row has, finds
    nothing.  Equal scores go by key.
    """
    def read(frame: DataFrame) -> DataFrame:
        return (frame.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
                .where("key is not null"))

    rows = read(df)
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    index = cut_lineage(_index(rows, max(1, characters // SHARD_CHARACTERS)))
    size = index.agg(F.sum("rows").alias("docs"), F.sum("words").alias("words")).first()
    weighted = cut_lineage(_weighted(read(queries).distinct(), index, size.docs or 0))
    blocks = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE)

    results = df.sparkSession.createDataFrame([], "query_id long, key long, score double")
    for block in range(blocks):
        some = [(r.query_id, np.array(r.terms, np.int64).view(np.uint64), np.array(r.weights))
                for r in weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()]
        if some:
            results = results.unionByName(_search_all(index, some, size.words / size.docs, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))
