"""Removal of passages that repeat across documents, by seeding and extending.

Every window of 13 words is led to an anchor: the five-word sequence with the
least hash in it.  Equal passages have equal anchors, and neighbouring windows
mostly share one, so documents meet in groups of anchors with few, long runs of
windows.  There, runs are extended over all windows that a document with a
smaller key holds too.  A document's runs come back to it as maximal repeats, and
the words under them go.

Copies that meet in one batch of documents are settled there: only the one with
the smallest key travels on, so a passage that millions of documents share sends
one run for each batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import WORD
from tarmac.llm.shingles import batches, windows, word_hashes

WINDOW = 13
SEED = 5
#: Characters of text for each group of anchors and each group of documents; a task holds one at a time.
GROUP_CHARACTERS = 5_000_000

#: A run of neighbouring windows: the document's place in `docs`, first window, windows, whether a smaller key has them.
RUN = np.dtype([("doc", "<u4"), ("start", "<u4"), ("n", "<u4"), ("gone", "?")])
DOC = np.dtype([("row", "<i8"), ("key", "<i8")])
MESSAGE = "part int, docs binary, runs binary, hashes binary"


def _runs(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """First indexes of stretches in which windows follow each other in one document and all of `same` stay equal."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _messages(docs: np.ndarray, doc: np.ndarray, start: np.ndarray, part: np.ndarray, gone: np.ndarray,
              hashes: np.ndarray | None, *same: np.ndarray) -> Iterator[dict]:
    """Runs of windows, packed into one row for each part; hashes go along for those that aren't gone."""
    first = _runs(doc, start, part, gone, *same)
    n = np.diff(np.append(first, len(doc)))
    order = np.argsort(part[first], kind="stable")
    runs = np.zeros(len(first), RUN)
    runs["doc"], runs["start"], runs["n"], runs["gone"] = doc[first], start[first], n, gone[first]
    runs, first, n = runs[order], first[order], n[order]
    parts, begins = np.unique(part[first], return_index=True)
    for p, a, b in zip(parts, begins, np.append(begins[1:], len(first))):
        own = runs[a:b].copy()
        used, own["doc"] = np.unique(own["doc"], return_inverse=True)
        sent = b""
        if hashes is not None:
            open_ = ~own["gone"]
            size = n[a:b][open_]
            at = np.repeat(first[a:b][open_] - np.cumsum(size) + size, size) + np.arange(size.sum())
            sent = hashes[at].tobytes()
        yield {"part": int(p), "docs": docs[used].tobytes(), "runs": own.tobytes(), "hashes": sent}


def _later(hashes: np.ndarray, key: np.ndarray) -> np.ndarray:
    """True for each window that a smaller key has as well."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    least = np.minimum.reduceat(key[order], first)
    later = np.empty(len(hashes), bool)
    later[order] = key[order] > np.repeat(least, np.diff(np.append(first, len(hashes))))
    return later


def _seed(frames: Iterator[pd.DataFrame], size: int, parts: int) -> Iterator[pd.DataFrame]:
    """Windows of each batch of documents, packed by the group of their anchor."""
    for frame in frames:
        texts = frame["text"].tolist()
        docs = np.zeros(len(frame), DOC)
        docs["row"], docs["key"] = frame["row"], frame["key"]
        for some in batches(texts):
            words, ends = word_hashes(texts[some])
            hashes = windows(words, size)
            if not len(hashes):
                continue
            anchors = windows(words, min(SEED, size))
            anchor = anchors[:len(hashes)].copy()
            for i in range(1, size - min(SEED, size) + 1):
                np.minimum(anchor, anchors[i:i + len(hashes)], out=anchor)
            doc = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
            whole = np.flatnonzero(doc[:len(hashes)] == doc[size - 1:])
            doc, hashes, anchor = doc[whole], hashes[whole], anchor[whole]
            start = whole - np.append(0, ends)[doc]
            own = docs[some]
            part = (anchor % np.uint64(parts)).astype(np.int32)
            rows = list(_messages(own, doc, start, part, _later(hashes, own["key"][doc]), hashes))
            if rows:
                yield pd.DataFrame(rows)


def _unpack(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents, runs and hashes of a part's rows; runs name documents by their place among all."""
    docs = [np.frombuffer(d, DOC) for d in frame["docs"]]
    runs = [np.frombuffer(r, RUN).copy() for r in frame["runs"]]
    for r, before in zip(runs, np.cumsum([0] + [len(d) for d in docs])):
        r["doc"] += np.uint32(before)
    return np.concatenate(docs), np.concatenate(runs), np.frombuffer(b"".join(frame["hashes"]), np.uint64)


def _extend(frame: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The runs of one group of anchors that a document with a smaller key shares, packed by group of documents."""
    docs, runs, hashes = _unpack(frame)
    open_ = runs[~runs["gone"]]
    n = open_["n"].astype(np.int64)
    doc = np.repeat(open_["doc"], n)
    start = np.repeat(open_["start"] - np.cumsum(n) + n, n) + np.arange(n.sum())
    later = _later(hashes, docs["key"][doc])
    gone = runs[runs["gone"]]
    doc, start = doc[later], start[later]
    first = _runs(doc, start)
    found = np.zeros(len(first), RUN)
    found["doc"], found["start"], found["n"] = doc[first], start[first], np.diff(np.append(first, len(doc)))
    found = np.concatenate([gone, found])
    target = docs["row"][found["doc"]] % parts
    order = np.argsort(target, kind="stable")
    found, target = found[order], target[order]
    rows = []
    for some in np.split(np.arange(len(found)), np.flatnonzero(np.diff(target)) + 1) if len(found) else []:
        own = found[some]
        used, own["doc"] = np.unique(own["doc"], return_inverse=True)
        rows.append({"part": int(target[some[0]]), "docs": docs[used].tobytes(), "runs": own.tobytes(), "hashes": b""})
    return pd.DataFrame(rows, columns=["part", "docs", "runs", "hashes"])


def _cut(texts: pd.DataFrame, repeats: pd.DataFrame, size: int, split) -> pd.DataFrame:
    """Each document without the words under its repeats."""
    covers: dict[int, list] = {}
    if len(repeats):
        docs, runs, _ = _unpack(repeats)
        row = docs["row"][runs["doc"]]
        order = np.argsort(row, kind="stable")
        row, runs = row[order], runs[order]
        rows, first = np.unique(row, return_index=True)
        covers = {r: runs[a:b] for r, a, b in zip(rows.tolist(), first, np.append(first[1:], len(row)))}
    result = []
    for key, row, text in zip(texts["key"], texts["row"], texts["text"]):
        words = split(text or "")
        kept, removed = words, 0
        if row in covers:
            runs = covers[row]
            edge = np.zeros(len(words) + 1, np.int32)
            np.add.at(edge, runs["start"], 1)
            np.add.at(edge, runs["start"] + runs["n"] + size - 1, -1)
            kept = [w for w, inside in zip(words, np.cumsum(edge).tolist()) if not inside]
            removed = len(words) - len(kept)
        result.append((key, len(words), removed, " ".join(kept)))
    return pd.DataFrame(result, columns=["key", "n_words", "n_removed", "kept"])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW,
                   finish: Callable[[str], object] | None = None, kept: str = "kept string") -> DataFrame:
    """For each row: key, `n_words`, `n_removed` and `kept`, the words left, joined by one space.

    A word goes if it lies in a window of `size` words that also starts in a row
    with a smaller key.  Windows are judged on the texts as they come.  `finish`
    may turn the kept text into something smaller, of the type that `kept` names.
    Rows with a NULL key lose and take nothing; rows with equal keys don't affect
    each other.  NULL, empty and short texts stay as they are.
    """
    split = re.compile(WORD).findall
    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(8, characters // GROUP_CHARACTERS)
    seeded = (rows.where(F.col("key").isNotNull())
              .mapInPandas(lambda frames: _seed(frames, size, parts), MESSAGE))
    repeats = seeded.groupBy("part").applyInPandas(lambda frame: _extend(frame, parts), MESSAGE)

    def cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        result = _cut(texts, found, size, split)
        if finish:
            result["kept"] = result["kept"].map(finish)
        return result

    home = rows.withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))
    return (home.groupBy("part").cogroup(repeats.groupBy("part"))
            .applyInPandas(cut, f"key long, n_words long, n_removed long, {kept}")
            .withColumnRenamed("key", key))
