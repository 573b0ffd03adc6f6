"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A passage that the toxic dictionary shortens more than the ordinary one does is
written like toxic text.  Texts are compressed as a sequence of eight-byte word
codes, not as letters: a dictionary then saves bytes for whole words only, and
chance overlaps of syllables cost or save nothing.  Every window of a text is
compressed with both dictionaries; how much and how often the toxic one wins is
turned into a probability by a logistic calibration that is fitted on texts
which the dictionaries have not seen.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import add_text_columns

LETTERS = re.compile(r"[^\W\d_]+")
WINDOW_WORDS = 16
ORDINARY_WORDS = 512
TOXIC_WORDS = 1024
CODE_BYTES = 8
#: The zstandard hash tables leave out the last bytes of a dictionary.
TAIL = b"\0" * 8
PARTS = 8
#: Codes of words that a worker remembers.
KEPT_WORDS = 100_000


@dataclass
class ToxicityModel:
    """Dictionaries and calibration; a model without dictionaries scores every text `base_rate`."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: list[float] = field(default_factory=list)
    base_rate: float = 0.0

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.codes: dict[str, bytes] = {}
        self.compress = [_compressor(d).compress for d in (model.ordinary, model.toxic)] if model.toxic else []

    def code(self, word: str) -> bytes:
        found = self.codes.get(word)
        if found is None:
            if len(self.codes) > KEPT_WORDS:
                self.codes.clear()
            found = self.codes[word] = xxhash.xxh64_digest(word)
        return found

    def features(self, text: str | None) -> list[float]:
        """Of the bytes that the toxic dictionary saves in each window: most, mean of the three most, shares, mean, totals."""
        coded = b"".join(map(self.code, LETTERS.findall((text or "").lower())))
        ordinary, toxic = self.compress
        step = WINDOW_WORDS * CODE_BYTES
        saved = np.sort([len(ordinary(w)) - len(toxic(w))
                         for w in (coded[i:i + step] for i in range(0, max(1, len(coded)), step))])
        return [saved[-1], saved[-3:].mean(), (saved >= 3).mean(), (saved >= 5).mean(), (saved >= 7).mean(),
                saved.mean(), np.log(len(saved)), np.log1p(np.maximum(saved, 0).sum()), np.log1p((saved >= 3).sum())]

    def score(self, text: str | None) -> float:
        if not self.compress:
            return self.model.base_rate
        x = self.model.weights[0] + float(np.dot(self.model.weights[1:], self.features(text)))
        return float(1 / (1 + np.exp(-np.clip(x, -50, 50))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=False, write_checksum=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=data)


def _without_copies(texts: list[tuple[str, int]]) -> list[tuple[list[str], int]]:
    """Words of each text, leaving out near copies, which would pass for independent evidence."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for text, label in texts:
        words = [sys.intern(w) for w in LETTERS.findall(text.lower())]
        least = sorted({zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:4]
        if not any((h, label) in seen for h in least):
            kept.append((words, label))
        seen.update((h, label) for h in least)
    return kept


def _dictionaries(docs: list[tuple[list[str], int]]) -> tuple[bytes, bytes]:
    """Frequent ordinary words, and the same with the words that mark toxic texts after them."""
    uses: Counter = Counter()
    in_texts = (Counter(), Counter())
    for words, label in docs:
        in_texts[label].update(set(words))
        if not label:
            uses.update(words)
    n_ordinary, n_toxic = sum(not x for _, x in docs), sum(x for _, x in docs)

    def evidence(word: str) -> float:
        """Lower bound of the log ratio of the shares of toxic and of ordinary texts that hold the word."""
        a, b = in_texts[1][word] + 0.5, in_texts[0][word] + 0.5
        return float(np.log(a / (n_toxic + 1)) - np.log(b / (n_ordinary + 1)) - 1.64 * np.sqrt(1 / a + 1 / b))

    marked = sorted(((evidence(w), w) for w, n in in_texts[1].items() if n >= 3), reverse=True)
    marked = [w for e, w in marked if e > 1][:TOXIC_WORDS]
    common = [w for w, _ in sorted(uses.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]]
    ordinary = b"".join(xxhash.xxh64_digest(w) for w in reversed(common))
    toxic = b"".join(xxhash.xxh64_digest(w) for w in reversed(marked))
    return ordinary + TAIL, ordinary + toxic + TAIL if toxic else b""


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Ridge logistic regression by Newton steps; weights for the features as they come, intercept first."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - mean) / scale]
    w = np.zeros(z.shape[1])
    ridge = np.r_[1e-6, np.full(x.shape[1], 0.3)]
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
    return [float(w[0] - (w[1:] * mean / scale).sum()), *(w[1:] / scale).tolist()]


def train(texts: list[tuple[str, int]]) -> ToxicityModel:
    """Fit dictionaries and calibration to (text, label) pairs; label 1 is toxic.

    The calibration sees each text scored by dictionaries that were made
    without it.  Without texts of both labels, or where no word tells them
    apart, the model scores every text with the share of toxic texts, at most 0.5.
    """
    docs = _without_copies(sorted(texts))
    rate = min(0.5, sum(x for _, x in docs) / max(1, len(docs)))
    rows, labels = [], []
    for part in range(PARTS):
        ordinary, toxic = _dictionaries([d for i, d in enumerate(docs) if i % PARTS != part])
        if toxic:
            scorer = ToxicityModel(ordinary, toxic).scorer()
            for words, label in docs[part::PARTS]:
                rows.append(scorer.features(" ".join(words)))
                labels.append(label)
    ordinary, toxic = _dictionaries(docs)
    if not toxic or len(set(labels)) < 2:
        return ToxicityModel(base_rate=rate)
    return ToxicityModel(ordinary, toxic, _logistic(np.array(rows), np.array(labels)), rate)


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_each: int = 4000) -> ToxicityModel:
    """Train on at most `max_each` labelled documents of each label, chosen by a hash of their keys.

    Labels other than 0 and 1, NULL keys and NULL texts teach nothing.
    """
    chosen = None
    for value in (0, 1):
        some = (labels.where((F.col(label) == value) & F.col(key).isNotNull())
                .select(F.col(key).alias("__key"), F.lit(value).alias("__label")).distinct()
                .orderBy(F.xxhash64("__key"), "__key").limit(max_each))
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = (documents.select(F.col(key).alias("__key"), F.col(text).alias("__text")).where(F.col("__text").isNotNull())
            .join(F.broadcast(chosen), "__key").select("__text", "__label").collect())
    return train([(r[0], r[1]) for r in rows])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add `score`, or a column of another name: the probability (0 to 1) that a whole text is toxic.

    NULL and empty texts are scored as a text without words.  Rows are scored
    one by one: repeated rows stay and get equal scores.
    """
    cached: list[_Scorer] = []

    def compute(texts):
        if not cached:
            cached.append(model.scorer())
        return {score: [cached[0].score(t) for t in texts]}

    return add_text_columns(df, text, compute, f"`{score}` double")
