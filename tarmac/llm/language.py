"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier on
hashed byte trigrams says whether a text belongs to the languages with a one or
to those with a zero.  A text gets the language whose codeword is nearest to the
classifiers' answers, where answers weigh as much as they proved right for that
language in training; a close second marks the answer as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import add_text_columns

BUCKETS = 1 << 13
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """`codes` holds +1 or -1 by language and bit, `trust` how much each bit counts for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    scale: np.ndarray
    trust: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Shares of the hashed byte trigrams of a lower-cased text."""
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.float32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    counts = np.bincount(codes >> np.uint32(19), minlength=BUCKETS)
    return (counts / len(codes)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every way to part them if they are few, else spread random bits."""
    if languages <= 5:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if i and s >> (i - 1) & 1 else -1 for s in splits] for i in range(languages)])
    rng, best, far = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        near = ((code.shape[1] - code @ code.T) // 2 + np.eye(languages, dtype=int) * code.shape[1]).min()
        if near > far and (np.abs(code.sum(0)) < languages).all():
            best, far = code, near
    return best


def fit_language(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 max_each: int = 800) -> LanguageModel:
    """Train on at most `max_each` texts of each language, chosen by a hash of their keys.

    Rows with a NULL key, text or language teach nothing.  The texts stay in
    the cluster: the driver gets one trigram profile for each language and half,
    and one row of classifier answers for each text of the second half.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))
    known = documents.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = known.where(F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("key", "lang").withColumn("n", order).where(F.col("n") <= max_each)
    sample = known.join(F.broadcast(chosen), ["key", "lang"]).select("lang", "text", (F.col("n") % 2).alias("half"))

    def profile(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS)
        for t in group["text"]:
            total += trigrams(t)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "half": [group["half"].iloc[0]],
                             "profile": [(total / len(group)).astype("<f4").tobytes()]})

    found = sample.groupBy("lang", "half").applyInPandas(profile, "lang string, half int, profile binary").collect()
    languages = sorted({r.lang for r in found})
    if not languages:
        empty = np.zeros((0, 0))
        return LanguageModel([], empty, empty, empty, empty, empty)
    codes = codewords(len(languages))

    def classifiers(halves: set[int]) -> np.ndarray:
        means = np.zeros((len(languages), BUCKETS))
        for r in found:
            if r.half in halves or not any(o.lang == r.lang and o.half in halves for o in found):
                means[languages.index(r.lang)] += np.frombuffer(r.profile, "<f4")
        means = means / np.maximum(means.sum(1, keepdims=True), 1e-12) + 1e-6
        ones, zeros = (codes.T > 0).astype(float), (codes.T < 0).astype(float)
        share = [side @ means / np.maximum(side.sum(1, keepdims=True), 1) + 1e-12 for side in (ones, zeros)]
        return (np.log(share[0]) - np.log(share[1])).T.astype(np.float32)

    first = classifiers({1})

    def answers(texts: pd.Series) -> pd.Series:
        return pd.Series([(trigrams(t) @ first).tolist() for t in texts])

    held = (sample.where("half = 0")
            .select("lang", F.pandas_udf(answers, "array<float>")("text").alias("answers")).collect())
    n = len(languages)
    truth = np.array([languages.index(r.lang) for r in held], int)
    values = np.array([r.answers for r in held]).reshape(len(held), codes.shape[1])
    offset, scale = np.zeros(codes.shape[1]), np.ones(codes.shape[1])
    trust = np.ones((n, codes.shape[1]))
    if len(held):
        for bit in range(codes.shape[1]):
            sides = [values[codes[truth, bit] == s, bit] for s in (1, -1)]
            if all(len(s) for s in sides):
                offset[bit] = (np.median(sides[0]) + np.median(sides[1])) / 2
            scale[bit] = np.abs(values[:, bit] - offset[bit]).mean() + 1e-9
        right = (values - offset) * codes[truth] > 0
        for i in range(n):
            trust[i] = (right[truth == i].sum(0) + 1) / ((truth == i).sum() + 2)
    trust /= trust.sum(1, keepdims=True)
    return LanguageModel(languages, codes, classifiers({0, 1}), offset, scale, trust)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` for each whole text.

    NULL texts, texts without a letter and all texts of a model without
    languages are `und` with score 0.
    """

    def one(t: str | None) -> tuple[str, float, bool]:
        if t is None or not model.languages or not any(map(str.isalpha, t)):
            return UNDETERMINED, 0.0, True
        answers = (trigrams(t) @ model.weights - model.offset) / model.scale
        loss = (model.trust * np.logaddexp(0, -2 * model.codes * answers)).sum(1)
        share = np.exp(-4 * (loss - loss.min()))
        share /= share.sum()
        best = int(loss.argmin())
        return model.languages[best], float(share[best]), bool(np.sort(share)[-2:].sum() - share[best] > 0.25)

    def compute(texts):
        found = [one(t) for t in texts]
        return {n: [f[i] for f in found] for i, n in enumerate(("lang_pred", "score", "ambiguous"))}

    return add_text_columns(df, text, compute, "lang_pred string, score double, ambiguous boolean")
