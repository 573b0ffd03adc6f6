"""Personal data: fixed formats, plus look-alikes that boosted trees accept.

E-mail addresses, IP addresses, card numbers and phone numbers in their fixed
formats are always found.  Wide generators then propose further spans, which may
overlap: written-out addresses, any run of 8 to 15 digits, numbers with other
separators.  Gradient-boosted trees judge each by its format and context,
and spans over a kind's threshold are added where they touch no other.

No labelled personal data is needed, or used: the trees learn from examples
that this module makes up, real formats as well as prices, dates and serial
numbers that resemble them.  Thresholds come from examples the trees didn't see.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.common import add_text_columns

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds keep the time linear; they match what the plain patterns do.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT = re.compile(r"\s?[(\[]\s?at\s?[)\]]\s?|\sat\s|@", re.I)
BEFORE_AT = re.compile(r"[\w.%+-]{1,64}$")
AFTER_AT = re.compile(r"[\w-]{1,63}(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?|\sdot\s)[A-Za-z]{2,24}\b){1,4}", re.I)
CANDIDATES = (
    ("ip", re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\x20?\.\x20?|[(\[]\.[)\]]|\x20?[(\[]?dot[)\]]?\x20?)[0-9]{1,3}){3}(?!\w)")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w.])")),
    ("phone", re.compile(r"(?<![\w.+(])\(?[0-9]{2,4}\)?[\x20./-]{0,2}[0-9]{3,4}[\x20./-]{1,2}[0-9]{3,4}(?![\w.])")),
    # Any whole run of 8 to 15 digits, however it is grouped.
    ("phone", re.compile(r"(?<![\w.+(])(?<![0-9][\x20./-])\(?[0-9](?:[\x20()./-]{0,3}[0-9]){7,14}(?!\w|[\x20()./-]{1,3}[0-9])")),
)
ASKS = re.compile(r"\b(?:call|phone|tel|mobile|fax|reach|contact|mail|write|card|visa|pay|ruf|appel|llam)\w*", re.I)
DENIES = re.compile(r"\b(?:version|isbn|order|invoice|page|item|serial|date|no|nr|ref|price|total|id|model)\b", re.I)
CONTEXT = 30


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append((start, found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    return spans


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start, in characters; matches that fail their kind's test are dropped."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                                  for p in m.group().split("."))]
    for m in NUMBER.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return spans


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data, by kind and start; spans of different kinds may overlap."""
    spans = []
    for at in AT.finditer(text):
        name, host = BEFORE_AT.search(text[max(0, at.start() - 64):at.start()]), AFTER_AT.match(text, at.end())
        if name and host:
            spans.append(("email", at.start() - len(name.group()), host.end()))
    spans += {(kind, *m.span()) for kind, pattern in CANDIDATES for m in pattern.finditer(text)}
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def features(text: str, span: tuple[str, int, int]) -> list[float]:
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = re.sub(r"\D", "", body)
    return [KINDS.index(kind), len(body), len(digits), sum(map(str.isalpha, body)), len(set(digits)),
            sum(map(body.count, "()")), body.count("-"), body.count("."), body.count("/"), body.count(" "),
            float("@" in body), float(bool(re.search(r"[(\[]\s*(at|dot)", body, re.I))),
            float(bool(re.search(r"\sat\s", body, re.I))), float(bool(re.search(r"\sdot\s", body, re.I))),
            float(len(digits) >= 12 and luhn(digits)), float(bool(ASKS.search(before))),
            float(bool(DENIES.search(before))), float(before.rstrip()[-1:] in ("$", "#", "€", "£")),
            float(after.lstrip()[:1] in ("%", "$", "€")), float(digits[:2] in ("19", "20")),
            max((int(part) for part in re.findall("[0-9]{1,15}", body)), default=0)]


def made_up_examples(n: int, seed: int = 11) -> list[tuple[str, tuple[str, int, int], int]]:
    """Invented (text, candidate span, label) rows: half personal data in loose formats, half look-alikes."""
    r = random.Random(seed)
    num = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    word = lambda: "".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randint(2, 9)))

    def card(valid: bool) -> str:
        while True:
            digits = num(16)
            if luhn(digits) == valid:
                return r.choice("./_").join(digits[i:i + 4] for i in range(0, 16, 4))

    real = [
        lambda: f"{word()}{r.choice(['(at)', '[at]', ' (at) ', ' [at] '])}{word()}"
                f"{r.choice(['.', '[dot]', '(dot)', ' (dot) '])}{r.choice(['com', 'org', 'net', 'de'])}",
        lambda: f"{word()} at {word()} dot {r.choice(['com', 'org', 'net'])}",
        lambda: card(True),
        lambda: f"({num(3)}) {num(3)}-{num(4)}",
        lambda: f"{num(3)}{(s := r.choice('-. '))}{num(3)}{s}{num(4)}",
    ]
    fake = [
        lambda: f"{word()} at {word()}.{word()}",
        lambda: f"{word()} at {word()}. {word()}",
        lambda: card(False),
        lambda: f"{r.choice(['19', '20'])}{num(2)} {num(4)} {num(4)}",
        lambda: f"{num(3)} {num(3)} {num(3)}",
        lambda: f"{num(4)}-{num(4)}-{num(4)}",
        lambda: f"{num(2)}/{num(3)}/{num(4)}",
    ]
    # Bare or loosely grouped digits are phone numbers only where the words before them say so.
    digits = [
        lambda: num(r.randint(8, 13)),
        lambda: " ".join(num(2) for _ in range(5)),
        lambda: f"0{num(r.randint(2, 4))}{r.choice(' /-')}{num(r.randint(5, 8))}",
        lambda: f"00{num(2)} {num(r.randint(2, 3))} {num(r.randint(5, 7))}",
    ]
    dates = [
        lambda: f"{r.choice(['19', '20'])}{num(2)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}",
        lambda: f"{r.randint(1, 28):02}{(s := r.choice('./-'))}{r.randint(1, 12):02}{s}{r.choice(['19', '20'])}{num(2)}",
    ]

    def host(most: int) -> str:
        while True:
            parts = [r.randint(0, most) for _ in range(4)]
            if (max(parts) <= 255) == (most == 255):
                return r.choice([" . ", ". ", "[.]", "(.)", " dot ", "[dot]"]).join(map(str, parts))

    real.append(lambda: host(255))
    fake += [lambda: host(999), *dates]
    asks = ["call", "phone:", "tel.", "mobile", "contact", "mail", "write to", "card", "pay with"]
    denies = ["version", "ISBN", "order", "invoice", "page", "item", "serial", "ref", "total", "$", "#"]
    rows = []
    while len(rows) < n:
        label = r.random() < 0.5
        cue = (r.choice(asks) if label else r.choice(denies)) if r.random() < 0.5 else word()
        body = r.choice(real if label else fake)
        if r.random() < 0.3:
            cue, body = r.choice(asks[:5] if label else [*denies, word()]), r.choice(digits)
        text = f"{word()} {word()} {cue} {body()} {word()} {word()}"
        rows += [(text, span, int(label)) for span in candidates(text)]
    return rows[:n]


@dataclass
class SpanModel:
    """Trees as arrays: feature, threshold, left and right child; a leaf has feature -1 and its value as threshold."""

    trees: list[tuple[float, np.ndarray]]
    thresholds: dict[str, float]

    def score(self, x: list[float]) -> float:
        total = 0.0
        for weight, nodes in self.trees:
            at = nodes[0]
            while at[0] >= 0:
                at = nodes[int(at[2] if x[int(at[0])] <= at[1] else at[3])]
            total += weight * at[1]
        return float(1 / (1 + np.exp(-2 * total)))


def _tree(root) -> np.ndarray:
    """The nodes of a fitted tree in depth-first order."""
    rows: list[list[float]] = []

    def walk(node) -> int:
        at = len(rows)
        rows.append([-1, node.prediction(), 0, 0])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at] = [split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild())]
        return at

    walk(root)
    return np.array(rows)


def fit_spans(spark: SparkSession, examples: int = 6000, precision: float = 0.99) -> SpanModel:
    """Boost trees on two thirds of the made-up examples and set each kind's threshold on the rest.

    The threshold is the lowest score from which at least `precision` of the
    accepted spans are real, and never below 0.9; a kind that never gets there is
    not extended.
    """
    rows = made_up_examples(examples)
    learn, check = rows[:len(rows) * 2 // 3], rows[len(rows) * 2 // 3:]
    data = spark.createDataFrame([(float(y), Vectors.dense(features(t, s))) for t, s, y in learn],
                                 ["label", "features"]).coalesce(1)
    fitted = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=5).fit(data)
    trees = [(w, _tree(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model = SpanModel(trees, {})
    for kind in KINDS:
        scored = sorted(((model.score(features(t, s)), y) for t, s, y in check if s[0] == kind), reverse=True)
        right, limit = 0, 2.0
        for i, (score, y) in enumerate(scored, 1):
            right += y
            if right >= precision * i:
                limit = score
        model.thresholds[kind] = max(0.9, limit)
    return model


def extend(text: str, base: list[tuple[str, int, int]], model: SpanModel | None) -> list[tuple[str, int, int]]:
    """`base` and the accepted candidates that touch no span of it, nor a better candidate."""
    if model is None:
        return base
    taken, added = bytearray(len(text)), []
    for _, start, end in base:
        taken[start:end] = b"x" * (end - start)
    scored = sorted(((-model.score(features(text, c)), c) for c in candidates(text)))
    for score, (kind, start, end) in scored:
        if -score >= model.thresholds[kind] and not any(taken[start:end]):
            taken[start:end] = b"x" * (end - start)
            added.append((kind, start, end))
    return sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1])) if added else base


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def add_spans(df: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Add `base_spans` and `spans`, arrays of (kind, start, end) by kind, then start; a NULL text has none."""

    def compute(texts):
        names = ("kind", "start", "end")
        rows = lambda found: [dict(zip(names, s)) for s in found]
        base = [fixed_formats(t or "") for t in texts]
        return {"base_spans": [rows(b) for b in base],
                "spans": [rows(extend(t or "", b, model)) for t, b in zip(texts, base)]}

    kind = "array<struct<kind: string, start: int, end: int>>"
    return add_text_columns(df, text, compute, f"base_spans {kind}, spans {kind}")


def redact_column(df: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Replace personal data in the text column; NULL stays NULL, columns keep their order."""

    def compute(texts):
        return {text: [None if t is None else redact(t, extend(t, fixed_formats(t), model)) for t in texts]}

    return add_text_columns(df, text, compute, f"`{text}` string").select(df.columns)
