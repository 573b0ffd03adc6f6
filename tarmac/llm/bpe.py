"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the vocabulary's pattern and each piece is encoded by the
`tokenizers` library, whose byte-level models write every byte as one printable
character.  Pieces recur, so each worker encodes a piece once and keeps its ids.
Decoding looks up each id's bytes; a character may be split over several ids, so
bytes are joined before they are read as UTF-8.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer, models

from tarmac.llm.shingles import batches

#: Unicode's White_Space; \s would also match the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Numbers that \w matches and \d doesn't, such as fractions and Roman numerals.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1))
                   if c.isnumeric() and not c.isdecimal() and not c.isalpha())


def split_pattern(numerals: str) -> re.Pattern:
    """The rank file's split pattern: letters, contractions, numbers, other signs, white space."""
    return re.compile(rf" ?[^\W\d_{numerals}]+|'(?:[stmd]|re|ve|ll)| ?[\d{numerals}]+| ?(?:[^\w{SPACE}]|_)+"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


KEPT_PIECES = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_ranks(lines: bytes) -> list[bytes]:
    """Token bytes in order of their rank, from the lines of a rank file."""
    found = dict((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines.splitlines()) if token)
    return [found[i] for i in range(len(found))]


def merge_rules(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The pair that each longer token is merged from: what its own bytes come down to with lower ranks alone."""
    rank = {t: i for i, t in enumerate(tokens)}
    rules = []
    for token in tokens:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [rank.get(a + b, len(tokens)) for a, b in zip(parts, parts[1:])]
            i = pairs.index(min(pairs))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            rules.append((parts[0], parts[1]))
    return rules


def tokenizer_json(ranks: bytes) -> str:
    """A `tokenizers` model, as JSON, that encodes one piece by the ranks."""
    tokens = read_ranks(ranks)
    char = byte_characters()
    shown = ["".join(char[b] for b in t) for t in tokens]
    name = dict(zip(tokens, shown))
    rules = [(name[a], name[b]) for a, b in merge_rules(tokens)]
    return Tokenizer(models.BPE(vocab={t: i for i, t in enumerate(shown)}, merges=rules, cache_capacity=0)).to_str()


class Codec:
    """Encodes and decodes texts; made once in each worker from the model's JSON."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.char = byte_characters()
        byte = {c: i for i, c in enumerate(self.char)}
        vocab = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.bytes_of = [bytes(byte[c] for c in token) for token, _ in vocab]
        # A class of all numerals is slow to match, and few texts go beyond the alphabets that have none.
        self.may_have_numerals = re.compile("[\xb2\xb3\xb9\xbc-\xbe\u09f4-\U0010ffff]").search
        self.patterns = split_pattern(""), split_pattern(NUMERALS)
        self.pieces: dict[str, list[int]] = {}

    def split(self, text: str) -> list[str]:
        return self.patterns[self.may_have_numerals(text) is not None].findall(text)

    def encode(self, text: str | None) -> list[int]:
        pieces = self.split(text or "")
        known = self.pieces
        new = set(pieces).difference(known)
        if new:
            if len(known) > KEPT_PIECES:
                known.clear()
                new = set(pieces)
            char = self.char
            for piece in new:
                shown = "".join([char[b] for b in piece.encode()])
                known[piece] = [t.id for t in self.tokenizer.model.tokenize(shown)]
        return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode_bytes(self, ids: Sequence[int]) -> bytes:
        return b"".join([self.bytes_of[i] for i in ids])

    def decode(self, ids: Sequence[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def offsets(self, ids: Sequence[int]) -> list[int]:
        """For each id, the position of the character that its first byte belongs to."""
        starts, at = [], -1
        for i in ids:
            token = self.bytes_of[i]
            starts.append(at + ((token[0] & 0xC0) != 0x80))
            at += sum((b & 0xC0) != 0x80 for b in token)
        return starts


@lru_cache(maxsize=2)
def codec(model: str) -> Codec:
    """The worker's codec for a model; tasks that follow find its pieces."""
    return Codec(model)


def load_tokenizer(df: DataFrame, path: str) -> str:
    """The model for a rank file, which any executor-readable path may name."""
    return tokenizer_json(bytes(df.sparkSession.read.format("binaryFile").load(path).select("content").first()[0]))


def encode(df: DataFrame, model: str, text: str = "text", starts: bool = True) -> DataFrame:
    """Add `token_ids` and, if `starts`, for each id `token_starts`, its character's position in the text.

    A NULL or empty text has no tokens.  Special tokens' strings are ordinary
    text.  Columns of `df` that have these names are replaced.
    """
    names = ["token_ids"] + ["token_starts"] * starts
    kept = df.drop(*names)
    schema = StructType([*kept.schema, *[StructField(n, ArrayType(IntegerType())) for n in names]])

    def lists(rows: list[list[int]]) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32),
                                        np.fromiter(chain.from_iterable(rows), np.int32))

    def compute(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, so that memory depends on the longest text, not on the rows of a batch.
        for frame in frames:
            texts = [t or "" for t in frame.column(frame.num_columns - 1).to_pylist()]
            for some in batches(texts):
                ids = [codec(model).encode(t) for t in texts[some]]
                found = [lists(ids)] + [lists([codec(model).offsets(i) for i in ids]) for _ in names[1:]]
                rest = [c.slice(some.start, some.stop - some.start) for c in frame.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, *found], schema.names)

    return kept.select("*", F.col(f"`{text}`").cast("string").alias("__text")).mapInArrow(compute, schema)


def decode(df: DataFrame, model: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; bytes that are no UTF-8 become U+FFFD, NULL ids stay NULL."""

    def compute(series):
        return series.map(lambda x: None if x is None else codec(model).decode(x))

    return df.withColumn(output, F.pandas_udf(compute, "string")(F.col(ids)))
