r"""Chat transcripts as training texts, with the parts that a model should learn to write marked.

A turn is written as `<s>role`, a line break, its text, `</s>` and a line break.
Strings that a model takes for control marks get a backslash after their first
character where they stand in a text, and one more if they had some already, so
that reading takes exactly one away.

Texts are put together column by column: the lengths of all pieces give the
place of each, and headers and contents are copied there, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>\n"
#: The rest of <s>, </s>, [INST] and [/INST] after their first character and any backslashes.
_REST = r"\\*/?(?:s>|INST\])"
PLAIN, ESCAPED = rf"([<\[])({_REST})", rf"([<\[])\\({_REST})"
TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)
LEARNED = "assistant"
#: Bytes of text that are put together at once, and those from which a piece is copied by itself.
BATCH_BYTES, LONG_PIECE = 2_000_000, 16_384
FORMATTED = "text string, loss array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    return re.sub(PLAIN, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2", text)


def header(role: str) -> str:
    return START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def read(text: str) -> list[dict[str, str]]:
    """The turns of a formatted text."""
    def role(name: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))

    return [{"role": role(m[1]), "text": unescape(m[2])} for m in TURN.finditer(text)]


def _place(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy the pieces of `data` that begin at `start` to their places in `out`."""
    long = length > LONG_PIECE
    for i in np.flatnonzero(long):
        out[to[i]:to[i] + length[i]] = data[start[i]:start[i] + length[i]]
    to, start, length = to[~long], start[~long], length[~long]
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(to, length) + step] = data[np.repeat(start, length) + step]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins and ends."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """One formatted text for each run of `turns` turns, and the character spans in it that a model learns to write."""
    texts = pc.replace_substring_regex(texts, PLAIN, r"\1\\\2")
    names = roles.dictionary_encode()
    heads, role = pa.array([*map(header, names.dictionary.to_pylist()), END], pa.string()), names.indices.to_numpy()
    pieces = [np.stack([measure(heads).to_numpy()[role], measure(texts).to_numpy(), np.full(len(role), len(END))], 1).astype(np.int64)
              for measure in (pc.binary_length, pc.utf8_length)]
    begins, characters = (np.concatenate([[0], np.cumsum(p)]) for p in pieces)
    out = np.empty(begins[-1], np.uint8)
    (head_data, head_at), (text_data, text_at) = _bytes(heads), _bytes(texts)
    _place(out, begins[:-1:3], head_data, head_at[role], pieces[0][:, 0])
    _place(out, begins[1::3], text_data, text_at[:-1], pieces[0][:, 1])
    _place(out, begins[2::3], head_data, np.full(len(role), head_at[-2]), pieces[0][:, 2])

    ends = np.concatenate([[0], np.cumsum(turns)])
    formatted = pa.StringArray.from_buffers(len(turns), pa.py_buffer(begins[3 * ends].astype(np.int32)), pa.py_buffer(out))
    learned = np.flatnonzero(np.array([n == LEARNED for n in names.dictionary.to_pylist()] + [False])[role])
    begin = characters[3 * ends[np.searchsorted(ends, learned, "right") - 1]]
    spans = pa.StructArray.from_arrays([pa.array(characters[3 * learned + k] - begin) for k in (1, 2)], ["start", "end"])
    return formatted, pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, ends), pa.int32()), spans)


def format_chats(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, `text` and `loss`, the spans of `text` (in characters) that a model learns to write.

    Those are the texts of the assistant, without any mark.  Turns are in the
    order of `turn`, NULL first, ties by role and text; repeated rows stay.  NULL
    roles and texts are empty.  Rows with a NULL key form one conversation.
    """
    words = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    chats = (df.select(F.col(f"`{key}`").alias("key"), F.struct(F.col(f"`{turn}`").alias("turn"), *words).alias("row"))
             .groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("turns")))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["turns"]).to_numpy()
            rows = batch["turns"].flatten()
            roles, texts = rows.field("role"), rows.field("text")
            ends = np.concatenate([[0], np.cumsum(counts)])
            size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])[ends]
            start = 0
            while start < len(counts):
                end = max(start + 1, int(np.searchsorted(size, size[start] + BATCH_BYTES, "right")) - 1)
                some = slice(ends[start], ends[end])
                yield pa.record_batch([batch["key"][start:end], *assemble(roles[some], texts[some], counts[start:end])], ["key", "text", "loss"])
                start = end

    kind = chats.schema["key"].dataType.simpleString()
    return chats.mapInArrow(put_together, f"key {kind}, {FORMATTED}").withColumnRenamed("key", key)


def read_chats(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """What `format_chats` returns, read back: the key, `text`, `turns` (role and text) and `learned`, the texts under the spans."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["loss"].to_pylist()):
                turns.append(read(text))
                learned.append([unescape(text[s["start"]:s["end"]]) for s in spans])
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.record_batch([batch["key"], batch["text"], pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string()))],
                                  ["key", "text", "turns", "learned"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(f"`{key}`").alias("key"), "text", "loss").mapInArrow(
        parse, f"key {kind}, text string, turns array<struct<role: string, text: string>>, learned array<string>").withColumnRenamed("key", key)
