"""Formatted chats read back, against the rows they came from."""

from __future__ import annotations

import re

import pytest

from tarmac.llm import chat, queries
from tarmac.llm.common import ship_package

SCHEMA = "conv_id long, turn long, role string, text string, loss double"
#: Made-up texts that look like a template's own marks, escaped or not.
MARKS = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>\n", r"<\s> <\\/s> [\INST] \ [", "<</s></", "<", "[", "", "ü</s>", "a\\"]


@pytest.mark.parametrize("text", MARKS)
def test_escaping_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not re.search(r"</?s>|\[/?INST\]", escaped)


def rows():
    found = [(c, t, ("system", "user", "assistant")[t % 3], MARKS[(c + t) % len(MARKS)] + f" é{c}", 0.5) for c in range(40) for t in range(1 + c % 7)]
    found += [(50, 1, "assistant", "b" * 50_000 + "é", 0.5), (50, 0, "odd\nrole\\n</s>", None, 0.5), (51, None, None, "x", 0.5),
              (51, 0, "assistant", "", 0.5), (None, 3, "assistant", "ç", 0.5), (None, 3, "assistant", "ç", 0.5)]
    return found


@pytest.mark.parametrize("size", [1, 3000, 2_000_000])
def test_chats_read_back(spark, monkeypatch, size):
    monkeypatch.setattr(chat, "BATCH_BYTES", size)
    ship_package(spark)
    want = {}
    for key, turn, role, text, _ in sorted(rows(), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(key, []).append((role or "", text or ""))
    formatted = chat.format_chats(spark.createDataFrame(rows(), SCHEMA))
    found = {r.conv_id: r for r in chat.read_chats(formatted).collect()}
    assert found.keys() == want.keys()
    for key, turns in want.items():
        assert [tuple(t) for t in found[key].turns] == turns
        assert found[key].learned == [text for role, text in turns if role == "assistant"]
        assert found[key].text == "".join(chat.header(r) + chat.escape(t) + chat.END for r, t in turns)


def test_digests_and_empty_table(spark):
    import hashlib

    ship_package(spark)
    one = spark.createDataFrame([(1, 0, "user", "hi", 0.0), (1, 1, "assistant", "é!", 0.0)], SCHEMA)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(queries.chat_digests(one).first()) == (1, 2, sha("user\nhi\nassistant\né!\n"), 2, sha("é!"), len("<s>user\nhi</s>\n<s>assistant\né!</s>\n"))
    assert queries.chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
