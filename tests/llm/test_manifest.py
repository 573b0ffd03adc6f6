"""Row proofs against a tree that is built and searched in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from tarmac.llm import manifest
from tarmac.llm.common import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, received string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root, and for each node the runs it passes on its way there with its place in them."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            path.append((runs[i // 3], i % 3))
        nodes, at = [h(*r) for r in runs], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    def leaf(text, row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)])

    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[1], r))):
        groups.setdefault(r[3], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r[1], r) for r in groups[s]]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    found = []
    for s, top in zip(names, tops):
        for r, path in zip(groups[s], trees[s][1]):
            now = leaf(r[6], r)
            for run, i in path + top:
                now = h(*run[:i], now, *run[i + 1:])
            others = [d for run, i in path + top for k, d in enumerate(run) if k != i]
            found.append((r[0], leaf(r[1], r), trees[s][0], root, h(*others), now, now == root))
    return found


@pytest.mark.parametrize("step", [1, 2, 7])
def test_proofs_match_plain_trees(spark, step):
    # Invented rows: one large source, small ones, NULLs, a repeated row, and changed copies of some texts.
    rows = [(i * 7 % 101, f"täxt\n{i}", "en", "large" if i % 3 else f"s{i % 5}", i, "x", f"täxt{'' if i % 4 == 0 else chr(10)}{i}") for i in range(90)]
    rows += [(500, None, None, None, None, "x", None), (None, "a", "en", "é", 1, "x", "b"), (501, "", "", "", 0, "x", ""), rows[4], rows[4]]
    ship_package(spark)
    df = spark.createDataFrame(rows, SCHEMA)
    found = manifest.prove(df, received={"text": "received"}, step=step)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_single_rows_and_empty_tables(spark):
    ship_package(spark)
    one = [(1, "only", "en", "s", 4, "x", "only")]
    assert list(map(tuple, manifest.prove(spark.createDataFrame(one, SCHEMA), received={"text": "received"}).collect())) == expected(one)
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_nodes_prove_many_leaves():
    assert manifest.missing(range(9), 20) == [(2, 1), (2, 2)]
    assert manifest.missing([4], 5) == [(0, 3), (1, 0)]
    assert manifest.missing(range(20), 20) == []
