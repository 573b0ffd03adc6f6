"""A manifest of hashes that proves which rows of a table are unchanged.

Each row is a leaf.  The leaves of a group, in the order of their keys, form a
tree in which three neighbours are hashed into one node; the groups' roots form
a last tree of the same kind, whose root stands for the whole table.  Whoever
trusts that root can check a single row from its siblings on the way up.

Proofs are made for a block of neighbouring leaves at once.  The block lists the
few nodes that its rows need and can't work out themselves, fetches each of them
once, derives all nodes they share, and then writes out every row's own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

#: Neighbours that become one node.
RUN = 3
#: Levels that one task climbs: it holds RUN ** STEP nodes at most.
STEP = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree of the groups' roots.  Names of the groups' own trees are empty (NULL) or start with "=".
TOP = "*"
NODE = "tree string, level int, place long, size long, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields: Sequence[str]) -> Column:
    """The hash of a row: each field as `-` if NULL, else its length in bytes, a colon and its value."""
    def part(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def missing(places: Sequence[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that prove all `places` of a tree with `size` leaves."""
    wanted, level, known = [], 0, set(places)
    while size > 1:
        above = {p // RUN for p in known}
        wanted += [(level, q) for p in sorted(above) for q in range(RUN * p, min(RUN * p + RUN, size)) if q not in known]
        known, size, level = above, -(-size // RUN), level + 1
    return wanted


def top_level(size: int) -> int:
    level = 0
    while size > 1:
        size, level = -(-size // RUN), level + 1
    return level


def derive(known: dict[tuple[int, int], str], places: Sequence[int], size: int) -> None:
    """Add the nodes above `places` to `known`, which holds all that `missing` names."""
    level = 0
    while size > 1:
        places = {p // RUN for p in places}
        for p in places:
            known[level + 1, p] = digest("".join(known[level, q] for q in range(RUN * p, min(RUN * p + RUN, size))))
        size, level = -(-size // RUN), level + 1


def path(known: Mapping[tuple[int, int], str], place: int, size: int) -> Iterator[tuple[str, str]]:
    """The siblings left and right of each node from a leaf up to the root."""
    level = 0
    while size > 1:
        first = place - place % RUN
        run = [known[level, q] for q in range(first, min(first + RUN, size))]
        yield "".join(run[:place - first]), "".join(run[place - first + 1:])
        place, size, level = place // RUN, -(-size // RUN), level + 1


def number(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's `place` in its group, from 0, and the group's `size`.

    Rows are sorted over the whole cluster, so a large group fills many tasks.
    """
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = cut_lineage(rows.withColumn("__id", F.monotonically_increasing_id())).withColumn("__part", F.shiftright("__id", 33))
    stretches = rows.groupBy(group, "__part").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    same = Window.partitionBy(group)
    stretches = (stretches.withColumn("__before", F.sum("__rows").over(same.orderBy("__part")) - F.col("__rows"))
                 .withColumn("size", F.sum("__rows").over(same)).drop("__rows"))
    return (rows.join(stretches, [group, "__part"]).withColumn("place", F.col("__id") - F.col("__first") + F.col("__before"))
            .drop("__id", "__part", "__first", "__before"))


def tree_nodes(leaves: DataFrame, step: int = STEP) -> DataFrame:
    """All nodes of the trees whose `leaves` (tree, place, size, digest) are given.

    Returns tree, level (0 for leaves), place, size (nodes of the tree on that level) and digest.
    """
    def climb(rows: pa.Table) -> pa.Table:
        tree, level, size = (rows[c][0].as_py() for c in ("tree", "level", "size"))
        rows = rows.sort_by("place")
        first, digests = rows["place"][0].as_py(), rows["digest"].to_pylist()
        made = []
        for _ in range(step):
            if size > 1:
                digests = [digest("".join(digests[i:i + RUN])) for i in range(0, len(digests), RUN)]
                first, size, level = first // RUN, -(-size // RUN), level + 1
                made += [(tree, level, first + i, size, d) for i, d in enumerate(digests)]
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*made) if made else [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "level", "place", "size", "digest"])

    below = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    nodes, level = below, 0
    while not below.isEmpty():
        made = below.groupBy("tree", (F.col("place") - F.col("place") % RUN ** step).alias("block")).applyInArrow(climb, NODE)
        made, level = cut_lineage(made), level + step
        nodes, below = nodes.union(made), made.where((F.col("level") == level) & (F.col("size") > 1))
    return nodes


def prove(df: DataFrame, key: str = "doc_id", group: str = "source", fields: Sequence[str] = FIELDS,
          received: Mapping[str, str] | None = None, step: int = STEP) -> DataFrame:
    """A proof for every row, and whether the row as received passes it.

    `received` maps fields to the columns that hold their values in the copy
    under test; other fields are taken as they are.  Returns the key and

    - leaf, subroot, root: the hashes of the row, its group and the table
    - proof_sha256: the hash of the row's siblings from the leaf to the root, left to right
    - folded_root: the root that the received row and those siblings lead to
    - verified: whether that is the table's root

    NULL keys and groups come first; repeated rows are leaves of their own.  An
    empty table gives no rows.
    """
    columns = [(received or {}).get(f, f) for f in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = df.select(F.col(f"`{key}`").alias("key"), tree.alias("tree"), leaf(fields).alias("digest"), leaf(columns).alias("received"))
    leaves = number(cut_lineage(rows), "tree", "key", "digest", "received")
    leaves = cut_lineage(leaves.withColumn("block", F.col("place") - F.col("place") % RUN ** step))
    nodes = tree_nodes(leaves, step)
    groups = nodes.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest")
    groups = cut_lineage(number(groups, "tree", "group"))
    nodes = nodes.union(tree_nodes(groups, step))

    def list_missing(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        found = [*missing(rows["place"].to_pylist(), size), (top_level(size), 0)]
        same = {c: pa.array([rows[c][0].as_py()] * len(found), rows.schema.field(c).type) for c in ("tree", "block")}
        return pa.table({**same, "level": pa.array([f[0] for f in found], pa.int32()), "node": pa.array([f[1] for f in found], pa.int64())})

    coordinates = "tree string, block long, level int, node long"
    own = leaves.select("tree", "block", "place", "size").groupBy("tree", "block").applyInArrow(list_missing, coordinates)
    own = own.select("tree", "block", F.col("tree").alias("in"), F.lit(None).cast("long").alias("group_place"), "level", "node")
    # A group is one leaf of the last tree: what it needs there goes to all of its blocks.
    above = groups.select(F.col("group").alias("tree"), F.col("place").alias("block"), "place", "size")
    above = above.groupBy("tree", "block").applyInArrow(list_missing, coordinates).withColumnRenamed("block", "group_place")
    above = leaves.select("tree", "block").distinct().join(above, "tree").select(
        "tree", "block", F.lit(TOP).alias("in"), "group_place", "level", "node")
    fetched = own.union(above).join(
        nodes.select(F.col("tree").alias("in"), "level", F.col("place").alias("node"), F.col("size").alias("width"), F.col("digest").alias("value")),
        ["in", "level", "node"])

    def write_proofs(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        places, size = rows["place"].to_pylist(), rows["size"][0].as_py()
        inside, above, roots, at = {(0, p): d for p, d in zip(places, rows["digest"].to_pylist())}, {}, {}, 0
        groups = 1
        for f in fetched.to_pylist():
            last = f["in"] == TOP
            if last:
                at = f["group_place"]
                groups = max(groups, f["width"]) if f["level"] == 0 else groups
            if f["width"] == 1:
                roots[last] = f["value"]
            else:
                (above if last else inside)[f["level"], f["node"]] = f["value"]
        derive(inside, places, size)
        above[0, at] = roots[False]
        derive(above, [at], groups)
        shared = list(path(above, at, groups))
        proofs, folded = [], []
        for place, now in zip(places, rows["received"].to_pylist()):
            steps = [*path(inside, place, size), *shared]
            proofs.append(digest("".join(left + right for left, right in steps)))
            for left, right in steps:
                now = digest(left + now + right)
            folded.append(now)
        same = {n: pa.array([roots[last]] * len(places), pa.string()) for n, last in (("subroot", False), ("root", True))}
        return pa.table({"key": rows["key"], "leaf": rows["digest"], **same, "proof_sha256": pa.array(proofs, pa.string()),
                         "folded_root": pa.array(folded, pa.string()), "verified": pa.array([f == roots[True] for f in folded], pa.bool_())})

    kind = leaves.schema["key"].dataType.simpleString()
    found = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        write_proofs, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return found.withColumnRenamed("key", key)
