"""Tables replaced atomically by writing numbered versions.

A table is a folder of versions.  Each version is written by one Spark job
into its own attempt folder `v<number>-<attempt id>`; Spark's output committer
writes the `_SUCCESS` marker only after every task has committed, so a reader
that takes the highest committed version never sees a partial table, and a
write that failed half-way simply leaves an uncommitted attempt that readers
ignore and the next attempt does not collide with.  Old versions stay for
readers still using them.  One writer per table is assumed.

The same layout serves append-only tables written in numbered parts (for
example one part per stream batch): `read_parts` reads every committed part.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{12})-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _attempts(spark: SparkSession, table_dir: str, committed: bool) -> dict[int, str]:
    """Version number -> attempt folder (the first in name order when several committed)."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    found: dict[int, list[str]] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if not m:
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.setdefault(int(m.group(1)), []).append(name)
    base = table_dir.rstrip("/")
    return {n: f"{base}/{sorted(names)[0]}" for n, names in found.items()}


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers whose write has committed, ascending."""
    return sorted(_attempts(spark, table_dir, committed=True))


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    attempts = _attempts(spark, table_dir, committed=True)
    return attempts[max(attempts)] if attempts else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def has_version(spark: SparkSession, table_dir: str, version: int) -> bool:
    return version in _attempts(spark, table_dir, committed=True)


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write `df` as the next version (or the given one) and return its folder."""
    if version is None:
        seen = _attempts(df.sparkSession, table_dir, committed=False)
        version = (max(seen) + 1) if seen else 1
    path = f"{table_dir.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_parts(spark: SparkSession, table_dir: str, schema, since: int = 0) -> DataFrame:
    """Every committed part, from number `since` on, of an append-only table written with `write_version`."""
    paths = [p for n, p in sorted(_attempts(spark, table_dir, committed=True).items()) if n >= since]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
