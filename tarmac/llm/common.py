"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: So many rows at most go to Python at once: whole texts are long, and each batch is held several times over.
BATCH_ROWS = 1_000

PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, unless PYTHONPATH already leads them to it."""
    sc = spark.sparkContext
    known = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if str(PACKAGE.parent) not in known and not any(f.endswith(f"{PACKAGE.name}.zip") for f in sc.listFiles):
        base = os.path.join(tempfile.mkdtemp(prefix=PACKAGE.name), PACKAGE.name)
        sc.addPyFile(shutil.make_archive(base, "zip", PACKAGE.parent, PACKAGE.name))


def limit_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let this session send at most `rows` rows to Python at once; a lower limit stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def held_out(key: Column) -> Column:
    """True for the third of all keys that no model may learn from; a NULL key is never held out."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def add_text_columns(df: DataFrame, text: str, compute: Callable[[Sequence[str | None]], dict[str, Sequence]],
                     schema: str) -> DataFrame:
    """Append what `compute` returns for each text, in Arrow batches.

    `compute` gets a list of texts (None where NULL) and returns one sequence
    per column of `schema`.  A column of `df` that has the name of a new one is
    replaced.
    """
    names = StructType.fromDDL(schema).names

    def batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(compute(texts.tolist()), columns=names)

    lower = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lower]
    found = F.pandas_udf(batch, schema)(F.col(f"`{text}`").cast("string"))
    holder = "__found"
    return df.select(*kept, found.alias(holder)).select(*kept, *[F.col(f"{holder}.{n}").alias(n) for n in names])
