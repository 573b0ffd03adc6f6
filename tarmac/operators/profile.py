"""Table profiles: schema, shape, missing values and numeric summaries.

A profile aggregates many columns at once.  Spark compiles an aggregate into
one generated function only while its buffers hold at most 100 fields
(`spark.sql.codegen.maxFields`); beyond that it interprets the aggregate,
several times slower.  So the columns are split into chunks whose buffers fit,
each chunk is one aggregate, and the chunks' rows are unioned.  Parquet is
columnar, so every column is still read exactly once.  Each chunk's single
result row is turned into one row per column with `inline`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and nullability of each column; reads no rows."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and stored column count."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def _floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


CODEGEN_FIELDS = 96


def chunked(items: Sequence, width: int = 0, weight=None, budget: int = CODEGEN_FIELDS) -> list[list]:
    """Consecutive chunks of `items`: at most `width` items each, or, given a
    `weight` per item, as few chunks as keep each chunk's total within `budget`."""
    if weight is None:
        width = max(1, width)
        return [list(items[i:i + width]) for i in range(0, len(items), width)]
    out, current, used = [], [], 0
    for item in items:
        w = weight(item)
        if current and used + w > budget:
            out.append(current)
            current, used = [], 0
        current.append(item)
        used += w
    if current:
        out.append(current)
    return out


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing_fields(f: T.StructField) -> int:
    """Aggregation-buffer fields one column adds to a missing-value profile."""
    return 2 if _floating(f.dataType) else 1


def _missing_chunk(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    aggs, items = [], []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if _floating(f.dataType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            nan = F.col(f"x{i}")
        else:
            nan = F.lit(0).cast("bigint")
        items.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            nan.alias("nan_count"),
            (F.col(f"n{i}") + nan).alias("missing_count"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL, NaN and total missing values per column.

    NaN is only tested on float and double columns; empty strings are values.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in set(cols)]
    return union_all([_missing_chunk(df, part) for part in chunked(fields, weight=_missing_fields)])


# Buffer fields per summarised column: count 1, avg 2, stddev_samp 3, min 1, max 1.
_SUMMARY_FIELDS = 8


def _summary_chunk(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).cast("double").alias(f"lo{i}"),
            F.max(c).cast("double").alias(f"hi{i}"),
        ]
    items = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").cast("double").alias("mean"),
            F.col(f"s{i}").cast("double").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, name in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, one typed row each.

    NULLs are skipped; a NaN makes mean, deviation and max NaN.
    """
    cols = list(cols)
    return union_all([_summary_chunk(df, part) for part in chunked(cols, weight=lambda _: _SUMMARY_FIELDS)])
