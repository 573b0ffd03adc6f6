"""Has what a delivery holds shifted against the table it is about to join?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import known

SMALLEST_SHARE = 0.0001


def column_drift(table: DataFrame, feed: DataFrame, numbers: Sequence[str], texts: Sequence[str], above: float = 0.2) -> DataFrame:
    """One row per column: the share of missing values on both sides and the population stability index.

    Numbers are binned by the table's nine deciles, each text is a bin of its own,
    and so are missing values (NULL or NaN).  `drifted` tells whether the index is
    above `above`.  Without feed rows `feed_missing`, `psi` and `drifted` are NULL.
    Both sides are first counted per value, so only distinct values are sorted.
    """
    def counts(df: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.when(known(F.col(c).cast("double")), F.col(c).cast("double")).alias("number"),
                          F.lit(None).cast("string").alias("text")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
        one = {s: F.lit(int(s == side)).cast("long") for s in ("t", "f")}
        return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").groupBy("column_name", "number", "text").agg(
            *[F.sum(n).alias(s) for s, n in one.items()])

    # A missing bin without rows keeps each column in the result when a side is empty.
    every = table.sparkSession.createDataFrame([(c, None, None, 0, 0) for c in (*numbers, *texts)],
                                               "column_name string, number double, text string, t long, f long")
    values = counts(table, "t").union(counts(feed, "f")).union(every).groupBy("column_name", "number", "text").agg(
        F.sum("t").alias("t"), F.sum("f").alias("f"))

    column = Window.partitionBy("column_name")
    numeric = F.when(F.col("number").isNotNull(), F.col("t"))
    smaller = F.coalesce(F.sum(numeric).over(column.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A decile lies below a value when the table's smaller values make up at least its tenths.
    deciles = F.coalesce(F.least(F.lit(9), F.floor(F.try_divide(10 * smaller, F.sum(numeric).over(column)))), F.lit(0))
    bins = (values.withColumn("bin", F.when(F.col("number").isNotNull(), deciles)).groupBy("column_name", "bin", "text")
            .agg(F.sum("t").alias("t"), F.sum("f").alias("f")))
    shares = bins.select("column_name", (F.col("bin").isNull() & F.col("text").isNull()).alias("missing"),
                         *[F.try_divide(F.col(s), F.sum(s).over(column)).alias(s) for s in ("t", "f")])
    t, f = (F.greatest(F.col(s), F.lit(SMALLEST_SHARE)) for s in ("t", "f"))
    out = shares.groupBy("column_name").agg(
        F.max(F.when(F.col("missing"), F.col("t"))).alias("table_missing"), F.max(F.when(F.col("missing"), F.col("f"))).alias("feed_missing"),
        F.sum((f - t) * F.log(f / t)).alias("psi"))
    return out.withColumn("psi", F.when(F.col("feed_missing").isNotNull(), F.col("psi"))).withColumn("drifted", F.col("psi") > above)
