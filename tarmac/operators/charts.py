"""Tables behind charts, computed on the executors.

A histogram never brings values to Spark's driver: the bounds come from a scalar
subquery (Spark merges the min and max into one aggregate job), every value is
bucketed where it lies, and only the per-bin counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str, bins: int = 100,
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width counts over [lo, hi], the last bin closed; empty bins included.

    Without bounds, the values' own minimum and maximum are used.  All values
    equal to lo go to bin 1 with every bound equal to lo.  No values, no rows.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if lo is None or hi is None:
        stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        lo_c, hi_c = stats.select("lo").scalar(), stats.select("hi").scalar()
    else:
        lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    width = (hi_c - lo_c) / F.lit(float(bins))
    bucket = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor(F.try_divide(F.col("v") - lo_c, width)) + 1, F.lit(bins))
    ).cast("int")
    counts = values.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .filter(lo_c.isNotNull())
        .select(
            "bin",
            (lo_c + (F.col("bin") - 1) * width).alias("lower"),
            (lo_c + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )
