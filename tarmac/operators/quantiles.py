"""Per-group percentiles, exact and approximate.

The exact form first counts rows per (group, value) on every task, so what
is shuffled and sorted is the set of distinct values per group, not the rows;
a running count over those values then finds the smallest value that at
least q of the rows do not exceed.  The approximate form is Spark's
mergeable quantile sketch with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import known

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)
DEFAULT_NAMES = ("p50", "p90", "p99")
_SCALE = 10_000


def exact_percentiles(
    df: DataFrame,
    by: str,
    value: str,
    qs: Sequence[float] = DEFAULT_QUANTILES,
    names: Sequence[str] = DEFAULT_NAMES,
) -> DataFrame:
    """Smallest value v with at least q * n values <= v, per group; n counts non-NULL, non-NaN values.

    Groups with no such value keep a row with NULL percentiles.  The comparison
    is done in integers (q in steps of 1/10000), so it is exact.
    """
    v = F.col(value).cast("double")
    clean = F.when(known(v), v)
    pre = df.groupBy(F.col(by).alias(by), clean.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    present = F.when(F.col("v").isNotNull(), F.col("c")).otherwise(F.lit(0))
    upto = Window.partitionBy(by).orderBy(F.asc_nulls_first("v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = pre.withColumns({
        "cum": F.sum(present).over(upto),
        "n": F.sum(present).over(Window.partitionBy(by)),
    })
    aggs = []
    for q, name in zip(qs, names):
        need = F.lit(int(round(q * _SCALE)))
        hit = F.col("v").isNotNull() & (F.col("cum") * F.lit(_SCALE) >= need * F.col("n"))
        aggs.append(F.min(F.when(hit, F.col("v"))).alias(name))
    return ranked.groupBy(by).agg(*aggs, F.max("n").cast("bigint").alias("n"))


def approx_percentiles(
    df: DataFrame,
    by: str,
    value: str,
    qs: Sequence[float] = DEFAULT_QUANTILES,
    names: Sequence[str] = DEFAULT_NAMES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles from a mergeable sketch: rank error at most n / accuracy, values taken from the data."""
    v = F.col(value).cast("double")
    clean = F.when(known(v), v)
    out = df.groupBy(by).agg(
        F.percentile_approx(clean, list(qs), accuracy).alias("_p"),
        F.count(clean).alias("n"),
    )
    return out.select(by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], "n")
