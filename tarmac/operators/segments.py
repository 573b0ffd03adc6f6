"""Grouped delay statistics and the rankings built on them.

All are ordinary partial-then-final aggregates: every task combines its own
rows per group before the shuffle, so a hot group (one carrier or airport
holding a large share of the rows) costs one partial row per task, not a
skewed shuffle.  Rankings run only over the aggregated rows, whose number is
bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import col_of, delay_band, known


def delay_measures(value: str = S.TARGET, flag: str = S.DELAY_FLAG) -> list[Column]:
    """Mean delay, share flagged late and row count; each mean has its own denominator."""
    return [
        F.avg(value).alias("avg_arr_delay"),
        F.avg(flag).alias("pct_delayed_15min"),
        F.count(F.lit(1)).alias("flight_count"),
    ]


def segment_stats(
    df: DataFrame,
    by: Sequence[str | Column],
    value: str = S.TARGET,
    flag: str = S.DELAY_FLAG,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Mean delay, share delayed 15 minutes or more and flight count per segment."""
    out = df.groupBy(*by).agg(*delay_measures(value, flag))
    return out.orderBy(*order) if order else out


def band_counts(df: DataFrame, band: Column | None = None, name: str = "category") -> DataFrame:
    """Rows per band, the NULL band included, largest first."""
    band = delay_band() if band is None else band
    return df.groupBy(band.alias(name)).count().orderBy(F.desc("count"), F.asc_nulls_last(name))


def column_means(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Mean of each column over its own non-NULL rows, in one aggregate."""
    names = list(cols) if names is None else list(names)
    return df.agg(*[F.avg(c).cast("double").alias(n) for c, n in zip(cols, names)])


def supported_segments(
    df: DataFrame, by: str, value: str = S.TARGET, more_than: int = 100
) -> DataFrame:
    """Mean delay and row count per segment, keeping segments with more than `more_than` rows."""
    return (
        df.groupBy(by)
        .agg(F.avg(value).alias("avg_arr_delay"), F.count(F.lit(1)).alias("flight_count"))
        .filter(F.col("flight_count") > more_than)
    )


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1, 2, ... in the given order.

    Meant for aggregated reports: the numbering window has no partition, so the
    input must be bounded by the number of groups (or limited first).
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered; Spark plans it as a top-k, not a full sort."""
    return with_rank(df.orderBy(*order).limit(k), order, name)


def flag_segments(df: DataFrame, by: str, value: str = S.TARGET, above: float = 10.0) -> DataFrame:
    """Mean per segment, flagged when strictly above a threshold (NULL mean, NULL flag)."""
    return (
        df.groupBy(by)
        .agg(F.avg(value).alias("avg_delay"))
        .withColumn("above_10", F.col("avg_delay") > F.lit(above))
        .orderBy(F.asc_nulls_first(by))
    )


def ranked_means(df: DataFrame, cols: Sequence[str], label: str = "cause",
                 value: str = "avg_minutes") -> DataFrame:
    """Column means transposed to (name, mean) rows, ranked smallest first, ties by name, NULL last."""
    wide = column_means(df, cols)
    long = wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias(label), F.col(c).alias(value)) for c in cols]))
    )
    return with_rank(long, [F.asc_nulls_last(value), F.asc(label)])


def share_of_group(count_col: str, group: Sequence[str]) -> Column:
    """A segment's rows over all rows of its parent group, on an aggregated table."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*[col_of(g) for g in group]))


def adjusted_delays(df: DataFrame, by: str, given: Sequence[Column], value: str = S.TARGET) -> DataFrame:
    """How much higher each group's mean is than is usual where its rows are, `given` naming what a row is compared within.

    A row's expected value is the mean of all rows, of every group, that equal it
    in `given`.  Rows are summed up per group and place first.  NULL and NaN don't count.
    """
    places = [f"_place{i}" for i in range(len(given))]
    sums = (df.where(known(value)).groupBy(by, *[c.alias(p) for c, p in zip(given, places)])
            .agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows")))
    place = Window.partitionBy(*places)
    usual = F.col("_rows") * F.sum("_sum").over(place) / F.sum("_rows").over(place)
    means = sums.withColumn("_usual", usual).groupBy(by).agg(
        F.sum("_rows").alias("flight_count"), (F.sum("_sum") / F.sum("_rows")).alias("avg_arr_delay"),
        (F.sum("_usual") / F.sum("_rows")).alias("expected_arr_delay"))
    return means.withColumn("adjusted_delay", F.col("avg_arr_delay") - F.col("expected_arr_delay"))
