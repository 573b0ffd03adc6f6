"""Pearson correlations of many columns with one target, in one pass.

Two treatments of missing values:

* ``zero`` -- NULL and NaN in either column read as 0, and every row takes part
  (what `DataFrame.stat.corr` does on a table with NULLs);
* ``pairwise`` -- only rows where both values are present take part, with both
  standard deviations taken over those same rows.

Every (column, mode) pair is three aggregate expressions of one `agg`, and
the pairs are grouped into as few aggregates as code generation allows, so
each feature column is read once.  A constant column, fewer than two rows
or a failing column yields NULL for that pair only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import known

MODES = ("zero", "pairwise")


def _zero_filled(name: str) -> Column:
    x = F.col(f"`{name}`").cast("double")
    return F.when(known(x), x).otherwise(F.lit(0.0))


def correlation_expr(x: Column, y: Column) -> Column:
    """covar_samp / (stddev_samp(x) * stddev_samp(y)); NULL when undefined.

    A constant column is told by its least and largest value: its deviation, merged
    from several partitions, may miss zero by a rounding error.
    """
    vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(vary, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


# Buffer fields per (column, mode): covar_samp 4, two stddev_samp 3 each, two least and two largest values.
_PAIR_FIELDS = 14


def _correlation_chunk(df: DataFrame, target: str, cols: Sequence[str], modes: Sequence[str]) -> DataFrame:
    aggs, items = [], []
    for i, name in enumerate(cols):
        for mode in modes:
            if mode == "zero":
                x, y = _zero_filled(name), _zero_filled(target)
            elif mode == "pairwise":
                xr = F.col(f"`{name}`").cast("double")
                yr = F.col(f"`{target}`").cast("double")
                both = known(xr) & known(yr)
                x, y = F.when(both, xr), F.when(both, yr)
            else:
                raise ValueError(f"unknown mode {mode!r}")
            alias = f"r{i}_{mode}"
            aggs.append(correlation_expr(x, y).alias(alias))
            items.append(F.struct(F.lit(name).alias("feature"), F.lit(mode).alias("mode"),
                                  F.col(alias).cast("double").alias("correlation")))
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def correlations(
    df: DataFrame,
    target: str,
    cols: Sequence[str],
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """One row per (feature, mode): the Pearson correlation of the feature with `target`.

    Features are split into chunks whose aggregation buffers stay within
    whole-stage code generation's field limit; each chunk reads its own
    feature columns and the target.
    """
    from tarmac.operators.profile import chunked, union_all

    per_feature = _PAIR_FIELDS * max(1, len(modes))
    parts = chunked(list(cols), weight=lambda _: per_feature)
    return union_all([_correlation_chunk(df, target, part, modes) for part in parts])


def ranked_correlations(corr: DataFrame, mode: str = "zero") -> DataFrame:
    """Correlations of one mode, failures dropped, most negative first, negatives flagged."""
    from tarmac.operators.segments import with_rank

    kept = corr.filter((F.col("mode") == mode) & F.col("correlation").isNotNull())
    out = kept.select("feature", "correlation", (F.col("correlation") < 0).alias("is_negative"))
    return with_rank(out, [F.asc("correlation"), F.asc("feature")])
