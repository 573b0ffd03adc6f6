"""Building the modelling frame: flags, labels, known targets, complete cases,
outlier trimming, keyed samples and the train/test split.

Samples and splits hash each row's own key (record id and delivery time)
instead of drawing random numbers per partition, so membership is the same
on every run, every cluster size and every file layout, and exact repeats of
a row always land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schema as S
from tarmac.functions.columns import (
    delivery_key,
    keyed_uniform,
    member_flag,
    sample_salt,
    split_salt,
    threshold_label,
    within,
)


def with_model_flags(df: DataFrame) -> DataFrame:
    """Add is_weekend (exact weekday names) and label (15-minute flag at least 1)."""
    return df.withColumns({
        "is_weekend": member_flag("day_of_week", S.WEEKEND_DAYS),
        S.LABEL: threshold_label(S.DELAY_FLAG, 1.0),
    })


def require_known(df: DataFrame, cols: Sequence[str] = (S.TARGET,)) -> DataFrame:
    """Rows whose listed columns are not NULL (NaN is a value here)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def select_features(df: DataFrame, cols: Sequence[str] = S.MODEL_FRAME_COLUMNS) -> DataFrame:
    """The modelling frame: every flight with a known arrival delay, with flags and label added."""
    return with_model_flags(require_known(df)).select(*cols)


def complete_cases(df: DataFrame, cols: Sequence[str] = S.COMPLETE_CASE_COLUMNS) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating-point column, in any of `cols`."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        ok = x.isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(x)
        cond = cond & ok
    return df.filter(cond)


def model_frame(flights: DataFrame) -> DataFrame:
    """Complete modelling rows of a flight table."""
    return complete_cases(select_features(flights))


def trim_outliers(
    df: DataFrame,
    bounds: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Rows whose values all lie strictly inside their bounds; NULL and NaN are outside."""
    bounds = bounds or {S.TARGET: (-60, 300), "DEP_DELAY": (-30, 300)}
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & within(c, lo, hi)
    return df.filter(cond)


def keyed_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hash falls below `fraction`; stable across runs and layouts."""
    return df.filter(keyed_uniform(delivery_key(), sample_salt(seed)) < F.lit(fraction))


def with_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
               name: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by its key hash."""
    u = keyed_uniform(delivery_key(), split_salt(seed))
    return df.withColumn(name, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def train_test(df: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The train and test rows of a split, as two filters of one tagged frame."""
    tagged = with_split(df, train_fraction, seed)
    return (tagged.filter(F.col("split") == "train"), tagged.filter(F.col("split") == "test"))


def row_funnel(flights: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Rows loaded, with a known target, complete, in train and in test, in one aggregate."""
    framed = with_model_flags(flights)
    types = {f.name: f.dataType for f in framed.schema.fields}
    complete = F.col(S.TARGET).isNotNull()
    for c in S.COMPLETE_CASE_COLUMNS:
        ok = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        complete = complete & ok
    train = keyed_uniform(delivery_key(), split_salt(seed)) < F.lit(train_fraction)
    return framed.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col(S.TARGET).isNotNull()).alias("rows_known_target"),
        F.count_if(complete).alias("rows_complete"),
        F.count_if(complete & train).alias("rows_train"),
        F.count_if(complete & ~train).alias("rows_test"),
    )
