"""Small hand-built tables for boundary, NULL and NaN behaviour.

All values here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import delay_band, member_flag, month_name, threshold_label
from tarmac.operators import charts, correlate, prepare, profile, segments
from tarmac.operators.features import category_indexer

NAN = float("nan")


def test_missing_counts_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None), (NAN, "")], "x double, s string")
    rows = {r.column_name: tuple(r)[1:] for r in profile.missing_counts(df).collect()}
    assert rows == {"x": (1, 1, 2), "s": (1, 0, 1)}


def test_delay_band_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 15.0, 16.0, 60.0, 61.0, None, NAN]], "d double")
    got = [r[0] for r in df.select(delay_band("d")).collect()]
    assert got == ["Early", "On-time (0-15 min)", "On-time (0-15 min)", "Minor delay (15-60 min)",
                   "Minor delay (15-60 min)", "Major delay (>60 min)", None, "Major delay (>60 min)"]


def test_weekend_flag_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["Saturday", "saturday", "Monday", None, " Sunday"]], "d string")
    assert [r[0] for r in df.select(member_flag("d")).collect()] == [1.0, 0.0, 0.0, 0.0, 0.0]


def test_label_null_is_zero_nan_is_one(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, None, NAN]], "f double")
    assert [r[0] for r in df.select(threshold_label("f")).collect()] == [0.0, 1.0, 0.0, 1.0]


def test_trim_bounds_are_open(spark):
    df = spark.createDataFrame([(v, 0) for v in [-60.0, -59.0, 299.0, 300.0, None, NAN]],
                               "ARR_DELAY double, DEP_DELAY int")
    kept = sorted(r.ARR_DELAY for r in prepare.trim_outliers(df).collect())
    assert kept == [-59.0, 299.0]


def test_segment_means_have_own_denominators(spark):
    df = spark.createDataFrame([("g", 10.0, 0.0), ("g", 20.0, 1.0), ("g", None, None)],
                               "k string, ARR_DELAY double, ARR_DEL15 double")
    r = segments.segment_stats(df, ["k"]).first()
    assert (r.avg_arr_delay, r.pct_delayed_15min, r.flight_count) == (15.0, 0.5, 3)


def test_supported_segments_need_more_than_100(spark):
    rows = [("a", 1.0)] * 100 + [("b", 1.0)] * 101
    df = spark.createDataFrame(rows, "ORIGIN string, ARR_DELAY double")
    assert [r.ORIGIN for r in segments.supported_segments(df, "ORIGIN").collect()] == ["b"]


def test_correlation_modes(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (None, 4.0)], "x double, y double")
    got = {r["mode"]: r.correlation for r in correlate.correlations(df, "y", ["x"]).collect()}
    assert got["pairwise"] == pytest.approx(1.0)
    assert got["zero"] == pytest.approx(-0.2)


def test_constant_column_gives_null_only_for_itself(spark):
    df = spark.createDataFrame([(5.0, 1.0, 1.0), (5.0, 2.0, 3.0), (5.0, 3.0, 2.0)], "c double, v double, y double")
    got = {(r.feature, r["mode"]): r.correlation for r in correlate.correlations(df, "y", ["c", "v"]).collect()}
    assert got[("c", "zero")] is None and got[("c", "pairwise")] is None
    assert got[("v", "zero")] == pytest.approx(0.5)


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    rows = charts.histogram(df, "v", bins=2).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 3)]


def test_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = charts.histogram(one, "v", bins=3).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 7.0, 7.0, 2), (2, 7.0, 7.0, 0),
                                                                      (3, 7.0, 7.0, 0)]
    empty = spark.createDataFrame([], "v double")
    assert charts.histogram(empty, "v", bins=3).count() == 0


def test_month_names(spark):
    df = spark.createDataFrame([(v,) for v in [1, 12, 0, 13, None]], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == ["Jan", "Dec", "?", "?", "?"]


def test_category_index_frequency_ties_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("c",)], "MKT_CARRIER string")
    model = category_indexer(["MKT_CARRIER"]).fit(train)
    apply = spark.createDataFrame([("b",), ("a",), ("c",), ("z",)], "MKT_CARRIER string")
    assert [r[0] for r in model.transform(apply).select("MKT_CARRIER_idx").collect()] == [0.0, 1.0, 2.0, 3.0]


def test_summary_matches_describe(spark, medium_dir):
    from tarmac.sources.tables import flights

    df = flights(spark, medium_dir)
    ours = {r.column_name: r for r in profile.summarize(df, ["DEP_DELAY", "AIR_TIME"]).collect()}
    described = {r.summary: r for r in df.select("DEP_DELAY", "AIR_TIME").describe().collect()}
    for c in ("DEP_DELAY", "AIR_TIME"):
        assert ours[c]["count"] == int(described["count"][c])
        assert ours[c]["mean"] == pytest.approx(float(described["mean"][c]))
        assert ours[c]["stddev"] == pytest.approx(float(described["stddev"][c]))


def test_zero_mode_matches_stat_corr(spark, medium_dir):
    """Zero-filled correlation is what DataFrame.stat.corr reports on a table with NULLs."""
    from tarmac.sources.tables import flights

    df = flights(spark, medium_dir)
    got = {r.feature: r.correlation for r in correlate.correlations(df, "ARR_DELAY", ["Diff_in_turnarnd"],
                                                                    modes=["zero"]).collect()}
    filled = df.select(F.coalesce("Diff_in_turnarnd", F.lit(0.0)).alias("x"),
                       F.coalesce("ARR_DELAY", F.lit(0.0)).alias("y"))
    assert got["Diff_in_turnarnd"] == pytest.approx(filled.stat.corr("x", "y"))


def test_csv_reader_quotes_empty_and_dates(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_text('name,note,day\n"Hub, Small",,2025-03-04\n')
    from tarmac.sources.tables import read_csv

    r = read_csv(spark, str(path), schema="name string, note string, day date").first()
    assert r.name == "Hub, Small" and r.note is None and str(r.day) == "2025-03-04"
