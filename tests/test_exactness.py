"""Values that must not depend on how rows are spread, and text that must survive CSV."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import correlate
from tarmac.sources import feed
from tarmac.sources.tables import read_csv, write_csv


def test_constant_columns_have_no_correlation(spark):
    names = [f"c{i}" for i in range(40)]
    df = spark.range(0, 7000, 1, 7).select(F.rand(3).alias("y"), *[F.lit(0.1 + i * 1.33).alias(n) for i, n in enumerate(names)])
    assert [r.correlation for r in correlate.correlations(df, "y", names).collect()] == [None] * 80


def test_quotes_inside_a_field_are_text_and_long_lines_are_quarantined(spark):
    fields = ["1"] + [""] * (len(S.FLIGHT_COLUMNS) - 2) + ["2025-01-02T03:04:05.000006"]
    fields[4], fields[5] = '5" Hub', '"a ""b"", c"'
    lines = [",".join(fields), ",".join(['"x"'] * 100_000), ",".join(fields).replace('c"', "c")]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    found = feed.classify_lines(df).orderBy("line_no").collect()
    assert [r.reason for r in found] == [None, "field_count", "field_count"]
    assert (found[0][S.FLIGHT_COLUMN_NAMES[4]], found[0][S.FLIGHT_COLUMN_NAMES[5]]) == ('5" Hub', 'a "b", c')


def test_csv_keeps_text_and_reports_bad_values(spark, tmp_path):
    odd = ['Hub ""A"", x', "", None, " a ", "a\nb", "back\\slash\\", '"', "0530", "é,", '\\"', "NULL"]
    r = random.Random(4)
    odd += ["".join(r.choice('", \\\na') for _ in range(r.randint(1, 6))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, float(i) / 7) for i, t in enumerate(odd)], "id int, text string, x double")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(read_csv(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())
    (tmp_path / "bad.csv").write_text("id\nNA\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        read_csv(spark, str(tmp_path / "bad.csv"), "id int").collect()
