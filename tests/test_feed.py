"""Landing-feed parsing, quarantine, merges and snapshot tables.

The parser is checked line by line against a plain-Python reading of the
same rules; merges are checked against a brute-force pandas merge.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import versions
from tarmac.plans import feed as plans
from tarmac.sources import feed, snapshots
from tests.feed_reference import HEADER, classify


def _same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    if hasattr(a, "hour") and a is not None:
        return a.replace(tzinfo=None) == b
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parser_agrees_with_line_by_line_reading(spark, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    lines = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    got = {(r.file_name, r.line_no): r
           for r in feed.classify_lines(spark.read.parquet(f"{folder}/feed_lines.parquet")).collect()}
    assert len(got) == len(lines)
    for line in lines:
        kind, reason, values = classify(line["line"])
        g = got[(line["file_name"], line["line_no"])]
        assert (g.kind, g.reason) == (kind, reason), line
        if values is not None:
            assert all(_same(g[n], v) for n, v in zip(S.FLIGHT_COLUMN_NAMES, values)), line


def test_dirty_lines(spark):
    good = ["7300000000001", "1", "2", "2025-01-02", "K5", "K5", "AAA", "BBB", "3", "3.0", "0.0", "NaN",
            "", "", "95.0", "", "", "516"] + [""] * 5 + ["0430", "0630"] + ["1"] * 4 + ["45", "25"] \
        + ["36.2"] * 6 + ['"Hub, Small"', "", "", "", "0"] + ["2025-01-02 05:30"] * 9 + ["0"] * 5 \
        + ["Sunday", "2025-01-03T01:07:29.977098"]
    line = ",".join(good)
    assert len(good) == 58
    # Made-up landing lines, each broken in one way.
    cases = [
        ("﻿" + line + "\r", None),
        (line.replace(",NaN,", ",NA,"), "bad_value"),
        (line.replace("2025-01-02,K5", "1/2/2025,K5"), "bad_value"),
        (line.replace("7300000000001,", ",", 1), "missing_key"),
        (line[: len(line) // 2], "field_count"),
        (line.replace('"Hub, Small"', '"Hub, Small'), "field_count"),
        (line.replace(",3.0,", ",12.5.1,"), "bad_value"),
        (line.replace(",516,", ",99999999999,"), "bad_value"),
    ]
    rows = [("f.csv", i + 1, text) for i, (text, _) in enumerate(cases)]
    rows += [("f.csv", 100, ""), ("f.csv", 101, HEADER + "\r"), ("f.csv", 102, "﻿")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in feed.classify_lines(df).collect()}
    for i, (_, reason) in enumerate(cases):
        assert got[i + 1].reason == reason, (i, got[i + 1].reason)
    assert got[1].valid and got[1].FAA_class == "Hub, Small" and math.isnan(got[1].ARR_DELAY)
    assert [got[n].kind for n in (100, 101, 102)] == ["blank", "header", "blank"]
    audit = feed.file_audit(feed.classify_lines(df)).first()
    assert audit.line_count == audit.header_lines + audit.blank_lines + audit.valid_lines + audit.quarantined_lines


def test_audit_law_and_quarantine_keep_text(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    audit = plans.feed_file_audit(spark, odd_dir).toPandas()
    assert (audit.header_lines + audit.blank_lines + audit.valid_lines + audit.quarantined_lines
            == audit.line_count).all()
    assert audit.line_count.sum() == lines.count()
    bad = plans.feed_quarantine(spark, odd_dir)
    joined = bad.join(lines, ["file_name", "line_no"]).filter(bad["line"] != lines["line"])
    assert joined.count() == 0


def _brute_force_upsert(folder: str) -> pd.DataFrame:
    table = pd.read_parquet(f"{folder}/flight_delays.parquet")
    table["_src"], table["file_name"], table["line_no"] = 0, "", -1
    rows = []
    lines = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    for line in lines:
        kind, reason, values = classify(line["line"])
        if kind == "data" and reason is None:
            rows.append(values + [1, line["file_name"], line["line_no"]])
    fed = pd.DataFrame(rows, columns=S.FLIGHT_COLUMN_NAMES + ["_src", "file_name", "line_no"])
    fed["report_ts"] = pd.to_datetime(fed["report_ts"]).dt.tz_localize("UTC")
    both = pd.concat([table, fed], ignore_index=True)
    both = both.sort_values(["record_id", "report_ts", "_src", "file_name", "line_no"])
    return both.groupby("record_id", as_index=False).tail(1)


def test_upsert_matches_brute_force_and_is_idempotent(spark, medium_dir):
    want = _brute_force_upsert(medium_dir).set_index("record_id")
    got = plans.flight_upsert(spark, medium_dir)
    pdf = got.toPandas().set_index("record_id")
    assert sorted(pdf.index) == sorted(want.index)
    def naive(values):
        out = []
        for v in values:
            t = pd.Timestamp(v)
            out.append(t.tz_convert(None) if t.tzinfo is not None else t)
        return out

    for col in ("report_ts", "ARR_DELAY", "ORIGIN", "FL_DATE"):
        a, b = pdf[col].sort_index().tolist(), want[col].sort_index().tolist()
        if col == "report_ts":
            a, b = naive(a), naive(b)
        assert [str(v) for v in a] == [str(v) for v in b], col
    rows = feed.valid_rows(feed.classify_lines(spark.read.parquet(f"{medium_dir}/feed_lines.parquet")))
    again = versions.merge_feed(got, rows)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_corrections_are_feed_versions_of_known_records(spark, medium_dir):
    fixes = plans.record_corrections(spark, medium_dir)
    assert fixes.filter(F.col("new_report_ts") < F.col("old_report_ts")).count() == 0
    known = spark.read.parquet(f"{medium_dir}/flight_delays.parquet").select("record_id").distinct()
    assert fixes.join(known, "record_id", "left_anti").count() == 0
    assert fixes.select("record_id").distinct().count() == fixes.count()


def test_snapshot_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    assert snapshots.read_current(spark, table) is None
    snapshots.write_version(spark.range(3), table)
    snapshots.write_version(spark.range(5), table)
    # A write that never committed: a version folder without its marker.
    (tmp_path / "t" / "v000000000009-deadbeef").mkdir()
    assert snapshots.committed_versions(spark, table) == [1, 2]
    assert snapshots.read_current(spark, table).count() == 5
    snapshots.write_version(spark.range(7), table)
    assert snapshots.committed_versions(spark, table) == [1, 2, 10]
    assert snapshots.read_current(spark, table).count() == 7


def test_corrections_match_brute_force(spark, medium_dir):
    merged = _brute_force_upsert(medium_dir)
    table = pd.read_parquet(f"{medium_dir}/flight_delays.parquet")
    old = table.sort_values(["record_id", "report_ts"]).groupby("record_id").tail(1).set_index("record_id")
    fed = merged[(merged._src == 1) & merged.record_id.isin(old.index)].set_index("record_id")
    got = plans.record_corrections(spark, medium_dir).toPandas().set_index("record_id")
    assert sorted(got.index) == sorted(fed.index)
    for rid, row in got.iterrows():
        a, b = old.loc[rid, "ARR_DELAY"], fed.loc[rid, "ARR_DELAY"]
        same = (pd.isna(a) and pd.isna(b)) or a == b
        assert row.arr_changed == (not same)
        assert (pd.isna(row.new_arr_delay) and pd.isna(b)) or row.new_arr_delay == b


def test_ingest_job_publishes_rows_and_quarantine(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    out = plans.ingest_feed(lines, str(tmp_path / "feed"))
    good, bad = spark.read.parquet(out["flights"]), spark.read.parquet(out["quarantine"])
    audit = feed.file_audit(feed.classify_lines(lines)).agg(
        F.sum("valid_lines").alias("v"), F.sum("quarantined_lines").alias("q")).first()
    assert good.count() == audit.v and bad.count() == audit.q
    assert good.columns == S.FLIGHT_COLUMN_NAMES + ["file_name", "line_no"]
    assert snapshots.current_path(spark, str(tmp_path / "feed" / "flights")) == out["flights"]
