"""Record versions, the overview job, CSV files and model reports, held against their parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import versions
from tarmac.operators.timeline import congestion, prior_delays
from tarmac.plans import feed, models, overview, reports
from tarmac.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("tables_of", ["medium_dir", "odd_dir"])
def test_history_ends_in_the_current_table(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    history = feed.flight_history(spark, folder)
    assert same_rows(history.where("valid_to is null").drop("version_no", "valid_to"), feed.flight_upsert(spark, folder))
    follows = history.select("record_id", (F.col("version_no") + 1).alias("version_no"), F.col("valid_to").alias("report_ts")).where("report_ts is not null")
    assert same_rows(follows, history.where("version_no > 1").select("record_id", "version_no", "report_ts"))
    assert history.groupBy(*S.DELIVERY_KEY).count().where("count > 1").isEmpty()


def flight_rows(spark, rows):
    """Flights made up for a test, with only the given columns filled."""
    missing = [f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in S.FLIGHT_SCHEMA if f.name not in rows[0]]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.FLIGHT_SCHEMA if f.name in rows[0])
    order = [f.name for f in S.FLIGHT_SCHEMA if f.name in rows[0]]
    return spark.createDataFrame([tuple(r[c] for c in order) for r in rows], kinds).selectExpr("*", *missing).select(S.FLIGHT_COLUMN_NAMES)


def test_later_reports_change_no_feature(spark, medium_dir):
    flights = tables.flights(spark, medium_dir)
    day = dt.date(2025, 6, 1)
    known = flights.where(F.col("report_ts") < F.lit("2025-06-01T00:00:00Z").cast("timestamp"))
    asked = flights.where(F.col("FL_DATE") == F.lit(day))
    reduced = known.union(asked.withColumn("ARR_DELAY", F.lit(999.0)).withColumn("ARR_DEL15", F.lit(1.0)))
    assert same_rows(prior_delays(flights).where(F.col("FL_DATE") == F.lit(day)), prior_delays(reduced).where(F.col("FL_DATE") == F.lit(day)))


def test_congestion_around_midnight(spark):
    ts = dt.datetime(2025, 1, 5)
    rows = [{"record_id": i, "ORIGIN": "AAA", "DEST": "AAA", "Scheduled_DEP": dep, "Scheduled_ARR_Local": arr, "report_ts": ts} for i, (dep, arr) in enumerate(
        [("2025-01-01 23:30", "2025-01-02 00:30"), ("2025-01-02 00:30", "2025-01-02 00:29"), ("2025-01-02 00:31", "soon"), ("2025-1-2 0:30", None), (None, "2025-01-01 23:30")])]
    found = {r.record_id: tuple(r)[3:] for r in congestion(flight_rows(spark, rows)).collect()}
    assert found == {0: (0, 1, 0, 2), 1: (1, 1, 2, 0), 2: (1, 0, 2, 0), 3: (None,) * 4, 4: (None,) * 4}


def test_overview_equals_its_reports(spark, small_dir, tmp_path):
    paths = overview.write_overview(spark, small_dir, str(tmp_path / "run"))
    found = {(r.report, r.item, r.measure): r.value for r in spark.read.parquet(paths["measures"]).collect()}
    rows = found["table_shape", "", "row_count"]
    assert rows == tables.flights(spark, small_dir).count()
    for name, measure in (("delay_band_counts", "count"), ("delay_by_weekday", "flight_count"), ("delay_by_month", "flight_count"), ("delay_by_carrier", "flight_count")):
        assert sum(v for (report, _, m), v in found.items() if (report, m) == (name, measure)) == rows
    for r in reports.delay_by_month(spark, small_dir).collect():
        assert found["delay_by_month", None if r.MONTH is None else str(r.MONTH), "avg_arr_delay"] == pytest.approx(r.avg_arr_delay)
    for r in reports.weather_correlations(spark, small_dir).collect():
        assert ("weather_correlations", f"{r.feature}:{r.mode}", "correlation") in found or "correlation" not in r
    assert same_rows(spark.read.parquet(paths["monthly_trend"]), reports.monthly_trend(spark, small_dir))


def test_many_tasks_read_one_csv_file(spark, medium_dir, tmp_path):
    table = tables.flights(spark, medium_dir)
    tables.write_csv(table.coalesce(1), str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = tables.read_flight_csv(spark, str(tmp_path / "csv"), line_breaks=tables.has_line_breaks(table))
        assert back.rdd.getNumPartitions() > 5 and same_rows(back, table)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tables.has_line_breaks(spark.createDataFrame([("a", None), ("b\nc", 1)], "x string, y int"))
    assert not tables.has_line_breaks(spark.createDataFrame([(None, 1)], "x string, y int"))


def test_schema_report_lists_the_table(spark, small_dir):
    found = [tuple(r) for r in reports.schema_report(spark, small_dir).collect()]
    want = tables.flights(spark, small_dir).schema
    assert [r[1] if isinstance(r[0], int) else r[0] for r in sorted(found, key=lambda r: [x for x in r if type(x) is int])] == want.names


def test_backtest_learns_from_earlier_months_only(spark, medium_dir):
    found = models.monthly_backtest(spark, medium_dir).orderBy("test_month").collect()
    sizes = [r[1] for r in reports.complete_cases(spark, medium_dir).join(
        tables.flights(spark, medium_dir).select(*S.DELIVERY_KEY, F.trunc("FL_DATE", "month").alias("m")).distinct(), S.DELIVERY_KEY)
        .groupBy("m").count().orderBy("m").collect()]
    assert [r.test_rows for r in found] == sizes[1:] and [r.train_rows for r in found] == [sum(sizes[:i]) for i in range(1, len(sizes))]
    assert all(r.auc >= 0.9 and r.accuracy >= 0.85 for r in found if r.train_rows >= 5000)
