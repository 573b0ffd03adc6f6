"""Laws that hold whatever the data: counts add up, samples and splits ignore layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import prepare
from tarmac.plans import reports
from tarmac.sources.tables import flights


def test_group_counts_sum_to_rows(spark, medium_dir):
    n = flights(spark, medium_dir).count()
    for query in (reports.delay_by_carrier, reports.delay_by_weekday, reports.delay_by_route,
                  reports.weather_band_delays, reports.carrier_month_delays):
        assert query(spark, medium_dir).agg(F.sum("flight_count")).first()[0] == n
    assert reports.delay_band_counts(spark, medium_dir).agg(F.sum("count")).first()[0] == n


def test_histogram_counts_sum_to_trimmed_values(spark, medium_dir):
    hist = reports.delay_histogram(spark, medium_dir)
    trimmed = prepare.trim_outliers(flights(spark, medium_dir), {"ARR_DELAY": (-60, 300)}).count()
    assert hist.count() == 100 and hist.agg(F.sum("count")).first()[0] == trimmed


def test_keyed_sample_ignores_partitioning(spark, medium_dir):
    df = flights(spark, medium_dir)
    a = prepare.keyed_sample(df, 0.05).select("record_id", "report_ts")
    b = prepare.keyed_sample(df.repartition(7, "ORIGIN").sortWithinPartitions("DEST"), 0.05).select(
        "record_id", "report_ts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert 0.03 < a.count() / df.count() < 0.07


def test_split_ignores_partitioning(spark, medium_dir):
    rows = prepare.model_frame(flights(spark, medium_dir))
    a = prepare.with_split(rows).select("record_id", "report_ts", "split")
    b = prepare.with_split(rows.repartition(5)).select("record_id", "report_ts", "split")
    assert a.exceptAll(b).count() == 0


def test_funnel_is_monotone(spark, medium_dir):
    r = reports.row_funnel(spark, medium_dir).first()
    assert r.rows_loaded >= r.rows_known_target >= r.rows_complete == r.rows_train + r.rows_test


def test_percentile_definition_by_brute_force(spark, medium_dir):
    import math

    pdf = flights(spark, medium_dir).select("MKT_CARRIER", "ARR_DELAY").toPandas()
    got = {r.MKT_CARRIER: r for r in reports.delay_percentiles(spark, medium_dir).collect()}
    approx = {r.MKT_CARRIER: r for r in reports.approx_delay_percentiles(spark, medium_dir).collect()}
    for carrier, grp in pdf.groupby("MKT_CARRIER"):
        values = sorted(v for v in grp.ARR_DELAY if v is not None and not math.isnan(v))
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = next(i for i in range(n) if (i + 1) >= q * n)
            assert got[carrier][name] == values[k]
            a = approx[carrier][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == a]
            assert any(abs(r - q * n) <= 0.001 * n + 1 for r in ranks)
        assert got[carrier].n == n == approx[carrier].n


def test_distinct_estimates_within_five_percent(spark, medium_dir):
    exact = flights(spark, medium_dir).groupBy("ORIGIN").agg(
        F.countDistinct("DEST").alias("d"), F.countDistinct("record_id").alias("r"))
    est = reports.approx_distinct_counts(spark, medium_dir).join(exact, "ORIGIN")
    bad = est.filter((F.abs(F.col("dest_count") - F.col("d")) > 0.05 * F.col("d"))
                     | (F.abs(F.col("record_count") - F.col("r")) > 0.05 * F.col("r")))
    assert bad.count() == 0


def test_keys_and_lateness_ignore_session_time_zone(spark, medium_dir):
    """Hashes, UTC day boundaries and hour windows give the same rows in any session time zone."""
    from tarmac.plans import feed

    def snapshot():
        sample = sorted(r.record_id for r in reports.seeded_sample(spark, medium_dir).collect())
        late = {(r.MKT_CARRIER, r.flight_month): r.late_rows for r in feed.late_delivery_report(spark, medium_dir).collect()}
        dup = tuple(feed.delivery_duplicates(spark, medium_dir).first())
        return sample, late, dup

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
