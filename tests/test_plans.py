"""Physical plans: one scan per profile, filters and columns pushed to Parquet, no Python UDFs."""

from __future__ import annotations

import pytest

from tarmac.plans import feed, models, reference, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[list[str]]:
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            schema = line[line.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].rstrip(">")
            out.append([f.split(":")[0] for f in schema.split(",") if ":" in f])
    return out


@pytest.mark.parametrize("query, shared", [(reports.missing_counts, set()), (reports.numeric_summary, set()),
                                           (reports.weather_correlations, {"ARR_DELAY"}),
                                           (reports.row_funnel, set()), (reports.cause_means, set())])
def test_profiles_read_each_column_once(spark, medium_dir, query, shared):
    """Wide profiles may split into column chunks, but no column is read by two chunks."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    scans = _read_columns(_plan(query(spark, medium_dir)))
    seen = [c for cols in scans for c in cols if c not in shared]
    assert scans and len(seen) == len(set(seen))


def test_trim_pushes_filters_and_prunes_columns(spark, medium_dir):
    plan = _plan(reports.trim_outliers(spark, medium_dir))
    assert "PushedFilters: [IsNotNull(ARR_DELAY)" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read = scan[scan.index("ReadSchema"):]
    assert "DEP_DELAY" in read and "ARR_DELAY" in read and "ORIGIN" not in read


def test_segment_report_reads_only_its_columns(spark, medium_dir):
    plan = _plan(reports.delay_by_carrier(spark, medium_dir))
    read = plan[plan.index("ReadSchema: struct<"):].split("\n")[0]
    assert read.count(",") == 2 and "MKT_CARRIER" in read


@pytest.mark.parametrize("query", [reports.delay_by_carrier, reports.delay_percentiles, reports.seeded_sample,
                                   reference.record_quality_checks, feed.feed_file_audit, models.roc_auc,
                                   feed.flight_weather_enrichment, reference.delay_by_airport_class])
def test_no_python_in_plans(spark, medium_dir, query):
    plan = _plan(query(spark, medium_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reference_tables_are_broadcast(spark, medium_dir):
    plan = _plan(reference.delay_by_airport_class(spark, medium_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_merge_shuffles_once_after_a_partial_top_one(spark, medium_dir):
    from tarmac.operators import versions
    from tarmac.sources import feed as landing
    from tarmac.sources.tables import flights

    rows = landing.valid_rows(landing.classify_lines(spark.read.parquet(f"{medium_dir}/feed_lines.parquet")))
    plan = _plan(versions.merge_feed(flights(spark, medium_dir), rows))
    assert plan.count("Exchange hashpartitioning(record_id") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_airport_classes_aggregate_before_joining(spark, medium_dir):
    plan = _plan(reference.delay_by_airport_class(spark, medium_dir))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate(keys=[ORIGIN" in plan[join_at:]
