"""Every query with reference SQL returns exactly what DuckDB returns over the same files."""

from __future__ import annotations

import pytest

from tarmac.plans import feed, models, monitoring, reference, reports, timeline
from tests.compare import assert_same_rows, duck

PLAN_MODULES = [reports, reference, feed, models, monitoring, timeline]


def _cases():
    out = []
    for mod in PLAN_MODULES:
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and n.isupper() and not n.startswith("_")):
            name = const[: -len("_SQL")].lower()
            fn = getattr(mod, name)
            out.append(pytest.param(fn, getattr(mod, const), id=name))
    return out


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize("query, sql", _cases())
def test_query_matches_sql(spark, medium_dir, con, query, sql):
    assert_same_rows(query(spark, medium_dir), con, sql)


@pytest.mark.parametrize("query, sql", [c for c in _cases() if c.id in {
    "delay_by_weekday", "missing_counts", "numeric_summary", "weather_correlations", "complete_cases",
    "delay_percentiles", "delay_histogram", "record_quality_checks", "delivery_duplicates",
    "prior_delay_features", "schedule_congestion", "bad_spells", "delay_cube",
    "adjusted_carrier_delays", "cancellation_impact", "carrier_passenger_delays",
    "flight_weather_enrichment", "category_index", "roc_auc", "weighted_f1", "carrier_operator_breakdown"}])
def test_odd_tables_match_sql(spark, odd_dir, query, sql):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers."""
    assert_same_rows(query(spark, odd_dir), duck(odd_dir), sql)
