"""Drift, long-term summaries and cancelled flights, held against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tarmac import schema as S
from tarmac.operators import summaries
from tarmac.operators.cancellations import next_flights
from tarmac.operators.drift import column_drift
from tarmac.operators.quantiles import exact_percentiles
from tarmac.operators.segments import adjusted_delays
from tarmac.plans import monitoring
from tarmac.sources import tables
from tests.test_history import flight_rows

PAIR = "x double, name string"


def plain_drift(table, feed):
    """(missing in table, missing in feed, index) of column x and column name, by the definition."""
    missing = lambda v: v is None or v != v
    out = []
    for i in (0, 1):
        t, f = ([r[i] for r in rows] for rows in (table, feed))
        known = sorted(v for v in t if not missing(v))
        deciles = [next(v for j, v in enumerate(known, 1) if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)] if known and i == 0 else []
        bin_of = lambda v: "missing" if missing(v) else (sum(d < v for d in deciles) if i == 0 else (v,))
        share = lambda rows, b: max(sum(bin_of(v) == b for v in rows) / len(rows), 0.0001)
        index = sum((share(f, b) - share(t, b)) * math.log(share(f, b) / share(t, b)) for b in {bin_of(v) for v in t + f})
        out.append((sum(map(missing, t)) / len(t), sum(map(missing, f)) / len(f), index))
    return out


def test_drift_equals_its_definition(spark):
    r = random.Random(3)
    table = [(r.choice([None, math.nan, *map(float, range(-4, 9))]), r.choice(["a", "A", "", None])) for _ in range(137)]
    for feed in ([(float(r.randint(0, 14)), r.choice("ab")) for _ in range(31)], table, [(None, None)], [(-0.0, "")]):
        found = {c.column_name: c for c in column_drift(spark.createDataFrame(table, PAIR), spark.createDataFrame(feed, PAIR), ["x"], ["name"]).collect()}
        for name, want in zip(("x", "name"), plain_drift(table, feed)):
            assert tuple(found[name])[1:4] == pytest.approx(want) and found[name].drifted == (want[2] > 0.2)


def test_drift_without_rows(spark):
    some, none = spark.createDataFrame([(1.0, "a"), (None, "b")], PAIR), spark.createDataFrame([], PAIR)
    assert {tuple(r) for r in column_drift(some, none, ["x"], ["name"]).collect()} == {("x", 0.5, None, None, None), ("name", 0.0, None, None, None)}
    assert {(r.column_name, r.table_missing, r.feed_missing, r.drifted) for r in column_drift(none, some, ["x"], ["name"]).collect()} == {
        ("x", None, 0.5, True), ("name", None, 0.0, True)}
    assert column_drift(none, none, ["x"], ["name"]).count() == 2


def test_feed_drift_covers_every_column(spark, medium_dir):
    found = {r.column_name: r for r in monitoring.feed_drift(spark, medium_dir).collect()}
    assert set(found) == {*S.SUMMARY_COLUMNS, *S.CATEGORY_FEATURES} and all(r.psi >= 0 for r in found.values())


def test_merged_summaries_stay_within_their_error(spark, medium_dir):
    flights = tables.flights(spark, medium_dir)
    found = {(r.MKT_CARRIER, r.period): r for r in monitoring.monthly_sketches(spark, medium_dir).collect()}
    years = flights.selectExpr("MKT_CARRIER || ':' || year(FL_DATE) as g", "ARR_DELAY", "ORIGIN", "DEST")
    points = [max(0.0, q - 0.02) for q in (0.5, 0.9, 0.99)] + [min(1.0, q + 0.02) for q in (0.5, 0.9, 0.99)]
    bounds = {r.g: r for r in exact_percentiles(years, "g", "ARR_DELAY", points, ["a", "b", "c", "d", "e", "f"]).collect()}
    routes = {r[0]: r[1:] for r in years.groupBy("g").agg({"*": "count"}).join(years.distinct().select("g", "ORIGIN", "DEST").distinct().groupBy("g").count(), "g").collect()}
    for name, b in bounds.items():
        r = found[tuple(name.split(":"))]
        assert r.known_count == b.n and b.a <= r.p50 <= b.d and b.b <= r.p90 <= b.e and b.c <= r.p99 <= b.f
        assert r.flight_count == routes[name][0] and r.route_count == pytest.approx(routes[name][1], rel=0.05)
        quarters = [q for (c, p), q in found.items() if c == r.MKT_CARRIER and p.startswith(r.period + "-Q")]
        assert (r.flight_count, r.known_count) == (sum(q.flight_count for q in quarters), sum(q.known_count for q in quarters))


def test_a_renewed_month_replaces_only_itself(spark, tmp_path):
    ts = dt.datetime(2025, 9, 1)
    row = lambda month, delay, to="BBB": {"record_id": 1, "FL_DATE": dt.date(2025, month, 3), "MKT_CARRIER": "XX", "ORIGIN": "AAA", "DEST": to, "ARR_DELAY": delay, "report_ts": ts}
    path = str(tmp_path / "months")
    summaries.store_months(flight_rows(spark, [row(1, None), row(2, 5.0), row(4, math.nan)]), path)
    summaries.store_months(flight_rows(spark, [row(2, 5.0), row(2, 9.0, "bbb")]), path)
    assert {tuple(r)[1:] for r in summaries.read_periods(spark, path).collect()} == {
        ("2025-Q1", 3, 2, 2, 5.0, 9.0, 9.0), ("2025-Q2", 1, 0, 1, None, None, None), ("2025", 4, 2, 2, 5.0, 9.0, 9.0)}


def test_next_flight_on_the_same_or_a_later_day(spark):
    base = {"MKT_CARRIER": "XX", "ORIGIN": "AAA", "DEST": "BBB", "report_ts": dt.datetime(2025, 9, 1)}
    gone = lambda i, dep, arr=None: {**base, "record_id": i, "DEP_DELAY_NEW": None, "Scheduled_DEP_EST": dep, "Scheduled_ARR_EST": arr, "Actual_DEP_dt_EST": None, "Actual_ARR_dt_EST": None}
    flew = lambda i, dep, arr: {**base, "record_id": i, "DEP_DELAY_NEW": 0.0, "Scheduled_DEP_EST": dep, "Scheduled_ARR_EST": arr, "Actual_DEP_dt_EST": dep, "Actual_ARR_dt_EST": arr}
    rows = [gone(1, "2025-01-01 10:00", "2025-01-01 12:00"), gone(2, "2025-01-01 10:01", "2025-01-01 14:00"), gone(3, "2025-01-05 00:01"), gone(4, None, "2025-01-01 12:00"),
            gone(5, "2025-01-02 08:00"), flew(12, "2025-01-01 10:00", "2025-01-01 12:30"), flew(11, "2025-01-01 10:00", "2025-01-01 12:30"),
            flew(10, "2025-01-01 10:00", "2025-01-01 12:31"), flew(13, "2025-01-04 00:00", "2025-01-04 02:00"), flew(14, "2025-01-02 09:00", "soon")]
    found = {r.record_id: tuple(r)[4:] for r in next_flights(flight_rows(spark, rows)).collect()}
    assert found == {1: (11, 0, 30), 2: (13, 3719, 3600), 3: (None,) * 3, 4: (None,) * 3, 5: (13, 2400, None)}


def test_adjusted_delays_sum_to_nothing(spark, medium_dir):
    found = monitoring.adjusted_carrier_delays(spark, medium_dir).collect()
    assert sum(r.adjusted_delay * r.flight_count for r in found) == pytest.approx(0, abs=1e-4) and len(found) > 1
    assert adjusted_delays(tables.flights(spark, medium_dir).limit(0), "MKT_CARRIER", []).count() == 0
