"""Queries that watch carriers and deliveries: fair comparisons, cancelled flights, shifted columns, long-term summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cancellations, drift, summaries
from tarmac.operators.segments import adjusted_delays
from tarmac.plans.feed import feed_ingest
from tarmac.session import run_folder
from tarmac.sources.tables import flights


def adjusted_carrier_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How much later does each carrier arrive than is usual for the airports and months it flies in?"""
    return adjusted_delays(flights(spark, folder), "MKT_CARRIER", [F.col("ORIGIN"), F.trunc("FL_DATE", "month")])


ADJUSTED_CARRIER_DELAYS_SQL = """
WITH k AS (SELECT MKT_CARRIER, ARR_DELAY, avg(ARR_DELAY) OVER (PARTITION BY ORIGIN, date_trunc('month', FL_DATE)) AS expected
           FROM flight_delays WHERE ARR_DELAY IS NOT NULL AND CAST(ARR_DELAY AS DOUBLE)::VARCHAR NOT IN ('nan', '-nan'))
SELECT MKT_CARRIER, count(*)::BIGINT AS flight_count, avg(ARR_DELAY) AS avg_arr_delay, avg(expected) AS expected_arr_delay,
       avg(ARR_DELAY) - avg(expected) AS adjusted_delay
FROM k GROUP BY MKT_CARRIER
"""


def cancellation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How long do the passengers of each cancelled flight wait for the carrier's next one, and how late do they arrive?"""
    return cancellations.next_flights(flights(spark, folder))


CANCELLATION_IMPACT_SQL = """
WITH t AS (SELECT *, try_strptime(Scheduled_DEP_EST, '%Y-%m-%d %H:%M') AS planned, try_strptime(Scheduled_ARR_EST, '%Y-%m-%d %H:%M') AS due,
                  try_strptime(Actual_DEP_dt_EST, '%Y-%m-%d %H:%M') AS leaves, try_strptime(Actual_ARR_dt_EST, '%Y-%m-%d %H:%M') AS lands
           FROM flight_delays QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1),
n AS (SELECT * FROM t WHERE DEP_DELAY_NEW IS NOT NULL AND leaves IS NOT NULL AND lands IS NOT NULL)
SELECT t.record_id, t.MKT_CARRIER, t.ORIGIN, t.DEST, n.record_id AS next_record_id,
       date_diff('minute', t.planned, n.leaves) AS wait_minutes, date_diff('minute', t.due, n.lands) AS passenger_delay
FROM t LEFT JOIN n ON n.MKT_CARRIER = t.MKT_CARRIER AND n.ORIGIN = t.ORIGIN AND n.DEST = t.DEST AND n.leaves >= t.planned
WHERE t.DEP_DELAY_NEW IS NULL
QUALIFY row_number() OVER (PARTITION BY t.record_id ORDER BY n.leaves, n.lands, n.record_id) = 1
"""


def carrier_passenger_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late are each carrier's passengers on average once those of cancelled flights are counted too?"""
    return cancellations.delays_with_cancellations(flights(spark, folder))


CARRIER_PASSENGER_DELAYS_SQL = f"""
WITH i AS ({CANCELLATION_IMPACT_SQL}),
c AS (SELECT MKT_CARRIER, count(*) AS cancelled, count(passenger_delay) AS rebooked, sum(passenger_delay) AS wait FROM i GROUP BY ALL),
v AS (SELECT MKT_CARRIER, CASE WHEN CAST(ARR_DELAY AS DOUBLE)::VARCHAR NOT IN ('nan', '-nan') THEN ARR_DELAY END AS delay
      FROM flight_delays QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1),
f AS (SELECT MKT_CARRIER, count(delay) AS flown, sum(delay) AS delay FROM v GROUP BY ALL)
SELECT f.MKT_CARRIER, flown AS flight_count, coalesce(cancelled, 0) AS cancelled_count, coalesce(rebooked, 0) AS rebooked_count,
       delay / nullif(flown, 0) AS avg_arr_delay,
       (coalesce(delay, 0) + coalesce(wait, 0)) / nullif(flown + coalesce(rebooked, 0), 0) AS avg_passenger_delay
FROM f LEFT JOIN c ON c.MKT_CARRIER = f.MKT_CARRIER
"""


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """In which columns have the landing feed's values shifted, or gone missing, against the flight table?"""
    return drift.column_drift(flights(spark, folder), feed_ingest(spark, folder), S.SUMMARY_COLUMNS, S.CATEGORY_FEATURES)


def monthly_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, routes and delay percentiles per carrier, quarter and year, merged from stored monthly summaries."""
    path = run_folder(spark, "monthly-summaries")
    summaries.store_months(flights(spark, folder), path)
    return summaries.read_periods(spark, path)
