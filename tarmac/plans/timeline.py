"""Queries about the time around a flight: what had been reported, what was scheduled, how long bad spells last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import timeline
from tarmac.sources.tables import flights


def prior_delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """How late did its origin and its carrier run in the week before each flight, as far as was known then?"""
    return timeline.prior_delays(flights(spark, folder))


def _known(column: str) -> str:
    return f"{column} IS NOT NULL AND CAST({column} AS DOUBLE)::VARCHAR NOT IN ('nan', '-nan')"


def _record_sql(column: str, prefix: str) -> str:
    return (f"SELECT {column}, day, count(*) AS {prefix}_flights, avg(ARR_DELAY) AS {prefix}_avg_delay, "
            f"count(*) FILTER (ARR_DEL15 >= 1) / count(*) AS {prefix}_late_share FROM c GROUP BY ALL")


PRIOR_DELAY_FEATURES_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, report_ts, FL_DATE, ORIGIN, MKT_CARRIER, ARR_DELAY, ARR_DEL15 FROM flight_delays),
d AS (SELECT DISTINCT FL_DATE AS day FROM flight_delays),
k AS (SELECT d.day, v.* FROM d JOIN v ON v.report_ts < d.day::TIMESTAMP AT TIME ZONE 'UTC'
      QUALIFY row_number() OVER (PARTITION BY d.day, v.record_id ORDER BY v.report_ts DESC) = 1),
c AS (SELECT * FROM k WHERE FL_DATE BETWEEN day - 7 AND day - 1 AND {_known("ARR_DELAY")}),
o AS ({_record_sql("ORIGIN", "origin")}),
m AS ({_record_sql("MKT_CARRIER", "carrier")})
SELECT f.record_id, f.report_ts, f.FL_DATE, f.ORIGIN, f.MKT_CARRIER, coalesce(origin_flights, 0) AS origin_flights,
       origin_avg_delay, origin_late_share, coalesce(carrier_flights, 0) AS carrier_flights, carrier_avg_delay, carrier_late_share
FROM flight_delays f LEFT JOIN o ON o.ORIGIN = f.ORIGIN AND o.day = f.FL_DATE
LEFT JOIN m ON m.MKT_CARRIER = f.MKT_CARRIER AND m.day = f.FL_DATE
"""


def schedule_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """How many departures and arrivals are scheduled at its origin in the hour before and after each flight leaves?"""
    return timeline.congestion(flights(spark, folder))


def _count_sql(airport: str, time: str, span: str) -> str:
    return f"CASE WHEN t.dep IS NOT NULL THEN (SELECT count(*) FROM t x WHERE x.{airport} = t.ORIGIN AND {span.replace('@', 'x.' + time)}) END"


_BEFORE = "@ >= t.dep - INTERVAL 60 MINUTE AND @ < t.dep"
_AFTER = "@ > t.dep AND @ <= t.dep + INTERVAL 60 MINUTE"
SCHEDULE_CONGESTION_SQL = f"""
WITH t AS (SELECT record_id, ORIGIN, DEST, Scheduled_DEP, try_strptime(Scheduled_DEP, '%Y-%m-%d %H:%M') AS dep,
                  try_strptime(Scheduled_ARR_Local, '%Y-%m-%d %H:%M') AS arr
           FROM flight_delays QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1)
SELECT record_id, ORIGIN, Scheduled_DEP,
       {_count_sql("ORIGIN", "dep", _BEFORE)} AS departures_before, {_count_sql("ORIGIN", "dep", _AFTER)} AS departures_after,
       {_count_sql("DEST", "arr", _BEFORE)} AS arrivals_before, {_count_sql("DEST", "arr", _AFTER)} AS arrivals_after
FROM t
"""


def bad_spells(spark: SparkSession, folder: str) -> DataFrame:
    """On which stretches of days did an airport's flights arrive more than ten minutes late on average?"""
    return timeline.late_spells(flights(spark, folder))


BAD_SPELLS_SQL = f"""
WITH d AS (SELECT ORIGIN, FL_DATE, sum(ARR_DELAY) FILTER ({_known("ARR_DELAY")}) AS delay,
                  count(*) FILTER ({_known("ARR_DELAY")}) AS known, count(*) AS n FROM flight_delays GROUP BY ALL),
b AS (SELECT *, lag(FL_DATE) OVER (PARTITION BY ORIGIN ORDER BY FL_DATE) AS before FROM d WHERE delay / known > 10),
s AS (SELECT *, count_if(before IS NULL OR before < FL_DATE - 1) OVER (PARTITION BY ORIGIN ORDER BY FL_DATE) AS spell FROM b)
SELECT ORIGIN, min(FL_DATE) AS first_day, max(FL_DATE) AS last_day, (max(FL_DATE) - min(FL_DATE) + 1)::INTEGER AS days,
       sum(n)::BIGINT AS flight_count, sum(delay) / sum(known) AS avg_arr_delay
FROM s GROUP BY ORIGIN, spell
"""
