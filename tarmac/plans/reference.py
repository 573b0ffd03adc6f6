"""Reports that bring in the airport and carrier reference tables.

Flights are aggregated to their join key first (one row per origin, or per
carrier pair), and only those aggregates meet the reference table, so the
join moves a few hundred rows however large the flight table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.joins import lookup
from tarmac.operators.quality import quality_rules
from tarmac.operators.segments import share_of_group
from tarmac.sources.tables import AIRPORTS, CARRIERS, flights, read_table


def delay_by_airport_class(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per origin size class, the class taken from the airport table."""
    per_origin = flights(spark, folder).groupBy("ORIGIN").agg(
        F.sum(S.TARGET).alias("s_delay"), F.count(S.TARGET).alias("n_delay"),
        F.sum(S.DELAY_FLAG).alias("s_flag"), F.count(S.DELAY_FLAG).alias("n_flag"),
        F.count(F.lit(1)).alias("rows"))
    classes = read_table(spark, folder, AIRPORTS).select(
        F.col("airport_code").alias("ORIGIN"), "faa_class")
    joined = lookup(per_origin, classes, "ORIGIN", "left")
    return joined.groupBy("faa_class").agg(
        F.try_divide(F.sum("s_delay"), F.sum("n_delay")).alias("avg_arr_delay"),
        F.try_divide(F.sum("s_flag"), F.sum("n_flag")).alias("pct_delayed_15min"),
        F.sum("rows").cast("bigint").alias("flight_count"),
        F.count("ORIGIN").alias("airport_count"),
    )


DELAY_BY_AIRPORT_CLASS_SQL = """
SELECT a.faa_class, avg(f.ARR_DELAY) AS avg_arr_delay, avg(f.ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count, count(DISTINCT f.ORIGIN)::BIGINT AS airport_count
FROM flight_delays f LEFT JOIN airports a ON a.airport_code = f.ORIGIN
GROUP BY a.faa_class
"""


CUBE = ("MKT_CARRIER", "MONTH", "faa_class")


def delay_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures for every combination of carrier, month and airport class, with all subtotals.

    `level` names the columns a row is grouped by; the others are NULL there.
    """
    per_origin = flights(spark, folder).groupBy("MKT_CARRIER", "MONTH", "ORIGIN").agg(
        F.sum(S.TARGET).alias("s_delay"), F.count(S.TARGET).alias("n_delay"),
        F.sum(S.DELAY_FLAG).alias("s_flag"), F.count(S.DELAY_FLAG).alias("n_flag"), F.count(F.lit(1)).alias("rows"))
    classes = read_table(spark, folder, AIRPORTS).select(F.col("airport_code").alias("ORIGIN"), "faa_class")
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return lookup(per_origin, classes, "ORIGIN", "left").cube(*CUBE).agg(
        level.alias("level"), F.try_divide(F.sum("s_delay"), F.sum("n_delay")).alias("avg_arr_delay"),
        F.try_divide(F.sum("s_flag"), F.sum("n_flag")).alias("pct_delayed_15min"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("flight_count"),
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *CUBE,
             "avg_arr_delay", "pct_delayed_15min", "flight_count")


DELAY_CUBE_SQL = """
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(MKT_CARRIER) = 0 THEN 'MKT_CARRIER' END, CASE WHEN grouping(MONTH) = 0 THEN 'MONTH' END,
                                 CASE WHEN grouping(a.faa_class) = 0 THEN 'faa_class' END), ''), 'all') AS level,
       MKT_CARRIER, MONTH, a.faa_class, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min, count(*)::BIGINT AS flight_count
FROM flight_delays f LEFT JOIN airports a ON a.airport_code = f.ORIGIN
GROUP BY CUBE (MKT_CARRIER, MONTH, a.faa_class)
"""


def carrier_operator_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketing and operating carrier pair: flights, mean delay, share of the
    marketing carrier's flights, and both carriers' names."""
    pairs = flights(spark, folder).groupBy("MKT_CARRIER", "OP_CARRIER").agg(
        F.count(F.lit(1)).alias("flight_count"), F.avg(S.TARGET).alias("avg_arr_delay"))
    names = read_table(spark, folder, CARRIERS).select("carrier_code", "carrier_name")
    mkt = names.select(F.col("carrier_code").alias("MKT_CARRIER"), "carrier_name")
    op = names.select(F.col("carrier_code").alias("OP_CARRIER"), F.col("carrier_name").alias("operator_name"))
    joined = lookup(lookup(pairs, mkt, "MKT_CARRIER"), op, "OP_CARRIER")
    return joined.select(
        "MKT_CARRIER", "OP_CARRIER", "carrier_name", "operator_name", "flight_count", "avg_arr_delay",
        share_of_group("flight_count", ["MKT_CARRIER"]).alias("share"),
    )


CARRIER_OPERATOR_BREAKDOWN_SQL = """
SELECT f.MKT_CARRIER, f.OP_CARRIER, m.carrier_name, o.carrier_name AS operator_name,
       count(*)::BIGINT AS flight_count, avg(f.ARR_DELAY) AS avg_arr_delay,
       count(*) / sum(count(*)) OVER (PARTITION BY f.MKT_CARRIER) AS share
FROM flight_delays f
LEFT JOIN carriers m ON m.carrier_code = f.MKT_CARRIER
LEFT JOIN carriers o ON o.carrier_code = f.OP_CARRIER
GROUP BY f.MKT_CARRIER, f.OP_CARRIER, m.carrier_name, o.carrier_name
"""


def record_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each consistency rule of the on-time schema."""
    return quality_rules(flights(spark, folder), read_table(spark, folder, AIRPORTS),
                         read_table(spark, folder, CARRIERS))


RECORD_QUALITY_CHECKS_SQL = """
WITH j AS (
  SELECT f.*, ao.airport_code AS o_code, ad.airport_code AS d_code, c.carrier_code AS c_code
  FROM flight_delays f
  LEFT JOIN (SELECT DISTINCT airport_code FROM airports) ao ON ao.airport_code = f.ORIGIN
  LEFT JOIN (SELECT DISTINCT airport_code FROM airports) ad ON ad.airport_code = f.DEST
  LEFT JOIN (SELECT DISTINCT carrier_code FROM carriers) c ON c.carrier_code = f.MKT_CARRIER)
SELECT rule, failing_rows::BIGINT AS failing_rows FROM (
  SELECT
    count_if(ARR_DELAY IS NOT NULL AND ARR_DEL15 IS DISTINCT FROM
             (CASE WHEN ARR_DELAY >= 15 THEN 1.0 ELSE 0.0 END)) AS arr_flag,
    count_if(DEP_DELAY_NEW IS NOT NULL AND DEP_DELAY_NEW IS DISTINCT FROM greatest(DEP_DELAY, 0)::DOUBLE) AS dep_floor,
    count_if(ARR_DELAY IS NOT NULL AND ARR_DELAY_NEW IS DISTINCT FROM greatest(ARR_DELAY, 0.0)) AS arr_floor,
    count_if(MONTH IS NULL OR DAY_OF_MONTH IS NULL OR MONTH <> month(FL_DATE)
             OR DAY_OF_MONTH <> day(FL_DATE)) AS date_parts,
    count_if(day_of_week IS NULL OR day_of_week IS DISTINCT FROM dayname(FL_DATE)) AS weekday,
    count_if(CRS_ELAPSED_TIME IS NULL OR NOT (CRS_ELAPSED_TIME > 0)) AS elapsed,
    count_if(ORIGIN = DEST) AS same_airport,
    count_if(o_code IS NULL OR d_code IS NULL) AS unknown_airport,
    count_if(c_code IS NULL) AS unknown_carrier
  FROM j) UNPIVOT (failing_rows FOR rule IN (arr_flag, dep_floor, arr_floor, date_parts, weekday,
                                             elapsed, same_airport, unknown_airport, unknown_carrier))
"""
