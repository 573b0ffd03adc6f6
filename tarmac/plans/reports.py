"""Descriptive reports over the flight table: profiles, segment statistics,
rankings, correlations, percentiles and chart tables.

Every report reads the whole flight table; exact repeats and corrections
count as often as they occur.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import clock_hour, month_name, precip_band, turnaround_band
from tarmac.functions.columns import delay_band as band_of
from tarmac.operators import charts, correlate, profile, quantiles, segments
from tarmac.operators import prepare
from tarmac.session import run_folder
from tarmac.sources.tables import flights, has_line_breaks, read_flight_csv, write_csv

# ---------------------------------------------------------------- segments


def delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Which marketing carriers have the worst arrival delays, worst mean first."""
    return segments.segment_stats(flights(spark, folder), ["MKT_CARRIER"],
                                  order=[F.desc("avg_arr_delay"), F.asc("MKT_CARRIER")])


DELAY_BY_CARRIER_SQL = """
SELECT MKT_CARRIER, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY MKT_CARRIER
"""


def delay_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per stored weekday name (case and spaces kept), alphabetical."""
    return segments.segment_stats(flights(spark, folder), ["day_of_week"],
                                  order=[F.asc_nulls_first("day_of_week")])


DELAY_BY_WEEKDAY_SQL = """
SELECT day_of_week, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY day_of_week
"""


def delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per stored MONTH value, NULL a group of its own."""
    return segments.segment_stats(flights(spark, folder), ["MONTH"], order=[F.asc_nulls_first("MONTH")])


DELAY_BY_MONTH_SQL = """
SELECT MONTH, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY MONTH
"""


def delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per directed origin-destination pair."""
    return segments.segment_stats(flights(spark, folder), ["ORIGIN", "DEST"])


DELAY_BY_ROUTE_SQL = """
SELECT ORIGIN, DEST, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY ORIGIN, DEST
"""


def carrier_month_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures for every marketing carrier and month that has flights."""
    return segments.segment_stats(flights(spark, folder), ["MKT_CARRIER", "MONTH"])


CARRIER_MONTH_DELAYS_SQL = """
SELECT MKT_CARRIER, MONTH, avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY MKT_CARRIER, MONTH
"""


def carrier_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Which carriers get worse?  The change in mean arrival delay from the month before, by carrier and month."""
    months = (flights(spark, folder).where(F.col("MONTH").isNotNull()).groupBy("MKT_CARRIER", "MONTH")
              .agg(F.avg("ARR_DELAY").cast("double").alias("avg_arr_delay")))
    last = Window.partitionBy("MKT_CARRIER").orderBy("MONTH").rangeBetween(-1, -1)
    change = F.col("avg_arr_delay") - F.col("prev_avg_arr_delay")
    return (months.withColumn("prev_avg_arr_delay", F.max("avg_arr_delay").over(last)).withColumn("change", change)
            .withColumn("getting_worse", F.when(~F.isnan("change"), F.col("change") > 0)))


CARRIER_DELAY_TREND_SQL = """
WITH m AS (SELECT MKT_CARRIER, MONTH, avg(ARR_DELAY) AS a FROM flight_delays WHERE MONTH IS NOT NULL GROUP BY ALL)
SELECT m.MKT_CARRIER, m.MONTH, m.a AS avg_arr_delay, p.a AS prev_avg_arr_delay, m.a - p.a AS change,
       CASE WHEN NOT isnan(m.a - p.a) THEN m.a - p.a > 0 END AS getting_worse
FROM m LEFT JOIN m p ON p.MKT_CARRIER IS NOT DISTINCT FROM m.MKT_CARRIER AND p.MONTH = m.MONTH - 1
"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export the flight table as headed CSV files and load it from them, unchanged."""
    path, table = run_folder(spark, "flights-csv"), flights(spark, folder)
    write_csv(table, path)
    return read_flight_csv(spark, path, line_breaks=has_line_breaks(table))


CSV_SCAN_SQL = "SELECT * FROM flight_delays"


def weather_band_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per band of the origin's daily precipitation."""
    return segments.segment_stats(flights(spark, folder), [precip_band("precip_in").alias("precip_band")])


WEATHER_BAND_DELAYS_SQL = """
SELECT CASE WHEN precip_in IS NULL OR isnan(precip_in) OR precip_in < 0 THEN 'unknown'
            WHEN precip_in = 0 THEN 'none'
            WHEN precip_in <= 0.1 THEN 'light'
            WHEN precip_in <= 0.5 THEN 'moderate'
            ELSE 'heavy' END AS precip_band,
       avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min,
       count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY 1
"""


def turnaround_band_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per band of the aircraft's scheduled ground time before the flight."""
    return segments.segment_stats(flights(spark, folder), [turnaround_band().alias("turnaround_band")])


TURNAROUND_BAND_DELAYS_SQL = """
SELECT CASE WHEN scheduled_Turnarnd IS NULL OR isnan(scheduled_Turnarnd) OR scheduled_Turnarnd < 0 THEN 'unknown'
            WHEN scheduled_Turnarnd < 45 THEN 'under 45'
            WHEN scheduled_Turnarnd < 60 THEN '45 to 60'
            WHEN scheduled_Turnarnd < 90 THEN '60 to 90'
            WHEN scheduled_Turnarnd < 120 THEN '90 to 120'
            WHEN scheduled_Turnarnd < 180 THEN '120 to 180'
            ELSE '180 and over' END AS turnaround_band,
       avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min, count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY 1
"""


def departure_hour_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay measures per hour of the scheduled departure clock time (origin time)."""
    return segments.segment_stats(flights(spark, folder), [clock_hour("Scheduled_DEP").alias("dep_hour")],
                                  order=[F.asc_nulls_first("dep_hour")])


DEPARTURE_HOUR_DELAYS_SQL = """
SELECT CASE WHEN regexp_full_match(Scheduled_DEP, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
             AND substr(Scheduled_DEP, 12, 2)::INTEGER <= 23
            THEN substr(Scheduled_DEP, 12, 2)::INTEGER END AS dep_hour,
       avg(ARR_DELAY) AS avg_arr_delay, avg(ARR_DEL15) AS pct_delayed_15min, count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY 1
"""


def carrier_cause_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketing carrier: late flights and the mean minutes of each delay cause over them."""
    return flights(spark, folder).groupBy("MKT_CARRIER").agg(
        F.count_if(F.col(S.DELAY_FLAG) == 1.0).alias("late_flights"),
        *[F.avg(c).alias(c) for c in S.CAUSE_COLUMNS])


CARRIER_CAUSE_MEANS_SQL = """
SELECT MKT_CARRIER, count_if(ARR_DEL15 = 1.0)::BIGINT AS late_flights,
       avg(CARRIER_DELAY) AS CARRIER_DELAY, avg(WEATHER_DELAY) AS WEATHER_DELAY, avg(NAS_DELAY) AS NAS_DELAY,
       avg(SECURITY_DELAY) AS SECURITY_DELAY, avg(LATE_AIRCRAFT_DELAY) AS LATE_AIRCRAFT_DELAY
FROM flight_delays GROUP BY MKT_CARRIER
"""


def delay_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per arrival-delay band, the unknown-delay band included, largest first."""
    return segments.band_counts(flights(spark, folder), band_of(S.TARGET))


_BAND_SQL = """CASE WHEN ARR_DELAY < 0 THEN 'Early'
            WHEN ARR_DELAY <= 15 THEN 'On-time (0-15 min)'
            WHEN ARR_DELAY <= 60 THEN 'Minor delay (15-60 min)'
            WHEN ARR_DELAY > 60 THEN 'Major delay (>60 min)' END"""

DELAY_BAND_COUNTS_SQL = f"""
SELECT {_BAND_SQL} AS category, count(*)::BIGINT AS count
FROM flight_delays GROUP BY 1
"""


def busy_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay and flights per origin, origins with more than 100 flights."""
    return segments.supported_segments(flights(spark, folder), "ORIGIN", more_than=100)


BUSY_ORIGINS_SQL = """
SELECT ORIGIN, avg(ARR_DELAY) AS avg_arr_delay, count(*)::BIGINT AS flight_count
FROM flight_delays GROUP BY ORIGIN HAVING count(*) > 100
"""


def top_delayed_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busy origins with the worst mean arrival delay, NULL means last."""
    busy = busy_origins(spark, folder)
    order = [F.desc_nulls_last("avg_arr_delay"), F.asc("ORIGIN")]
    return segments.top_k(busy, order, 20).select("rank", "ORIGIN", "avg_arr_delay", "flight_count")


TOP_DELAYED_ORIGINS_SQL = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, ORIGIN))::INTEGER AS rank,
         ORIGIN, avg_arr_delay, flight_count
  FROM ({BUSY_ORIGINS_SQL})) WHERE rank <= 20
"""


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest directed routes by flight rows, with their mean arrival delay."""
    routes = flights(spark, folder).groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("flight_count"), F.avg(S.TARGET).alias("avg_arr_delay"))
    order = [F.desc("flight_count"), F.asc_nulls_first("ORIGIN"), F.asc_nulls_first("DEST")]
    return segments.top_k(routes, order, 20).select("rank", "ORIGIN", "DEST", "flight_count", "avg_arr_delay")


TOP_ROUTES_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, ORIGIN NULLS FIRST, DEST NULLS FIRST))::INTEGER AS rank,
         ORIGIN, DEST, count(*)::BIGINT AS flight_count, avg(ARR_DELAY) AS avg_arr_delay
  FROM flight_delays GROUP BY ORIGIN, DEST) WHERE rank <= 20
"""


def ranked_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing carriers ranked from worst to best mean arrival delay."""
    report = segments.segment_stats(flights(spark, folder), ["MKT_CARRIER"])
    ranked = segments.with_rank(report, [F.desc_nulls_last("avg_arr_delay"), F.asc("MKT_CARRIER")])
    return ranked.select("rank", "MKT_CARRIER", "avg_arr_delay", "pct_delayed_15min", "flight_count")


RANKED_CARRIERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, MKT_CARRIER))::INTEGER AS rank,
       MKT_CARRIER, avg_arr_delay, pct_delayed_15min, flight_count
FROM ({DELAY_BY_CARRIER_SQL})
"""

# ---------------------------------------------------------------- chart tables


def weekday_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per weekday, flagged when above 10 minutes."""
    return segments.flag_segments(flights(spark, folder), "day_of_week", S.TARGET, 10.0)


WEEKDAY_ALERTS_SQL = """
SELECT day_of_week, avg(ARR_DELAY) AS avg_delay, avg(ARR_DELAY) > 10 AS above_10
FROM flight_delays GROUP BY day_of_week
"""


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per month, with a three-letter month name, for a trend line."""
    out = flights(spark, folder).groupBy("MONTH").agg(F.avg(S.TARGET).alias("avg_delay"))
    return out.select("MONTH", month_name("MONTH").alias("month_name"), "avg_delay").orderBy(
        F.asc_nulls_first("MONTH"))


MONTHLY_TREND_SQL = """
SELECT MONTH,
       CASE WHEN MONTH BETWEEN 1 AND 12
            THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][MONTH]
            ELSE '?' END AS month_name,
       avg(ARR_DELAY) AS avg_delay
FROM flight_delays GROUP BY MONTH
"""


def cause_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each delay-cause column over the rows where it is recorded (late flights)."""
    return segments.column_means(flights(spark, folder), S.CAUSE_COLUMNS)


CAUSE_MEANS_SQL = """
SELECT avg(CARRIER_DELAY) AS CARRIER_DELAY, avg(WEATHER_DELAY) AS WEATHER_DELAY,
       avg(NAS_DELAY) AS NAS_DELAY, avg(SECURITY_DELAY) AS SECURITY_DELAY,
       avg(LATE_AIRCRAFT_DELAY) AS LATE_AIRCRAFT_DELAY
FROM flight_delays
"""


def cause_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The five cause means as rows, smallest first."""
    return segments.ranked_means(flights(spark, folder), S.CAUSE_COLUMNS).select(
        "cause", "avg_minutes", "rank")


CAUSE_RANKING_SQL = f"""
SELECT cause, avg_minutes,
       (row_number() OVER (ORDER BY avg_minutes ASC NULLS LAST, cause))::INTEGER AS rank
FROM (UNPIVOT ({CAUSE_MEANS_SQL}) ON COLUMNS(*) INTO NAME cause VALUE avg_minutes)
"""


def turnaround_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of scheduled turnaround, actual turnaround and their stored difference."""
    return segments.column_means(
        flights(spark, folder),
        ["scheduled_Turnarnd", "Actual_Turnarnd", "Diff_in_turnarnd"],
        ["avg_scheduled_turnaround", "avg_actual_turnaround", "avg_turnaround_diff"],
    )


TURNAROUND_MEANS_SQL = """
SELECT avg(scheduled_Turnarnd) AS avg_scheduled_turnaround, avg(Actual_Turnarnd) AS avg_actual_turnaround,
       avg(Diff_in_turnarnd) AS avg_turnaround_diff
FROM flight_delays
"""


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100 equal-width bins of trimmed arrival delay (-60 to 300, open), empty bins included."""
    trimmed = prepare.trim_outliers(flights(spark, folder), {S.TARGET: (-60, 300)})
    return charts.histogram(trimmed, S.TARGET, bins=100)


def histogram_sql(values_sql: str, bins: int = 100) -> str:
    """Equal-width histogram over the values' own range, empty bins included."""
    return f"""
WITH vals AS ({values_sql}),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {bins}.0 AS w FROM vals),
c AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(floor((v - s.lo) / s.w) + 1, {bins}) END AS bin,
             count(*) AS n
      FROM vals, s GROUP BY 1)
SELECT b.bin::INTEGER AS bin, s.lo + (b.bin - 1) * s.w AS lower, s.lo + b.bin * s.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM range(1, {bins + 1}) AS b(bin) CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
WHERE s.lo IS NOT NULL
"""


DELAY_HISTOGRAM_SQL = histogram_sql(
    "SELECT ARR_DELAY AS v FROM flight_delays WHERE ARR_DELAY > -60 AND ARR_DELAY < 300 AND NOT isnan(ARR_DELAY)")

# DuckDB text of the keyed hash: first 32 bits of MD5(key + salt) over 2^32.
_KEY_SQL = "(record_id::VARCHAR || '-' || strftime(timezone('UTC', report_ts), '%Y-%m-%d %H:%M:%S.%f'))"


def keyed_uniform_sql(salt: str) -> str:
    return f"(('0x' || substr(md5({_KEY_SQL} || '{salt}'), 1, 8))::UBIGINT / 4294967296.0)"


def sampled_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of a reproducible 5% sample of trimmed arrival delays over the sample's own range."""
    trimmed = prepare.trim_outliers(flights(spark, folder), {S.TARGET: (-60, 300)})
    return charts.histogram(prepare.keyed_sample(trimmed, 0.05, 42), S.TARGET, bins=100)


SAMPLED_DELAY_HISTOGRAM_SQL = histogram_sql(
    "SELECT ARR_DELAY AS v FROM flight_delays WHERE ARR_DELAY > -60 AND ARR_DELAY < 300 "
    f"AND NOT isnan(ARR_DELAY) AND {keyed_uniform_sql(':sample:42')} < 0.05")


def departure_arrival_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of trimmed (departure, arrival) delay pairs for a scatter plot."""
    trimmed = prepare.trim_outliers(flights(spark, folder))
    return prepare.keyed_sample(trimmed, 0.01, 42).select(*S.DELIVERY_KEY, "DEP_DELAY", S.TARGET)


_TRIM_SQL = ("ARR_DELAY > -60 AND ARR_DELAY < 300 AND NOT isnan(ARR_DELAY) "
             "AND DEP_DELAY > -30 AND DEP_DELAY < 300")

DEPARTURE_ARRIVAL_PAIRS_SQL = f"""
SELECT record_id, report_ts, DEP_DELAY, ARR_DELAY FROM flight_delays
WHERE {_TRIM_SQL} AND {keyed_uniform_sql(':sample:42')} < 0.01
"""

# ---------------------------------------------------------------- correlations


def weather_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of the eight weather columns with arrival delay, zero-filled and pairwise."""
    return correlate.correlations(flights(spark, folder), S.TARGET, S.WEATHER_COLUMNS)


def _correlation_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        zx = f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0 ELSE {c} END)::DOUBLE"
        zy = "(CASE WHEN ARR_DELAY IS NULL OR isnan(ARR_DELAY) THEN 0 ELSE ARR_DELAY END)"
        both = f"({c} IS NOT NULL AND NOT isnan({c}::DOUBLE) AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY))"
        px = f"(CASE WHEN {both} THEN {c}::DOUBLE END)"
        py = f"(CASE WHEN {both} THEN ARR_DELAY END)"
        for mode, x, y in (("zero", zx, zy), ("pairwise", px, py)):
            parts.append(
                f"SELECT '{c}' AS feature, '{mode}' AS mode, "
                f"covar_samp({x}, {y}) / nullif(stddev_samp({x}) * stddev_samp({y}), 0) AS correlation "
                f"FROM flight_delays")
    return "\nUNION ALL\n".join(parts)


WEATHER_CORRELATIONS_SQL = _correlation_sql(S.WEATHER_COLUMNS)


def turnaround_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of the turnaround difference and the long-turnaround flag with arrival delay."""
    return correlate.correlations(flights(spark, folder), S.TARGET, S.TURNAROUND_CORRELATION_COLUMNS)


TURNAROUND_CORRELATIONS_SQL = _correlation_sql(S.TURNAROUND_CORRELATION_COLUMNS)


def correlation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled weather correlations, most negative first, negatives flagged, failures left out."""
    return correlate.ranked_correlations(weather_correlations(spark, folder), "zero").select(
        "feature", "correlation", "is_negative", "rank")


CORRELATION_RANKING_SQL = f"""
SELECT feature, correlation, correlation < 0 AS is_negative,
       (row_number() OVER (ORDER BY correlation, feature))::INTEGER AS rank
FROM ({WEATHER_CORRELATIONS_SQL}) WHERE mode = 'zero' AND correlation IS NOT NULL
"""

# ---------------------------------------------------------------- profiles


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored column's position, name, type and nullability."""
    return profile.schema_report(flights(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and stored columns of the flight table."""
    return profile.table_shape(flights(spark, folder))


TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS row_count, 58::INTEGER AS column_count FROM flight_delays
"""


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, NaN and missing values of every stored column."""
    return profile.missing_counts(flights(spark, folder))


def _missing_sql() -> str:
    parts = []
    for name, kind in S.FLIGHT_COLUMNS:
        nan = f"count_if(isnan(\"{name}\"))" if kind == "double" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count_if(\"{name}\" IS NULL)::BIGINT AS null_count, "
            f"({nan})::BIGINT AS nan_count, (count_if(\"{name}\" IS NULL) + {nan})::BIGINT AS missing_count "
            f"FROM flight_delays")
    return "\nUNION ALL\n".join(parts)


MISSING_COUNTS_SQL = _missing_sql()


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of 24 numeric columns."""
    return profile.summarize(flights(spark, folder), S.SUMMARY_COLUMNS)


def _summary_sql(cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
        f"stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
        f"FROM flight_delays" for c in cols)


NUMERIC_SUMMARY_SQL = _summary_sql(S.SUMMARY_COLUMNS)


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The same five statistics for the arrival delay alone."""
    return profile.summarize(flights(spark, folder), [S.TARGET])


TARGET_SUMMARY_SQL = _summary_sql([S.TARGET])

# ---------------------------------------------------------------- percentiles and sketches


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of arrival delay per marketing carrier."""
    return quantiles.exact_percentiles(flights(spark, folder), "MKT_CARRIER", S.TARGET)


DELAY_PERCENTILES_SQL = """
WITH v AS (SELECT MKT_CARRIER, CASE WHEN NOT isnan(ARR_DELAY) THEN ARR_DELAY END AS v FROM flight_delays),
c AS (SELECT MKT_CARRIER, v, count(*) AS c FROM v GROUP BY ALL),
r AS (SELECT *, sum(CASE WHEN v IS NOT NULL THEN c ELSE 0 END)
                  OVER (PARTITION BY MKT_CARRIER ORDER BY v NULLS FIRST ROWS UNBOUNDED PRECEDING) AS cum,
                sum(CASE WHEN v IS NOT NULL THEN c ELSE 0 END) OVER (PARTITION BY MKT_CARRIER) AS n
      FROM c)
SELECT MKT_CARRIER,
       min(v) FILTER (WHERE v IS NOT NULL AND cum * 10000 >= 5000 * n) AS p50,
       min(v) FILTER (WHERE v IS NOT NULL AND cum * 10000 >= 9000 * n) AS p90,
       min(v) FILTER (WHERE v IS NOT NULL AND cum * 10000 >= 9900 * n) AS p99,
       max(n)::BIGINT AS n
FROM r GROUP BY MKT_CARRIER
"""


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile per carrier, rank error under 0.0001 n."""
    return quantiles.approx_percentiles(flights(spark, folder), "MKT_CARRIER", S.TARGET)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: exact rows, and HyperLogLog estimates of distinct destinations and records.

    The sketches (2^14 buckets, about 0.8% relative error) keep exact hash lists
    while a group is small, so small origins are counted without bucket
    collisions; each task merges its own rows before the shuffle.
    """
    return flights(spark, folder).groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("DEST", 14)).alias("dest_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(S.RECORD_KEY, 14)).alias("record_count"),
    )

# ---------------------------------------------------------------- row-level steps


def delay_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's arrival-delay band."""
    return flights(spark, folder).select(*S.DELIVERY_KEY, S.TARGET, band_of(S.TARGET).alias("category"))


DELAY_BAND_SQL = f"SELECT record_id, report_ts, ARR_DELAY, {_BAND_SQL} AS category FROM flight_delays"


def weekend_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's weekend flag from the exact stored weekday name."""
    df = flights(spark, folder)
    return prepare.with_model_flags(df).select(*S.DELIVERY_KEY, "day_of_week", "is_weekend")


WEEKEND_FLAG_SQL = """
SELECT record_id, report_ts, day_of_week,
       CASE WHEN day_of_week IN ('Saturday', 'Sunday') THEN 1.0 ELSE 0.0 END::DOUBLE AS is_weekend
FROM flight_delays
"""


def delay_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's binary classification label from the 15-minute arrival flag."""
    df = flights(spark, folder)
    return prepare.with_model_flags(df).select(*S.DELIVERY_KEY, S.DELAY_FLAG, S.LABEL)


DELAY_LABEL_SQL = """
SELECT record_id, report_ts, ARR_DEL15, CASE WHEN ARR_DEL15 >= 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM flight_delays
"""


def known_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose arrival delay is known, all stored columns."""
    return prepare.require_known(flights(spark, folder))


KNOWN_TARGETS_SQL = "SELECT * FROM flight_delays WHERE ARR_DELAY IS NOT NULL"


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling frame of every flight with a known arrival delay."""
    return prepare.select_features(flights(spark, folder))


_FRAME_SELECT = """record_id, report_ts, DEP_DELAY, DEP_DELAY_NEW, CRS_ELAPSED_TIME, DISTANCE, scheduled_Turnarnd,
       max_temp_f, min_temp_f, max_dewpoint_f, min_dewpoint_f, precip_in, avg_wind_speed_kts, snow_in, avg_feel,
       CASE WHEN day_of_week IN ('Saturday', 'Sunday') THEN 1.0 ELSE 0.0 END::DOUBLE AS is_weekend,
       MONTH, DAY_OF_MONTH, MKT_CARRIER, OP_CARRIER, ORIGIN, DEST, FAA_class,
       CASE WHEN ARR_DEL15 >= 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label, ARR_DELAY"""

SELECT_FEATURES_SQL = f"SELECT {_FRAME_SELECT} FROM flight_delays WHERE ARR_DELAY IS NOT NULL"

_COMPLETE_WHERE = " AND ".join(
    [f"{c} IS NOT NULL" for c in S.COMPLETE_CASE_COLUMNS]
    + [f"NOT isnan({c})" for c, k in S.FLIGHT_COLUMNS
       if k == "double" and c in S.COMPLETE_CASE_COLUMNS])

COMPLETE_CASES_SQL = f"SELECT * FROM ({SELECT_FEATURES_SQL}) WHERE {_COMPLETE_WHERE}"


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows with no missing feature or target."""
    return prepare.model_frame(flights(spark, folder))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with arrival delay in (-60, 300) and departure delay in (-30, 300)."""
    return prepare.trim_outliers(flights(spark, folder)).select(*S.DELIVERY_KEY, "DEP_DELAY", S.TARGET)


TRIM_OUTLIERS_SQL = f"SELECT record_id, report_ts, DEP_DELAY, ARR_DELAY FROM flight_delays WHERE {_TRIM_SQL}"


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of flight rows, fixed by each row's own key."""
    return prepare.keyed_sample(flights(spark, folder), 0.01, 42).select(*S.DELIVERY_KEY, "DEP_DELAY", S.TARGET)


SEEDED_SAMPLE_SQL = f"""
SELECT record_id, report_ts, DEP_DELAY, ARR_DELAY FROM flight_delays
WHERE {keyed_uniform_sql(':sample:42')} < 0.01
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Complete modelling rows tagged train (80%) or test by their key hash."""
    framed = prepare.with_split(prepare.model_frame(flights(spark, folder)))
    return framed.select(*S.DELIVERY_KEY, S.LABEL, S.TARGET, "split")


_SPLIT_CASE = f"CASE WHEN {keyed_uniform_sql(':42')} < 0.8 THEN 'train' ELSE 'test' END"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT record_id, report_ts, label, ARR_DELAY, {_SPLIT_CASE} AS split FROM ({COMPLETE_CASES_SQL})
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Complete modelling rows per label value."""
    return prepare.model_frame(flights(spark, folder)).groupBy(S.LABEL).count()


CLASS_BALANCE_SQL = f"SELECT label, count(*)::BIGINT AS count FROM ({COMPLETE_CASES_SQL}) GROUP BY label"


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each preparation stage, from one scan."""
    return prepare.row_funnel(flights(spark, folder))


ROW_FUNNEL_SQL = f"""
SELECT (SELECT count(*) FROM flight_delays)::BIGINT AS rows_loaded,
       (SELECT count(*) FROM flight_delays WHERE ARR_DELAY IS NOT NULL)::BIGINT AS rows_known_target,
       count(*)::BIGINT AS rows_complete,
       count_if(split = 'train')::BIGINT AS rows_train,
       count_if(split = 'test')::BIGINT AS rows_test
FROM ({TRAIN_TEST_SPLIT_SQL})
"""


def nan_safe(sql: str) -> str:
    """Rewrite isnan(x) as a test of x's text form.

    DuckDB folds isnan() to false from Parquet column statistics, which leave
    NaN out; reading the text form makes it look at every value.
    """
    return re.sub(r"isnan\(([^()]*(?:\([^()]*\))?[^()]*)\)",
                  r"(CAST(\1 AS DOUBLE)::VARCHAR IN ('nan', '-nan'))", sql)


for _name in [n for n in list(globals()) if n.endswith("_SQL") and n.isupper()]:
    globals()[_name] = nan_safe(globals()[_name])
