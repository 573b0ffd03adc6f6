"""Feed jobs: parse the landing files, quarantine bad lines, merge corrections
into the flight table, keep the current weather, and audit deliveries.

The jobs that publish a table write it as a new snapshot version under an
output folder (see `tarmac.sources.snapshots`), so readers switch from the
old table to the new one in a single step.  The (spark, folder) forms write
under a fresh folder in the cluster's checkpoint folder and return the
published table read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import versions
from tarmac.operators.joins import small_side
from tarmac.session import run_folder
from tarmac.sources import feed, snapshots
from tarmac.sources.tables import FEED_LINES, WEATHER, flights, read_table

# ---------------------------------------------------------------- jobs with outputs


def ingest_feed(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse feed lines once; publish typed rows to `out_dir/flights` and bad lines
    to `out_dir/quarantine`.  Returns the two published paths."""
    classified = feed.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = snapshots.write_version(feed.valid_rows(classified), f"{out_dir}/flights")
        bad = snapshots.write_version(feed.quarantined(classified), f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return {"flights": good, "quarantine": bad}


def upsert_flights(table: DataFrame, feed_rows: DataFrame, table_dir: str) -> str:
    """Merge feed rows into the flight table and publish the result as a new version."""
    return snapshots.write_version(versions.merge_feed(table, feed_rows), table_dir)


def publish_current_weather(weather: DataFrame, table_dir: str) -> str:
    """Publish the latest revision of every station-day as a new version."""
    return snapshots.write_version(versions.current_weather(weather), table_dir)

# ---------------------------------------------------------------- (spark, folder) queries


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed flight rows of the landing files, with their file and line."""
    out = ingest_feed(_lines(spark, folder), run_folder(spark, "feed-ingest"))
    return spark.read.parquet(out["flights"])


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that fail parsing or validation, with the reason."""
    return feed.quarantined(feed.classify_lines(_lines(spark, folder)))


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: header, blank, valid and quarantined lines and distinct records."""
    return feed.file_audit(feed.classify_lines(_lines(spark, folder)))


def flight_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The flight table with the feed's corrections and new records merged in, published and read back."""
    rows = feed.valid_rows(feed.classify_lines(_lines(spark, folder)))
    path = upsert_flights(flights(spark, folder), rows, run_folder(spark, "flights-current"))
    return spark.read.parquet(path)


def flight_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each flight record with its period of validity, published and read back."""
    rows = feed.valid_rows(feed.classify_lines(_lines(spark, folder)))
    path = snapshots.write_version(versions.history(flights(spark, folder), rows), run_folder(spark, "flight-history"))
    return spark.read.parquet(path)


def record_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose feed version replaces the table's current version, and whether
    the arrival delay changed."""
    table = flights(spark, folder)
    rows = feed.valid_rows(feed.classify_lines(_lines(spark, folder)))
    return versions.corrections(table, versions.merge_feed(table, rows, keep_source=True))


def weather_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest revision of each airport's daily weather, published and read back."""
    weather = read_table(spark, folder, WEATHER)
    path = publish_current_weather(weather, run_folder(spark, "weather-current"))
    return spark.read.parquet(path)


WEATHER_CURRENT_SQL = """
SELECT airport_code, obs_date, max_temp_f, min_temp_f, max_dewpoint_f, min_dewpoint_f, precip_in,
       avg_wind_speed_kts, snow_in, avg_feel, revised_at
FROM (SELECT *, row_number() OVER (PARTITION BY airport_code, obs_date ORDER BY revised_at DESC) AS rn
      FROM airport_weather) WHERE rn = 1
"""


def flight_weather_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with its origin's latest weather for the flight date, and whether it differs
    from the values stored on the flight."""
    f = flights(spark, folder)
    observations = read_table(spark, folder, WEATHER)
    w = versions.current_weather(observations).select(
        F.col("airport_code").alias("_ap"), F.col("obs_date").alias("_day"),
        *[F.col(c).alias(f"_w_{c}") for c in S.WEATHER_COLUMNS], F.lit(True).alias("_matched"))
    side = small_side(w, bounded_by=observations.select("airport_code"))
    joined = f.join(side, (f["ORIGIN"] == F.col("_ap")) & (f["FL_DATE"] == F.col("_day")), "left")
    differs = F.lit(False)
    for c in S.WEATHER_COLUMNS:
        differs = differs | ~F.col(f"_w_{c}").eqNullSafe(F.col(c))
    return joined.select(
        *S.DELIVERY_KEY, "ORIGIN", "FL_DATE",
        *[F.col(f"_w_{c}").alias(c) for c in S.WEATHER_COLUMNS],
        F.when(F.col("_matched"), differs).alias("changed"),
    )


FLIGHT_WEATHER_ENRICHMENT_SQL = f"""
WITH w AS ({WEATHER_CURRENT_SQL})
SELECT f.record_id, f.report_ts, f.ORIGIN, f.FL_DATE,
       {", ".join(f"w.{c}" for c in S.WEATHER_COLUMNS)},
       CASE WHEN w.airport_code IS NOT NULL THEN
         {" OR ".join(f"(w.{c} IS DISTINCT FROM f.{c})" for c in S.WEATHER_COLUMNS)} END AS changed
FROM flight_delays f LEFT JOIN w ON w.airport_code = f.ORIGIN AND w.obs_date = f.FL_DATE
"""


def weather_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: flights, flights with an observation for their date, and flights whose stored
    weather differs from the latest revision, with that share."""
    enriched = flight_weather_enrichment(spark, folder)
    return enriched.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count("changed").alias("matched_count"),
        F.count_if(F.col("changed")).alias("changed_count"),
    ).withColumn("changed_share", F.try_divide(F.col("changed_count"), F.col("matched_count")))


WEATHER_REVISION_IMPACT_SQL = f"""
SELECT ORIGIN, count(*)::BIGINT AS flight_count, count(changed)::BIGINT AS matched_count,
       count_if(changed)::BIGINT AS changed_count,
       count_if(changed) / nullif(count(changed), 0) AS changed_share
FROM ({FLIGHT_WEATHER_ENRICHMENT_SQL}) GROUP BY ORIGIN
"""


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered and corrected records, and late deliveries, in the delivered table."""
    return versions.delivery_profile(flights(spark, folder))


DELIVERY_DUPLICATES_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT record_id, report_ts FROM flight_delays))::BIGINT AS delivery_count,
       count(DISTINCT record_id)::BIGINT AS record_count,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT record_id, report_ts FROM flight_delays)))::BIGINT
         AS repeated_rows,
       (SELECT count(*) FROM (SELECT record_id FROM flight_delays GROUP BY record_id
                              HAVING count(DISTINCT report_ts) >= 2))::BIGINT AS corrected_records,
       count_if(report_ts > (FL_DATE + 8)::TIMESTAMP AT TIME ZONE 'UTC')::BIGINT AS late_rows
FROM flight_delays
"""


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketing carrier and flight month, rows delivered more than seven days late."""
    return versions.late_deliveries(flights(spark, folder))


LATE_DELIVERY_REPORT_SQL = """
SELECT MKT_CARRIER, month(FL_DATE)::INTEGER AS flight_month, count(*)::BIGINT AS row_count,
       count_if(report_ts >= (FL_DATE + 8)::TIMESTAMP AT TIME ZONE 'UTC')::BIGINT AS late_rows,
       count_if(report_ts >= (FL_DATE + 8)::TIMESTAMP AT TIME ZONE 'UTC') / count(*) AS late_share
FROM flight_delays GROUP BY ALL
"""
