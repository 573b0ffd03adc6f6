"""Record versions: exact repeats, corrections and merges by key.

A flight record may be delivered several times: exact re-deliveries share
(record_id, report_ts); corrections carry a later report_ts.  Picking the
current version is a top-1 per key.  Spark plans `row_number() ... = 1` with a
partial group limit before the shuffle, so each task sends at most one row
per key, and keys (record ids) are near-unique, so no task receives a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import at_or_after_days


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in the given order."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_flights(flights: DataFrame) -> DataFrame:
    """One row per record id: the version with the latest report_ts."""
    return first_per_key(flights, [S.RECORD_KEY], [F.desc(S.DELIVERY_TS)])


def _feed_first() -> list[Column]:
    """Of rows with the same report_ts a feed row comes first, then the later file and line."""
    return [F.desc("from_feed"), F.desc_nulls_last("file_name"), F.desc_nulls_last("line_no")]


def _with_feed(table: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Table and feed rows together, with where each came from."""
    cols = S.FLIGHT_COLUMN_NAMES
    return (
        table.select(*cols, F.lit(False).alias("from_feed"),
                     F.lit(None).cast("string").alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no"))
        .unionByName(feed_rows.select(*cols, F.lit(True).alias("from_feed"), "file_name", "line_no"))
    )


def newest_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """Per record id the feed row that `merge_feed` would keep of these."""
    order = [F.desc(S.DELIVERY_TS), F.desc_nulls_last("file_name"), F.desc_nulls_last("line_no")]
    return first_per_key(feed_rows, [S.RECORD_KEY], order)


def merge_feed(table: DataFrame, feed_rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """Per record id keep the latest report_ts across the table and the feed.

    On a tie a feed row beats a table row, and a later (file_name, line_no)
    beats an earlier one.  Running it again on its own result with the same
    feed changes nothing.  With `keep_source`, `from_feed` tells where the
    kept version came from.
    """
    cols = S.FLIGHT_COLUMN_NAMES
    kept = first_per_key(_with_feed(table, feed_rows), [S.RECORD_KEY], [F.desc(S.DELIVERY_TS), *_feed_first()])
    return kept.select(*cols, "from_feed") if keep_source else kept.select(*cols)


def history(table: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every version of every record with `version_no`, from 1, and `valid_to`, when the next version was reported.

    A version is valid from its report_ts up to, not including, `valid_to`; the
    last one's is NULL.  Exact repeats are one version, and ties go as in `merge_feed`.
    """
    rows = _with_feed(table, feed_rows).repartition(S.RECORD_KEY)
    record = Window.partitionBy(S.RECORD_KEY).orderBy(S.DELIVERY_TS)
    return first_per_key(rows, S.DELIVERY_KEY, _feed_first()).select(
        *S.FLIGHT_COLUMN_NAMES, F.row_number().over(record).alias("version_no"), F.lead(S.DELIVERY_TS).over(record).alias("valid_to"))


def corrections(table: DataFrame, merged_with_source: DataFrame) -> DataFrame:
    """Records whose merged version came from the feed and that the table already held,
    with the old and new report_ts and arrival delay."""
    old = current_flights(table).select(
        S.RECORD_KEY, F.col(S.DELIVERY_TS).alias("old_report_ts"), F.col(S.TARGET).alias("old_arr_delay"))
    new = merged_with_source.filter(F.col("from_feed")).select(
        S.RECORD_KEY, F.col(S.DELIVERY_TS).alias("new_report_ts"), F.col(S.TARGET).alias("new_arr_delay"))
    out = new.join(old, S.RECORD_KEY, "inner")
    return out.select(
        S.RECORD_KEY, "old_report_ts", "new_report_ts", "old_arr_delay", "new_arr_delay",
        (~F.col("old_arr_delay").eqNullSafe(F.col("new_arr_delay"))).alias("arr_changed"),
    )


def current_weather(weather: DataFrame) -> DataFrame:
    """One row per (airport_code, obs_date): the latest revision."""
    return first_per_key(weather, S.WEATHER_KEY, [F.desc("revised_at")]).select(*S.WEATHER_TABLE_COLUMNS)


def delivery_profile(flights: DataFrame, late_after_days: int = 8) -> DataFrame:
    """Rows, distinct deliveries, distinct records, repeated rows, corrected records and late rows.

    Rows are first combined per delivery on every task, so copies of a
    re-delivered record collapse before any shuffle, however many there are;
    only then are deliveries grouped per record.
    """
    late = F.unix_micros(F.col(S.DELIVERY_TS)) > (
        (F.unix_date("FL_DATE").cast("bigint") + late_after_days) * F.lit(86_400_000_000))
    per_delivery = flights.groupBy(S.RECORD_KEY, S.DELIVERY_TS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"))
    per_record = per_delivery.groupBy(S.RECORD_KEY).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("deliveries"), F.sum("late").alias("late"))
    return per_record.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("delivery_count"),
        F.count(F.lit(1)).alias("record_count"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("deliveries"), F.lit(0)))
        .cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("deliveries") >= 2).alias("corrected_records"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def late_deliveries(flights: DataFrame, days: int = 8) -> DataFrame:
    """Per marketing carrier and month of FL_DATE: rows, rows delivered at or after
    FL_DATE + `days` at midnight UTC, and their share."""
    late = at_or_after_days(S.DELIVERY_TS, "FL_DATE", days)
    out = flights.groupBy("MKT_CARRIER", F.month("FL_DATE").alias("flight_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("row_count"))
