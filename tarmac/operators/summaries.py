"""Small monthly summaries that merge into longer periods, so that old flights need not be read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import known
from tarmac.operators.quantiles import DEFAULT_NAMES, DEFAULT_QUANTILES

#: Size of the quantile sketch (rank error below 0.5 %) and, as a power of two, of the route sketch (about 1 %).
QUANTILE_SIZE = 800
ROUTE_BITS = 14


def store_months(flights: DataFrame, path: str) -> None:
    """Add a summary for each carrier and month of `flights` to those stored at `path`.

    When a month gains rows, pass all rows of that month alone: its new summaries
    take the place of the old ones, and other months stay as they are.  Nothing
    stored is deleted, so readers are never disturbed.
    """
    delay = F.when(known(S.TARGET), F.col(S.TARGET).cast("double"))
    (flights.groupBy("MKT_CARRIER", F.trunc("FL_DATE", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flight_count"), F.count(delay).alias("known_count"),
        F.hll_sketch_agg(F.concat_ws("\n", "ORIGIN", "DEST"), ROUTE_BITS).alias("routes"),
        F.kll_sketch_agg_double(delay, QUANTILE_SIZE).alias("delays"))
     .withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path))


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Counts, routes and delay percentiles per carrier, quarter ('2025-Q1') and year ('2025'), from the stored summaries alone."""
    newest = F.max("stored_at").over(Window.partitionBy("month"))
    months = spark.read.parquet(path).withColumn("newest", newest).where("stored_at = newest")
    year = F.year("month").cast("string")
    periods = F.explode(F.array(year, F.concat(year, F.lit("-Q"), F.quarter("month"))))
    merged = months.withColumn("period", periods).groupBy("MKT_CARRIER", "period").agg(
        F.sum("flight_count").alias("flight_count"), F.sum("known_count").alias("known_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_count"), F.kll_merge_agg_double("delays").alias("delays"))
    return merged.select("MKT_CARRIER", "period", "flight_count", "known_count", "route_count", *[
        F.when(F.col("known_count") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(q))).alias(name)
        for q, name in zip(DEFAULT_QUANTILES, DEFAULT_NAMES)])
