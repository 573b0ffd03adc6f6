"""The descriptive run over the flight table as one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.session import run_folder

#: The reports that are gathered, each with the columns that tell its rows apart.
GATHERED = {
    reports.table_shape: (), reports.missing_counts: ("column_name",), reports.numeric_summary: ("column_name",),
    reports.target_summary: ("column_name",), reports.delay_band_counts: ("category",), reports.delay_by_weekday: ("day_of_week",),
    reports.delay_by_month: ("MONTH",), reports.delay_by_carrier: ("MKT_CARRIER",), reports.top_delayed_origins: ("ORIGIN",),
    reports.cause_means: (), reports.weather_correlations: ("feature", "mode"), reports.turnaround_means: (),
    reports.turnaround_correlations: ("feature", "mode"),
}
#: The tables behind charts, each written by itself.
WRITTEN = (reports.schema_report, reports.delay_histogram, reports.weekday_alerts, reports.monthly_trend,
           reports.cause_ranking, reports.correlation_ranking, reports.departure_arrival_pairs)


def as_measures(df: DataFrame, report: str, keys: tuple[str, ...]) -> DataFrame:
    """(report, item, measure, value): one row for each value of a report that isn't one of its keys."""
    def text(key: str) -> Column:
        return F.col(key).cast("string")

    item = F.lit("") if not keys else text(keys[0]) if len(keys) == 1 else F.concat_ws(":", *map(text, keys))
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in keys]
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.explode(F.array(*values)).alias("m")).select("report", "item", "m.*")


def write_overview(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write all reports as one table of measures, and each chart table, under `out_dir`; returns their folders."""
    gathered = None
    for report, keys in GATHERED.items():
        rows = as_measures(report(spark, folder), report.__name__, keys)
        gathered = rows if gathered is None else gathered.union(rows)
    tables = {"measures": gathered, **{r.__name__: r(spark, folder) for r in WRITTEN}}
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}


def delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole descriptive run: all reports as one table, with the chart tables written beside it."""
    return spark.read.parquet(write_overview(spark, folder, run_folder(spark, "delay-report"))["measures"])
