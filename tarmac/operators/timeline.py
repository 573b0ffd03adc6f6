"""What was known, scheduled or going wrong around a flight's date and time.

Each operator first works out which days or minutes a row matters to, adds up the
rows of each day or minute, and only then looks around a flight.  A busy airport
thus sends one partial sum per task and minute, and no flight meets another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import known
from tarmac.operators.joins import lookup
from tarmac.operators.versions import current_flights
from tarmac.session import cut_lineage

DAY_MICROS = 86_400_000_000
DAY_MINUTES = 1440


def prior_delays(flights: DataFrame, days: int = 7) -> DataFrame:
    """Each flight's delivery with the delay record of its origin and of its carrier, as known before its flight date.

    On a date, the known version of a record is the latest one reported before
    that date began (UTC).  It counts if its flight left 1 to `days` days earlier
    and its arrival delay is known.  What is reported later changes nothing.
    """
    def utc_day(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int")

    record = Window.partitionBy(S.RECORD_KEY).orderBy(S.DELIVERY_TS)
    versions = (flights.select(*S.DELIVERY_KEY, "FL_DATE", "ORIGIN", "MKT_CARRIER", S.TARGET, S.DELAY_FLAG).repartition(S.RECORD_KEY)
                .dropDuplicates(S.DELIVERY_KEY).withColumn("next_ts", F.lead(S.DELIVERY_TS).over(record)))
    # A version is the known one from the day after its report to the day of the next report.
    flown = F.unix_date("FL_DATE")
    first, last = flown + 1, flown + days
    versions = (versions.where(known(S.TARGET)).withColumn("first", F.greatest(first, utc_day(S.DELIVERY_TS) + 1))
                .withColumn("last", F.least(last, F.coalesce(utc_day("next_ts"), last))).where("first <= last"))
    groups = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in ("ORIGIN", "MKT_CARRIER")])
    sums = (versions.select(F.explode(F.sequence("first", "last")).alias("day"), groups.alias("groups"), S.TARGET,
                            F.coalesce(F.col(S.DELAY_FLAG) >= 1, F.lit(False)).alias("late"))
            .select("day", F.explode("groups").alias("group"), S.TARGET, "late").groupBy("group.kind", "group.name", "day")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(S.TARGET).alias("avg_delay"), F.avg(F.col("late").cast("double")).alias("late_share")))
    sums = cut_lineage(sums)

    out = flights.select(*S.DELIVERY_KEY, "FL_DATE", "ORIGIN", "MKT_CARRIER")
    for column, prefix in (("ORIGIN", "origin"), ("MKT_CARRIER", "carrier")):
        side = sums.where(F.col("kind") == column).select(
            F.col("name").alias(column), F.date_from_unix_date("day").alias("FL_DATE"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("flights", "avg_delay", "late_share")])
        out = lookup(out, side, [column, "FL_DATE"])
    names = [f"{p}_{c}" for p in ("origin", "carrier") for c in ("flights", "avg_delay", "late_share")]
    return out.fillna(0, ["origin_flights", "carrier_flights"]).select(*S.DELIVERY_KEY, "FL_DATE", "ORIGIN", "MKT_CARRIER", *names)


def clock_minute(text: str) -> Column:
    """Minutes since 1970 of a 'yyyy-MM-dd HH:mm' text, as written, whatever the time zone; other texts give NULL."""
    c = F.col(text)
    day = F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    return F.unix_date(day).cast("long") * DAY_MINUTES + F.substring(c, 12, 2).try_cast("int") * 60 + F.substring(c, 15, 2).try_cast("int")


def congestion(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Per current flight record, the departures and arrivals scheduled at its origin in the minutes before and after it leaves.

    A flight's own minute belongs to the time before for arrivals and departures
    alike only from one minute earlier on; after counts up to `minutes` later.
    """
    rows = current_flights(flights.select(*S.DELIVERY_KEY, "ORIGIN", "DEST", "Scheduled_DEP", "Scheduled_ARR_Local"))
    rows = cut_lineage(rows.withColumn("leaves", clock_minute("Scheduled_DEP")).withColumn("lands", clock_minute("Scheduled_ARR_Local")))
    events = F.explode(F.array(F.struct(F.col("ORIGIN").alias("airport"), F.col("leaves").alias("minute"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
                               F.struct(F.col("DEST").alias("airport"), F.col("lands").alias("minute"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))))
    per_minute = (rows.select(events.alias("e")).select("e.*").where("minute is not null").groupBy("airport", "minute")
                  .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))

    # An airport's days are counted apart; minutes near midnight are also sent to the day next to them.
    def day(minute: Column) -> Column:
        return F.floor(minute / DAY_MINUTES)

    near = F.array_distinct(F.array(day(F.col("minute") - minutes), day(F.col("minute") + minutes)))
    timeline = Window.partitionBy("airport", "day").orderBy("minute")
    before, after = timeline.rangeBetween(-minutes, -1), timeline.rangeBetween(1, minutes)
    counts = [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{n}") for c in ("departures", "arrivals") for n, w in (("before", before), ("after", after))]
    around = (per_minute.withColumn("day", F.explode(near)).select("airport", "minute", "day", *counts)
              .where(F.col("day") == day(F.col("minute"))).select(F.col("airport").alias("ORIGIN"), F.col("minute").alias("leaves"),
                                                                 "departures_before", "departures_after", "arrivals_before", "arrivals_after"))
    return rows.join(around, ["ORIGIN", "leaves"], "left").select(
        S.RECORD_KEY, "ORIGIN", "Scheduled_DEP", "departures_before", "departures_after", "arrivals_before", "arrivals_after")


def late_spells(flights: DataFrame, above: float = 10) -> DataFrame:
    """Per origin, the longest runs of consecutive dates whose mean known arrival delay is above so many minutes."""
    delay = F.when(known(S.TARGET), F.col(S.TARGET))
    days = flights.groupBy("ORIGIN", "FL_DATE").agg(F.sum(delay).alias("delay"), F.count(delay).alias("known"), F.count(F.lit(1)).alias("rows"))
    bad = days.where(F.col("delay") > above * F.col("known"))
    run = F.unix_date("FL_DATE") - F.row_number().over(Window.partitionBy("ORIGIN").orderBy("FL_DATE"))
    return bad.withColumn("run", run).groupBy("ORIGIN", "run").agg(
        F.min("FL_DATE").alias("first_day"), F.max("FL_DATE").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("rows").alias("flight_count"), (F.sum("delay") / F.sum("known")).alias("avg_arr_delay")).drop("run")
