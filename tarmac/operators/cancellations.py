"""What cancelled flights cost their passengers: the wait for the carrier's next flight on the route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.columns import known
from tarmac.operators.joins import lookup
from tarmac.operators.timeline import DAY_MINUTES, clock_minute
from tarmac.operators.versions import current_flights
from tarmac.session import cut_lineage

ROUTE = ["MKT_CARRIER", "ORIGIN", "DEST"]


def next_flights(flights: DataFrame) -> DataFrame:
    """Per cancelled record (no DEP_DELAY_NEW), the carrier's next flight on its route, and how much later that leaves and lands.

    The next flight is the first to leave at or after the cancelled one's
    scheduled departure; ties go to the earlier landing, then the smaller record
    id.  It is looked for among the flights of the same day, then in the first
    flight of each later day, so a busy route is spread over its days.
    """
    rows = current_flights(flights.select(*S.DELIVERY_KEY, *ROUTE, "DEP_DELAY_NEW", "Scheduled_DEP_EST", "Scheduled_ARR_EST",
                                          "Actual_DEP_dt_EST", "Actual_ARR_dt_EST"))
    times = rows.select(S.RECORD_KEY, *ROUTE, F.col("DEP_DELAY_NEW").isNull().alias("cancelled"),
                        clock_minute("Scheduled_DEP_EST").alias("planned"), clock_minute("Scheduled_ARR_EST").alias("due"),
                        clock_minute("Actual_DEP_dt_EST").alias("leaves"), clock_minute("Actual_ARR_dt_EST").alias("lands"))
    flight = F.when(~F.col("cancelled") & F.col("leaves").isNotNull() & F.col("lands").isNotNull(), F.struct("leaves", "lands", S.RECORD_KEY))
    minute = F.when(F.col("cancelled"), F.col("planned")).otherwise(F.col("leaves"))
    events = (times.select(S.RECORD_KEY, *ROUTE, "cancelled", "due", flight.alias("flight"), minute.alias("minute"))
              .where("cancelled or flight is not null").withColumn("day", F.floor(F.col("minute") / DAY_MINUTES)))
    events = cut_lineage(events)

    from_then_on = Window.partitionBy(*ROUTE, "day").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy(*ROUTE).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (events.where("day is not null").groupBy(*ROUTE, "day").agg(F.min("flight").alias("first"))
            .select(*ROUTE, "day", F.min("first").over(later_days).alias("later")))
    found = events.withColumn("today", F.min("flight").over(from_then_on)).where("cancelled").join(days, [*ROUTE, "day"], "left")
    return found.withColumn("next", F.coalesce("today", "later")).select(
        S.RECORD_KEY, *ROUTE, F.col(f"next.{S.RECORD_KEY}").alias("next_record_id"),
        (F.col("next.leaves") - F.col("minute")).alias("wait_minutes"), (F.col("next.lands") - F.col("due")).alias("passenger_delay"))


def delays_with_cancellations(flights: DataFrame) -> DataFrame:
    """Per marketing carrier, the mean arrival delay of its current flight records without and with its cancelled ones.

    A cancelled flight counts with the delay its passengers have on the next
    flight; those without a next flight are only in `cancelled_count`.
    """
    delay = F.when(known(S.TARGET), F.col(S.TARGET))
    flown = (current_flights(flights.select(*S.DELIVERY_KEY, "MKT_CARRIER", S.TARGET)).groupBy("MKT_CARRIER")
             .agg(F.count(delay).alias("flight_count"), F.sum(delay).alias("delay")))
    missed = next_flights(flights).groupBy("MKT_CARRIER").agg(
        F.count(F.lit(1)).alias("cancelled_count"), F.count("passenger_delay").alias("rebooked_count"), F.sum("passenger_delay").alias("wait"))
    return lookup(flown, missed, "MKT_CARRIER").fillna(0, ["cancelled_count", "rebooked_count", "wait"]).select(
        "MKT_CARRIER", "flight_count", "cancelled_count", "rebooked_count", F.try_divide("delay", "flight_count").alias("avg_arr_delay"),
        F.try_divide(F.coalesce("delay", F.lit(0)) + F.col("wait"), F.col("flight_count") + F.col("rebooked_count")).alias("avg_passenger_delay"))
