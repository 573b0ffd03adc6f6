"""Consistency rules of the on-time schema, counted in one pass.

Each rule is a boolean column; one aggregate counts the rows breaking each,
and the single result row is turned into one row per rule.  Reference-table
membership comes from joins against the distinct codes, broadcast once their
size is proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.joins import small_side


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _known_codes(df: DataFrame, col: str, alias: str) -> DataFrame:
    return small_side(df.select(F.col(col).alias(alias)).distinct().withColumn(f"{alias}_known", F.lit(True)))


def quality_rules(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per rule with the number of rows that break it; every rule appears."""
    arr, dep = F.col(S.TARGET), F.col("DEP_DELAY")
    expected_flag = F.when(arr >= 15, F.lit(1.0)).otherwise(F.lit(0.0))
    rules: dict[str, Column] = {
        "arr_flag": arr.isNotNull() & _differs(F.col(S.DELAY_FLAG), expected_flag),
        "dep_floor": F.col("DEP_DELAY_NEW").isNotNull()
        & _differs(F.col("DEP_DELAY_NEW"), F.greatest(dep, F.lit(0)).cast("double")),
        "arr_floor": arr.isNotNull() & _differs(F.col("ARR_DELAY_NEW"), F.greatest(arr, F.lit(0.0))),
        "date_parts": F.col("MONTH").isNull() | F.col("DAY_OF_MONTH").isNull()
        | (F.col("MONTH") != F.month("FL_DATE")) | (F.col("DAY_OF_MONTH") != F.dayofmonth("FL_DATE")),
        "weekday": F.col("day_of_week").isNull()
        | _differs(F.col("day_of_week"), F.date_format("FL_DATE", "EEEE")),
        "elapsed": F.col("CRS_ELAPSED_TIME").isNull() | ~(F.col("CRS_ELAPSED_TIME") > 0),
        "same_airport": F.col("ORIGIN") == F.col("DEST"),
        "unknown_airport": F.col("_o_known").isNull() | F.col("_d_known").isNull(),
        "unknown_carrier": F.col("_c_known").isNull(),
    }
    joined = (
        flights.join(_known_codes(airports, "airport_code", "_o"), F.col("ORIGIN") == F.col("_o"), "left")
        .join(_known_codes(airports, "airport_code", "_d"), F.col("DEST") == F.col("_d"), "left")
        .join(_known_codes(carriers, "carrier_code", "_c"), F.col("MKT_CARRIER") == F.col("_c"), "left")
    )
    wide = joined.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in rules.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("failing_rows")) for name in rules])))
