"""Column names, types and constants of the on-time flight table.

The flight table is one wide, denormalised row per delivered flight record:
a feed record id, 56 on-time columns in their source order and types, and the
delivery timestamp.  Everything else in the package works on column names
passed in, with these lists as the defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 stored columns of the flight table, in stored order, as (name, Spark type).
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("record_id", "bigint"),
    ("MONTH", "int"),
    ("DAY_OF_MONTH", "int"),
    ("FL_DATE", "date"),
    ("MKT_CARRIER", "string"),
    ("OP_CARRIER", "string"),
    ("ORIGIN", "string"),
    ("DEST", "string"),
    ("DEP_DELAY", "int"),
    ("DEP_DELAY_NEW", "double"),
    ("DEP_DEL15", "double"),
    ("ARR_DELAY", "double"),
    ("ARR_DELAY_NEW", "double"),
    ("ARR_DEL15", "double"),
    ("CRS_ELAPSED_TIME", "double"),
    ("ACTUAL_ELAPSED_TIME", "double"),
    ("AIR_TIME", "double"),
    ("DISTANCE", "int"),
    ("CARRIER_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("NAS_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"),
    ("CRS_DEP_1hrpre", "string"),
    ("CRS_DEP_1hrpost", "string"),
    ("DEP_1hrpre_num", "int"),
    ("DEP_1hrpost_num", "int"),
    ("Arr_1hrpre_num", "int"),
    ("Arr_1hrpost_num", "int"),
    ("max_temp_f", "int"),
    ("min_temp_f", "int"),
    ("max_dewpoint_f", "double"),
    ("min_dewpoint_f", "double"),
    ("precip_in", "double"),
    ("avg_wind_speed_kts", "double"),
    ("snow_in", "double"),
    ("avg_feel", "double"),
    ("FAA_class", "string"),
    ("scheduled_Turnarnd", "double"),
    ("Actual_Turnarnd", "double"),
    ("Diff_in_turnarnd", "double"),
    ("longTurnaround", "int"),
    ("Scheduled_DEP", "string"),
    ("Scheduled_ARR_Ori", "string"),
    ("Actual_ARR_dt_Ori", "string"),
    ("Scheduled_DEP_EST", "string"),
    ("Actual_DEP_dt_EST", "string"),
    ("Scheduled_ARR_EST", "string"),
    ("Actual_ARR_dt_EST", "string"),
    ("Scheduled_ARR_Local", "string"),
    ("Actual_ARR_dt_Local", "string"),
    ("late_airjet_when_turnaround_within_180", "int"),
    ("affected_turnaround_lessthan120", "int"),
    ("affected_turnaround_lessthan90", "int"),
    ("affected_turnaround_lessthan60", "int"),
    ("affected_turnaround_lessthan45", "int"),
    ("day_of_week", "string"),
    ("report_ts", "timestamp"),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]

SPARK_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
}

FLIGHT_SCHEMA: T.StructType = T.StructType(
    [T.StructField(name, SPARK_TYPES[kind], True) for name, kind in FLIGHT_COLUMNS]
)

RECORD_KEY = "record_id"
DELIVERY_TS = "report_ts"
DELIVERY_KEY = [RECORD_KEY, DELIVERY_TS]

TARGET = "ARR_DELAY"
DELAY_FLAG = "ARR_DEL15"
LABEL = "label"

# Columns profiled by the numeric summary, in report order.
SUMMARY_COLUMNS = [
    "DEP_DELAY", "DEP_DELAY_NEW", "ARR_DELAY", "ARR_DELAY_NEW",
    "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY", "max_temp_f", "min_temp_f",
    "max_dewpoint_f", "min_dewpoint_f", "precip_in",
    "avg_wind_speed_kts", "snow_in", "avg_feel",
    "scheduled_Turnarnd", "Actual_Turnarnd", "Diff_in_turnarnd",
]

# Delay-cause minutes, recorded only for late flights.
CAUSE_COLUMNS = [
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

# The origin's daily weather, as attached to each flight.
WEATHER_COLUMNS = [
    "max_temp_f", "min_temp_f", "max_dewpoint_f", "min_dewpoint_f",
    "precip_in", "avg_wind_speed_kts", "snow_in", "avg_feel",
]

TURNAROUND_CORRELATION_COLUMNS = ["Diff_in_turnarnd", "longTurnaround"]

# Model inputs: numeric features in vector order, then the category columns
# whose indexes fill the last slots.
NUMERIC_FEATURES = [
    "DEP_DELAY", "DEP_DELAY_NEW", "CRS_ELAPSED_TIME", "DISTANCE",
    "scheduled_Turnarnd",
    "max_temp_f", "min_temp_f", "max_dewpoint_f", "min_dewpoint_f",
    "precip_in", "avg_wind_speed_kts", "snow_in", "avg_feel",
    "is_weekend",
    "MONTH", "DAY_OF_MONTH",
]
CATEGORY_FEATURES = ["MKT_CARRIER", "OP_CARRIER", "ORIGIN", "DEST", "FAA_class"]
CATEGORY_INDEXES = [f"{c}_idx" for c in CATEGORY_FEATURES]
FEATURE_SLOTS = NUMERIC_FEATURES + CATEGORY_INDEXES

# Columns of the modelling frame: keys, raw features, derived flags and both targets.
MODEL_FRAME_COLUMNS = DELIVERY_KEY + NUMERIC_FEATURES + CATEGORY_FEATURES + [LABEL, TARGET]
# The 23 columns that must all be present for a row to be modelled.
COMPLETE_CASE_COLUMNS = NUMERIC_FEATURES + CATEGORY_FEATURES + [LABEL, TARGET]

# Delay bands of the arrival delay, in minutes.
BAND_EARLY = "Early"
BAND_ON_TIME = "On-time (0-15 min)"
BAND_MINOR = "Minor delay (15-60 min)"
BAND_MAJOR = "Major delay (>60 min)"

WEEKEND_DAYS = ("Saturday", "Sunday")

# Three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Export columns of the two prediction jobs.
CLASS_EXPORT_COLUMNS = ["MONTH", "DAY_OF_MONTH", "MKT_CARRIER", "ORIGIN", "DEST",
                        "DEP_DELAY", LABEL, "prediction"]
DELAY_EXPORT_COLUMNS = ["MONTH", "DAY_OF_MONTH", "MKT_CARRIER", "ORIGIN", "DEST",
                        "DEP_DELAY", TARGET, "prediction"]

WEATHER_KEY = ["airport_code", "obs_date"]
WEATHER_TABLE_COLUMNS = WEATHER_KEY + WEATHER_COLUMNS + ["revised_at"]
