"""Reading the stored tables.

Every table is one Parquet dataset named after it under a folder.  Reads are
lazy, so the columns and filters a query uses reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac import schema as S

FLIGHTS = "flight_delays"
FEED_LINES = "feed_lines"
AIRPORTS = "airports"
CARRIERS = "carriers"
WEATHER = "airport_weather"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLIGHTS)


# Timestamps in CSV keep microseconds and name their offset, so they read back
# as the same instant in any session time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Doubled quotes stand for one quote, fields may hold line breaks and outer spaces,
# "" is the empty text and nothing at all is NULL.
CSV_OPTIONS = {"header": True, "timestampFormat": CSV_TIMESTAMP_FORMAT, "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader makes of a field with nothing in it before it turns it into NULL; no text may read like this.
_NOTHING = "\x00NULL\x00"


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text column holds a line break."""
    texts = [F.contains(F.col(f.name), F.lit("\n")) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return bool(texts) and not df.where(F.greatest(*texts, F.lit(False))).isEmpty()


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files.  Many tasks share a large file if told that no field
    holds a line break; else each file is one task's, since only a whole file tells
    which line breaks end a row.  With a schema nothing is inferred, and a value that
    doesn't fit its column's type ends the job with a message that names the line;
    without one, types are inferred only when asked, since inference is an extra pass."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks, nullValue=_NOTHING, emptyValue="", mode="FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that `read_csv` reads back unchanged, replacing `path`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_flight_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headed flight CSV files read against the fixed flight schema."""
    return read_csv(spark, path, schema=S.FLIGHT_SCHEMA, line_breaks=line_breaks)
