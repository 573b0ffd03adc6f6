"""Streaming sources: folders where files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac import schema as S

FEED_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
])


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """New files of a folder and the folders in it as a stream, at most `files_per_batch` per micro-batch, oldest first."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True).load(path))


def flight_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Flight deliveries arriving as Parquet files with the flight table's schema."""
    return file_stream(spark, path, S.FLIGHT_SCHEMA, files_per_batch)


def feed_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landing files arriving as (file_name, line_no, line) tables, one file per landing file."""
    return file_stream(spark, path, FEED_LINE_SCHEMA, files_per_batch)
