"""Schemas and readers of the input tables.

Inputs are Parquet tables in one folder: ``web_sessions`` (tracker export,
one row per delivered session record), ``session_feed`` (raw JSON drop lines)
and ``funnel_pages`` (the page dimension). Readers pick columns by name so the
Parquet scan only reads what a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_FIELDS = (
    "session_id", "user_id", "page", "device", "duration_sec",
    "clicked_cta", "converted", "ts", "country",
)

RAW_SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("clicked_cta", T.BooleanType()),
    T.StructField("converted", T.BooleanType()),
    T.StructField("ts", T.StringType()),
    T.StructField("country", T.StringType()),
])

WEB_SESSIONS_SCHEMA = T.StructType([
    *RAW_SESSIONS_SCHEMA.fields,
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

RAW_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.IntegerType()),
    T.StructField("page", T.StringType()),
    T.StructField("funnel_step", T.IntegerType()),
    T.StructField("step_name", T.StringType()),
])

CLEAN_SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("clicked_cta", T.BooleanType()),
    T.StructField("converted", T.BooleanType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_suspicious", T.BooleanType()),
    T.StructField("_loaded_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracker export: nine session fields plus batch_id and received_at."""
    return spark.read.parquet(table_path(data_dir, "web_sessions"))


def read_raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze sessions from the tracker export: the nine typed session columns, every row."""
    return conform(read_web_sessions(spark, data_dir), RAW_SESSIONS_SCHEMA)


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze pages: the page dimension with its four typed columns, every row."""
    return conform(spark.read.parquet(table_path(data_dir, "funnel_pages")), RAW_PAGES_SCHEMA)


def read_session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON drop lines: line_no, batch_id, file_name and the raw line."""
    return spark.read.parquet(table_path(data_dir, "session_feed"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order, name and cast columns to a fixed schema in one projection."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
