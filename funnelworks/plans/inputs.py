"""Shared input wiring of the jobs: bronze, silver and clean pages from a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES, Rules
from funnelworks.operators.joins import with_step
from funnelworks.operators.silver import clean_pages, clean_sessions, content
from funnelworks.sources.tables import read_raw_pages, read_raw_sessions, read_web_sessions


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_sessions(spark, data_dir)


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracker export with its delivery columns."""
    return read_web_sessions(spark, data_dir)


def last_receipt(spark: SparkSession, data_dir: str) -> int:
    """The latest time of receipt in the export, in microseconds since 1970; 0 if it is empty."""
    return export(spark, data_dir).agg(F.coalesce(F.max(F.unix_micros("received_at")), F.lit(0))).first()[0]


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pages(read_raw_pages(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
           loaded_at: _dt.datetime | None = None) -> DataFrame:
    return clean_sessions(read_raw_sessions(spark, data_dir), rules, loaded_at)


def silver_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return content(silver(spark, data_dir))


def stepped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with their funnel step (largest step of the clean pages with their path)."""
    return with_step(silver(spark, data_dir), pages(spark, data_dir))
