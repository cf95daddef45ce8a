"""Loading the landed tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seiscope.schema import FEED_PAGE_SCHEMA, INDEX_SCHEMA, MESSAGE_SCHEMA, SAVED_SEARCH_SCHEMA, STOP_WORD_SCHEMA
from seiscope.session import use_utc
from seiscope.sources.tables import read_parquet


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table, one row per id."""
    use_utc(spark)
    return read_parquet(spark, data_dir, "quake_index", INDEX_SCHEMA)


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event topic as delivered, one row per record copy."""
    use_utc(spark)
    return read_parquet(spark, data_dir, "quake_messages", MESSAGE_SCHEMA)


def load_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed responses, one row per request."""
    use_utc(spark)
    return read_parquet(spark, data_dir, "feed_pages", FEED_PAGE_SCHEMA)


def load_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_parquet(spark, data_dir, "saved_searches", SAVED_SEARCH_SCHEMA)


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "stop_words", STOP_WORD_SCHEMA)
