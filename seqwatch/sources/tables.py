"""Parquet table readers.

Every reader takes the folder that holds the tables as an argument, so the
same job runs on any copy of the data (a local sample or a cluster bucket).
Only the columns a query selects are read: Spark prunes the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def swipe_history(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot of the swipe table (one row per badge swipe)."""
    return read_table(spark, base, "swipe_history")


def change_log(spark: SparkSession, base: str) -> DataFrame:
    """Raw change-log messages: log_offset, kafka_partition, kafka_ts, value."""
    return read_table(spark, base, "change_log")


def doors(spark: SparkSession, base: str) -> DataFrame:
    """Door table: door_id, door_name, site_code, is_perimeter, created_at."""
    return read_table(spark, base, "doors")


def events(spark: SparkSession, base: str) -> DataFrame:
    """Generic event table: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, base, "events")
