"""Readers for the raw input tables and their mapping onto the staging schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import from_epoch_millis


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table (``<source_dir>/<name>.parquet``) with its declared schema.

    The schema is given, never inferred; Parquet column pruning and filter pushdown still
    apply to every query built on top.
    """
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def listen_log_as_staging(listen_log: DataFrame) -> DataFrame:
    """Map typed activity-log rows onto the staging_events columns.

    Epoch milliseconds become a zone-free timestamp; names follow the staging table.
    The mapping is a projection, so filters on it still reach the Parquet scan.
    """
    return listen_log.select(
        F.col("artist"), F.col("auth"), F.col("first_name"), F.col("gender"),
        F.col("item_in_session").alias("iteminSession"), F.col("last_name"),
        F.col("length"), F.col("level"), F.col("location"), F.col("method"), F.col("page"),
        F.col("registration"), F.col("session_id"), F.col("song"), F.col("status"),
        from_epoch_millis("ts").alias("ts"), F.col("user_agent"), F.col("user_id"),
        F.col("source_file"),
    )


def song_records_as_staging(song_records: DataFrame) -> DataFrame:
    """Order song records as the staging_songs columns."""
    return song_records.select(*schemas.STAGING_SONGS.columns)


def staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return listen_log_as_staging(read_source(spark, source_dir, "listen_log"))


def staged_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_records_as_staging(read_source(spark, source_dir, "song_records"))
