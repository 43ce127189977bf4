"""Readers for the Parquet tables: airports, flight_log, track_files, track_fixes, track_uploads.

Each reader takes the folder that holds the tables and returns a DataFrame
with the declared schema, so Spark prunes columns and pushes filters into the
Parquet scan for whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import schemas


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def airports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport dimension as stored (names not yet cleaned, elevation in feet)."""
    return _read(spark, tables_dir, "airports", schemas.AIRPORTS)


def flight_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per physical line of every traveller's log file."""
    return _read(spark, tables_dir, "flight_log", schemas.FLIGHT_LOG)


def track_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the files found in the track folders."""
    return _read(spark, tables_dir, "track_files", schemas.TRACK_FILES)


def track_fixes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of a track CSV, with the file it came from."""
    return _read(spark, tables_dir, "track_fixes", schemas.TRACK_FIXES)


def track_uploads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw file waiting in the upload folders, with its whole text."""
    return _read(spark, tables_dir, "track_uploads", schemas.TRACK_UPLOADS)
