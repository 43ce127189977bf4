"""Run the continuous track-fix ingest over a folder of tables until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog import session
from aerolog.sources import tables
from aerolog.streaming.track_stream import (FILES_PER_BATCH, StreamPaths, read_fix_table,
                                            retry_unlisted, start_track_fix_stream)


def stream_paths(spark: SparkSession, out_dir: str | None = None) -> StreamPaths:
    """Table and checkpoint locations: under ``out_dir`` or a fresh shared folder.

    The table holds the fix table and the quarantine as its two destinations.
    """
    root = out_dir.rstrip("/") if out_dir else session.fresh_table_path(spark, "fix-stream")
    return StreamPaths(table=f"{root}/fix_ingest", checkpoint=f"{root}/_checkpoint")


def fix_source(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """Folder to stream raw fixes from, and the file-name filter inside it.

    A table written by Spark is a folder of part files: the stream watches
    that folder, and new parts arriving in it are new input. A table kept as
    one file is found in the tables folder by name (``track_fixes*.parquet``,
    so further files named that way are new input too). Only the one path's
    status is looked up, through the cluster's file system.
    """
    table = f"{tables_dir.rstrip('/')}/track_fixes.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return table, None
    return tables_dir, "track_fixes*.parquet"


def track_fixes_stream_ingest(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None,
                              max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the raw fix table into the fix table and return the fix table.

    The raw fixes are read as a file stream (see :func:`fix_source`); every
    file present is processed (an ``availableNow`` trigger) and the query
    stops. Running it again with the same ``out_dir`` resumes from the
    checkpoint and adds only new input.
    """
    paths = stream_paths(spark, out_dir)

    def catalog() -> DataFrame:
        return tables.track_files_table(spark, tables_dir)

    source, glob = fix_source(spark, tables_dir)
    query = start_track_fix_stream(spark, source, catalog, paths,
                                   max_files_per_trigger=max_files_per_trigger,
                                   file_glob=glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    retry_unlisted(spark, catalog(), paths)
    return read_fix_table(spark, paths.fixes)
