"""Batch ingest jobs: the cleaned airport dimension and the moving fixes of recorded tracks.

Each job reads the raw tables from ``tables_dir``, writes its result tables to
new paths (under the cluster's shared folder unless an output folder is
given) and returns the written table read back, so callers see exactly what
was stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import schemas, session
from aerolog.operators import airports as ap
from aerolog.operators import tracks as tr
from aerolog.operators import uploads as up
from aerolog.operators.joins import broadcast_if_small
from aerolog.sources import reports, sinks, tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return session.fresh_table_path(spark, name)


def clean_airport_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport dimension with tidy names and elevation in metres (not written)."""
    return ap.clean_airports(tables.airports_table(spark, tables_dir))


def airports_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned airport dimension and return it.

    One row per airport: names trimmed and stripped of a stray trailing '",',
    the continent code "NA" kept as North America, elevation converted to
    metres; nulls in ICAO code, country or elevation stay null.
    """
    path = _out(spark, out_dir, "airports")
    sinks.write_table(clean_airport_dimension(spark, tables_dir), path)
    return sinks.read_back(spark, path)


def readable_moving_fixes(raw_fixes: DataFrame, catalog: DataFrame,
                          min_speed: int = 30) -> tuple[DataFrame, DataFrame]:
    """Split catalogued fixes into (moving fixes, quarantine), each without repeats.

    For readers that want only the fixes: their speed filter is pushed into
    the Parquet scan and the deduplication shuffle sees moving fixes only.
    The writer uses :func:`aerolog.operators.tracks.routed_fixes`, which
    produces both tables from one scan.
    """
    listed = tr.in_catalog(raw_fixes, broadcast_if_small(catalog))
    parsed = tr.split_position(listed)
    fixes = tr.distinct_fixes(
        tr.moving_fixes(parsed.filter("position_ok"), min_speed)).select(*tr.FIX_COLUMNS)
    quarantine = (tr.routed_fixes(raw_fixes, catalog, min_speed)
                  .filter(F.col(tr.DESTINATION_COLUMN) == tr.QUARANTINE_TABLE)
                  .select(*tr.QUARANTINE_COLUMNS))
    return fixes, quarantine


def _destination(spark: SparkSession, root: str, table: str, columns: list[str],
                 schema) -> DataFrame:
    path = f"{root.rstrip('/')}/{tr.DESTINATION_COLUMN}={table}"
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException as err:
        # A destination that received no rows has no folder.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise


def fix_table(spark: SparkSession, root: str) -> DataFrame:
    """The moving-fix table written by :func:`track_fixes_ingest` under ``root``."""
    return _destination(spark, root, tr.FIX_TABLE, tr.FIX_COLUMNS, schemas.FIXES_OUT)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by :func:`track_fixes_ingest` under ``root``."""
    return _destination(spark, root, tr.QUARANTINE_TABLE, tr.QUARANTINE_COLUMNS,
                        schemas.QUARANTINE_OUT)


def track_fixes_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       min_speed: int = 30) -> DataFrame:
    """Write the moving-fix table and its quarantine; return the fix table.

    Fixes of files listed in the track catalog (CSV files only) are parsed
    into latitude and longitude; fixes below ``min_speed`` (or without a
    speed) are dropped and repeated rows count once. Rows whose position
    cannot be read go to the quarantine whatever their speed.

    Both tables come from one scan, one shuffle and one write: the output
    folder (``out_dir/fix_ingest``) is partitioned by destination, so
    ``table=fixes`` is the fix table and ``table=quarantine`` the
    quarantine. Rows are sorted by file and time inside each task, which
    keeps the Parquet statistics tight for later scans by track.
    """
    raw = tables.track_fixes_table(spark, tables_dir)
    catalog = tr.csv_catalog(tables.track_files_table(spark, tables_dir))
    root = _out(spark, out_dir, "fix_ingest")
    routed = tr.routed_fixes(raw, catalog, min_speed)
    sinks.write_table(routed, root, partition_by=[tr.DESTINATION_COLUMN],
                      sort_within=[tr.DESTINATION_COLUMN, "path", "epoch_s"])
    return fix_table(spark, root)


def track_fixes_refresh(spark: SparkSession, tables_dir: str, root: str | None = None,
                        min_speed: int = 30) -> DataFrame:
    """Bring the moving fixes under ``root`` up to date with the track listing; return them.

    Fixes are read only for files that are new or have another size or modification time
    than when they were last read. Those of files no longer listed vanish. A run that stops
    early leaves the table as it was, and the next one reads the same files again.
    """
    root = root or session.fresh_table_path(spark, "track-fixes")
    raw = tables.track_fixes_table(spark, tables_dir)
    listed = tables.track_files_table(spark, tables_dir).filter(F.col("path").endswith(".csv"))
    state = F.concat_ws(" ", "size_bytes", F.unix_micros("modified_at"))
    reports.update_rows(
        listed.select(F.col("path").alias("key"), state.alias("digest")),
        lambda changed: readable_moving_fixes(raw, changed.withColumnRenamed("key", "path"), min_speed)[0],
        root, "path")
    return reports.read_report(spark, root, "path").select(*tr.FIX_COLUMNS)


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The unreadable lines that :func:`track_uploads_ingest` kept under ``root``."""
    return _destination(spark, root, tr.QUARANTINE_TABLE, up.UPLOAD_QUARANTINE_COLUMNS,
                        schemas.UPLOAD_QUARANTINE_OUT)


def track_uploads_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         min_speed: int = 30) -> DataFrame:
    """Write the moving fixes of newly uploaded track files and return them.

    Files are parsed line by line. Every line that cannot be read, such as one broken off
    during the upload, goes to the quarantine once, with its text and line number, whatever
    its speed. Fixes and quarantine are the destinations ``table=fixes`` and
    ``table=quarantine`` of ``out_dir/upload_ingest``, from one scan without a shuffle.
    """
    root = _out(spark, out_dir, "upload_ingest")
    routed = up.routed_lines(tables.track_uploads_table(spark, tables_dir), min_speed)
    sinks.write_table(routed, root, partition_by=[tr.DESTINATION_COLUMN],
                      sort_within=[tr.DESTINATION_COLUMN, "path", "epoch_s"])
    return fix_table(spark, root)


# Reference SQL (DuckDB dialect, tables as views under their own names) for the
# ingest results; the tests compare the jobs with them.

AIRPORT_DIMENSION_SQL = r"""
SELECT iata, icao,
       regexp_replace(trim(name), '\s*",$', '') AS name,
       continent, country, lat, lon,
       elevation_ft * 0.3048e0 AS elevation_m
FROM airports
"""

MOVING_FIXES_SQL = r"""
WITH listed AS (
    SELECT * FROM track_fixes
    WHERE path IN (SELECT path FROM track_files WHERE ends_with(path, '.csv'))
), parsed AS (
    SELECT *,
           CASE WHEN len(string_split(position, ',')) = 2
                THEN TRY_CAST(trim(split_part(position, ',', 1)) AS DOUBLE) END AS lat,
           CASE WHEN len(string_split(position, ',')) = 2
                THEN TRY_CAST(trim(split_part(position, ',', 2)) AS DOUBLE) END AS lon
    FROM listed
)
SELECT DISTINCT path, epoch_s, utc, callsign, lat, lon, altitude, speed, direction
FROM parsed
WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  AND speed >= 30
"""

UPLOADED_FIXES_SQL = r"""
WITH numbered AS (
    SELECT path, unnest(string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10))) AS line,
           generate_subscripts(string_split(content, chr(10)), 1) AS line_no
    FROM track_uploads
    WHERE ends_with(path, '.csv')
), fields AS (
    SELECT path, line_no, regexp_extract(
               line, '^(\d+),(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ),([^,"]*),"([-+.\d]+),([-+.\d]+)",(-?\d*),(-?\d*),(-?\d*)$',
               ['epoch_s', 'utc', 'callsign', 'lat', 'lon', 'altitude', 'speed', 'direction']) AS f
    FROM numbered
), fixes AS (
    SELECT path, CAST(f.epoch_s AS BIGINT) AS epoch_s, CAST(f.utc AS TIMESTAMPTZ) AS utc, f.callsign AS callsign,
           CAST(f.lat AS DOUBLE) AS lat, CAST(f.lon AS DOUBLE) AS lon,
           TRY_CAST(f.altitude AS INTEGER) AS altitude, TRY_CAST(f.speed AS INTEGER) AS speed,
           TRY_CAST(f.direction AS INTEGER) AS direction
    FROM fields
    WHERE f.epoch_s <> ''
    QUALIFY row_number() OVER (PARTITION BY path, f.epoch_s ORDER BY line_no) = 1
)
SELECT * FROM fixes WHERE speed >= 30
"""
