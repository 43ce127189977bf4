"""Continuous ingest of track fixes as files arrive.

The stream reads new Parquet files of raw fixes, keeps the fixes of
catalogued CSV tracks, and appends moving fixes with a readable position to
the fix table and unreadable ones to the quarantine. As in the batch ingest,
both live in one table partitioned by destination (``table=fixes``,
``table=quarantine``) and, below that, by the fix's UTC month; each
micro-batch is one append. The fix table, once all input has arrived,
equals the batch ingest of the same input.

Exactly-once without unbounded state:

- Progress (which files each micro-batch read) lives in the query's
  checkpoint folder, so a restart resumes after the last committed batch.
- Each micro-batch appends only rows whose key (destination, path,
  epoch_s) is not yet stored. A batch replayed after a crash therefore adds
  nothing twice, and a repeat arriving in a later batch is dropped.
- Each batch reads back only stored files of its months whose fixes overlap
  its own time span, so a live stream reads its latest files however much is
  stored. The months of a batch are bounded by the calendar, so only that
  small list reaches the driver.
- Fixes that come before their track file is listed wait in a table of their
  own. An index names the files that wait in each arrival; once a file's
  fixes are taken over, that is noted, and they are not read again.
- Before writing, rows are range-partitioned by (destination, month, path):
  each task writes a few large files, and a busy month is still split over
  tasks. This is the only shuffle of the fixes, except for tracks of which an
  earlier batch stored a part: only their fixes are compared with stored ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolog import schemas
from aerolog.operators import tracks as tr
from aerolog.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

PARTITION_COLUMN = "fix_month"

# Files of one micro-batch at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 64

QUARANTINE_COLUMNS = tr.QUARANTINE_COLUMNS

# Stored columns of the stream's table, then its two partition columns.
STORED_SCHEMA = T.StructType(
    list(schemas.FIXES_OUT.fields)
    + [T.StructField("position", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField(tr.DESTINATION_COLUMN, T.StringType()),
       T.StructField(PARTITION_COLUMN, T.StringType())])


# Fixes that wait for the listing of their file, and the files among them by arrival.
WAITING_SCHEMA = T.StructType([*schemas.TRACK_FIXES.fields, T.StructField("arrival", T.StringType())])
WAITING_FILE_SCHEMA = T.StructType([T.StructField("arrival", T.StringType()),
                                    T.StructField("path", T.StringType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where the stream keeps its table and its progress."""

    table: str
    checkpoint: str

    @property
    def waiting(self) -> str:
        """Raw fixes that came before their file was listed."""
        return f"{self.table}_waiting"

    @property
    def waiting_files(self) -> str:
        """The files whose fixes came early, by arrival."""
        return f"{self.table}_waiting_files"

    @property
    def taken_files(self) -> str:
        """Those of the waiting files whose fixes have been taken over."""
        return f"{self.table}_taken_files"

    @property
    def fixes(self) -> str:
        """The fix table: the ``fixes`` destination of the stream's table."""
        return f"{self.table}/{tr.DESTINATION_COLUMN}={tr.FIX_TABLE}"

    @property
    def quarantine(self) -> str:
        """The quarantine: the ``quarantine`` destination of the stream's table."""
        return f"{self.table}/{tr.DESTINATION_COLUMN}={tr.QUARANTINE_TABLE}"


def _read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        # Before the first append (or for a destination never written) the
        # folder does not exist yet.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_rows(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame | None:
    """The tagged rows whose (destination, path, epoch_s) is not stored under ``path``, each once.

    They are arranged for writing; None if ``rows`` is empty. ``rows`` is read several times.
    """
    # From the seconds alone, so that the session's time zone has no part in it.
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int"))
    rows = rows.withColumn(PARTITION_COLUMN, F.date_format(day, "yyyy-MM"))
    spans = rows.groupBy(PARTITION_COLUMN).agg(F.min("epoch_s"), F.max("epoch_s")).collect()
    if not spans:
        return None
    # A fix without a time equals no stored one.
    dated = [s for s in spans if s[1] is not None]
    stored = _read_stored(spark, path, STORED_SCHEMA)
    if stored is not None and dated:
        months, starts, ends = zip(*dated, strict=True)
        rows = _without_stored(rows, stored.filter(
            F.col(PARTITION_COLUMN).isin(*months) & F.col("epoch_s").between(min(starts), max(ends))))
    # Copies of a fix lie in the same range, so removing them needs no shuffle of its own.
    return (rows.repartitionByRange(tr.DESTINATION_COLUMN, PARTITION_COLUMN, "path").dropDuplicates()
            .sortWithinPartitions(tr.DESTINATION_COLUMN, PARTITION_COLUMN, "path", "epoch_s"))


def _without_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without those that ``stored`` has.

    Most tracks arrive in one batch. Only fixes of tracks that are stored in part are
    compared, so the others, and what is stored of other tracks, are not shuffled.
    """
    begun = stored.select("path").distinct().join(rows.select("path").distinct(), "path")
    count = begun.count()
    if not count:
        return rows
    if count <= DEFAULT_BROADCAST_ROWS:
        begun = F.broadcast(begun)
    keys = [tr.DESTINATION_COLUMN, "path", "epoch_s"]
    known = stored.select(*keys).join(begun, "path", "left_semi")
    return rows.join(begun, "path", "left_anti").unionByName(
        rows.join(begun, "path", "left_semi").join(known, keys, "left_anti"))


def process_batch(spark: SparkSession, batch: DataFrame, catalog: DataFrame,
                  paths: StreamPaths, min_speed: int = 30) -> None:
    """Ingest one micro-batch of raw fixes into the fix table and the quarantine.

    ``catalog`` is the track-file listing; only its CSV files count. Fixes of
    CSV files that are not listed yet wait until a later batch finds them
    listed. Safe to run again with the same input: rows already stored are skipped.
    """
    listed = tr.csv_catalog(catalog)
    _ingest(spark, batch, listed, paths, min_speed)
    retry_unlisted(spark, catalog, paths, min_speed)
    early = batch.filter(F.col("path").endswith(".csv")).join(broadcast_if_small(listed), "path", "left_anti")
    if early.isEmpty():
        return
    arrival = uuid.uuid4().hex
    early.withColumn("arrival", F.lit(arrival)).write.mode("append").partitionBy("arrival").parquet(
        paths.waiting)
    # Written last: fixes of an arrival that broke off are not in the index, and come again.
    written = _read_stored(spark, paths.waiting, WAITING_SCHEMA).filter(F.col("arrival") == arrival)
    written.select("arrival", "path").distinct().write.mode("append").parquet(paths.waiting_files)


def waiting_files(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """(arrival, path) of the files whose fixes still wait for their listing."""
    waiting = _read_stored(spark, paths.waiting_files, WAITING_FILE_SCHEMA)
    taken = _read_stored(spark, paths.taken_files, WAITING_FILE_SCHEMA)
    if waiting is None or taken is None:
        return waiting
    return waiting.join(taken, ["arrival", "path"], "left_anti")


def retry_unlisted(spark: SparkSession, catalog: DataFrame, paths: StreamPaths,
                   min_speed: int = 30) -> None:
    """Take over the waiting fixes whose file is listed by now.

    That they are taken over is noted last; a run stopped before then takes them
    over again, which adds nothing twice.
    """
    waiting = waiting_files(spark, paths)
    if waiting is None:
        return
    listed = tr.csv_catalog(catalog)
    ready = waiting.join(listed, "path", "left_semi").select("arrival", "path").persist()
    try:
        if not ready.isEmpty():
            fixes = _read_stored(spark, paths.waiting, WAITING_SCHEMA).join(
                ready, ["arrival", "path"], "left_semi").drop("arrival")
            _ingest(spark, fixes, listed, paths, min_speed)
            ready.write.mode("append").parquet(paths.taken_files)
    finally:
        ready.unpersist()


def _ingest(spark: SparkSession, batch: DataFrame, listed: DataFrame, paths: StreamPaths,
            min_speed: int) -> None:
    tagged = tr.tagged_fixes(batch, listed, min_speed).persist()
    try:
        rows = new_rows(spark, tagged, paths.table)
        if rows is not None:
            (rows.write.mode("append").partitionBy(tr.DESTINATION_COLUMN, PARTITION_COLUMN)
             .option("compression", "zstd").parquet(paths.table))
    finally:
        tagged.unpersist()


def start_track_fix_stream(spark: SparkSession, source: str, catalog: Callable[[], DataFrame],
                           paths: StreamPaths, min_speed: int = 30,
                           max_files_per_trigger: int = FILES_PER_BATCH,
                           available_now: bool = True,
                           file_glob: str | None = None) -> StreamingQuery:
    """Start the ingest stream over raw fix files in the folder ``source``.

    ``file_glob`` restricts the files read (for example to one table's file
    in a folder that holds several tables).

    ``catalog`` reads the listing of the track files whose fixes count (paths
    ending in ``.csv``); it is called for every micro-batch. With
    ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up files as they arrive.
    """
    reader = spark.readStream.schema(schemas.TRACK_FIXES).option(
        "maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.parquet(source)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        process_batch(spark, batch, catalog(), paths, min_speed)

    writer = (raw.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def _read_destination(spark: SparkSession, path: str, columns: list[str],
                      empty: T.StructType) -> DataFrame:
    schema = T.StructType([f for f in STORED_SCHEMA.fields
                           if f.name != tr.DESTINATION_COLUMN])
    stored = _read_stored(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], empty)
    return stored.select(*columns)


def read_fix_table(spark: SparkSession, path: str) -> DataFrame:
    """The fix table written by the stream (``StreamPaths.fixes``), without partition columns."""
    return _read_destination(spark, path, tr.FIX_COLUMNS, schemas.FIXES_OUT)


def read_quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by the stream (``StreamPaths.quarantine``)."""
    return _read_destination(spark, path, QUARANTINE_COLUMNS, schemas.QUARANTINE_OUT)
