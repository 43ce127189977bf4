"""Readers for the raw text files behind the tables.

- The airport file: space-delimited, quoted names, a header line.
- Traveller logs: one space-delimited file per traveller, with a header line,
  ``NA`` for missing values and occasional blank lines. Line order matters
  (it orders same-day flights); lines are numbered across file splits, so a
  log of any length is read by many tasks.
- Track folders: one CSV of fixes per flight in ``<uploader>/trip<key>/``.

Each reader returns the same columns as the matching table reader in
:mod:`aerolog.sources.tables`, so every job runs on either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog import schemas
from aerolog.operators.joins import broadcast_if_small

# Log files of the current set anywhere below the root: "<prefix>_<name>_2.dat",
# as a file name or as a folder holding the file's parts (also "key=<name>").
LOG_FILE_PATTERN = r"(?:^|[/=])([^/_=]+_[^/_=]+_2\.dat)(?:/|$)"


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airport file as the raw airport table (names and elevation not yet cleaned).

    The literal continent code "NA" stays a value: no null marker is set. A
    name written as ``"Name",`` (a stray comma after the closing quote) is
    read as a quoted name followed by the stray ``",`` that the airport
    cleaning removes, so its columns stay aligned.
    """
    raw = (spark.read.schema(schemas.AIRPORTS)
           .option("sep", " ").option("header", True).option("quote", '"')
           .option("escape", "\\").option("mode", "PERMISSIVE")
           .csv(path))
    return raw.withColumn("name", F.regexp_replace("name", r'^"(.*",)$', "$1"))


def number_lines(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Add ``line_no`` (1-based) to the rows of a line-by-line text read.

    ``lines`` must come straight from ``spark.read.text`` (before any
    shuffle), with the grouping column ``key`` naming the logical file. Big
    files are split over tasks like any text input; no file is read whole.
    Within one split the reader returns lines in order and
    ``monotonically_increasing_id`` numbers them consecutively, so a line's
    number is the count of lines in the file's earlier splits (a running sum
    over the small table of splits) plus its offset in its own split. The
    parts of a logical file are ordered by their file path, then by offset.
    """
    tagged = lines.select("*", F.col("_metadata.file_path").alias("_part"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_id"))
    split_keys = [key, "_part", "_block"]
    splits = (tagged.groupBy(*split_keys)
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = (Window.partitionBy(key).orderBy("_part", "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per split: counted before it is broadcast, so the lines are
    # never shuffled to meet it (counting rereads the text, which costs less
    # than shuffling every line).
    return (tagged.join(broadcast_if_small(splits.drop("_n")), split_keys)
            .withColumn("line_no", (F.col("_before") + F.col("_id") - F.col("_first") + 1)
                        .cast("int"))
            .drop("_part", "_block", "_id", "_first", "_before"))


def read_flight_logs(spark: SparkSession, root: str,
                     pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Every log file under ``root`` whose path matches ``pattern``, one row per line.

    ``file_name`` is the matched part of the path and ``line_no`` the line
    number in the file (the header is line 1). Blank lines keep a row with
    every data column null, like the table. Lines are numbered by
    :func:`number_lines`, so a long log is read by many tasks.
    """
    text = spark.read.option("recursiveFileLookup", True).text(root)
    lines = (text.select(F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
                         .alias("file_name"), F.col("value").alias("line"))
             .filter(F.col("file_name") != ""))
    numbered = number_lines(lines)
    row_schema = T.StructType([f for f in schemas.FLIGHT_LOG.fields
                               if f.name not in ("file_name", "line_no")])
    parsed = (numbered.filter(F.col("line_no") > 1)
              .select("file_name", "line_no",
                      F.when(F.trim("line") != "",
                             F.from_csv("line", _ddl(row_schema),
                                        {"sep": " ", "nullValue": "NA",
                                         "dateFormat": "yyyy-MM-dd"}))
                      .alias("r")))
    return parsed.select("file_name", "line_no", *[F.col(f"r.{f.name}").alias(f.name)
                                                  for f in row_schema.fields])


def relative_path(spark: SparkSession, root: str) -> Column:
    """Path below ``root`` of the file that a row comes from.

    ``root`` may be relative or leave out the file system, such as an HDFS path without
    its scheme; Spark reports every file's full address.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(system.makeQualified(folder).toUri().getPath().rstrip("/")) + 2
    # The address is encoded, but a plus sign in it stands for itself.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), start, 1_000_000)


def list_track_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: relative path, size and modification time.

    Only file metadata is read, never the contents.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return listing.select(relative_path(spark, root).alias("path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))


def read_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every track CSV below ``root`` as the raw fix table, with each row's relative path."""
    fixes = (spark.read.schema(schemas.TRACK_FILE_CSV)
             .option("header", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").option("timestampFormat",
                                                      "yyyy-MM-dd'T'HH:mm:ssX")
             .csv(root))
    return fixes.select(relative_path(spark, root).alias("path"),
                        *[f.name for f in schemas.TRACK_FILE_CSV.fields])


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its relative path and whole text, as the upload table."""
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    return files.select(relative_path(spark, root).alias("path"), F.col("value").alias("content"))
