"""Tables that are brought up to date key by key, such as reports by traveller.

A table's folder holds

- ``rows/run=<id>``: the rows that one run wrote, of the keys that had changed;
- ``current/commit=<n>``: for every key the run whose rows count, and a digest of them.

A run first writes the changed keys' rows to a new folder and then, as its last
step, the next commit. Readers take the last complete commit. A run that stops early
therefore leaves the table as it was, and nothing written before is touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.session import fresh_table_path
from aerolog.sources import sinks


def _commits(spark: SparkSession, root: str, file: str = "") -> list[int]:
    """Numbers of the commits, or of those that have ``file``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/current/commit=*{file}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(str(found.getPath()).split("commit=")[-1].split("/")[0])
            for found in system.globStatus(path) or ()]


def _current(spark: SparkSession, root: str) -> DataFrame | None:
    # Spark adds this file when all others of a write are in place.
    complete = _commits(spark, root, "/_SUCCESS")
    return spark.read.parquet(f"{root}/current/commit={max(complete)}") if complete else None


def _commit(current: DataFrame, root: str) -> None:
    number = max(_commits(current.sparkSession, root), default=0) + 1
    current.write.mode("errorifexists").parquet(f"{root}/current/commit={number}")


def _digests(report: DataFrame, key: str) -> DataFrame:
    """The key and, for each value, a digest of its rows in any order."""
    row = F.xxhash64(*sorted(report.columns))
    # Equal rows cancel each other out in the first part, but not in the others.
    return report.groupBy(F.col(key).alias("key")).agg(F.concat_ws(
        "-", F.bit_xor(row), F.sum(F.shiftright(row, 32)), F.count("*")).alias("digest"))


def update_rows(digests: DataFrame, rows_of: Callable[[DataFrame], DataFrame], root: str, key: str) -> int:
    """Replace the rows of the keys whose digest is new; returns how many these are.

    ``digests`` has ``key`` and ``digest`` of everything that should be there; what is
    missing vanishes. ``rows_of`` gets the changed keys as a stored table with the column
    ``key`` and gives their rows, in which the column ``key`` names is the key.
    """
    spark, root = digests.sparkSession, root.rstrip("/")
    known = _current(spark, root)
    first = known is None
    if first:
        known = spark.createDataFrame([], digests.schema.add("run", "string"))
    same = digests["key"].eqNullSafe(known["key"]) & (digests["digest"] == known["digest"])
    run = f"r{uuid.uuid4().hex}"
    path = fresh_table_path(spark, "report-state")
    sinks.write_table(digests.join(known, same, "left").select(
        digests["key"], digests["digest"], F.coalesce(known["run"], F.lit(run)).alias("run")), path)
    state = sinks.read_back(spark, path)
    changed = state.filter(F.col("run") == run)
    count = changed.count()
    if count or first:
        sinks.write_table(rows_of(changed.select("key")), f"{root}/rows/run={run}", sort_within=[key])
    if count or first or state.count() < known.count():
        _commit(state, root)
    return count


def update_report(report: DataFrame, root: str, key: str = "person") -> int:
    """Bring the report under ``root`` up to date; returns how many travellers were written.

    ``report`` holds all rows as they should be and is read twice. Rows without a key count
    as one more traveller. Values that change from run to run, such as unrounded sums,
    make a traveller count as changed.
    """
    def rows_of(changed: DataFrame) -> DataFrame:
        return report.join(changed, report[key].eqNullSafe(changed["key"]), "left_semi")

    return update_rows(_digests(report, key), rows_of, root, key)


def read_report(spark: SparkSession, root: str, key: str = "person") -> DataFrame:
    """The report's rows as of the last complete run."""
    root = root.rstrip("/")
    current = _current(spark, root)
    if current is None:
        raise FileNotFoundError(f"no complete report under {root}")
    runs = [f"{root}/rows/run={r['run']}" for r in current.select("run").distinct().collect()]
    rows = spark.read.option("basePath", f"{root}/rows").parquet(*(runs or [f"{root}/rows"]))
    counts = rows[key].eqNullSafe(current["key"]) & (rows["run"] == current["run"])
    return rows.join(current, counts, "left_semi").drop("run")
