"""Writers for result tables.

Writers never overwrite: each call writes to a path that must not exist yet
(``errorifexists``), so no earlier output can be removed by mistake. Callers
choose fresh paths, for example with :func:`aerolog.session.fresh_table_path`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at a new ``path``.

    ``sort_within`` sorts each task's rows before writing, which tightens the
    per-file min/max statistics that later scans use to skip row groups.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``df`` at a new ``path`` so that rows with near keys lie in the same file.

    Tasks take ranges of the keys, so each file covers a narrow range. A reader that
    filters by the leading keys skips all other files by their statistics. A key with
    many rows spreads over neighbouring files.
    """
    write_table(df.repartitionByRange(*keys), path, sort_within=keys)


def write_reports(tables: Mapping[str, DataFrame], root: str,
                  by_person: bool = False) -> dict[str, str]:
    """Write each report table under ``root/<name>``; returns the paths written.

    With ``by_person`` the tables are partitioned by traveller, so one
    person's report reads only that person's folder. For many travellers
    leave it off: rows are then sorted by person inside each file instead,
    which keeps the file count independent of the number of travellers.
    """
    written = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if by_person and "person" in df.columns:
            write_table(df, path, partition_by=["person"])
        elif "person" in df.columns:
            write_table(df, path, sort_within=["person"])
        else:
            write_table(df, path)
        written[name] = path
    return written


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)
