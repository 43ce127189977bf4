"""Gapless numbers inside groups of any size, and placing numbered rows by a plan of runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_numbers(rows: DataFrame, key: str) -> DataFrame:
    """key, task, size and the ``first`` number of each task's rows inside each key."""
    before = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(key, "task").agg(F.count("*").alias("size")).withColumn(
        "first", F.coalesce(F.sum("size").over(before), F.lit(0)))


def number_within(rows: DataFrame, key: str) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... inside each value of ``key`` (never null).

    ``rows`` comes from :func:`aerolog.llm.store.settle_rows`. Rows are
    numbered per key and writing task, and the tasks' counts give each part
    its first number, so a key with a third of all rows is never in one task.
    """
    rows = rows.withColumn("task", F.shiftright("row", 33))
    starts = first_numbers(rows, key).drop("size")
    inside = F.row_number().over(Window.partitionBy(key, "task").orderBy("row")) - 1
    return (rows.withColumn("rank", inside).join(starts, [key, "task"])
            .withColumn("rank", F.col("rank") + F.col("first")).drop("task", "first", "row"))


class Runs:
    """Where numbered rows go: row ``first + i`` of ``key`` goes to place ``place + i * step``.

    ``extra`` is one more value for all rows of a run, such as an offset.
    """

    def __init__(self, runs: list[tuple[int, int, int, int, int]]) -> None:
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self.starts = (self.runs[:, 0] << 44) + self.runs[:, 1]

    def lookup(self, keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place and the extra value of each (key, rank)."""
        chosen = self.runs[np.searchsorted(self.starts, (keys << 44) + ranks, "right") - 1]
        return chosen[:, 2] + (ranks - chosen[:, 1]) * chosen[:, 3], chosen[:, 4]
