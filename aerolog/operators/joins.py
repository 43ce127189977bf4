"""Joins that broadcast a side only behind a check of its size.

Only stored tables and their projections are counted, which Parquet answers from
its file footers. A frame that is derived from logs or fixes is either written first
(airport-pair geometry) or joined plainly; adaptive execution then measures it
when its shuffle completes and broadcasts it only below
``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be shipped to every executor.
# A few million narrow rows stay well inside executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Parts that the rows of one key are split into where a side is too large to broadcast.
SPLITS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df``, a stored table or a projection of one, for broadcast if it has few rows."""
    return broadcast_if_fits(df, df, max_rows)


def broadcast_if_fits(df: DataFrame, sized_by: DataFrame,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when ``sized_by`` (a stored frame with the same rows) is small.

    Used when ``df`` adds computed columns to a stored table, e.g. each
    airport's distance from home, so the check counts the table itself.
    """
    return F.broadcast(df) if sized_by.count() <= max_rows else df


def left_join_stored(rows: DataFrame, stored: DataFrame, on: list[str],
                     max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join a stored table with unique keys, whose keys may be very frequent in ``rows``.

    A small table is broadcast. A larger one is repeated ``SPLITS`` times, so that
    the rows of one key are spread over as many parts.
    """
    if stored.count() <= max_rows:
        return rows.join(F.broadcast(stored), on, "left")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPLITS))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPLITS - 1).cast("long")))
    return rows.withColumn("_part", part).join(
        stored.withColumn("_part", parts), [*on, "_part"], "left").drop("_part")
