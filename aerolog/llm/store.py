"""Reading the source tables and cutting lineage through written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.session import fresh_table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs its own tasks only and nothing upstream runs twice.
    """
    path = fresh_table_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle_rows(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`settle`, with a unique ``row`` number on every row.

    The number's upper bits are the task that wrote the row, so they split
    any group of rows, however large, into parts of at most one task each.
    """
    return settle(df.withColumn("row", F.monotonically_increasing_id()), name)


def smallest_hashes(wanted: int, rows: int) -> Column:
    """Whether a row can be among the ``wanted`` smallest of ``rows`` hashes of doc_id.

    Twice as many rows pass as are wanted, and a thousand more, so that the task which
    sorts them gets a bounded number however many tasks read the table.
    """
    share = min(1.0, (2 * wanted + 1000) / max(1, rows))
    return F.xxhash64("doc_id") <= int(share * (2 ** 64 - 2 ** 12)) - 2 ** 63 if share < 1 else F.lit(True)


def map_arrow(df: DataFrame, schema: str,
              columns: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Apply ``columns`` to Arrow batches; it returns one array or list per output field."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [x.cast(f.type) if isinstance(x, (pa.Array, pa.ChunkedArray))
                    else pa.array(x, f.type) for x, f in zip(columns(batch), out, strict=True)]
            yield pa.RecordBatch.from_arrays(made, schema=out)

    return df.mapInArrow(run, schema)
