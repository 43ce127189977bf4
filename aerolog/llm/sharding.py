"""Shards from a consistent-hash ring with bounded loads.

Every shard has virtual nodes on a ring of hash values. A document belongs to
the next node clockwise from the hash of its id; where that node's shard is
full, documents continue clockwise to the next shard with room (V. Mirrokni,
M. Thorup, M. Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).
Room is divided so that the shards' row counts differ by one at most.

The overflow is settled on counts per arc between nodes (:func:`fill`), a table
whose size depends on the ring alone; each document then finds its shard by its
number inside its arc. An id that repeats very often therefore overflows like
many ids on one arc, and no task or shard gets more than its part.

Null texts have no bytes. Null ids hash like a value of their own. Repeated
rows are placed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.numbering import Runs, number_within
from aerolog.llm.store import map_arrow, settle_rows, table

NODES = 256


def ring(shards: int, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in order, and the shard of each."""
    points = sorted((xxhash.xxh64_intdigest(f"{s}/{n}") - (1 << 63), s)
                    for s in range(shards) for n in range(nodes))
    places, owners = zip(*points, strict=True)
    return np.array(places, np.int64), np.array(owners, np.int64)


def fill(demand: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int]]:
    """(arc, first row of it, shard, rows) so that every shard gets its even part.

    Each arc first fills its own shard; then what did not fit goes on clockwise.
    """
    total = int(demand.sum())
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    placed = np.zeros(len(demand), np.int64)
    out = []

    def put(arc: int, shard: int) -> None:
        rows = min(int(demand[arc] - placed[arc]), int(room[shard]))
        if rows:
            out.append((arc, int(placed[arc]), int(shard), rows))
            placed[arc] += rows
            room[shard] -= rows

    for arc, shard in enumerate(owners):
        put(arc, shard)
    for arc in np.flatnonzero(placed < demand):
        node = arc
        while placed[arc] < demand[arc]:
            node = (node + 1) % len(owners)
            put(arc, owners[node])
    return out


def shard_documents(docs: DataFrame, shards: int = 16, nodes: int = NODES) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) of every row."""
    places, owners = ring(shards, nodes)
    hashed = docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("place"))
    on_arcs = settle_rows(map_arrow(
        hashed, "doc_id long, size long, text_crc32 long, arc long",
        lambda b: [*b.columns[:3], np.searchsorted(places, b.column(3).to_numpy()) % len(places)]),
        "arcs")
    demand = np.zeros(len(places), np.int64)
    for r in on_arcs.groupBy("arc").count().collect():  # one row per virtual node
        demand[r["arc"]] = r["count"]
    runs, used = [], np.zeros(shards, np.int64)
    for arc, first, shard, rows in fill(demand, owners, shards):
        runs.append((arc, first, int(used[shard]), 1, shard))
        used[shard] += rows
    runs = Runs(runs)

    def columns(b: pa.RecordBatch) -> list:
        slots, chosen = runs.lookup(b.column("arc").to_numpy(), b.column("rank").to_numpy())
        return [*b.columns[:3], chosen, slots]

    numbered = number_within(on_arcs, "arc").select("doc_id", "size", "text_crc32", "arc", "rank")
    return map_arrow(numbered, "doc_id long, size long, text_crc32 long, shard int, slot long",
                     columns)


def even_shards(spark, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts."""
    return shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
